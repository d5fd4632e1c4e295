"""Parse the visible text of an HTML page into blocks with markup-derived features. Tolerates malformed HTML."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

# Block bit flags. FURNITURE marks boilerplate; if the page declares an article, all blocks outside it get this flag.
IN_ARTICLE, FURNITURE, HEADLINE, HEADING, LINKS, PROSE = (1 << bit for bit in range(6))

# HTML tags grouped by parsing behavior.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "template svg select button object canvas audio video datalist".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p blockquote pre li td th dd dt figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
_AD_CONTAINER_TAGS = frozenset("a ins small span".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article body caption center details div dl fieldset figure form header hgroup hr main ol section "
        "summary table tbody tfoot thead tr ul".split()
    )
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dd dt td th tr".split())

# Keywords in a class, id or role attribute that indicate non-article content.
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_COMMENT_KEYWORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer gdpr menu modal nav
    navbar navigation newsletter notice pager pagination popup related share sharing sidebar signup social subscribe
    toolbar widget""".split()
)
_HEADER_KEYWORDS = frozenset("header masthead topbar".split())

_MARKUP_RE = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?  # a tag and its attributes
        | !-- (?: -?> | .*?(?:--!?>|\Z) )                                            # a comment
        | [!?/] [^>]*+ >?                                                            # a declaration
    )""",
    re.S | re.X,
)
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
# Classes that do not identify an element's role: generated names like `x1ad9c` and modifiers like `has-sidebar`.
_IGNORED_NAME_RE = re.compile(r"\d[a-z]|^(?:has|with|without|no|tag|category)[-_A-Z]")
_ATTRIBUTE_RE = re.compile(r"([^\s=/]++)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_RAW_TEXT_END_RES = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MAX_CACHED_TAGS = 20_000
# Score multiplier applied for each signal that a region is the article, such as a preceding headline.
_SIGN = 4

# Element roles. A "suspect" element is treated as boilerplate unless it wraps the article.
_REGIONS = ("main", "article", "header", "furniture", "suspect")
Roles = tuple[str, ...]


@dataclass
class PageBlocks:
    """A page's text blocks in document order, stored as parallel lists."""

    texts: list[str] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    """Hash of the tag names and classes of the block's element and its parent."""
    flags: list[int] = field(default_factory=list)
    shared_depths: list[int] = field(default_factory=list)
    """Number of block-level ancestors shared with the previous block."""


class BlockParser:
    """Parses HTML pages into blocks, caching start tag classifications across pages."""

    def __init__(self):
        self._meanings: dict[tuple[str, str], tuple[Roles, int]] = {}

    def read(self, page: str) -> PageBlocks:
        """Parse a page into blocks, decoding character references and collapsing whitespace."""
        tracker, position = _ElementTracker(), 0
        while match := _MARKUP_RE.search(page, position):
            start, end = match.span()
            if start > position:
                tracker.add_text(page[position:start])
            closing, tag, attributes = match.groups()
            position, tag = end, tag and tag.lower()
            if closing:
                tracker.close(tag)
            elif tag in _RAW_TEXT_END_RES:
                if not attributes.endswith("/"):
                    end_tag = _RAW_TEXT_END_RES[tag].search(page, position)
                    if end_tag and tag == "title":
                        tracker.title = tracker.title or " ".join(
                            _unescape_html(page[position : end_tag.start()]).split()
                        )
                    position = end_tag.end() if end_tag else len(page)
            elif tag:
                tracker.open(tag, *self._meaning(tag, attributes))
        tracker.add_text(page[position:])
        return tracker.finish()

    def _meaning(self, tag: str, attributes: str) -> tuple[Roles, int]:
        classification = self._meanings.get((tag, attributes)) or _classify_tag(
            tag, attributes
        )
        if len(self._meanings) < _MAX_CACHED_TAGS and len(attributes) < 200:
            self._meanings[tag, attributes] = classification
        return classification


def _classify_tag(tag: str, attributes: str) -> tuple[Roles, int]:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    kind = zlib.crc32(f"{tag}.{re.sub(r'[0-9]+', '', attrs.get('class', ''))}".encode())
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    words = {
        word.lower()
        for name in names
        if not _IGNORED_NAME_RE.search(name)
        for word in _NAME_WORD_RE.findall(name)
    }
    if tag in ("html", "body") or attributes.endswith("/") and tag in _NON_CONTENT_TAGS:
        return (), kind
    if (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    ):
        return ("unseen",), kind
    if tag in _AD_CONTAINER_TAGS and words & _AD_KEYWORDS:
        return ("unseen",), kind
    if tag == "main" or attrs.get("role") == "main":
        return ("main",), kind
    article_roles = (
        ("article",) if tag == "article" or attrs.get("role") == "article" else ()
    )
    if tag not in _BLOCK_TAGS:
        return (("link",) if tag == "a" and "href" in attrs else article_roles), kind
    if tag in _BOILERPLATE_TAGS or words & _COMMENT_KEYWORDS:
        return (*article_roles, "furniture"), kind
    if tag == "form" or words & _BOILERPLATE_KEYWORDS:
        return (*article_roles, "suspect"), kind
    return (
        article_roles
        or (("header",) if tag == "header" or words & _HEADER_KEYWORDS else ())
    ), kind


class _ElementTracker:
    """Tracks the stack of open elements and records the block range of each element that has a region role."""

    def __init__(self):
        self.title = ""
        self._blocks = PageBlocks()
        self._open: list[tuple[str, Roles, int]] = []
        self._open_blocks = [("", 0), ("", 0)]
        self._open_names: Counter[str] = Counter()
        self._open_roles = dict.fromkeys(["unseen", "link", *_REGIONS], 0)
        self._ranges: dict[str, list[range]] = {role: [] for role in _REGIONS}
        self._parts: list[str] = []
        self._link_chars = self._shared_depth = 0

    def add_text(self, text: str) -> None:
        if not self._open_roles["unseen"]:
            self._parts.append(_unescape_html(text) if "&" in text else text)
            if self._open_roles["link"]:
                self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, roles: Roles, kind: int) -> None:
        if tag in _BLOCK_TAGS:
            if self._open_names["p"]:
                self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open_blocks[-1][0] == tag:
                self.close(tag)
            self._end_block()
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS:
            self._open.append((tag, roles, len(self._blocks.texts)))
            self._open_names[tag] += 1
            for role in roles:
                self._open_roles[role] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append((tag, kind))

    def close(self, tag: str) -> None:
        if self._open_names[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> PageBlocks:
        while self._open:
            self._close_innermost()
        self._end_block()
        if self.title in self._blocks.texts and not any(
            flag & HEADLINE for flag in self._blocks.flags
        ):
            self._blocks.flags[self._blocks.texts.index(self.title)] |= HEADLINE
        _mark_regions(self._blocks, self._ranges)
        return self._blocks

    def _close_innermost(self) -> str:
        tag, roles, first_block = self._open.pop()
        self._open_names[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            self._shared_depth = min(self._shared_depth, len(self._open_blocks))
        for role in roles:
            self._open_roles[role] -= 1
            if role in self._ranges and len(self._blocks.texts) > first_block:
                self._ranges[role].append(range(first_block, len(self._blocks.texts)))
        return tag

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            (_, parent_kind), (tag, kind) = self._open_blocks[-2:]
            is_link_dense = 3 * self._link_chars >= 2 * len(text)
            self._blocks.texts.append(text)
            self._blocks.kinds.append((31 * parent_kind + kind) & 0x7FFFFFFF)
            heading_flags = HEADLINE * (tag == "h1") | HEADING * (tag in _HEADING_TAGS)
            self._blocks.flags.append(
                heading_flags | PROSE * (tag in _PROSE_TAGS) | LINKS * is_link_dense
            )
            self._blocks.shared_depths.append(self._shared_depth)
            self._shared_depth = len(self._open_blocks)
        self._parts, self._link_chars = [], 0


def _unescape_html(text: str) -> str:
    """Decode character references. Numeric references too long to be a valid code point become U+FFFD."""
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _mark_regions(blocks: PageBlocks, ranges: dict[str, list[range]]) -> None:
    """Set IN_ARTICLE on the blocks of the page's declared article and FURNITURE on boilerplate blocks."""
    flags = blocks.flags
    lengths = [len(text) for text in blocks.texts]

    def has_headline(span: range) -> bool:
        return any(flags[index] & HEADLINE for index in span)

    def content_length(span: range) -> int:
        return sum(lengths[index] for index in span if not flags[index] & FURNITURE)

    def set_flag(span: range, flag: int) -> None:
        for index in span:
            flags[index] |= flag

    for span in _find_boilerplate_ranges(blocks, ranges):
        set_flag(span, FURNITURE)
    articles, mains = (
        [span for span in ranges[role] if content_length(span)]
        for role in ("article", "main")
    )
    main_span = max(mains, key=content_length, default=range(len(flags)))
    candidates = [span for span in articles if has_headline(span)]
    candidates = candidates or [
        span
        for span in articles
        if 2 * content_length(span) > content_length(main_span)
    ]
    article = max(candidates or mains, key=content_length, default=range(0))
    if (
        article.start
        and flags[article.start - 1] & HEADLINE
        and not has_headline(article)
    ):
        set_flag(range(article.start - 1, article.start), IN_ARTICLE)
    set_flag(article, IN_ARTICLE)
    half_page_length = sum(lengths) / 2
    for span in ranges["header"]:
        if span.start not in article and not (
            content_length(span) > half_page_length and has_headline(span)
        ):
            set_flag(span, FURNITURE)
    if article:
        flags[:] = (flag if flag & IN_ARTICLE else flag | FURNITURE for flag in flags)


def _find_boilerplate_ranges(
    blocks: PageBlocks, ranges: dict[str, list[range]]
) -> list[range]:
    """Return the block ranges of boilerplate-like elements, excluding the article's container and its ancestors.

    To find that container, each element is scored against the rest of the page by the non-link text it
    directly contains.
    """
    candidates = sorted(ranges["furniture"] + ranges["suspect"], key=len, reverse=True)
    innermost: list[range | None] = [None] * len(blocks.texts)
    for span in candidates:
        innermost[span.start : span.stop] = [span] * len(span)
    span_blocks: dict[range | None, list[int]] = {None: []}
    for index, span in enumerate(innermost):
        if blocks.flags[index] & (LINKS | HEADING) != LINKS:
            span_blocks.setdefault(span, []).append(index)
    boilerplate_spans = set(ranges["furniture"])
    article_spans = set(ranges["article"])
    content_wrappers = {
        container
        for span in ranges["article"] + ranges["main"]
        for container in set(innermost[span.start : span.stop])
        if container is None or len(container) >= len(span)
    }
    page_has_headline = any(
        blocks.flags[index] & HEADLINE for index in span_blocks[None][:-1]
    )

    def score_span(span: range | None) -> float:
        flags = [blocks.flags[index] for index in span_blocks[span]]
        has_headline, has_heading = (
            any(flag & mask for flag in flags[:-1])
            for mask in (HEADLINE, HEADLINE | HEADING)
        )
        weight = sum(
            len(blocks.texts[index]) for index in span_blocks[span]
        ) * _SIGN ** (has_headline + (span in content_wrappers))
        if span is None:
            return weight * _SIGN
        if span in boilerplate_spans:
            return weight * (has_headline or (has_heading and span in article_spans))
        if has_headline and not page_has_headline:
            return weight * _SIGN**3
        return weight * (
            has_heading
            or span in content_wrappers
            or sum(bool(flag & PROSE) for flag in flags) > 1
        )

    best = max(span_blocks, key=score_span)
    return [
        span
        for span in candidates
        if best is None or not (span.start <= best.start and best.stop <= span.stop)
    ]
