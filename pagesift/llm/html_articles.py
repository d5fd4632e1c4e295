"""Classify a page's blocks as article content or boilerplate, based on how often each repeats across its host."""

from dataclasses import dataclass
from itertools import accumulate, compress
from typing import NamedTuple

from pagesift.llm.html_blocks import (
    FURNITURE,
    HEADING,
    HEADLINE,
    IN_ARTICLE,
    LINKS,
    PROSE,
)

# Blocks whose page frequencies are within this factor of each other were probably republished together.
_PAGE_FREQUENCY_TOLERANCE = 1.25


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting a host's template blocks."""

    window: int = 8
    """Minimum length of a repeated sequence, in tokens. Tokens are words and block starts."""
    min_pages: int = 2
    """Minimum number of pages a block must appear on, regardless of how many pages its host has."""
    min_body_pages: int = 15
    """Minimum number of pages for a block marked up like body text, since it might be a quotation."""
    same_place: float = 0.95
    """Minimum fraction of those pages on which it must have the same block offset from the text's start or end."""
    block_coverage: float = 0.7
    """Minimum fraction of a block's tokens that repeated sequences must cover for it to be removed."""
    shard_pages: int = 512
    shard_bytes: int = 16 << 20


class BlockFeatures(NamedTuple):
    """Features used to classify a block."""

    size: int
    kind: int
    flags: int
    shared_depth: int
    pages: int
    """Page frequency: the number of the host's pages that contain most of the block's text."""
    in_place: float
    """Fraction of the block's occurrences that are at the same position as this one."""

    def may_be_text(self) -> bool:
        """Return whether the block could be content: neither page chrome (`FURNITURE`) nor a non-heading link."""
        return not self.flags & FURNITURE and self.flags & (LINKS | HEADING) != LINKS


def flag_template_blocks(
    blocks: list[BlockFeatures], rules: TemplateRules
) -> list[bool]:
    """Return whether each block is part of the host's template.

    Any repeated block qualifies unless it is marked up like body text. In that case it must also have a stable
    position across pages, and such blocks must make up less than half of the body text. This keeps quotations
    and revised reprints intact.
    """
    text_blocks = [block for block in blocks if block.may_be_text()]
    article_frequency = _article_page_frequency(text_blocks)
    body_kinds = {
        block.kind
        for block in text_blocks
        if block.pages == 1
        or 1 / _PAGE_FREQUENCY_TOLERANCE
        <= block.pages / article_frequency
        <= _PAGE_FREQUENCY_TOLERANCE
    }

    def has_body_markup(block: BlockFeatures) -> bool:
        return block.may_be_text() and (
            block.kind in body_kinds or block.flags & (HEADLINE | PROSE) != 0
        )

    def is_boilerplate(block: BlockFeatures) -> bool:
        is_frequent = (
            block.pages >= rules.min_body_pages
            and block.pages > article_frequency * _PAGE_FREQUENCY_TOLERANCE
        )
        return (
            is_frequent
            and block.in_place >= rules.same_place
            and not block.flags & HEADLINE
        )

    is_mostly_content = (
        sum(
            block.size if is_boilerplate(block) else -block.size
            for block in filter(has_body_markup, text_blocks)
        )
        < 0
    )
    return [
        (
            is_mostly_content and is_boilerplate(block)
            if has_body_markup(block)
            else block.pages >= rules.min_pages
        )
        for block in blocks
    ]


def _article_page_frequency(text_blocks: list[BlockFeatures]) -> int:
    """Estimate how many pages contain the article, as the size-weighted first quartile of block page frequencies."""
    rarest_first = sorted(text_blocks, key=lambda block: block.pages)
    quarter_size = sum(block.size for block in text_blocks) / 4
    reaches_quartile = (
        size >= quarter_size
        for size in accumulate(block.size for block in rarest_first)
    )
    return next((block.pages for block in compress(rarest_first, reaches_quartile)), 1)


def flag_article_blocks(
    blocks: list[BlockFeatures], template_mask: list[bool]
) -> list[bool]:
    """Return whether each block belongs to the article.

    If the markup declares no article, use the element enclosing the headline and the longest non-template text.
    """
    keep_mask = [
        not (is_template or block.flags & FURNITURE)
        for block, is_template in zip(blocks, template_mask)
    ]
    if any(block.flags & IN_ARTICLE for block in blocks):
        return keep_mask
    text_indices = [
        index
        for index, block in enumerate(blocks)
        if keep_mask[index] and block.may_be_text()
    ]
    if not text_indices:
        return [False] * len(blocks)
    article_range, body_kind = range(text_indices[0], text_indices[-1] + 1), None
    headline_index = next(
        (index for index in text_indices[:-1] if blocks[index].flags & HEADLINE), None
    )
    if headline_index is not None:

        def score_block(index: int) -> tuple[bool, int]:
            return (
                bool(blocks[index].flags & PROSE)
                or blocks[index].kind == blocks[headline_index].kind,
                blocks[index].size,
            )

        body_index = max(
            (index for index in text_indices if index > headline_index), key=score_block
        )
        enclosing_range, body_kind = (
            _enclosing_element_range(blocks, headline_index, body_index),
            blocks[body_index].kind,
        )
        article_range = range(
            max(enclosing_range.start, article_range.start),
            (
                enclosing_range.stop
                if len(enclosing_range) < len(blocks)
                else article_range.stop
            ),
        )
    body_mask = (block.kind == body_kind and block.may_be_text() for block in blocks)
    return [
        keep and (index in article_range or is_body)
        for index, (keep, is_body) in enumerate(zip(keep_mask, body_mask))
    ]


def _enclosing_element_range(
    blocks: list[BlockFeatures], first: int, last: int
) -> range:
    """Return the block index range of the lowest common ancestor element of two distinct blocks."""
    depth = min(block.shared_depth for block in blocks[first + 1 : last + 1])
    boundaries = [
        index for index, block in enumerate(blocks) if block.shared_depth < depth
    ]
    start = max((boundary for boundary in boundaries if boundary <= first), default=0)
    return range(
        start,
        min(
            (boundary for boundary in boundaries if boundary > last),
            default=len(blocks),
        ),
    )
