"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from pagesift.llm import queries
from pagesift.llm.html_blocks import BlockParser
from pagesift.llm.html_extraction import (
    TemplateRules,
    extract_main_text,
    build_suffix_array,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import prose, table, with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def article(seed):
    return [
        prose(seed, 5),
        prose(seed + 1000, 40),
        prose(seed + 2000, 2),
        prose(seed + 3000, 30),
    ]


def paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a &amp;\n b&nbsp;<b>c</b>d<br>e<p>&lt;f&gt; &#233;&#x41;",
            ["a & b cd e", "<f> éA"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>b{}</style><!-- <p>c -->d",
            ["d"],
        ),
        (
            '<div title="a>b">1 < 2<div hidden>c</div><span style="display: none">d</span></div>e',
            ["1 < 2", "e"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("<p>a<script>never closed", ["a"]),
        ("<div>" * 5_000 + "deep &#" + "9" * 5_000 + ";", ["deep �"]),
    ],
    ids=["references", "raw text", "attributes", "implied ends", "cut off", "extreme"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert BlockParser().read(page).texts == blocks


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 7))
def test_suffix_array_is_sorted_up_to_depth(symbols, depth):
    suffixes, ranks = build_suffix_array(np.array(symbols, int), depth)
    starts = range(len(symbols) - depth + 1)
    assert suffixes.tolist() == sorted(
        starts, key=lambda start: symbols[start : start + depth]
    )
    assert len(set(ranks)) == len(
        {tuple(symbols[start : start + depth]) for start in starts}
    )


@pytest.mark.parametrize(
    "rules",
    [TemplateRules(), TemplateRules(shard_pages=30)],
    ids=["whole host", "sharded"],
)
def test_removes_repeated_boilerplate_without_markup_hints(
    spark, split_everything, rules
):
    """The markup does not distinguish the article from boilerplate, and a third of the pages share one article."""

    def make_page(page_id):
        body = paragraphs([prose(-1, 12), *article(max(page_id, 30)), prose(-2, 20)])
        return f"<div>{prose(-10 - page_id % 4, 10)}</div>{body}"

    rows = [
        (page_id, f"https://a.example/{page_id}", make_page(page_id))
        for page_id in range(90)
    ]
    rows.append(
        (90, "https://other.example/", paragraphs([prose(-1, 12), "only here"]))
    )
    expected = [
        (page_id, "\n\n".join(article(max(page_id, 30))), 3, 0) for page_id in range(90)
    ]
    extracted_df = extract_main_text(make_pages_df(spark, rows), rules).drop("url")
    assert collect_sorted_rows(extracted_df) == [
        *expected,
        (90, f"{prose(-1, 12)}\n\nonly here", 0, 0),
    ]


def test_removes_unique_boilerplate_by_markup_and_handles_edge_cases(spark):
    title, *body = article(1)
    text = "\n\n".join([title, *body])
    article_html = f"<h1>{title}</h1>{paragraphs(body)}"
    comments = f"<section id=comments><article>{paragraphs([prose(2, 200)])}</article></section>"
    cases = {
        f"<header><h1>Site</h1></header><nav>Menu</nav><article>{article_html}<form>Join</form></article>{comments}": text,
        f"<div class='has-sidebar'><main>{article_html}<div class='adBox'>Buy</div></main><aside>More</aside></div>": text,
        f"<article><header><h1>{title}</h1></header>{paragraphs(body)}<footer>Tags</footer></article>": text,
        f"<div><a href=/>Home</a></div><div>{article_html}</div><div><div class=c>{prose(3, 20)}</div></div>": text,
        paragraphs([prose(4, 40_000)]): prose(4, 40_000),
        "<script>only()</script>": "",
        "": "",
        None: "",
    }
    rows = [
        (page_id, f"http://host{page_id}.example", page)
        for page_id, page in enumerate(cases)
    ]
    rows += [(None, None, article_html), (None, None, article_html)]
    extracted_df = extract_main_text(make_pages_df(spark, rows))
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (None, text),
        (None, text),
        *enumerate(cases.values()),
    ]


def test_keeps_article_despite_boilerplate_class_on_it_or_an_ancestor(spark):
    title, *body = blocks = [prose(1, 5), prose(2, 60), prose(3, 60)]
    text, h2_article, h1_article = "\n\n".join(blocks), *(
        f"<h{n}>{title}</h{n}>{paragraphs(body)}" for n in (2, 1)
    )
    comments = f"<div class=comments><h3>Comments</h3>{paragraphs([prose(4, 300), prose(5, 300)])}</div>"
    sidebar = f"<div class=sidebar><h2>More</h2>{paragraphs([prose(6, 30), prose(7, 30)])}</div>"
    link = "<ul><li><a href=/source>The source</a></ul>"
    cases = {
        **{
            page: text
            for class_name in (
                "layout has-sidebar",
                "post tag-social",
                "content-sidebar-wrap",
                "widget",
            )
            for page in (
                f'<div class="{class_name}"><article>{h2_article}</article>{sidebar}</div>',
                f'<nav>Menu</nav><article class="{class_name}">{h2_article}</article>{comments}',
                f'<div class="{class_name}">{h1_article}</div>{comments}',
                f'<div class="{class_name}"><article>{h1_article}</article></div><div>{prose(8, 900)}</div>',
            )
        },
        f"<form id=aspnetForm><nav>Menu</nav><div>{h2_article}</div>{sidebar}{comments}</form>": text,
        f'<article class="post comments-open">{h2_article}</article>{comments}': text,
        f'<article>{h1_article[:-4]} <span class="advert">Buy now</span></p></article>': text,
        f"<article>{h1_article}{link}</article>": f"{text}\n\nThe source",
        f"<div>{link}</div><div>{h1_article}{link}</div><div>{link}</div>": f"{text}\n\nThe source",
        f"<div class=cookie>{prose(9, 30)}</div><article></article>{comments}": "",
    }
    rows = [
        (page_id, f"http://host{page_id}.example", page)
        for page_id, page in enumerate(cases)
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == list(enumerate(cases.values()))


def test_removes_repeated_notice_regardless_of_host_and_page_size(spark):
    # Per host: (page count, pages with the notice, notice tag, script size in bytes).
    hosts = [
        (600, 15, "div", 0),
        (600, 15, "div", 8_000),
        (1_000, 30, "div", 0),
        (2_000, 30, "div", 0),
    ]
    hosts += [(100, 40, "p", 0), (2_000, 40, "p", 0)]
    rows, expected = [], []
    for host_id, (num_pages, num_notices, tag, script_bytes) in enumerate(hosts):
        for page_index in range(num_pages):
            title, *body = article(page_index * 10_000)
            notice = f"<{tag}>{prose(-1, 20)}</{tag}>" * (page_index < num_notices)
            page = f"<script>{'x' * script_bytes}</script><article><h1>{title}</h1>{paragraphs(body)}{notice}</article>"
            expected.append((len(rows), "\n\n".join([title, *body])))
            rows.append((len(rows), f"http://host{host_id}.example/{page_index}", page))
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), TemplateRules(shard_bytes=100_000)
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected


@pytest.mark.parametrize("shard_pages", [1, 7, 1_000])
def test_boilerplate_removal_matches_unsharded_reference(spark, shard_pages):
    rng = random.Random(3)

    def make_div(position):
        """Return a div with text shared by a few pages, followed by a random amount of unique text."""
        shared_seed = rng.randrange(100)
        unique_text = prose(rng.random(), rng.choice([0, 1, 9, 30]))
        return f"<div class={rng.choice('ab')}{'xy'[position]}>{prose(-shared_seed, 8 + shared_seed // 2)} {unique_text}</div>"

    pages = [
        f"<article>{make_div(0)}<p>{prose(rng.random(), 200)}</p>{make_div(1)}</article>"
        for _ in range(80)
    ]
    rows = [(page_id, "http://a.example/", page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), TemplateRules(shard_pages=shard_pages)
    )
    expected = list(reference_remove_boilerplate(pages))
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(map("\n\n".join, expected))
    )
    assert set(map(len, expected)) == {1, 2, 3}


def reference_remove_boilerplate(pages, window_size=8):
    """Yield each page's blocks, dropping those mostly covered by sampled windows that also occur on another page."""
    parsed_pages = []
    page_ids_by_window = defaultdict(set)
    for page_id, blocks in enumerate(map(BlockParser().read, pages)):
        tokens, boundaries = [], [0]
        for kind, text in zip(blocks.kinds, blocks.texts):
            tokens += [kind, *map(xxhash.xxh3_64_intdigest, text.encode().split())]
            boundaries.append(len(tokens))
        windows = {
            start: window
            for start, window in enumerate(
                zip(*(tokens[offset:] for offset in range(window_size)))
            )
            if start in boundaries
            or start + window_size in boundaries
            or min(window) in (window[0], window[-1])
        }
        for window in windows.values():
            page_ids_by_window[window].add(page_id)
        parsed_pages.append(
            (zip(blocks.texts, map(range, boundaries, boundaries[1:])), windows)
        )
    for blocks, windows in parsed_pages:
        repeated_starts = [
            start
            for start, window in windows.items()
            if len(page_ids_by_window[window]) > 1
        ]
        covered = {
            start + offset for start in repeated_starts for offset in range(window_size)
        }
        yield [
            text
            for text, span in blocks
            if len(covered.intersection(span)) < 0.7 * len(span)
        ]


def extract_declared_article(page):
    blocks = re.split(
        r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.S)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark, small_dir):
    pages_df = queries.read(spark, small_dir, "pages")
    generic_html = regexp_replace(
        "html", r'<(/?)(?:nav|article|footer|div class="\w+")>', "<$1div>"
    )
    extracted_df = extract_main_text(pages_df.withColumn("html", generic_html))
    expected = {
        row.page_id: extract_declared_article(row.html) for row in pages_df.collect()
    }
    assert dict(collect_sorted_rows(extracted_df, "page_id", "text")) == expected


def test_extracts_sample_articles_with_one_shuffle(spark, small_dir):
    expected = {
        row.page_id: extract_declared_article(row.html)
        for row in queries.read(spark, small_dir, "pages").collect()
    }
    extracted_df = queries.main_texts(spark, small_dir)
    assert {row.page_id: (row.text, row.n_chars) for row in extracted_df.collect()} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
    assert (
        get_physical_plan(extracted_df)
        .split("== Initial Plan ==")[0]
        .count("MapInArrow")
        == 1
    )


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
