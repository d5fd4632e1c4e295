"""Keyword-in-context snippets, as expressions over a page's array of words."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_remove,
    concat,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pagesift.functions.arrays import let


@dataclass(frozen=True)
class SnippetStyle:
    """Snippet length and formatting options. The defaults suit Chinese text, which is displayed without spaces.

    `budget` words of context are split evenly among the keywords matched in a page. A snippet has at
    most `max_words` words, and `ellipsis` marks each gap of two or more omitted words.
    """

    budget: int = 150
    max_words: int = 140
    separator: str = ""
    ellipsis: str = "..."


DEFAULT_STYLE = SnippetStyle()


def first_keyword_positions(body_words: Column, keywords: Column) -> Column:
    """Return the 0-based position of each matched keyword's first occurrence, in ascending order."""
    positions = transform(
        keywords, lambda keyword: (array_position(body_words, keyword) - 1).cast("int")
    )
    return sort_array(array_distinct(array_remove(positions, -1)))


def context_radius(match_count: Column, style: SnippetStyle = DEFAULT_STYLE) -> Column:
    """Return the number of context words on each side of a keyword, given the number of matched keywords."""
    return floor(lit(style.budget // 2) / greatest(match_count, lit(1))).cast("int")


def context_window(
    position: Column, radius: Column, word_count: Column
) -> tuple[Column, Column]:
    """Return the first and last position of a keyword's context window, clamped to the page bounds."""
    return greatest(position - radius, lit(0)), least(position + radius, word_count - 1)


def snippet_positions(
    keyword_positions: Column, word_count: Column, style: SnippetStyle = DEFAULT_STYLE
) -> Column:
    """Return the sorted word positions to include in a snippet. `keyword_positions` must be ascending."""

    def merge_windows(positions: Column) -> Column:
        radius = context_radius(size(positions), style)
        windows = transform(
            positions,
            lambda position: sequence(*context_window(position, radius, word_count)),
        )
        return F.slice(array_distinct(flatten(windows)), 1, style.max_words)

    return let(keyword_positions, merge_windows)


def excerpt(
    body_words: Column, keywords: Column, style: SnippetStyle = DEFAULT_STYLE
) -> Column:
    """Build a snippet as `struct<positions, text>`. Both fields are empty if no keyword matches."""

    def render(page_words: Column, positions: Column) -> Column:
        def render_word(position: Column, index: Column) -> Column:
            word = get(page_words, position)
            after_gap = position - get(positions, index - 1) > 2
            return when(
                after_gap, concat(lit(style.ellipsis + style.separator), word)
            ).otherwise(word)

        text = array_join(transform(positions, render_word), style.separator)
        return struct(positions.alias("positions"), text.alias("text"))

    def build_snippet(page_words: Column) -> Column:
        positions = snippet_positions(
            first_keyword_positions(page_words, keywords), size(page_words), style
        )
        return let(
            positions, lambda bound_positions: render(page_words, bound_positions)
        )

    return let(body_words, build_snippet)
