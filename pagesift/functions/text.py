"""Whitespace tokenization for pre-segmented text.

A word is a maximal run of characters other than space, tab, CR or LF. Words are compared exactly, with
no case folding, Unicode normalization, stemming or stop-word removal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    contains,
    length,
    lit,
    rlike,
    sort_array,
    split,
    when,
)

from pagesift.functions.arrays import run_length_encode

SEPARATORS = r" \t\r\n"


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null or blank text returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{SEPARATORS}]+"), "")


def has_words(text: Column | str) -> Column:
    """Check whether text has at least one word, without tokenizing it. Null input returns null."""
    return rlike(text, lit(f"[^{SEPARATORS}]"))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def word_counts(text: Column | str) -> Column:
    """Return term frequencies as `array<struct<term, tf>>`, sorted by term."""
    return run_length_encode(sort_array(words(text)))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return array_join(words(text), " ")


def bag_of_words_key(text: Column | str) -> Column:
    """Sort and join the words into an order-independent key. Texts with equal keys have the same hits and scores."""
    return array_join(sort_array(words(text)), " ")


def noise_reason(term: Column | str) -> Column:
    """Return why a term is classified as noise ('digits', 'dot' or 'single'), or null if it is not noise."""
    return (
        when(rlike(term, lit(r"\A\p{Nd}*\z")), "digits")
        .when(contains(term, lit(".")), "dot")
        .when(length(term) == 1, "single")
    )


def is_meaningful(term: Column | str) -> Column:
    """Return true for terms that are not classified as noise."""
    return noise_reason(term).isNull()
