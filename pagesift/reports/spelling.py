"""Spelling suggestions for out-of-vocabulary query words, at edit distance 1 from an indexed term.

Words are matched to terms with an equi-join on single-wildcard patterns, which avoids pairwise comparison.
The wildcard is a space: `spirk` and `spark` share `sp rk`, `sprk` matches it by inserting a wildcard,
and `sparkk` matches `spark` by deleting a letter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    sequence,
    sha2,
    substr,
    when,
)

from pagesift.functions.text import distinct_words
from pagesift.operators.indexing import page_terms
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import first_per_group
from pagesift.reports.query_log import request_count
from pagesift.sources.scratch import materialize

# Longer patterns are hashed before the join, so the total size of a word's patterns stays linear in its length.
_MAX_UNHASHED_PATTERN_LENGTH = 48


def split_known_and_unknown_words(
    query_log: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the indexed terms as `(word, pages)` and the unindexed query words as `(word, request_count)`."""
    terms = materialize(
        page_terms(pages)
        .groupBy(col("term").alias("word"))
        .agg(count("*").alias("pages"))
    )
    query_words = query_log.select(
        "request_id", explode(distinct_words("query_text")).alias("word")
    )
    return terms, materialize(
        query_words.groupBy("word")
        .agg(request_count())
        .join(terms, "word", "left_anti")
    )


def suggest_spellings(query_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return `(word, request_count, suggestion, suggestion_pages)` for each unknown query word.

    The candidate with the highest document frequency is suggested.
    """
    terms, unknown_words = split_known_and_unknown_words(query_log, pages)
    substitution = _apply_edit(" ", drop=1)
    insertion = _apply_edit(" ", drop=0)
    deletion = _apply_edit("", drop=1)
    at_end = col("place") == F.length("word")
    word_patterns = _generate_edit_patterns(
        unknown_words,
        terms,
        when(at_end, array(insertion)).otherwise(
            array(substitution, insertion, deletion)
        ),
    )
    term_patterns = _generate_edit_patterns(
        terms, unknown_words, array(when(at_end, col("word")).otherwise(substitution))
    )
    term_patterns = term_patterns.selectExpr(
        "pattern", "word AS suggestion", "pages AS suggestion_pages"
    )

    order_by = [desc("suggestion_pages"), asc("suggestion")]
    candidates = balanced_join(
        first_per_group(term_patterns, ["pattern"], order_by),
        word_patterns.select("word", "pattern"),
        "pattern",
    )
    return unknown_words.join(
        first_per_group(candidates, ["word"], order_by).drop("pattern"), "word", "left"
    )


def _apply_edit(replacement: str, drop: int) -> Column:
    """Replace `drop` code points of `word` at offset `place` with `replacement`."""
    return concat(
        left("word", "place"), lit(replacement), substr("word", col("place") + drop + 1)
    )


def _generate_edit_patterns(
    words: DataFrame, other_words: DataFrame, variants: Column
) -> DataFrame:
    """Generate `variants` at every offset of each word whose length is within 1 of a word in `other_words`."""
    length = F.length("word")
    candidate_lengths = other_words.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    pattern = when(
        F.length("variant") > _MAX_UNHASHED_PATTERN_LENGTH, sha2("variant", 256)
    ).otherwise(col("variant"))
    return (
        balanced_join(
            words.withColumn("length", length), candidate_lengths, "length", "left_semi"
        )
        .withColumn("place", explode(sequence(lit(0), "length")))
        .withColumn("variant", explode(variants))
        .select(*words.columns, pattern.alias("pattern"))
    )
