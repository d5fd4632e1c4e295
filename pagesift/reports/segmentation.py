"""Word segmentation: split concatenated query words into indexed terms so that unsegmented queries can match pages.

Substrings of each word are joined against the vocabulary. Only lengths that occur in the vocabulary are generated.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, collect_list, posexplode, split

from pagesift.operators.joins import balanced_join
from pagesift.reports.spelling import split_known_and_unknown_words
from pagesift.sources.scratch import select_materialized

_SEGMENTATION_TYPE = pa.struct({"terms": pa.list_(pa.string()), "df_sum": pa.int64()})


def segment_unknown_words(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return `(word, request_count, terms, df_sum)` for each out-of-vocabulary word in the query log.

    The best segmentation has the fewest terms. Ties are broken by highest total document frequency, then by
    longest leading terms. `terms` and `df_sum` are null if the word cannot be segmented.
    """
    vocabulary, unknown_words = split_known_and_unknown_words(log, pages)
    term_lengths = vocabulary.selectExpr(
        "left(word, 1) AS initial", "length(word) AS length"
    ).distinct()
    word_chars = unknown_words.select(
        "word", posexplode(split("word", "")).alias("start", "initial")
    )
    substrings = (
        balanced_join(word_chars, term_lengths, "initial")
        .filter("start + length <= length(word)")
        .selectExpr(
            "word", "start", "length", "substring(word, start + 1, length) AS term"
        )
    )
    matches = balanced_join(
        substrings, select_materialized(vocabulary, "pages", term="word"), "term"
    )
    parts = matches.groupBy("word").agg(
        collect_list(array("start", "length", "pages")).alias("parts")
    )
    segmentation_col = arrow_udf(
        _find_best_segmentations, "terms array<string>, df_sum bigint"
    )("word", "parts")
    segmentations = parts.select("word", segmentation_col.alias("split")).select(
        "word", "split.*"
    )
    return unknown_words.join(segmentations, "word", "left")


def _find_best_segmentations(words: pa.Array, parts: pa.Array) -> pa.Array:
    return pa.array(
        map(_find_best_segmentation, words.to_pylist(), parts.to_pylist()),
        _SEGMENTATION_TYPE,
    )


def _find_best_segmentation(
    word: str, parts: list[list[int]]
) -> tuple[list[str] | None, int | None]:
    """Find the lowest-cost segmentation of `word` using right-to-left dynamic programming.

    The cost of each suffix is the tuple (term count, negated document frequency sum, negated first term length).
    """
    min_costs = {len(word): (0, 0, 0)}
    for start, length, doc_freq in sorted(parts, reverse=True):
        if suffix_cost := min_costs.get(start + length):
            cost = (suffix_cost[0] + 1, suffix_cost[1] - doc_freq, -length)
            min_costs[start] = min(cost, min_costs.get(start, cost))
    if 0 not in min_costs:
        return None, None
    terms, start = [], 0
    while start < len(word):
        terms.append(word[start : start - min_costs[start][2]])
        start += len(terms[-1])
    return terms, -min_costs[0][1]
