"""Scoring and ranking for a table of queries.

A hit is a page that contains at least one query term. Every scorer sums a query-side factor times a
page-side impact over the matching terms, so all scorers share the same join and aggregation.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagesift.functions.ordering import hit_sort_order
from pagesift.operators.joins import balanced_join, prefilter_by_keys, selective_join
from pagesift.operators.ranks import rank_rows


class Scorer(NamedTuple):
    """Two non-negative SQL expressions: `factor` is evaluated on a query term row, `impact` on a posting."""

    factor: str
    impact: str

    def contribution(self) -> Column:
        """Return the score contribution of one matching term."""
        return expr(self.factor) * expr(self.impact)


# Default scorer. It normalizes by the norm of the raw term counts, so it is not a true cosine similarity.
COSINE = Scorer(
    factor="times_asked / sqrt(query_norm_sq)", impact="weight / sqrt(norm_sq)"
)
ADDITIVE = Scorer(factor="times_asked", impact="weight / norm_sq")
SCORERS = {"cosine": COSINE, "additive": ADDITIVE}
# For L2-normalized vectors, where the dot product equals the cosine similarity.
DOT_PRODUCT = Scorer(factor="query_weight", impact="weight")


def bm25(
    page_count: int, avg_page_length: float, k1: float = 1.2, b: float = 0.75
) -> Scorer:
    """Build an Okapi BM25 scorer for a corpus with the given page count and average page length in words."""
    idf = f"ln(1 + ({page_count} - df + 0.5D) / (df + 0.5D))"
    tf_saturation = f"{k1 + 1!r}D * tf / (tf + {k1!r}D * ({1 - b!r}D + {b!r}D * word_count / {avg_page_length!r}D))"
    return Scorer(factor="times_asked", impact=f"{idf} * {tf_saturation}")


def match_terms(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join postings to query vectors on `term`: one row per query, page and shared term, with all columns."""
    return selective_join(postings, vectors, "term")


def match_pairs(pairs: DataFrame, postings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return term matches for the given `(query_id, doc_id)` pairs only. The pairs must be distinct."""
    pair_terms = balanced_join(
        pairs.select("query_id", "doc_id"), vectors, "query_id", costly=True
    )
    return balanced_join(
        prefilter_by_keys(postings, vectors, "term"), pair_terms, ["term", "doc_id"]
    )


def sum_scores(
    matches: DataFrame, scorer: Scorer = COSINE, *extra_cols: str
) -> DataFrame:
    """Aggregate term matches into one `(query_id, doc_id, *extra_cols, score)` row per hit."""
    return matches.groupBy("query_id", "doc_id", *extra_cols).agg(
        F.sum(scorer.contribution()).alias("score")
    )


def score_hits(
    weights: DataFrame, vectors: DataFrame, scorer: Scorer = COSINE
) -> DataFrame:
    """Return `(query_id, doc_id, score)` for every hit, including hits that score zero."""
    return sum_scores(match_terms(weights, vectors), scorer)


def rank_hits(scores: DataFrame, rank_type: str = "int") -> DataFrame:
    """Add a per-query `rank`, ordered by descending score with ties broken by ascending `doc_id`."""
    return rank_rows(scores, ["query_id"], hit_sort_order(), rank_type)
