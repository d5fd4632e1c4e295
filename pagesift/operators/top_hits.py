"""Top-k retrieval for a table of queries.

When many queries share common terms, scoring every hit costs O(queries * pages). Two strategies avoid
this: exact pruning by score bounds, and champion lists of each term's highest-impact pages. Score bounds
cannot prune long queries, so their matches are aggregated within tasks instead of being emitted as rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    try_divide,
    when,
)

from pagesift.functions.ordering import TIE_MARGIN, hit_sort_order
from pagesift.operators.hit_counts import (
    count_hits_by_head,
    count_listed_hits,
    matching_multiplies,
)
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.scoring import (
    COSINE,
    Scorer,
    match_pairs,
    match_terms,
    score_hits,
    sum_scores,
)
from pagesift.operators.tiled_scores import page_parts, scores_in_tiles
from pagesift.sources.scratch import is_broadcastable, materialize, row_count

# A term is common if its document frequency exceeds this many pages per requested result.
_COMMON_PAGES_PER_PLACE = 8
_LEVELS_PER_DOUBLING = 2
_LOWEST_IMPACT = 1e-18
# Above this average query length, each term's share of the score threshold is too small to prune any postings.
_MAX_PRUNED_WORDS = 8
# Only this many of the longest posting lists are prefiltered before sorting. The rest are sorted in full.
_THINNED_LISTS = 100_000
_PRECOMPUTED = Scorer(factor="factor", impact="impact")


def select_top_hits(scores: DataFrame, limit: int) -> DataFrame:
    """Keep the top `limit` scored hits for each query and add their `rank`."""
    return top_n_per_group(scores, ["query_id"], hit_sort_order(), limit)


def top_hits(
    weights: DataFrame, vectors: DataFrame, limit: int = 10, scorer: Scorer = COSINE
) -> DataFrame:
    """Return the exact top `limit` hits for each query as `(query_id, doc_id, score, rank)`."""
    if matching_multiplies(weights, vectors):
        return pruned_top_hits(weights, vectors, limit, scorer)
    return select_top_hits(score_hits(weights, vectors, scorer), limit)


def top_hits_with_counts(
    weights: DataFrame, vectors: DataFrame, limit: int = 10, scorer: Scorer = COSINE
) -> DataFrame:
    """Return `top_hits` with each query's exact `hit_count`."""
    if matching_multiplies(weights, vectors):
        top_k = pruned_top_hits(weights, vectors, limit, scorer)
        counts = count_hits_by_head(weights, vectors)
    else:
        scores = materialize(score_hits(weights, vectors, scorer))
        top_k = select_top_hits(scores, limit)
        counts = count_listed_hits(scores, repeated=False)
    return top_k.join(counts, "query_id")


def hits_above_threshold(
    weights: DataFrame,
    vectors: DataFrame,
    thresholds: DataFrame,
    scorer: Scorer = COSINE,
    page_vectors: DataFrame | None = None,
) -> DataFrame:
    """Return `(query_id, doc_id, score)` for hits that meet their query's threshold (`floor`), or all if it has none.

    If `page_vectors` is given as `(doc_id, vector)`, `thresholds` must also have a `vector` column. A positive dot
    product of the two vectors counts towards the threshold but is not included in the returned score.
    """
    thresholds = materialize(thresholds)
    if page_vectors is not None or matching_multiplies(weights, vectors):
        postings, query_terms = _materialize_query_postings(weights, vectors, scorer)
        if page_vectors is not None or _has_long_queries(query_terms):
            return scores_in_tiles(
                postings, query_terms, thresholds, page_vectors=page_vectors
            )
        scores = _score_candidates(
            _find_threshold_candidates(
                postings, query_terms, thresholds, _COMMON_PAGES_PER_PLACE
            ),
            postings,
            query_terms,
        )
    else:
        scores = score_hits(weights, vectors, scorer)
    meets_threshold = col("floor").isNull() | (
        col("score") >= col("floor") - TIE_MARGIN
    )
    return (
        balanced_join(scores, thresholds, "query_id", "left", costly=True)
        .filter(meets_threshold)
        .drop("floor")
    )


def build_champion_lists(
    weights: DataFrame, depth: int, scorer: Scorer = COSINE
) -> DataFrame:
    """Return each term's champion list: its `depth` highest-impact postings."""
    impact = expr(scorer.impact)
    candidates = (
        weights
        if is_broadcastable(weights)
        else _champion_candidates(weights, depth, impact)
    )
    return top_n_per_group(
        candidates, ["term"], [impact.desc(), asc("doc_id")], depth
    ).drop("rank")


def _champion_candidates(weights: DataFrame, depth: int, impact: Column) -> DataFrame:
    """Return a superset of each term's top `depth` postings, so tasks need not buffer and sort their entire input.

    Postings are counted by term and log-scale impact bucket. Any with `depth` others in higher buckets can be dropped.
    """
    term_window = Window.partitionBy("term")
    cumulative_count = F.sum("count").over(term_window.orderBy(desc("_cut")))
    histogram = weights.groupBy("term", _impact_bucket(impact).alias("_cut")).count()
    histogram = histogram.withColumns(
        {
            "kept": cumulative_count,
            "dropped": F.sum("count").over(term_window) - cumulative_count,
        }
    )
    cutoffs = histogram.filter(
        f"kept >= {depth} AND kept - count < {depth} AND dropped > 0"
    )
    cutoffs = materialize(
        cutoffs.orderBy(desc("dropped"), "term")
        .limit(_THINNED_LISTS)
        .select("term", "_cut")
    )
    with_cutoffs = weights.join(broadcast(cutoffs), "term", "left")
    return with_cutoffs.filter(
        col("_cut").isNull() | (_impact_bucket(impact) >= col("_cut"))
    ).select(*weights.columns)


def champion_top_hits(
    champion_lists: DataFrame,
    weights: DataFrame,
    vectors: DataFrame,
    limit: int = 10,
    scorer: Scorer = COSINE,
) -> DataFrame:
    """Return approximate top hits, with exact scores, from the champion lists of each query's terms.

    A page that scores moderately on several terms but is in none of their champion lists is missed.
    """
    return select_top_hits(
        _score_candidates(
            match_terms(champion_lists, vectors), weights, vectors, scorer
        ),
        limit,
    )


def pruned_top_hits(
    weights: DataFrame, vectors: DataFrame, limit: int = 10, scorer: Scorer = COSINE
) -> DataFrame:
    """Return the exact top hits without joining every query to the full posting lists of its common terms.

    Scoring only the champion lists gives a lower bound on each query's k-th best score. For long queries,
    the bound comes from the top few hits in each partition of the pages instead.
    """
    postings, query_terms = _materialize_query_postings(weights, vectors, scorer)
    if _has_long_queries(query_terms):
        first_pass = scores_in_tiles(
            postings, query_terms, depth=math.ceil(2 * limit / page_parts(postings))
        )
        return select_top_hits(
            scores_in_tiles(
                postings,
                query_terms,
                materialize(_kth_score_thresholds(first_pass, limit)),
                limit,
            ),
            limit,
        )
    partial_scores = score_hits(
        materialize(build_champion_lists(postings, limit, _PRECOMPUTED)),
        query_terms,
        _PRECOMPUTED,
    )
    candidates = _find_threshold_candidates(
        postings,
        query_terms,
        _kth_score_thresholds(partial_scores, limit),
        limit * _COMMON_PAGES_PER_PLACE,
    )
    return select_top_hits(_score_candidates(candidates, postings, query_terms), limit)


def _has_long_queries(query_terms: DataFrame) -> bool:
    return (
        row_count(query_terms)
        > _MAX_PRUNED_WORDS * query_terms.select("query_id").distinct().count()
    )


def _kth_score_thresholds(scores: DataFrame, limit: int) -> DataFrame:
    """Return the score at rank `limit` as the threshold (`floor`) for each query with at least that many hits."""
    return (
        select_top_hits(scores, limit)
        .filter(col("rank") == limit)
        .select("query_id", col("score").alias("floor"))
    )


def _materialize_query_postings(
    weights: DataFrame, vectors: DataFrame, scorer: Scorer
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the query terms' postings with their `impact`, and the terms with their `factor`."""
    query_terms = materialize(
        vectors.select("query_id", "term", expr(scorer.factor).alias("factor"))
    )
    matched_weights = balanced_join(
        weights, query_terms.select("term").distinct(), "term", "left_semi"
    )
    return (
        materialize(
            matched_weights.select(
                "term", "doc_id", expr(scorer.impact).alias("impact")
            )
        ),
        query_terms,
    )


def _find_threshold_candidates(
    postings: DataFrame,
    query_terms: DataFrame,
    thresholds: DataFrame,
    max_rare_doc_freq: int,
) -> DataFrame:
    """Return a superset of the pages whose score meets their query's threshold (`floor`).

    A term is common if it occurs in more than `max_rare_doc_freq` pages. A page with none of the query's rare
    terms can meet the threshold only if one of its `c` common terms contributes at least `floor / c`. A common term
    therefore needs only its postings above that cutoff, found by an equi-join on term and log-scale impact bucket.
    """
    term_stats = postings.groupBy("term").agg(
        (count("*") > max_rare_doc_freq).alias("common"),
        F.min("impact").alias("weakest"),
        F.max("impact").alias("strongest"),
    )

    common_term_count = count_if("common").over(Window.partitionBy("query_id"))
    required_impact = when(
        col("common"),
        try_divide(col("floor") - TIE_MARGIN, common_term_count * col("factor")),
    )
    query_buckets = (
        balanced_join(query_terms, term_stats, "term")
        .join(thresholds, "query_id", "left")
        .withColumn("cut", greatest("weakest", required_impact))
        .filter("cut <= strongest")
        .select(
            "query_id",
            "term",
            "cut",
            explode(sequence(_impact_bucket("cut"), _impact_bucket("strongest"))).alias(
                "level"
            ),
        )
    )
    candidates = balanced_join(
        postings.withColumn("level", _impact_bucket("impact")),
        query_buckets,
        ["term", "level"],
    )
    return candidates.filter("impact >= cut")


def _score_candidates(
    candidates: DataFrame,
    weights: DataFrame,
    vectors: DataFrame,
    scorer: Scorer = _PRECOMPUTED,
) -> DataFrame:
    """Score each distinct `(query_id, doc_id)` candidate over all of the query's terms."""
    return sum_scores(
        match_pairs(
            candidates.select("query_id", "doc_id").distinct(), weights, vectors
        ),
        scorer,
    )


def _impact_bucket(impact: Column | str) -> Column:
    return floor(log2(greatest(impact, lit(_LOWEST_IMPACT))) * _LEVELS_PER_DOUBLING)
