"""Search quality metrics: ranking agreement, relevance against rater judgments, and cluster purity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from pagesift.clustering.steps import CLUSTER_KEY, HIT_KEY
from pagesift.functions.ordering import SCORE_DECIMALS, highest
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import rank_rows, top_n_per_group
from pagesift.operators.scoring import Scorer
from pagesift.operators.top_hits import select_top_hits
from pagesift.sources.scratch import materialize

PAGE_SIZE = 10
MIN_RELEVANT_GAIN = 2


def compare_scorers(
    matches: DataFrame, first_scorer: Scorer, second_scorer: Scorer
) -> DataFrame:
    """Compute per-query rank agreement between two scorers, including top-10 overlap and Spearman correlation."""
    ranked = matches.groupBy(HIT_KEY).agg(
        F.sum(first_scorer.contribution()).alias("first_score"),
        F.sum(second_scorer.contribution()).alias("second_score"),
    )
    for side in ("first", "second"):
        ranked = rank_rows(
            ranked, ["query_id"], highest(f"{side}_score", then="doc_id")
        )
        ranked = ranked.withColumnRenamed("rank", f"{side}_rank")
    max_rank = greatest("first_rank", "second_rank")
    rank_diff = (col("first_rank") - col("second_rank")).cast("decimal(10, 0)")
    # Use decimals because the sum overflows a 64-bit integer at a few million hits.
    sum_squared_diffs = F.sum(rank_diff * rank_diff)
    n = count("*").cast("double")
    return ranked.groupBy("query_id").agg(
        count("*").alias("hit_count"),
        bool_or(max_rank == 1).alias("same_best"),
        count_if(max_rank <= PAGE_SIZE).cast("int").alias("top10_overlap"),
        sum_squared_diffs.cast("decimal(38, 0)").alias("rank_shift"),
        (1 - try_divide(6 * sum_squared_diffs.cast("double"), n * (n * n - 1))).alias(
            "spearman"
        ),
    )


def compare_first_pages(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return `old_rank` and `new_rank` for each hit on the first result page of either input.

    Ranks are computed by counting the hits that sort at or before each hit, which avoids sorting beyond the first page.
    """
    sides = {"old": materialize(old_scores), "new": materialize(new_scores)}
    top_keys = reduce(
        DataFrame.union,
        (select_top_hits(df, PAGE_SIZE).select(HIT_KEY) for df in sides.values()),
    ).distinct()
    sort_key = struct(
        (-F.round("score", SCORE_DECIMALS)).alias("score"), "doc_id"
    ).alias("order")
    tagged_dfs = (
        df.select(*HIT_KEY, sort_key, lit(side).alias("side"))
        for side, df in sides.items()
    )
    hits = reduce(DataFrame.union, tagged_dfs)
    top_hits = balanced_join(hits, top_keys, HIT_KEY).withColumnRenamed("order", "mark")
    pairs = balanced_join(hits.drop("doc_id"), top_hits, ["query_id", "side"]).filter(
        col("order") <= col("mark")
    )
    rank_cols = (
        F.sum(when(col("side") == side, 1)).cast("int").alias(f"{side}_rank")
        for side in sides
    )
    return pairs.groupBy(HIT_KEY).agg(*rank_cols)


def compute_relevance_gains(
    grades: DataFrame, queries: DataFrame, pages: DataFrame
) -> DataFrame:
    """Materialize the mean valid grade, as `gain`, for each graded pair whose query and page both exist."""
    gains = materialize(
        grades.filter("grade BETWEEN 0 AND 3")
        .groupBy(HIT_KEY)
        .agg(avg("grade").alias("gain"))
    )
    known_page_gains = balanced_join(pages.select("doc_id"), gains, "doc_id")
    return materialize(
        balanced_join(
            known_page_gains, queries.select("query_id"), "query_id", "left_semi"
        )
    )


def dcg() -> Column:
    """Return an aggregate expression for the discounted cumulative gain (DCG) of ranked rows."""
    return coalesce(F.sum(col("gain") / log2(col("rank") + 1)), lit(0.0))


def compute_ideal_dcg(gains: DataFrame) -> DataFrame:
    """Compute each query's `ideal` DCG from its highest gains in descending order."""
    top_gains = top_n_per_group(
        gains, ["query_id"], [desc("gain"), asc("doc_id")], PAGE_SIZE
    )
    return top_gains.groupBy("query_id").agg(dcg().alias("ideal"))


def evaluate_rankings(rankings: Mapping[str, DataFrame], gains: DataFrame) -> DataFrame:
    """Compute precision, reciprocal rank and nDCG of each named ranking, for every query in `gains`."""
    tagged_dfs = (
        hits.select(*HIT_KEY, "rank", lit(name).alias("scorer"))
        for name, hits in rankings.items()
    )
    is_relevant = col("gain") >= MIN_RELEVANT_GAIN
    metrics = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(col("rank") <= PAGE_SIZE)
        .join(gains, HIT_KEY)
        .groupBy("query_id", "scorer")
        .agg(
            (count_if(is_relevant) / PAGE_SIZE).alias("precision_at_10"),
            (1 / F.min(when(is_relevant, col("rank")))).alias("reciprocal_rank"),
            dcg().alias("achieved"),
        )
    )
    return (
        compute_ideal_dcg(gains)
        .withColumn("scorer", explode(lit(list(rankings))))
        .join(metrics, ["query_id", "scorer"], "left")
        .fillna(0.0)
        .withColumn("ndcg_at_10", try_divide("achieved", "ideal"))
        .drop("achieved", "ideal")
    )


def compute_cluster_purity(assignments: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute per-query cluster purity against the editorial categories, along with a single-cluster baseline."""
    categories = pages.filter("category != ''").select("doc_id", "category")
    categorized_hits = balanced_join(
        categories, assignments.select(*HIT_KEY, "cluster_id"), "doc_id"
    )
    counts = materialize(
        categorized_hits.groupBy(*CLUSTER_KEY, "category").agg(count("*").alias("hits"))
    )
    cluster_stats = (
        counts.groupBy(CLUSTER_KEY)
        .agg(F.sum("hits").alias("hits"), F.max("hits").alias("agreeing"))
        .groupBy("query_id")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("agreeing").alias("agreeing"),
            count("*").alias("cluster_count"),
        )
    )
    majority_counts = (
        counts.groupBy("query_id", "category")
        .agg(F.sum("hits").alias("hits"))
        .groupBy("query_id")
        .agg(F.max("hits").alias("commonest"))
    )
    return cluster_stats.join(majority_counts, "query_id").selectExpr(
        "query_id",
        "hits AS judged_hits",
        "cluster_count",
        "agreeing / hits AS purity",
        "commonest / hits AS baseline",
    )
