"""Term reports: page and category keywords, monthly trending terms and related terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    log10,
    octet_length,
    size,
    split,
    transform,
    when,
)

from pagesift.functions.fields import parse_date_parts, null_to_empty
from pagesift.functions.ordering import TOTAL_DECIMALS, highest
from pagesift.functions.text import is_meaningful, words
from pagesift.operators.blocks import choose_block_count
from pagesift.operators.indexing import Vocabulary, page_cells, page_terms, with_idf
from pagesift.operators.joins import balanced_join
from pagesift.operators.partitioning import reducing_in, spread
from pagesift.operators.ranks import top_n_per_group
from pagesift.sources.scratch import materialize

# Estimate of five letters plus a space. Only used to size tasks without tokenizing the text.
_BYTES_PER_WORD = 6


def extract_page_keywords(weights: DataFrame, limit: int = 5) -> DataFrame:
    """Return each page's highest-weighted meaningful terms as `(doc_id, term, weight, rank)`."""
    meaningful_terms = weights.filter(is_meaningful("term")).select(
        "doc_id", "term", "weight"
    )
    return top_n_per_group(
        meaningful_terms, ["doc_id"], highest("weight", then="term"), limit
    )


def extract_category_keywords(pages: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's top meaningful terms as `(category, term, total_weight, page_count, rank)`.

    A term's IDF is constant across pages, so it is applied after aggregation and the TF-IDF matrix is never
    materialized.
    """
    tf_sums = materialize(
        page_cells(pages.withColumn("category", null_to_empty("category")), "category")
        .filter(is_meaningful("term"))
        .groupBy("category", "term")
        .agg(
            F.sum(col("tf") / col("word_count")).alias("share"),
            count("*").alias("page_count"),
        )
    )
    totals = _build_vocabulary_from_counts(tf_sums, pages.count()).attach(tf_sums)
    totals = totals.selectExpr(
        "category", "term", "share * idf AS total_weight", "page_count"
    )
    return top_n_per_group(
        totals, ["category"], highest("total_weight", "term", TOTAL_DECIMALS), limit
    )


def find_trending_terms(pages: DataFrame, limit: int = 20) -> DataFrame:
    """Return each month's top trending terms as `(year, month, term, page_count, lift, trend, rank)`.

    `lift` is the ratio of a term's share of the month's pages to its share of all dated pages, and
    `trend` is `page_count * log10(lift)`.
    """
    month_cols = ["year", "month"]
    dated_pages = pages.withColumns(parse_date_parts("pub_date")).filter(
        "year IS NOT NULL AND month BETWEEN 1 AND 12"
    )
    pages_per_month = materialize(
        dated_pages.groupBy(month_cols).agg(count("*").alias("month_pages"))
    )
    dated_page_count = pages_per_month.agg(F.sum("month_pages")).first()[0] or 0
    terms = page_terms(dated_pages, *month_cols).filter(is_meaningful("term"))
    counts = materialize(
        terms.groupBy(*month_cols, "term").agg(count("*").alias("page_count"))
    )
    trends = (
        _build_vocabulary_from_counts(counts, dated_page_count)
        .attach(balanced_join(counts, pages_per_month, month_cols))
        .withColumn(
            "lift",
            (col("page_count") / col("month_pages")) / (col("df") / dated_page_count),
        )
        .filter("lift > 1")
        .selectExpr(
            *month_cols,
            "term",
            "page_count",
            "lift",
            "page_count * log10(lift) AS trend",
        )
    )
    return top_n_per_group(
        trends, month_cols, highest("trend", "term", TOTAL_DECIMALS), limit
    )


def _build_vocabulary_from_counts(
    group_counts: DataFrame, page_count: int
) -> Vocabulary:
    """Build a vocabulary from per-group document frequencies. The groups must be disjoint."""
    doc_frequencies = group_counts.groupBy("term").agg(F.sum("page_count").alias("df"))
    return Vocabulary(materialize(with_idf(doc_frequencies, page_count)))


def count_cooccurrences(
    pages: DataFrame, max_distance: int = 3, min_count: int = 1, totals: bool = False
) -> DataFrame:
    """Count pairs of different meaningful terms at most `max_distance` words apart: `(term, related_term, pair_count)`.

    Each pair is counted once, in sorted order, and then emitted in both directions. Most pairs are rare, so a task's
    aggregation hash table is many times larger than its input. The task count therefore scales with the text size.

    Pairs seen fewer than `min_count` times are dropped. With `totals`, each term also gets a row with a null
    `related_term` that sums all its pairs, including the dropped ones.
    """
    spark = pages.sparkSession
    text_bytes = pages.agg(F.sum(octet_length("body"))).first()[0] or 0
    num_partitions = choose_block_count(spark, text_bytes // _BYTES_PER_WORD)
    partitioned_pages = spread(pages)
    if num_partitions > spark.sparkContext.defaultParallelism:
        partitioned_pages = partitioned_pages.repartition(
            num_partitions, "doc_id", "body"
        )

    masked_words = transform(
        words("body"), lambda word: when(is_meaningful(word), word)
    )
    lead_cols = [f"after_{offset}" for offset in range(1, max_distance + 1)]
    shifted_terms = [
        F.slice("term", offset + 1, size("term")).alias(name)
        for offset, name in enumerate(lead_cols, start=1)
    ]
    # Words never contain spaces, so one compact grouping key can encode either a pair or a single term.
    pair_key = concat_ws(" ", least("term", "other"), greatest("term", "other"))
    group_key = explode(array(pair_key, "term", "other")) if totals else pair_key
    counts = (
        partitioned_pages.select(masked_words.alias("term"))
        .select(inline(arrays_zip("term", *shifted_terms)))
        .select("term", explode(array(*lead_cols)).alias("other"))
        .filter("term != other")
        .select(group_key.alias("key"))
        .groupBy("key")
        .agg(count("*").alias("pair_count"))
        .filter((col("pair_count") >= min_count) | ~col("key").contains(" "))
        .select(split("key", " ").alias("terms"), "pair_count")
        .selectExpr("terms[0] AS term", "get(terms, 1) AS related_term", "pair_count")
    )
    with reducing_in(spark, num_partitions):
        pairs = materialize(counts)
    reversed_pairs = pairs.selectExpr(
        "related_term AS term", "term AS related_term", "pair_count"
    )
    return pairs.unionByName(reversed_pairs.filter("term IS NOT NULL"))


def compute_pmi(
    pair_counts: DataFrame, min_count: int, totals: DataFrame | None = None
) -> DataFrame:
    """Return the pairs seen at least `min_count` times that have a positive base-10 `pmi`.

    `totals` holds each term's marginal `pair_count`. If omitted, it is computed from `pair_counts`.
    """
    if totals is None:
        totals = pair_counts.groupBy("term").agg(
            F.sum("pair_count").alias("pair_count")
        )
    marginals = materialize(
        totals.select("term", col("pair_count").cast("double").alias("mass"))
    )
    grand_total = marginals.agg(F.sum("mass")).first()[0] or 0.0
    frequent_pairs = balanced_join(
        pair_counts.filter(col("pair_count") >= min_count), marginals, "term"
    )
    # Pairs are symmetric, so swapping the term columns lets the same table supply the second marginal.
    swapped_pairs = frequent_pairs.selectExpr(
        "related_term AS term",
        "term AS related_term",
        "pair_count",
        "mass AS related_mass",
    )
    pmi = log10(col("pair_count") * grand_total / (col("mass") * col("related_mass")))
    scored_pairs = balanced_join(
        swapped_pairs, marginals, "term", costly=True
    ).withColumn("pmi", pmi)
    return scored_pairs.filter("pmi > 0").select(
        "term", "related_term", "pair_count", "pmi"
    )


def find_related_terms(
    pages: DataFrame, limit: int = 5, min_count: int = 5
) -> DataFrame:
    """Return each term's top co-occurring terms, ranked by pointwise mutual information (PMI)."""
    counts = count_cooccurrences(pages, min_count=min_count, totals=True)
    is_total = col("related_term").isNull()
    related_terms = compute_pmi(
        counts.filter(~is_total), min_count, counts.filter(is_total)
    )
    return top_n_per_group(
        related_terms, ["term"], highest("pmi", "related_term", TOTAL_DECIMALS), limit
    )
