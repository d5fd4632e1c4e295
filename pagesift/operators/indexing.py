"""Build the sparse TF-IDF matrix from page bodies.

    weight  = (occurrences / words in the body) * log10(pages / pages containing the term)
    norm_sq = the page's sum of squared occurrence counts

Per-page statistics are computed within the page's row, with no shuffle, and are denormalized onto
each of its matrix cells. Only the document frequencies need an aggregation.
"""

from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline_outer,
    lit,
    log10,
    log2,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from pagesift.functions.text import distinct_words, has_words, word_counts, words
from pagesift.operators.joins import (
    balanced_join,
    prepare_lookup_side,
    prefilter_by_keys,
)
from pagesift.operators.partitioning import spread
from pagesift.settings import get_broadcast_threshold, rows_per_task
from pagesift.sources.scratch import (
    is_broadcastable,
    materialize,
    row_count,
    register_projection,
)
from pagesift.sources.sizes import MAX_EXPANSION, size_metrics

# Maximum number of terms for which raw bodies are prefiltered by substring match before tokenization.
MAX_SCANNED_TERMS = 16
# A posting segment covers 2**SEGMENT_BITS consecutive ids, which bounds its length.
SEGMENT_BITS = 20

_COUNTED_COLUMNS = ("doc_id", "word_count", "norm_sq", "counts")


def tokens(pages: DataFrame) -> DataFrame:
    """Tokenize pages into one row per word occurrence: `(doc_id, word_count, position, term)`."""
    tokenized = (
        spread(pages)
        .select("doc_id", words("body").alias("words"))
        .withColumn("word_count", size("words"))
    )
    # The outer variant stops Spark from tokenizing every body a second time to check for an empty array.
    occurrences = posexplode_outer("words").alias("position", "term")
    return tokenized.select("doc_id", "word_count", occurrences).filter(
        "term IS NOT NULL"
    )


def page_terms(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per page and distinct word: `(doc_id, *extra_cols, term)`."""
    return spread(pages).select(
        "doc_id", *extra_cols, explode(distinct_words("body")).alias("term")
    )


def count_words(pages: DataFrame) -> DataFrame:
    """Add each page's `counts` as `array<struct<term, tf>>`, its `word_count` and its `norm_sq`."""
    counted = pages.withColumn("counts", word_counts("body"))
    zero = lit(0).cast("long")
    return counted.withColumns(
        {
            "word_count": aggregate("counts.tf", zero, lambda acc, tf: acc + tf),
            "norm_sq": aggregate("counts.tf", zero, lambda acc, tf: acc + tf * tf).cast(
                "double"
            ),
        }
    )


def explode_cells(counted: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode per-page term counts into matrix cells: `(doc_id, word_count, norm_sq, *extra_cols, term, tf)`."""
    return counted.select(
        "doc_id", "word_count", "norm_sq", *extra_cols, inline_outer("counts")
    ).filter("term IS NOT NULL")


def page_cells(
    pages: DataFrame, *extra_cols: str, counted: DataFrame | None = None
) -> DataFrame:
    """Return the matrix cells of raw pages, including the page columns named in `extra_cols`.

    Pass `counted` to reuse precomputed term counts.
    """
    return explode_cells(
        count_words(spread(pages)) if counted is None else counted, *extra_cols
    )


def page_norms(pages: DataFrame) -> DataFrame:
    """Return `(doc_id, word_count, term_count, norm_sq)` for every page that has words."""
    counted = count_words(spread(pages.filter(has_words("body"))))
    return counted.select(
        "doc_id",
        "word_count",
        size("counts").cast("long").alias("term_count"),
        "norm_sq",
    )


def term_frequencies(cells: DataFrame) -> DataFrame:
    """Compute each term's document frequency (`df`) and total `occurrences`."""
    return cells.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("occurrences")
    )


def with_idf(frequencies: DataFrame, page_count: int) -> DataFrame:
    """Add the unsmoothed, base-10 `idf`. A term found in every page gets 0."""
    return frequencies.withColumn("idf", log10(lit(page_count) / col("df")))


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table with one row per `term`, holding its `df` and other statistics such as `idf`."""

    terms: DataFrame

    @cached_property
    def cell_count(self) -> int:
        """The total number of matrix cells for these terms."""
        return self.terms.agg(F.sum("df")).first()[0] or 0

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join the term statistics to each row on `term`, dropping unknown terms.

        For a large vocabulary, only the common terms are broadcast. They account for most rows and all
        the hot keys, so the remaining shuffle is small and evenly distributed.
        """
        if is_broadcastable(self.terms):
            return rows.join(broadcast(self.terms), "term")
        common_terms = broadcast(self.terms.filter(col("df") > self._largest_rare_df))
        remaining_rows = rows.join(common_terms, "term", "left_anti")
        if self._largest_rare_df > rows_per_task(rows.sparkSession):
            rare_matches = balanced_join(remaining_rows, self.terms, "term")
        else:
            rare_matches = remaining_rows.join(prepare_lookup_side(self.terms), "term")
        return rows.join(common_terms, "term").unionByName(rare_matches)

    @cached_property
    def _largest_rare_df(self) -> int:
        """The document frequency above which all terms fit in one broadcast, based on measured row sizes."""
        by_log_df = self.terms.groupBy(floor(log2("df")))
        histogram = by_log_df.agg(
            F.max("df").alias("df"), *size_metrics(self.terms.schema)
        )
        remaining_bytes = MAX_EXPANSION * get_broadcast_threshold(
            self.terms.sparkSession
        )
        for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.df):
            remaining_bytes -= bucket.decoded_bytes
            if remaining_bytes < 0:
                return bucket.df
        return 0

    def weigh(self, cells: DataFrame) -> DataFrame:
        """Add the term statistics and the TF-IDF `weight` to matrix cells."""
        return self.attach(cells).withColumn(
            "weight", col("tf") / col("word_count") * col("idf")
        )


@dataclass(frozen=True)
class Index:
    """The raw term counts of a corpus and its page count, including pages with no words.

    If the index is stored by page, `cells` is exploded from the per-page rows in `counted`.
    """

    cells: DataFrame
    vocabulary: Vocabulary
    page_count: int
    counted: DataFrame | None = None

    @classmethod
    def of(
        cls, cells: DataFrame, page_count: int, frequencies: DataFrame | None = None
    ) -> "Index":
        """Build an index from materialized cells, computing the term `frequencies` if they are not provided."""
        frequencies = materialize(
            term_frequencies(cells) if frequencies is None else frequencies
        )
        return cls(
            cells,
            Vocabulary(
                register_projection(frequencies, with_idf(frequencies, page_count))
            ),
            page_count,
        )

    @cached_property
    def weights(self) -> DataFrame:
        """Every cell with its term statistics and its `weight`."""
        return self.vocabulary.weigh(self.cells)

    def weights_of(self, doc_ids: DataFrame) -> DataFrame:
        """Return `weights` for a superset of `doc_ids`. An index stored by page is filtered before it is exploded."""
        if self.counted is None:
            return prefilter_by_keys(self.weights, doc_ids, "doc_id")
        extra_cols = self.counted.drop(*_COUNTED_COLUMNS).columns
        return self.vocabulary.weigh(
            explode_cells(
                prefilter_by_keys(self.counted, doc_ids, "doc_id"), *extra_cols
            )
        )

    @cached_property
    def norms(self) -> DataFrame:
        """`(doc_id, norm_sq)` for every page that has words."""
        return self.cells.select("doc_id", "norm_sq").distinct()

    @cached_property
    def _lengths(self) -> DataFrame:
        l2_norm = sqrt(F.sum(col("weight") * col("weight"))).alias("length")
        return prepare_lookup_side(self.weights.groupBy("doc_id").agg(l2_norm))

    def at_unit_length(self, weights: DataFrame) -> DataFrame:
        """Normalize a subset of the `weights` by the L2 norm of each page's full vector."""
        normalized = coalesce(try_divide("weight", "length"), lit(0.0)).alias("weight")
        return weights.join(self._lengths, "doc_id").select(
            "doc_id", "term", normalized
        )


def index_pages(
    pages: DataFrame,
    *extra_cols: str,
    only: DataFrame | None = None,
    by_page: bool = False
) -> Index:
    """Index the bodies of `pages`, including the page columns named in `extra_cols`.

    If only some terms will be looked up, pass them as `only`, a table with a `term` column. Other cells are
    then filtered out as the pages are read, provided that the table can be broadcast.

    A full index can instead be stored `by_page`, one row per page, which suits jobs that read all terms of a page.
    The pages are then read once, and `Index.weights_of` filters pages instead of individual cells.
    """
    if only is None and by_page:
        counted = materialize(
            count_words(spread(pages)).select(*_COUNTED_COLUMNS, *extra_cols)
        )
        return replace(
            Index.of(
                page_cells(pages, *extra_cols, counted=counted), row_count(counted)
            ),
            counted=counted,
        )
    if only is None:
        return Index.of(materialize(page_cells(pages, *extra_cols)), pages.count())
    only = materialize(only)
    return Index.of(
        materialize(
            prefilter_by_keys(
                page_cells(_prefilter_by_terms(pages, only), *extra_cols), only, "term"
            )
        ),
        pages.count(),
    )


def _prefilter_by_terms(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a superset of the pages that contain any `term` in `terms`."""
    if row_count(terms) > MAX_SCANNED_TERMS:
        return pages
    return pages.filter(
        reduce(
            or_, (col("body").contains(row.term) for row in terms.collect()), lit(False)
        )
    )


def corpus_totals(pages: DataFrame) -> DataFrame:
    """Return one row with exact counts of pages, pages with words, words, distinct terms and matrix cells."""
    cells = spread(pages).select(
        posexplode_outer(word_counts("body")).alias("place", "cell")
    )
    # Count each page once, at its first cell. Pages with no words are grouped under the null term.
    term_stats = cells.groupBy("cell.term").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("pages"),
        count_if(col("place") == 0).alias("indexed"),
        F.sum("cell.tf").alias("words"),
        count("place").alias("cells"),
    )
    return term_stats.agg(
        F.sum("pages").alias("page_count"),
        F.sum("indexed").alias("indexed_pages"),
        F.sum("words").alias("word_count"),
        count("term").alias("term_count"),
        F.sum("cells").alias("cell_count"),
    ).fillna(0)


def posting_segments(cells: DataFrame, segment_bits: int = SEGMENT_BITS) -> DataFrame:
    """Build the inverted index as `(term, segment, doc_ids)`, with one sorted list per term and id range."""
    segment = shiftright("doc_id", segment_bits).alias("segment")
    return cells.groupBy("term", segment).agg(
        sort_array(collect_list("doc_id")).alias("doc_ids")
    )


def posting_lists(segments: DataFrame) -> DataFrame:
    """Merge each term's segments into one ascending posting list, for consumers that need one line per term.

    The ids were sorted in parallel and are only concatenated here. A list must still fit in one row,
    about 100 million ids; beyond that, export the segments themselves.
    """
    sorted_segments = sort_array(collect_list(struct("segment", "doc_ids")))
    return segments.groupBy("term").agg(
        flatten(sorted_segments["doc_ids"]).alias("doc_ids")
    )
