"""Jobs that run queries against a stored index. They can be rerun without reindexing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pagesift.clustering.hits import rank_and_cluster
from pagesift.clustering.options import DEFAULT_OPTIONS, KMeansOptions
from pagesift.clustering.steps import HIT_KEY
from pagesift.functions.fields import DATE_PARTS
from pagesift.functions.snippets import DEFAULT_STYLE, SnippetStyle
from pagesift.operators.overlap import alongside
from pagesift.operators.presentation import format_hits_with_keywords, with_keywords
from pagesift.operators.queries import (
    apply_to_distinct_queries,
    query_vectors,
    single_query,
)
from pagesift.operators.scoring import COSINE, Scorer, rank_hits, score_hits
from pagesift.operators.top_hits import top_hits
from pagesift.serving.corpus import Corpus, open_corpus
from pagesift.serving.directory import Directory, check_corpus_unchanged, fetch_records
from pagesift.serving.index import (
    FullScanIndex,
    StoredIndex,
    get_corpus_directory_path,
    open_index,
)
from pagesift.sources.archive import read_archive
from pagesift.sources.index_files import IndexFiles
from pagesift.sources.reporting import quarantine
from pagesift.sources.scratch import materialize

RESULT_COLUMNS = (
    *HIT_KEY,
    "rank",
    "score",
    "in_corpus",
    "title",
    "url",
    *DATE_PARTS,
    "cluster_id",
    "label",
    "snippet",
)


def search_corpus(
    spark: SparkSession,
    corpus_path: str,
    weights_path: str,
    norms_path: str,
    queries: DataFrame | str,
    options: KMeansOptions = DEFAULT_OPTIONS,
    style: SnippetStyle = DEFAULT_STYLE,
    require_unchanged: bool = False,
) -> DataFrame:
    """Run the full search pipeline for a table of queries or one query string, returning `RESULT_COLUMNS`.

    Hits, ranks and clusters come from the weights and norms files. Titles, dates and snippets come from
    the current corpus, so corrections appear without reindexing. A deleted page keeps its row, with
    `in_corpus` false and its record fields null.

    A missing corpus or index file raises `FileNotFoundError`. If the corpus has changed since it was indexed
    or last refreshed, the change is logged, or `CorpusChangedError` is raised if `require_unchanged` is set.
    """
    corpus = open_corpus(spark, corpus_path)
    directory = Directory.latest(spark, get_corpus_directory_path(weights_path))
    with alongside(
        spark, lambda: check_corpus_unchanged(corpus, directory, require_unchanged)
    ):
        index = open_index(spark, weights_path, norms_path)
    return _search(
        index, corpus, directory, _to_queries_df(spark, queries), options, style
    )


def search_archive(
    spark: SparkSession,
    corpus_path: str,
    weights_path: str,
    norms_path: str,
    queries: DataFrame | str,
    quarantine_path: str,
    options: KMeansOptions = DEFAULT_OPTIONS,
    style: SnippetStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Like `search_corpus`, but read legacy unquoted index files directly and quarantine malformed lines."""
    corpus = open_corpus(spark, corpus_path)
    archive = read_archive(spark, weights_path, norms_path)
    with alongside(spark, lambda: quarantine(archive.rejected(), quarantine_path)):
        weights, norms = archive.index_files()
        index = FullScanIndex(
            IndexFiles(materialize(weights.sortWithinPartitions("doc_id")), norms)
        )
        return _search(
            index, corpus, None, _to_queries_df(spark, queries), options, style
        )


def rank_from_index(
    spark: SparkSession,
    weights_path: str,
    norms_path: str,
    queries: DataFrame | str,
    scorer: Scorer = COSINE,
    limit: int | None = None,
) -> DataFrame:
    """Rank all hits, or the top `limit` per query, using only the stored index."""
    return _rank_index_hits(
        open_index(spark, weights_path, norms_path),
        _to_queries_df(spark, queries),
        scorer,
        limit,
    )


def rank_from_archive(
    spark: SparkSession,
    weights_path: str,
    norms_path: str,
    queries: DataFrame | str,
    quarantine_path: str,
    scorer: Scorer = COSINE,
    limit: int | None = None,
) -> DataFrame:
    """Like `rank_from_index`, but read legacy unquoted index files and quarantine malformed lines."""
    archive = read_archive(spark, weights_path, norms_path)
    with alongside(spark, lambda: quarantine(archive.rejected(), quarantine_path)):
        return _rank_index_hits(
            FullScanIndex(archive.index_files()),
            _to_queries_df(spark, queries),
            scorer,
            limit,
        )


def _search(
    index: StoredIndex,
    corpus: Corpus,
    directory: Directory | None,
    queries: DataFrame,
    options: KMeansOptions,
    style: SnippetStyle,
) -> DataFrame:
    def run_queries(distinct_queries: DataFrame) -> DataFrame:
        vectors = query_vectors(distinct_queries)
        scores = materialize(score_hits(index.cells_of_terms(vectors), vectors))
        with alongside(
            corpus.spark, lambda: materialize(fetch_records(corpus, scores, directory))
        ) as records_future:
            clustered_hits = rank_and_cluster(
                scores, index.packed_pages(scores), options, rank_type="bigint"
            )
            hits = materialize(with_keywords(clustered_hits, distinct_queries))
        formatted_hits = format_hits_with_keywords(hits, records_future.result(), style)
        return formatted_hits.withColumn(
            "snippet", when(col("in_corpus"), col("snippet"))
        ).select(*RESULT_COLUMNS)

    return apply_to_distinct_queries(queries, run_queries)


def _rank_index_hits(
    index: StoredIndex, queries: DataFrame, scorer: Scorer, limit: int | None
) -> DataFrame:
    vectors = query_vectors(queries)
    cells = index.cells_of_terms(vectors)
    return (
        rank_hits(score_hits(cells, vectors, scorer))
        if limit is None
        else top_hits(cells, vectors, limit, scorer)
    )


def _to_queries_df(spark: SparkSession, queries: DataFrame | str) -> DataFrame:
    return single_query(spark, queries) if isinstance(queries, str) else queries
