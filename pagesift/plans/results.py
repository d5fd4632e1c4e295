"""Plans for user-facing search results, including end-to-end search from raw files to labelled snippets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pagesift.clustering.hits import rank_and_cluster_queries
from pagesift.functions import fields
from pagesift.jobs.indexer import index_corpus
from pagesift.jobs.searcher import search_corpus
from pagesift.maintenance.page_store import PageStore
from pagesift.operators.indexing import index_pages
from pagesift.operators.overlap import alongside
from pagesift.operators.presentation import (
    count_facets,
    fetch_pages,
    locate_keywords,
    format_hits,
)
from pagesift.operators.retrieval import top_hits_collapsed_by_site, find_hits
from pagesift.serving.corpus import open_corpus
from pagesift.serving.directory import Directory, fetch_records, write_corpus_directory
from pagesift.serving.index import get_corpus_directory_path
from pagesift.sources.result_lines import read_result_lines, write_result_lines
from pagesift.sources.scratch import materialize, new_scratch_path
from pagesift.sources.tables import (
    select_with_search_id,
    read_pages,
    read_queries,
    read_saved_searches,
    read_table,
    table_path,
)
from pagesift.sources.unpack import write_line_files


def search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the crawl files, then run each query against that index and return ranked, labelled hits with snippets."""
    work_dir = work_dir or new_scratch_path(spark, "index")
    index_paths = (f"{work_dir}/weights", f"{work_dir}/norms")
    corpus_path = write_line_files(read_table(spark, data_dir, "corpus_lines"))
    index_corpus(spark, corpus_path, *index_paths, f"{work_dir}/quarantine")
    results = search_corpus(
        spark, corpus_path, *index_paths, read_queries(spark, data_dir)
    )
    return results.withColumn("rank", col("rank").cast("int")).drop("in_corpus")


def search_changed_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and index `web_pages`, merge the change feed into the store only, and search the stale index.

    Ranks and clusters reflect the pages as indexed. Each hit shows its current record, or is flagged as deleted.
    Reruns with the same `work_dir` skip indexing if the change feed has already been merged.
    """
    work_dir = work_dir or new_scratch_path(spark, "site")
    store = PageStore(spark, f"{work_dir}/pages")
    index_paths = (f"{work_dir}/weights", f"{work_dir}/norms")
    store.create(read_pages(spark, data_dir))
    if len(store.journal.history()) == 1:
        index_corpus(spark, store.path, *index_paths, lookup=False)
        write_corpus_directory(
            open_corpus(spark, store.path), get_corpus_directory_path(index_paths[0])
        )
    store.merge_in_batches(read_table(spark, data_dir, "page_changes"), batches=1)
    return search_corpus(spark, store.path, *index_paths, read_queries(spark, data_dir))


def results_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the results of `search` as pipe-delimited lines, and read them back."""
    work_dir = work_dir or new_scratch_path(spark, "search")
    write_result_lines(search(spark, data_dir, work_dir), f"{work_dir}/results")
    return read_result_lines(spark, f"{work_dir}/results")


def results_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Search `web_pages`, write each labelled hit as a pipe-delimited line, and read the lines back."""
    work_dir = work_dir or new_scratch_path(spark, "results")
    pages = read_pages(spark, data_dir)
    queries = read_queries(spark, data_dir)
    clustered_hits = rank_and_cluster_queries(index_pages(pages).weights, queries)
    write_result_lines(format_hits(clustered_hits, pages, queries), work_dir)
    return read_result_lines(spark, work_dir)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's `pub_date` string into year, month and day."""
    return (
        read_pages(spark, data_dir)
        .withColumns(fields.parse_date_parts("pub_date"))
        .select("doc_id", *fields.DATE_PARTS)
    )


def fetch_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fetch the stored record for each query hit, reading only the `web_pages` files that contain a hit.

    Reruns with the same `work_dir` update the corpus directory only for files that have changed.
    """
    work_dir = work_dir or new_scratch_path(spark, "directory")
    corpus = open_corpus(spark, table_path(data_dir, "web_pages"))
    with alongside(spark, lambda: write_corpus_directory(corpus, work_dir)):
        hits = materialize(
            find_hits(read_pages(spark, data_dir), read_queries(spark, data_dir))
        )
    records = fetch_pages(
        hits,
        materialize(fetch_records(corpus, hits, Directory.latest(spark, work_dir))),
    )
    return records.select("query_id", "doc_id", "title", "url", "pub_date", "body")


def keyword_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query term's first position and context window in each hit, for highlighting."""
    return locate_keywords(read_pages(spark, data_dir), read_queries(spark, data_dir))


def snippet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token positions in each hit's snippet, after merging and truncating its context windows."""
    return _build_formatted_hits(spark, data_dir).select(
        "query_id", "doc_id", "positions"
    )


def snippet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword-in-context snippet for each hit."""
    snippet_word_count = size("positions").alias("kept_words")
    return _build_formatted_hits(spark, data_dir).select(
        "query_id", "doc_id", snippet_word_count, "snippet"
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's hits by category, year and site."""
    facets = count_facets(
        read_pages(spark, data_dir), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(facets, "facet", "facet_value", "hit_count")


def search_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of results for each saved search, collapsed to one hit per site."""
    pages = read_pages(spark, data_dir)
    searches = read_saved_searches(spark, data_dir)
    formatted_hits = format_hits(
        top_hits_collapsed_by_site(pages, searches), pages, searches
    )
    return select_with_search_id(
        formatted_hits,
        "doc_id",
        "rank",
        "score",
        "site",
        "site_hits",
        "title",
        "url",
        "snippet",
    )


def _build_formatted_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_pages(spark, data_dir)
    queries = read_queries(spark, data_dir)
    return format_hits(find_hits(pages, queries), pages, queries)
