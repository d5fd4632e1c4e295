"""Intermediate results of the first k-means iteration, for explaining how hits are clustered."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagesift.clustering import steps
from pagesift.clustering.hits import (
    Iteration,
    distances_to_centroids,
    run_kmeans_iteration,
)
from pagesift.clustering.options import DEFAULT_OPTIONS
from pagesift.clustering.steps import CLUSTER_KEY, HIT_KEY
from pagesift.operators.coded_pages import EncodedPages
from pagesift.operators.hit_counts import count_hits
from pagesift.operators.indexing import index_pages, page_terms
from pagesift.operators.joins import prefilter_by_keys
from pagesift.operators.queries import query_vectors
from pagesift.operators.retrieval import find_hits, find_hits_in_cells
from pagesift.sources.scratch import materialize
from pagesift.sources.tables import read_pages, read_queries


class _FirstIteration:
    """Lazily built intermediate DataFrames of the first k-means iteration for `search_queries`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.index = index = index_pages(read_pages(spark, data_dir), by_page=True)
        self.weights = index.weights
        self.vocabulary = index.vocabulary
        self.hits = materialize(
            find_hits_in_cells(index.cells, read_queries(spark, data_dir))
        )

    @cached_property
    def vectors(self) -> DataFrame:
        return steps.join_hit_vectors(self.hits, self.weights)

    @cached_property
    def pages(self) -> EncodedPages:
        return EncodedPages(self.index.weights_of(self.hits), self.vocabulary)

    @cached_property
    def centres(self) -> DataFrame:
        return materialize(
            steps.init_centroids(steps.sample_seeds(self.hits), self.pages)
        )

    @cached_property
    def step(self) -> Iteration:
        return run_kmeans_iteration(self.hits, self.pages, self.centres)


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's hit count and its chosen number of clusters, `k`."""
    queries = read_queries(spark, data_dir)
    vectors = query_vectors(queries)
    postings = materialize(
        prefilter_by_keys(page_terms(read_pages(spark, data_dir)), vectors, "term")
    )
    hit_counts = (
        queries.select("query_id")
        .join(count_hits(postings, vectors), "query_id", "left")
        .fillna(0)
    )
    return hit_counts.withColumn("k", DEFAULT_OPTIONS.cluster_count(col("hit_count")))


def seed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic pseudo-random sample of hits used to seed each query's clusters."""
    return steps.sample_seeds(
        find_hits(read_pages(spark, data_dir), read_queries(spark, data_dir))
    )


def hit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full TF-IDF vector of every hit."""
    return _FirstIteration(spark, data_dir).vectors.select(*HIT_KEY, "term", "weight")


def seed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial centroids, which are the vectors of the seed hits."""
    return _FirstIteration(spark, data_dir).centres


def centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each hit to every initial centroid it shares a term with, flagging the nearest."""
    iteration = _FirstIteration(spark, data_dir)
    distances = steps.flag_nearest_centroid(
        distances_to_centroids(iteration.hits, iteration.pages, iteration.centres)
    )
    return distances.select(
        *HIT_KEY, "cluster_id", "shared_terms", steps.denoised_distance(), "is_nearest"
    )


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial centroid that each hit is assigned to."""
    assignment = _FirstIteration(spark, data_dir).step.assignment()
    return assignment.select(*HIT_KEY, "cluster_id", steps.denoised_distance())


def member_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's vector with its initial cluster assignment."""
    return (
        _FirstIteration(spark, data_dir)
        .step.members()
        .select(*HIT_KEY, "cluster_id", "term", "weight")
    )


def cluster_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total weight of each term per initial cluster, which is used to choose labels."""
    return (
        _FirstIteration(spark, data_dir)
        .step.totals()
        .select(*CLUSTER_KEY, "term", "total_weight")
    )


def document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's label under the initial assignment, before the centroids are updated."""
    return _FirstIteration(spark, data_dir).step.labelled()


def centre_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first centroid update: each term's new `weight` and its initial `seed_weight`, if any."""
    return (
        _FirstIteration(spark, data_dir)
        .step.moves()
        .withColumnRenamed("earlier_weight", "seed_weight")
    )


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's centroids after one full iteration."""
    return _FirstIteration(spark, data_dir).step.centres()
