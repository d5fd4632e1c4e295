"""Configuration for sparse k-means."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, lit

# If `k` is not set, use one cluster per 25 hits, with a minimum of 4.
MIN_CLUSTERS = 4
HITS_PER_CLUSTER = 25


@dataclass(frozen=True)
class KMeansOptions:
    """Options for clustering and labelling hits.

    `seed` controls centroid initialization. `report_convergence` adds `iterations_run` and `converged`
    to the result. `clean_labels` excludes noise terms from labels, and `keep_unassigned` returns
    unassigned hits with a null `cluster_id` instead of dropping them.
    """

    k: int | None = None
    iterations: int = 3
    seed: int = 42
    report_convergence: bool = False
    clean_labels: bool = False
    keep_unassigned: bool = False

    def __post_init__(self):
        if self.iterations < 0 or (self.k is not None and self.k < 1):
            raise ValueError("k must be positive and iterations must not be negative")

    def cluster_count(self, hit_count: Column) -> Column:
        """Return the requested number of clusters, which may exceed the number of hits."""
        if self.k is not None:
            return lit(self.k).cast("long")
        return greatest(lit(MIN_CLUSTERS), floor(hit_count / HITS_PER_CLUSTER))


DEFAULT_OPTIONS = KMeansOptions()
