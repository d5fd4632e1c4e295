"""Deterministic sort keys for floating-point results.

Distributed sums add values in a nondeterministic order, so their low-order bits can vary between runs.
Values are therefore rounded before comparison, and ties are broken by id or term.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

SCORE_DECIMALS = 12
TOTAL_DECIMALS = 9
DISTANCE_DECIMALS = 15
# Scores that differ by more than this cannot tie after rounding.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


def round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero to match Spark. NumPy's own rounding is half-to-even."""
    scale = 10.0**decimals
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale


def highest(
    value: Column | str, then: Column | str, decimals: int = SCORE_DECIMALS
) -> list[Column]:
    """Return sort keys for rounded `value` descending, breaking ties by `then` ascending."""
    return [F.round(value, decimals).desc(), asc(then)]


def hit_sort_order() -> list[Column]:
    """Return sort keys for search hits: highest `score` first, breaking ties by `doc_id`."""
    return highest("score", then="doc_id")


def centroid_sort_order() -> list[Column]:
    """Return sort keys for a page's centroids: nearest first, breaking ties by `cluster_id`."""
    return [F.round("distance", DISTANCE_DECIMALS).asc(), asc("cluster_id")]
