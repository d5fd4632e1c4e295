"""Exact top-k inner product search using score histograms.

Candidates are split into blocks and bucketed once. Query blocks are streamed against each candidate block,
and each pair (a tile) is scored by matrix multiplication. The full score matrices are never shuffled. Each
pass sums the per-tile histograms and narrows every query's range to the bin containing its kth score, until
that score is known exactly. A final pass selects the candidates that meet this threshold.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from pagesift.llm.documents import deduplicate_by_key
from pagesift.operators.lanes import stream_cogroup
from pagesift.operators.partitioning import task_count
from pagesift.sources.scratch import (
    materialize,
    materialize_bucketed,
    release,
    row_count,
)

_MAX_SCORE = 2**62 - 1
_MAX_EXACT_DOUBLE = 2.0**52
_NO_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 20


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `(vec_id, vector)` with each component x of `embedding` quantized to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    are resolved by keeping the greatest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    quantized = embeddings.filter(is_finite).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return deduplicate_by_key(quantized, "vec_id")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's k highest inner products, or all if fewer exist.

    Both inputs are `(vec_id, vector)` as returned by `quantize`; other columns are ignored. Self-matches
    (equal ids) are excluded, and ties go to the smaller id. Shorter vectors are treated as zero-padded.
    The result is empty if either input is empty. A score that exceeds 62 bits raises an error.
    """
    candidates = materialize(candidates.select("vec_id", "vector"))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    max_norm = candidates.agg(F.max(norm)).first()[0] or 0.0
    bound = least(ceil(norm * max_norm * 1.000001), lit(_MAX_SCORE))
    # Invariant: a query's kth score lies in [low, high], and `wanted` is its descending rank within that range.
    state = [
        (-bound).alias("low"),
        bound.alias("high"),
        lit(k).cast("bigint").alias("wanted"),
    ]
    ranges = materialize(
        queries.select(col("vec_id").alias("query_id"), "vector", *state)
    )
    tiles = _TileGrid(candidates, row_count(ranges), block_rows)
    while not (unconverged := ranges.filter("low < high")).isEmpty():
        counts = tiles.apply(
            unconverged,
            partial(_top_histogram_bins, bins=bins),
            ("query_id", "bin", "count"),
        )
        prev_ranges = ranges
        ranges = materialize(_narrow_score_ranges(ranges, counts, bins))
        release(prev_ranges)
    top_scores = tiles.apply(
        ranges, _select_top_scores, ("query_id", "vec_id", "score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _TileGrid:
    """The grid of query blocks by candidate blocks."""

    def __init__(self, candidates: DataFrame, query_count: int, block_rows: int):
        spark = candidates.sparkSession
        self._height = max(1, math.ceil(query_count / block_rows))
        self._width = max(
            math.ceil(row_count(candidates) / block_rows),
            spark.sparkContext.defaultParallelism,
        )
        self._buckets = min(self._width, task_count(spark))
        candidate_blocks = candidates.withColumn(
            "column", self._one("vec_id", self._width)
        )
        self._candidates = materialize_bucketed(
            candidate_blocks, "column", self._buckets
        )

    @staticmethod
    def _one(key: str, block_count: int) -> Column:
        return pmod(xxhash64(key), lit(block_count)).cast("int")

    def apply(
        self, queries: DataFrame, reduce_scores: Callable, columns: tuple[str, ...]
    ) -> DataFrame:
        """Score every tile and reduce its score matrices to the bigint `columns` with `reduce_scores`."""

        def score_tiles(
            candidate_block: pa.Table, query_blocks: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            for query_block in query_blocks:
                results = [
                    reduce_scores(*batch)
                    for batch in _iter_score_batches(query_block, candidate_block)
                ]
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results)], names=columns
                )

        candidate_block_id = explode(sequence(lit(0), lit(self._width - 1)))
        replicated_queries = queries.withColumns(
            {"lane": self._one("query_id", self._height), "column": candidate_block_id}
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return stream_cogroup(
            self._candidates,
            "column",
            self._buckets,
            replicated_queries,
            score_tiles,
            schema,
        )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the search state, ascending candidate ids and score matrix for each batch of queries."""
    candidates = candidates.select(["vec_id", "vector"]).sort_by("vec_id")
    dim = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    vec_ids = candidates["vec_id"].to_numpy()
    right = _to_matrix(candidates, dim).T
    right_doubles = right.astype(np.float64)
    batch_size = max(1, _SCORES_PER_BATCH // max(len(vec_ids), 1024))
    max_abs_component = np.abs(right_doubles).max(initial=0)
    for start in range(0, queries.num_rows, batch_size):
        batch = queries.slice(start, batch_size)
        state = {
            name: batch[name].to_numpy()
            for name in ("query_id", "low", "high", "wanted")
        }
        left = _to_matrix(batch, dim)
        is_self_match = state["query_id"][:, None] == vec_ids
        float_scores = left.astype(np.float64) @ right_doubles
        if (
            np.abs(left.astype(np.float64)).sum(axis=1).max() * max_abs_component
            < _MAX_EXACT_DOUBLE
        ):
            scores = float_scores.astype(np.int64)
        elif np.abs(float_scores[~is_self_match]).max(initial=0) < _MAX_SCORE:
            scores = left @ right
        else:
            raise OverflowError(
                "An inner product exceeds 62 bits; quantize with a smaller scale."
            )
        scores[is_self_match] = _NO_SCORE
        yield state, vec_ids, scores


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _top_histogram_bins(
    state: dict, _: np.ndarray, scores: np.ndarray, bins: int
) -> list[np.ndarray]:
    """Compute each query's score histogram, pruning bins that this tile alone proves are below the kth score."""
    low, high = state["low"], state["high"]
    in_range = (scores >= low[:, None]) & (scores <= high[:, None])
    query_idx = np.repeat(np.arange(len(low)), in_range.sum(axis=1))
    flat_bin_idx = (
        query_idx * bins
        + (scores[in_range] - low[query_idx]) // ((high - low) // bins + 1)[query_idx]
    )
    counts = np.bincount(flat_bin_idx, minlength=len(low) * bins).reshape(-1, bins)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (count_above < state["wanted"][:, None])
    )
    return [state["query_id"][query_idx], bin_idx, counts[query_idx, bin_idx]]


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, bins: int) -> DataFrame:
    """Narrow each range to the lowest bin that has fewer than `wanted` scores above it."""
    histograms = counts.groupBy("query_id", "bin").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("query_id").orderBy(desc("bin"))
    ) - col("count")
    bins_by_query = histograms.withColumn("above", count_above).groupBy("query_id")
    bins_by_query = bins_by_query.agg(
        collect_list(struct("bin", "above")).alias("bins")
    )
    target_bin = array_min(
        F.filter("bins", lambda entry: entry["above"] < col("wanted"))
    )
    bin_width = expr(f"(high - low) div {bins} + 1")
    low = col("low") + coalesce(target_bin["bin"], lit(0)) * bin_width
    return ranges.join(bins_by_query, "query_id", "left").select(
        "query_id",
        "vector",
        low.alias("low"),
        least("high", low + bin_width - 1).alias("high"),
        (col("wanted") - coalesce(target_bin["above"], lit(0))).alias("wanted"),
    )


def _select_top_scores(
    state: dict, vec_ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select the scores above each query's kth score, plus up to `wanted` ties in id order."""
    kth_score = state["low"][:, None]
    is_tie = scores == kth_score
    selected_ties = is_tie & (
        is_tie.cumsum(axis=1, dtype=np.int32) <= state["wanted"][:, None]
    )
    query_idx, candidate_idx = np.nonzero((scores > kth_score) | selected_ties)
    return [
        state["query_id"][query_idx],
        vec_ids[candidate_idx],
        scores[query_idx, candidate_idx],
    ]
