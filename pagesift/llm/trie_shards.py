"""Build a trie of sorted paths in range-partitioned shards.

A node's members are a contiguous range of the sorted paths. Splitters partition the paths into shards, and a
range can cross a shard boundary only if it contains that boundary's splitter. The trie of the splitters (the
skeleton) therefore contains every node shared between shards. Each shard computes all other nodes locally and
emits partial aggregates for skeleton nodes. Splitters include `conv_id`, so identical paths can span shards.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, pmod, size, xxhash64

from pagesift.llm.batches import to_binary_array, byte_view, lengths_to_offsets
from pagesift.llm.conversation_paths import STEP_DIGEST_BYTES
from pagesift.operators.joins import balanced_join
from pagesift.operators.partitioning import task_count
from pagesift.operators.ranks import rank_rows
from pagesift.settings import rows_per_task
from pagesift.sources.scratch import select_materialized, materialize

# Past this limit, shard size grows instead. With paths of at most 64 turns the skeleton stays under 100 MB.
MAX_SHARDS = 65_536

# Metrics summed over a node's members. A subtree's leaf count is its fork count plus one.
SUM_COLUMNS = ("n_convs", "n_children", "forks", "saved_tokens")
# Metrics propagated to a path from its descendant bands.
DESCENDANT_COLUMNS = ("children_below", "forks_below", "saved_below")

_SAMPLES_PER_SHARD = 32
_LOCAL_NODE = -1
_STEP_DTYPE = np.dtype((np.void, STEP_DIGEST_BYTES))
_NODE_KEY_COLUMNS = ("band", "level", "turn_digest")
_PARTIAL_NODE_SCHEMA = ", ".join(
    [
        "node bigint, parent_node bigint, band bigint, level bigint, turn_digest binary",
        "conv_id bigint, parent_conv_id bigint",
        *(f"{name} bigint" for name in SUM_COLUMNS),
        "conv_ids array<bigint>",
    ]
)


@dataclass(frozen=True)
class PathTrie:
    """Array-backed trie of sorted paths. A cell is one step of one path; cells are indexed in path order."""

    steps: np.ndarray
    bounds: np.ndarray
    """Offsets of each path in the cell arrays."""
    levels: np.ndarray
    shared: np.ndarray
    """Length of each path's longest common prefix with the previous path."""
    by_node: np.ndarray
    """Cell indices sorted by level and then by path, so that each node's members are contiguous."""
    firsts: np.ndarray
    """Start offset of each node in `by_node`."""
    nodes: np.ndarray
    """Node id of each cell."""

    @classmethod
    def of(cls, paths: pa.Array) -> "PathTrie":
        """Build the trie. Paths with different anchors have different roots."""
        data, offsets = byte_view(paths)
        steps = data.view(_STEP_DTYPE)
        bounds = offsets // STEP_DIGEST_BYTES
        lengths = np.diff(bounds)
        cells = np.arange(len(steps))
        levels = cells - np.repeat(bounds[:-1], lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (levels >= prev_lengths) | (steps != steps[cells - prev_lengths])
        prefix_lengths = np.minimum.reduceat(
            np.where(differs, levels, np.repeat(lengths, lengths)), bounds[:-1]
        )
        by_node = np.argsort(levels, kind="stable")
        is_node_start = (levels >= np.repeat(prefix_lengths, lengths))[by_node]
        nodes = np.empty(len(steps), np.int64)
        nodes[by_node] = np.cumsum(is_node_start) - 1
        return cls(
            steps,
            bounds,
            levels,
            prefix_lengths,
            by_node,
            np.flatnonzero(is_node_start),
            nodes,
        )

    def per_cell(self, path_values: np.ndarray) -> np.ndarray:
        """Repeat each path's value for all its cells."""
        return np.repeat(path_values, np.diff(self.bounds))

    def per_node(
        self, cell_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate cell values by node."""
        return reducer.reduceat(cell_values.astype(np.int64)[self.by_node], self.firsts)

    def from_here_on(self, cell_values: np.ndarray) -> np.ndarray:
        """Return the inclusive suffix sum of each cell within its path."""
        prefix_sums = lengths_to_offsets(cell_values)
        return self.per_cell(prefix_sums[self.bounds[1:]]) - prefix_sums[:-1]


@dataclass(frozen=True)
class Skeleton:
    """Sorted splitters and the node ids along each one. Splitter k is the last path of shard k."""

    paths: pa.Array
    conv_ids: np.ndarray
    nodes: pa.ListArray

    @classmethod
    def of(cls, splitters: pa.Table) -> "Skeleton":
        """Build the skeleton from `(path, conv_id)` rows in any order."""
        splitters = splitters.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        paths = splitters["path"].combine_chunks()
        trie = PathTrie.of(paths)
        nodes = pa.ListArray.from_arrays(
            trie.bounds.astype(np.int32), trie.nodes.astype(np.int32)
        )
        return cls(paths, splitters["conv_id"].to_numpy(), nodes)

    def keys(self) -> list[tuple[bytes, int]]:
        """Return the splitters as sorted `(path, conv_id)` tuples for binary search."""
        return list(zip(self.paths.to_pylist(), self.conv_ids.tolist()))


def build_sharded_trie(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trie of rows from `build_band_paths`; return its nodes and the `conv_ids` arrays ending at each.

    The input must also have the `DESCENDANT_COLUMNS`. A node is keyed by its `band`, its `level` in that band,
    and its minimum member `conv_id`. It also has its `turn_digest`, its `parent_conv_id` within the band, and
    the `SUM_COLUMNS`.
    """
    skeleton = paths.sparkSession.sparkContext.broadcast(
        vars(Skeleton.of(_select_splitters(paths)))
    )
    shard_count = len(skeleton.value["paths"]) + 1

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = Skeleton(**skeleton.value).keys()
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            yield batch.append_column(
                "shard",
                pa.array((bisect_left(splitters, key) for key in keys), pa.int32()),
            )

    def build_nodes(shard: pa.Table) -> pa.Table:
        return _build_shard_nodes(shard, Skeleton(**skeleton.value))

    sharded = paths.mapInArrow(assign_shards, paths.withColumn("shard", lit(0)).schema)
    shard_nodes = materialize(
        sharded.repartitionById(shard_count, "shard")
        .groupBy("shard")
        .applyInArrow(build_nodes, _PARTIAL_NODE_SCHEMA)
    )
    return _merge_partial_nodes(shard_nodes)


def _select_splitters(paths: DataFrame) -> pa.Table:
    """Sample fewer than `MAX_SHARDS` paths as splitters, giving each shard about the same number of steps."""
    spark = paths.sparkSession
    weight = size("sizes")
    total_steps = paths.agg(F.sum(weight)).first()[0] or 1
    shard_count = min(
        max(task_count(spark), math.ceil(total_steps / rows_per_task(spark))),
        MAX_SHARDS,
    )
    stride = math.ceil(total_steps / (shard_count * _SAMPLES_PER_SHARD))
    sampled = paths.filter(
        pmod(xxhash64("conv_id", "band"), lit(stride)) < weight
    ).select("path", "conv_id")
    ranked = rank_rows(sampled, [], [asc("path"), asc("conv_id")])
    is_splitter = (col("rank") % _SAMPLES_PER_SHARD == 0) & (
        col("rank") < MAX_SHARDS * _SAMPLES_PER_SHARD
    )
    return ranked.filter(is_splitter).toArrow()


def _build_shard_nodes(shard: pa.Table, skeleton: Skeleton) -> pa.Table:
    """Return every node with a member in the shard, aggregated over those members.

    All sums depend only on how a path compares with its predecessor. The previous splitter is therefore
    prepended to the shard for comparison, but excluded from the sums.
    """
    shard_id = shard["shard"][0].as_py()
    rows = shard.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    if shard_id:
        sizes = pa.array(
            [np.zeros(len(skeleton.nodes[shard_id - 1]), np.int32)], rows["sizes"].type
        )
        prev_splitter = pa.table(
            {"path": skeleton.paths[shard_id - 1 : shard_id], "sizes": sizes}
        )
        rows = pa.concat_tables([prev_splitter, rows], promote_options="default")
    trie = PathTrie.of(rows["path"].combine_chunks())

    def expand_column(column: str, fill_value: int | bool = 0) -> np.ndarray:
        return trie.per_cell(rows[column].fill_null(fill_value).to_numpy())

    lengths = np.diff(trie.bounds)
    in_shard = trie.per_cell(rows["conv_id"].is_valid().to_numpy())
    prefix_lengths = trie.per_cell(trie.shared)
    is_last_step = trie.levels == trie.per_cell(lengths) - 1
    is_fork = (trie.shared > 0) & (trie.shared < np.roll(lengths, 1))
    repeated_bytes = np.where(
        trie.levels < prefix_lengths, pc.list_flatten(rows["sizes"]).to_numpy(), 0
    )
    metrics = {
        "n_convs": 1,
        "n_children": np.where(
            is_last_step,
            expand_column("children_below"),
            trie.levels + 1 >= prefix_lengths,
        ),
        "forks": (trie.per_cell(is_fork) & (trie.levels < prefix_lengths))
        + expand_column("forks_below"),
        "saved_tokens": trie.from_here_on(repeated_bytes)
        + expand_column("saved_below"),
    }

    skeleton_ids = np.full(len(trie.firsts), _LOCAL_NODE)
    if shard_id:
        skeleton_ids[trie.nodes[: lengths[0]]] = skeleton.nodes[shard_id - 1].values
    if shard_id < len(skeleton.paths):
        skeleton_ids[trie.nodes[-lengths[-1] :]] = skeleton.nodes[shard_id].values

    conv_ids = expand_column("conv_id", np.iinfo(np.int64).max)
    min_conv_ids = trie.per_node(conv_ids, np.minimum)
    first_cells = trie.by_node[trie.firsts]
    parents = trie.nodes[first_cells - 1]
    is_root = trie.levels[first_cells] == 0
    is_terminal = is_last_step & expand_column("is_last", False)
    terminal_offsets = lengths_to_offsets(trie.per_node(is_terminal)).astype(np.int32)
    digests = to_binary_array(
        trie.steps[first_cells].view(np.uint8),
        np.arange(len(first_cells) + 1) * STEP_DIGEST_BYTES,
    )
    nodes = pa.table(
        {
            "node": skeleton_ids,
            "parent_node": np.where(is_root, _LOCAL_NODE, skeleton_ids[parents]),
            "band": trie.per_node(expand_column("band"), np.maximum),
            "level": trie.levels[first_cells],
            "turn_digest": digests,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            **{
                name: trie.per_node(in_shard * values)
                for name, values in metrics.items()
            },
            "conv_ids": pa.ListArray.from_arrays(
                terminal_offsets, conv_ids[trie.by_node][is_terminal[trie.by_node]]
            ),
        }
    )
    return nodes.filter(pc.greater(nodes["n_convs"], 0))


def _merge_partial_nodes(shard_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate skeleton nodes across shards and join each minimum `conv_id` to its child and terminal rows."""
    local_nodes = shard_nodes.filter(col("node") == _LOCAL_NODE)
    partial_nodes = shard_nodes.filter(col("node") != _LOCAL_NODE)
    aggregations = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    ]
    skeleton = materialize(
        partial_nodes.groupBy("node", "parent_node", *_NODE_KEY_COLUMNS).agg(
            *aggregations
        )
    )

    all_nodes = local_nodes.drop("conv_ids").unionByName(
        skeleton, allowMissingColumns=True
    )
    unresolved = all_nodes.filter(col("parent_node") != _LOCAL_NODE).drop(
        "parent_conv_id"
    )
    resolved = balanced_join(
        unresolved,
        select_materialized(skeleton, parent_node="node", parent_conv_id="conv_id"),
        "parent_node",
    )
    nodes = (
        all_nodes.filter(col("parent_node") == _LOCAL_NODE)
        .unionByName(resolved)
        .drop("node", "parent_node")
    )

    rekeyed = balanced_join(
        partial_nodes.drop("conv_id"),
        select_materialized(skeleton, "node", "conv_id"),
        "node",
    )
    terminals = local_nodes.unionByName(rekeyed).filter(size("conv_ids") > 0)
    return nodes, terminals.select("conv_id", "band", "level", "conv_ids")
