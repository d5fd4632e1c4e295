"""Build a prefix trie of conversations to find shared leading turns and the savings from deduplicating them."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, lit, when

from pagesift.llm.conversation_paths import (
    build_band_paths,
    turn_digest,
    normalize_turns,
)
from pagesift.llm.trie_shards import DESCENDANT_COLUMNS, build_sharded_trie
from pagesift.operators.joins import prepare_lookup_side
from pagesift.sources.scratch import materialize, scratch_step

BAND_TURNS = 64
NODE_KEY = ["conv_id", "depth"]

_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """Trie with one node per distinct prefix of turns, keyed by `depth` and the minimum `conv_id` with that prefix."""

    nodes: DataFrame
    """One row per node, with `parent_conv_id` and the `turn_digest` of its last turn (both null at the root),
    the counts `n_convs` and `n_children`, and the subtree totals `n_leaves` and `saved_tokens`. `saved_tokens`
    is the number of text bytes saved by storing shared turns once."""
    endings: DataFrame
    """The `conv_ids` of conversations that end at each node, in sorted, non-overlapping runs of bounded length."""


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build the trie from `(conv_id, turn, role, text)` rows. Pass `conv_ids` to include conversations with no turns.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, rows with a null `conv_id` are dropped, and other columns are
    ignored. With no conversations the trie is empty and has no root. Texts are compared by 128 bits of the SHA-256
    of their full content, whatever their length.

    No single task holds all conversations of a node or all turns of a conversation. `band_turns` limits the number
    of turns per row and does not affect the result.
    """
    with scratch_step(conversations.sparkSession) as materialize_result:
        paths = materialize(
            build_band_paths(normalize_turns(conversations), conv_ids, band_turns)
        )
        paths = materialize_result(_with_descendant_totals(paths))
    nodes, endings = build_sharded_trie(paths)

    depth = (col("band") * band_turns + col("level")).alias("depth")
    last_turn_digest = when(col("level") > 0, col("turn_digest")).alias("turn_digest")
    counts = (
        "n_convs",
        "n_children",
        (col("forks") + 1).alias("n_leaves"),
        "saved_tokens",
    )
    # Drop the anchor (level 0) of each later band, since it duplicates the last node of the previous band.
    unique_nodes = nodes.filter("band = 0 OR level > 0").select(
        "conv_id", depth, "parent_conv_id", last_turn_digest, *counts
    )
    return PrefixTrie(unique_nodes, endings.select("conv_id", depth, "conv_ids"))


def with_last_turn(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null at the root), giving the prefix-deduplicated corpus."""
    join_keys = ["conv_id", "turn_digest"]
    turns = (
        normalize_turns(conversations)
        .select("conv_id", turn_digest(), "role", "text")
        .dropDuplicates(join_keys)
    )
    return nodes.join(turns, join_keys, "left").select(*nodes.columns, "role", "text")


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per node: the SHA-256 of the sorted, comma-separated ids of conversations ending there.

    Partial hashes cannot be merged, so a node's runs are streamed through a single task, one run at a time.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        runs = (
            run
            for batch in batches
            for run in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, node_runs in groupby(runs, lambda run: run[:2]):
            digest = hashlib.sha256(next(node_runs)[2])
            for _, _, ids_csv in node_runs:
                digest.update(b"," + ids_csv)
            yield *node_key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), [*NODE_KEY, "ends_sha256"])

    ordered = endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, col("conv_ids")[0]
    )
    ids_csv = array_join(col("conv_ids").cast("array<string>"), ",").cast("binary")
    return ordered.select(*NODE_KEY, ids_csv).mapInArrow(
        hash_partition, "conv_id bigint, depth bigint, ends_sha256 string"
    )


def _with_descendant_totals(paths: DataFrame) -> DataFrame:
    """Add the totals from deeper bands to each path, so that one more pass can compute all bands together.

    Each anchor's subtree totals are attributed to its minimum `conv_id`. A path accumulates the totals attributed to
    its conversation in deeper bands, so summing over a node's conversations counts every descendant exactly once.
    """
    zero_totals = {name: lit(0).cast("bigint") for name in DESCENDANT_COLUMNS}
    deeper_paths = paths.filter("band > 0")
    if deeper_paths.isEmpty():
        return paths.withColumns(zero_totals)
    anchors = build_sharded_trie(deeper_paths.withColumns(zero_totals))[0].filter(
        "level = 0"
    )
    anchor_totals = deeper_paths.select("conv_id", "band").join(
        prepare_lookup_side(anchors), ["conv_id", "band"], "left"
    )
    window = Window.partitionBy("conv_id").orderBy(desc("band"))
    total_columns = (
        col("n_children"),
        F.sum("forks").over(window),
        F.sum("saved_tokens").over(window),
    )
    totals = anchor_totals.select("conv_id", col("band") - 1, *total_columns).toDF(
        "conv_id", "band", *DESCENDANT_COLUMNS
    )
    return paths.join(prepare_lookup_side(totals), ["conv_id", "band"], "left").fillna(
        0, DESCENDANT_COLUMNS
    )
