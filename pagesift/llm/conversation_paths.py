"""Encode conversations as digest paths whose sort order is a depth-first traversal of their prefix trie.

Each turn is hashed as it is read, which avoids shuffling the text. Conversations are split into bands with a
fixed number of turns, so path length is bounded regardless of conversation length. Each path starts with an
anchor, the digest of all preceding bands, so only bands with identical history can share a prefix.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    asc,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from pagesift.llm.documents import sanitize_text
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import rank_rows
from pagesift.sources.scratch import materialize, row_count

STEP_DIGEST_BYTES = 16
_ROOT_ANCHOR = bytes(STEP_DIGEST_BYTES)


def normalize_turns(conversations: DataFrame) -> DataFrame:
    """Return `(conv_id, turn, role, text)` for rows with a `conv_id`. Null roles and texts become empty strings."""
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    return conversations.select(
        col("conv_id").cast("bigint"), "turn", *text_cols
    ).filter("conv_id IS NOT NULL")


def turn_digest() -> Column:
    """Return a truncated SHA-256 of `role` and `text`. The role is length-prefixed to keep the encoding unambiguous."""
    payload = concat_ws(":", octet_length("role"), "role", "text")
    return unhex(substring(sha2(payload, 256), 1, 2 * STEP_DIGEST_BYTES)).alias(
        "turn_digest"
    )


def build_band_paths(
    turns: DataFrame, conv_ids: DataFrame | None, turns_per_band: int
) -> DataFrame:
    """Build `(conv_id, band, path, sizes, is_last)` from `normalize_turns` output and any `conv_ids` without turns.

    `sizes` holds the text size in bytes of each step in `path`, with 0 for the anchor. A full band is always
    followed by another band, which may be empty. `is_last` marks the band containing the last turn, or the only
    band of a conversation with no turns.
    """
    bands = materialize(
        _group_into_bands(_rank_turn_digests(turns), conv_ids, turns_per_band)
    )
    is_single_band = (col("band") == 0) & (size("sizes") <= turns_per_band)
    single_band_df = bands.filter(is_single_band).withColumns(
        {"path": concat(lit(_ROOT_ANCHOR), "path"), "is_last": lit(True)}
    )
    multi_band_df = (
        bands.filter(~is_single_band)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "band")
    )
    return single_band_df.unionByName(
        multi_band_df.mapInArrow(_chain_band_digests, single_band_df.schema)
    )


def _rank_turn_digests(turns: DataFrame) -> DataFrame:
    """Return the digest, size and `rank` of each turn. Text is shuffled only when needed as a tiebreaker."""
    turn_key = struct("conv_id", "turn").alias("number")
    duplicate_keys = materialize(turns.groupBy(turn_key).count().filter("count > 1"))
    columns = ["conv_id", "turn", turn_digest(), octet_length("text").alias("size")]
    order_by = [asc_nulls_first("turn")]
    if row_count(duplicate_keys):
        turns = balanced_join(
            turns.select("*", turn_key), duplicate_keys, "number", "left"
        )
        columns.append(when(isnotnull("count"), struct("role", "text")).alias("tie"))
        order_by.append(asc("tie"))
    return rank_rows(turns.select(columns), ["conv_id"], order_by, "bigint")


def _group_into_bands(
    ranked_turns: DataFrame, conv_ids: DataFrame | None, turns_per_band: int
) -> DataFrame:
    current_band, next_turn_band = (
        expr(f"{rank} div {turns_per_band}") for rank in ("(rank - 1)", "rank")
    )
    banded_df = ranked_turns.select(
        "*", explode(sequence(current_band, next_turn_band)).alias("band")
    )
    step = when(
        col("band") == current_band, struct("rank", "turn_digest", "size")
    ).alias("step")
    banded_df = banded_df.select("conv_id", "band", step)
    if conv_ids is not None:
        placeholder_bands = conv_ids.select(
            col("conv_id").cast("bigint"), lit(0).alias("band")
        ).filter("conv_id IS NOT NULL")
        banded_df = banded_df.unionByName(placeholder_bands, allowMissingColumns=True)
    grouped_df = banded_df.groupBy("conv_id", "band").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = aggregate(
        "steps.turn_digest", lit(b""), lambda acc, digest: concat(acc, digest)
    )
    return grouped_df.select(
        "conv_id",
        "band",
        path.alias("path"),
        array_prepend("steps.size", 0).alias("sizes"),
    )


def _chain_band_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash-chain sorted bands. Each band is buffered until the next one determines its `is_last` flag."""
    pending = None
    for batch in batches:
        schema = batch.schema.append(pa.field("is_last", pa.bool_()))
        output_rows = []
        for band in batch.to_pylist():
            is_continuation = band["band"] > 0
            has_turns = bool(band["path"])
            anchor = (
                hashlib.sha256(pending["path"]).digest()[:STEP_DIGEST_BYTES]
                if is_continuation
                else _ROOT_ANCHOR
            )
            if pending:
                output_rows.append(
                    pending | {"is_last": False}
                    if is_continuation and has_turns
                    else pending
                )
            pending = band | {
                "path": anchor + band["path"],
                "is_last": has_turns or not is_continuation,
            }
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    if pending:
        yield pa.RecordBatch.from_pylist([pending], schema)
