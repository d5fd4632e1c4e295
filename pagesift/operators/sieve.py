"""A Bloom filter stored as a small table, for key sets that are too large to broadcast.

Each key sets a few bits in one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler, 2007), and each
row of the table holds one block of words. The table size is capped at the session's broadcast threshold, so
beyond that point more keys raise the false positive rate rather than the size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from pagesift.settings import get_broadcast_threshold
from pagesift.sources.scratch import materialize, row_count

# The false positive rate is under 1% at the maximum, and would exceed 40% below the minimum.
MAX_BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2

_BLOCK_WORDS = 32
_BLOCK_BITS = 64 * _BLOCK_WORDS
_MAX_PROBES = 6


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose `key_col` is in the materialized `keys_df`, plus false positives, without shuffling `df`.

    The key must be an integer or string. If the broadcast threshold is too low for a useful filter, return all rows.
    """
    num_keys = max(row_count(keys_df), 1)
    max_blocks = 8 * get_broadcast_threshold(df.sparkSession) // _BLOCK_BITS
    num_blocks = min(max_blocks, math.ceil(num_keys * MAX_BITS_PER_KEY / _BLOCK_BITS))
    bits_per_key = num_blocks * _BLOCK_BITS // num_keys
    if bits_per_key < MIN_BITS_PER_KEY:
        return df

    key_expr = (
        f"bigint({key_col})"
        if isinstance(keys_df.schema[key_col].dataType, IntegralType)
        else key_col
    )
    block_index = f"pmod(xxhash64({key_expr}), {num_blocks})"
    probe_hash = f"xxhash64(1, {key_expr})"
    word_index = f"int({probe_hash} & {_BLOCK_WORDS - 1})"
    probes = range(1, min(bits_per_key // 2, _MAX_PROBES) + 1)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({probe_hash}, {6 * probe}) & 63))"
        for probe in probes
    )

    key_masks = keys_df.selectExpr(
        f"{block_index} AS _block", f"{word_index} AS word", f"{mask} AS mask"
    )
    word_aggs = ", ".join(
        f"bit_or(if(word = {i}, mask, 0L))" for i in range(_BLOCK_WORDS)
    )
    bloom_filter = materialize(
        key_masks.groupBy("_block").agg(expr(f"array({word_aggs}) AS _words"))
    )
    might_contain = expr(
        f"_block = {block_index} AND (~_words[{word_index}] & ({mask})) = 0"
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
