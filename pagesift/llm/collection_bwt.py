"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on the column-by-column algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each pass inserts every
string's next longer suffix into the sorted suffix table. The table is stored in a file that each pass reads
and writes sequentially once; between passes, only a few integers per string stay in memory. Shorter strings
start in later passes, so all strings finish in the last pass and the table stays small as long as possible.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

BLOCK_ROWS = 1 << 17

_SYMBOLS = 256
_START = 0


@dataclass(frozen=True)
class _TableUpdates:
    """The insertions and LCP updates for one pass. Row indices are ascending and refer to the new table."""

    rows: np.ndarray
    """The rows at which new suffixes are inserted."""
    strings: np.ndarray
    """The index of the string that each new suffix belongs to."""
    prefix_rows: np.ndarray
    """The rows whose LCP with the previous row is updated."""
    prefixes: np.ndarray


@dataclass(frozen=True)
class _ActiveSuffixes:
    """The suffixes that a pass extends: their ascending row indices, string indices and preceding symbols."""

    rows: np.ndarray
    strings: np.ndarray
    symbols: np.ndarray


def build_bwt_and_lcp(
    data: np.ndarray, offsets: np.ndarray, scratch_uri: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's preceding symbol (BWT) and common prefix length with the previous suffix (LCP).

    Strings are the non-zero bytes of `data` between consecutive offsets; the symbol before a whole string is 0.
    Empty suffixes sort first, in string order. Temporary files go in a unique folder under `scratch_uri` so
    that two attempts of the same task cannot collide. The folder is deleted afterwards.
    """
    filesystem, scratch_root = fs.FileSystem.from_uri(scratch_uri)
    temp_dir = f"{scratch_root}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    lengths = np.diff(offsets)
    record_dtype = np.dtype(
        [("symbol", np.uint8), ("prefix", np.min_scalar_type(lengths.max()))]
    )
    updates = _TableUpdates(*np.zeros((4, 0), np.int64))
    size = len(lengths)
    try:
        # Until a string becomes active, its empty suffix has the placeholder symbol 0, which maps to no other row.
        with filesystem.open_output_stream(f"{temp_dir}/0") as sink:
            sink.write(bytes(size * record_dtype.itemsize))
        for pass_index, remaining in enumerate(range(lengths.max(), -1, -1)):
            size += len(updates.rows)
            new_string_ids = np.flatnonzero(lengths == remaining)
            string_ids = np.concatenate([new_string_ids, updates.strings])
            symbols = (
                data[offsets[string_ids] + remaining - 1]
                if remaining
                else np.full(len(string_ids), _START, np.uint8)
            )
            active = _ActiveSuffixes(
                np.concatenate([new_string_ids, updates.rows]), string_ids, symbols
            )
            extender = _SuffixExtender(len(lengths))
            input_path, output_path = (
                f"{temp_dir}/{pass_index}",
                f"{temp_dir}/{pass_index + 1}",
            )
            with filesystem.open_input_stream(
                input_path
            ) as source, filesystem.open_output_stream(output_path) as sink:
                for block, is_active, block_string_ids in _iter_merged_blocks(
                    source, record_dtype, size, updates, active
                ):
                    sink.write(block.view(np.uint8))
                    extender.scan(
                        block["symbol"].copy(),
                        block["prefix"].copy(),
                        is_active,
                        block_string_ids,
                    )
            filesystem.delete_file(input_path)
            updates = extender.changes()
        with filesystem.open_input_stream(output_path) as source:
            table = np.frombuffer(source.read(), record_dtype)
        return table["symbol"], table["prefix"]
    finally:
        filesystem.delete_dir(temp_dir)


def longest_repeat_lengths(
    bwt: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each position, return the length of the longest substring starting there that also occurs elsewhere."""
    lengths = np.diff(offsets)
    rows = np.arange(len(offsets) - 1)
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    max_neighbor_lcp = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = np.zeros(offsets[-1], lcp.dtype)
    ends = offsets[1:]
    for suffix_length in range(1, lengths.max() + 1):
        has_suffix = lengths >= suffix_length
        rows = lf_mapping[rows[has_suffix]]
        lengths = lengths[has_suffix]
        ends = ends[has_suffix]
        repeat_lengths[ends - suffix_length] = max_neighbor_lcp[rows]
    return repeat_lengths


def _iter_merged_blocks(
    source,
    record_dtype: np.dtype,
    size: int,
    updates: _TableUpdates,
    active: _ActiveSuffixes,
) -> Iterator[tuple]:
    """Yield the updated table in blocks, each with a mask of its active suffixes and their string indices."""
    raw_dtype = (
        np.dtype(np.uint16)
        if record_dtype.itemsize == 2
        else np.dtype((np.void, record_dtype.itemsize))
    )
    for block_start in range(0, size, BLOCK_ROWS):
        block = np.zeros(min(BLOCK_ROWS, size - block_start), record_dtype)
        block_bounds = [block_start, block_start + len(block)]
        affected_rows = (updates.rows, updates.prefix_rows, active.rows)
        insert_slice, lcp_slice, active_slice = (
            slice(*np.searchsorted(rows, block_bounds)) for rows in affected_rows
        )
        mask = np.zeros(len(block), bool)
        mask[updates.rows[insert_slice] - block_start] = True
        existing_row_count = len(block) - (insert_slice.stop - insert_slice.start)
        block.view(raw_dtype)[~mask] = np.frombuffer(
            source.read(existing_row_count * record_dtype.itemsize), raw_dtype
        )
        block["symbol"][active.rows[active_slice] - block_start] = active.symbols[
            active_slice
        ]
        block["prefix"][updates.prefix_rows[lcp_slice] - block_start] = (
            updates.prefixes[lcp_slice]
        )
        mask[active.rows[active_slice] - block_start] = True
        yield block, mask, active.strings[active_slice]


class _SuffixExtender:
    """Scans a table block by block to find each active suffix's new row once its preceding symbol is prepended.

    Suffixes extended by the same symbol keep their relative order. If two of them become adjacent, their
    LCP is one more than the minimum LCP over the rows between them.
    """

    def __init__(self, string_count: int):
        self._string_count = string_count
        self._seen = np.zeros(_SYMBOLS, np.int64)
        # Minimum LCP since each symbol's last occurrence, or -1 if the symbol has not occurred yet.
        self._shortest = np.full(_SYMBOLS, -1, np.int64)
        self._moves: list[tuple[np.ndarray, ...]] = []
        self._resets: list[tuple[np.ndarray, ...]] = []

    def scan(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        is_active: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Accumulate the insertions and LCP updates for the next block."""
        order = np.argsort(symbols, kind="stable")
        bucket_ends = np.searchsorted(
            symbols, np.arange(_SYMBOLS, dtype=np.uint8), "right", order
        )
        bucket_starts = np.concatenate([[0], bucket_ends[:-1]])
        is_present = bucket_ends > bucket_starts
        rank_offsets = self._seen - bucket_starts

        sorted_positions = np.flatnonzero(is_active.take(order))
        active_symbols = symbols[order[sorted_positions]]
        self._moves.append(
            (
                active_symbols,
                sorted_positions + rank_offsets[active_symbols],
                string_ids[np.argsort(symbols[is_active], kind="stable")],
            )
        )

        # Inserting a suffix changes its own LCP and its successor's, which may start a bucket in a later block.
        needs_update = np.zeros(len(order) + 1, bool)
        needs_update[sorted_positions] = needs_update[sorted_positions + 1] = (
            needs_update[bucket_starts]
        ) = True
        sorted_positions = np.flatnonzero(needs_update[:-1])
        rows = order[sorted_positions]
        row_symbols = symbols[rows]
        is_bucket_start = sorted_positions == bucket_starts[row_symbols]
        padded_lcp = np.append(lcp, np.full(2, np.iinfo(lcp.dtype).max, lcp.dtype))
        min_lcp = _range_minima(
            padded_lcp,
            np.where(is_bucket_start, 0, order[sorted_positions - 1] + 1),
            rows + 1,
        )
        min_lcp[is_bucket_start] = np.minimum(
            min_lcp[is_bucket_start], self._shortest[row_symbols[is_bucket_start]]
        )
        self._resets.append(
            (row_symbols, sorted_positions + rank_offsets[row_symbols], min_lcp + 1)
        )

        self._shortest = np.minimum(self._shortest, lcp.min())
        self._shortest[is_present] = _range_minima(
            padded_lcp, order[bucket_ends[is_present] - 1] + 1, len(order) + 1
        )
        self._seen += bucket_ends - bucket_starts

    def changes(self) -> _TableUpdates:
        """Return the updates for the next pass. Call this after all blocks have been scanned."""
        bucket_sizes = np.concatenate([[self._string_count], self._seen[1:]])
        bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes

        def resolve_rows(
            block_results: list[tuple[np.ndarray, ...]],
        ) -> tuple[np.ndarray, np.ndarray]:
            symbols, ranks, values = map(np.concatenate, zip(*block_results))
            order = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == _START) :
            ]
            return (bucket_starts[symbols] + ranks)[order], values[order]

        return _TableUpdates(*resolve_rows(self._moves), *resolve_rows(self._resets))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each non-empty range. Reversing the ranges lets `reduceat` skip the gaps between them."""
    bounds = np.empty((len(starts), 2), np.intp)
    bounds[::-1, 0], bounds[::-1, 1] = starts, ends
    return np.minimum.reduceat(values, bounds.ravel())[-2::-2].astype(np.int64)
