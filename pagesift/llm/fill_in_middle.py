"""Fill-in-the-middle (FIM): move a random span of each text to the end so that a model learns infilling.

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the unchanged text

Texts are split at the boundaries of variable-length units. The bytes are divided into fixed-size blocks, and a
Fenwick tree counts the units and code points starting in each. A tree search finds the block containing a split
point, and only that block is scanned for the boundary. Random draws are hashes of the id, so task retries
produce the same rows. No shuffle is required.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from pagesift.llm.batches import to_binary_array, byte_view, chunks, lengths_to_offsets
from pagesift.llm.documents import select_texts
from pagesift.llm.fenwick import FenwickTree

PLAIN, PSM, SPM = "plain", "psm", "spm"

_UNITS, _CODE_POINTS = 0, 1
_FIM_PARTS = ("prefix", "middle", "suffix")
_SPLIT_SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
    "prefix string, middle string, suffix string"
)


def _code_point_start_mask(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    return ~is_whitespace & np.roll(is_whitespace, 1)


def _line_start_mask(data: np.ndarray) -> np.ndarray:
    return np.roll(data == 10, 1)


# For each unit type, a function that marks the UTF-8 bytes starting a unit. A text's first byte always starts one.
UNIT_START_FUNCTIONS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_point": _code_point_start_mask,
    "word": _word_start_mask,
    "line": _line_start_mask,
}


@dataclass(frozen=True)
class FimOptions:
    """Options for splitting and formatting FIM examples.

    `fill_percent` of the texts are transformed, and `spm_percent` of those put the suffix first. A `unit` is
    a code point, a word with its trailing whitespace, or a line with its line feed. `markers` are the sentinel
    tokens preceding the prefix, suffix and middle. `block_bytes` affects performance only.
    """

    seed: int = 1
    fill_percent: int = 90
    spm_percent: int = 20
    unit: str = "code_point"
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    block_bytes: int = 128

    def __post_init__(self):
        if self.unit not in UNIT_START_FUNCTIONS or self.block_bytes < 1:
            raise ValueError(
                f"The unit must be one of {', '.join(UNIT_START_FUNCTIONS)}, and blocks must not be empty"
            )
        if len(set(self.markers) - {""}) != 3 or any(
            _can_overlap(*pair) for pair in product(self.markers, repeat=2)
        ):
            raise ValueError(
                "Texts can be restored only from three different markers that cannot overlap"
            )


def _can_overlap(first: str, second: str) -> bool:
    return (first != second and second in first) or any(
        second.startswith(first[start:]) for start in range(1, len(first))
    )


DEFAULT_OPTIONS = FimOptions()


def apply_fim(docs: DataFrame, options: FimOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Return `(doc_id, n, form, prefix_chars, middle_chars, output)` for every row, where `n` is the unit count.

    Both split points are uniform over 0 to n, and equal split points give an empty middle. Lengths are in code
    points and are null for plain texts. A text stays plain if it is null or empty (the output is then empty),
    contains a marker, or has a null id. Rows with the same id get the same random draws. Texts are never
    truncated, other columns are ignored, and an empty input gives an empty result.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_texts(chunk, options) for chunk in chunks(batches))

    split_df = _with_random_draws(select_texts(docs), options).mapInArrow(
        split_batches, _SPLIT_SCHEMA
    )
    prefix, suffix, middle = zip(
        map(lit, options.markers), ("prefix", "suffix", "middle")
    )
    output = (
        when(col("form") == PSM, concat(*prefix, *suffix, *middle))
        .when(col("form") == SPM, concat(*suffix, *prefix, *middle))
        .otherwise(concat(*_FIM_PARTS))
    )
    length_cols = (
        when(col("form") != PLAIN, col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    return split_df.select("doc_id", "n", "form", *length_cols, output.alias("output"))


def restore_text(
    output: Column, form: Column, options: FimOptions = DEFAULT_OPTIONS
) -> Column:
    """Reconstruct the exact original text from a FIM `output` of the given `form`."""
    prefix_marker, suffix_marker, middle_marker = options.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(output, end_marker, 1), start_marker, -1)

    middle = substring_index(output, middle_marker, -1)
    from_psm = concat(
        extract_between(prefix_marker, suffix_marker),
        middle,
        extract_between(suffix_marker, middle_marker),
    )
    from_spm = concat(
        extract_between(prefix_marker, middle_marker),
        middle,
        extract_between(suffix_marker, prefix_marker),
    )
    return when(form == PSM, from_psm).when(form == SPM, from_spm).otherwise(output)


def _with_random_draws(texts: DataFrame, options: FimOptions) -> DataFrame:
    """Add `form` and the two split-point draws. Each draw uses 32 bits of the SHA-256 of `seed:doc_id`."""
    hash_input = concat(lit(f"{options.seed}:"), col("doc_id").cast("string"))
    hashed_df = texts.withColumn("digest", sha2(hash_input, 256))
    first_draw, second_draw, fim_draw, spm_draw = (
        conv(substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)
    )
    is_eligible = col("text") != ""
    for marker in options.markers:
        is_eligible &= ~col("text").contains(marker)
    fim_form = when(spm_draw % 100 < options.spm_percent, SPM).otherwise(PSM)
    form = when(
        is_eligible & (fim_draw % 100 < options.fill_percent), fim_form
    ).otherwise(PLAIN)
    draw_cols = (
        coalesce(draw, lit(0)).alias(name)
        for name, draw in (("first", first_draw), ("second", second_draw))
    )
    return hashed_df.select("doc_id", "text", form.alias("form"), *draw_cols)


class TextBlocks:
    """A batch of texts divided into fixed-size byte blocks and indexed by a single Fenwick tree."""

    def __init__(self, texts: pa.Array, unit: str, block_bytes: int):
        self.data, self.offsets = byte_view(texts)
        lengths = np.diff(self.offsets)
        self._starts = np.stack(
            [UNIT_START_FUNCTIONS[unit](self.data), _code_point_start_mask(self.data)]
        )
        self._starts[_UNITS, self.offsets[:-1][lengths > 0]] = True

        block_counts = -(-lengths // block_bytes)
        block_offsets = lengths_to_offsets(block_counts)
        index_in_text = np.arange(block_offsets[-1]) - np.repeat(
            block_offsets[:-1], block_counts
        )
        self._block_starts = (
            np.repeat(self.offsets[:-1], block_counts) + index_in_text * block_bytes
        )
        self._block_bytes = block_bytes
        self._tree = FenwickTree(
            np.add.reduceat(self._starts, self._block_starts, axis=1, dtype=np.int32).T
        )
        self._before_text = self._tree.sums_before(block_offsets)
        self.units, self.code_points = np.diff(self._before_text, axis=0).T

    def locate(self, unit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert one unit offset per text to a byte offset in `data` and a code point offset within the text."""
        byte_offsets = self.offsets[1:].copy()
        char_offsets = self.code_points.copy()
        in_range = np.flatnonzero(unit_offsets < self.units)
        targets = self._before_text[in_range, _UNITS] + unit_offsets[in_range]
        block_indices, prefix_sums = self._tree.descend(targets, _UNITS)

        byte_indices = np.minimum(
            self._block_starts[block_indices, None] + np.arange(self._block_bytes),
            len(self.data) - 1,
        )
        before_target = (
            self._starts[_UNITS][byte_indices].cumsum(axis=1, dtype=np.int32)
            <= (targets - prefix_sums[:, _UNITS])[:, None]
        )
        byte_offsets[in_range] = self._block_starts[block_indices] + before_target.sum(
            axis=1
        )
        chars_in_block = (self._starts[_CODE_POINTS][byte_indices] & before_target).sum(
            axis=1
        )
        char_offsets[in_range] = (
            prefix_sums[:, _CODE_POINTS]
            + chars_in_block
            - self._before_text[in_range, _CODE_POINTS]
        )
        return byte_offsets, char_offsets


def _split_texts(chunk: pa.RecordBatch, options: FimOptions) -> pa.RecordBatch:
    blocks = TextBlocks(chunk["text"], options.unit, options.block_bytes)
    split_points = np.sort(
        [
            chunk[draw_col].to_numpy() % (blocks.units + 1)
            for draw_col in ("first", "second")
        ],
        axis=0,
    )
    (middle_start, prefix_chars), (suffix_start, chars_before_suffix) = map(
        blocks.locate, split_points
    )
    part_offsets = np.append(
        np.column_stack([blocks.offsets[:-1], middle_start, suffix_start]),
        blocks.offsets[-1],
    )
    parts = to_binary_array(blocks.data, part_offsets).view(pa.string())
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n": blocks.units,
            "form": chunk["form"],
            "prefix_chars": prefix_chars,
            "middle_chars": chars_before_suffix - prefix_chars,
            **{
                name: parts[index :: len(_FIM_PARTS)]
                for index, name in enumerate(_FIM_PARTS)
            },
        }
    )
