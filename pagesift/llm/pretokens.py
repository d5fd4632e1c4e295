"""Split texts into pre-tokens that can be encoded independently, and cache their encodings per worker.

A byte-level BPE tokenizer never merges across the boundaries of its split pattern. This module only splits
at boundaries that do not depend on the Unicode tables, so one piece may span several of the tokenizer's
own pre-tokens. The resulting token ids are identical to those from encoding the whole text.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from pagesift.llm.batches import to_binary_array, byte_view

# Character-class bit flags for each byte. The last two mark bytes that occur in multi-byte whitespace.
_SPACE, _ALPHANUMERIC, _PUNCTUATION, _WIDE, _SPACE_LEAD, _SPACE_PENULTIMATE = (
    1 << bit for bit in range(6)
)
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    _PUNCTUATION: string.punctuation.encode(),
    _WIDE: bytes(range(128, 256)),
    _SPACE_LEAD: b"\xc2\xe1\xe2\xe3",
    _SPACE_PENULTIMATE: b"\x80\x81\x9a\xa0\xc2",
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTES_BY_CLASS.items() if byte in members)
    for byte in range(256)
)

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_UNPRINTABLE_BYTES = {
    256 + rank: byte for rank, byte in enumerate([*range(33), *range(127, 161), 173])
}
_SENTENCE_TERMINATORS = (".", "!", "?", "。", "\n")
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]{1,64}$"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PretokenCache:
    """Direct-mapped cache of pre-token encodings, keyed by 128-bit hash. All entries are evicted when it fills up."""

    def __init__(self, entries: int = 1 << 20, pool_bytes: int = 24 << 20):
        self._slots = np.zeros(2 * entries, [("check", np.uint64), ("entry", np.int32)])
        self._offsets = np.zeros(entries + 1, np.int32)
        self._pool = np.zeros(pool_bytes, np.uint8)
        self._count = 0

    def fetch(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the encoding of each piece, calling `encode` on cache misses and caching the results."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, pieces.to_numpy(zero_copy_only=False))
        )
        slot_indices, tags = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        slot_indices = (slot_indices % len(self._slots)).astype(np.intp)
        slots = self._slots.take(slot_indices)
        is_miss = slots["check"] != tags
        cached = to_binary_array(self._pool, self._offsets[: self._count + 1]).take(
            slots["entry"][~is_miss]
        )
        computed = encode(pieces.filter(is_miss))
        self._remember(slot_indices[is_miss], tags[is_miss], computed)
        return _merge_by_mask(is_miss, computed, cached)

    def _remember(
        self, slot_indices: np.ndarray, tags: np.ndarray, encodings: pa.Array
    ) -> None:
        data, offsets = byte_view(encodings)
        first_entry = self._count
        used_bytes = int(self._offsets[self._count])
        if first_entry + len(offsets) > len(self._offsets) or used_bytes + len(
            data
        ) > len(self._pool):
            self._slots["check"], self._count = 0, 0
            return
        self._pool[used_bytes : used_bytes + len(data)] = data
        self._offsets[first_entry : first_entry + len(offsets)] = used_bytes + offsets
        self._count += len(encodings)
        self._slots[slot_indices] = np.rec.fromarrays(
            [tags, np.arange(first_entry, self._count)], dtype=self._slots.dtype
        )


def _merge_by_mask(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by `mask`, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(where_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([where_true, where_false]).take(indices)


class CachedEncoder:
    """Tokenizer wrapper with a bounded cache of encoded pre-tokens.

    If the tokenizer normalizes or splits differently from plain byte-level BPE, each text is treated as one piece.
    Plain Latin words use tiktoken, which is several times faster, when it is guaranteed to give the same ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self._splittable = _is_plain_byte_level(config)
        added_pattern = b"|".join(
            re.escape(token["content"].encode()) for token in config["added_tokens"]
        )
        self._added_tokens = re.compile(added_pattern or rb"\Z")
        ranks = _merge_ranks(config, self.tokenizer.model) if self._splittable else None
        self._words = ranks and tiktoken.Encoding(
            "words", pat_str=r".+|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self._cache = PretokenCache()

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that end a sentence or line."""
        tokens = (
            self.tokenizer.decode([token_id])
            for token_id in range(self.tokenizer.get_vocab_size())
        )
        return np.array(
            [token.rstrip("\"')]").endswith(_SENTENCE_TERMINATORS) for token in tokens]
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offsets into that array."""
        data, offsets = byte_view(texts)
        cuts = (
            self._safe_cuts(data) if self._splittable else np.zeros(len(data) + 1, bool)
        )
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        if self._splittable:
            bounds = _add_line_start_bounds(bounds, data)
        return to_binary_array(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each distinct pre-token as a binary value of packed 32-bit token ids."""
        return self._cache.fetch(pieces, self._encode_misses)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in order, and each text's offsets into that array."""
        pieces, bounds = self.split(texts)
        data, offsets = byte_view(
            self.encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return data.view(np.uint32), offsets[bounds] // 4

    def _encode_misses(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.string())
        use_tiktoken = np.asarray(
            pc.match_substring_regex(texts, _LATIN_WORD_PATTERN)
        ) & bool(self._words)
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.filter(~use_tiktoken).to_pylist()
        )
        encoded = pa.array(
            (array("I", encoding.ids).tobytes() for encoding in encodings), pa.binary()
        )
        return (
            _merge_by_mask(
                use_tiktoken, self._encode_words(texts.filter(use_tiktoken)), encoded
            )
            if use_tiktoken.any()
            else encoded
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in a single tiktoken call, using newlines as delimiters."""
        token_ids = self._words.encode_to_numpy(
            "\n".join(["", *words.to_numpy(zero_copy_only=False), ""])
        )
        newline_idx = np.flatnonzero(token_ids == token_ids[0])
        return to_binary_array(
            np.delete(token_ids, newline_idx),
            4 * (newline_idx - np.arange(len(newline_idx))),
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark split points where whitespace begins and before punctuation that follows a letter or digit."""
        raw = data.tobytes()
        classes = np.frombuffer(
            b"\0\0" + raw.translate(_BYTE_CLASS_TABLE) + b"\0", np.uint8
        )
        two_before = classes[:-2]
        before = classes[1:-1]
        after = classes[2:]
        follows_non_space = (before & (_ALPHANUMERIC | _PUNCTUATION) > 0) | (
            before & _WIDE > 0
        ) & (two_before < _SPACE_PENULTIMATE)
        cuts = follows_non_space & (after == _SPACE) | (before == _ALPHANUMERIC) & (
            after == _PUNCTUATION
        )
        for match in self._added_tokens.finditer(raw):
            cuts[match.start() + 1 : match.end()] = False
        return cuts


def _add_line_start_bounds(bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Add a split point after a piece's leading newline, unless more whitespace follows it."""
    newline_pieces = np.flatnonzero((data[bounds[:-1]] == 10) & (np.diff(bounds) > 1))
    next_classes = np.frombuffer(_BYTE_CLASS_TABLE, np.uint8)[
        data[bounds[newline_pieces] + 1]
    ]
    pieces_to_split = newline_pieces[
        (next_classes > _SPACE) & (next_classes & _SPACE_LEAD == 0)
    ]
    return np.insert(bounds, pieces_to_split + 1, bounds[pieces_to_split] + 1)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"], pre_tokenizer.get("type"), model.get("type"))
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(re.fullmatch(r"<[^<>\s]+>", token["content"]) for token in added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _merge_ranks(config: dict, model: Model) -> dict[bytes, int] | None:
    """Convert the vocabulary to tiktoken ranks, or return None if merging by rank could give different ids.

    Merging by rank matches the tokenizer when ids increase along its merge list and every token encodes to itself.
    """
    vocab = config["model"]["vocab"]
    byte_tokens = [token for token in vocab if len(token) == 1]
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    is_increasing = all(
        vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
    )
    if (
        len(byte_tokens) != 256
        or not is_increasing
        or any(len(model.tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    return {
        token.translate(_UNPRINTABLE_BYTES).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a `tokenizers` JSON file on the driver and broadcast it to the executors."""
    definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast({"definition": definition})


def get_local_encoder(tokenizer: Broadcast) -> CachedEncoder:
    """Return this process's encoder, stored on the broadcast value so that later tasks reuse its cache."""
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = CachedEncoder(state["definition"])
    return state["encoder"]
