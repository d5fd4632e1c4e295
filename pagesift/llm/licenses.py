"""Detect license notices and SPDX tags in documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The words of a batch of
texts are joined with single spaces, and an Aho-Corasick automaton finds all notice phrases and
`SPDX-License-Identifier` tags in one pass, regardless of punctuation or line breaks. The expression following
a tag is then parsed from the original text. No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)

from pagesift.llm.batches import byte_view, chunks
from pagesift.llm.documents import select_texts
from pagesift.llm.license_catalog import (
    LICENSES,
    ALL_RIGHTS_RESERVED_LABEL,
    UNKNOWN,
    UNKNOWN_LABEL,
    License,
)
from pagesift.llm.license_expressions import evaluate_postfix, to_postfix

NOTICE, TAG, BAD_TAG = "notice", "tag", "bad_tag"

_SPDX_TAG_PHRASE = "spdx license identifier"
_SPDX_TAG_END_RE = re.compile(r"identifier[ \t]*:", re.IGNORECASE)
_SPACE, _LINE_FEED = b" \n"
# Maps non-word bytes to spaces and lowercases ASCII letters.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "findings array<struct<word bigint, kind string, wording string, labels array<string>, score double>>"
)
_LICENSE_MATCH_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "wording": pa.string(),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, licenses: Mapping[str, License] = LICENSES
) -> DataFrame:
    """Scan documents for licenses and return `(doc_id, n_words, findings, labels, score)` for each row.

    Each finding holds the index of its first `word`, its `kind`, the matched `wording`, its license `labels` and
    a `score` from 0 (public domain) to 1 (proprietary). All matches are reported, including overlapping ones,
    ordered by start and then by length. A tag is scored by evaluating its expression; an unparseable tag is
    treated as an unknown license.

    A document's `score` is that of its most restrictive tag or, if it has no tags, its most restrictive notice.
    "All rights reserved" is scored only if no other license is found. Documents without findings score 0.

    Null or empty text has zero words. Rows with null or duplicate IDs are processed normally, texts are never
    truncated, extra columns are ignored, and empty input yields an empty result.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_PhraseMatcher(licenses).scan, chunks(batches))

    scanned = select_texts(docs).mapInArrow(scan_partition, _SCAN_SCHEMA)
    tags = F.filter("findings", lambda finding: finding["kind"] != NOTICE)
    grants = F.filter(
        "findings",
        lambda finding: ~array_contains(finding["labels"], ALL_RIGHTS_RESERVED_LABEL),
    )
    score = coalesce(
        *(array_max(matches["score"]) for matches in (tags, grants, col("findings"))),
        lit(0.0),
    )
    return scanned.withColumns(
        {"labels": distinct_labels(col("findings")), "score": score}
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct license labels in an array of findings."""
    return sort_array(array_distinct(flatten(findings["labels"])))


class _WordStream:
    """A batch of texts normalized into one string, with a space after each word and a line feed before each text."""

    def __init__(self, texts: pa.Array):
        data, offsets = byte_view(texts)
        # Latin-1 decodes each byte to one character, so array offsets are also string offsets.
        raw = np.insert(data, np.repeat(offsets, 2), _LINE_FEED).tobytes()
        self.original = raw.decode("latin-1")
        separator_offsets = offsets + 2 * np.arange(len(offsets))

        normalized = np.frombuffer(raw.translate(_NORMALIZATION_TABLE), np.uint8)
        is_word_byte = normalized != _SPACE
        follows_word_byte = np.roll(is_word_byte, 1)
        self.original_starts = np.flatnonzero(is_word_byte & ~follows_word_byte)
        self.text_bounds = np.searchsorted(self.original_starts, separator_offsets)

        collapsed = normalized[is_word_byte | follows_word_byte]
        text_starts = np.append(0, np.flatnonzero(collapsed == _SPACE) + 1)[
            self.text_bounds[:-1]
        ]
        joined = np.insert(
            collapsed,
            np.repeat(text_starts, 2),
            np.tile([_LINE_FEED, _SPACE], len(text_starts)),
        )
        self.starts = np.flatnonzero(
            (joined[:-1] == _SPACE) & (joined[1:] != _LINE_FEED)
        )
        self.words = joined.tobytes().decode("latin-1")


class _PhraseMatcher:
    """Aho-Corasick matcher for license phrases. Phrases are padded with spaces to match whole words only."""

    def __init__(self, licenses: Mapping[str, License]):
        self._licenses = licenses
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        labels_by_phrase: dict[bytes, list[str]] = {_SPDX_TAG_PHRASE.encode(): []}
        for label, entry in licenses.items():
            for phrase in entry.phrases:
                labels_by_phrase.setdefault(
                    b" ".join(phrase.encode().translate(_NORMALIZATION_TABLE).split()),
                    [],
                ).append(label)
        for phrase_id, phrase in enumerate(labels_by_phrase):
            self._automaton.add_word(f" {phrase.decode('latin-1')} ", phrase_id)
        self._automaton.make_automaton()
        self._word_counts = np.array(
            [len(phrase.split()) for phrase in labels_by_phrase]
        )
        self._notices = [
            (
                NOTICE,
                phrase.decode(),
                sorted(labels),
                max((licenses[label].score for label in labels), default=0.0),
            )
            for phrase, labels in labels_by_phrase.items()
        ]

    def scan(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return the word count and findings of each text. Only SPDX tags are processed individually."""
        stream = _WordStream(chunk["text"])
        ends, entry_ids = (
            np.fromiter(
                chain.from_iterable(self._automaton.iter(stream.words)), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        last_words = np.searchsorted(stream.starts, ends) - 1
        first_words = last_words - self._word_counts[entry_ids] + 1

        entries = list(self._notices)
        for match_index in np.flatnonzero(entry_ids == 0):
            if tag_end := _SPDX_TAG_END_RE.match(
                stream.original, stream.original_starts[last_words[match_index]]
            ):
                entry_ids[match_index] = len(entries)
                entries.append(self._read_tag(stream.original, tag_end.end()))
        order = np.argsort(first_words, kind="stable")
        order = order[entry_ids[order] > 0]

        bounds = np.searchsorted(first_words[order], stream.text_bounds)
        word_indices = first_words[order] - np.repeat(
            stream.text_bounds[:-1], np.diff(bounds)
        )
        fields = pa.array(entries, _LICENSE_MATCH_TYPE).take(entry_ids[order]).flatten()
        findings = pa.StructArray.from_arrays(
            [pa.array(word_indices), *fields], ["word", *_LICENSE_MATCH_TYPE.names]
        )
        doc_findings = pa.ListArray.from_arrays(bounds.astype(np.int32), findings)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(stream.text_bounds),
                "findings": doc_findings,
            }
        )

    def _read_tag(self, text: str, start: int) -> tuple[str, str, list[str], float]:
        try:
            postfix, end = to_postfix(text, start)
            result = evaluate_postfix(postfix, self._licenses)
        except ValueError:
            return BAD_TAG, _SPDX_TAG_PHRASE, [UNKNOWN_LABEL], UNKNOWN
        return TAG, text[start:end].strip(), sorted(result.labels), result.score
