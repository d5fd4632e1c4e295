"""Extract the main text of web pages by removing content that repeats across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that
occur on multiple pages. Blocks covered by these template substrings are dropped and unique runs are kept.
Markup heuristics then remove boilerplate that repetition cannot detect, such as reader comments or the
menu of a single-page host.

Large hosts are split into shards. Each shard emits even the substrings it sees only once, so page counts
are exact and results do not depend on the sharding. To limit the cost, only a quarter of the substrings
are sampled. Sampling depends only on content and still covers every repeated block from end to end.
"""

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
)

from pagesift.llm.batches import (
    HASH_MULTIPLIER,
    Words,
    hash_binary_values,
    lengths_to_offsets,
    rolling_hashes,
)
from pagesift.llm.documents import repartition_if_small, sanitize_text
from pagesift.llm.html_articles import (
    BlockFeatures,
    TemplateRules,
    flag_article_blocks,
    flag_template_blocks,
)
from pagesift.llm.html_blocks import FURNITURE, LINKS, BlockParser
from pagesift.operators.joins import prepare_lookup_side

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARSED_SCHEMA = "host bigint, page_id bigint, url string, texts binary, kinds array<int>, flags array<tinyint>, depths array<int>"
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, repeated_blocks bigint, furniture_blocks bigint"


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return `(page_id, url, text, repeated_blocks, furniture_blocks)` for each `(page_id, url, html)` row.

    Retained blocks are joined with blank lines. `repeated_blocks` counts blocks removed as host template,
    and `furniture_blocks` counts additional blocks removed based on markup. Null or textless HTML yields
    empty text. Pages with a null or hostless URL are grouped as one host. Rows with null or duplicate IDs
    are processed normally. Republished articles are preserved, because only content that occurs on more
    pages than a page's own text can be classified as template. Pages are never truncated, extra columns
    are ignored, and empty input yields an empty result.
    """
    host = xxhash64(
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    ).alias("host")
    key_cols = [col("page_id").cast("bigint"), col("url").cast("string")]
    host_pages = pages.select(host, *key_cols, sanitize_text("html").alias("html"))
    shards_needed = greatest(
        count("*") / rules.shard_pages, F.sum(octet_length("html")) / rules.shard_bytes
    )
    large_hosts = (
        host_pages.groupBy("host")
        .agg(ceil(shards_needed).alias("shards"))
        .filter("shards > 1")
    )
    # Both passes reuse this shuffle, so pages are parsed and shuffled only once.
    sharded = (
        repartition_if_small(host_pages)
        .mapInArrow(_parse_pages, _PARSED_SCHEMA)
        .join(prepare_lookup_side(large_hosts), "host", "left")
        .withColumn(
            "shard",
            expr(
                "xxhash64(host, pmod(xxhash64(page_id, url, texts), coalesce(shards, 1)))"
            ),
        )
        .repartition("shard")
        .groupBy("shard")
    )
    counts = sharded.applyInArrow(
        lambda shard: _count_page_frequencies(shard, rules),
        "shard bigint, substring bigint, pages int",
    )
    host_page_count = F.sum("pages").over(Window.partitionBy("substring"))
    template = counts.withColumn("pages", host_page_count).filter("pages > 1")
    cogrouped = sharded.cogroup(template.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, substrings: _extract_shard(shard, substrings, rules),
        _EXTRACTED_SCHEMA,
    )


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` symbols using prefix doubling, and return their positions and ranks.

    Suffixes shorter than `depth` are omitted. Adjacent suffixes have equal ranks if and only if they share
    a prefix of `depth` symbols; ties are ordered by position.
    """
    ranks, prefix_len = symbols.astype(np.int64), 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_len = prefix_len + step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = BlockParser()
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            chunk = batch.slice(start, 256)
            parsed = [parser.read(page) for page in chunk["html"].to_pylist()]
            yield pa.record_batch(
                {name: chunk[name] for name in ("host", "page_id", "url")}
                | {
                    "texts": [
                        zlib.compress("\n".join(blocks.texts).encode())
                        for blocks in parsed
                    ],
                    "kinds": pa.array(
                        [blocks.kinds for blocks in parsed], pa.list_(pa.int32())
                    ),
                    "flags": pa.array(
                        [blocks.flags for blocks in parsed], pa.list_(pa.int8())
                    ),
                    "depths": pa.array(
                        [blocks.shared_depths for blocks in parsed],
                        pa.list_(pa.int32()),
                    ),
                }
            )


class _TokenStream:
    """The concatenated tokens of a shard's pages. Each block contributes its kind, followed by its words."""

    def __init__(self, shard: pa.Table):
        pages = map(zlib.decompress, shard["texts"].to_pylist())
        self.texts = [text for page in pages if page for text in page.split(b"\n")]
        list_columns = (
            shard[name].combine_chunks() for name in ("kinds", "flags", "depths")
        )
        self.kinds, self.flags, self.depths = (
            column.flatten().to_numpy() for column in list_columns
        )
        kinds, kind_codes = np.unique(self.kinds, return_inverse=True)
        words = Words.of(pa.array(self.texts, pa.large_binary()))
        self.symbols = np.insert(
            words.codes, words.offsets[:-1], len(words.vocabulary) + kind_codes
        )
        self.block_tokens = words.offsets + np.arange(len(self.texts) + 1)
        self.page_blocks = lengths_to_offsets(
            pc.list_value_length(shard["kinds"]).to_numpy()
        )
        self.page_of = np.repeat(
            np.arange(shard.num_rows), np.diff(self.block_tokens[self.page_blocks])
        )
        self._hashes = np.concatenate(
            [hash_binary_values(words.vocabulary), kinds.astype(np.uint64)]
        )[self.symbols]
        self._host = shard["host"][0].as_py()

    def substrings(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the window at each token and a mask of the sampled windows.

        Hashes are consistent across a host's shards. A window is sampled if it starts or ends a block, or
        if its minimum token hash is in the first or last position. Consecutive sampled windows always
        overlap (closed syncmers; Edgar, 2021).
        """
        hashes = rolling_hashes(self._hashes, window).view(np.int64) ^ self._host
        shifted = [self._hashes[shift : shift + len(hashes)] for shift in range(window)]
        is_sampled = np.minimum(shifted[0], shifted[-1]) == reduce(np.minimum, shifted)
        boundary_starts = np.concatenate(
            [self.block_tokens, self.block_tokens - window]
        )
        is_sampled[
            boundary_starts[(boundary_starts >= 0) & (boundary_starts < len(hashes))]
        ] = True
        return hashes, is_sampled & (
            self.page_of[: len(hashes)] == self.page_of[window - 1 :]
        )

    def places(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, prefix hashes and position hashes of candidate content blocks.

        Each block has two position hashes, which combine its prefix with its offset from the start and from
        the end of the page. For a block of at least `window` tokens, the prefix is its first substring.
        """
        is_candidate = self.flags & (FURNITURE | LINKS) == 0
        block_indices = np.flatnonzero(is_candidate)
        offsets = lengths_to_offsets(is_candidate)
        first_tokens = self.block_tokens[block_indices]
        last_tokens = self.block_tokens[block_indices + 1] - 1
        prefix_hashes = np.zeros(len(block_indices), np.uint64)
        for step in range(window):
            prefix_hashes = (
                prefix_hashes
                + self._hashes[np.minimum(first_tokens + step, last_tokens)]
            ) * HASH_MULTIPLIER
        page_bounds = self.page_blocks[
            self.page_of[first_tokens] + np.array([[0], [1]])
        ]
        position_hashes = (
            prefix_hashes
            + (offsets[block_indices] - offsets[page_bounds]).view(np.uint64)
        ) * HASH_MULTIPLIER
        return (
            block_indices,
            prefix_hashes.view(np.int64) ^ self._host,
            position_hashes.view(np.int64) ^ self._host,
        )


def _count_page_frequencies(shard: pa.Table, rules: TemplateRules) -> pa.Table:
    """Count the shard's pages per substring and block position. Single-shard hosts omit keys seen only once."""
    stream = _TokenStream(shard)
    substrings, is_sampled = stream.substrings(rules.window)
    suffixes, ranks = build_suffix_array(stream.symbols, rules.window)
    suffixes, ranks = suffixes[is_sampled[suffixes]], ranks[is_sampled[suffixes]]
    is_group_start = np.diff(ranks, prepend=-1) != 0
    is_new_page = is_group_start | (np.diff(stream.page_of[suffixes], prepend=-1) != 0)
    block_indices, prefix_hashes, position_hashes = stream.places(rules.window)
    short_prefix_hashes = prefix_hashes[
        np.diff(stream.block_tokens)[block_indices] < rules.window
    ]
    block_keys, block_key_counts = np.unique(
        np.append(short_prefix_hashes, position_hashes), return_counts=True
    )

    keys = np.concatenate([substrings[suffixes[is_group_start]], block_keys])
    counts = np.concatenate(
        [np.bincount(np.cumsum(is_group_start)[is_new_page] - 1), block_key_counts]
    ).astype(np.int32)
    selected = np.flatnonzero((counts > 1) | shard["shards"][0].is_valid)
    selected = selected[np.argsort(keys[selected])]
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(selected)),
            "substring": keys[selected],
            "pages": counts[selected],
        }
    )


def _block_repeat_stats(
    stream: _TokenStream, template: pa.Table, rules: TemplateRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per block, the page frequency of the substrings covering most of it and its positional stability."""
    template = template.sort_by("substring")
    template_keys, template_counts = (
        np.append(template[name].to_numpy(), 1) for name in ("substring", "pages")
    )

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(template_keys[:-1], keys)
        return np.where(template_keys[indices] == keys, template_counts[indices], 1)

    substrings, is_sampled = stream.substrings(rules.window)
    starts = np.flatnonzero(is_sampled)
    page_counts = lookup_counts(substrings[is_sampled])
    token_freqs = np.ones(len(stream.symbols), np.int64)
    for shift in range(rules.window):
        token_freqs[starts + shift] = np.maximum(
            token_freqs[starts + shift], page_counts
        )
    sizes = np.diff(stream.block_tokens)
    sorted_freqs = (
        np.sort(np.repeat(np.arange(len(sizes)), sizes) << 40 | token_freqs)
        & (1 << 40) - 1
    )
    block_freqs = sorted_freqs[
        stream.block_tokens[1:] - np.ceil(rules.block_coverage * sizes).astype(np.int64)
    ]

    stability, (block_indices, prefix_hashes, position_hashes) = np.zeros(
        len(sizes)
    ), stream.places(rules.window)
    stability[block_indices] = lookup_counts(position_hashes).max(axis=0) / np.maximum(
        lookup_counts(prefix_hashes), block_freqs[block_indices]
    )
    return block_freqs, stability


def _extract_shard(
    shard: pa.Table, template: pa.Table, rules: TemplateRules
) -> pa.Table:
    stream = _TokenStream(shard)
    features = (np.diff(stream.block_tokens), stream.kinds, stream.flags, stream.depths)
    blocks = list(
        map(
            BlockFeatures,
            *(
                column.tolist()
                for column in (*features, *_block_repeat_stats(stream, template, rules))
            )
        )
    )
    texts = []
    template_counts = []
    boilerplate_counts = []
    for bounds in pairwise(stream.page_blocks.tolist()):
        page_slice = slice(*bounds)
        template_mask = flag_template_blocks(blocks[page_slice], rules)
        article_mask = flag_article_blocks(blocks[page_slice], template_mask)
        texts.append(b"\n\n".join(compress(stream.texts[page_slice], article_mask)))
        template_counts.append(sum(template_mask))
        boilerplate_counts.append(
            len(article_mask) - sum(article_mask) - sum(template_mask)
        )
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pa.array(texts, pa.string()),
            "repeated_blocks": pa.array(template_counts, pa.int64()),
            "furniture_blocks": pa.array(boilerplate_counts, pa.int64()),
        }
    )
