"""Deduplicate paragraphs and passages across documents, keeping one copy of each.

Paragraphs are bucketed with MinHash LSH, candidates are verified by exact Jaccard similarity (see `paragraph_links`),
and only the first paragraph of each connected component is kept. A passage pasted into the middle of a paragraph
leaves that paragraph too dissimilar to match, so overlapping word blocks are bucketed as well (see `minhash`).
Candidate blocks must match exactly, because removing a merely similar block would also remove its unique words.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from pagesift.llm.batches import merge_spans
from pagesift.llm.documents import select_texts, deduplicate_by_key, sanitize_text
from pagesift.llm.hot_keys import with_group_aggregates
from pagesift.llm.minhash import ParagraphDedupRules, MinHasher
from pagesift.llm.paragraph_links import (
    find_paragraph_collisions,
    find_similar_paragraphs,
)
from pagesift.operators.components import connected_components
from pagesift.sources.scratch import materialize, release, scratch_step

_SPAN_COLUMNS = ("doc_id", "start", "length")
_WORD_RE = re.compile(r"(\S+)", re.ASCII)


def remove_duplicate_passages(
    docs: DataFrame,
    rules: ParagraphDedupRules = ParagraphDedupRules(),
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove duplicate paragraphs and passages from `text`, adding `removed_words` and `removed_paragraphs`.

    The first occurrence, ordered by id and then position, is kept. Texts with nothing to remove, including nulls,
    are unchanged; a text that loses all its words becomes empty. Other columns pass through, except that existing
    columns with the added names are replaced. Rows with a null id are dropped, and duplicate ids keep the maximum
    row. With `passage_words=None`, only paragraphs are removed.
    Texts are never truncated, and empty input gives empty output.
    """
    docs = deduplicate_by_key(docs.drop("removed_words", "removed_paragraphs"))
    spans_by_doc = (
        find_duplicate_spans(select_texts(docs), MinHasher(rules, passage_words))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("start", "length")).alias("spans"),
            count_if("paragraph").alias("paragraphs"),
        )
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    # Marked nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, words bigint"
    ).asNondeterministic()
    affected_text = when(col("spans").isNotNull(), sanitize_text("row.text"))
    edited = joined.withColumn(
        "cut", remove_spans_udf(affected_text, "spans.start", "spans.length")
    )
    return edited.select(
        col("row").withField("text", coalesce("cut.text", "row.text")).alias("row"),
        col("cut.words").alias("removed_words"),
        coalesce("paragraphs", lit(0)).alias("removed_paragraphs"),
    ).select("row.*", "removed_words", "removed_paragraphs")


def find_duplicate_spans(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Materialize the word spans to remove as `(doc_id, start, length, paragraph)`. Spans may overlap.

    Exact duplicates are identified by `node`, and only the first occurrence is verified. A single pass over the
    texts computes the verification hashes for both paragraphs and runs.
    """
    with scratch_step(texts.sparkSession) as persist:
        signatures = materialize(hasher.sign(texts))
        paragraphs = materialize(
            _flag_later_occurrences(signatures.filter("paragraph"), "node")
        )
        runs = _find_run_collisions(signatures.filter("NOT paragraph"))
        release(signatures)

        distinct_paragraphs = paragraphs.filter("NOT later")
        bucket_members = find_paragraph_collisions(distinct_paragraphs)
        candidates = distinct_paragraphs.join(
            bucket_members, "node", "left_semi"
        ).selectExpr(*_SPAN_COLUMNS, "paragraph", "node AS key")
        candidates = candidates.union(
            runs.filter("NOT later").selectExpr(*_SPAN_COLUMNS, "false", "bucket")
        )
        hashed_candidates = materialize(hasher.with_hashes(candidates, texts))

        def select_duplicates(flagged: DataFrame, is_paragraph: bool) -> DataFrame:
            return flagged.filter("later").select(
                *_SPAN_COLUMNS, lit(is_paragraph).alias("paragraph")
            )

        verified_paragraphs = _verify_paragraphs(
            hashed_candidates.filter("paragraph"), bucket_members, hasher.rules
        )
        verified_blocks = _verify_blocks(
            hashed_candidates.filter("NOT paragraph"), hasher.block_words
        )
        exact_duplicates = select_duplicates(paragraphs, True).union(
            select_duplicates(runs, False)
        )
        return persist(
            exact_duplicates.union(select_duplicates(verified_paragraphs, True)).union(
                select_duplicates(verified_blocks, False)
            )
        )


def _find_run_collisions(runs: DataFrame) -> DataFrame:
    """Materialize duplicate runs (flagged `later`) and the first occurrences of distinct runs that share a `bucket`."""
    banded = runs.select(*_SPAN_COLUMNS, "node", explode("bands").alias("bucket"))
    aggregates = {
        "first": F.min("doc_id"),
        "last": F.max("doc_id"),
        "lowest": F.min("node"),
        "highest": F.max("node"),
    }
    with scratch_step(runs.sparkSession) as persist:
        collisions = materialize(
            with_group_aggregates(banded, "bucket", **aggregates)
            .withColumn("mixed", expr("lowest < highest"))
            .filter("doc_id > first OR mixed AND first < last")
            .select(*banded.columns, "mixed")
        )
        mixed_runs = _flag_later_documents(
            collisions.filter("mixed"), "bucket", "node"
        ).select(*_SPAN_COLUMNS, "bucket", "later")
        return persist(
            mixed_runs.union(
                collisions.filter("NOT mixed").selectExpr(
                    *_SPAN_COLUMNS, "null", "true"
                )
            )
        )


def _verify_paragraphs(
    candidates: DataFrame, bucket_members: DataFrame, rules: ParagraphDedupRules
) -> DataFrame:
    """Return the candidate paragraphs, flagging all but the first of each connected component as `later`."""
    shingle_sets = materialize(
        candidates.selectExpr("key AS node", "array_distinct(hashes) AS shingles")
    )
    roots = connected_components(
        find_similar_paragraphs(bucket_members, shingle_sets, rules)
    )
    with_roots = candidates.selectExpr(*_SPAN_COLUMNS, "key AS node").join(
        roots, "node", "left"
    )
    return _flag_later_occurrences(
        materialize(
            with_roots.selectExpr(*_SPAN_COLUMNS, "coalesce(root, node) AS root")
        ),
        "root",
    )


def _verify_blocks(candidates: DataFrame, block_words: int) -> DataFrame:
    """Explode candidate runs into blocks, flagging those with an exact match in an earlier document as `later`."""
    blocks = candidates.selectExpr(
        "doc_id", "start", "key", "posexplode(hashes) AS (shift, block)"
    )
    blocks = blocks.selectExpr("doc_id", "start + shift AS start", "key", "block")
    return _flag_later_documents(blocks, "key", "block").withColumn(
        "length", lit(block_words)
    )


def _flag_later_occurrences(spans: DataFrame, key: str) -> DataFrame:
    position = struct("doc_id", "start")
    return (
        with_group_aggregates(spans, key, first=F.min(position))
        .withColumn("later", position > col("first"))
        .drop("first")
    )


def _flag_later_documents(spans: DataFrame, *keys: str) -> DataFrame:
    return (
        with_group_aggregates(spans, *keys, first=F.min("doc_id"))
        .withColumn("later", expr("doc_id > first"))
        .drop("first")
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid()).tolist():
        span_starts = starts[row].values.to_numpy()
        merged_starts, merged_ends = merge_spans(
            span_starts, span_starts + lengths[row].values.to_numpy()
        )
        cleaned_texts[row] = remove_word_spans(
            texts[row].as_py(), merged_starts.tolist(), merged_ends.tolist()
        )
        removed_counts[row] = (merged_ends - merged_starts).sum()
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), pa.array(removed_counts)],
        ["text", "words"],
    )


def remove_word_spans(text: str, starts: list[int], ends: list[int]) -> str:
    """Remove disjoint word spans from `text`, keeping whichever separator around each span has more newlines."""
    parts = _WORD_RE.split(text)
    for start, end in zip(reversed(starts), reversed(ends)):
        is_interior = start > 0 and 2 * end + 1 < len(parts)
        separator = (
            max(
                parts[2 * start],
                parts[2 * end],
                key=lambda whitespace: whitespace.count("\n"),
            )
            if is_interior
            else ""
        )
        parts[2 * start : 2 * end + 1] = [separator]
    return "".join(parts)
