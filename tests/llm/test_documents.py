"""Tests for the ID deduplication and tokenization shared by all operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from pagesift.llm.batches import Words, chunks
from pagesift.llm.documents import deduplicate_by_key
from tests.llm.corpora import documents


def test_deduplicate_keeps_max_row_per_id_with_arbitrary_extra_columns(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (1, None), (None, "c")]).withColumn(
        "a.b", expr("map('own', text)")
    )
    (row,) = deduplicate_by_key(docs).collect()
    assert (row.doc_id, row.text, row["a.b"], list(row.asDict())) == (
        1,
        "b",
        {"own": "b"},
        docs.columns,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0", max_size=12), max_size=8))
def test_chunked_tokenization_matches_bytes_split(texts):
    actual = []
    for chunk in chunks(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size=10
    ):
        words = Words.of(chunk["text"])
        actual += pa.ListArray.from_arrays(
            words.offsets, words.vocabulary.take(words.codes)
        ).to_pylist()
    assert actual == [text.encode().split() for text in texts]
