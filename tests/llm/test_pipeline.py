"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, length
from tokenizers import Tokenizer

import corpus_pipeline
from pagesift.llm.pretokens import default_tokenizer_path
from pagesift.llm.queries import read
from pagesift.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


def test_stages_remove_injected_cases_and_pack_remaining_documents(spark, tiny_dir):
    sample_df = read(spark, tiny_dir, "documents")
    high_quality_df = sample_df.join(
        read(spark, tiny_dir, "labels").filter("quality = 1"), "doc_id"
    )
    first_words, second_words, third_words = (
        row.text.split() for row in high_quality_df.orderBy(desc("n_chars")).take(3)
    )
    passage = " ".join(first_words[100:160])
    benchmark_item = (
        read(spark, tiny_dir, "benchmark").orderBy(length("text")).first().text
    )
    # Inject synthetic cases: spam, a duplicate document, a repeated passage and benchmark contamination.
    injected_texts = {
        1001: " ".join(f"{word}$$$" for word in first_words[:300]),
        1002: " ".join(first_words),
        1003: " ".join([*second_words[::-2], passage, *second_words[::-3]]),
        1004: " ".join([*third_words[::-2], benchmark_item]),
    }
    injected_df = table(
        spark,
        [*injected_texts.items(), *make_edge_case_rows(2000)],
        "doc_id bigint, text string",
    )
    docs_df = with_conflicting_columns(
        sample_df.unionByName(injected_df, allowMissingColumns=True)
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tiny_dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    assert [sorted(injected_texts.keys() & rows) for rows in stage_outputs] == [
        [1002, 1003, 1004],
        [1003, 1004],
        [1003, 1004],
        [1003],
    ]
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(high_quality_df, "doc_id")
    } <= stage_outputs[0].keys()
    cleaned_row = stage_outputs[-1][1003]
    assert (
        passage not in cleaned_row.text
        and cleaned_row.n_chars
        == len(cleaned_row.text)
        == len(injected_texts[1003]) - len(passage) - 1
    )

    chunks = (
        corpus_pipeline.pack(spark, docs_df, tiny_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert {chunk.doc_id for chunk in chunks} == stage_outputs[-1].keys()
    token_ids = np.frombuffer(
        b"".join(chunk.token_ids for chunk in chunks if chunk.doc_id == 1003), "<u4"
    )
    assert (
        Tokenizer.from_file(default_tokenizer_path()).decode(token_ids[:-1])
        == cleaned_row.text
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tiny_dir, name, stage):
    rows = make_edge_case_rows(2000)
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, tiny_dir)
    expected = dict(rows[:6])
    if name == "packing":
        tokenizer = Tokenizer.from_file(default_tokenizer_path())
        token_counts = Counter()
        for doc_id, text in rows:
            token_counts[doc_id] += len(tokenizer.encode(text or "").ids) + 1
        assert (
            dict(collect_sorted_rows(result_df.groupBy("doc_id").sum("length")))
            == token_counts
        )
        return
    if name == "simhash_near_dedup":
        # Texts with no words share a fingerprint, so they count as duplicates.
        del expected[2001], expected[2002]
    assert result_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == list(expected.items())


def test_empty_input_produces_no_sequences(spark, tiny_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read(spark, tiny_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
