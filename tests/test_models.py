"""Tests for trained models, using brute force, held-out data or synthetic text with a known structure."""

import random

import numpy as np
import pytest
from pagesift.operators.blocks import BlockMatrix
from pagesift.operators.indexing import index_pages
from pagesift.operators.partitioning import task_count
from pagesift.plans.shared_sql import IS_MEANINGFUL_TERM, WEB_INDEX, build_statement
from pagesift.sources.tables import read_pages
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up_tables import write_tables

TOPIC_COUNT = 40


def make_page_rows(bodies):
    return [
        (doc_id, None, None, None, None, body) for doc_id, body in enumerate(bodies)
    ]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic pages where page `n` mixes words from topic `n % 40`, such as `s7w3`, with stop words."""
    rng = random.Random(11)

    def make_body(topic):
        return " ".join(
            rng.choice([f"s{topic}w{rng.randrange(12)}"] * 3 + ["the", "of"])
            for _ in range(14)
        )

    bodies = [make_body(doc_id % TOPIC_COUNT) for doc_id in range(TOPIC_COUNT * 20)] + [
        None,
        " ",
        "alone",
    ]
    queries = [(topic, f"s{topic}w0") for topic in range(TOPIC_COUNT)] + [
        (-1, None),
        (-2, "unknown"),
    ]
    tables = {"web_pages": make_page_rows(bodies), "search_queries": queries}
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_large_model_is_applied_without_shuffling_blocks(
    spark, planted_dir, split_everything
):
    index = index_pages(read_pages(spark, planted_dir))
    matrix = BlockMatrix.of_index(index)

    def count_missing_terms(rows, entries):
        return {"missing": [len(rows.terms) - entries.num_rows]}

    missing_counts = matrix.apply(
        index.vocabulary.terms, count_missing_terms, "missing bigint"
    )
    assert collect_sorted_rows(missing_counts) == [(0,)] * matrix.blocks.count()
    plan_above_block_scan = (
        get_physical_plan(missing_counts)
        .partition("FlatMapCoGroupsInArrow")[2]
        .partition("Scan parquet")[0]
    )
    assert plan_above_block_scan and "Exchange" not in plan_above_block_scan
    assert len(matrix.blocks.inputFiles()) <= task_count(spark) < matrix.count
