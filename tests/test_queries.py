"""Tests that every catalog query with DuckDB reference SQL returns exactly the same rows as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from pagesift.plans.catalog import all_queries
from tests.comparing import assert_matches_sql
from tests.conditions import (
    FORCE_SPLIT_CONF,
    assert_scalable_plan,
    checking_written_plans,
)

QUERIES = all_queries()

CORE_QUERIES = [
    *(
        "corpus_load",
        "build_index",
        "build_index_from_folder",
        "postings_export",
        "search_index_files",
    ),
    *(
        "search_one_query",
        "search_ranked",
        "search_top_k",
        "cluster_hits",
        "search",
        "results_export",
    ),
]
FORCE_SPLIT_QUERIES = [
    *(
        "corpus_validate",
        "build_index",
        "search_filtered",
        "search_phrase",
        "search_by_site",
        "more_like_this",
    ),
    *(
        "cluster_finalize_keep_all",
        "related_terms",
        "spelling_suggestions",
        "query_groups",
        "index_update",
    ),
    *(
        "centre_distances",
        "kmeans_step",
        "ranking_drift",
        "query_segmentation",
        "query_reformulations",
    ),
]
EMPTY_INPUT_QUERIES = [
    "corpus_size",
    "search",
    "cluster_corpus",
    "corpus_upsert",
    "query_groups",
    "stream_query_trends",
]


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def check(name: str, spark, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_scalable_plan(result)
    assert_matches_sql(result, get_reference_sql(name), data_dir)


CASES = [
    *(("awkward", name) for name in QUERIES if get_reference_sql(name)),
    *(("split", name) for name in FORCE_SPLIT_QUERIES),
    *(("sample", name) for name in CORE_QUERIES),
    *(("empty", name) for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, small_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because each one leaves most cores idle."""
    split_session = spark.newSession()
    for key, value in FORCE_SPLIT_CONF.items():
        split_session.conf.set(key, value)
    scenarios = {
        "awkward": (spark, awkward_dir),
        "split": (split_session, awkward_dir),
        "sample": (spark, small_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with checking_written_plans(), ThreadPoolExecutor(5) as pool:
        yield {
            (scenario, name): pool.submit(check, name, *scenarios[scenario])
            for scenario, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
