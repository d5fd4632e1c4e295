"""Every streaming query recovers with exact results after a crash during its second micro-batch."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pagesift.plans import streams, streams_sql
from pagesift.plans.catalog import all_queries
from pagesift.sources.files import Folder
from tests.comparing import assert_matches_sql
from tests.conditions import checking_written_plans

STREAMING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == streams.__name__
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    """Run the selected streams concurrently, failing each once after a batch is written but before it is committed."""
    base_dir = tmp_path_factory.mktemp("restarts")
    failed_streams = set()
    original_touch = Folder.touch

    def fail_commit_once(commit_dir: Folder, marker: str) -> None:
        stream_name = (
            commit_dir.uri().partition(f"{base_dir.name}/")[2].partition("/")[0]
        )
        if (
            "batch-1" in marker
            and "quarantine" not in commit_dir.uri()
            and stream_name not in failed_streams
        ):
            failed_streams.add(stream_name)
            raise InterruptedError(marker)
        original_touch(commit_dir, marker)

    def assert_recovers(name: str) -> None:
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            STREAMING_QUERIES[name](spark, awkward_dir, str(base_dir / name))
        result_df = STREAMING_QUERIES[name](spark, awkward_dir, str(base_dir / name))
        assert_matches_sql(result_df, getattr(streams_sql, name.upper()), awkward_dir)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with patch.object(
        Folder, "touch", fail_commit_once
    ), checking_written_plans(), ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
        yield {name: pool.submit(assert_recovers, name) for name in selected_names}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_resumes_after_crash(outcomes, name):
    outcomes[name].result()
