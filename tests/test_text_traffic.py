"""Page bodies are shuffled only when necessary."""

from pagesift.operators import partitioning
from pagesift.sources.scratch import materialize
from tests.scans import count_shuffled_rows


def test_table_with_one_large_file_per_core_is_not_repartitioned(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    pages = materialize(
        spark.range(0, 1_000, 1, num_cores).selectExpr(
            "id AS doc_id", "'word ' || id AS body"
        )
    )
    assert count_shuffled_rows(partitioning.spread(pages), "body") == 1_000
    monkeypatch.setattr(partitioning, "_FILE_BYTES", 100)
    assert count_shuffled_rows(partitioning.spread(pages), "body") == 0
