"""Incrementally index crawl files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagesift.maintenance.changes import initial_versions
from pagesift.maintenance.index_store import IndexStore
from pagesift.sources.crawl import (
    DUPLICATE_ID,
    LINE_COLUMNS,
    parse_lines,
    split_valid_and_rejected,
    find_duplicate_ids,
)
from pagesift.sources.scratch import materialize


class IncrementalCrawlIndex(IndexStore):
    """An index of exactly the lines that a single batch load of all the files would accept.

    If a second well-formed line has the same ID, no matter how late it arrives, the page is removed from
    the index, both lines are quarantined, and a tombstone blocks the ID permanently.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LINE_COLUMNS)

    def consume(self, lines_df: DataFrame, label: str) -> None:
        """Commit a micro-batch of `(file_name, raw_line)`, skipping it if it was committed before a restart."""
        if self.journal.has(label):
            return
        records_df = parse_lines(lines_df)
        ids_df = records_df.select("doc_id")
        retracted_df = records_df.limit(0)
        if self.journal.history():
            existing_df = materialize(
                self.versions_of(records_df).select("doc_id", *LINE_COLUMNS, "deleted")
            )
            ids_df = ids_df.unionByName(existing_df.select("doc_id"))
            retracted_df = existing_df.filter("NOT deleted")

        duplicate_ids_df = materialize(find_duplicate_ids(ids_df))
        valid_df, rejected_df = split_valid_and_rejected(records_df, duplicate_ids_df)
        tombstones_df = initial_versions(duplicate_ids_df).withColumns(
            {"change_id": lit(0).cast("long"), "deleted": lit(True)}
        )
        self.append(
            initial_versions(valid_df).unionByName(
                tombstones_df, allowMissingColumns=True
            ),
            rejected_df.select(*LINE_COLUMNS, "reject_reason").union(
                retracted_df.select(*LINE_COLUMNS, lit(DUPLICATE_ID))
            ),
            label,
        )
