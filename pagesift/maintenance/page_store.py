"""A page table that supports batched upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from pagesift.maintenance import changes
from pagesift.maintenance.changes import VERSION_COLUMNS
from pagesift.operators.joins import look_up
from pagesift.sources.journal import DELTA, FULL, Journal
from pagesift.sources.tables import PAGE_FIELDS


class PageStore:
    """A merge-on-read page table that stores the page columns named in `fields`.

    Each batch writes only versions newer than the stored ones, and readers merge these deltas with the
    latest full snapshot. Deletes leave a tombstone, so an older put that arrives late cannot restore the
    page. Each batch is committed atomically under a label, and already committed labels are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[str] = PAGE_FIELDS
    ):
        self.path = path
        self.journal = Journal(spark, path)
        self.quarantine = Journal(spark, f"{path}/quarantine")
        self._columns = ["doc_id", *fields, *VERSION_COLUMNS]

    def create(self, pages: DataFrame) -> None:
        """Write the initial snapshot, unless the store is already initialized."""
        if not self.journal.history():
            with self.journal.entry(FULL, "start") as output_dir:
                self._write(sort_by_id(changes.initial_versions(pages)), output_dir)

    def merge(self, feed: DataFrame, label: str) -> None:
        """Apply one batch of the change feed, and quarantine changes of unknown kind."""
        if self.journal.has(label):
            return
        incoming = changes.to_page_versions(feed)
        version = struct("changed_at", "change_id")
        stored = (
            self.versions_of(incoming)
            .filter("changed_at IS NOT NULL")
            .select("doc_id", version.alias("stored"))
        )
        latest = changes.latest_versions(incoming).join(stored, "doc_id", "left")
        updates = latest.filter(isnull("stored") | (version > col("stored"))).drop(
            "stored"
        )
        self.append(updates, changes.rejected_changes(feed), label)

    def merge_in_batches(self, feed: DataFrame, batches: int) -> None:
        """Apply an entire feed in arrival order. If interrupted, call again to resume."""
        for label, batch in changes.split_by_arrival_time(
            feed, "change_id", batches
        ).items():
            self.merge(batch, label)

    def append(self, versions: DataFrame, rejected: DataFrame, label: str) -> None:
        """Commit `versions` (the latest one per page) as a delta, and quarantine the `rejected` records."""
        if not self.quarantine.has(label):
            self.quarantine.commit({"rejected": rejected}, DELTA, label)
        with self.journal.entry(DELTA, label) as output_dir:
            self._write(versions, output_dir)
        if self.journal.needs_folding():
            self.compact()

    def compact(self) -> None:
        """Compact all deltas into a new full snapshot to keep reads cheap. Called periodically by `append`."""
        self.journal.commit(self._folded_tables(), FULL, "compacted")

    def versions(self) -> DataFrame:
        """Return the latest version of every page, including tombstones."""
        snapshot_entry, *delta_entries = self.journal.current()
        snapshot = self.journal.read("pages", [snapshot_entry])
        if not delta_entries:
            return snapshot
        deltas = self.journal.read("pages", delta_entries)
        return changes.exclude_ids(snapshot, deltas).unionByName(
            changes.latest_versions(deltas)
        )

    def versions_of(self, ids: DataFrame) -> DataFrame:
        """Return the latest stored version for each `doc_id` in `ids`."""
        return changes.latest_versions(
            look_up(self.journal.read("pages"), ids, "doc_id")
        )

    def pages(self) -> DataFrame:
        """Return the current pages, excluding deleted ones."""
        return self.versions().filter("NOT deleted").drop(*VERSION_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return all quarantined records, including duplicate deliveries."""
        return self.quarantine.read("rejected")

    def _write(self, versions: DataFrame, output_dir: str) -> None:
        versions.select(self._columns).write.parquet(f"{output_dir}/pages")

    def _folded_tables(self) -> dict[str, DataFrame]:
        return {"pages": sort_by_id(self.versions())}


def sort_by_id(pages: DataFrame) -> DataFrame:
    """Range-partition and sort a snapshot by `doc_id`, so lookups for a small batch can skip unrelated data."""
    return pages.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
