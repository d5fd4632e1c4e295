"""Streaming sink with exactly-once event processing."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from pagesift.sources.files import Folder
from pagesift.sources.journal import DELTA, FULL, Journal
from pagesift.sources.scratch import store


class DeduplicatingEventSink(ABC):
    """Deduplicates events and commits the new ones together with their derived rows.

    Events with the same `key` are exact duplicates, including `received_at`. Each batch is therefore
    checked only against stored events in its own time range, using Parquet statistics to prune the scan.
    """

    key: str
    # Sort expressions applied to each table during compaction, so later batches can still prune their scans.
    layouts: Mapping[str, tuple[str, ...]] = {"events": ("received_at",)}

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.journal = Journal(spark, path)

    @abstractmethod
    def derive(self, events: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append to each table for the new events."""

    def table(self, name: str) -> DataFrame:
        """Return the current contents of a table."""
        return self.journal.read(name)

    def consume(self, batch: DataFrame, label: str) -> None:
        """Commit a micro-batch, skipping it if it was already committed before a restart."""
        if self.journal.has(label):
            return
        with self.journal.entry(DELTA, label) as entry_dir:
            events = store(self._unseen(batch), f"{entry_dir}/events")
            for name, df in self.derive(events).items():
                df.write.parquet(f"{entry_dir}/{name}")
        if self.journal.needs_folding():
            self.compact()

    def compact(self) -> None:
        """Compact all batches into one journal entry to keep reads cheap. Called periodically by `consume`."""
        table_names = Folder(
            self.journal.spark, self.journal.current()[-1].path
        ).names()
        self.journal.commit(
            {name: self._laid_out(name) for name in table_names}, FULL, "compacted"
        )

    def _laid_out(self, name: str) -> DataFrame:
        df = self.table(name)
        sort_cols = [F.expr(expr) for expr in self.layouts.get(name, ())]
        return (
            df.repartitionByRange(*sort_cols, F.hash(*df.columns)).sortWithinPartitions(
                *sort_cols
            )
            if sort_cols
            else df
        )

    def _unseen(self, batch: DataFrame) -> DataFrame:
        events = batch.dropDuplicates([self.key])
        if not self.journal.history():
            return events
        time_range = (
            batch.agg(
                unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
            )
            .fillna(0)
            .first()
        )
        earliest, latest = (timestamp_micros(lit(micros)) for micros in time_range)
        stored_events = self.table("events").filter(
            col("received_at").between(earliest, latest)
        )
        return events.join(stored_events, self.key, "left_anti").select(batch.columns)
