"""Run streaming queries over an inbox directory, and replay historical data through them."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pagesift.maintenance.changes import split_by_arrival_time
from pagesift.sources.files import Folder
from pagesift.sources.lines import with_source_file, read_lines, write_lines
from pagesift.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, str], None]

MAX_BYTES_PER_BATCH = 64 * 1024**3
REPLAY_DELIVERIES = 3

_INBOX_OPTIONS = {
    "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
    "recursiveFileLookup": True,
}


def read_line_stream(spark: SparkSession, inbox_path: str) -> DataFrame:
    """Stream lines from text files as they arrive in `inbox_path` or its subdirectories."""
    return with_source_file(spark.readStream.options(**_INBOX_OPTIONS).text(inbox_path))


def read_event_stream(spark: SparkSession, inbox_path: str, schema: str) -> DataFrame:
    """Stream rows from Parquet files as they arrive in `inbox_path` or its subdirectories."""
    return spark.readStream.schema(schema).options(**_INBOX_OPTIONS).parquet(inbox_path)


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its label to `handler`, whose tables are stored under `path`.

    The query processes the available data and stops, or keeps running if given a `trigger_interval` such
    as '1 minute'. The checkpoint is stored next to the tables, so a restart resumes from their last commit.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    return writer.trigger(**trigger).start()


def replay_events(
    events_df: DataFrame, key: str, handler: BatchHandler, path: str
) -> None:
    """Replay a table of events through the streaming job at `path`, in arrival order."""
    spark = events_df.sparkSession
    stream_df = read_event_stream(
        spark, _get_inbox_path(spark, path), events_df.schema.toDDL()
    )
    for batch_name, batch_df in split_by_arrival_time(
        events_df, key, REPLAY_DELIVERIES
    ).items():
        if not Folder(spark, f"{_get_inbox_path(spark, path)}/{batch_name}").exists():
            _deliver_atomically(spark, path, batch_name, batch_df.write.parquet)
        start(stream_df, handler, path).awaitTermination()


def replay_lines(lines_df: DataFrame, handler: BatchHandler, path: str) -> None:
    """Replay a `(file_name, raw_line)` table through the streaming job at `path`, as several batches of text files.

    Rerunning on a table that has grown delivers only the new lines. Delivered lines cannot be retracted,
    so a `ValueError` is raised if any of them are missing from the input.
    """
    spark = lines_df.sparkSession
    inbox_path = _get_inbox_path(spark, path)
    pending_df = lines_df.select("raw_line")
    num_prior_batches = len(Folder(spark, inbox_path).names())
    if num_prior_batches:
        delivered_df = read_lines(spark, inbox_path).select("raw_line")
        if not delivered_df.exceptAll(pending_df).isEmpty():
            raise ValueError(
                f"Lines that were delivered to {inbox_path} are no longer in the input. Use a new path."
            )
        pending_df = pending_df.exceptAll(delivered_df)
    for batch_index in range(REPLAY_DELIVERIES):
        batch_df = pending_df.filter(
            pmod(xxhash64("raw_line"), lit(REPLAY_DELIVERIES)) == batch_index
        )
        if not num_prior_batches or not batch_df.isEmpty():
            _deliver_atomically(
                spark,
                path,
                f"lines-{num_prior_batches}-{batch_index}",
                partial(write_lines, batch_df),
            )
        start(read_line_stream(spark, inbox_path), handler, path).awaitTermination()


def _get_inbox_path(spark: SparkSession, path: str) -> str:
    Folder(spark, f"{path}/inbox").create()
    return f"{path}/inbox"


def _deliver_atomically(
    spark: SparkSession, path: str, batch_name: str, write_fn: Callable[[str], None]
) -> None:
    """Stage a batch and move it into the inbox atomically, so that an interrupted replay can be safely rerun."""
    staging_path = f"{path}/drafts/{uuid.uuid4().hex}"
    write_fn(staging_path)
    Folder(spark, staging_path).move_to(f"{_get_inbox_path(spark, path)}/{batch_name}")
