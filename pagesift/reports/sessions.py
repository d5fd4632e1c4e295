"""Sessionization of visitors' search requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, pmod, unix_micros, when

from pagesift.functions.text import normalize_whitespace
from pagesift.operators.joins import balanced_join

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def select_session_requests(log: DataFrame) -> DataFrame:
    """Select `(visitor_id, asked_at, query_text)` for requests with a visitor and timestamp.

    Blank query text becomes null.
    """
    query_text = nullif(normalize_whitespace("query_text"), lit("")).alias("query_text")
    return log.dropna(subset=["visitor_id", "asked_at"]).select(
        "visitor_id", "asked_at", query_text
    )


def half_hour_bucket(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its half-hour bucket, in epoch microseconds."""
    return unix_micros(timestamp_col) - pmod(
        unix_micros(timestamp_col), lit(SESSION_GAP_MICROS)
    )


def sessionize(intervals: DataFrame) -> DataFrame:
    """Add a `session` column, holding the session start time, to `(visitor_id, started_at, ended_at, ...)` rows.

    A session ends after more than 30 minutes of inactivity. Each interval is a single request or an existing
    session. Intervals that start in the same half-hour bucket always share a session, so only the buckets are
    sorted. This limits the window to 48 rows per visitor per day, even for bots.
    """
    bucketed = intervals.withColumn("slot", half_hour_bucket("started_at"))
    window = Window.partitionBy("visitor_id").orderBy("slot")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        unix_micros("first") - unix_micros(max_previous_end) <= SESSION_GAP_MICROS
    )
    bucket_sessions = (
        bucketed.groupBy("visitor_id", "slot")
        .agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select("visitor_id", "slot", F.max("opening").over(window).alias("session"))
    )
    return balanced_join(bucketed, bucket_sessions, ["visitor_id", "slot"]).drop("slot")
