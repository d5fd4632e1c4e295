"""Incremental sessionization of the search request stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from pagesift.operators.joins import balanced_join
from pagesift.reports.sessions import (
    SESSION_GAP_MICROS,
    select_session_requests,
    sessionize,
)
from pagesift.sources.scratch import materialize
from pagesift.streaming.sink import DeduplicatingEventSink

# Up to this many visitors can need a long lookback (e.g. always-active bots) without widening the scan for the rest.
MAX_OUTLIER_VISITORS = 200

_SESSION_KEY = ["visitor_id", "session"]
_COUNT_COLUMNS = ("request_count", "distinct_queries")


class SearchSessions(DeduplicatingEventSink):
    """Incrementally maintains the `sessions` table, including open sessions.

    Historical requests are never reprocessed. Session timestamps and counts merge directly, and the
    `tried` table stores each session's distinct queries. When a batch extends or merges sessions, it
    retracts the old rows by writing them with negated counts, then appends the updated sessions.
    """

    key = "request_id"
    layouts = {
        **DeduplicatingEventSink.layouts,
        "sessions": ("ended_at",),
        "tried": ("unix_seconds(asked_at) div 86400", "visitor_id"),
    }

    def derive(self, events: DataFrame) -> dict[str, DataFrame]:
        new_requests = select_session_requests(events)
        request_intervals = new_requests.selectExpr(
            "visitor_id", "asked_at AS started_at", "asked_at AS ended_at", "query_text"
        )
        if self.journal.history():
            reopened = materialize(self._within_reach(new_requests))
            stored_queries = self.table("tried")
        else:
            zero_counts = {name: lit(0).cast("long") for name in _COUNT_COLUMNS}
            reopened = (
                request_intervals.drop("query_text").withColumns(zero_counts).limit(0)
            )
            stored_queries = new_requests.limit(0)
        sessionized = materialize(
            sessionize(
                request_intervals.unionByName(reopened, allowMissingColumns=True)
            )
        )

        # When stored sessions merge, the one with the most distinct queries is the base, used only for lookups.
        base_session = F.max(
            struct("distinct_queries", "started_at", "ended_at")
        ).alias("base")
        request_count = F.sum(coalesce("request_count", lit(1))).alias("request_count")
        merged = sessionized.groupBy(_SESSION_KEY).agg(
            F.max("ended_at").alias("ended_at"), request_count, base_session
        )
        base_sessions = merged.filter("base.distinct_queries > 0").select(
            *_SESSION_KEY, "base.started_at", "base.ended_at"
        )
        non_base_sessions = sessionized.filter("distinct_queries > 0").join(
            base_sessions, [*_SESSION_KEY, "started_at"], "left_anti"
        )
        batch_queries = sessionized.filter("query_text IS NOT NULL").selectExpr(
            *_SESSION_KEY, "query_text", "started_at AS asked_at"
        )
        new_queries = materialize(
            batch_queries.unionByName(
                _reassign_session_queries(stored_queries, non_base_sessions)
            )
            .groupBy(*_SESSION_KEY, "query_text")
            .agg(F.max("asked_at").alias("asked_at"))
            .join(
                _reassign_session_queries(stored_queries, base_sessions),
                [*_SESSION_KEY, "query_text"],
                "left_anti",
            )
        )
        sessions = merged.join(
            new_queries.groupBy(_SESSION_KEY).count(), _SESSION_KEY, "left"
        ).selectExpr(
            "visitor_id",
            "session AS started_at",
            "ended_at",
            "request_count",
            "coalesce(base.distinct_queries, 0) + coalesce(count, 0) AS distinct_queries",
        )
        return {
            "sessions": sessions.unionByName(
                reopened.withColumns({name: -col(name) for name in _COUNT_COLUMNS})
            ),
            "tried": new_queries.select(new_requests.columns).sortWithinPartitions(
                "visitor_id"
            ),
        }

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return _merge_session_deltas(df) if name == "sessions" else df

    def _within_reach(self, new_requests: DataFrame) -> DataFrame:
        """Return the stored sessions that the new requests could extend or merge."""
        since = timestamp_micros(
            unix_micros(F.min("asked_at")) - SESSION_GAP_MICROS
        ).alias("since")
        recent_deltas = _filter_since_visitor_bounds(
            self.journal.read("sessions"),
            "ended_at",
            new_requests.groupBy("visitor_id").agg(since),
        )
        return _merge_session_deltas(recent_deltas)


def _reassign_session_queries(
    stored_queries: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the stored queries of the given sessions, keyed by the merged session they now belong to."""
    candidates = _filter_since_visitor_bounds(
        stored_queries,
        "asked_at",
        sessions.selectExpr(*_SESSION_KEY, "started_at AS since", "ended_at"),
    )
    return candidates.filter("asked_at <= ended_at").select(
        *_SESSION_KEY, "query_text", "asked_at"
    )


def _filter_since_visitor_bounds(
    df: DataFrame, timestamp_col: str, bounds: DataFrame
) -> DataFrame:
    """Join rows to their visitor's bounds and keep those with `timestamp_col` at or after `since`.

    The scan is pruned by time. The few visitors with the earliest bounds are selected by ID, so they
    do not widen the time range for the rest.
    """
    bounds = materialize(bounds)
    outliers = (
        bounds.select("visitor_id", unix_micros("since").alias("since"))
        .orderBy("since")
        .take(MAX_OUTLIER_VISITORS)
    )
    if not outliers:
        return df.limit(0).join(bounds, "visitor_id")
    in_outlier_range, in_default_range = (
        col(timestamp_col) >= timestamp_micros(lit(bound.since))
        for bound in (outliers[0], outliers[-1])
    )
    pruned_df = df.filter(
        in_default_range
        | in_outlier_range
        & expr(f"visitor_id IN ({', '.join(f'{row.visitor_id}L' for row in outliers)})")
    )
    return balanced_join(pruned_df, bounds, "visitor_id").filter(
        col(timestamp_col) >= col("since")
    )


def _merge_session_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("visitor_id", "started_at", "ended_at").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.filter("request_count > 0")
