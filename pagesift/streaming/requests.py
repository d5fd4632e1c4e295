"""Streaming jobs that process search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pagesift.functions.text import distinct_words, bag_of_words_key
from pagesift.operators.joins import KEY_ROWS, balanced_join, prepare_lookup_side
from pagesift.operators.queries import query_vectors
from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.top_hits import top_hits_with_counts
from pagesift.settings import rows_per_task
from pagesift.sources.ranges import RangeTable
from pagesift.sources.scratch import materialize
from pagesift.streaming.sink import DeduplicatingEventSink

HOUR_MICROS = 3_600 * 1_000_000


class RequestAnswers(DeduplicatingEventSink):
    """Appends one row per request to `answers`, with `hit_count`, `top_doc_ids` and `top_score`.

    Each bag of words is searched once and cached in `known_answers`, so popular queries are not recomputed
    after their first batch. The cache is never invalidated, so a rebuilt index needs a sink at a new path.
    """

    key = "request_id"

    def __init__(
        self, spark: SparkSession, path: str, search_index: RangeTable, limit: int = 10
    ):
        super().__init__(spark, path)
        self._index = search_index
        self._limit = limit

    def derive(self, events_df: DataFrame) -> dict[str, DataFrame]:
        requests_df = events_df.select(
            "request_id", bag_of_words_key("query_text").alias("query_text")
        )
        queries_df = materialize(
            requests_df.groupBy("query_text").agg(
                F.min("request_id").alias("query_id"), count("*").alias(KEY_ROWS)
            )
        )
        if self.journal.history():
            cached_df = self.table("known_answers").join(
                prepare_lookup_side(queries_df), "query_text", "left_semi"
            )
            cache_lookup_df = materialize(
                queries_df.join(cached_df.hint("merge"), "query_text", "left")
            )
            new_answers_df = self._search(
                cache_lookup_df.filter("hit_count IS NULL").select(queries_df.columns)
            )
            answers_df = new_answers_df.unionByName(
                cache_lookup_df.filter("hit_count IS NOT NULL").select(
                    new_answers_df.columns
                )
            )
        else:
            answers_df = new_answers_df = self._search(queries_df)
        hot_keys_df = queries_df.filter(
            col(KEY_ROWS) > rows_per_task(events_df.sparkSession)
        )
        responses_df = balanced_join(
            requests_df, answers_df, "query_text", counts=hot_keys_df
        )
        return {
            "known_answers": new_answers_df,
            "answers": responses_df.drop("query_text"),
        }

    def _search(self, queries_df: DataFrame) -> DataFrame:
        vectors_df = query_vectors(queries_df)
        hits_df = top_hits_with_counts(
            materialize(self._index.look_up(vectors_df)), vectors_df, self._limit
        )
        sorted_hits = sort_array(collect_list(struct("rank", "doc_id", "score"))).alias(
            "best"
        )
        return materialize(
            queries_df.join(
                hits_df.groupBy("query_id", "hit_count").agg(sorted_hits),
                "query_id",
                "left",
            ).selectExpr(
                "query_text",
                "coalesce(hit_count, 0) AS hit_count",
                "coalesce(best.doc_id, array()) AS top_doc_ids",
                "best[0].score AS top_score",
            )
        )


class HourlyTrends(DeduplicatingEventSink):
    """Maintains request counts per term and UTC hour of `asked_at` in the `counts` table.

    Requests with a null `asked_at`, or received more than an hour after it, are quarantined in `set_aside`.
    """

    key = "request_id"

    def derive(self, events_df: DataFrame) -> dict[str, DataFrame]:
        asked_at_micros = unix_micros("asked_at")
        is_late = unix_micros("received_at") - asked_at_micros > HOUR_MICROS
        validated_df = events_df.withColumn(
            "reject_reason",
            when(asked_at_micros.isNull(), "no_asked_at").when(is_late, "too_late"),
        )
        terms_df = validated_df.filter("reject_reason IS NULL").select(
            timestamp_micros(
                asked_at_micros - pmod(asked_at_micros, lit(HOUR_MICROS))
            ).alias("window_start"),
            explode(distinct_words("query_text")).alias("term"),
        )
        return {
            "counts": terms_df.groupBy("window_start", "term").agg(
                count("*").alias("request_count")
            ),
            "set_aside": validated_df.filter("reject_reason IS NOT NULL"),
        }

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name != "counts":
            return df
        return df.groupBy("window_start", "term").agg(
            F.sum("request_count").alias("request_count")
        )

    def top_words(self, limit: int = 10) -> DataFrame:
        """Return the most searched terms in each hourly window so far, with their `rank`."""
        return top_n_per_group(
            self.table("counts"),
            ["window_start"],
            [desc("request_count"), asc("term")],
            limit,
        )
