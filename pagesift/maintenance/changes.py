"""Change data capture (CDC) operations on the crawler's change feed.

A `put` upserts a full page and a `delete` removes one. For each page, the change with the latest `changed_at`
wins, with ties broken by highest `change_id`, so out-of-order and duplicate delivery do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    timestamp_micros,
    unix_micros,
)

from pagesift.operators.joins import prepare_lookup_side
from pagesift.operators.ranks import first_per_group
from pagesift.sources.tables import PAGE_FIELDS

VERSION_COLUMNS = ("changed_at", "change_id", "deleted")


def _is_known_kind() -> Column:
    return coalesce(col("change_kind").isin("put", "delete"), lit(False))


def to_page_versions(changes: DataFrame) -> DataFrame:
    """Convert a feed's puts and deletes to page versions."""
    versions = changes.filter(_is_known_kind()).withColumn(
        "deleted", col("change_kind") == "delete"
    )
    return versions.select("doc_id", *PAGE_FIELDS, *VERSION_COLUMNS)


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with an unknown or null `change_kind`, tagged with a `reject_reason`."""
    return changes.filter(~_is_known_kind()).withColumn(
        "reject_reason", lit("unknown_kind")
    )


def initial_versions(pages: DataFrame) -> DataFrame:
    """Convert pages to baseline versions that any change supersedes."""
    null_version = {
        "changed_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("long"),
    }
    return pages.withColumns({**null_version, "deleted": lit(False)})


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each page. Each task deduplicates locally first, so hot keys cause no skew."""
    return first_per_group(
        versions,
        ["doc_id"],
        [desc_nulls_last("changed_at"), desc_nulls_last("change_id")],
    )


def exclude_ids(pages: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the pages whose `doc_id` is not in `excluded`."""
    return pages.join(
        prepare_lookup_side(excluded.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def apply_changes(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the pages after applying all of the feed's upserts and deletes."""
    versions = to_page_versions(changes)
    upserts = latest_versions(versions).filter("NOT deleted").select(pages.columns)
    return exclude_ids(pages, versions).unionByName(upserts)


def split_by_arrival_time(
    events: DataFrame, key: str, batch_count: int
) -> dict[str, DataFrame]:
    """Split a feed into `batch_count` equal `received_at` intervals, in chronological order.

    Batch labels include a checksum of the feed's keys, so the same feed gets the same labels in every run.
    """
    arrival_micros = unix_micros("received_at")
    min_arrival, max_arrival, checksum = (
        events.agg(F.min(arrival_micros), F.max(arrival_micros), F.sum(F.hash(key)))
        .fillna(0)
        .first()
    )
    interval = (max_arrival - min_arrival) // batch_count + 1
    boundaries = [
        timestamp_micros(lit(min_arrival + interval * i))
        for i in range(batch_count + 1)
    ]
    return {
        f"feed-{checksum:x}-{i + 1}of{batch_count}": events.filter(
            (col("received_at") >= boundaries[i])
            & (col("received_at") < boundaries[i + 1])
        )
        for i in range(batch_count)
    }
