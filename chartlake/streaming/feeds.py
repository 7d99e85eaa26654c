"""Feeds derived from Bronze streams. They use no watermark, so late rows are never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.times import utc_hour
from chartlake.operators.frames import sum_or_zero, union_all
from chartlake.operators.records import clean_records, last_updated_timestamp
from chartlake.resources import Resource
from chartlake.sources.store import Store
from chartlake.sources.stored import AppendTable, OverwriteTable
from chartlake.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start, write_once

_VERSIONS_SCHEMA = (
    "resource_id string, resource_version_id string, updated_at timestamp"
)
_HOURLY_UPDATES_SCHEMA = "hour_start timestamp, class_code string, delivered_rows bigint, encounter_count bigint, last_extracted timestamp"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    `dropDuplicates` would send all duplicates of a row to one task; partial aggregation combines them before the
    shuffle. In a streaming query the current timestamp is the micro-batch timestamp, which is stable across replays.
    """
    grouped_df = df.groupBy(*df.columns).agg(
        expr("min(now()) = max(now()) AS _in_one_batch_only")
    )
    return grouped_df.filter("_in_one_batch_only").select(*df.columns)


def get_version_feed_table(store: Store, resource: Resource) -> AppendTable:
    return AppendTable(
        store.spark,
        f"{store.root}/live/{resource.name.lower()}_versions",
        _VERSIONS_SCHEMA,
    )


def emit_versions(
    store: Store,
    resource: Resource,
    bronze_df: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each record version to the resource's version feed table once, when it first arrives."""
    versions_df = clean_records(bronze_df).select(
        "resource_id",
        "resource_version_id",
        last_updated_timestamp().alias("updated_at"),
    )
    append_batch = partial(write_once, get_version_feed_table(store, resource))
    writer = (
        deduplicate_stream(versions_df)
        .writeStream.outputMode("update")
        .foreachBatch(append_batch)
    )
    return start(writer, store, f"{resource.name.lower()}_versions", trigger)


def hourly_updates(store: Store) -> OverwriteTable:
    return OverwriteTable(
        store.spark, f"{store.root}/live/hourly_updates", _HOURLY_UPDATES_SCHEMA
    )


def track_hourly_updates(
    store: Store, encounters_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the hourly updates table: row counts and distinct encounter counts per update hour and class."""
    group_keys = ["hour_start", "class_code"]
    hourly_df = (
        clean_records(encounters_df)
        .withColumn("hour_start", utc_hour(last_updated_timestamp()))
        .filter("hour_start IS NOT NULL")
    )
    deliveries_df = hourly_df.selectExpr(
        *group_keys, "1 AS delivered_rows", "extraction_timestamp AS last_extracted"
    )
    new_encounters_df = deduplicate_stream(
        hourly_df.select(*group_keys, "resource_id")
    ).selectExpr(*group_keys, "1 AS encounter_count")
    table = hourly_updates(store)

    def merge_increments(increments_df: DataFrame, batch_id: int) -> None:
        count_exprs = (
            sum_or_zero(name).alias(name)
            for name in ("delivered_rows", "encounter_count")
        )
        grouped = union_all([increments_df, table.read()]).groupBy(*group_keys)
        write_once(
            table,
            grouped.agg(*count_exprs, F.max("last_extracted").alias("last_extracted")),
            batch_id,
        )

    writer = (
        union_all([deliveries_df, new_encounters_df])
        .writeStream.outputMode("update")
        .foreachBatch(merge_increments)
    )
    return start(writer, store, "hourly_updates", trigger)
