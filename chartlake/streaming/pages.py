"""Streaming ingestion of pages.

The two streams write to different tables, so they can run concurrently on one store. Both rely only on their
target tables, so neither needs streaming state or a watermark that could drop a late page.
A row's lineage is derived from its own page, so it does not depend on micro-batch boundaries.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from chartlake.operators.flatten import bronze_rows
from chartlake.operators.history import by_document
from chartlake.operators.pages import describe_pages
from chartlake.operators.records import clean_records
from chartlake.plans.batches import format_timestamp
from chartlake.plans.bronze import append_all_bronze
from chartlake.plans.raw import land_pages
from chartlake.plans.silver import resolve_merge_time, stage_merge
from chartlake.resources import Resource
from chartlake.schemas import POSITION_TYPES
from chartlake.session import CommitBarrier, map_with_ordered_commits, materialize
from chartlake.sources.store import Store
from chartlake.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start


def stream_pages_to_bronze(
    store: Store, pages_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append a stream of pages to Raw and Bronze, reusing the batch steps, which ingest each page only once."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_pages(store, batch_df)
        append_all_bronze(store, page_by_page=True)

    return start(
        pages_df.writeStream.foreachBatch(load_batch), store, "pages_to_bronze", trigger
    )


def stream_pages_to_silver(
    store: Store, pages_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Merge a stream of pages directly into the Silver history and current tables.

    A record's current version is its highest-ranked document by update time, version number and text. Arrival
    order therefore does not matter, and replaying a page or micro-batch creates no new version.
    """
    writer = pages_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _merge_pages(store, batch_df)
    )
    return start(writer, store, "pages_to_silver", trigger)


def _merge_pages(store: Store, pages_df: DataFrame) -> None:
    """Merge each resource's pages as one batch, deriving the merge time from their latest `saved_timestamp`."""
    supported_pages_df = pages_df.filter(
        col("resource").isin([resource.name for resource in store.resources])
    )
    last_saved_df = supported_pages_df.groupBy("resource").agg(
        unix_micros(F.max("saved_timestamp"))
    )
    last_saved_by_resource = {
        name: format_timestamp(saved_micros)
        for name, saved_micros in last_saved_df.collect()
    }
    described_df = describe_pages(pages_df)

    def merge_resource(resource: Resource, commit_barrier: CommitBarrier) -> None:
        history = store.history(resource)
        last_saved = last_saved_by_resource[resource.name]
        bronze_df = bronze_rows(
            described_df.filter(col("resource") == resource.name),
            resource,
            col("saved_timestamp"),
        )
        cleaned_df = materialize(clean_records(bronze_df.drop(*POSITION_TYPES)))
        merged_at = resolve_merge_time(history, last_saved)
        staged = stage_merge(
            history,
            cleaned_df,
            by_document(resource),
            datetime.fromisoformat(merged_at),
        )
        commit_barrier()
        history.commit(staged, merged_at=merged_at)

    map_with_ordered_commits(
        store.spark,
        merge_resource,
        [
            resource
            for resource in store.resources
            if resource.name in last_saved_by_resource
        ],
    )
