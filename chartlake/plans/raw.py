"""Raw layer: response pages stored exactly as received, deduplicated by page key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    octet_length,
    unix_micros,
    zeroifnull,
)

from chartlake.operators.pages import (
    deduplicate_pages,
    landing_partition_columns,
    with_page_metadata,
)
from chartlake.plans.batches import (
    Batch,
    commit_batches,
    collect_run_keys,
    format_timestamp,
    find_writes_for_runs,
)
from chartlake.schemas import BATCH_KEY, PAGE_COLUMNS, PAGE_KEY
from chartlake.sources.store import Store


def land_pages(store: Store, pages_df: DataFrame) -> list[Batch]:
    """Append the pages that are not already in Raw, partitioned by resource and save date.

    Pages of any resource and format are kept, including truncated ones. Returns the new batches in time order.
    Each task writes one file per output partition, so land long backfills a few days at a time.
    """
    new_pages_df = deduplicate_pages(pages_df.select(*PAGE_COLUMNS))
    existing_keys_df = _read_existing_page_keys(store, pages_df)
    if existing_keys_df is not None:
        if (
            pages_df.select(*PAGE_KEY)
            .distinct()
            .join(existing_keys_df, list(PAGE_KEY), "left_anti")
            .isEmpty()
        ):
            return []
        new_pages_df = new_pages_df.join(existing_keys_df, list(PAGE_KEY), "left_anti")

    partition_cols = landing_partition_columns()
    raw_df = (
        with_page_metadata(new_pages_df)
        .select(*PAGE_COLUMNS, "entry_count")
        .withColumns(partition_cols)
    )
    staged = store.raw.stage(
        raw_df,
        save=lambda writer, path: writer.save(path, partitionBy=list(partition_cols)),
    )
    batches = _summarize_batches(store.raw.read_writes([staged]), staged.number)
    commit_batches(store.raw, staged, batches)
    return batches


def _read_existing_page_keys(store: Store, pages_df: DataFrame) -> DataFrame | None:
    """Return the page keys from Raw writes that share a run with `pages_df`, or None if there are no such writes."""
    writes = (
        find_writes_for_runs(store.raw, collect_run_keys(pages_df))
        if store.raw.exists()
        else []
    )
    return store.raw.read_writes(writes).select(*PAGE_KEY) if writes else None


def _summarize_batches(landed_df: DataFrame, write_number: int) -> list[Batch]:
    """Aggregate pages into batches. Collects one row per resource and run, regardless of endpoint or page count."""
    summary_df = landed_df.groupBy(*BATCH_KEY).agg(
        unix_micros(F.min(coalesce("api_call_timestamp", "saved_timestamp"))).alias(
            "api_call_timestamp"
        ),
        unix_micros(F.max("saved_timestamp")).alias("saved_timestamp"),
        count_distinct("slice_no").alias("fetches"),
        zeroifnull(F.max(octet_length("api_url"))).alias("longest_url"),
        count("*").alias("raw_pages"),
        F.sum("entry_count").alias("raw_entries"),
    )
    batches = []
    for row in summary_df.collect():
        timestamps = {
            name: format_timestamp(row[name])
            for name in ("api_call_timestamp", "saved_timestamp")
        }
        batches.append(Batch(landing=write_number, **(row.asDict() | timestamps)))
    return sorted(batches, key=lambda batch: (batch.saved_timestamp, batch.run_id))
