"""Bronze layer: one flattened row per received document, including the raw document and its lineage."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, unix_micros

from chartlake.operators.flatten import bronze_rows
from chartlake.operators.frames import lookup_join
from chartlake.operators.pages import MAX_LINEAGE_URLS, describe_fetches, describe_pages
from chartlake.plans.batches import (
    Batch,
    commit_batches,
    build_layer_stats,
    get_pending_writes,
    lookup_run_timestamp,
    format_timestamp,
)
from chartlake.resources import Resource
from chartlake.schemas import FETCH_KEY
from chartlake.session import CommitBarrier, map_with_ordered_commits, no_wait
from chartlake.sources.files import Folder
from chartlake.sources.store import Store
from chartlake.sources.stored import AppendTable
from chartlake.sources.trees import read_parquet_tree

# Broadcast request metadata up to this size to avoid shuffling the page bodies.
BROADCAST_BYTES = 32 * 1024 * 1024


def append_bronze(
    store: Store,
    resource: Resource,
    await_turn: CommitBarrier = no_wait,
    *,
    page_by_page: bool = False,
) -> list[Batch]:
    """Flatten the resource's pending Raw batches, append them to Bronze and return them.

    Existing rows are never modified, and batches without entries write no data file. Lineage is recorded per
    fetch and batch or, with `page_by_page`, per page, since a stream only has page-level metadata.
    """
    table = store.bronze(resource)
    appended_batches = []
    for raw_write, batches in get_pending_writes(store.raw, table, resource.name):
        if any(batch.raw_entries for batch in batches):
            resource_filter = (col("kind") == resource.name.lower()) & (
                col("resource") == resource.name
            )
            pages_df = store.raw.read_writes([raw_write]).filter(resource_filter)
            if page_by_page:
                bronze_df = bronze_rows(
                    describe_pages(pages_df), resource, col("saved_timestamp")
                )
            else:
                batch_timestamp = lookup_run_timestamp(
                    {batch.run_id: batch.saved_timestamp for batch in batches}
                )
                bronze_df = bronze_rows(
                    _with_request_metadata(pages_df, batches), resource, batch_timestamp
                )
            count_exprs = {
                f"rows_{i}": count_if(col("run_id") == batch.run_id)
                for i, batch in enumerate(batches)
            }
            staged = table.stage(bronze_df, counts=count_exprs)
        else:
            staged = table.stage(None)
        columns = staged.schema.names if staged.schema else []
        batches = [
            replace(
                batch,
                bronze=build_layer_stats(staged.counts.get(f"rows_{i}", 0), columns),
            )
            for i, batch in enumerate(batches)
        ]
        await_turn()
        commit_batches(table, staged, batches)
        appended_batches += batches
    return appended_batches


def append_all_bronze(store: Store, page_by_page: bool = False) -> list[Batch]:
    """Run `append_bronze` for all of the store's resources in parallel, committing in load order."""
    resource_batches = map_with_ordered_commits(
        store.spark,
        partial(append_bronze, store, page_by_page=page_by_page),
        store.resources,
    )
    return [batch for batches in resource_batches for batch in batches]


def append_extractions(table: AppendTable, df: DataFrame) -> list[str]:
    """Append rows that were flattened elsewhere, one write per `extraction_timestamp`. Returns the times it took.

    An extraction that the table has taken this way is passed over, also once it has been compacted.
    """
    existing_timestamps = {write.notes.get("extracted_at") for write in table.writes()}
    new_extractions = {
        ts: batch_df
        for ts, batch_df in split_by_extraction(df).items()
        if ts not in existing_timestamps
    }
    for ts, batch_df in new_extractions.items():
        table.write(batch_df, extracted_at=ts)
    return list(new_extractions)


def split_by_extraction(df: DataFrame) -> dict[str, DataFrame]:
    """Split Bronze rows into one DataFrame per `extraction_timestamp`, oldest first. Timestamps must be non-null."""
    extraction_micros = unix_micros("extraction_timestamp")
    timestamps = [
        micros for micros, in df.select(extraction_micros).distinct().collect()
    ]
    if None in timestamps:
        raise ValueError(
            "Some rows have no extraction_timestamp, and so belong to no batch."
        )
    return {
        format_timestamp(micros): df.filter(extraction_micros == micros)
        for micros in sorted(timestamps)
    }


def import_parquet_tree(table: AppendTable, path: str) -> int:
    """Append a whole Parquet file or directory tree in one write, without cleaning, and return the row count.

    Columns are cast to the table's types; see `read_parquet_tree`. A path whose rows were already imported is
    rejected to prevent duplicates. The rows are not part of any landed batch; `refresh_silver` merges them.
    """
    source_uri = Folder(table.spark, path).uri()
    if any(
        write.notes.get("imported_from") == source_uri and write.counts["rows"]
        for write in table.writes()
    ):
        raise ValueError(f"{path} has already been imported into {table.path}")
    df = read_parquet_tree(table.spark, path, table.stored_schema()).drop(
        *table.internal_columns
    )
    return table.write(df, imported_from=source_uri).counts["rows"]


def _with_request_metadata(pages_df: DataFrame, batches: list[Batch]) -> DataFrame:
    """Join each page to the request metadata of its fetch."""
    requests_df = describe_fetches(pages_df).select(*FETCH_KEY, "api_url_or_params")
    # Each metadata row contains the lineage URLs, parameters parsed from one more URL, the fetch key and delimiters.
    estimated_bytes = sum(
        batch.fetches * ((MAX_LINEAGE_URLS + 1) * batch.longest_url + 256)
        for batch in batches
    )
    return lookup_join(
        pages_df,
        broadcast(requests_df) if estimated_bytes <= BROADCAST_BYTES else requests_df,
        FETCH_KEY,
    )
