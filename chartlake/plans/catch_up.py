"""Catch-up loads: backfill a past period from the source, or restore missing days from the page archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chartlake.operators.frames import lookup_join
from chartlake.plans.audit import log_new_batches
from chartlake.plans.batches import Batch, find_writes_for_runs
from chartlake.plans.bronze import append_bronze
from chartlake.plans.ingest import record_failed_searches, store_fetches
from chartlake.plans.raw import land_pages
from chartlake.resources import Resource
from chartlake.schemas import FETCH_KEY
from chartlake.session import as_scratch_table
from chartlake.sources.archive import register_archive_table
from chartlake.sources.paging import DEFAULT_ATTEMPTS
from chartlake.sources.searches import SearchSource
from chartlake.sources.store import Store
from chartlake.sources.windows import Period, build_window_urls


def backfill_period(
    store: Store,
    source: SearchSource,
    endpoints_df: DataFrame,
    period: Period,
    parameters_df: DataFrame | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Fetch the period's windows missing from Raw in parallel, load them into Raw and Bronze, and log them.

    A window with a failed request stores no data and is recorded in `failed_searches`; other windows continue.
    Each window lands in Raw atomically, so a rerun requests only the missing windows.

    Returns one row per window: its `first_url`, its `outcome` (loaded, failed, or present from an earlier run),
    the `pending_url` at which it failed, this run's total retry backoff in `wait_seconds`, and its stored counts.
    """
    run_keys = {
        (resource.name, run_id)
        for resource in store.resources
        for run_id in period.run_ids().values()
    }
    existing_df = store.raw.read_writes(
        find_writes_for_runs(store.raw, run_keys)
    ).filter("page_no = 0")
    windows_df = build_window_urls(endpoints_df, period, store.resources, parameters_df)
    windows_df = as_scratch_table(
        windows_df.join(
            existing_df.selectExpr(*FETCH_KEY, "true AS present"),
            list(FETCH_KEY),
            "left",
        )
    )

    scan = source.follow(windows_df.filter("present IS NULL"), FETCH_KEY, attempts)
    record_failed_searches(store, scan.requests, FETCH_KEY)
    request_stats_df = scan.requests.groupBy(*FETCH_KEY).agg(
        expr("max(if(state = 'failed', api_url, NULL)) AS pending_url"),
        F.sum("wait_seconds").alias("wait_seconds"),
        F.min("requested_at").alias("api_call_timestamp"),
    )
    outcome = expr(
        "CASE WHEN present THEN 'present' WHEN pending_url IS NULL THEN 'loaded' ELSE 'failed' END"
    )
    searches_df = as_scratch_table(
        windows_df.join(request_stats_df, list(FETCH_KEY), "left").withColumn(
            "outcome", outcome
        )
    )

    loaded_df = searches_df.filter("outcome = 'loaded'").select(
        *FETCH_KEY, "api_call_timestamp"
    )
    pages_df = lookup_join(scan.answers, loaded_df, FETCH_KEY).withColumnRenamed(
        "responded_at", "saved_timestamp"
    )
    stored_counts_df = store_fetches(store, searches_df, pages_df, run_keys).select(
        *FETCH_KEY, "pages", "bronze_rows"
    )
    return searches_df.join(stored_counts_df, list(FETCH_KEY)).selectExpr(
        "slice_no",
        "resource",
        "window_date",
        "api_url AS first_url",
        "outcome",
        "pending_url",
        "pages",
        "bronze_rows",
        "zeroifnull(wait_seconds) AS wait_seconds",
    )


def restore_from_archive(
    store: Store,
    archive_path: str,
    resource: Resource,
    start_date: date,
    end_date: date,
) -> list[Batch]:
    """Load and log a resource's archived pages into Raw and Bronze for an inclusive range of save dates.

    Only the matching date partitions are read. Pages already in Raw are skipped, so existing rows are unchanged
    and restoring a day is idempotent. Rows imported directly into Bronze are not tracked in Raw, so exclude their
    dates to avoid duplicates. Returns the batches appended to Bronze, which are then pending for Silver.
    """
    date_filter = col("save_date").between(
        *(lit(day.isoformat()).cast("date") for day in (start_date, end_date))
    )
    pages_df = register_archive_table(
        store.spark, archive_path, [resource], store.database
    ).filter(date_filter)
    land_pages(store, as_scratch_table(pages_df))
    batches = append_bronze(store, resource)
    store.publish_layers()
    log_new_batches(store, [resource])
    return batches
