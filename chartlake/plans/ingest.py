"""Ingestion job: search every endpoint, land the pages in Raw, append to Bronze and log each fetch."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    to_json,
    when,
)

from chartlake.functions.times import JSON_TIMESTAMP_OPTIONS, run_id_at
from chartlake.operators.frames import literal_df, lookup_join, sum_or_zero, union_all
from chartlake.plans.batches import (
    RunKey,
    get_pending_batches,
    commit_batches,
    collect_run_keys,
    find_writes_for_runs,
)
from chartlake.plans.bronze import append_all_bronze
from chartlake.plans.raw import land_pages
from chartlake.schemas import BATCH_KEY, FETCH_KEY
from chartlake.session import materialize
from chartlake.sources.searches import (
    SEARCH_KEY,
    SearchPlan,
    SearchSource,
    get_failed_searches,
    outcomes,
)
from chartlake.sources.store import Store
from chartlake.sources.stored import AppendTable

logger = logging.getLogger(__name__)


class SearchesFailedError(Exception):
    """Raised when any search in a run fails. Loaded results are still stored; `outcomes` has one row per search."""

    def __init__(self, outcomes_df: DataFrame, count: int):
        super().__init__(f"{count} searches failed")
        self.outcomes = outcomes_df


def ingest(
    store: Store, source: SearchSource, endpoints_df: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Run the plan's searches and load the responses into Raw and Bronze.

    A failed search stores no data and stops its endpoint: that endpoint's later resources are skipped
    and its earlier ones are kept, while other endpoints continue. Returns one row per search with its `outcome`
    (loaded, failed or skipped) and its stored `pages`, `entries` and `bronze_rows` counts.
    """
    return _store_search_results(
        store, *run_searches(store, source, endpoints_df, plan)
    )


def require_success(searches_df: DataFrame) -> DataFrame:
    """Return the `ingest` outcomes unchanged, or raise `SearchesFailedError` if any search failed."""
    if count := searches_df.filter("outcome = 'failed'").count():
        raise SearchesFailedError(searches_df, count)
    return searches_df


def fetch_all(
    store: Store, source: SearchSource, endpoints_df: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Return the pages of all the plan's searches. On failure, store the loaded ones and raise `SearchesFailedError`."""
    searches_df, pages_df = run_searches(store, source, endpoints_df, plan)
    if count := searches_df.filter("outcome = 'failed'").count():
        raise SearchesFailedError(
            _store_search_results(store, searches_df, pages_df), count
        )
    return pages_df


def run_searches(
    store: Store, source: SearchSource, endpoints_df: DataFrame, plan: SearchPlan
) -> tuple[DataFrame, DataFrame]:
    """Run the searches and return each one's `outcome` and `run_id`, plus the loaded searches' pages, ready for Raw."""
    scan = source.scan(endpoints_df, plan)
    searches_df = materialize(
        _with_run_ids(_stop_at_first_failure(outcomes(scan.requests), plan), plan)
    )
    failed_df = searches_df.filter("outcome = 'failed'").select(*SEARCH_KEY)
    record_failed_searches(
        store, lookup_join(scan.requests, failed_df, SEARCH_KEY, "left_semi")
    )
    loaded_df = searches_df.filter("outcome = 'loaded'").select(
        *FETCH_KEY, "api_call_timestamp"
    )
    return searches_df, lookup_join(
        scan.answers, loaded_df, SEARCH_KEY
    ).withColumnRenamed("responded_at", "saved_timestamp")


def record_failed_searches(
    store: Store, requests_df: DataFrame, key_cols: Sequence[str] = SEARCH_KEY
) -> int:
    """Append the failed searches and their URLs to the store's `failed_searches` table and return their count."""
    failed_df = get_failed_searches(requests_df, key_cols)
    count = failed_df.count()
    if count:
        write = store.failed_searches.write(failed_df)
        logger.warning(
            "%d searches failed; their URLs are in %s/%s",
            count,
            store.failed_searches.path,
            write.name,
        )
    return count


def store_fetches(
    store: Store, searches_df: DataFrame, pages_df: DataFrame, run_keys: set[RunKey]
) -> DataFrame:
    """Load pages into Raw and Bronze and log the fetches. Return each search with its stored counts for these runs."""
    land_pages(store, pages_df)
    append_all_bronze(store)
    store.publish_layers()

    fetches_df = materialize(_with_stored_counts(store, searches_df, run_keys))
    _log_fetches(store, fetches_df, run_keys)
    return fetches_df


def _store_search_results(
    store: Store, searches_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    fetches_df = store_fetches(
        store,
        searches_df,
        pages_df,
        collect_run_keys(searches_df.filter("outcome = 'loaded'")),
    )
    return fetches_df.select(*SEARCH_KEY, "outcome", "pages", "entries", "bronze_rows")


def _stop_at_first_failure(searches_df: DataFrame, plan: SearchPlan) -> DataFrame:
    load_order = array_position(
        lit([resource.name for resource in plan.resources]), col("resource")
    )
    preceding_window = (
        Window.partitionBy("slice_no")
        .orderBy(load_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_failed = col("outcome") == "failed"
    outcome = (
        when(bool_or(is_failed).over(preceding_window), "skipped")
        .when(is_failed, "failed")
        .otherwise("loaded")
    )
    return searches_df.select(
        *SEARCH_KEY, outcome.alias("outcome"), "api_call_timestamp"
    )


def _with_run_ids(searches_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Add the plan's `run_id` or, if unset, derive one per resource from its earliest request to any endpoint."""
    if plan.run_id is not None:
        return searches_df.withColumn("run_id", lit(plan.run_id))
    run_ids_df = searches_df.groupBy("resource").agg(
        run_id_at(F.min("api_call_timestamp")).alias("run_id")
    )
    # Safe to broadcast: only one row per resource.
    return searches_df.join(broadcast(run_ids_df), "resource")


def _with_stored_counts(
    store: Store, searches_df: DataFrame, run_keys: set[RunKey]
) -> DataFrame:
    """Add each search's page count, entry count and timestamps from Raw, and its row count from Bronze."""

    def read_run_writes(table: AppendTable) -> DataFrame:
        return table.read_writes(find_writes_for_runs(table, run_keys))

    timestamp_cols = ("api_call_timestamp", "saved_timestamp")
    pages_df = read_run_writes(store.raw).selectExpr(
        *FETCH_KEY, "1 AS pages", "entry_count AS entries", *timestamp_cols
    )
    bronze_dfs = (
        read_run_writes(store.bronze(resource)).selectExpr(
            "resource_type AS resource", "run_id", "slice_no", "1 AS bronze_rows"
        )
        for resource in store.resources
    )
    return (
        union_all([searches_df, pages_df, *bronze_dfs])
        .groupBy(*FETCH_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("outcome", *timestamp_cols)),
            *(
                sum_or_zero(name).alias(name)
                for name in ("pages", "entries", "bronze_rows")
            ),
        )
        .filter("outcome IS NOT NULL")
    )


def _log_fetches(store: Store, fetches_df: DataFrame, run_keys: set[RunKey]) -> None:
    """Append a log line for each fetch that has landed for the given runs since they were last logged."""
    log = store.ingestion_log
    pending_batches = [
        batch
        for resource in store.resources
        for batch in get_pending_batches(store.bronze(resource), log, resource.name)
    ]
    batches = [batch for batch in pending_batches if batch.run in run_keys]
    if not batches:
        return
    columns_by_run = {batch.run: batch.bronze["columns"] for batch in batches}
    run_columns_df = literal_df(
        store.spark,
        (
            {"resource": resource, "run_id": run_id, "columns": names}
            for (resource, run_id), names in columns_by_run.items()
        ),
        "resource string, run_id string, columns array<string>",
    )
    bronze_stats_sql = "bronze_rows AS rows, if(bronze_rows > 0, columns, array()) AS columns, bronze_rows AS current_rows"
    record = expr(f"""struct(
            resource, run_id, slice_no, pages AS raw_pages, entries AS raw_entries, struct({bronze_stats_sql}) AS bronze,
            api_call_timestamp, saved_timestamp
        )""")
    write_numbers = {batch.landing for batch in batches}
    landed_df = store.raw.read_writes(
        [
            write
            for write in find_writes_for_runs(store.raw, run_keys)
            if write.number in write_numbers
        ]
    )
    unlogged_df = fetches_df.join(
        landed_df.select(*FETCH_KEY).distinct(), list(FETCH_KEY)
    )
    log_df = unlogged_df.join(broadcast(run_columns_df), list(BATCH_KEY)).select(
        to_json(record, JSON_TIMESTAMP_OPTIONS)
    )
    commit_batches(log, log.stage(log_df.toDF("line")), batches, pending_batches)
