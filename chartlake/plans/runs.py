"""End-to-end pipeline runs, from landed pages to Gold. Each stage starts after the previous one succeeds
and reads only its persisted output."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from chartlake.operators.frames import literal_df
from chartlake.operators.history import by_columns, by_hash
from chartlake.operators.pages import limit_pages
from chartlake.operators.records import clean_records, drop_missing_ids
from chartlake.plans import gold
from chartlake.plans.audit import (
    refresh_audit_tables,
    log_new_batches,
    write_last_run_summary,
)
from chartlake.plans.batches import Batch, find_writes_for_runs
from chartlake.plans.bronze import append_all_bronze, append_bronze
from chartlake.plans.ingest import ingest, require_success
from chartlake.plans.raw import land_pages
from chartlake.plans.silver import (
    MergeRuleFactory,
    backfill,
    merge_all_new_batches,
    merge_new_batches,
    refresh_silver,
)
from chartlake.resources import Resource
from chartlake.schemas import BRONZE_ONLY_COLUMNS
from chartlake.session import map_parallel, run_parallel
from chartlake.sources.searches import SearchPlan, SearchSource
from chartlake.sources.store import Store
from chartlake.sources.tables import TableFinder

# Maps each resource to the logged count key of the Gold table that has one row per current record.
GOLD_COUNT_KEYS = {
    "Patient": "dim_patient",
    "Encounter": "fact_encounter",
    "Observation": "fact_observation",
    "Condition": "fact_condition",
}


def import_tables(store: Store, find_table: TableFinder) -> None:
    """Import external Bronze tables, history tables and `ingestion_log`, skipping any already in the store.

    Imported Bronze rows are not part of any landed batch; `refresh_silver` merges them.
    """
    targets = {"ingestion_log": store.ingestion_log}
    for resource in store.resources:
        targets |= {
            resource.bronze_table: store.bronze(resource),
            resource.history_table: store.history(resource),
        }

    def copy_table(name: str) -> None:
        source_df = None if targets[name].exists() else find_table(name)
        if source_df is not None and source_df.columns:
            targets[name].write(
                source_df.select("line") if name == "ingestion_log" else source_df
            )

    map_parallel(store.spark, copy_table, targets)


def rebuild(store: Store, find_table: TableFinder) -> None:
    """Import Bronze tables and the ingestion log, backfill the history tables, and publish every layer.

    Idempotent for the same input tables.
    """
    import_tables(store, find_table)

    def rebuild_history(resource: Resource) -> None:
        bronze = store.bronze(resource)
        clean_df = clean_records(bronze.read().drop(*BRONZE_ONLY_COLUMNS))
        backfill(
            store.history(resource),
            clean_df,
            by_columns(resource),
            extent=bronze.extent(),
        )

    map_parallel(store.spark, rebuild_history, store.resources)
    store.publish_layers()
    gold.publish_gold(store)
    refresh_audit_tables(store)


def load_pages(store: Store, pages: DataFrame, max_pages: int | None = None) -> None:
    """Load pages for the store's resources through Raw, Bronze and Silver, and log each batch.

    Each layer commits resources in load order. If one fails, earlier resources stay committed, and
    a rerun resumes the remaining work.
    """
    selected_pages = pages.filter(
        col("resource").isin([resource.name for resource in store.resources])
    )
    land_pages(store, limit_pages(selected_pages, max_pages))
    append_all_bronze(store)
    merge_all_new_batches(store)
    run_parallel(
        store.spark,
        store.publish_layers,
        lambda: log_new_batches(store, store.resources),
    )


def full_refresh(
    store: Store, pages: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Load pages through every layer, rebuild Gold, and write the last-run summary.

    Returns the published patient summary. `max_pages` limits each fetch, for a trial load.
    """
    load_pages(store, pages, max_pages)
    write_last_run_summary(store, gold.publish_gold(store))
    return store.spark.table(store.sql_name("gold_vw_patient_summary"))


def incremental_load(
    store: Store,
    pages: DataFrame,
    resource: Resource,
    rule_factory: MergeRuleFactory = by_hash,
) -> DataFrame:
    """Incrementally load one resource's pages into its history table, committing after every batch.

    Returns one row per merged batch, with its counts in each layer.
    """
    land_pages(store, pages.filter(col("resource") == resource.name))
    append_bronze(store, resource)
    batches = merge_new_batches(
        store, resource, rule_of=rule_factory, batches_per_write=1
    )
    run_parallel(
        store.spark, store.publish_layers, lambda: log_new_batches(store, [resource])
    )
    return _build_batch_report(store, resource, batches)


def daily_run(
    store: Store, pages: DataFrame, merge_time: datetime, max_pages: int | None = None
) -> DataFrame:
    """Run the daily job: append new pages to Bronze, refresh Silver from all of Bronze, rebuild Gold, and audit.

    Returns one row per resource with its table row counts and the changes made by this run.
    """
    counts_before = _get_table_row_counts(store)
    land_pages(store, limit_pages(pages, max_pages))
    append_all_bronze(store)
    gold_counts = _refresh_from_bronze(store, merge_time)
    counts_after = _get_table_row_counts(store)

    def build_summary_row(
        resource: Resource, old: _TableRowCounts, new: _TableRowCounts
    ) -> dict:
        return {
            "resource": resource.name,
            "bronze_rows": new.bronze,
            "appended_rows": new.bronze - old.bronze,
            "total_versions": new.current + new.closed,
            "current_rows": new.current,
            "historical_rows": new.closed,
            "opened_versions": new.current + new.closed - old.current - old.closed,
            "closed_versions": new.closed - old.closed,
            "gold_rows": gold_counts.get(GOLD_COUNT_KEYS.get(resource.name)),
        }

    rows = list(map(build_summary_row, store.resources, counts_before, counts_after))
    schema = ", ".join(
        f"{name} {'string' if name == 'resource' else 'bigint'}" for name in rows[0]
    )
    return literal_df(store.spark, rows, schema)


def scheduled_run(
    store: Store,
    source: SearchSource,
    endpoints: DataFrame,
    plan: SearchPlan,
    merge_time: datetime,
) -> DataFrame:
    """Ingest search results, then refresh Silver, Gold and the audit tables. Returns the outcome of each search.

    If a search fails, loaded data stays in Raw and Bronze, downstream stages are skipped, and
    `SearchesFailedError` is raised. The next successful run also merges those rows.
    """
    search_outcomes = require_success(ingest(store, source, endpoints, plan))
    _refresh_from_bronze(store, merge_time)
    return search_outcomes


def _refresh_from_bronze(store: Store, merge_time: datetime) -> dict[str, int]:
    refresh_silver(store, merge_time)
    store.publish_layers()
    gold_counts = gold.publish_gold(store)
    log_new_batches(store, store.resources)
    refresh_audit_tables(store)
    return gold_counts


def _build_batch_report(
    store: Store, resource: Resource, batches: list[Batch]
) -> DataFrame:
    """Return each merged batch's recorded counts, plus its distinct record count as `clean_rows`."""
    batch_metrics = [
        {
            **vars(batch),
            "bronze_rows": batch.bronze["rows"],
            "history_rows": batch.silver_scd2["rows"],
            "current_rows": batch.silver_current["rows"],
        }
        for batch in batches
    ]
    ingest_columns = ("raw_pages", "raw_entries", "bronze_rows")
    merge_columns = (
        "opened_versions",
        "closed_versions",
        "history_rows",
        "current_rows",
    )
    schema = ", ".join(
        [
            "run_id string",
            "merged_at timestamp",
            *(f"{name} bigint" for name in ingest_columns + merge_columns),
        ]
    )

    bronze = store.bronze(resource)
    bronze_df = bronze.read_writes(
        find_writes_for_runs(bronze, {batch.run for batch in batches})
    )
    record_counts = (
        drop_missing_ids(bronze_df)
        .groupBy("run_id")
        .agg(count_distinct("resource_id").alias("records"))
    )
    report = literal_df(store.spark, batch_metrics, schema).join(
        record_counts, "run_id", "left"
    )
    return report.selectExpr(
        "run_id",
        "merged_at AS as_of",
        *ingest_columns,
        "coalesce(records, 0) AS clean_rows",
        *merge_columns,
    )


class _TableRowCounts(NamedTuple):
    bronze: int
    current: int
    closed: int


def _get_table_row_counts(store: Store) -> list[_TableRowCounts]:
    """Return each resource's row counts from commit metadata."""
    return [
        _TableRowCounts(
            store.bronze(resource).row_count(), *store.history(resource).sizes()
        )
        for resource in store.resources
    ]
