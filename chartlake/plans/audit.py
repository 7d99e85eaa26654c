"""Audit outputs: the ingestion log, ingestion runs table, version counts and last-run summary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    collect_list,
    isnull,
    lit,
    struct,
    unix_micros,
)

from chartlake.operators.frames import literal_df, union_labelled
from chartlake.operators.ordering import latest_per_key, scan
from chartlake.plans.batches import (
    get_pending_batches,
    get_write_batches,
    commit_batches,
    find_writes_for_runs,
)
from chartlake.resources import Resource
from chartlake.session import materialize, run_parallel
from chartlake.sources.histories import HistoryTable
from chartlake.sources.runlog import parse_log_records
from chartlake.sources.store import Store

JOB_NAME = "chartlake"


def log_new_batches(store: Store, resources: Sequence[Resource]) -> None:
    """Append a log line with per-layer counts for each Bronze batch that has not been logged yet."""
    log, batches = store.ingestion_log, []
    for resource in resources:
        pending_batches = get_pending_batches(
            store.bronze(resource), log, resource.name
        )
        history_writes = find_writes_for_runs(
            store.history(resource), {batch.run for batch in pending_batches}
        )
        merged_batches = {
            batch.key: batch
            for write in history_writes
            for batch in get_write_batches(write)
        }
        batches += [merged_batches.get(batch.key, batch) for batch in pending_batches]
    if batches:
        log_df = literal_df(
            store.spark,
            ({"line": batch.log_line()} for batch in batches),
            "line string",
        )
        commit_batches(log, log.stage(log_df), batches)


def ingestion_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per log record, with `recency_rank` ordered by save time, newest first.

    Records with a null save time rank last. Ties are broken by `line_no` if present, otherwise by content.
    """
    position_cols = ["line_no"] if "line_no" in log_df.columns else []
    runs_df = parse_log_records(log_df).selectExpr(
        *position_cols,
        "resource",
        "run_id",
        "pages",
        "entries",
        "bronze.rows AS bronze_rows",
        "silver_current.rows AS current_rows",
        "silver_scd2.rows AS history_rows",
        "api_call_timestamp",
        "saved_timestamp",
    )
    sortable_df = runs_df.withColumns(
        {"undated": isnull("saved_timestamp"), "age": -unix_micros("saved_timestamp")}
    )
    # Range partitioning samples the input in an extra pass. Materialize the narrow parsed rows to avoid reparsing.
    sortable_df = materialize(sortable_df)
    ranked_df = scan(
        sortable_df,
        [],
        ["undated", "age", *(position_cols or runs_df.columns)],
        sums={"recency_rank": lit(1)},
    )
    return ranked_df.select(
        *position_cols, "recency_rank", *runs_df.columns[len(position_cols) :]
    )


def version_counts(histories: Mapping[str, DataFrame | HistoryTable]) -> DataFrame:
    """Return the total, current and closed version counts for each resource's history.

    A `HistoryTable` records these counts at write time, so its data files are not scanned.
    """

    def count_versions(history: DataFrame | HistoryTable) -> DataFrame:
        if isinstance(history, HistoryTable):
            current, closed = history.sizes()
            counts = {
                "total_versions": current + closed,
                "current_rows": current,
                "historical_rows": closed,
            }
            return literal_df(
                history.spark, [counts], ", ".join(f"{name} bigint" for name in counts)
            )
        return history.selectExpr(
            "count(*) AS total_versions",
            "count_if(is_current) AS current_rows",
            "count_if(is_current IS NOT TRUE) AS historical_rows",
        )

    return union_labelled(
        {name: count_versions(history) for name, history in histories.items()},
        "resource",
    )


def refresh_audit_tables(
    store: Store,
    log_df: DataFrame | None = None,
    histories: Mapping[str, DataFrame] | None = None,
) -> None:
    """Replace `meta_ingestion_runs` from the log, and `meta_version_counts` from the histories that exist.

    Both come from the store unless others are given.
    """
    if log_df is None:
        log_df = store.ingestion_log.read()
    if histories is None:
        tables = {
            resource.name: store.history(resource) for resource in store.resources
        }
        histories = {name: table for name, table in tables.items() if table.exists()}

    def overwrite_ingestion_runs() -> None:
        store.ingestion_runs.write(ingestion_runs(log_df))
        store.register("meta_ingestion_runs", store.ingestion_runs)

    def overwrite_version_counts() -> None:
        if histories:
            store.version_counts.write(version_counts(histories))
            store.register("meta_version_counts", store.version_counts)

    run_parallel(store.spark, overwrite_ingestion_runs, overwrite_version_counts)


def write_last_run_summary(
    store: Store, gold_counts: Mapping[str, int], log_df: DataFrame | None = None
) -> None:
    """Overwrite the JSON summary with each resource's latest log record, in load order, and the Gold row counts."""
    if log_df is None:
        log_df = store.ingestion_log.read()
    resource_names = lit([resource.name for resource in store.resources])
    records_df = parse_log_records(log_df).withColumn(
        "load_order", array_position(resource_names, col("resource")).cast("int")
    )
    tiebreaker_col = "line_no" if "line_no" in log_df.columns else "line"
    latest_df = latest_per_key(
        records_df.filter("load_order > 0"),
        ["resource"],
        ["saved_timestamp", tiebreaker_col],
    )
    record_cols = [
        name
        for name in records_df.columns
        if name not in (*log_df.columns, "load_order")
    ]
    # The collect_list result is bounded to one record per resource.
    summary_df = latest_df.agg(
        lit(JOB_NAME).alias("pipeline"),
        F.max("saved_timestamp").alias("completed_at"),
        array_sort(collect_list(struct("load_order", *record_cols))).alias("resources"),
        struct(
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in gold_counts.items()
            )
        ).alias("gold"),
    )
    store.last_run.write(summary_df)
