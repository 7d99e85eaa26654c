"""Queries that run each job against a scratch store and report on its output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from chartlake.operators.frames import literal_df, union_all, union_labelled
from chartlake.operators.history import init_history, by_hash
from chartlake.operators.records import (
    get_current_values,
    get_record_ids,
    drop_missing_ids,
)
from chartlake.plans import audit, gold, runs, upkeep
from chartlake.plans.bronze import append_all_bronze
from chartlake.plans.catch_up import backfill_period
from chartlake.plans.ingest import SearchesFailedError, ingest
from chartlake.plans.raw import land_pages
from chartlake.plans.silver import merge_all_new_batches, refresh_silver
from chartlake.queries import inputs
from chartlake.reports.star import condition_codes
from chartlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    VERSION_FIELDS,
    Resource,
)
from chartlake.schemas import VALIDITY_COLUMNS, VERSION_TYPES
from chartlake.session import new_scratch_path
from chartlake.sources.recorded import RecordedSource
from chartlake.sources.searches import SearchPlan
from chartlake.sources.store import (
    Store,
    new_scratch_database_name,
    create_scratch_store,
)
from chartlake.sources.stored import OverwriteTable
from chartlake.sources.tables import make_folder_table_finder, read_table
from chartlake.sources.windows import Period

# A resource defined only by configuration: observations stored under a different name with different columns.
MEASUREMENT_SETTINGS = {
    "name": "Measurement",
    "search_path": "Observation",
    "columns": {
        "identifier_value": "identifier[0].value",
        "patient_reference": "subject.reference",
        "device_reference": "device.reference",
    },
}


def full_refresh(
    spark: SparkSession, folder: str, max_pages: int | None = None
) -> DataFrame:
    """Load the raw pages through all layers of an empty store and return the published patient summary."""
    return runs.full_refresh(
        create_scratch_store(spark), read_table(spark, folder, "raw_pages"), max_pages
    )


def daily_run(
    spark: SparkSession, folder: str, at: datetime = inputs.DAILY_RUN_TIME
) -> DataFrame:
    """Run the scheduled job on a store seeded with the existing Bronze tables, patient history and ingestion log."""
    store = create_scratch_store(spark)
    find_table = make_folder_table_finder(spark, folder)
    runs.import_tables(
        store,
        lambda name: find_table(
            "patient_history" if name == PATIENT.history_table else name
        ),
    )
    return runs.daily_run(store, read_table(spark, folder, "raw_pages"), at)


def ingest_raw_bronze(
    spark: SparkSession,
    folder: str,
    search_date: date = inputs.SEARCH_DATE,
    max_pages: int | None = None,
) -> DataFrame:
    """Ingest one day's recorded searches into Raw and Bronze and return a load summary per search."""
    source = RecordedSource(read_table(spark, folder, "api_responses"))
    endpoints = read_table(spark, folder, "source_endpoints")
    return ingest(
        create_scratch_store(spark),
        source,
        endpoints,
        SearchPlan(search_date, max_pages=max_pages),
    )


def failed_fetch_recovery(
    spark: SparkSession, folder: str, at: datetime = inputs.SEARCH_RUN_TIME
) -> DataFrame:
    """Run the scheduled job, rerun it without the failed endpoints, and return the status and counts after each run."""
    store = create_scratch_store(spark)
    source = RecordedSource(read_table(spark, folder, "api_responses"))
    endpoints = read_table(spark, folder, "source_endpoints")
    outcomes = ("loaded", "failed", "skipped")
    run_stats = []
    for run_no in (1, 2):
        plan = SearchPlan(at.date(), run_id=f"{at:%Y%m%dT%H%M%SZ}-{run_no}")
        try:
            searches, status = (
                runs.scheduled_run(store, source, endpoints, plan, at),
                "succeeded",
            )
        except SearchesFailedError as exc:
            searches, status = exc.outcomes, "failed"
        outcome_counts = {
            row[:2]: row["count"]
            for row in searches.groupBy("resource", "outcome").count().collect()
        }
        for resource in RESOURCES:
            tables = {
                "bronze_rows": store.find(resource.bronze_table),
                "current_rows": store.find(resource.current_table),
                "gold_rows": store.find(f"gold_{runs.GOLD_COUNT_KEYS[resource.name]}"),
            }
            run_stats.append(
                {"run_no": run_no, "resource": resource.name, "run_status": status}
                | {
                    f"{outcome}_searches": outcome_counts.get(
                        (resource.name, outcome), 0
                    )
                    for outcome in outcomes
                }
                | {name: 0 if df is None else df.count() for name, df in tables.items()}
            )
        endpoints = endpoints.join(
            searches.filter("outcome = 'failed'"), "slice_no", "left_anti"
        )
    counts_ddl = ", ".join(f"{name} bigint" for name in list(run_stats[0])[3:])
    return literal_df(
        spark,
        run_stats,
        f"run_no int, resource string, run_status string, {counts_ddl}",
    )


def source_backfill(
    spark: SparkSession, folder: str, period: Period = inputs.BACKFILL_PERIOD
) -> DataFrame:
    """Backfill a period in daily windows, retry missing ones with more attempts, and return each window's outcome."""
    store = create_scratch_store(spark)
    source = RecordedSource(read_table(spark, folder, "window_responses"))
    endpoints, search_params = (
        read_table(spark, folder, name)
        for name in ("source_endpoints", "search_params")
    )
    initial_df, retry_df = (
        backfill_period(store, source, endpoints, period, search_params, attempts)
        for attempts in (3, 5)
    )
    join_keys = ["slice_no", "resource", "window_date"]
    return retry_df.join(
        initial_df.selectExpr(*join_keys, "wait_seconds AS waited_before"), join_keys
    ).selectExpr(
        *join_keys,
        "first_url",
        "CASE outcome WHEN 'present' THEN 1 WHEN 'loaded' THEN 2 END AS loaded_in_run",
        "pending_url",
        "pages",
        "bronze_rows",
        "bigint(waited_before + wait_seconds) AS wait_seconds",
    )


def configured_resource_load(
    spark: SparkSession, folder: str, search_date: date = inputs.SEARCH_DATE
) -> DataFrame:
    """Load a resource defined only by configuration and return its current records with their Bronze row counts."""
    resource = Resource.from_settings(**MEASUREMENT_SETTINGS)
    store = Store(spark, new_scratch_path(spark, "store"), [resource])
    source = RecordedSource(read_table(spark, folder, "api_responses"))
    ingest(
        store,
        source,
        read_table(spark, folder, "source_endpoints"),
        SearchPlan(search_date, store.resources),
    )
    merge_all_new_batches(store)
    return _with_bronze_row_counts(
        store.history(resource).current().select(*resource.flat_columns),
        store,
        resource,
    )


def catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all layers to a new database, replacing an older encounter table; count rows from a separate session."""
    store = create_scratch_store(spark, database=new_scratch_database_name())
    snapshot = OverwriteTable(spark, f"{store.root}/imported/encounter_snapshot")
    snapshot.write(read_table(spark, folder, "encounter_snapshot"))
    store.register(ENCOUNTER.current_table, snapshot)
    runs.rebuild(store, make_folder_table_finder(spark, folder))
    reader_session = spark.newSession()

    def count_rows(name: str) -> DataFrame:
        df = reader_session.sql(f"SELECT * FROM {store.sql_name(name)}")
        current_expr = (
            "count_if(is_current)" if name.endswith("_scd2") else "bigint(NULL)"
        )
        referencing_expr = (
            "count(patient_reference)"
            if "patient_reference" in df.columns
            else "bigint(NULL)"
        )
        return df.selectExpr(
            "count(*) AS row_count",
            f"{current_expr} AS current_rows",
            f"{referencing_expr} AS referencing_rows",
        )

    names = [
        name
        for resource in RESOURCES
        for name in (
            resource.bronze_table,
            resource.history_table,
            resource.current_table,
        )
    ]
    names += [*gold.TABLES, *gold.VIEWS, "meta_ingestion_runs"]
    return union_labelled({name: count_rows(name) for name in names}, "object_name")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw Patient batches into the existing history one at a time and return each run's counts."""
    store = inputs.create_store_with_patient_history(spark, folder)
    return runs.incremental_load(store, read_table(spark, folder, "raw_pages"), PATIENT)


def silver_refresh(
    spark: SparkSession, folder: str, at: datetime = inputs.SILVER_TIME
) -> DataFrame:
    """Merge all four Bronze tables into their SCD2 history tables and return every stored version."""
    store = inputs.create_store_with_patient_history(spark, folder)
    refresh_silver(store, at, make_folder_table_finder(spark, folder))
    columns = (
        "resource_id",
        "resource_version_id",
        "fhir_last_updated",
        *VERSION_TYPES,
    )
    histories = {
        resource.name: store.history(resource).versions().select(*columns)
        for resource in RESOURCES
    }
    return union_labelled(histories, "resource")


def gold_publish(
    spark: SparkSession, folder: str, at: datetime = inputs.SILVER_TIME
) -> DataFrame:
    """Publish the star schema from the current records and list its five tables and four views."""
    current_facts = dict(
        zip(
            (ENCOUNTER, OBSERVATION, CONDITION),
            inputs.read_current_facts(spark, folder),
        )
    )
    store = create_scratch_store(spark)
    gold.publish_gold(
        store,
        {
            PATIENT: inputs.build_initial_history(spark, folder, PATIENT, at),
            **current_facts,
        },
    )
    return gold.list_gold_objects(store)


def gold_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and analyze Gold from the first batches, then all batches; read catalog statistics in a separate session."""
    store = create_scratch_store(spark, database=new_scratch_database_name())
    reader_session = upkeep.create_reporting_session(spark)
    all_batches = inputs.read_all_bronze(spark, folder)
    first_batches = {
        resource: df.filter(
            col("extraction_timestamp")
            == df.agg(F.min("extraction_timestamp")).scalar()
        )
        for resource, df in all_batches.items()
    }

    def publish_and_analyze(
        publish_no: int, bronze_dfs: dict[Resource, DataFrame]
    ) -> DataFrame:
        current_dfs = {
            resource: get_current_values(df, resource.flat_columns)
            for resource, df in bronze_dfs.items()
        }
        patients = current_dfs[PATIENT].withColumn(
            "version_hash", by_hash(PATIENT).version_hash
        )
        gold.publish_gold(
            store, current_dfs | {PATIENT: init_history(patients, inputs.SILVER_TIME)}
        )
        upkeep.analyze_gold(store)
        return upkeep.get_catalog_statistics(reader_session, store.database).select(
            lit(publish_no).alias("publish_no"), "*"
        )

    return union_all(
        [publish_and_analyze(1, first_batches), publish_and_analyze(2, all_batches)]
    )


def metadata_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ingestion run and patient version count audit tables, and return the runs ranked newest first."""
    store = create_scratch_store(spark)
    histories = {PATIENT.name: read_table(spark, folder, "patient_history")}
    audit.refresh_audit_tables(
        store, read_table(spark, folder, "ingestion_log"), histories
    )
    return store.ingestion_runs.read()


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery: stop with the last Encounter batch in Bronze but unmerged, restart, then rerun.

    Returns every version with its record's Bronze row count. The result matches an uninterrupted load.
    """
    root = new_scratch_path(spark, "store")
    pages = read_table(spark, folder, "raw_pages")
    interrupted_store = Store(spark, root, [PATIENT, ENCOUNTER])
    land_pages(interrupted_store, pages)
    encounter_batches = [
        batch
        for batch in append_all_bronze(interrupted_store)
        if batch.resource == ENCOUNTER.name
    ]
    merge_all_new_batches(interrupted_store, hold_back=encounter_batches[-1:])

    runs.load_pages(Store(spark, root), pages)
    store = Store(spark, root)
    runs.load_pages(store, pages)

    def read_versions(resource: Resource) -> DataFrame:
        history = (
            store.history(resource)
            .versions()
            .select("resource_id", "run_id", *VERSION_FIELDS, *VALIDITY_COLUMNS)
        )
        return _with_bronze_row_counts(history, store, resource)

    return union_labelled(
        {resource.name: read_versions(resource) for resource in RESOURCES}, "resource"
    )


def last_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the last-run summary from the ingestion log and Gold row counts, and return one row per resource."""
    bronze_dfs = inputs.read_all_bronze(spark, folder)
    # Every Gold table except the code dimension has one row per record.
    tables = {
        name: get_record_ids(bronze_dfs[resource], "id")
        for name, (_, resource) in gold.TABLES.items()
    }
    tables["gold_dim_condition_code"] = condition_codes(
        inputs.current(spark, folder, CONDITION)
    )
    store = create_scratch_store(spark)
    audit.write_last_run_summary(
        store, gold.count_gold_rows(tables), read_table(spark, folder, "ingestion_log")
    )
    return (
        store.last_run.read()
        .select(inline("resources"), "completed_at", "gold")
        .withColumn("bronze_rows", col("bronze.rows"))
        .select(
            "resource",
            "load_order",
            "run_id",
            "pages",
            "entries",
            "bronze_rows",
            "completed_at",
            "gold.*",
        )
    )


def _with_bronze_row_counts(
    rows: DataFrame, store: Store, resource: Resource
) -> DataFrame:
    bronze_df = drop_missing_ids(store.bronze(resource).read())
    return rows.join(
        bronze_df.groupBy("resource_id").agg(count("*").alias("bronze_copies")),
        "resource_id",
    )
