"""Data quality checks on ingested batches, stored tables and the ingestion log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chartlake.operators.frames import union_all
from chartlake.quality import deliveries, runs, tables
from chartlake.queries import inputs
from chartlake.resources import OBSERVATION, PATIENT, RESOURCES
from chartlake.session import map_parallel
from chartlake.sources.tables import make_folder_table_finder, read_table


def document_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift: how often each resource's top-level fields appear and when they were first seen."""
    return deliveries.profile_schema_drift(inputs.read_all_bronze(spark, folder))


def batch_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's rows by change type to show how much redundant data the lookback window fetches."""
    return deliveries.count_changes(inputs.read_all_bronze(spark, folder))


def missed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in version numbers, which indicate source versions missed by daily polling."""
    return deliveries.find_version_gaps(inputs.read_all_bronze(spark, folder))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag in days from source update to arrival in Bronze, to help size the lookback window."""
    return deliveries.compute_arrival_lag(inputs.read_all_bronze(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient and observation counts per test code without deduplicating Bronze."""
    return deliveries.estimate_cardinality_by_code(
        inputs.bronze(spark, folder, OBSERVATION)
    )


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which patients, encounters and codes each account for at least 1% of Bronze observation rows."""
    return deliveries.estimate_frequent_keys(
        inputs.bronze(spark, folder, OBSERVATION),
        ["patient_id", "encounter_id", "code"],
    )


def version_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, current and historical versions of each resource after all daily merges."""
    return deliveries.version_summary(inputs.read_all_bronze(spark, folder))


def layer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored table's row, current row and distinct ID counts and its column names, by resource type."""
    table_names = [
        *(resource.bronze_table for resource in RESOURCES),
        "patient_history",
        "encounter_snapshot",
    ]
    named_dfs = zip(
        table_names,
        map_parallel(
            spark, make_folder_table_finder(spark, folder, declared={}), table_names
        ),
    )
    return tables.compute_layer_stats(
        {name: df for name, df in named_dfs if df is not None}
    )


def resource_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count Bronze rows by resource type as a sanity check after ingestion."""
    type_dfs = (
        df.select("resource_type")
        for df in inputs.read_all_bronze(spark, folder).values()
    )
    return (
        union_all(type_dfs).groupBy("resource_type").agg(count("*").alias("row_count"))
    )


def current_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count patient history rows by `is_current` as a sanity check after a merge."""
    return (
        read_table(spark, folder, "patient_history")
        .groupBy("is_current")
        .agg(count("*").alias("row_count"))
    )


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null, empty and distinct value counts and the maximum length of every flat column."""
    return tables.profile_completeness(
        dict(zip(RESOURCES, inputs.read_all_current(spark, folder)))
    )


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the star schema's six unenforced foreign keys for nulls, orphans and join fan-out."""
    return tables.audit_foreign_keys(
        inputs.read_patient_ids(spark, folder),
        *inputs.read_current_facts(spark, folder)
    )


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each patient's SCD2 history has one current version, contiguous intervals and correct hashes."""
    return tables.check_history_integrity(
        read_table(spark, folder, "patient_history"), PATIENT
    )


def run_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the logged row count of each fetch with the actual Bronze row count."""
    return runs.reconcile_row_counts(
        read_table(spark, folder, "ingestion_log"),
        inputs.read_all_bronze(spark, folder),
    )


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily volume, duration and throughput of each resource's fetches."""
    return runs.compute_throughput(read_table(spark, folder, "ingestion_log"))
