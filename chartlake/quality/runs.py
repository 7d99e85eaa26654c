"""Checks on the run log: row count reconciliation against Bronze, and fetch throughput."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, max_by, try_divide

from chartlake.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from chartlake.operators.frames import sum_or_zero, union_all, union_labelled
from chartlake.quality.deliveries import BronzeTables
from chartlake.sources.runlog import parse_log_records


def reconcile_row_counts(log_lines: DataFrame, bronze: BronzeTables) -> DataFrame:
    """Compare the Bronze row count with the last logged count for every fetch in either source.

    `verdict` is one of unlogged, uncounted (the log has no row count), match or mismatch.
    """
    key_columns = ["resource", "api_call_timestamp"]
    logged_df = (
        parse_log_records(log_lines)
        .dropna(subset=key_columns)
        .selectExpr(*key_columns, "line_no", "bronze.rows AS logged_rows")
    )
    call_timestamps = {
        resource.name: df.select("api_call_timestamp")
        for resource, df in bronze.items()
    }
    stored_df = union_labelled(call_timestamps, "resource")
    verdict = """CASE WHEN log_lines = 0 THEN 'unlogged' WHEN logged_rows IS NULL THEN 'uncounted'
        WHEN logged_rows = stored_rows THEN 'match' ELSE 'mismatch' END"""
    return (
        union_all([logged_df, stored_df])
        .groupBy(*key_columns)
        .agg(
            count_if(isnull("line_no")).alias("stored_rows"),
            count("line_no").alias("log_lines"),
            max_by("logged_rows", "line_no").alias("logged_rows"),
        )
        .withColumn("verdict", expr(verdict))
    )


def compute_throughput(log_lines: DataFrame) -> DataFrame:
    """Compute fetch volume, duration and throughput per resource and UTC day, ignoring duplicate log lines."""
    fetches_df = (
        parse_log_records(log_lines.select("line").distinct())
        .withColumn("micros", micros_between("api_call_timestamp", "saved_timestamp"))
        .filter("resource IS NOT NULL AND micros >= 0")
    )
    return (
        fetches_df.groupBy("resource", utc_date("api_call_timestamp").alias("run_date"))
        .agg(
            count("*").alias("fetch_count"),
            sum_or_zero("pages").alias("pages"),
            sum_or_zero("entries").alias("entries"),
            (F.sum(col("micros").cast("double")) / MICROS_PER_SECOND).alias(
                "total_seconds"
            ),
            (F.max("micros") / MICROS_PER_SECOND).alias("max_seconds"),
        )
        .withColumn("entries_per_second", try_divide("entries", "total_seconds"))
    )
