"""Table maintenance between loads: file compaction, sorting and optimizer statistics. Row contents never change."""

import re

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.frames import literal_df
from chartlake.plans import gold
from chartlake.resources import Resource
from chartlake.session import map_parallel, clone_session
from chartlake.sources import catalog
from chartlake.sources.deliveries import TARGET_FILE_BYTES
from chartlake.sources.store import Store

# The join key of each Gold table.
JOIN_KEY_COLUMNS = dict.fromkeys(gold.TABLES, "patient_id") | {
    "gold_dim_condition_code": "code"
}

# Session settings that let the cost-based optimizer use row counts and column statistics.
CBO_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}

_NDV_ACCURACY_SETTINGS = {"spark.sql.statistics.ndv.maxError": "0.04"}
_STATISTICS_SCHEMA = (
    "table_name string, row_count bigint, link_column string, null_links bigint, distinct_links bigint, "
    "size_bytes bigint"
)


def compact_bronze(store: Store, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each Bronze table's new writes into files sorted by `updated_at`, so range scans can skip data.

    Returns the number of `writes` and `rows` compacted for each `resource`.
    """

    def compact_resource(resource: Resource) -> dict:
        write = store.bronze(resource).compact(file_bytes)
        write_count, row_count = (
            (len(write.notes["replaces"]), write.counts["rows"]) if write else (0, 0)
        )
        return {"resource": resource.name, "writes": write_count, "rows": row_count}

    report = map_parallel(store.spark, compact_resource, store.resources)
    store.publish_layers()
    return literal_df(store.spark, report, "resource string, writes int, rows bigint")


def compact_silver(store: Store) -> None:
    """Rewrite each history table with three files per bucket, increasing the bucket count if needed."""
    history_tables = [
        table for table in map(store.history, store.resources) if table.exists()
    ]
    map_parallel(store.spark, lambda table: table.replace(table.read()), history_tables)
    store.publish_layers()


def analyze_gold(store: Store) -> None:
    """Compute catalog statistics for each published Gold table: rows, bytes, and join key null and distinct counts.

    Scans the join key column once. Publishing drops the statistics of replaced tables, so run this afterwards.
    """
    if not store.database:
        raise ValueError(
            "Statistics are kept in the catalog, so the store needs a database."
        )
    session = clone_session(store.spark, _NDV_ACCURACY_SETTINGS)

    def analyze_table(name: str) -> None:
        session.sql(
            f"ANALYZE TABLE {store.sql_name(name)} COMPUTE STATISTICS FOR COLUMNS {JOIN_KEY_COLUMNS[name]}"
        )
        store.spark.catalog.refreshTable(store.sql_name(name))

    map_parallel(store.spark, analyze_table, JOIN_KEY_COLUMNS)


def create_reporting_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session that shares the catalog with `spark` and uses cost-based join optimization."""
    session = spark.newSession()
    for setting in CBO_SETTINGS.items():
        session.conf.set(*setting)
    return session


def get_catalog_statistics(spark: SparkSession, database: str) -> DataFrame:
    """Return catalog statistics for each Gold table without scanning data. Values are null until it is analyzed."""

    def get_table_stats(name: str, join_key: str) -> dict:
        spark.catalog.refreshTable(f"{database}.{name}")
        table_info, column_info = (
            catalog.description(spark, f"{database}.{name}", column)
            for column in ("", join_key)
        )
        table_stats = {
            unit: int(value)
            for value, unit in re.findall(
                r"(\d+) (\w+)", table_info.get("Statistics", "")
            )
        }
        column_stats = {
            metric: int(value)
            for metric, value in column_info.items()
            if value and value.isdigit()
        }
        return {
            "table_name": name,
            "row_count": table_stats.get("rows"),
            "link_column": join_key,
            "null_links": column_stats.get("num_nulls"),
            "distinct_links": column_stats.get("distinct_count"),
            "size_bytes": table_stats.get("bytes"),
        }

    return literal_df(
        spark,
        map(get_table_stats, JOIN_KEY_COLUMNS, JOIN_KEY_COLUMNS.values()),
        _STATISTICS_SCHEMA,
    )
