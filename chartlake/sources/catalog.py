"""Register stored tables in the catalog so other sessions and reporting tools can query them with SQL.

An overwrite table is published as an external table over its latest folder. Bronze and Silver tables span many
folders, so each is published as a view. The view reads an external table in `<database>_files` whose partitions
are the committed folders. Stores without a database keep these external tables in `chartlake_files`.
Managed tables are never dropped, so this module never deletes data files.
"""

import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from chartlake.functions.text import quoted, sql_text
from chartlake.session import new_scratch_path
from chartlake.sources.stored import AppendTable, OverwriteTable, StoredTable

_DEFAULT_DATABASE = "chartlake"


def publish_overwrite_table(database: str, name: str, table: OverwriteTable) -> None:
    """Publish the latest write's location and schema as an external table, discarding stale statistics."""
    spark = table.spark
    schema = table.stored_schema()
    location = table.location()
    name = qualify_name(spark, database, name)
    if (
        _get_table_type(spark, name) != "EXTERNAL"
        or spark.table(name).schema.simpleString() != schema.simpleString()
    ):
        _drop_if_unmanaged(spark, name)
        spark.catalog.createTable(name, location, "parquet", schema)
    elif description(spark, name)["Location"].replace(":///", ":/") != location.replace(
        ":///", ":/"
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(location)}")


def publish_append_table(database: str, name: str, table: AppendTable) -> None:
    """Publish a view over all committed rows of the table."""
    columns = ", ".join(map(quoted, table.columns()))
    relation_sql = build_folder_relation_sql(database, table, table.folders())
    create_or_replace_view(
        table.spark, database, name, f"SELECT {columns} FROM {relation_sql}"
    )


def create_or_replace_view(
    spark: SparkSession, database: str, name: str, statement: str
) -> None:
    name = qualify_name(spark, database, name)
    if _get_table_type(spark, name) != "VIEW":
        _drop_if_unmanaged(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")


def description(spark: SparkSession, name: str, column: str = "") -> dict[str, str]:
    """Return the catalog metadata for a table or one of its columns without reading any data files."""
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {name} {column}").collect()
    }


def build_folder_relation_sql(
    database: str | None,
    table: StoredTable,
    folders: Sequence[str],
    bucket_clause: str = "",
) -> str:
    """Register `folders` as external table partitions and return a subquery that reads only those partitions."""
    spark = table.spark
    columns_ddl = StructType(
        [
            column
            for column in table.stored_schema().toNullable()
            if column.name != "part"
        ]
    ).toDDL()
    if not folders:
        return f"(SELECT inline(CAST(array() AS array<struct<{columns_ddl}>>)))"
    partitions = {
        folder: dict(segment.split("=") for segment in folder.split("/"))
        for folder in folders
    }
    partition_columns = list(partitions[folders[0]])
    definition = f"({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(f'{column} string' for column in partition_columns)})"
    table_name = register_external_table(
        spark, database, table.uri(), f"{definition} {bucket_clause}", partitions
    )
    partition_values = ", ".join(
        f"'{'/'.join(spec.values())}'" for spec in partitions.values()
    )
    # The lower bound can be pushed down to the metastore, which avoids fetching every partition ever added.
    min_write = min(spec["write"] for spec in partitions.values())
    return f"(SELECT * FROM {table_name} WHERE write >= '{min_write}' AND concat_ws('/', {', '.join(partition_columns)}) IN ({partition_values}))"


def register_external_table(
    spark: SparkSession,
    database: str | None,
    uri: str,
    definition: str,
    partitions: dict[str, dict[str, str]],
) -> str:
    """Ensure an external table at `uri` has `partitions` (subfolder to partition spec), and return its name."""
    # Sessions cache a table's schema and location. Hashing both into the name prevents reads with stale metadata.
    stem = re.sub("[^a-z0-9]+", "_", uri.rpartition("/")[2].lower())[:64]
    name = _qualify_internal_name(
        spark, database, f"t_{stem}_{zlib.crc32((uri + definition).encode()):08x}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {definition} LOCATION {sql_text(uri)}"
    )
    existing_partitions = {
        unquote(row.partition) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    partition_clauses = [
        f"PARTITION ({', '.join(f'{column} = {sql_text(value)}' for column, value in spec.items())})"
        f" LOCATION {sql_text(f'{uri}/{folder}')}"
        for folder, spec in partitions.items()
        if "/".join(map("=".join, spec.items())) not in existing_partitions
    ]
    if partition_clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}")
    return name


def save_bucketed(
    spark: SparkSession, database: str | None, writer: DataFrameWriter, path: str
) -> None:
    """Write bucketed files through a temporary external table, since Spark supports bucketing only for tables."""
    name = _qualify_internal_name(spark, database, f"staged_{uuid.uuid4().hex}")
    writer.saveAsTable(name, path=path)
    spark.sql(f"DROP TABLE {name}")


@contextmanager
def bucketed_scratch_table(
    rows: DataFrame, key: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Yield `rows` as a bucketed table in scratch storage, so repeated joins on `key` do not shuffle it."""
    spark = rows.sparkSession
    name = _qualify_internal_name(spark, None, f"scratch_{uuid.uuid4().hex}")
    writer = rows.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "table"))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def qualify_name(spark: SparkSession, database: str, name: str) -> str:
    """Return the database-qualified name, creating the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return f"{database}.{name}"


def _qualify_internal_name(spark: SparkSession, database: str | None, name: str) -> str:
    return qualify_name(spark, f"{database or _DEFAULT_DATABASE}_files", name)


def _drop_if_unmanaged(spark: SparkSession, name: str) -> None:
    """Drop a view or external table if it exists. Raise for a managed table, as dropping it would delete its data."""
    table_type = _get_table_type(spark, name)
    if table_type not in (None, "VIEW", "EXTERNAL"):
        raise ValueError(f"The name {name} is taken by a managed table.")
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
