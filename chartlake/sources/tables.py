"""Read input tables by name from a folder of Parquet files or from the session catalog."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.schemas import INPUT_TABLE_SCHEMAS
from chartlake.sources.files import Folder
from chartlake.sources.trees import read_parquet_tree

# Looks up a table by name, returning None if it does not exist.
TableFinder = Callable[[str], DataFrame | None]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the required file or directory `<name>.parquet`. If a schema is declared, select only its columns."""
    path = f"{folder}/{name}.parquet"
    schema_ddl = INPUT_TABLE_SCHEMAS.get(name, "")
    if not Folder(spark, path).is_folder():
        return (spark.read.schema(schema_ddl) if schema_ddl else spark.read).parquet(
            path
        )
    df = read_parquet_tree(spark, path, schema_ddl)
    return df.select(StructType.fromDDL(schema_ddl).names) if schema_ddl else df


def make_folder_table_finder(
    spark: SparkSession, folder: str, declared: Mapping[str, str] = INPUT_TABLE_SCHEMAS
) -> TableFinder:
    """Return a finder for `<name>.parquet` files or directories in `folder`, keeping `declared` and extra columns."""
    input_folder = Folder(spark, folder)

    def find_table(name: str) -> DataFrame | None:
        filename = f"{name}.parquet"
        return (
            read_parquet_tree(spark, f"{folder}/{filename}", declared.get(name, ""))
            if input_folder.exists(filename)
            else None
        )

    return find_table


def make_catalog_table_finder(
    spark: SparkSession, database: str | None = None
) -> TableFinder:
    """Return a finder for tables and views in the session catalog."""
    prefix = f"{database}." if database else ""
    return lambda name: (
        spark.table(prefix + name) if spark.catalog.tableExists(prefix + name) else None
    )
