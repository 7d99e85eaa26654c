"""Read a directory tree of Parquet files as one table, with arbitrary nesting and schema evolution.

Spark supports either recursive file lookup or partition discovery, and only merges schemas with compatible types.
Files are therefore listed recursively, and `key=value` partitions are parsed from each row's file path. Files share
a scan unless their types conflict, which happens when a writer inferred the type of an all-null column.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import compress
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from chartlake.functions.shapes import cast_column, merge_types
from chartlake.functions.text import quoted
from chartlake.operators.frames import empty_df, union_all
from chartlake.sources.files import Folder

# The Parquet magic bytes, and the partition value that represents null.
_PARQUET_MAGIC = b"PAR1"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_OPEN_FILES = 32


def read_parquet_tree(
    spark: SparkSession, path: str, declared_schema: StructType | str = ""
) -> DataFrame:
    """Read a Parquet file, or all Parquet files under a directory recursively, with a merged schema.

    Columns and struct fields are matched by name and are null for files that lack them. Columns in `declared_schema`
    come first and are cast to their declared types. A `key=value` directory adds a partition column, which is a string
    unless declared. Non-Parquet files are ignored, as are names starting with `.` or `_`, which mark incomplete writes.
    A missing or empty directory returns an empty DataFrame. Footers are read on the executors.
    """
    if isinstance(declared_schema, str):
        declared_schema = (
            StructType.fromDDL(declared_schema) if declared_schema else StructType()
        )
    root = Folder(spark, path)
    files, all_parquet = _list_parquet_files(spark, root)
    if not files:
        return empty_df(spark, declared_schema)
    uris_by_schema = defaultdict(list)
    for schema, uris in _group_by_compatible_schema(
        spark, [root.uri()] if all_parquet else files, files
    ):
        uris_by_schema[schema] += uris
    partition_columns = _infer_partition_columns(root.uri(), files)
    scans = [
        _with_partition_columns(
            spark.read.schema(schema).parquet(
                *map(_escape_glob, uris), recursiveFileLookup=True
            ),
            partition_columns,
        )
        for schema, uris in uris_by_schema.items()
    ]
    inferred_schema = reduce(
        lambda acc, scan: merge_types(acc, scan.schema, _resolve_common_type),
        scans,
        StructType(),
    )
    target_schema = merge_types(
        declared_schema,
        inferred_schema,
        lambda name, declared_type, inferred_type: declared_type,
    )
    return union_all(_conform_to_schema(scan, target_schema) for scan in scans)


def _list_parquet_files(spark: SparkSession, root: Folder) -> tuple[list[str], bool]:
    """Return the Parquet file URIs and whether all files are Parquet. Only files without the suffix are opened."""
    if not root.is_folder():
        return [root.uri()] * root.exists(), True
    all_uris = sorted(
        spark.read.load(
            _escape_glob(root.uri()), "binaryFile", recursiveFileLookup=True
        ).inputFiles()
    )
    uris_to_check = [uri for uri in all_uris if not uri.endswith(".parquet")]
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        non_parquet_uris = set(
            compress(
                uris_to_check,
                pool.map(
                    lambda uri: root.head(unquote(uri), len(_PARQUET_MAGIC))
                    != _PARQUET_MAGIC,
                    uris_to_check,
                ),
            )
        )
    return [
        uri for uri in all_uris if uri not in non_parquet_uris
    ], not non_parquet_uris


def _group_by_compatible_schema(
    spark: SparkSession, uris: Sequence[str], files: Sequence[str]
) -> Iterator[tuple[StructType, Sequence[str]]]:
    """Yield (merged schema, URIs) groups for `uris`, recursively bisecting their underlying `files` on type conflicts."""
    try:
        yield spark.read.parquet(
            *map(_escape_glob, uris), mergeSchema=True, recursiveFileLookup=True
        ).schema, uris
    except (PySparkException, Py4JJavaError) as error:
        if len(files) == 1 or "CANNOT_MERGE" not in str(error):
            raise
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            yield from _group_by_compatible_schema(spark, half, half)


def _infer_partition_columns(root_uri: str, files: Sequence[str]) -> dict[str, Column]:
    """Map each `key=value` partition key under the root to an expression that extracts its value from the file path."""
    depth = urlsplit(root_uri).path.rstrip("/").count("/")
    folders = (
        folder
        for uri in files
        for folder in urlsplit(uri).path.split("/")[depth + 1 : -1]
    )
    prefix_pattern = rf"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth},}}"

    def extract_partition_value(key: str) -> Column:
        raw_value = regexp_extract(
            "_metadata.file_path", f"{prefix_pattern}/{re.escape(key)}=([^/]*)/", 1
        )
        # Decode twice: the writer escapes the value in the directory name, and the URI escapes that name again.
        return when(
            ~raw_value.isin("", _HIVE_DEFAULT_PARTITION),
            _unescape_partition_value(_unescape_partition_value(raw_value)),
        )

    partition_keys = dict.fromkeys(
        folder.partition("=")[0] for folder in folders if folder.find("=") > 0
    )
    return {
        unquote(unquote(key)): extract_partition_value(key) for key in partition_keys
    }


def _unescape_partition_value(value: Column) -> Column:
    return coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)


def _with_partition_columns(
    df: DataFrame, partition_columns: dict[str, Column]
) -> DataFrame:
    """Add the partition columns. A non-null value stored in the file takes precedence over the value in the path."""
    fields_by_name = {field.name.lower(): field for field in df.schema}

    def resolve_column(name: str) -> Column:
        file_field = fields_by_name.get(name.lower())
        return (
            coalesce(
                quoted(file_field.name),
                partition_columns[name].cast(file_field.dataType),
            )
            if file_field
            else partition_columns[name]
        )

    return df.withColumns({name: resolve_column(name) for name in partition_columns})


def _resolve_common_type(name: str, one: DataType, other: DataType) -> DataType:
    """Return a common type for a column whose type differs across files. Falls back to string, which is lossless."""
    if not (isinstance(one, AtomicType) and isinstance(other, AtomicType)):
        raise ValueError(
            f"{name} is {one.simpleString()} in some files and {other.simpleString()} in others"
        )
    if {one, other} & {TimestampType(), TimestampNTZType()}:
        return TimestampType()
    for source_types, common_type in (
        (IntegralType, LongType()),
        (IntegralType | FloatType | DoubleType, DoubleType()),
    ):
        if isinstance(one, source_types) and isinstance(other, source_types):
            return common_type
    return StringType()


def _conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Add, cast and order columns to match the target schema. Structs keep their fields, which a union matches by name."""
    fields_by_name = {field.name.lower(): field for field in df.schema}
    column_exprs = {}
    for target_field in target_schema:
        source_field = fields_by_name.get(target_field.name.lower())
        if source_field is None:
            column_exprs[target_field.name] = lit(None).cast(target_field.dataType)
        elif source_field.dataType != target_field.dataType and isinstance(
            target_field.dataType, AtomicType
        ):
            column_exprs[target_field.name] = cast_column(
                source_field, target_field.dataType
            )
    return df.withColumns(column_exprs).selectExpr(*map(quoted, target_schema.names))


def _escape_glob(uri: str) -> str:
    """Decode a URI and escape its glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
