"""Archive with one human-readable file per page, for users and tools that cannot read Parquet.

    patient/2025/03/13/bundle_20250313T001000Z_s7_p0000.json

JSON files wrap the unmodified page body in an envelope with its URL and timestamps. XML files contain only
the body, or a newline if the body is empty, because Spark ignores empty files.
"""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chartlake.functions.text import null_if_empty
from chartlake.functions.times import (
    JSON_TIMESTAMP_OPTIONS,
    instant,
    utc_date,
    utc_midnight,
)
from chartlake.operators.frames import literal_df, empty_df, union_all
from chartlake.operators.pages import (
    deduplicate_pages,
    landing_partition_columns,
    with_page_metadata,
)
from chartlake.resources import RESOURCES, Resource
from chartlake.schemas import PAGE_COLUMNS, PAGES_SCHEMA
from chartlake.session import activated, clone_session
from chartlake.sources import catalog, named_files
from chartlake.sources.files import Folder

cloudpickle.register_pickle_by_value(named_files)

ENVELOPE_SCHEMA = (
    "api_url string, api_call_timestamp string, saved_timestamp string, bundle string"
)

# Captures the resource folder, run ID, endpoint and page number. Single-endpoint archives may omit the endpoint.
_FILE_PATH_PATTERN = r"([^/]+)/\d+/\d+/\d+/bundle_([^/]*?)(?:_s(-?\d+))?_p(-?\d+)\.\w+$"

# Spark adds a default open cost of 4 MB per file when packing partitions, which limits each task to a few pages.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def write_archive(pages_df: DataFrame, root: str) -> int:
    """Write one file per deduplicated readable or XML page, skipping existing files, and return the page count.

    Files become visible only after all are written. A failed write raises and leaves the archive unchanged.
    """
    spark = pages_df.sparkSession
    observation = Observation()
    header = to_json(
        struct("api_url", "api_call_timestamp", "saved_timestamp"),
        {**JSON_TIMESTAMP_OPTIONS, "pretty": "true"},
    )
    envelope = concat(
        regexp_replace(header, r"\s*\}\z", ""),
        lit(',\n  "bundle" : '),
        "body",
        lit("\n}\n"),
    )
    file_name = format_string(
        "bundle_%s_s%d_p%04d.%s", url_encode("run_id"), "slice_no", "page_no", "format"
    )
    files_df = (
        with_page_metadata(deduplicate_pages(pages_df))
        .filter("readable OR format = 'xml'")
        .select(
            concat_ws("/", *landing_partition_columns().values()).alias("folder"),
            file_name.alias("name"),
            coalesce(when(col("readable"), envelope), null_if_empty("body"), lit("\n"))
            .cast("binary")
            .alias("content"),
        )
    )
    spark.dataSource.register(named_files.NamedFiles)
    writer = files_df.observe(observation, count("*").alias("pages")).write.format(
        named_files.NamedFiles.name()
    )
    with activated(spark):
        writer.save(
            Folder(spark, root).uri().replace("s3a://", "s3://", 1), mode="append"
        )
    return observation.get["pages"]


def create_archive_session(spark: SparkSession) -> SparkSession:
    """Clone the session for full archive scans, configured to read many small files per task.

    Each task is capped at `spark.sql.files.maxPartitionBytes`, so the task count still scales with archive size.
    """
    return clone_session(spark, _SMALL_FILE_SETTINGS)


def read_archive(
    spark: SparkSession, root: str, resources: Iterable[Resource] = RESOURCES
) -> DataFrame:
    """Read all archived JSON pages for replay. XML files contain no entries and are skipped.

    A corrupt file yields an unreadable page timestamped with the file's modification time.
    """
    if not Folder(spark, root).exists():
        return literal_df(spark, [], PAGES_SCHEMA)
    files_df = spark.read.schema(ENVELOPE_SCHEMA).json(
        root, multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    resource_names = (
        when(_extract_from_path(1) == resource.name.lower(), resource.name)
        for resource in resources
    )
    columns = {
        "resource": coalesce(*resource_names, _extract_from_path(1)),
        **_json_page_columns(col("_metadata.file_modification_time")),
    }
    return files_df.withColumns(columns).select(*PAGE_COLUMNS)


def register_archive_table(
    spark: SparkSession,
    root: str,
    resources: Iterable[Resource] = RESOURCES,
    database: str | None = None,
) -> DataFrame:
    """Register the given resources' archived pages in the catalog and return them with a `save_date` column.

    Daily folders become partitions, so filters on `resource` and `save_date` use partition pruning. XML files
    and corrupt files have no URL. Their `saved_timestamp` is the file's modification time if that falls on
    the partition date, or midnight UTC on the partition date otherwise.
    """
    archive = Folder(spark, root)
    partitions = {
        f"{resource.name.lower()}/{day}": {
            "resource": resource.name,
            "save_date": day.replace("/", "-"),
        }
        for resource in resources
        for day in archive.days(resource.name.lower())
    }
    if not partitions:
        return empty_df(spark, StructType.fromDDL(f"{PAGES_SCHEMA}, save_date date"))

    def register_and_read(suffix: str, source_ddl: str) -> DataFrame:
        definition = f"{source_ddl} PARTITIONED BY (resource string, save_date date)"
        table_name = catalog.register_external_table(
            spark, database, unquote(archive.uri()), definition, partitions
        )
        # Files may have been added since this session cached the file listing.
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name).filter(
            col("_metadata.file_name").endswith(suffix)
        )

    modified_at = col("_metadata.file_modification_time")
    file_timestamp = when(
        utc_date(modified_at) == col("save_date"), modified_at
    ).otherwise(utc_midnight("save_date"))
    xml_columns = {
        **_page_key_columns(),
        "saved_timestamp": file_timestamp,
        "format": lit("xml"),
    }
    json_df = register_and_read(
        ".json", f"({ENVELOPE_SCHEMA}) USING json OPTIONS (multiLine true)"
    ).withColumns(_json_page_columns(file_timestamp))
    xml_df = register_and_read(
        ".xml", "(body string) USING text OPTIONS (wholetext true)"
    ).withColumns(xml_columns)
    return union_all([json_df, xml_df]).select(*PAGE_COLUMNS, "save_date")


def _json_page_columns(fallback_timestamp: Column) -> dict[str, Column]:
    return {
        **_page_key_columns(),
        "api_call_timestamp": instant("api_call_timestamp"),
        "saved_timestamp": coalesce(instant("saved_timestamp"), fallback_timestamp),
        "format": lit("json"),
        "body": col("bundle"),
    }


def _page_key_columns() -> dict[str, Column]:
    return {
        # Spark reports the path as a URI, so the URL-encoded run ID ends up double-encoded.
        "run_id": url_decode(replace(_extract_from_path(2), lit("%25"), lit("%"))),
        "slice_no": zeroifnull(_extract_from_path(3).try_cast("bigint")),
        "page_no": _extract_from_path(4).try_cast("int"),
    }


def _extract_from_path(group: int) -> Column:
    return regexp_extract("_metadata.file_path", _FILE_PATH_PATTERN, group)
