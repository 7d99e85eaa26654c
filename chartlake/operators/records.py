"""Clean ingested rows, rank them by recency and deduplicate to the latest row per record."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, struct, xxhash64

from chartlake.functions.text import strip, strip_column, version_number
from chartlake.functions.times import instant, lookback_start
from chartlake.operators.frames import (
    is_broadcastable,
    lookup_join,
    split_by_bloom_filter,
)
from chartlake.operators.ordering import latest_per_key
from chartlake.schemas import UPDATED_AT
from chartlake.session import as_scratch_table

_RANKING_EXPRS = {
    "fhir_last_updated": instant,
    "extraction_timestamp": col,
    "resource_version_id": version_number,
    "raw_json": col,
}
RANKING_COLUMNS = tuple(_RANKING_EXPRS)


def last_updated_timestamp() -> Column:
    """Return the timestamp of the record's last update in the source system."""
    return instant("fhir_last_updated")


def recency_ranking(columns: Collection[str]) -> list[Column]:
    """Return the sort expressions that rank a record's rows by recency, limited to the available `columns`.

    The raw document is the final tiebreaker, so the result never depends on row order.
    """
    return [
        build_expr(name)
        for name, build_expr in _RANKING_EXPRS.items()
        if name in columns
    ]


def trim_string_columns(
    df: DataFrame, keep: Collection[str] = ("raw_json",)
) -> DataFrame:
    """Trim all string columns except those in `keep`."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keep
    ]
    return df.withColumns({name: strip_column(name) for name in string_columns})


def drop_missing_ids(df: DataFrame) -> DataFrame:
    """Trim `resource_id` and drop rows where the result is null or empty."""
    return df.withColumn("resource_id", strip("resource_id")).filter(
        "resource_id != ''"
    )


def clean_records(bronze: DataFrame) -> DataFrame:
    """Drop rows without an ID and trim all string columns except the raw document."""
    return trim_string_columns(
        drop_missing_ids(bronze), keep=("resource_id", "raw_json")
    )


def current_rows(bronze: DataFrame) -> DataFrame:
    """Return the latest cleaned row for each record. No status value is treated as a delete."""
    latest = latest_per_key(
        drop_missing_ids(bronze), ["resource_id"], recency_ranking(bronze.columns)
    )
    return trim_string_columns(latest, keep=("resource_id", "raw_json"))


def get_current_values(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `resource_id` and `columns` for the current records, avoiding a full shuffle of the raw documents.

    Rows are ranked on a narrow projection. The document is only needed when a record's top-ranked rows tie and
    differ in `columns`, so documents are reread and shuffled for those records alone. Tables small enough
    to broadcast are not worth the second pass and are ranked directly.
    """
    columns = [name for name in columns if name != "resource_id"]
    if (
        "raw_json" in columns
        or "raw_json" not in bronze.columns
        or is_broadcastable(bronze)
    ):
        return current_rows(bronze).select("resource_id", *columns)
    valid_rows = drop_missing_ids(bronze)
    rank = struct(*recency_ranking(set(bronze.columns) - {"raw_json"}))
    # The hash is not a tiebreaker. Comparing its max and min among the top-ranked rows only detects conflicts.
    content_hash = xxhash64(*columns, *map(isnull, columns))
    projected = valid_rows.select(
        "resource_id", *columns, rank.alias("_rank"), content_hash.alias("_content")
    )
    latest = projected.groupBy("resource_id").agg(
        F.max(struct("_rank", "_content", *columns)).alias("_top"),
        F.max(struct("_rank", bitwise_not("_content").alias("_content"))).alias(
            "_rival"
        ),
    )
    value_exprs = (f"_top.`{name}`" for name in columns)
    latest = as_scratch_table(
        latest.selectExpr(
            "resource_id",
            *value_exprs,
            "_top._content != ~_rival._content AS _contested",
        )
    )
    conflict_ids = latest.filter("_contested").select("resource_id")
    conflict_rows = lookup_join(
        split_by_bloom_filter(valid_rows, conflict_ids, ["resource_id"])[0],
        conflict_ids,
        ["resource_id"],
        "left_semi",
    )
    resolved = latest_per_key(
        conflict_rows, ["resource_id"], recency_ranking(bronze.columns)
    ).select("resource_id", *columns)
    return trim_string_columns(
        latest.filter("NOT _contested").drop("_contested").unionByName(resolved),
        keep=("resource_id",),
    )


def get_record_ids(bronze: DataFrame, alias: str) -> DataFrame:
    """Return the distinct record IDs in a column named `alias`. No ranking is needed, so only the ID is read."""
    return drop_missing_ids(bronze).select(col("resource_id").alias(alias)).distinct()


def filter_by_lookback(df: DataFrame, run_at: datetime, days: int) -> DataFrame:
    """Keep rows updated since the start of the lookback window, with their update time in `updated_at`.

    If that column is already stored, as in compacted Bronze, the filter is pushed down to skip older files.
    """
    with_updated_at = (
        df
        if (UPDATED_AT, "timestamp") in df.dtypes
        else df.withColumn(UPDATED_AT, last_updated_timestamp())
    )
    return with_updated_at.filter(col(UPDATED_AT) >= lookback_start(run_at, days))
