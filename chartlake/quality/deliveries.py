"""Profiling of source data in Bronze: schema drift, arrival lag, redundant rows and version gaps.

Functions that take `bronze` as a mapping report on several tables at once, labelled by `resource`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    theta_sketch_agg,
    theta_sketch_estimate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from chartlake.functions.hashing import canonical_hash
from chartlake.functions.text import strip, version_number
from chartlake.functions.times import utc_date
from chartlake.operators.flatten import with_json_keys
from chartlake.operators.frames import (
    literal_df,
    row_count,
    sum_or_zero,
    union_all,
    union_labelled,
)
from chartlake.operators.history import MergeRule, label_changes
from chartlake.operators.ordering import scan
from chartlake.operators.records import (
    RANKING_COLUMNS,
    clean_records,
    recency_ranking,
    drop_missing_ids,
    last_updated_timestamp,
)
from chartlake.resources import Resource

BronzeTables = Mapping[Resource, DataFrame]

# A distinct-count sketch keeps 2**14 hashes: it is exact up to that many values, and within about 1% beyond.
SKETCH_BITS = 14

# Counters per frequent-items sketch. The maximum count error is 3.5 * total rows / FREQUENT_ITEM_COUNTERS.
FREQUENT_ITEM_COUNTERS = 8192


def profile_schema_drift(bronze: BronzeTables) -> DataFrame:
    """Return the frequency and first and last seen timestamps of each top-level JSON field."""

    def profile_fields(df: DataFrame) -> DataFrame:
        fields_df = with_json_keys(df).withColumn("field_name", explode("member_names"))
        field_stats = fields_df.groupBy("field_name").agg(
            count("*").alias("row_count"),
            F.min("extraction_timestamp").alias("first_seen"),
            F.max("extraction_timestamp").alias("last_seen"),
        )
        row_share = col("row_count") / row_count(df)
        return field_stats.select(
            "field_name",
            "row_count",
            row_share.alias("row_share"),
            "first_seen",
            "last_seen",
        )

    return _union_resources(bronze, profile_fields)


def count_changes(bronze: BronzeTables) -> DataFrame:
    """Count the dropped, duplicate, new, changed, unchanged and stale rows in each batch."""
    change_types = ("new", "changed", "unchanged", "stale")
    row_status = (
        when(strip("resource_id") != "", "clean").otherwise("dropped").alias("mark")
    )
    ingested_df = _union_resources(
        bronze, lambda df: df.select("extraction_timestamp", row_status)
    )
    changes_df = _simulate_merges(bronze).selectExpr(
        "resource", "extraction_timestamp", "change_type AS mark"
    )
    labelled_df = union_all([ingested_df, changes_df])
    return labelled_df.groupBy("resource", "extraction_timestamp").agg(
        expr("count_if(mark IN ('clean', 'dropped')) AS bronze_rows"),
        expr("count_if(mark = 'dropped') AS dropped_rows"),
        expr(
            f"count_if(mark = 'clean') - count_if(mark IN {change_types}) AS duplicate_rows"
        ),
        *(
            expr(f"count_if(mark = '{change}') AS {change}_rows")
            for change in change_types
        ),
    )


def version_summary(bronze: BronzeTables) -> DataFrame:
    """Summarize the versions that merging all batches would produce per resource, and their distribution by record."""
    version_counts = (
        _simulate_merges(bronze)
        .groupBy("resource", "resource_id")
        .agg(expr("count_if(change_type IN ('new', 'changed')) AS versions"))
    )
    resource_rows = ({"resource": resource.name} for resource in bronze)
    return (
        union_all(
            [
                version_counts,
                literal_df(
                    version_counts.sparkSession, resource_rows, "resource string"
                ),
            ]
        )
        .groupBy("resource")
        .agg(
            sum_or_zero("versions").alias("total_versions"),
            count("versions").alias("current_rows"),
            sum_or_zero(col("versions") - 1).alias("historical_rows"),
            count_if(col("versions") > 1).alias("changed_records"),
            zeroifnull(F.max("versions")).alias("max_versions"),
        )
    )


def find_version_gaps(bronze: BronzeTables) -> DataFrame:
    """Find gaps in each record's captured version numbers, which indicate updates missed by polling."""
    version = version_number("resource_version_id").alias("version")
    versions_df = (
        _union_resources(
            bronze, lambda df: drop_missing_ids(df).select("resource_id", version)
        )
        .distinct()
        .dropna()
    )
    key_columns = ["resource", "resource_id"]
    return (
        scan(
            versions_df,
            key_columns,
            ["version"],
            previous={"after_version": col("version")},
        )
        .select(*key_columns, "after_version", col("version").alias("before_version"))
        .withColumn("missed_count", expr("before_version - after_version - 1"))
        .filter("missed_count > 0")
    )


def compute_arrival_lag(bronze: BronzeTables) -> DataFrame:
    """Count updates by days of lag until first arrival in Bronze, with the cumulative share per resource."""
    columns = (
        "resource_id",
        last_updated_timestamp().alias("updated_at"),
        "extraction_timestamp",
    )
    updates_df = _union_resources(
        bronze, lambda df: drop_missing_ids(df).select(*columns)
    )
    lag_counts = (
        updates_df.groupBy("resource", "resource_id", "updated_at")
        .agg(
            datediff(
                utc_date(F.min("extraction_timestamp")), utc_date("updated_at")
            ).alias("lag_days")
        )
        .filter("lag_days IS NOT NULL")
        .groupBy("resource", "lag_days")
        .agg(count("*").alias("update_count"))
    )
    resource_window = Window.partitionBy("resource")
    cumulative_share = F.sum("update_count").over(
        resource_window.orderBy("lag_days")
    ) / F.sum("update_count").over(resource_window)
    return lag_counts.withColumn("cumulative_share", cumulative_share)


def estimate_cardinality_by_code(observations: DataFrame) -> DataFrame:
    """Return the clean row count and approximate distinct patients and observations per code in a Bronze table.

    Theta sketches keep the smallest hashes, so estimates are unaffected by duplicates or row order.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_estimate(theta_sketch_agg(hashed, SKETCH_BITS))

    return (
        clean_records(observations)
        .filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct("patient_id").alias("approx_patients"),
            estimate_distinct("resource_id").alias("approx_observations"),
        )
    )


def estimate_frequent_keys(
    bronze_df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's values that occur in at least `min_share` of the clean rows, with estimated counts.

    Only one fixed-size sketch per task and column is shuffled. Values with a frequency as low as 75% of
    `min_share` may also be reported.
    """
    share_threshold = 0.75 * min_share
    # Null is counted as a value, so it may occupy one of the top-k slots.
    top_k = int(1 / share_threshold) + 2
    sketches = (
        expr(f"approx_top_k({name}, {top_k}, {FREQUENT_ITEM_COUNTERS}) AS {name}")
        for name in columns
    )
    return (
        clean_records(bronze_df)
        .agg(count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(columns), "column_name", "items")
        .select(
            "column_name",
            inline("items").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= share_threshold * col("total_rows"))
        )
    )


def _simulate_merges(bronze: BronzeTables) -> DataFrame:
    """Label each record's change type per batch by simulating merges into initially empty history tables.

    Only a hash of the flat columns is shuffled, which also lets all resources share one pass.
    """

    def hash_records(resource: Resource, df: DataFrame) -> DataFrame:
        content_hash = unhex(
            canonical_hash(df.select(*resource.flat_columns).schema)
        ).alias("content")
        return clean_records(df).select("resource_id", *RANKING_COLUMNS, content_hash)

    hashed_df = union_labelled(
        {resource.name: hash_records(resource, df) for resource, df in bronze.items()},
        "resource",
    )
    recency, *tiebreakers = recency_ranking(RANKING_COLUMNS)
    rule = MergeRule(
        ["resource_id", "resource"],
        ["content"],
        recency,
        tiebreakers,
        recency_is_compared=True,
    )
    return label_changes(hashed_df, rule, col("extraction_timestamp"))


def _union_resources(
    bronze: BronzeTables, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_labelled(
        {resource.name: transform(df) for resource, df in bronze.items()}, "resource"
    )
