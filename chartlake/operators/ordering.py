"""Skew-resistant ranking and running aggregates for groups too large for a single task.

A window function processes each group in one task. A single patient, code or endpoint can account for a
large share of all rows, so these operators split each group and then combine the partial results.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartlake.session import materialize

# Number of salt values that `top_n_per_group` spreads each group's rows across.
NUM_SALTS = 4096


def latest_per_key(
    df: DataFrame, key: Sequence[str], ranking: Sequence[Column | str]
) -> DataFrame:
    """Return the top row per key, ordered by `ranking` descending with nulls last.

    Spark also applies the one-row limit before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*key).orderBy(
        *(desc_nulls_last(column) for column in ranking)
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    item: Column,
    n: int,
    *,
    greatest: bool = False,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group, with its `n` smallest (or largest) items sorted in `top` and `sums` over all rows.

    At most `n * NUM_SALTS` items are collected per group.
    """
    salted_window = Window.partitionBy(*group_by, "_salt")
    row_number = F.row_number().over(
        salted_window.orderBy(desc("_item") if greatest else asc("_item"))
    )
    top_per_salt = (
        df.withColumns({"_item": item, "_salt": pmod(xxhash64(item), lit(NUM_SALTS))})
        .withColumns(
            {
                "_place": row_number,
                **{
                    name: F.sum(value).over(salted_window)
                    for name, value in sums.items()
                },
            }
        )
        .filter(f"_place <= {n}")
    )
    return top_per_salt.groupBy(*group_by).agg(
        F.slice(sort_array(collect_list("_item"), asc=not greatest), 1, n).alias("top"),
        *(F.sum(when(col("_place") == 1, col(name))).alias(name) for name in sums),
    )


def scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values within each group, sorted by `order_by` ascending with nulls first.

    `sums` are running totals that include the current row; summing 1 gives a row number. `previous` and
    `following` give the nearest non-null value before and after the row. If `group_by` is empty, all
    rows form one group.

    Rows are range-partitioned into partitions of similar size, regardless of group sizes. Windows run within
    each partition, and groups that span partitions are completed with carry values from per-partition aggregates.
    """
    running_columns = _RunningColumns(
        list(sums or {}), list(previous or {}), list(following or {})
    )
    inputs = {**(sums or {}), **(previous or {}), **(following or {})}
    observation = Observation()
    # Range boundaries are sampled, so materialize to keep them stable when the data is read twice.
    partitioned = materialize(
        df.withColumns({**inputs, "_group": struct(*group_by) if group_by else lit(0)})
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id())
        .observe(observation, F.max("_range").alias("last"))
    )
    num_ranges = (observation.get["last"] or 0) + 1
    # Spark no longer knows the partitioning. Hash partitioning would colocate several ranges of a hot group.
    scanned = partitioned.repartitionById(num_ranges, "_range")
    exclusive_values = running_columns.of_other_rows(["_range", *group_by], order_by)
    if num_ranges > 1:
        # Only a range's first and last groups can cross its boundaries, so at most two rows per range are broadcast.
        scanned = scanned.join(
            broadcast(_compute_range_carry(partitioned, order_by, running_columns)),
            ["_group", "_range"],
            "left",
        )
        for name, local_value in exclusive_values.items():
            carry = col("_carried")[name]
            exclusive_values[name] = (
                _null_safe_add(local_value, carry)
                if name in running_columns.sums
                else coalesce(local_value, carry)
            )
    results = exclusive_values | {
        name: _null_safe_add(exclusive_values[name], col(name))
        for name in running_columns.sums
    }
    return scanned.withColumns(results).drop("_group", "_range", "_carried")


class _RunningColumns(NamedTuple):
    """Output column names for `scan`, grouped by type of running value."""

    sums: list[str]
    previous: list[str]
    following: list[str]

    def of_other_rows(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        """Return a window expression for each running value, excluding the current row."""
        window = Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_window = window.orderBy(*order_by)
        # Spark recomputes an unbounded-following frame for every row; reversing the sort order avoids that.
        following_window = window.orderBy(*(desc(name) for name in order_by))
        return {
            **{name: F.sum(name).over(preceding_window) for name in self.sums},
            **{
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.previous
            },
            **{
                name: last(name, ignorenulls=True).over(following_window)
                for name in self.following
            },
        }


def _compute_range_carry(
    partitioned: DataFrame, order_by: Sequence[str], running_columns: _RunningColumns
) -> DataFrame:
    """For groups that span ranges, compute each range's carry from the other ranges as the `_carried` struct."""

    def sort_key_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), struct(*order_by))

    partial_aggs = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in running_columns.sums),
        *(
            max_by(name, sort_key_if_not_null(name)).alias(name)
            for name in running_columns.previous
        ),
        *(
            min_by(name, sort_key_if_not_null(name)).alias(name)
            for name in running_columns.following
        ),
    )
    carry = struct(
        *(
            value.alias(name)
            for name, value in running_columns.of_other_rows(
                ["_group"], ["_range"]
            ).items()
        )
    )
    return (
        partial_aggs.withColumns(
            {"_carried": carry, "_parts": count("*").over(Window.partitionBy("_group"))}
        )
        .filter("_parts > 1")
        .select("_group", "_range", "_carried")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
