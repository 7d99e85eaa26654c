"""DataFrame helpers: unions, literal rows, counts, and joins that handle skewed keys and large inputs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

# Filter size for `split_by_bloom_filter`. With 2**22 64-bit words it stays selective up to 10**8 keys.
BLOOM_FILTER_WORDS = 2**22


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_all`, prepending a `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Embed a few rows as a literal in the query plan. Unlike `createDataFrame`, this starts no Python worker."""
    rows_json = json.dumps(list(rows), default=datetime.isoformat)
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser knows is empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame."""
    return df.agg(count("*")).scalar()


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(counts, "table_name")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from
    a shuffle. A table that was just aggregated or deduplicated by the join key does not, because its
    partitioning is reused. Joining on a struct of the key forces a separate shuffle.
    """
    join_key = struct(*on)
    keyed_lookup = lookup_df.withColumn("_lookup_key", join_key).drop(*on)
    return (
        df.withColumn("_lookup_key", join_key)
        .join(keyed_lookup, "_lookup_key", how)
        .drop("_lookup_key")
    )


def split_by_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys` and rows whose key definitely is not.

    The keys are aggregated into a Bloom filter of at most `num_words` rows, and only the filter is broadcast.
    The first result can contain false positives, whose rate grows with the number of keys.
    """
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    word_index = pmod(key_hash, lit(num_words))
    bitmask = "shiftleft(1L, int(shiftright(_hash, 40) & 63)) | shiftleft(1L, int(shiftright(_hash, 48) & 63))"
    hashed_keys = keys.select(key_hash.alias("_hash"), word_index.alias("_word"))
    bloom_filter = hashed_keys.groupBy("_word").agg(expr(f"bit_or({bitmask}) AS _set"))
    hashed_df = df.withColumns({"_hash": key_hash, "_word": word_index})
    may_match = expr(f"(({bitmask}) & ~zeroifnull(_set)) = 0")
    temp_columns = ("_hash", "_word", "_set")
    # The inner join lets AQE skip scanning `df` entirely when there are no keys.
    return (
        hashed_df.join(broadcast(bloom_filter), "_word")
        .filter(may_match)
        .drop(*temp_columns),
        hashed_df.join(broadcast(bloom_filter), "_word", "left")
        .filter(~may_match)
        .drop(*temp_columns),
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df`, based on file sizes, is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files that Spark has listed for `df`."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(scan.stats().sizeInBytes() for scan in scans)
