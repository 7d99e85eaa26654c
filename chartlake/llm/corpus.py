"""Shared helpers for corpus operators: tokenization, document keys, and joining results back to documents.

Documents have the columns `doc_id` and `text`. Ids may be null or duplicated, so a document is keyed by
both its id and its text. Rows that match on both are treated as one document and get the same result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from chartlake.operators.frames import lookup_join, split_by_bloom_filter
from chartlake.session import as_scratch_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Size of the Bloom filters that prune rows before a shuffle. They stay selective up to about 2 * 10**7 keys.
BLOOM_FILTER_WORDS = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of `pattern` in `text`, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(pattern)).cast("long")


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary (empty for null). Python UDFs take bytes because a stored string may be invalid UTF-8."""
    return coalesce(text, lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and the JVM and the Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def digest(value: Column) -> Column:
    """Return the SHA-256 digest of a string or binary value, truncated to 16 bytes."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a composite row key that sorts by id (nulls last), then by content hash."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(content_col).alias("hash"),
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions with intermediate columns, and add `columns`."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`. A result replaces an existing column of the same name."""
    names = rows.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    }
    # Compute results in a separate select to avoid ambiguity between intermediate and original columns.
    rows = rows.select("row", *(value.alias(name) for name, value in results.items()))
    columns |= {name: rows[name] for name in results}
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose `join_key` value is in `lookup`, plus a few false positives, without shuffling `rows`."""
    return split_by_bloom_filter(rows, lookup, [join_key], BLOOM_FILTER_WORDS)[0]


def join_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` (one row per key) on `key`. Most unmatched rows bypass the shuffle."""
    results = as_scratch_table(results)
    candidates, unmatched = split_by_bloom_filter(
        rows, results, ["key"], BLOOM_FILTER_WORDS
    )
    return lookup_join(candidates, results, ["key"], "left").unionByName(
        unmatched, allowMissingColumns=True
    )
