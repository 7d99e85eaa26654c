"""A merge-on-read upsert table whose cost per micro-batch scales with batch size rather than table size.

Each micro-batch appends only its changed rows, bucketed by key hash, and reads return the latest row per key.
Small writes are compacted as they accumulate, so the number of active writes stays low for long-running streams.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from chartlake.operators.frames import split_by_bloom_filter, union_all
from chartlake.operators.ordering import latest_per_key
from chartlake.sources.files import Folder
from chartlake.sources.stored import AppendTable, TableWrite, check_reserved_column

ROWS_PER_BUCKET = 2**20

# Existing writes are compacted once there are this many of comparable size.
COMPACTION_THRESHOLD = 8

_BUCKET_COLUMN = "key_bucket"


class UpsertTable(AppendTable):
    """A table that exposes the latest row per `key`. Null is treated as a regular key value."""

    internal_columns = (_BUCKET_COLUMN,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        declared: str = "",
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, path, declared)
        self.key = list(key)
        self.rows_per_bucket = rows_per_bucket

    def read(self) -> DataFrame:
        return self._latest(self._stored(self._in_use()))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key, reading and shuffling only matching buckets. May include Bloom filter false positives."""
        writes = self._in_use()
        max_buckets = max((write.notes["buckets"] for write in writes), default=1)
        target_buckets = (
            keys_df.agg(collect_set(self._bucket(max_buckets))).first()[0]
            if max_buckets > 1
            else None
        )
        return self._latest(
            split_by_bloom_filter(
                self._stored(writes, target_buckets), keys_df, self.key
            )[0]
        )

    def upsert(self, rows: DataFrame, expected_rows: int, **notes: Any) -> TableWrite:
        """Insert or replace rows, which must have unique keys. `expected_rows` only determines the bucket count."""
        for name in ("write", _BUCKET_COLUMN):
            check_reserved_column(name, rows)
        writes_to_compact = _due_to_combine(self._in_use())
        if writes_to_compact:
            rows = rows.withColumn("write", lit(writes_to_compact[0].number + 1))
            rows = self._latest(union_all([rows, self._stored(writes_to_compact)]))
        estimated_rows = expected_rows + sum(
            write.counts["rows"] for write in writes_to_compact
        )
        # Use powers of two so that a key's bucket in the largest write determines its bucket in every other write.
        num_buckets = 2 ** (estimated_rows // self.rows_per_bucket).bit_length()
        bucketed_df = rows.withColumn(
            _BUCKET_COLUMN, self._bucket(num_buckets)
        ).repartitionById(num_buckets, _BUCKET_COLUMN)
        staged = self.stage(
            bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.key),
            save=lambda writer, path: writer.partitionBy(_BUCKET_COLUMN).save(path),
        )
        return self.commit(
            staged,
            [write.number for write in writes_to_compact],
            buckets=num_buckets,
            **notes,
        )

    def _in_use(self) -> list[TableWrite]:
        """Return the table's active writes, newest first."""
        return [self.receipt(number) for number in reversed(self._numbers_in_use())]

    def _bucket(self, buckets: int) -> Column:
        return pmod(
            F.hash(*(col(name).cast("string") for name in self.key)), lit(buckets)
        )

    def _stored(
        self, writes: Sequence[TableWrite], target_buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given writes with their `write` number as a column, pruned to `target_buckets` if provided."""
        bucket_paths = []
        for write in writes:
            bucket_ids = set(
                Folder(self.spark, f"{self.path}/{write.name}").numbers(
                    f"{_BUCKET_COLUMN}="
                )
            )
            if target_buckets is not None:
                bucket_ids &= {
                    bucket % write.notes["buckets"] for bucket in target_buckets
                }
            bucket_paths += [
                f"{write.name}/{_BUCKET_COLUMN}={bucket}"
                for bucket in sorted(bucket_ids)
            ]
        df = self._load(bucket_paths, self.stored_schema()).drop(_BUCKET_COLUMN)
        return df if bucket_paths else df.withColumn("write", lit(0))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, ["write"]).drop("write")

    def _superseded(self) -> list[str]:
        return sorted({write.name for write in self.writes()} - set(self.folders()))


def _due_to_combine(writes_newest_first: Sequence[TableWrite]) -> list[TableWrite]:
    """Select writes to compact, from the newest back to the oldest that is no larger than all newer writes combined.

    Returns an empty list if fewer than `COMPACTION_THRESHOLD` qualify. Each write outside that range is larger than
    all newer writes combined, so the number of writes grows logarithmically with table size.
    """
    sizes = [write.counts["rows"] for write in writes_newest_first]
    cumulative_sizes = accumulate(sizes, initial=0)
    count = max(
        (
            position
            for position, (size, newer_size) in enumerate(
                zip(sizes, cumulative_sizes), 1
            )
            if size <= newer_size
        ),
        default=0,
    )
    return list(writes_newest_first[:count]) if count >= COMPACTION_THRESHOLD else []
