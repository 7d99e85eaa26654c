"""Bronze tables with support for compacting many small writes into files sorted by update time.

Filters on `fhir_last_updated` cannot use data skipping because the string must be parsed first. Compaction stores
the parsed timestamp as `updated_at` and clusters files and row groups by it, so Parquet min/max statistics apply.
"""

from collections.abc import Mapping, Sequence
from itertools import takewhile
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when, xxhash64

from chartlake.functions.text import strip_column
from chartlake.operators.frames import input_bytes, sum_or_zero, union_all
from chartlake.operators.records import last_updated_timestamp
from chartlake.schemas import UPDATED_AT
from chartlake.session import clone_session
from chartlake.sources.histories import BatchStats, document_length
from chartlake.sources.stored import AppendTable, SaveFn, TableWrite

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Target number of row groups (the unit of data skipping) per file, subject to a minimum row group size.
_ROW_GROUPS, _MIN_ROW_GROUP_BYTES = 16, 64 * 1024

# Spark's default Parquet timestamp type (INT96) has no min/max statistics in the footer.
_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# In compacted files, the number of the write that originally appended the row.
_ORIGIN_COLUMN = "_origin"


class BronzeTable(AppendTable):
    """Table of ingested rows. After the first compaction, every row stores its update timestamp as `updated_at`."""

    internal_columns = (_ORIGIN_COLUMN,)

    def stage(
        self,
        df: DataFrame | None,
        *,
        counts: Mapping[str, Column] | None = None,
        save: SaveFn = DataFrameWriter.save,
    ) -> TableWrite:
        if (
            df is not None
            and "fhir_last_updated" in df.columns
            and UPDATED_AT in self.columns()
        ):
            df = df.withColumn(UPDATED_AT, last_updated_timestamp())
        if df is not None:
            counts = {**_build_batch_stats_aggs(df), **(counts or {})}
        return super().stage(df, counts=counts, save=save)

    def read_writes(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read the rows appended by the given writes, including rows that have since been compacted."""
        write_numbers = {write.number for write in writes}
        later_writes = takewhile(
            lambda write: write_numbers and write.number > min(write_numbers),
            self.newest_first(),
        )
        compactions = [
            write
            for write in later_writes
            if write_numbers.intersection(write.notes["replaces"])
        ]
        compacted_numbers = {
            number
            for compaction in compactions
            for number in compaction.notes["replaces"]
        }
        uncompacted_df = super().read_writes(
            [write for write in writes if write.number not in compacted_numbers]
        )
        compacted_dfs = (
            self._load([write.name], write.schema).filter(
                col(_ORIGIN_COLUMN).isin(write_numbers)
            )
            for write in compactions
        )
        return union_all(
            [
                uncompacted_df,
                *(df.drop("write", _ORIGIN_COLUMN) for df in compacted_dfs),
            ]
        )

    def row_count(self) -> int:
        """Return the row count from commit metadata."""
        return sum(write.counts["rows"] for write in self._appended())

    def extent(self) -> BatchStats | None:
        """Return table-level statistics from commit metadata, or None if any write lacks them."""
        write_stats = [write.counts for write in self._appended()]
        if any("document_bytes" not in stats for stats in write_stats):
            return None
        timestamped_stats = [
            stats for stats in write_stats if stats["latest"] is not None
        ]
        return BatchStats(
            sum(stats["rows"] for stats in write_stats),
            sum(stats["document_bytes"] for stats in write_stats),
            min((stats["earliest"] for stats in timestamped_stats), default=None),
            max((stats["latest"] for stats in timestamped_stats), default=None),
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> TableWrite | None:
        """Compact the rows appended since the last compaction. Return None if there are none.

        All rows, columns and commit metadata are preserved, so replayed batches are still detected. A failure
        leaves the table unchanged. Rows with the same or a null timestamp are split across as many files as needed.
        """
        recent_writes = takewhile(
            lambda write: not write.notes["replaces"], self.newest_first()
        )
        uncompacted_writes = [
            write for write in recent_writes if write.counts.get("rows")
        ]
        if not uncompacted_writes:
            return None
        source = BronzeTable(
            clone_session(self.spark, _TIMESTAMP_MICROS_SETTINGS), self.path
        )
        df = source._load(
            [write.name for write in uncompacted_writes], self.stored_schema()
        )
        total_bytes = input_bytes(df)
        salt = xxhash64("_metadata.file_path", "_metadata.row_index")
        salted_df = df.withColumns(
            {
                UPDATED_AT: last_updated_timestamp(),
                _ORIGIN_COLUMN: col("write").cast("int"),
                "write": salt,
            }
        )
        partitioned_df = salted_df.repartitionByRange(
            ceil(total_bytes / target_file_bytes), UPDATED_AT, "write"
        ).drop("write")
        options = {
            "parquet.block.size": max(
                min(total_bytes, target_file_bytes) // _ROW_GROUPS, _MIN_ROW_GROUP_BYTES
            )
        }
        staged = super().stage(
            partitioned_df.sortWithinPartitions(UPDATED_AT),
            save=lambda writer, path: writer.save(path, **options),
        )
        if staged.counts["rows"] != (
            expected_count := sum(write.counts["rows"] for write in uncompacted_writes)
        ):
            raise OSError(
                f"{self.path} should have had {expected_count} rows to compact, not {staged.counts['rows']}"
            )
        return self.commit(
            staged, replaces=sorted(write.number for write in uncompacted_writes)
        )

    def _appended(self) -> list[TableWrite]:
        """Return the writes that appended rows, excluding compactions."""
        return [write for write in self._with_rows() if not write.notes["replaces"]]

    def _superseded(self) -> list[str]:
        """Return glob patterns for the data files of compacted writes. Their commit metadata must be retained."""
        compacted_numbers = {
            number for write in self.writes() for number in write.notes["replaces"]
        }
        return [
            f"{write.name}/*.parquet"
            for write in self.writes()
            if write.number in compacted_numbers
        ]


def _build_batch_stats_aggs(df: DataFrame) -> dict[str, Column]:
    """Build the `BatchStats` aggregates if `df` has the required columns. The time range ignores rows without an ID."""
    if not {"resource_id", "raw_json", "extraction_timestamp"} <= set(df.columns):
        return {}
    extraction_micros = when(
        strip_column("resource_id") != "", unix_micros("extraction_timestamp")
    )
    return {
        "document_bytes": sum_or_zero(document_length(df)),
        "earliest": F.min(extraction_micros),
        "latest": F.max(extraction_micros),
    }
