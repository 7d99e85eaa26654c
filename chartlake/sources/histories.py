"""SCD Type 2 history tables, bucketed and sorted by record key so operations touch only the relevant buckets.

    write=000007/part=current-3/   current versions in bucket 3, rewritten whenever a batch affects that bucket
    write=000007/part=closed/      versions closed by this write, one file per bucket
    write=000007/part=documents/   documents of the versions inserted by this write, one file per bucket

Spark reads bucketing metadata only from the catalog, so these folders are also partitions of an external table.
This lets a merge shuffle only the incoming batch, and enables bucket pruning for filters on the ID.
Each task merges one bucket, so the bucket count grows with the table.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    startswith,
    zeroifnull,
)

from chartlake.functions.text import quoted
from chartlake.operators.frames import input_bytes, split_by_bloom_filter, sum_or_zero
from chartlake.schemas import CONFIRMED_AT
from chartlake.sources import catalog
from chartlake.sources.files import Folder
from chartlake.sources.stored import StoredTable, TableWrite, check_reserved_column

# Large payload columns that are stored once, separately from the version rows, and the key that references them.
DOCUMENT_COLUMNS = ("raw_json", "api_url_or_params")
DOCUMENT_KEY = "_document"

# Target input bytes per bucket, including documents, when a history table is written in full.
# Up to `_SMALL_BUCKETS` buckets, a much smaller target applies so medium-sized tables also get good parallelism.
BUCKET_BYTES = 1024**3
_SMALL_BUCKETS = 64
_SMALL_BUCKET_BYTES = 4 * 1024**2
MIN_BUCKETS = 2

# Equivalent targets for the uncompressed rows sorted by a merge. A version's size is its document plus its flat row.
MERGE_BYTES = 128 * 1024**2
_SMALL_MERGE_BYTES = 32 * 1024**2
_FLAT_ROW_BYTES = 512

_BUCKET_COLUMN = "_bucket"
_CURRENT = "current-"
_CLOSED = "closed"
_DOCUMENTS = "documents"


class HistoryLayout(NamedTuple):
    """State of a history table after a write: bucket count, folders, version counts and total document size."""

    buckets: int = 0
    folders: Sequence[str] = ()
    current: int = 0
    closed: int = 0
    document_bytes: int = 0

    @property
    def size(self) -> int:
        """Estimated uncompressed size of all versions, in bytes."""
        return (self.current + self.closed) * _FLAT_ROW_BYTES + self.document_bytes


class BatchStats(NamedTuple):
    """Statistics for a batch of ingested rows, available without scanning the data.

    Attributes:
        rows, document_bytes: upper bounds on the row count and total document size.
        earliest, latest: min and max extraction timestamps of the records, in microseconds; None if there are none.
    """

    rows: int
    document_bytes: int
    earliest: int | None
    latest: int | None

    @property
    def size(self) -> int:
        return self.rows * _FLAT_ROW_BYTES + self.document_bytes


class BucketScope(NamedTuple):
    """The buckets a batch may affect (None if the table has no buckets yet) and the batch's uncompressed size."""

    buckets: list[int] | None = None
    size: int = 0


class HistoryTable(StoredTable):
    """A version history and its current snapshot, updated together in a single write.

    `DOCUMENT_COLUMNS` are stored separately from the versions. They are written once, when a version is inserted,
    keyed by the record's `key` and a content hash. Reads join them back only if the query uses them.
    """

    internal_columns = ("part", _BUCKET_COLUMN, DOCUMENT_KEY, CONFIRMED_AT)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: str = "",
        database: str | None = None,
        min_buckets: int = MIN_BUCKETS,
        key: Sequence[str] = ("resource_id",),
    ):
        super().__init__(spark, path, declared)
        self.database = database
        self.min_buckets = min_buckets
        self.key = list(key)

    def layout(self) -> HistoryLayout:
        return next(map(_parse_layout, self._latest_with_rows()), HistoryLayout())

    def folders(self) -> list[str]:
        return list(self.layout().folders)

    def sizes(self) -> tuple[int, int]:
        """Return the current and closed version counts."""
        layout = self.layout()
        return layout.current, layout.closed

    def read(self) -> DataFrame:
        return self.spark.sql(self.statement())

    def current(self) -> DataFrame:
        return self.spark.sql(self.statement(current_only=True))

    def read_writes(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read the versions stored by the given writes, without document columns."""
        write_folders = [
            name
            for write in writes
            if write.schema
            for name in _parse_layout(write).folders
            if write.name in name
        ]
        return self._flat(_filter_partition_folders(write_folders, _CURRENT, _CLOSED))

    def versions(self) -> DataFrame:
        """Read all versions without document columns, which also avoids listing the document files."""
        return self._flat(_filter_partition_folders(self.folders(), _CURRENT, _CLOSED))

    def outline(self) -> DataFrame:
        """Read the current versions without document columns."""
        return self._flat(_filter_partition_folders(self.folders(), _CURRENT))

    def statement(self, current_only: bool = False) -> str:
        """Build SQL joining versions to documents as of the latest commit. Any session sharing the catalog can run it."""
        layout = self.layout()
        column_names = self.columns()
        version_folders = _filter_partition_folders(layout.folders, _CURRENT) + (
            [] if current_only else _filter_partition_folders(layout.folders, _CLOSED)
        )
        select_exprs = (
            f"{'documents' if name in DOCUMENT_COLUMNS else 'versions'}.{quoted(name)}"
            for name in column_names
        )
        join_keys = ", ".join(map(quoted, [*self.key, DOCUMENT_KEY]))
        document_aggs = "".join(
            f", first({name}) AS {name}"
            for name in DOCUMENT_COLUMNS
            if name in column_names
        )
        if not layout.folders:
            return f"SELECT {', '.join(map(quoted, column_names))} FROM {self._relation([], layout)}"
        return f"""SELECT {", ".join(select_exprs)} FROM {self._relation(version_folders, layout)} AS versions LEFT JOIN (
            SELECT {join_keys}{document_aggs} FROM {self._relation(_filter_partition_folders(layout.folders, _DOCUMENTS), layout)} GROUP BY {join_keys}
        ) AS documents USING ({join_keys})"""

    def make_room(
        self, batch_df: DataFrame, stats: BatchStats | None = None
    ) -> BucketScope:
        """Return the batch's `BucketScope`, rebucketing first if table and batch need over twice the bucket count.

        Rebucketing is a separate write that changes no versions. It is rare because it more than doubles the count.
        If `stats` reports at least as many rows as there are current versions, the batch is not scanned and is
        assumed to affect all buckets, since rewriting them costs no more than merging the batch itself.
        """
        layout = self.layout()
        if stats is not None and stats.rows >= layout.current:
            return BucketScope(
                list(range(self._grow_for(stats.size))) if layout.buckets else None,
                stats.size,
            )
        size_agg = sum_or_zero(document_length(batch_df) + _FLAT_ROW_BYTES)
        batch_bytes, affected_buckets = batch_df.agg(
            size_agg, collect_set(self._bucket(layout.buckets or 1))
        ).first()
        if not layout.buckets:
            return BucketScope(None, batch_bytes)
        num_buckets = self._grow_for(batch_bytes)
        if num_buckets > layout.buckets:
            affected_buckets = batch_df.agg(
                collect_set(self._bucket(num_buckets))
            ).first()[0]
        return BucketScope(affected_buckets, batch_bytes)

    def current_in(
        self,
        bucket_ids: Collection[int] | None,
        lookup_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current versions in the given buckets, one partition per bucket, for a merge to update and `stage`.

        Rows reference their documents by key. Documents are also joined in for the records in `lookup_keys_df`.
        """
        layout = self.layout()
        versions_df = self._table(
            _get_current_folders(layout, bucket_ids), layout
        ).drop(*DOCUMENT_COLUMNS)
        if lookup_keys_df is None or not bucket_ids:
            return versions_df
        stored_df = self._table(
            _filter_partition_folders(layout.folders, _DOCUMENTS),
            layout,
            col(_BUCKET_COLUMN).isin(list(bucket_ids)),
        )
        document_aggs = (
            first(name).alias(name)
            for name in DOCUMENT_COLUMNS
            if name in stored_df.columns
        )
        candidates_df, _ = split_by_bloom_filter(stored_df, lookup_keys_df, self.key)
        documents_df = candidates_df.groupBy(
            *self.key, col(DOCUMENT_KEY).alias("_digest")
        ).agg(*document_aggs)
        key_aliases = {name: f"_key_{index}" for index, name in enumerate(self.key)}
        # An equality check would make the hashes join keys, causing Spark to shuffle both sides by them.
        join_conditions = [
            startswith(DOCUMENT_KEY, "_digest"),
            *(col(name) == col(alias) for name, alias in key_aliases.items()),
        ]
        return versions_df.join(
            documents_df.withColumnsRenamed(key_aliases), join_conditions, "left"
        ).drop("_digest", *key_aliases.values())

    def stage(
        self,
        df: DataFrame | None,
        *,
        counts: Mapping[str, Column] | None = None,
        reach: BucketScope = BucketScope(),
    ) -> TableWrite:
        """Stage the merged versions for the buckets in `reach` (all by default), leaving other buckets unchanged."""
        return (
            super().stage(None)
            if df is None
            else self._stage_onto(self.layout(), df, counts or {}, reach)
        )

    def replace(self, versions_df: DataFrame) -> TableWrite:
        """Overwrite the history with `versions_df`, recomputing the bucket count from the data size."""
        if (
            CONFIRMED_AT in self.stored_schema().names
            and CONFIRMED_AT not in versions_df.columns
        ):
            version_key = [*self.key, "effective_from"]
            confirmed_df = (
                self.current_in(None)
                .groupBy(*version_key)
                .agg(F.max(CONFIRMED_AT).alias(CONFIRMED_AT))
            )
            versions_df = versions_df.join(confirmed_df, version_key, "left")
        return self.commit(
            self._stage_onto(
                HistoryLayout(), versions_df, {}, BucketScope(size=self.layout().size)
            )
        )

    def _buckets_to_merge(self, size_bytes: int) -> int:
        target_buckets = max(
            size_bytes // MERGE_BYTES,
            min(size_bytes // _SMALL_MERGE_BYTES, _SMALL_BUCKETS),
        )
        return min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _grow_for(self, batch_bytes: int) -> int:
        """Rebucket if adding `batch_bytes` requires over twice as many buckets. Return the resulting bucket count."""
        layout = self.layout()
        required_buckets = self._buckets_to_merge(layout.size + batch_bytes)
        if required_buckets <= 2 * layout.buckets:
            return layout.buckets
        self._spread(required_buckets)
        return required_buckets

    def _spread(self, num_buckets: int) -> None:
        """Rebucket the stored versions and documents without changing their content."""
        bucketed_df = self._dealt(
            self._load(self.folders(), self.stored_schema()).drop("write"), num_buckets
        )
        part_expr = expr(
            f"if(startswith(part, '{_CURRENT}'), '{_CURRENT}' || {_BUCKET_COLUMN}, part)"
        )
        self.commit(
            self._stage_parts(
                HistoryLayout(num_buckets),
                bucketed_df.withColumn("part", part_expr),
                {},
                None,
            )
        )

    def _dealt(self, df: DataFrame, num_buckets: int) -> DataFrame:
        # Merge output already has this partitioning, in which case Spark skips the shuffle.
        return df.repartition(num_buckets, *self.key).withColumn(
            _BUCKET_COLUMN, self._bucket(num_buckets)
        )

    def _stage_onto(
        self,
        base_layout: HistoryLayout,
        df: DataFrame,
        counts: Mapping[str, Column],
        reach: BucketScope,
    ) -> TableWrite:
        check_reserved_column("part", df)
        if not base_layout.buckets:
            num_buckets = max(
                compute_bucket_count(input_bytes(df)),
                self._buckets_to_merge(reach.size),
                self.min_buckets,
            )
            base_layout = HistoryLayout(num_buckets)
        parts_df = _split_off_documents(
            self._dealt(df, base_layout.buckets), [*self.key, _BUCKET_COLUMN]
        )
        return self._stage_parts(base_layout, parts_df, counts, reach.buckets)

    def _stage_parts(
        self,
        base_layout: HistoryLayout,
        df: DataFrame,
        counts: Mapping[str, Column],
        affected_buckets: Collection[int] | None,
    ) -> TableWrite:
        def save(writer: DataFrameWriter, path: str) -> None:
            bucketed_writer = (
                writer.partitionBy("part")
                .bucketBy(base_layout.buckets, *self.key)
                .sortBy(*self.key)
            )
            catalog.save_bucketed(self.spark, self.database, bucketed_writer, path)

        metrics = {
            part: expr(f"count_if(startswith(part, '{part}'))")
            for part in (_CURRENT, _CLOSED, _DOCUMENTS)
        }
        metrics["keyless"] = expr(
            f"count(*) - count({', '.join(map(quoted, self.key))})"
        )
        metrics["document_bytes"] = sum_or_zero(document_length(df))
        staged = super().stage(df, counts=metrics | counts, save=save)
        current_count, closed_count, inserted_count, null_key_count, document_bytes = (
            staged.counts[name] for name in metrics
        )
        if null_key_count:
            raise ValueError(
                f"Every version in {self.path} needs its {', '.join(self.key)}"
            )

        parts = [f"{_CURRENT}{bucket}" for bucket in self._buckets_written(staged)]
        parts += [part for part in (_CLOSED, _DOCUMENTS) if staged.counts[part]]
        retained_folders = sorted(
            set(base_layout.folders)
            - set(_get_current_folders(base_layout, affected_buckets))
        )
        new_layout = HistoryLayout(
            base_layout.buckets,
            retained_folders + [f"{staged.name}/part={part}" for part in parts],
            (
                current_count
                if affected_buckets is None
                else base_layout.current + inserted_count - closed_count
            ),
            base_layout.closed + closed_count,
            base_layout.document_bytes + document_bytes,
        )
        return replace(staged, notes={"layout": new_layout._asdict()})

    def _buckets_written(self, write: TableWrite) -> list[int]:
        return Folder(self.spark, f"{self.path}/{write.name}").numbers(
            f"part={_CURRENT}"
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Return an expression for the bucket ID that Spark assigns to each row."""
        return pmod(F.hash(*self.key), lit(num_buckets))

    def _relation(self, folders: Sequence[str], layout: HistoryLayout) -> str:
        key = ", ".join(map(quoted, self.key))
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout.buckets} BUCKETS"
        )
        return catalog.build_folder_relation_sql(
            self.database, self, folders, bucket_clause
        )

    def _table(
        self,
        folders: Sequence[str],
        layout: HistoryLayout,
        condition: Column | str = "true",
    ) -> DataFrame:
        df = self.spark.sql(f"SELECT * FROM {self._relation(folders, layout)}")
        return df.filter(condition).drop("write", "part", _BUCKET_COLUMN)

    def _flat(self, folders: Sequence[str]) -> DataFrame:
        return self._load(folders, self.stored_schema()).drop(
            "write", *self.internal_columns, *DOCUMENT_COLUMNS
        )

    def _superseded(self) -> list[str]:
        all_folders = {
            name for write in self._with_rows() for name in _parse_layout(write).folders
        }
        return list(all_folders - set(self.folders()))


def compute_bucket_count(size_bytes: int) -> int:
    return max(
        size_bytes // BUCKET_BYTES,
        min(size_bytes // _SMALL_BUCKET_BYTES, _SMALL_BUCKETS),
    )


def document_length(df: DataFrame) -> Column:
    lengths = (
        zeroifnull(octet_length(name))
        for name in DOCUMENT_COLUMNS
        if name in df.columns
    )
    return sum(lengths, lit(0).cast("long"))


def _parse_layout(write: TableWrite) -> HistoryLayout:
    return HistoryLayout(**write.notes["layout"])


def _filter_partition_folders(folders: Sequence[str], *prefixes: str) -> list[str]:
    return [name for name in folders if name.rpartition("=")[2].startswith(prefixes)]


def _get_current_folders(
    layout: HistoryLayout, bucket_ids: Collection[int] | None
) -> list[str]:
    parts = {
        f"{_CURRENT}{bucket}"
        for bucket in (range(layout.buckets) if bucket_ids is None else bucket_ids)
    }
    return [name for name in layout.folders if name.rpartition("=")[2] in parts]


def _split_off_documents(
    versions_df: DataFrame, shared_columns: Sequence[str]
) -> DataFrame:
    """Emit one row per version without its document, plus a document row for each version with no document key yet."""
    part_expr = f"if(is_current, '{_CURRENT}' || {_BUCKET_COLUMN}, '{_CLOSED}')"
    document_columns = [
        name for name in DOCUMENT_COLUMNS if name in versions_df.columns
    ]
    version_columns = [
        quoted(name)
        for name in versions_df.columns
        if name not in (*shared_columns, *document_columns, DOCUMENT_KEY)
    ]
    existing_key = (
        DOCUMENT_KEY if DOCUMENT_KEY in versions_df.columns else "string(NULL)"
    )
    hash_inputs = "".join(
        f", nvl(octet_length({name}), -1), {name}" for name in document_columns
    )
    keyed_df = versions_df.selectExpr(
        "*",
        f"nvl({existing_key}, substr(sha2(concat_ws(' '{hash_inputs}), 256), 1, 32)) AS _key",
    )
    exploded_df = keyed_df.selectExpr(
        "*",
        f"explode(if({existing_key} IS NULL, array({part_expr}, '{_DOCUMENTS}'), array({part_expr}))) AS part",
    )
    return exploded_df.selectExpr(
        *map(quoted, shared_columns),
        *(
            f"if(part = '{_DOCUMENTS}', NULL, {name}) AS {name}"
            for name in version_columns
        ),
        *(
            f"if(part = '{_DOCUMENTS}', {name}, NULL) AS {name}"
            for name in document_columns
        ),
        f"_key AS {DOCUMENT_KEY}",
        "part",
    )
