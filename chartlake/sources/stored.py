"""File-based tables with atomic appends and overwrites, so readers never see a partial write.

Each write goes to a new numbered folder, such as `write=000001`, and is committed once its manifest exists.
The manifest holds the table schema, counts observed during the write, and job metadata (`notes`), such as the
batches the write contains. The latest manifest is enough to open a table. Files are never overwritten or deleted,
so a failed write leaves the table unchanged. Concurrent writers are not supported.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import DataType, StructType

from chartlake.functions.shapes import merge_types
from chartlake.functions.times import JSON_TIMESTAMP_OPTIONS
from chartlake.operators.frames import empty_df
from chartlake.sources.files import Folder

MANIFEST_FILE = "_receipt.json"
_MANIFEST_VERSION = 2
_WRITE_FOLDER_PREFIX = "write="

# Saves to the given folder, applying any partitioning, bucketing or options the table needs.
SaveFn = Callable[[DataFrameWriter, str], None]


@dataclass(frozen=True)
class TableWrite:
    """A numbered write folder and the table schema as of that write. A write without a schema is metadata-only."""

    number: int
    schema: StructType | None
    notes: Mapping[str, Any] = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return _folder_name(self.number)


class StoredTable(ABC):
    """A table stored as numbered write folders. Subclasses define which folders hold its current data."""

    # Stored columns that are internal to the table and hidden from readers.
    internal_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: str = "",
        file_format: str = "parquet",
    ):
        """`declared` is the table's initial schema as a DDL string, which applies even before the first write."""
        self.spark = spark
        self.path = path
        self._declared = StructType.fromDDL(declared) if declared else StructType()
        self._format = file_format
        self._folder = Folder(spark, path)
        self._known: dict[int, TableWrite] = {}

    def exists(self) -> bool:
        return bool(self._latest_with_rows())

    def writes(self) -> list[TableWrite]:
        """Return the committed writes, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[TableWrite]:
        """Iterate over the committed writes, newest first, reading manifests lazily."""
        return filter(
            None,
            map(self.receipt, reversed(self._folder.numbers(_WRITE_FOLDER_PREFIX))),
        )

    def receipt(self, number: int) -> TableWrite | None:
        """Load the write with this number from its manifest, or return None if it was not committed."""
        manifest_path = f"{_folder_name(number)}/{MANIFEST_FILE}"
        if number not in self._known and self._folder.exists(manifest_path):
            manifest = json.loads(self._folder.read_text(manifest_path))
            if manifest.get("version") != _MANIFEST_VERSION:
                raise ValueError(
                    f"{self.path} has the layout of another release. Import it into a new store."
                )
            schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
            self._known[number] = TableWrite(
                number, schema, manifest["notes"], manifest["counts"]
            )
        return self._known.get(number)

    def uri(self) -> str:
        return unquote(self._folder.uri())

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the subfolders that hold the table's current data."""

    def read(self) -> DataFrame:
        """Read the table as of its latest committed write."""
        return self._load(self.folders(), self.stored_schema()).drop(
            "write", *self.internal_columns
        )

    def read_writes(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read the given writes, committed or not. They must be ordered oldest first."""
        writes = [write for write in writes if write.schema]
        df = self._load(
            [write.name for write in writes],
            writes[-1].schema if writes else self._declared,
        )
        return df.drop("write", *self.internal_columns)

    def stored_schema(self) -> StructType:
        """Return the schema of the table's data files."""
        return next(
            (write.schema for write in self._latest_with_rows()), self._declared
        )

    def columns(self, staged_write: TableWrite | None = None) -> list[str]:
        """Return the column names visible to readers, either now or after `staged_write` is committed."""
        schema = (
            staged_write.schema
            if staged_write and staged_write.schema
            else self.stored_schema()
        )
        return [name for name in schema.names if name not in self.internal_columns]

    def write(self, df: DataFrame, **notes: Any) -> TableWrite:
        return self.commit(self.stage(df), **notes)

    def stage(
        self,
        df: DataFrame | None,
        *,
        counts: Mapping[str, Column] | None = None,
        save: SaveFn = DataFrameWriter.save,
    ) -> TableWrite:
        """Write `df` without committing it. The row count (`rows`) and the aggregates in `counts`
        are observed during the write, so the data does not have to be read back."""
        number = max(self._folder.numbers(_WRITE_FOLDER_PREFIX), default=0) + 1
        if df is None:
            return TableWrite(number, None)
        check_reserved_column("write", df)
        write = TableWrite(number, self._schema_with(df.schema))
        observation = Observation()
        aggregates = (
            expr.alias(name)
            for name, expr in {"rows": count("*"), **(counts or {})}.items()
        )
        writer = (
            df.observe(observation, *aggregates)
            .write.format(self._format)
            .options(**JSON_TIMESTAMP_OPTIONS)
        )
        save(writer.mode("errorifexists"), f"{self.uri()}/{write.name}")
        return replace(write, counts=observation.get)

    def commit(self, write: TableWrite, **notes: Any) -> TableWrite:
        """Commit a staged write by writing its manifest. `notes` must contain only plain JSON values."""
        write = replace(write, notes={**write.notes, **notes})
        manifest = {
            "schema": write.schema and write.schema.jsonValue(),
            "notes": write.notes,
            "counts": write.counts,
        }
        self._folder.write_text(
            f"{write.name}/{MANIFEST_FILE}",
            json.dumps({"version": _MANIFEST_VERSION, **manifest}),
        )
        self._known[write.number] = write
        return write

    def unused_folders(self) -> list[str]:
        """List uncommitted and superseded folders, which a retention job can delete while no write is running."""
        committed_numbers = {write.number for write in self.writes()}
        uncommitted_folders = [
            _folder_name(n)
            for n in self._folder.numbers(_WRITE_FOLDER_PREFIX)
            if n not in committed_numbers
        ]
        return [
            f"{self.path}/{name}"
            for name in sorted(uncommitted_folders + self._superseded())
        ]

    def _superseded(self) -> list[str]:
        return []

    def _with_rows(self) -> list[TableWrite]:
        return [write for write in self.writes() if write.schema]

    def _latest_with_rows(self) -> list[TableWrite]:
        return list(islice((write for write in self.newest_first() if write.schema), 1))

    def _schema_with(self, new_schema: StructType) -> StructType:
        """Merge `new_schema` into the table schema, raising if it is incompatible with earlier writes."""

        def raise_type_conflict(
            name: str, existing_type: DataType, new_type: DataType
        ) -> DataType:
            raise ValueError(
                f"{name} is {existing_type.simpleString()} in {self.path}, not {new_type.simpleString()}"
            )

        return merge_types(self.stored_schema(), new_schema, raise_type_conflict)

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given subfolders. The result includes the `write` partition column if there are any files."""
        if not schema:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        if not folders:
            return empty_df(self.spark, schema)
        reader = self.spark.read.format(self._format).schema(schema)
        return reader.load(
            [f"{self.path}/{name}" for name in folders], basePath=self.path
        )


class AppendTable(StoredTable):
    """A table that unions all its writes by column name. Later writes may add columns and struct fields."""

    def folders(self) -> list[str]:
        return list(map(_folder_name, self._numbers_in_use()))

    def commit(
        self, write: TableWrite, replaces: Collection[int] = (), **notes: Any
    ) -> TableWrite:
        """Commit a staged write, which may supersede the earlier writes listed in `replaces`."""
        active_numbers = set(self._numbers_in_use()) - set(replaces)
        skipped_numbers = [
            n
            for n in self._folder.numbers(_WRITE_FOLDER_PREFIX)
            if n not in active_numbers and n < write.number
        ]
        return super().commit(
            write, skipped=skipped_numbers, replaces=list(replaces), **notes
        )

    def _numbers_in_use(self) -> list[int]:
        latest_write = next(self.newest_first(), None)
        if latest_write is None:
            return []
        skipped_numbers = set(latest_write.notes["skipped"])
        return [
            n
            for n in self._folder.numbers(_WRITE_FOLDER_PREFIX)
            if n <= latest_write.number and n not in skipped_numbers
        ]


class OverwriteTable(StoredTable):
    """A table that consists of only its latest write."""

    def folders(self) -> list[str]:
        return [write.name for write in self._latest_with_rows()]

    def location(self) -> str:
        """Return the URI of the folder that holds the table's current data files."""
        return f"{self.uri()}/{self.folders()[0]}"

    def _schema_with(self, new_schema: StructType) -> StructType:
        """Merge `new_schema` into the declared schema, preferring its types. An overwrite may have any schema."""
        return merge_types(
            self._declared, new_schema, lambda name, existing_type, new_type: new_type
        )

    def _superseded(self) -> list[str]:
        return [write.name for write in self._with_rows()[:-1]]


def check_reserved_column(name: str, df: DataFrame) -> None:
    if name in map(str.lower, df.columns):
        raise ValueError(
            f"A stored column cannot be called {name}, because the table's folders are"
        )


def _folder_name(number: int) -> str:
    return f"{_WRITE_FOLDER_PREFIX}{number:06d}"
