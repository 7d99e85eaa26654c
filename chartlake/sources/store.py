"""Access to the tables of every layer under a single root folder."""

import uuid
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from chartlake.resources import RESOURCES, Resource
from chartlake.schemas import (
    PAGES_SCHEMA,
    POSITION_TYPES,
    VERSION_TYPES,
    build_record_schema,
)
from chartlake.session import new_scratch_path
from chartlake.sources import catalog
from chartlake.sources.deliveries import BronzeTable
from chartlake.sources.histories import MIN_BUCKETS, HistoryTable
from chartlake.sources.stored import AppendTable, OverwriteTable, StoredTable

Table = TypeVar("Table", bound=StoredTable)

_RAW_SCHEMA = f"{PAGES_SCHEMA}, entry_count int, kind string, year string, month string, day string"
_FAILED_SEARCHES_SCHEMA = "slice_no bigint, resource string, api_url string"


class Store:
    """Provides access to the tables under `root`. The constructor does no I/O; all state is in storage.

        raw/                        pages as received, by resource and save date
        bronze/bronze_patient/      one flattened row per ingested document
        silver/silver_patient_scd2/ the SCD2 history and the current table
        gold/gold_dim_patient/      the star schema
        logs/                       JSON Lines logs of fetches, runs and Gold builds
        meta/                       the runs table and the last-run document

    Published tables are registered in the catalog's `database`, where other sessions and reporting
    tools can query them. Without a database, they are registered as session-scoped temporary views.

    A history table's bucket count is sized for its initial load, is at least `min_buckets`, and can grow later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        resources: Sequence[Resource] = RESOURCES,
        database: str | None = None,
        min_buckets: int = MIN_BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.resources = tuple(resources)
        self.database = database
        self.min_buckets = min_buckets
        self._tables: dict[str, StoredTable] = {}

    @property
    def raw(self) -> AppendTable:
        return self._open(AppendTable, "raw", _RAW_SCHEMA)

    def bronze(self, resource: Resource) -> BronzeTable:
        return self._open(
            BronzeTable,
            f"bronze/{resource.bronze_table}",
            build_record_schema(resource, **POSITION_TYPES),
        )

    def history(self, resource: Resource) -> HistoryTable:
        schema = build_record_schema(resource, **VERSION_TYPES)
        return self._open(
            HistoryTable,
            f"silver/{resource.history_table}",
            schema,
            self.database,
            self.min_buckets,
        )

    def gold(self, name: str) -> OverwriteTable:
        return self._open(OverwriteTable, f"gold/{name}")

    @property
    def ingestion_log(self) -> AppendTable:
        return self._open(AppendTable, "logs/ingestion", "line string", "text")

    @property
    def gold_log(self) -> AppendTable:
        return self._open(AppendTable, "logs/gold", "built_at timestamp", "json")

    @property
    def failed_searches(self) -> AppendTable:
        return self._open(
            AppendTable, "logs/failed_searches", _FAILED_SEARCHES_SCHEMA, "json"
        )

    @property
    def ingestion_runs(self) -> OverwriteTable:
        return self._open(OverwriteTable, "meta/meta_ingestion_runs")

    @property
    def version_counts(self) -> OverwriteTable:
        return self._open(OverwriteTable, "meta/meta_version_counts")

    @property
    def last_run(self) -> OverwriteTable:
        return self._open(OverwriteTable, "meta/last_run", "", "json")

    def find(self, name: str) -> DataFrame | None:
        """Read a Bronze, Silver, Gold or audit table by name, or return None if it has not been written."""
        tables = {
            "meta_ingestion_runs": self.ingestion_runs,
            "meta_version_counts": self.version_counts,
        }
        for resource in self.resources:
            history = self.history(resource)
            if name == resource.current_table:
                return history.current() if history.exists() else None
            tables |= {
                resource.bronze_table: self.bronze(resource),
                resource.history_table: history,
            }
        table = tables.get(name) or self.gold(name)
        return table.read() if table.exists() else None

    def sql_name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def register(self, name: str, table: OverwriteTable) -> None:
        """Register a table's latest write as an external table, or as a temporary view if no database is set."""
        if self.database:
            catalog.publish_overwrite_table(self.database, name, table)
        else:
            table.read().createOrReplaceTempView(name)

    def publish_layers(self) -> None:
        """Refresh the catalog entries for the Bronze and Silver tables, if a database is set."""
        for resource in self.resources if self.database else ():
            catalog.publish_append_table(
                self.database, resource.bronze_table, self.bronze(resource)
            )
            history = self.history(resource)
            for name, current_only in (
                (resource.history_table, False),
                (resource.current_table, True),
            ):
                catalog.create_or_replace_view(
                    self.spark, self.database, name, history.statement(current_only)
                )

    def register_layers(self) -> list[str]:
        """Register snapshots of the Bronze, Silver and audit tables as temporary views and return their names."""
        names = [
            name
            for r in self.resources
            for name in (r.bronze_table, r.current_table, r.history_table)
        ]
        names += ["meta_ingestion_runs", "meta_version_counts"]
        existing_tables = {
            name: df for name in names if (df := self.find(name)) is not None
        }
        for name, df in existing_tables.items():
            df.createOrReplaceTempView(name)
        return list(existing_tables)

    def _open(self, table_cls: type[Table], folder: str, *args: object) -> Table:
        if folder not in self._tables:
            self._tables[folder] = table_cls(self.spark, f"{self.root}/{folder}", *args)
        return self._tables[folder]


def create_scratch_store(spark: SparkSession, **kwargs) -> Store:
    """Create an empty store in the cluster's shared folder for trial runs."""
    return Store(spark, new_scratch_path(spark, "store"), **kwargs)


def new_scratch_database_name() -> str:
    """Generate a unique database name for a trial run."""
    return f"chartlake_{uuid.uuid4().hex[:12]}"
