"""Batch tracking for incremental processing across layers.

Each write records its batches in its commit metadata. A step processes only the upstream batches missing from its
target, so every step is idempotent and an interrupted load can resume from the stored tables alone.
Each write also records the table's high-water marks, so a step reads only the commit metadata that is new to it.
"""

import json
import logging
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from typing import NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from chartlake.schemas import BATCH_KEY
from chartlake.sources.stored import StoredTable, TableWrite

logger = logging.getLogger(__name__)

# (resource, run_id)
RunKey = tuple[str, str]


class LayerStats(TypedDict):
    rows: int
    columns: list[str]
    current_rows: int


@dataclass(frozen=True)
class Batch:
    """Metadata and per-layer statistics for the pages of one resource and run that landed together.

    `landing` is the Raw write number, which distinguishes a run's late-arriving pages from its earlier ones.
    Timestamps are ISO 8601 strings in UTC. The batch timestamp, `saved_timestamp`, is the latest page save time.
    """

    resource: str
    run_id: str
    landing: int
    api_call_timestamp: str
    saved_timestamp: str
    fetches: int
    longest_url: int
    raw_pages: int
    raw_entries: int
    bronze: LayerStats | None = None
    merged_at: str | None = None
    opened_versions: int | None = None
    closed_versions: int | None = None
    silver_current: LayerStats | None = None
    silver_scd2: LayerStats | None = None

    @property
    def key(self) -> tuple[int, str, str]:
        return self.landing, *self.run

    @property
    def run(self) -> RunKey:
        return self.resource, self.run_id

    def log_line(self) -> str:
        """Serialize the non-null fields, except `landing` and `longest_url`, as a JSON log line."""
        fields = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        return json.dumps(
            {
                name: value
                for name, value in fields.items()
                if name not in ("landing", "longest_url")
            }
        )


class Progress(NamedTuple):
    """A table's incremental load state for one resource.

    Attributes:
        landing, run_id: high-water marks, each the maximum value across the committed batches.
        passed_over: the landing and run ID of each skipped batch at or below the `landing` high-water mark.
    """

    landing: int = 0
    run_id: str = ""
    passed_over: Sequence[list] = ()

    def lacks(self, batch: Batch) -> bool:
        return (
            batch.landing > self.landing
            or [batch.landing, batch.run_id] in self.passed_over
        )

    def first_open_landing(self) -> int:
        return min(
            (landing for landing, _ in self.passed_over), default=self.landing + 1
        )

    def after(self, processed: Sequence[Batch], pending: Iterable[Batch]) -> "Progress":
        landing = max(self.landing, *(batch.landing for batch in processed))
        pending_keys = {
            (batch.landing, batch.run_id)
            for batch in pending
            if self.landing < batch.landing <= landing
        }
        skipped_keys = pending_keys.union(map(tuple, self.passed_over)) - {
            (batch.landing, batch.run_id) for batch in processed
        }
        return Progress(
            landing,
            max(self.run_id, *(batch.run_id for batch in processed)),
            sorted(map(list, skipped_keys)),
        )


def build_layer_stats(
    row_count: int, columns: list[str], current_row_count: int | None = None
) -> LayerStats:
    """Build a layer's statistics. Empty tables report no columns; unversioned tables count every row as current."""
    current_row_count = row_count if current_row_count is None else current_row_count
    return LayerStats(
        rows=row_count,
        columns=columns if row_count else [],
        current_rows=current_row_count,
    )


def format_timestamp(timestamp: datetime | int) -> str:
    """Format a datetime or epoch microseconds as an ISO 8601 UTC string that sorts chronologically."""
    if isinstance(timestamp, int):
        timestamp = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=timestamp)
    return timestamp.astimezone(UTC).isoformat(timespec="microseconds")


def lookup_run_timestamp(timestamps: dict[str, str]) -> Column:
    """Return a column that maps each row's `run_id` to its timestamp."""
    return map_from_arrays(
        lit(list(timestamps)), lit(list(timestamps.values())).cast("array<timestamp>")
    )[col("run_id")]


def get_write_batches(write: TableWrite) -> list[Batch]:
    return [Batch(**fields) for fields in write.notes.get("batches", [])]


def get_table_batches(table: StoredTable) -> list[Batch]:
    """Return the table's batches in commit order."""
    return [batch for write in table.writes() for batch in get_write_batches(write)]


def collect_run_keys(df: DataFrame) -> set[RunKey]:
    """Collect the distinct run keys of pages or fetches: one per resource and load, regardless of data volume."""
    return set(map(tuple, df.select(*BATCH_KEY).distinct().collect()))


def find_writes_for_runs(
    table: StoredTable, run_keys: Collection[RunKey]
) -> list[TableWrite]:
    """Return the writes containing batches from the given runs, so callers can avoid a full table scan.

    Scans backwards until the table's maximum run IDs fall below the requested ones. With time-based run IDs,
    this reads only recent writes.
    """

    def may_contain_runs(write: TableWrite) -> bool:
        progress = _parse_progress(write)
        return any(
            resource in progress and run_id <= progress[resource].run_id
            for resource, run_id in run_keys
        )

    recent_writes = takewhile(may_contain_runs, _iter_writes_with_progress(table))
    return [
        write
        for write in recent_writes
        if any(batch.run in run_keys for batch in get_write_batches(write))
    ][::-1]


def build_batch_metadata(
    table: StoredTable, batches: Sequence[Batch], pending_batches: Sequence[Batch] = ()
) -> dict:
    """Build commit metadata for `batches`. If the write skips any pending batch, pass all of them as `pending_batches`."""
    progress = _get_latest_progress(table)
    for resource in {batch.resource for batch in batches}:
        processed, pending = (
            [batch for batch in group if batch.resource == resource]
            for group in (batches, pending_batches)
        )
        progress[resource] = progress.get(resource, Progress()).after(
            processed, pending
        )
    return {
        "batches": list(map(asdict, batches)),
        "progress": {name: state._asdict() for name, state in progress.items()},
    }


def commit_batches(
    table: StoredTable,
    staged: TableWrite,
    batches: Sequence[Batch],
    pending_batches: Sequence[Batch] = (),
    **metadata,
) -> None:
    table.commit(
        staged, **build_batch_metadata(table, batches, pending_batches), **metadata
    )
    logger.info("%s/%s holds %d new batches", table.path, staged.name, len(batches))


def get_pending_writes(
    source: StoredTable, target: StoredTable, resource: str
) -> list[tuple[TableWrite, list[Batch]]]:
    """Return (write, batches) pairs for the resource's batches that are in `source` but missing from `target`."""
    target_progress = _get_latest_progress(target).get(resource, Progress())

    def may_contain_pending(write: TableWrite) -> bool:
        return (
            _parse_progress(write).get(resource, Progress()).landing
            >= target_progress.first_open_landing()
        )

    def get_missing_batches(write: TableWrite) -> list[Batch]:
        return [
            batch
            for batch in get_write_batches(write)
            if batch.resource == resource and target_progress.lacks(batch)
        ]

    recent_writes = takewhile(may_contain_pending, _iter_writes_with_progress(source))
    return [
        (write, batches)
        for write in recent_writes
        if (batches := get_missing_batches(write))
    ][::-1]


def get_pending_batches(
    source: StoredTable, target: StoredTable, resource: str
) -> list[Batch]:
    """Return the batches from `get_pending_writes` as a flat list, in commit order."""
    return [
        batch
        for _, batches in get_pending_writes(source, target, resource)
        for batch in batches
    ]


def _iter_writes_with_progress(table: StoredTable) -> Iterator[TableWrite]:
    return (write for write in table.newest_first() if "progress" in write.notes)


def _get_latest_progress(table: StoredTable) -> dict[str, Progress]:
    return next(map(_parse_progress, _iter_writes_with_progress(table)), {})


def _parse_progress(write: TableWrite) -> dict[str, Progress]:
    return {
        resource: Progress(**fields)
        for resource, fields in write.notes["progress"].items()
    }
