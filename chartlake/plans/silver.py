"""The Silver layer: each resource's SCD Type 2 history and its table of current records."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when

from chartlake.operators.history import (
    MergeRule,
    init_history,
    by_columns,
    by_hash,
    merge,
    merge_late_arrivals,
    repair,
)
from chartlake.operators.records import (
    clean_records,
    drop_missing_ids,
    trim_string_columns,
)
from chartlake.plans.batches import (
    Batch,
    get_pending_batches,
    build_batch_metadata,
    commit_batches,
    build_layer_stats,
    get_pending_writes,
    lookup_run_timestamp,
    format_timestamp,
)
from chartlake.resources import Resource
from chartlake.schemas import BRONZE_ONLY_COLUMNS
from chartlake.session import (
    CommitBarrier,
    map_parallel,
    map_with_ordered_commits,
    no_wait,
)
from chartlake.sources.histories import (
    DOCUMENT_COLUMNS,
    BatchStats,
    HistoryTable,
    BucketScope,
)
from chartlake.sources.store import Store
from chartlake.sources.stored import TableWrite
from chartlake.sources.tables import TableFinder

MergeRuleFactory = Callable[[Resource], MergeRule]

# Default number of batches merged per pass. An interrupted backfill loses at most one pass.
BATCHES_PER_WRITE = 64

# When the input is smaller than this fraction of the current records, a merge compares only the affected records.
SPARSE_SHARE = 0.2


def import_history(
    table: HistoryTable, versions: DataFrame, at: datetime | None = None
) -> None:
    """Initialize a history table from external versions or, if `at` is given, from an unversioned snapshot.

    Each bucket is sorted by a single task, so the input is sized first. Source file sizes are not a reliable estimate.
    """
    if table.exists():
        raise ValueError(f"{table.path} already holds a history")
    rows = versions if at is None else init_history(versions, at)
    table.commit(table.stage(rows, reach=table.make_room(rows)))


def merge_into(
    table: HistoryTable,
    rows: DataFrame,
    rule: MergeRule,
    at: datetime,
    *,
    extent: BatchStats | None = None,
    **notes,
) -> None:
    """Merge one batch into a history table, creating it if needed, and replace its current table.

    The commit is atomic: closed and opened versions become visible together, or not at all if the write fails.
    """
    if format_timestamp(at) < _get_last_merge_time(table):
        raise ValueError(
            f"{table.path} has been merged at {_get_last_merge_time(table)}, which is after {at}"
        )
    table.commit(
        stage_merge(table, rows, rule, at, extent=extent),
        merged_at=format_timestamp(at),
        **notes,
    )


def backfill(
    table: HistoryTable,
    rows: DataFrame,
    rule: MergeRule,
    batch_time_column: str = "extraction_timestamp",
    *,
    extent: BatchStats | None = None,
) -> None:
    """Backfill a history table with many batches in one write, as if each were merged at its batch time.

    Batches at or before the last merge time may be late, newly completed or replayed. Any changes they contain
    are merged first, just after that time, so no record is lost and replays are idempotent.
    Passing `extent` avoids scanning the rows to plan the merge. Its time range must come from `batch_time_column`.
    """
    last_merge_time = _get_last_merge_time(table)
    if extent is None:
        earliest, latest = rows.agg(
            *(unix_micros(agg_fn(batch_time_column)) for agg_fn in (F.min, F.max))
        ).first()
    else:
        earliest, latest = extent.earliest, extent.latest
    if latest is None:
        return
    if format_timestamp(earliest) <= last_merge_time:
        late_merge_time = _add_microsecond(last_merge_time)
        is_late = col(batch_time_column) <= datetime.fromisoformat(last_merge_time)
        scope, current_df = _read_affected_buckets(table, rows.filter(is_late), rule)
        merged_df = merge_late_arrivals(
            current_df,
            rows.filter(is_late),
            rule,
            lit(late_merge_time),
            batch_time_column,
            table.layout().buckets,
        )
        if not merged_df.filter("is_news").isEmpty():
            table.commit(
                table.stage(merged_df.drop("is_news"), reach=scope),
                merged_at=format_timestamp(late_merge_time),
            )
        rows, extent = rows.filter(~is_late), None
    if format_timestamp(latest) > last_merge_time:
        table.commit(
            stage_merge(table, rows, rule, col(batch_time_column), extent=extent),
            merged_at=format_timestamp(latest),
        )


def merge_by_arrival_time(
    table: HistoryTable, rows: DataFrame, rule: MergeRule, arrived_at: datetime | Column
) -> None:
    """Merge batches at their arrival time. Batches may arrive long after extraction and out of order.

    Older content never overwrites newer content, and nothing is backdated: rows that arrived before the last
    merge are merged just after it. Replaying a merged batch leaves all versions unchanged.
    """
    last_merge_time = _get_last_merge_time(table)
    merge_time = lit(arrived_at)
    if last_merge_time:
        merge_time = when(
            merge_time >= datetime.fromisoformat(last_merge_time), merge_time
        ).otherwise(_add_microsecond(last_merge_time))
    aggs = {"latest_start": unix_micros(F.max("effective_from"))}
    scope, current_df = _read_affected_buckets(table, rows, rule)
    merged_df = merge_late_arrivals(
        current_df, rows, rule, merge_time, buckets=table.layout().buckets
    )
    staged = table.stage(merged_df.drop("is_news"), counts=aggs, reach=scope)
    table.commit(
        staged,
        merged_at=max(
            last_merge_time, format_timestamp(staged.counts["latest_start"] or 0)
        ),
    )


def lookup_records(
    store: Store, resource: Resource, ids: Iterable[str], *, all_versions: bool = False
) -> DataFrame:
    """Look up records and their documents by exact id. Returns only current versions unless `all_versions` is set.

    Bucket pruning limits the files opened. Files are sorted by id, so most of their row groups are skipped.
    """
    table = store.history(resource)
    return (table.read() if all_versions else table.current()).filter(
        col("resource_id").isin(set(ids))
    )


def repair_history(table: HistoryTable, rule: MergeRule) -> None:
    """Repair and overwrite a history table and its current table. A failed write leaves both unchanged."""
    table.replace(repair(table.read(), rule))


def refresh_silver(
    store: Store, at: datetime, find_table: TableFinder | None = None
) -> list[Resource]:
    """Merge each full Bronze table into its history as one batch, comparing by hash. Returns the refreshed resources.

    Bronze tables are looked up by name with `find_table`, or in the store by default. Missing tables are
    skipped. Because all of Bronze is read, this also repairs a history that has missed a batch.
    """

    def refresh_resource(resource: Resource) -> Resource | None:
        bronze_df = (find_table or store.find)(resource.bronze_table)
        if bronze_df is None:
            return None
        history = store.history(resource)
        batch_metadata = build_batch_metadata(
            history,
            (
                []
                if find_table
                else get_pending_batches(store.bronze(resource), history, resource.name)
            ),
        )
        batch_stats = None if find_table else store.bronze(resource).extent()
        merge_into(
            history,
            clean_records(bronze_df.drop(*BRONZE_ONLY_COLUMNS)),
            by_hash(resource),
            at,
            extent=batch_stats,
            **batch_metadata,
        )
        return resource

    return [
        resource
        for resource in map_parallel(store.spark, refresh_resource, store.resources)
        if resource
    ]


def merge_new_batches(
    store: Store,
    resource: Resource,
    await_turn: CommitBarrier = no_wait,
    *,
    rule_of: MergeRuleFactory = by_columns,
    batches_per_write: int = BATCHES_PER_WRITE,
    hold_back: Collection[Batch] = (),
) -> list[Batch]:
    """Merge the resource's pending Bronze batches into its history table and return them.

    Reads only those batches and the current records in their buckets. Each batch is merged at its batch time,
    adjusted for late batches as in `resolve_merge_time`. Batches in `hold_back` are deferred to a later call.
    """
    bronze = store.bronze(resource)
    history = store.history(resource)
    pending_writes = get_pending_writes(bronze, history, resource.name)
    merged_batches = []
    pending_batches = [batch for _, batches in pending_writes for batch in batches]
    for write, batches in pending_writes:
        ready_batches = [batch for batch in batches if batch not in hold_back]
        for chunk in _chunk_batches(
            _with_merge_times(ready_batches, history), batches_per_write
        ):
            input_row_count = sum(batch.bronze["rows"] for batch in chunk)
            if input_row_count:
                merge_times = {batch.run_id: batch.merged_at for batch in chunk}
                rows = (
                    bronze.read_writes([write])
                    .filter(col("run_id").isin(*merge_times))
                    .drop(*BRONZE_ONLY_COLUMNS)
                )
                rows = trim_string_columns(
                    drop_missing_ids(rows), keep=("resource_id", "raw_json", "run_id")
                )
                merge_time = (
                    lookup_run_timestamp(merge_times)
                    if len(chunk) > 1
                    else datetime.fromisoformat(chunk[0].merged_at)
                )
                staged = stage_merge(
                    history,
                    rows,
                    rule_of(resource),
                    merge_time,
                    input_row_count,
                    _build_version_count_aggs(chunk),
                )
            else:
                staged = history.stage(None)
            chunk = _with_version_counts(chunk, history, staged)
            await_turn()
            commit_batches(
                history, staged, chunk, pending_batches, merged_at=chunk[-1].merged_at
            )
            merged_batches += chunk
    return merged_batches


def merge_all_new_batches(store: Store, hold_back: Collection[Batch] = ()) -> None:
    """Run `merge_new_batches` for all of the store's resources in parallel, committing in load order."""
    map_with_ordered_commits(
        store.spark,
        partial(merge_new_batches, store, hold_back=hold_back),
        store.resources,
    )


def stage_merge(
    table: HistoryTable,
    rows: DataFrame,
    rule: MergeRule,
    at: datetime | Column,
    expected_rows: int | None = None,
    counts: Mapping[str, Column] | None = None,
    extent: BatchStats | None = None,
) -> TableWrite:
    """Write the result of a merge without committing it. `expected_rows` is an estimate used to plan the merge.

    Stored versions are not shuffled, and unaffected buckets are neither read nor written.
    Stored documents are not rewritten. They are read only for incoming keys, and only if the rule compares them.
    The exception is when the input makes the table outgrow its buckets: existing data is first rebucketed unchanged.
    The input is scanned once up front to find its size and buckets, unless `extent` makes that unnecessary.
    """
    scope, current_df = _read_affected_buckets(table, rows, rule, extent)
    layout = table.layout()
    is_sparse = (
        expected_rows is not None and expected_rows < SPARSE_SHARE * layout.current
    )
    merged_df = merge(
        current_df if layout.buckets else None,
        rows,
        rule,
        at,
        sparse=is_sparse,
        buckets=layout.buckets,
    )
    return table.stage(merged_df, counts=counts, reach=scope)


def resolve_merge_time(table: HistoryTable, batch_time: str) -> str:
    """Return the batch time or, if late, one microsecond after the last merge, so no version ends before it begins."""
    return _clamp_merge_time(_get_last_merge_time(table), batch_time)


def _read_affected_buckets(
    table: HistoryTable,
    rows: DataFrame,
    rule: MergeRule,
    extent: BatchStats | None = None,
) -> tuple[BucketScope, DataFrame]:
    """Rebucket the table if needed, then return the buckets affected by `rows` and their current versions."""
    if list(rule.key) != table.key:
        raise ValueError(
            f"{table.path} is kept by {', '.join(table.key)}, not by {', '.join(rule.key)}"
        )
    scope = table.make_room(rows, extent)
    compares_documents = any(name in rule.compare for name in DOCUMENT_COLUMNS)
    return scope, table.current_in(scope.buckets, rows if compares_documents else None)


def _get_last_merge_time(table: HistoryTable) -> str:
    return next(
        (
            write.notes["merged_at"]
            for write in table.newest_first()
            if "merged_at" in write.notes
        ),
        "",
    )


def _add_microsecond(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp) + timedelta(microseconds=1)


def _clamp_merge_time(last_merge_time: str, at: str) -> str:
    return (
        at
        if at >= last_merge_time
        else format_timestamp(_add_microsecond(last_merge_time))
    )


def _with_merge_times(batches: list[Batch], history: HistoryTable) -> Iterator[Batch]:
    merge_time = _get_last_merge_time(history)
    for batch in batches:
        merge_time = _clamp_merge_time(merge_time, batch.saved_timestamp)
        yield replace(batch, merged_at=merge_time)


def _chunk_batches(batches: Iterator[Batch], max_size: int) -> Iterator[list[Batch]]:
    """Yield chunks of consecutive batches. A merge identifies batches by merge time, so a tie starts a new chunk."""
    chunk = []
    for batch in batches:
        if chunk and (len(chunk) == max_size or chunk[-1].merged_at == batch.merged_at):
            yield chunk
            chunk = []
        chunk.append(batch)
    if chunk:
        yield chunk


def _build_version_count_aggs(chunk: list[Batch]) -> dict[str, Column]:
    """Build aggregate expressions that count the versions each batch opens and closes in a merge result."""
    aggs = {}
    for index, batch in enumerate(chunk):
        merge_time = lit(batch.merged_at).cast("timestamp")
        aggs[f"opened_{index}"] = count_if(
            (col("effective_from") == merge_time) & (col("run_id") == batch.run_id)
        )
        aggs[f"closed_{index}"] = count_if(
            (col("effective_to") == merge_time) & ~col("is_current")
        )
    return aggs


def _with_version_counts(
    chunk: list[Batch], history: HistoryTable, staged: TableWrite
) -> list[Batch]:
    """Add opened and closed version counts and running row totals to each batch, using the staged write's metrics."""
    (current_rows, closed_rows), columns = history.sizes(), history.columns(staged)
    updated_batches = []
    for index, batch in enumerate(chunk):
        opened, closed = (
            staged.counts.get(f"{change}_{index}", 0) for change in ("opened", "closed")
        )
        current_rows = current_rows + opened - closed
        closed_rows = closed_rows + closed
        layer_stats = {
            "silver_scd2": build_layer_stats(
                current_rows + closed_rows, columns, current_rows
            ),
            "silver_current": build_layer_stats(current_rows, columns),
        }
        updated_batches.append(
            replace(
                batch, opened_versions=opened, closed_versions=closed, **layer_stats
            )
        )
    return updated_batches
