"""Slowly changing dimension (SCD) Type 2 history tables.

A history has one row per version, valid from `effective_from` (inclusive) to `effective_to` (exclusive).
Each batch is merged at a time T, using only its latest row per key:

* A row older than a current version is stale and ignored. So is an equally recent row that was
  extracted before an already merged row, even if that row only confirmed the existing version.
* Otherwise, current versions that differ from the row are closed at T, and a new version is opened
  at T unless an identical one is still current.

Keys missing from a batch are left unchanged, so records are never deleted.

Multiple batches are merged in a single pass, with the same result as merging them sequentially. Window
partitions hold only a key's current versions and one row per batch, regardless of duplicates in the input.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from chartlake.functions.hashing import canonical_hash, concat_hash
from chartlake.functions.text import quoted
from chartlake.operators.frames import lookup_join, split_by_bloom_filter, union_all
from chartlake.operators.ordering import latest_per_key, scan
from chartlake.operators.records import recency_ranking, last_updated_timestamp
from chartlake.resources import Resource
from chartlake.schemas import METADATA_COLUMNS, CONFIRMED_AT

_HELPER_COLUMNS = ("_stored", "_content", "_recency")


@dataclass(frozen=True)
class MergeRule:
    """Key, change detection and ordering settings for an SCD Type 2 merge.

    Attributes:
        key: Columns that identify a record.
        compare: Columns used to detect changes. Comparison is null-safe; null differs from an empty string.
        recency: Ordering expression. A row that ranks below a current version is stale; null ranks lowest.
            It may reference the document only if the document is also compared.
        tie_breaks: Tiebreakers for equally recent rows within a batch; the highest value wins.
        version_hash: Optional expression stored with each new version in the `version_hash` column.
        recency_is_compared: Whether rows that compare equal always have equal recency. Enables a cheaper plan.
        extracted_at: Name of the extraction timestamp column. If set, current versions track their latest
            extraction time in `confirmed_at`, so that a late-arriving batch cannot revert them.
    """

    key: Sequence[str]
    compare: Sequence[str]
    recency: Column | None = None
    tie_breaks: Sequence[Column | str] = ()
    version_hash: Column | None = None
    recency_is_compared: bool = False
    extracted_at: str | None = None


def by_columns(resource: Resource, compare: Sequence[str] | None = None) -> MergeRule:
    """Build a rule that detects changes in the `compare` columns, which default to all flat columns."""
    compare = compare or resource.flat_columns
    return MergeRule(
        key=["resource_id"],
        compare=compare,
        recency=last_updated_timestamp(),
        tie_breaks=recency_ranking(
            ["extraction_timestamp", "resource_version_id", "raw_json"]
        ),
        version_hash=concat_hash(resource.flat_columns),
        recency_is_compared="fhir_last_updated" in compare or "version_hash" in compare,
        extracted_at="extraction_timestamp",
    )


def by_hash(resource: Resource) -> MergeRule:
    """Build a rule that compares the hash of the flat columns with the stored `version_hash`."""
    return by_columns(resource, ["version_hash"])


def by_document(resource: Resource) -> MergeRule:
    """Build a rule that detects changes in the raw document. The winner is independent of arrival order."""
    return MergeRule(
        key=["resource_id"],
        compare=["raw_json"],
        recency=struct(
            *recency_ranking(["fhir_last_updated", "resource_version_id", "raw_json"])
        ),
        version_hash=concat_hash(resource.flat_columns),
        recency_is_compared=True,
    )


def infer_merge_rule(
    df: DataFrame,
    key: Sequence[str] = ("resource_id",),
    *,
    recency: Column | None = None,
    ignore: Collection[str] = METADATA_COLUMNS,
) -> MergeRule:
    """Build a rule that compares `version_hash` if present, or else a hash of all columns not in `ignore`."""
    version_hash = (
        col("version_hash")
        if "version_hash" in df.columns
        else canonical_hash(df.schema, ignore)
    )
    return MergeRule(
        key,
        ["version_hash"],
        recency,
        tie_breaks=[version_hash],
        version_hash=version_hash,
    )


def init_history(df: DataFrame, effective_from: datetime) -> DataFrame:
    """Convert a plain table to a history whose rows are current as of `effective_from`.

    The empty placeholder hash never matches, so each record gets a new version the next time it is ingested.
    """
    defaults = {
        "version_hash": lit(""),
        "effective_from": lit(effective_from),
        **_validity_columns(lit(None)),
    }
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def merge(
    history: DataFrame | None,
    updates: DataFrame,
    rule: MergeRule,
    merge_time: datetime | Column,
    *,
    sparse: bool = False,
    buckets: int = 0,
) -> DataFrame:
    """Merge `updates` into `history` and return the result. Pass None as `history` for the initial load.

    If `merge_time` is a datetime, `updates` is a single batch. If it is a column, rows with the same value
    form a batch that is merged at that time. The result has the columns of both inputs.

    Closed versions are never shuffled. If the history is bucketed by the rule's key, pass the bucket count
    as `buckets` so that only the updates are shuffled. Set `sparse` if the updates affect a small fraction
    of the records: other current versions then skip the comparison, at the cost of being read twice.
    """
    extracted_at = (
        col(rule.extracted_at) if rule.extracted_at else lit(None).cast("timestamp")
    )
    tracking_columns = {
        "_stored": lit(False),
        CONFIRMED_AT: extracted_at,
        **_validity_columns(lit(None)),
    }
    incoming = _repartition_by_key(
        _get_latest_per_batch(updates, rule, merge_time), rule, buckets
    ).withColumns(tracking_columns)
    if history is None:
        passthrough_dfs = []
        versions = _with_comparison_columns(incoming, rule)
        if isinstance(merge_time, Column) and rule.extracted_at:
            versions = versions.withColumn(CONFIRMED_AT, _last_extracted_at(rule))
    else:
        passthrough_dfs = [history.filter("is_current IS NOT TRUE")]
        stored = history.filter("is_current")
        if sparse:
            stored, unmatched = split_by_bloom_filter(stored, updates, rule.key)
            passthrough_dfs.append(unmatched)
        combined = _union_copartitioned(
            [stored.withColumn("_stored", lit(True)), incoming]
        )
        versions = _reconcile_with_stored(
            _with_comparison_columns(combined, rule), rule
        )
    if isinstance(merge_time, Column):
        versions = _close_superseded_versions(_filter_changes(versions, rule), rule)
    merged = _union_copartitioned([*passthrough_dfs, versions.drop(*_HELPER_COLUMNS)])
    keep_confirmed_at = rule.extracted_at or (
        history is not None and CONFIRMED_AT in history.columns
    )
    return merged if keep_confirmed_at else merged.drop(CONFIRMED_AT)


def merge_late_arrivals(
    current: DataFrame,
    updates: DataFrame,
    rule: MergeRule,
    arrival_time: Column,
    batch_time: str = "extraction_timestamp",
    buckets: int = 0,
) -> DataFrame:
    """Merge out-of-order batches into the `current` versions, each at its `arrival_time`.

    A row is ignored if a previously merged row is newer by recency and then by batch time, even if that row
    opened no version. To detect this, each current version tracks the latest batch time it was seen at in
    `confirmed_at`. Replaying rows that were already merged is therefore a no-op.
    `is_news` flags the versions that were opened or reconfirmed. See `merge` for `buckets`.
    """
    tracking_columns = {
        "effective_from": arrival_time,
        CONFIRMED_AT: col(batch_time),
        "_stored": lit(False),
    }
    incoming = _repartition_by_key(
        _get_latest_rows(updates, rule, [*rule.key, batch_time]), rule, buckets
    ).withColumns(tracking_columns)
    combined = _with_comparison_columns(
        _union_copartitioned([current.withColumn("_stored", lit(True)), incoming]), rule
    )
    key_window = Window.partitionBy(*rule.key)
    arrival_window = key_window.orderBy(desc("_stored"), "effective_from", batch_time)
    is_stored = col("_stored")
    seen_at = greatest(CONFIRMED_AT, batch_time)
    rank = struct("_recency", seen_at.alias("seen_at"))
    is_fresh = rank == F.max(rank).over(arrival_window)
    if rule.recency is not None and not rule.recency_is_compared:
        # The recency of rows that only confirmed a version is not stored, so older batches cannot be compared.
        is_fresh &= seen_at == F.max(seen_at).over(arrival_window)
    versions = (
        combined.withColumn("_fresh", is_fresh)
        .filter("_stored OR _fresh")
        .withColumn("_latest", F.max(rank).over(key_window)["seen_at"])
        .withColumn(
            "_unchanged",
            col("_content").eqNullSafe(lag("_content").over(arrival_window)),
        )
        .filter("_stored OR NOT _unchanged")
    )
    first_change_at = F.min(when(~is_stored, col("effective_from"))).over(key_window)
    closed_at = when(is_stored, first_change_at).otherwise(
        lead("effective_from").over(arrival_window)
    )
    return (
        versions.withColumns(
            {
                **_validity_columns(closed_at),
                "is_news": ~(is_stored & seen_at.eqNullSafe(col("_latest"))),
            }
        )
        .withColumn(CONFIRMED_AT, when(col("is_current"), col("_latest")))
        .drop("_fresh", "_latest", "_unchanged", *_HELPER_COLUMNS)
    )


def deduplicate_versions(
    history: DataFrame, key: Sequence[str] = ("resource_id",)
) -> DataFrame:
    """Keep one version per key and `effective_from`, preferring the current one, then the highest hash."""
    ranking = [
        expr("is_current IS TRUE"),
        "version_hash",
        "effective_to",
        *recency_ranking(history.columns),
    ]
    return latest_per_key(history, [*key, "effective_from"], ranking)


def repair(history: DataFrame, rule: MergeRule) -> DataFrame:
    """Fix gaps, overlaps, `is_current` flags and hashes in a history. This operation is idempotent.

    Each version ends where the next begins. The last is reopened if it was closed, as records are never deleted.
    """
    next_start = lead("effective_from").over(
        Window.partitionBy(*rule.key).orderBy("effective_from")
    )
    repaired = deduplicate_versions(history, rule.key).withColumns(
        _validity_columns(next_start)
    )
    return (
        repaired
        if rule.version_hash is None
        else repaired.withColumn("version_hash", rule.version_hash)
    )


def label_changes(updates: DataFrame, rule: MergeRule, merge_time: Column) -> DataFrame:
    """Label the latest row per key and batch with its `change_type`, starting from an empty history.

    The change type is new, stale, unchanged or changed. `effective_from` holds the batch's merge time.
    """
    if rule.recency is not None and not rule.recency_is_compared:
        raise ValueError(
            "Labelling changes needs a rule whose recency is part of what it compares."
        )
    incoming = _with_comparison_columns(
        _get_latest_per_batch(updates, rule, merge_time).withColumn(
            "_stored", lit(False)
        ),
        rule,
    )
    return (
        _with_change_type(incoming, rule)
        .withColumnRenamed("_change", "change_type")
        .drop(*_HELPER_COLUMNS)
    )


def preview_merge(history: DataFrame, updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Dry-run a merge of `updates` as a single batch, returning one row per key on either side.

    `change_type` is absent, new, stale, unchanged or changed. `versions_closed` and `opens_version`
    describe the effect, and `version_hash` comes from the incoming row.
    """
    incoming = _with_comparison_columns(_get_latest_rows(updates, rule, rule.key), rule)
    if "version_hash" not in incoming.columns:
        incoming = incoming.withColumn("version_hash", lit(None).cast("string"))
    combined = union_all(
        [
            incoming.select(
                *rule.key,
                "_content",
                "version_hash",
                col("_recency").alias("_incoming"),
            ),
            _with_comparison_columns(history.filter("is_current"), rule).select(
                *rule.key, "_content", "_recency"
            ),
        ]
    )
    max_exprs = [
        F.max(name).alias(name) for name in ("version_hash", "_incoming", "_recency")
    ]
    per_content = combined.groupBy(*rule.key, "_content").agg(
        *max_exprs, count("_recency").alias("_versions")
    )
    per_key = per_content.groupBy(*rule.key).agg(
        *max_exprs,
        expr("sum(if(_incoming IS NULL, _versions, 0)) AS _different"),
        expr("sum(if(_incoming IS NULL, 0, _versions)) AS _equal"),
    )
    change_type = (
        when(col("_incoming").isNull(), "absent")
        .when(col("_recency").isNull(), "new")
        .when(col("_incoming") < col("_recency"), "stale")
        .when(col("_different") == 0, "unchanged")
        .otherwise("changed")
    )
    return per_key.withColumn("change_type", change_type).select(
        *rule.key,
        "change_type",
        "version_hash",
        expr("if(change_type = 'changed', _different, 0) AS versions_closed"),
        expr("change_type IN ('new', 'changed') AND _equal = 0 AS opens_version"),
    )


def as_of(
    history: DataFrame, timestamp: datetime, key: Sequence[str] = ("resource_id",)
) -> DataFrame:
    """Return a point-in-time snapshot. If versions overlap, the latest `effective_from` wins."""
    is_valid = (col("effective_from") <= timestamp) & (
        col("effective_to").isNull() | (col("effective_to") > timestamp)
    )
    return latest_per_key(
        history.filter(is_valid), key, ["effective_from", "version_hash"]
    )


def changes_since(history: DataFrame, since: datetime) -> DataFrame:
    """Return a change feed of the versions opened (`change` is insert) or closed (expire) after `since`."""
    unpivot_expr = "stack(2, 'insert', effective_from, 'expire', effective_to) AS (change, changed_at)"
    recent = history.filter(
        (col("effective_from") > since) | (col("effective_to") > since)
    )
    return recent.selectExpr("*", unpivot_expr).filter(col("changed_at") > since)


def with_previous_version(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a per-record `version_no` and a `before` struct holding the previous version's `columns`."""
    return scan(
        history,
        ["resource_id"],
        ["effective_from", "version_hash"],
        sums={"version_no": lit(1)},
        previous={"before": struct(*columns)},
    )


def field_changes(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Diff `columns` between consecutive versions: one row per change, with old and new values as strings."""
    string_columns = (col(name).cast("string") for name in columns)
    versions = with_previous_version(
        history.select(
            "resource_id", "effective_from", "version_hash", *string_columns
        ),
        columns,
    )
    fields = (
        expr(
            f"struct('{name}' AS column_name, before.{name} AS old_value, {name} AS new_value)"
        )
        for name in columns
    )
    return (
        versions.filter("version_no > 1")
        .select(
            "resource_id",
            "version_no",
            col("effective_from").alias("changed_at"),
            inline(array(*fields)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "resource_id",
            "version_no",
            "column_name",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def _validity_columns(closed_at: Column) -> dict[str, Column]:
    return {
        "effective_to": closed_at.cast("timestamp"),
        "is_current": closed_at.isNull(),
    }


def _get_latest_rows(
    df: DataFrame, rule: MergeRule, group_by: Sequence[str]
) -> DataFrame:
    recency = [] if rule.recency is None else [rule.recency]
    latest = latest_per_key(
        df, group_by, [*recency, *(rule.tie_breaks or rule.compare)]
    )
    return (
        latest
        if rule.version_hash is None
        else latest.withColumn("version_hash", rule.version_hash)
    )


def _get_latest_per_batch(
    df: DataFrame, rule: MergeRule, merge_time: datetime | Column
) -> DataFrame:
    if not isinstance(merge_time, Column):
        return _get_latest_rows(df, rule, rule.key).withColumn(
            "effective_from", lit(merge_time)
        )
    latest = _get_latest_rows(
        df.withColumn("_at", merge_time), rule, [*rule.key, "_at"]
    )
    return latest.withColumn("effective_from", col("_at")).drop("_at")


def _repartition_by_key(df: DataFrame, rule: MergeRule, buckets: int) -> DataFrame:
    return df.repartition(buckets, *rule.key) if buckets else df


def _union_copartitioned(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union bucketed DataFrames with a final one that was repartitioned to match, avoiding another shuffle.

    A union preserves its inputs' shared partitioning, but Spark only detects this if the first is not a table scan.
    """
    columns = dict.fromkeys(name for df in dfs for name in df.columns)
    return union_all(reversed(dfs)).selectExpr(*map(quoted, columns))


def _last_extracted_at(rule: MergeRule) -> Column:
    """Return the latest extraction time of each key's most recent row."""
    return F.max(struct("_recency", CONFIRMED_AT)).over(Window.partitionBy(*rule.key))[
        CONFIRMED_AT
    ]


def _with_comparison_columns(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Add `_content` and `_recency` as structs, so comparisons are null-safe and nulls rank lowest."""
    recency = lit(0) if rule.recency is None else rule.recency
    return df.withColumns(
        {"_content": struct(*rule.compare), "_recency": struct(recency.alias("value"))}
    )


def _reconcile_with_stored(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Close superseded stored versions and drop incoming rows that precede the first new version.

    The first non-stale incoming row closes the stored versions that differ from it. A matching version
    stays current until an incoming row differs from it and is at least as recent. Helper columns, per key:

        _bar       high-water mark: the highest stored recency and when it was last confirmed
        _first     time and content of the first incoming row at or above the high-water mark
        _survivor  recency of the stored version that matches that row, if any
        _opens_at  time of the first incoming row that opens a version
    """
    key_window = Window.partitionBy(*rule.key)
    is_stored = col("_stored")
    content = col("_content")
    recency = col("_recency")
    effective_from = col("effective_from")
    first_at = col("_first.effective_from")
    first_content = col("_first._content")
    matched_recency = col("_survivor")
    opens_version = matched_recency.isNull() | (
        (content != first_content) & (recency >= matched_recency)
    )
    high_water_mark = F.max(when(is_stored, struct(recency, CONFIRMED_AT))).over(
        key_window
    )
    annotated = (
        df.withColumns({"_bar": high_water_mark, "_latest": _last_extracted_at(rule)})
        .filter(
            f"_stored OR (_recency = _bar._recency AND {CONFIRMED_AT} < _bar.{CONFIRMED_AT}) IS NOT TRUE"
        )
        .withColumn(
            "_fresh", ~is_stored & (recency >= coalesce("_bar._recency", recency))
        )
        .withColumn(
            "_first",
            F.min(when(col("_fresh"), struct(effective_from, content))).over(
                key_window
            ),
        )
        .withColumn(
            "_survivor",
            F.max(when(is_stored & (content == first_content), recency)).over(
                key_window
            ),
        )
        .withColumn(
            "_opens_at",
            F.min(
                when(
                    ~is_stored & (effective_from >= first_at) & opens_version,
                    effective_from,
                )
            ).over(key_window),
        )
    )
    closed_at = when(
        is_stored, when(content != first_content, first_at).otherwise(col("_opens_at"))
    )
    validity = {
        "effective_to": coalesce(closed_at, "effective_to"),
        "is_current": closed_at.isNull(),
    }
    return (
        annotated.filter(is_stored | (effective_from >= col("_opens_at")))
        .withColumns({**validity, CONFIRMED_AT: col("_latest")})
        .drop("_bar", "_latest", "_fresh", "_first", "_survivor", "_opens_at")
    )


def _batch_order_window(rule: MergeRule) -> WindowSpec:
    return Window.partitionBy(*rule.key, "_stored").orderBy("effective_from")


def _with_change_type(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Add `_change`. Assumes equal rows have equal recency, so the most recent row so far is the current version."""
    preceding_window = _batch_order_window(rule).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_stale = col("_stale")
    current_content = col("_current")
    change_type = (
        when(current_content.isNull(), "new")
        .when(is_stale, "stale")
        .when(col("_content") == current_content, "unchanged")
        .otherwise("changed")
    )
    return (
        df.withColumn(
            "_stale",
            coalesce(
                col("_recency") < F.max("_recency").over(preceding_window), lit(False)
            ),
        )
        .withColumn(
            "_current",
            last(when(~is_stale, col("_content")), ignorenulls=True).over(
                preceding_window
            ),
        )
        .withColumn("_change", change_type)
        .drop("_stale", "_current")
    )


def _filter_changes(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Drop incoming rows that are stale or unchanged."""
    if rule.recency is None or rule.recency_is_compared:
        return (
            _with_change_type(df, rule)
            .filter("_stored OR _change IN ('new', 'changed')")
            .drop("_change")
        )

    # An unchanged row does not advance its version's recency, so rows must be evaluated sequentially.
    def append_if_changed(acc: Column, row: Column) -> Column:
        current = element_at(acc, -1)
        is_changed = (row["_content"] != current["_content"]) & (
            row["_recency"] >= current["_recency"]
        )
        return when(is_changed, array_append(acc, row)).otherwise(acc)

    # The collected array holds only the fields needed for comparison, with one element per batch.
    incoming = df.filter("NOT _stored")
    sorted_rows = sort_array(
        collect_list(struct("effective_from", "_content", "_recency"))
    )
    per_key = incoming.groupBy(*rule.key).agg(sorted_rows.alias("_rows"))
    changed_rows = aggregate(
        F.slice("_rows", 2, size("_rows")), array(get("_rows", 0)), append_if_changed
    )
    changes = per_key.select(
        *rule.key, explode(changed_rows["effective_from"]).alias("effective_from")
    )
    return union_all(
        [
            df.filter("_stored"),
            lookup_join(incoming, changes, [*rule.key, "effective_from"], "left_semi"),
        ]
    )


def _close_superseded_versions(versions: DataFrame, rule: MergeRule) -> DataFrame:
    """Close each new version at the next version's `effective_from`."""
    validity = _validity_columns(lead("effective_from").over(_batch_order_window(rule)))
    return versions.withColumns(
        {
            name: when(col("_stored"), col(name)).otherwise(value)
            for name, value in validity.items()
        }
    )
