"""Test the SCD2 merge against a pure-Python reference that applies one batch at a time."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

from chartlake.operators import history
from chartlake.operators.frames import literal_df
from chartlake.operators.history import MergeRule, merge
from chartlake.resources import PATIENT
from tests.helpers import make_bronze_df, day, values

RECORD_SCHEMA = "id int, content string, updated int, serial int"
ROWS = f"{RECORD_SCHEMA}, batch timestamp"
HISTORY_SCHEMA = f"{RECORD_SCHEMA}, effective_from timestamp, effective_to timestamp, is_current boolean"
HISTORY_COLUMNS = [column.split()[0] for column in HISTORY_SCHEMA.split(", ")]


def recency(row: dict) -> int:
    return -1 if row["updated"] is None else row["updated"]


def reference_scd2_merge(
    history_rows: list[dict], incoming_rows: list[dict]
) -> tuple[Counter, Counter]:
    """Return the expected versions and the change type of each key in each batch."""
    versions = [dict(version) for version in history_rows]
    change_types = Counter()
    for batch_time, key in sorted({(row["batch"], row["id"]) for row in incoming_rows}):
        row = max(
            (r for r in incoming_rows if (r["batch"], r["id"]) == (batch_time, key)),
            key=lambda r: (recency(r), r["serial"]),
        )
        current = [
            version
            for version in versions
            if version["id"] == key and version["is_current"]
        ]
        changed = [
            version for version in current if version["content"] != row["content"]
        ]
        if any(recency(row) < recency(version) for version in current):
            change_types[key, batch_time, "stale"] += 1
            continue
        change_types[
            key, batch_time, "changed" if changed else "unchanged" if current else "new"
        ] += 1
        for version in changed:
            version.update(effective_to=batch_time, is_current=False)
        if len(changed) == len(current):
            versions.append(
                {
                    **row,
                    "effective_from": batch_time,
                    "effective_to": None,
                    "is_current": True,
                }
            )
    return (
        Counter(
            tuple(version[name] for name in HISTORY_COLUMNS) for version in versions
        ),
        change_types,
    )


def generate_random_case(
    recency_is_compared: bool, batches: int = 6
) -> tuple[list[dict], list[dict]]:
    """Generate an invalid history (zero or multiple current versions, bad times) and incoming rows with many ties."""
    rng = random.Random(7)
    serials = iter(range(10**6))
    update_times = [None, 1, 2, 3]

    def make_row(key: int, content_tracks_updated: bool) -> dict:
        updated = rng.choice(update_times)
        if recency_is_compared:
            content = f"{updated if content_tracks_updated else rng.choice(update_times)}{rng.choice('ab')}"
        else:
            content = rng.choice([None, "", "a"])
        return {
            "id": key,
            "content": content,
            "updated": updated,
            "serial": next(serials),
        }

    history_rows = [
        make_row(key, content_tracks_updated=False)
        | {
            "effective_from": day(-9),
            "effective_to": rng.choice([None, None, day(-1)]),
            "is_current": is_current,
        }
        for key in range(400)
        for is_current in rng.choice(
            [[], [True], [True], [True, True], [False], [False, True, True]]
        )
    ]
    incoming_rows = [
        make_row(key, content_tracks_updated=True) | {"batch": day(batch)}
        for key in range(400)
        for batch in range(batches)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return history_rows, incoming_rows


def make_merge_rule(recency_is_compared: bool) -> MergeRule:
    return MergeRule(
        ["id"],
        ["content"],
        col("updated"),
        ["serial"],
        recency_is_compared=recency_is_compared,
    )


@pytest.mark.parametrize("recency_is_compared", [True, False])
@pytest.mark.parametrize("has_history", [True, False])
def test_multi_batch_merge_matches_sequential_merges(
    spark, recency_is_compared, has_history
):
    history_rows, incoming_rows = generate_random_case(recency_is_compared)
    history_df = (
        literal_df(spark, history_rows, HISTORY_SCHEMA) if has_history else None
    )
    merged_df = merge(
        history_df,
        literal_df(spark, incoming_rows * 2, ROWS).repartition(5),
        make_merge_rule(recency_is_compared),
        col("batch"),
    )
    assert (
        Counter(values(merged_df, *HISTORY_COLUMNS))
        == reference_scd2_merge(history_rows if has_history else [], incoming_rows)[0]
    )


def test_sparse_merge_matches_reference(spark):
    history_rows, incoming_rows = generate_random_case(True)
    sparse_rows = [row for row in incoming_rows if row["id"] < 30]
    history_df = literal_df(spark, history_rows, HISTORY_SCHEMA)
    incoming_df = literal_df(spark, sparse_rows, ROWS)
    merged_df = merge(
        history_df, incoming_df, make_merge_rule(True), col("batch"), sparse=True
    )
    assert (
        Counter(values(merged_df, *HISTORY_COLUMNS))
        == reference_scd2_merge(history_rows, sparse_rows)[0]
    )


def test_single_batch_merge_and_preview_match_reference(spark):
    history_rows, incoming_rows = generate_random_case(False, batches=1)
    history_df = literal_df(spark, history_rows, HISTORY_SCHEMA)
    batch_df = literal_df(spark, incoming_rows, ROWS)
    expected, change_types = reference_scd2_merge(history_rows, incoming_rows)
    merged_df = merge(history_df, batch_df, make_merge_rule(False), day(0))
    assert Counter(values(merged_df, *HISTORY_COLUMNS)) == expected
    assert (
        Counter(
            values(
                merge(merged_df, batch_df, make_merge_rule(False), day(1)),
                *HISTORY_COLUMNS,
            )
        )
        == expected
    )
    assert values(
        merge(history_df, batch_df.limit(0), make_merge_rule(False), day(0)),
        *HISTORY_COLUMNS,
    ) == values(history_df)

    preview_df = history.preview_merge(history_df, batch_df, make_merge_rule(False))
    present_df = preview_df.filter("change_type != 'absent'")
    assert Counter(values(present_df, "id", lit(day(0)), "change_type")) == change_types
    assert sum(values(preview_df, "versions_closed")) == sum(
        version[5] == day(0) for version in expected
    )
    assert sum(values(preview_df, "opens_version")) == sum(
        version[4] == day(0) for version in expected
    )


def test_label_changes_matches_reference(spark):
    _, incoming_rows = generate_random_case(True)
    labelled_df = history.label_changes(
        literal_df(spark, incoming_rows, ROWS), make_merge_rule(True), col("batch")
    )
    assert (
        Counter(values(labelled_df, "id", "effective_from", "change_type"))
        == reference_scd2_merge([], incoming_rows)[1]
    )
    with pytest.raises(ValueError):
        history.label_changes(
            literal_df(spark, incoming_rows, ROWS), make_merge_rule(False), col("batch")
        )


def test_precomputed_hash_detects_changes_without_recency_column(spark):
    updates = [("male", "h1"), ("other", "h1"), ("female", "h2"), ("male", "h1")]
    incoming_df = literal_df(
        spark,
        (
            {"resource_id": "p", "gender": g, "version_hash": h, "at": day(n)}
            for n, (g, h) in enumerate(updates)
        ),
        "resource_id string, gender string, version_hash string, at timestamp",
    )
    merged_df = merge(
        None, incoming_df, history.infer_merge_rule(incoming_df), col("at")
    )
    assert values(
        merged_df, "effective_from", "effective_to", "gender", "is_current"
    ) == [
        (day(0), day(2), "male", False),
        (day(2), day(3), "female", False),
        (day(3), None, "male", True),
    ]


def test_computed_hash_ignores_lineage_and_allows_schema_evolution(spark):
    initial_df = spark.sql(
        "SELECT 1 AS site, 'p' AS code, 'Elm' AS city, 'a' AS run_id"
    )
    unchanged_df = spark.sql(
        "SELECT 'b' AS run_id, 'Elm' AS city, string(NULL) AS floor, 1 AS site, 'p' AS code"
    )
    changed_df = unchanged_df.withColumn("floor", lit("2"))
    history_df = None
    for i, batch_df in enumerate((initial_df, unchanged_df, changed_df)):
        history_df = merge(
            history_df,
            batch_df,
            history.infer_merge_rule(batch_df, ["site", "code"]),
            day(i),
        )
    assert values(history_df, "effective_from", "run_id", "floor") == [
        (day(0), "a", None),
        (day(2), "b", "2"),
    ]


def test_null_and_empty_string_differ_by_columns_but_not_by_hash(spark):
    bronze_df = make_bronze_df(
        spark,
        PATIENT,
        {"resource_id": "1"},
        {"resource_id": "1", "city": "", "extraction_timestamp": day(1)},
    )
    assert (
        merge(
            None, bronze_df, history.by_columns(PATIENT), col("extraction_timestamp")
        ).count()
        == 2
    )
    assert (
        merge(
            None, bronze_df, history.by_hash(PATIENT), col("extraction_timestamp")
        ).count()
        == 1
    )


def test_imported_row_is_superseded_by_identical_incoming_row(spark):
    snapshot_df = spark.sql(
        "SELECT * FROM VALUES ('1', 'Elm'), ('2', 'Oak') AS t(resource_id, city)"
    )
    batch_df = snapshot_df.filter("resource_id = '1'")
    merged_df = merge(
        history.init_history(snapshot_df, day(0)),
        batch_df,
        history.infer_merge_rule(batch_df),
        day(1),
    )
    assert values(merged_df, "resource_id", length("version_hash"), "is_current") == [
        ("1", 0, False),
        ("1", 64, True),
        ("2", 0, True),
    ]


def test_as_of_and_changes_since_handle_gaps_and_overlaps(spark):
    periods = [
        ("gap", 0, 5),
        ("gap", 6, None),
        ("overlap", 0, None),
        ("overlap", 4, 9),
        ("starts", 5, None),
        ("late", 6, None),
    ]
    history_df = literal_df(
        spark,
        (
            {
                "resource_id": key,
                "effective_from": day(start),
                "effective_to": end and day(end),
            }
            for key, start, end in periods
        ),
        "resource_id string, version_hash string, effective_from timestamp, effective_to timestamp",
    )
    assert values(
        history.as_of(history_df, day(5)), "resource_id", "effective_from"
    ) == [
        ("overlap", day(4)),
        ("starts", day(5)),
    ]
    assert values(
        history.changes_since(history_df, day(5)), "resource_id", "change"
    ) == [
        ("gap", "insert"),
        ("late", "insert"),
        ("overlap", "expire"),
    ]
