"""Full-table jobs scan each table once and use manifest statistics for the rest, without changing their results."""

import json
from pathlib import Path

import pytest

from chartlake.operators.frames import literal_df
from chartlake.operators.history import by_columns
from chartlake.operators.records import clean_records
from chartlake.plans import audit, runs
from chartlake.plans.silver import backfill, import_history, refresh_silver
from chartlake.resources import PATIENT
from chartlake.sources.deliveries import BronzeTable
from chartlake.sources.store import Store
from chartlake.sources.stored import MANIFEST_FILE
from tests.helpers import (
    make_bronze_df,
    bundle,
    with_read_counter,
    day,
    document,
    make_page,
    make_pages_df,
    values,
)

VERSION_COLUMNS = ("resource_id", "city", "effective_from", "effective_to")


def make_bronze_row(
    resource_id: str | None, city: str | None, extraction_day: float, **columns
) -> dict:
    return {
        "resource_id": resource_id,
        "city": city,
        "extraction_timestamp": day(extraction_day),
        **columns,
    }


# Synthetic dirty data: a duplicate, a padded id, null strings, and first and last batches with no valid ids.
DIRTY_ROWS = [
    make_bronze_row(None, "Fir", 0),
    make_bronze_row("1", "Elm", 1),
    make_bronze_row("1", "Elm", 1),
    make_bronze_row(" 1\t", "Oak", 2),
    make_bronze_row("2", None, 2, raw_json=None),
    make_bronze_row("2", None, 3),
    make_bronze_row("\u2003", "Yew", 9),
    make_bronze_row("", "Yew", 9),
]


@pytest.fixture
def bronze_reads(spark, monkeypatch):
    """Return an accumulator that counts the rows read by full scans of Bronze tables."""
    counter = spark.sparkContext.accumulator(0)
    original_read = BronzeTable.read
    monkeypatch.setattr(
        BronzeTable,
        "read",
        lambda table: with_read_counter(original_read(table), counter),
    )
    return counter


def test_rebuild_reads_each_bronze_row_once(spark, store, bronze_reads):
    runs.rebuild(
        store, {"bronze_patient": make_bronze_df(spark, PATIENT, *DIRTY_ROWS)}.get
    )
    assert bronze_reads.value == len(DIRTY_ROWS)
    history = store.history(PATIENT)
    assert values(history.read(), *VERSION_COLUMNS) == [
        ("1", "Elm", day(1), day(2)),
        ("1", "Oak", day(2), None),
        ("2", None, day(2), None),
    ]
    assert history.writes()[-1].notes["merged_at"].startswith("2025-01-04")


@pytest.mark.parametrize(
    "rows", [[], DIRTY_ROWS[-2:], DIRTY_ROWS], ids=["empty", "no ids", "untidy"]
)
def test_backfill_with_manifest_extent_matches_computed_extent(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr("chartlake.sources.histories.MERGE_BYTES", 2_000)
    later_rows = [
        make_bronze_row(str(i), "Ash", extraction_day)
        for i in range(20)
        for extraction_day in (2.5, 4)
    ]
    results = []
    for mode in ("receipts", "measured"):
        store = Store(spark, str(tmp_path / mode), [PATIENT])
        bronze, history = store.bronze(PATIENT), store.history(PATIENT)
        for input_rows in (rows, later_rows):
            bronze.write(make_bronze_df(spark, PATIENT, *input_rows))
            extent = bronze.extent() if mode == "receipts" else None
            backfill(
                history,
                clean_records(bronze.read()),
                by_columns(PATIENT),
                extent=extent,
            )
        merge_times = [write.notes.get("merged_at") for write in history.writes()]
        results.append(
            (values(history.read(), *VERSION_COLUMNS), history.sizes(), merge_times)
        )
        assert history.layout().buckets > 4
    assert results[0] == results[1]


def test_extent_survives_compaction_and_is_none_without_manifest_stats(spark, store):
    bronze = store.bronze(PATIENT)
    for rows in (DIRTY_ROWS[:3], [], DIRTY_ROWS[3:]):
        bronze.write(make_bronze_df(spark, PATIENT, *rows))
    bronze.stage(
        make_bronze_df(spark, PATIENT, make_bronze_row("never committed", "Box", 20))
    )
    bronze.compact()
    total_bytes = sum(
        values(
            bronze.read().selectExpr("zeroifnull(octet_length(raw_json)) AS size"),
            "size",
        )
    )
    assert bronze.extent() == (
        len(DIRTY_ROWS),
        total_bytes,
        day(1).timestamp() * 10**6,
        day(3).timestamp() * 10**6,
    )

    manifest_path = Path(bronze.path, "write=000001", MANIFEST_FILE)
    manifest_path.write_text(
        json.dumps(json.loads(manifest_path.read_text()) | {"counts": {"rows": 3}})
    )
    manifest_path.with_name(f".{MANIFEST_FILE}.crc").unlink()
    assert Store(spark, store.root).bronze(PATIENT).extent() is None


def test_daily_run_reads_each_bronze_row_once(spark, store, bronze_reads):
    store.bronze(PATIENT).write(make_bronze_df(spark, PATIENT, *DIRTY_ROWS))
    refresh_silver(store, day(10))
    assert bronze_reads.value == len(DIRTY_ROWS)

    pages_df = make_pages_df(
        spark,
        make_page(
            "Patient",
            11,
            bundle(document("2", address=[{"city": "Ash"}]), document("3")),
        ),
    )
    report_df = runs.daily_run(store, pages_df, day(12)).filter("resource = 'Patient'")
    assert bronze_reads.value == 2 * len(DIRTY_ROWS) + 2
    assert values(report_df) == [("Patient", 10, 2, 4, 3, 1, 2, 1, 3)]
    assert values(store.find("silver_patient"), "resource_id", "city") == [
        ("1", "Oak"),
        ("2", "Ash"),
        ("3", None),
    ]


@pytest.mark.parametrize(
    "rows", [[], DIRTY_ROWS[-2:], DIRTY_ROWS], ids=["empty", "no ids", "untidy"]
)
@pytest.mark.parametrize("stored", [3, 40])
def test_refresh_preserves_records_missing_from_bronze(spark, tmp_path, rows, stored):
    store = Store(spark, str(tmp_path), [PATIENT], min_buckets=6)
    history = store.history(PATIENT)
    existing_ids = [f"old {i}" for i in range(stored)]
    import_history(
        history,
        make_bronze_df(
            spark,
            PATIENT,
            *(make_bronze_row(resource_id, "Box", 0) for resource_id in existing_ids),
        ),
        day(0),
    )
    store.bronze(PATIENT).write(make_bronze_df(spark, PATIENT, *rows))
    refresh_silver(store, day(10))

    expected = (["1", "2"] if rows == DIRTY_ROWS else []) + sorted(existing_ids)
    assert values(history.current(), "resource_id") == expected and history.sizes() == (
        len(expected),
        0,
    )
    if stored > len(rows):
        assert len(list(Path(history.path, "write=000002").glob("part=current-*"))) <= 2


def test_audit_counts_versions_without_scanning_history(spark, store):
    # Synthetic corrupt history: a record with two current versions, and a version with a null is_current flag.
    versions_df = make_bronze_df(
        spark,
        PATIENT,
        *(make_bronze_row(resource_id, "Box", 0) for resource_id in "11234"),
    ).selectExpr(
        "*",
        "resource_id AS version_hash",
        "extraction_timestamp AS effective_from",
        "CASE WHEN resource_id != '3' THEN resource_id != '4' END AS is_current",
    )
    history = store.history(PATIENT)
    import_history(history, versions_df)
    store.bronze(PATIENT).write(make_bronze_df(spark, PATIENT, *DIRTY_ROWS))
    refresh_silver(store, day(10))
    scanned_counts_df = audit.version_counts({"Patient": history.versions()})
    assert values(scanned_counts_df) == [("Patient", 7, 2, 5)]

    for path in Path(history.path).rglob("*.parquet"):
        path.write_text("damaged on purpose, so that opening it would fail")
    audit.refresh_audit_tables(store)
    stored_counts_df = store.find("meta_version_counts")
    assert (
        values(stored_counts_df) == [("Patient", 7, 2, 5)]
        and stored_counts_df.dtypes == scanned_counts_df.dtypes
    )


def test_run_ranking_reads_each_log_line_once(spark, many_partitions):
    # Synthetic dirty log: a duplicate record, one without a timestamp, and malformed, empty or null lines.
    timestamped_lines = [
        json.dumps({"run_id": str(run), "saved_timestamp": day(run).isoformat()})
        for run in (1, 3, 3, 2)
    ]
    lines = [*timestamped_lines, '{"run_id": "undated"}', '{"run_id": "cut o', "", None]
    log_df = literal_df(spark, ({"line": line} for line in lines), "line string")
    read_counter = spark.sparkContext.accumulator(0)
    ranked_runs = values(
        audit.ingestion_runs(with_read_counter(log_df, read_counter)),
        "recency_rank",
        "run_id",
    )
    assert ranked_runs == [(1, "3"), (2, "3"), (3, "2"), (4, "1"), (5, "undated")]
    assert read_counter.value == len(lines)
    assert audit.ingestion_runs(log_df.limit(0)).isEmpty()
