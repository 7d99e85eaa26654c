"""Tests for Bronze compaction and Gold table statistics."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, sha2

from chartlake.operators.history import init_history
from chartlake.operators.records import filter_by_lookback
from chartlake.plans import gold, upkeep
from chartlake.plans.bronze import append_bronze
from chartlake.plans.raw import land_pages
from chartlake.plans.silver import merge_new_batches
from chartlake.queries import jobs, sql
from chartlake.resources import PATIENT, RESOURCES
from chartlake.sources.store import Store
from chartlake.sources.stored import StoredTable
from tests.helpers import (
    make_bronze_df,
    bundle,
    connect,
    day,
    document,
    get_final_plan,
    make_page,
    make_pages_df,
    values,
)


def make_bronze_batch(spark, num_rows: int, run: int):
    """Build a batch with update dates spread over 100 days and a null date in every third row."""
    updated_expr = (
        "if(id % 3 = 0, NULL, string(date_add(DATE '2025-01-01', int(id * 37 % 100))))"
    )
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "string(id) AS resource_id", f"{updated_expr} AS fhir_last_updated"
    )
    return df.withColumn("raw_json", sha2(concat("resource_id", lit(run)), 512))


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_compaction_enables_data_skipping_for_lookback_reads(spark, store, configure):
    configure(
        {
            "spark.sql.parquet.outputTimestampType": "INT96",
            "spark.sql.maxMetadataStringLength": "500",
        }
    )
    table = store.bronze(PATIENT)
    for run in range(3):
        table.write(make_bronze_batch(spark, 6000, run))
    columns = table.columns()
    recent_df = filter_by_lookback(table.read(), day(99), 3)
    original_rows = values(table.read())
    expected = values(recent_df, "raw_json", "updated_at")
    assert count_scanned_rows(recent_df) == 18_000

    assert ("Patient", 3, 18_000) in values(
        upkeep.compact_bronze(store, file_bytes=400_000)
    )
    recent_df = filter_by_lookback(table.read(), day(99), 3)
    assert (
        values(table.read(), *columns) == original_rows
        and values(recent_df, "raw_json", "updated_at") == expected
    )
    assert (
        "GreaterThanOrEqual(updated_at" in get_final_plan(recent_df)
        and count_scanned_rows(recent_df) < len(expected) + 1000
    )
    file_row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(table.path, *table.folders()).glob("*.parquet")
    ]
    assert len(file_row_counts) > 4 and max(file_row_counts) < 4500
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"

    assert table.compact() is None
    table.write(make_bronze_batch(spark, 3, 3))
    assert table.read().filter("updated_at IS NOT NULL").count() == 12_002
    assert (
        table.compact().counts["rows"] == 3
        and table.row_count() == table.read().count() == 18_003
    )


def test_failed_compaction_leaves_table_unchanged(spark, store, monkeypatch):
    def failing_commit(table, write, **kwargs):
        raise OSError("power cut")

    store.bronze(PATIENT).write(make_bronze_batch(spark, 5, 0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "commit", failing_commit)
        store.bronze(PATIENT).compact()
    table = Store(spark, store.root).bronze(PATIENT)
    assert table.read().count() == 5
    table.write(make_bronze_batch(spark, 2, 1))
    assert (
        table.read().count()
        == 7
        == table.compact().counts["rows"]
        == table.read().count()
    )


def test_compacted_batches_are_not_reingested_and_still_merge_into_silver(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), [PATIENT], "compacted")
    pages = [
        make_page("Patient", run, bundle(document("1", updated=run))) for run in (1, 2)
    ]
    for page in pages:
        land_pages(store, make_pages_df(spark, page))
    append_bronze(store, PATIENT)
    upkeep.compact_bronze(store)
    # Simulate a retention job by deleting the unused files.
    for pattern in map(Path, store.bronze(PATIENT).unused_folders()):
        assert [path.unlink() for path in pattern.parent.glob(pattern.name)]

    assert (
        land_pages(store, make_pages_df(spark, *pages))
        == []
        == append_bronze(store, PATIENT)
    )
    assert values(
        spark.newSession().table("compacted.bronze_patient"), "updated_at"
    ) == [day(1), day(2)]
    assert [batch.opened_versions for batch in merge_new_batches(store, PATIENT)] == [
        1,
        1,
    ]
    assert "updated_at" not in store.history(PATIENT).columns()


def test_statistics_are_used_by_optimizer_and_invalidated_on_republish(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my store"), database="measured")
    reporting_session = upkeep.create_reporting_session(spark)

    def publish(num_rows: int) -> None:
        rows = [
            {"resource_id": str(n), "patient_id": str(n % 3) if n % 2 else None}
            for n in range(num_rows)
        ]
        current_dfs = {
            resource: init_history(make_bronze_df(spark, resource, *rows), day(0))
            for resource in RESOURCES
        }
        gold.publish_gold(store, current_dfs)

    def get_encounter_stats() -> tuple:
        stats_df = upkeep.get_catalog_statistics(reporting_session, "measured").filter(
            "table_name = 'gold_fact_encounter'"
        )
        return values(stats_df, "row_count", "null_links", "distinct_links")[0]

    publish(2)
    upkeep.analyze_gold(store)
    gold.register_gold(store)
    assert get_encounter_stats() == (2, 1, 1)
    publish(12)
    assert get_encounter_stats() == (None, None, None)
    upkeep.analyze_gold(store)
    assert get_encounter_stats() == (12, 6, 3)
    [plan] = reporting_session.sql(
        "EXPLAIN COST SELECT * FROM measured.gold_fact_encounter WHERE patient_id IS NULL"
    ).first()
    assert "rowCount=6)" in plan


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_catalog_statistics_match_table_contents(spark, table_folders, tables):
    connection = connect(table_folders[tables])
    statements = sql.load_statements()
    stats = values(jobs.gold_statistics(spark, str(table_folders[tables])))
    assert [row[0] for row in stats] == [1] * 5 + [2] * 5
    for initial_stats, (
        _,
        table_name,
        row_count,
        join_key,
        null_count,
        distinct_count,
        size,
    ) in zip(stats, stats[5:]):
        count_exprs = (
            f"count(*), count(*) - count({join_key}), count(DISTINCT {join_key})"
        )
        expected = connection.execute(
            f"SELECT {count_exprs} FROM ({statements[table_name.removeprefix('gold_')]})"
        ).fetchone()
        assert (row_count, null_count, distinct_count) == (
            *expected[:2],
            pytest.approx(expected[2], rel=0.15),
        )
        assert initial_stats[2] == row_count == 0 or (
            0 < initial_stats[2] <= row_count and size > 0
        )
