import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from chartlake.operators.history import by_document, by_hash
from chartlake.plans.silver import (
    backfill,
    import_history,
    merge_by_arrival_time,
    merge_into,
    repair_history,
)
from chartlake.resources import PATIENT
from chartlake.session import map_with_ordered_commits, get_checkpoint_dir
from chartlake.sources.files import Folder
from chartlake.sources.store import Store
from chartlake.sources.stored import AppendTable, OverwriteTable
from chartlake.sources.tables import make_catalog_table_finder, make_folder_table_finder
from tests.helpers import make_bronze_df, day, values


def make_bronze_patient(spark, city: str, updated_day: int):
    return make_bronze_df(
        spark,
        PATIENT,
        {
            "resource_id": "1",
            "city": city,
            "fhir_last_updated": day(updated_day).isoformat(),
        },
    )


def test_missing_table_reads_as_empty_with_declared_schema(store):
    table = store.bronze(PATIENT)
    assert not table.exists() and store.find("bronze_patient") is None
    assert table.read().isEmpty()
    assert tuple(table.read().columns[:15]) == PATIENT.flat_columns
    assert not Path(store.root).exists()


def test_schema_evolution_allows_added_and_reordered_columns(spark, tmp_path):
    path = str(tmp_path / "a table")
    AppendTable(spark, path).write(spark.sql("SELECT 1 AS a, 'x' AS b"))
    AppendTable(spark, path).write(spark.sql("SELECT true AS c, 2 AS a"))
    assert values(AppendTable(spark, path).read()) == [(1, "x", None), (2, None, True)]


def test_write_rejects_type_changes_and_reserved_columns(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.write(spark.sql("SELECT 1 AS a"))
    with pytest.raises(ValueError, match="string"):
        table.write(spark.sql("SELECT 'x' AS a"))
    with pytest.raises(ValueError, match="folders"):
        table.write(spark.sql("SELECT 2 AS a, 'x' AS write"))
    assert values(table.read(), "a") == [1]


def test_only_committed_writes_are_read(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path))
    table.write(spark.range(1))
    table.write(table.read().union(spark.range(5, 6)), note="kept")
    table.stage(spark.range(9))
    reopened = OverwriteTable(spark, str(tmp_path))
    assert values(reopened.read(), "id") == [0, 5]
    assert reopened.writes()[-1].notes == {"note": "kept"}
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        "write=000001",
        "write=000003",
    ]


def test_failed_merge_leaves_history_readable(spark, store):
    table = store.history(PATIENT)
    merge_into(table, make_bronze_patient(spark, "Elm", 0), by_hash(PATIENT), day(0))
    failing_df = make_bronze_patient(spark, "Oak", 1).withColumn(
        "state", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        merge_into(table, failing_df, by_hash(PATIENT), day(1))
    assert values(
        Store(spark, store.root).find("silver_patient_scd2"), "city", "is_current"
    ) == [("Elm", True)]

    merge_into(table, make_bronze_patient(spark, "Oak", 1), by_hash(PATIENT), day(1))
    assert values(store.find("silver_patient"), "city") == ["Oak"]


def test_closed_versions_are_written_once(spark, store):
    table = store.history(PATIENT)
    for day_offset, city in enumerate(["Elm", "Oak", "Yew"]):
        merge_into(
            table,
            make_bronze_patient(spark, city, day_offset),
            by_hash(PATIENT),
            day(day_offset),
        )
    assert values(table.read(), "city", "effective_to") == [
        ("Elm", day(1)),
        ("Oak", day(2)),
        ("Yew", None),
    ]
    assert values(table.read_writes(table.writes()[-1:]), "city") == ["Oak", "Yew"]
    assert [Path(folder).name.split("-")[0] for folder in table.unused_folders()] == [
        "part=current"
    ] * 2
    with pytest.raises(ValueError):
        import_history(table, make_bronze_patient(spark, "Ash", 0), day(0))


def test_backfill_is_idempotent(spark, store):
    rows = [
        {"resource_id": "1", "city": city, "extraction_timestamp": day(n)}
        for n, city in enumerate("ABA")
    ]
    table = store.history(PATIENT)
    for input_rows in (rows[:2], rows[:2], rows, rows, rows[:2]):
        backfill(table, make_bronze_df(spark, PATIENT, *input_rows), by_hash(PATIENT))
    assert values(table.read(), "effective_from", "city") == [
        (day(0), "A"),
        (day(1), "B"),
        (day(2), "A"),
    ]
    assert len(table.writes()) == 2


def test_backfill_merges_late_and_completed_batches_without_backdating(spark, store):
    def make_row(resource_id: str, extraction_day: int, city: str = "Elm") -> dict:
        return {
            "resource_id": resource_id,
            "extraction_timestamp": day(extraction_day),
            "city": city,
        }

    table = store.history(PATIENT)
    later_rows = [
        make_row("a", 1),
        make_row("b", 2),
        make_row("c", 3),
        make_row("known", 1, "Old"),
        make_row("known", 2),
    ]
    for rows in ([make_row("known", 2)], later_rows, later_rows):
        backfill(table, make_bronze_df(spark, PATIENT, *rows), by_hash(PATIENT))
    next_microsecond = day(2).replace(microsecond=1)
    assert values(
        table.read(), "resource_id", "effective_from", "effective_to", "city"
    ) == [
        ("a", next_microsecond, None, "Elm"),
        ("b", next_microsecond, None, "Elm"),
        ("c", day(3), None, "Elm"),
        ("known", day(2), None, "Elm"),
    ]


def test_late_row_is_ignored_even_if_newer_extraction_created_no_version(spark, store):
    table = store.history(PATIENT)
    for arrival_day, (extraction_day, city) in enumerate(
        [(1, "A"), (2, "B"), (4, "B"), (3, "C"), (5, "A"), (2, "B")], 10
    ):
        row = {
            "resource_id": "1",
            "city": city,
            "extraction_timestamp": day(extraction_day),
        }
        merge_by_arrival_time(
            table,
            make_bronze_df(spark, PATIENT, row),
            by_hash(PATIENT),
            day(arrival_day),
        )
    assert values(table.read(), "effective_from", "effective_to", "city") == [
        (day(10), day(11), "A"),
        (day(11), day(14), "B"),
        (day(14), None, "A"),
    ]


@pytest.mark.parametrize("rule_of", [by_hash, by_document])
def test_single_row_batch_writes_one_document(spark, store, rule_of):
    table = store.history(PATIENT)
    initial_rows = [
        {"resource_id": str(i), "raw_json": f"[{i}]", "api_url_or_params": "u"}
        for i in range(20)
    ]
    updated_row = {"resource_id": "1", "raw_json": "{}", "fhir_last_updated": "2025"}
    for day_offset, rows in enumerate([initial_rows, [updated_row]]):
        merge_into(
            table,
            make_bronze_df(spark, PATIENT, *rows),
            rule_of(PATIENT),
            day(day_offset),
        )
    assert values(
        spark.read.parquet(f"{table.path}/write=000002").dropna(subset="raw_json"),
        "raw_json",
    ) == ["{}"]
    assert (
        table.read().columns
        == Store(spark, store.root + "-empty").history(PATIENT).read().columns
    )
    assert values(
        table.read(), "raw_json", "resource_id", "api_url_or_params"
    ) == sorted(
        (row["raw_json"], row["resource_id"], row.get("api_url_or_params"))
        for row in [*initial_rows, updated_row]
    )
    assert (
        "Join"
        not in table.read()
        .select("city")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_opening_current_table_reads_one_manifest(spark, store, monkeypatch):
    for day_offset, city in enumerate(["Elm", "Oak", "Oak"]):
        merge_into(
            store.history(PATIENT),
            make_bronze_patient(spark, city, min(day_offset, 1)),
            by_hash(PATIENT),
            day(day_offset),
        )
    files_read = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name)
        or original_read_text(folder, name),
    )
    assert (
        "Oak" in Store(spark, store.root).find("silver_patient").first().raw_json
        and len(files_read) == 1
    )


def test_repair_rewrites_closed_versions_and_is_idempotent(spark, store):
    table = store.history(PATIENT)
    versions_df = (
        make_bronze_patient(spark, "Elm", 0)
        .union(make_bronze_patient(spark, "Oak", 1))
        .selectExpr(
            "*",
            "'' AS version_hash",
            "timestamp(fhir_last_updated) AS effective_from",
            "false AS is_current",
        )
    )
    import_history(table, versions_df)
    for _ in range(2):
        repair_history(table, by_hash(PATIENT))
        assert values(table.read(), "city", "effective_to", "is_current") == [
            ("Elm", day(1), False),
            ("Oak", None, True),
        ]
    assert table.sizes() == (1, 1) and values(table.current(), "city") == ["Oak"]


def test_register_updates_catalog_schema_but_rejects_managed_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path), database="replacements")
    for statement in ("SELECT 1 AS a", "SELECT 2 AS a, 'x' AS b"):
        store.gold("report").write(spark.sql(statement))
        store.register("report", store.gold("report"))
    assert values(spark.newSession().table("replacements.report")) == [(2, "x")]
    spark.range(1).write.saveAsTable("replacements.managed")
    with pytest.raises(ValueError, match="managed"):
        store.register("managed", store.gold("report"))


def test_table_finders_resolve_by_name_or_return_none(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "present.parquet"))
    spark.range(2).createOrReplaceTempView("present")
    for find_table in (
        make_folder_table_finder(spark, str(tmp_path)),
        make_catalog_table_finder(spark),
    ):
        assert find_table("present").count() == 2
        assert find_table("absent") is None


def test_jobs_commit_in_order_and_stop_after_failure(spark):
    committed = []
    start_barrier = threading.Barrier(4, timeout=30)

    def run_job(job_index: int, wait_for_predecessors) -> None:
        start_barrier.wait()
        if job_index == 2:
            raise OSError("lost")
        wait_for_predecessors()
        committed.append(job_index)

    with pytest.raises(OSError):
        map_with_ordered_commits(spark, run_job, range(4))
    assert committed == [0, 1]


def test_cluster_requires_configured_checkpoint_dir():
    fake_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=fake_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
