"""Test job output, idempotency and failure recovery on small stores."""

import json
from pathlib import Path

import pytest

from chartlake.__main__ import parse_arguments
from chartlake.plans import audit, gold, runs
from chartlake.plans.batches import get_table_batches
from chartlake.plans.bronze import append_bronze
from chartlake.plans.raw import land_pages
from chartlake.plans.silver import merge_new_batches, refresh_silver
from chartlake.queries import jobs, sql
from chartlake.resources import ENCOUNTER, PATIENT, Resource
from chartlake.sources.runlog import parse_log_records
from chartlake.sources.store import Store
from chartlake.sources.stored import StoredTable
from tests.helpers import (
    bundle,
    connect,
    day,
    document,
    make_patient_reference,
    make_page,
    make_pages_df,
    values,
)


def make_patient_document(
    city: str, resource_id: str = "p1", updated: float = 0
) -> dict:
    return document(resource_id, updated=updated, address=[{"city": city}])


PAGES = [
    make_page(
        "Patient",
        1,
        bundle(
            make_patient_document("Elm"),
            make_patient_document("Ash", "p2"),
            document(" "),
        ),
    ),
    make_page(
        "Patient",
        2,
        bundle(
            make_patient_document("Oak", updated=1), make_patient_document("Ash", "p2")
        ),
    ),
    make_page("Patient", 3, bundle(make_patient_document("Elm"))),
    make_page("Patient", 4, "<Bundle/>", format="xml"),
    make_page(
        "Encounter",
        1,
        bundle(
            document("e1", **make_patient_reference("p1")),
            document("e2", **make_patient_reference("unknown")),
        ),
    ),
    make_page(
        "Encounter",
        2,
        bundle(document("e1", updated=1, **make_patient_reference("p2"))),
    ),
    make_page("Medication", 1, bundle(document("m1"))),
]
PATIENT_VERSIONS = [
    ("p1", day(1), day(2), "Elm"),
    ("p1", day(2), None, "Oak"),
    ("p2", day(1), None, "Ash"),
]


def read_patient_versions(store: Store) -> list:
    return values(
        store.find("silver_patient_scd2"),
        "resource_id",
        "effective_from",
        "effective_to",
        "city",
    )


def list_layer_files(store: Store, *layers: str) -> set[Path]:
    return {path for layer in layers for path in Path(store.root, layer).rglob("*")}


def test_full_refresh_writes_all_layers_and_is_idempotent(spark, store):
    pages_df = make_pages_df(spark, *PAGES, *PAGES)
    summary = values(
        runs.full_refresh(store, pages_df),
        "patient_id",
        "city",
        "encounter_count",
        "condition_count",
    )
    assert summary == [("p1", "Oak", 0, 0), ("p2", "Ash", 1, 0)]
    assert read_patient_versions(store) == PATIENT_VERSIONS
    assert values(
        spark.sql("SELECT * FROM gold_vw_encounters_by_patient"),
        "patient_id",
        "encounter_id",
    ) == [("p2", "e1")]
    assert values(
        store.gold_log.read(), "dim_patient", "fact_encounter", "fact_condition"
    ) == [(2, 2, 0)]

    log_df = parse_log_records(store.ingestion_log.read()).filter(
        "resource = 'Patient'"
    )
    counts_df = log_df.selectExpr(
        "run_id",
        "entries",
        "bronze.rows AS b",
        "silver_current.rows AS c",
        "silver_scd2.rows AS h",
    )
    assert values(counts_df) == [
        ("run-1", 3, 3, 2, 2),
        ("run-2", 2, 2, 2, 3),
        ("run-3", 1, 1, 2, 3),
        ("run-4", 0, 0, 2, 3),
    ]
    [last_run] = [
        json.loads(path.read_text())
        for path in Path(store.last_run.path).rglob("part-*.json")
    ]
    assert [
        (entry["resource"], entry["run_id"]) for entry in last_run["resources"]
    ] == [
        ("Patient", "run-4"),
        ("Encounter", "run-2"),
    ]
    assert last_run["gold"]["gold_patient_summary"] == 2

    files_before = list_layer_files(store, "raw", "bronze", "silver", "logs/ingestion")
    rerun_df = runs.full_refresh(Store(spark, store.root), pages_df)
    assert (
        values(rerun_df, "patient_id", "city", "encounter_count", "condition_count")
        == summary
    )
    assert (
        list_layer_files(store, "raw", "bronze", "silver", "logs/ingestion")
        == files_before
    )


@pytest.mark.parametrize(
    "failing_table", ["raw", "bronze_encounter", "silver_encounter_scd2", "ingestion"]
)
def test_load_recovers_from_failure_before_commit(
    spark, tmp_path, monkeypatch, failing_table
):
    def open_store() -> Store:
        return Store(spark, str(tmp_path), [PATIENT, ENCOUNTER])

    original_commit = StoredTable.commit

    def commit_or_fail(table, write, **kwargs):
        if table.path.endswith(failing_table):
            raise OSError("power cut")
        return original_commit(table, write, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "commit", commit_or_fail)
        runs.load_pages(open_store(), make_pages_df(spark, *PAGES))
    assert open_store().bronze(PATIENT).exists() == (failing_table != "raw")

    store = open_store()
    runs.load_pages(store, make_pages_df(spark, *PAGES))
    assert read_patient_versions(store) == PATIENT_VERSIONS
    tables = (
        store.raw,
        store.bronze(ENCOUNTER),
        store.history(ENCOUNTER),
        store.ingestion_log,
    )
    assert [table.read().count() for table in tables] == [6, 3, 3, 6]


def test_pages_beyond_max_pages_load_later_with_monotonic_effective_times(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), [PATIENT])
    pages_df = make_pages_df(
        spark,
        *PAGES[:2],
        make_page(
            "Patient", 1, bundle(make_patient_document("Yew", updated=5)), page_no=1
        ),
    )
    runs.load_pages(store, pages_df, max_pages=1)
    assert read_patient_versions(store) == PATIENT_VERSIONS
    runs.load_pages(store, pages_df)
    adjusted_time = day(2).replace(microsecond=1)
    assert read_patient_versions(store)[1:3] == [
        ("p1", day(2), adjusted_time, "Oak"),
        ("p1", adjusted_time, None, "Yew"),
    ]


def test_batches_with_same_timestamp_merge_in_run_id_order(spark, store):
    pages_df = make_pages_df(
        spark,
        make_page("Patient", 1, bundle(make_patient_document("Oak")), run_id="b"),
        make_page("Patient", 1, bundle(make_patient_document("Elm")), run_id=""),
    )
    report_df = runs.incremental_load(store, pages_df, PATIENT)
    assert values(
        report_df, "run_id", "opened_versions", "closed_versions", "history_rows"
    ) == [
        ("", 1, 0, 1),
        ("b", 1, 1, 2),
    ]
    assert values(store.find("silver_patient"), "city") == ["Oak"]


def test_small_batch_leaves_other_records_unchanged(spark, store):
    initial_page = make_page(
        "Patient",
        1,
        bundle(*(make_patient_document("Elm", f"p{i}") for i in range(30))),
    )
    report_df = runs.incremental_load(
        store, make_pages_df(spark, initial_page, PAGES[1]), PATIENT
    )
    assert values(report_df, "opened_versions", "closed_versions", "current_rows") == [
        (2, 2, 30),
        (30, 0, 30),
    ]
    assert values(store.find("silver_patient"), "city") == ["Ash", *["Elm"] * 28, "Oak"]


def test_refresh_silver_merges_pending_batches_and_rejects_earlier_timestamp(
    spark, store
):
    land_pages(store, make_pages_df(spark, *PAGES[:2]))
    append_bronze(store, PATIENT)
    assert refresh_silver(store, day(5)) == [PATIENT]
    assert merge_new_batches(store, PATIENT) == []
    with pytest.raises(ValueError, match="has been merged"):
        refresh_silver(store, day(4))


def test_run_spanning_midnight_writes_two_date_partitions_with_one_batch_time(
    spark, store
):
    next_day_page = make_page(
        "Patient", 0.999, bundle(document("2")), page_no=1, saved_timestamp=day(1.001)
    )
    land_pages(
        store,
        make_pages_df(
            spark, make_page("Patient", 0.999, bundle(document("1"))), next_day_page
        ),
    )
    assert {
        path.name
        for path in Path(store.raw.path).glob("*/kind=patient/year=2025/month=01/*")
    } == {"day=01", "day=02"}
    append_bronze(store, PATIENT)
    assert (
        values(store.find("bronze_patient"), "extraction_timestamp") == [day(1.001)] * 2
    )


def test_empty_batch_writes_no_data_files(spark, store):
    land_pages(store, make_pages_df(spark, PAGES[3]))
    append_bronze(store, PATIENT)
    assert [batch.bronze for batch in get_table_batches(store.bronze(PATIENT))] == [
        {"rows": 0, "columns": [], "current_rows": 0}
    ]
    assert not [
        path for path in list_layer_files(store, "bronze") if path.suffix == ".parquet"
    ]
    assert refresh_silver(store, day(5)) == []


def test_daily_runs_publish_to_database(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my store"), database="clinic")
    columns = (
        "resource",
        "appended_rows",
        "opened_versions",
        "closed_versions",
        "gold_rows",
    )
    first_report = values(
        runs.daily_run(store, make_pages_df(spark, PAGES[0]), day(1)), *columns
    )
    assert first_report[-2:] == [("Observation", 0, 0, 0, 0), ("Patient", 3, 2, 0, 2)]
    assert values(
        runs.daily_run(store, make_pages_df(spark, *PAGES[:2]), day(2)), *columns
    )[-1] == ("Patient", 2, 1, 1, 2)

    other_session = spark.newSession()
    assert values(other_session.table("clinic.gold_vw_patient_summary"), "city") == [
        "Ash",
        "Oak",
    ]
    assert values(
        other_session.table("clinic.meta_ingestion_runs"), "recency_rank", "run_id"
    ) == [
        (1, "run-2"),
        (2, "run-1"),
    ]
    assert values(other_session.table("clinic.meta_version_counts")) == [
        ("Patient", 3, 2, 1)
    ]
    assert gold.list_gold_objects(store).count() == 9


def test_other_session_sees_latest_bronze_and_silver_data_and_schema(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my store"), database="wards")
    other_session = spark.newSession()
    runs.load_pages(store, make_pages_df(spark, PAGES[0]))
    assert values(other_session.table("wards.silver_patient"), "city") == ["Ash", "Elm"]
    assert (
        other_session.table("wards.bronze_patient").count() == 3
        and other_session.table("wards.silver_condition").isEmpty()
    )

    store.bronze(PATIENT).write(
        spark.sql("SELECT 'Patient' AS resource_type, 'north' AS ward")
    )
    runs.load_pages(store, make_pages_df(spark, PAGES[1]))
    by_type_df = other_session.sql(
        "SELECT resource_type, count(*), max(ward) FROM wards.bronze_patient GROUP BY 1"
    )
    by_flag_df = other_session.sql(
        "SELECT is_current, count(raw_json) FROM wards.silver_patient_scd2 GROUP BY 1"
    )
    assert values(by_type_df) == [("Patient", 6, "north")] and values(by_flag_df) == [
        (False, 1),
        (True, 2),
    ]
    assert values(other_session.table("wards.silver_patient")) == values(
        store.find("silver_patient")
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_published_catalog_row_counts_match_silver_and_gold(
    spark, table_folders, tables
):
    catalog_counts = {
        name: counts
        for name, *counts in values(
            jobs.catalog_publish(spark, str(table_folders[tables]))
        )
    }
    conn = connect(table_folders[tables])
    statements = sql.load_statements()
    assert (
        len(catalog_counts) == 22
        and sum(ref_count is not None for *_, ref_count in catalog_counts.values()) == 9
    )
    for resource, version_count, current_count, *_ in conn.execute(
        statements["version_summary"]
    ).fetchall():
        assert catalog_counts[f"silver_{resource.lower()}_scd2"][:2] == [
            version_count,
            current_count,
        ]
        assert catalog_counts[f"silver_{resource.lower()}"][:2] == [current_count, None]
    for name, _, row_count, _ in conn.execute(statements["gold_publish"]).fetchall():
        assert catalog_counts[name] == [row_count, None, None]


def test_empty_store_publishes_empty_tables_with_schema(store):
    assert set(gold.publish_gold(store).values()) == {0}
    assert store.find("gold_dim_condition_code").columns == [
        "condition_code_sk",
        "code_system",
        "code",
        "code_display",
    ]
    audit.refresh_audit_tables(store)
    assert store.find("meta_ingestion_runs").isEmpty()


def test_custom_resource_type_requires_only_a_definition(spark, tmp_path):
    medication = Resource("Medication", {"name": lambda doc: doc.text("code.text")})
    store = Store(spark, str(tmp_path), [medication])
    runs.load_pages(
        store,
        make_pages_df(
            spark,
            make_page(
                "Medication", 1, bundle(document("m1", code={"text": " Fizzol "}))
            ),
        ),
    )
    assert values(store.find("silver_medication"), "resource_id", "name") == [
        ("m1", "Fizzol")
    ]


def test_cli_loads_pages_and_runs_sql(spark, store, tmp_path):
    def run_cli(*args: str):
        options = parse_arguments([*args, "--store", store.root])
        return options.run(Store(spark, options.store), options)

    make_pages_df(spark, *PAGES[:2]).write.parquet(str(tmp_path / "pages"))
    assert run_cli("full-refresh", "--pages", str(tmp_path / "pages")).count() == 2
    assert ("Patient", 3, 2, 1) in values(run_cli("silver", "--at", "2025-02-01"))
    assert values(
        run_cli(
            "sql", "SELECT is_current, count(*) FROM silver_patient_scd2 GROUP BY 1"
        )
    ) == [(False, 1), (True, 2)]


def test_cli_archives_restores_and_compacts_store(spark, store, tmp_path):
    def run_cli(root, *args: str):
        options = parse_arguments(
            [*args, "--store", str(root), "--database", "restored"]
        )
        return options.run(
            Store(spark, options.store, [PATIENT], options.database), options
        )

    land_pages(store, make_pages_df(spark, *PAGES[:3]))
    archive_args = ("--archive", str(tmp_path / "archive"))
    restored_root = tmp_path / "restored"
    run_cli(store.root, "archive", "2025-01-02", "2025-01-03", *archive_args)
    run_cli(restored_root, "recover", "2025-01-03", "2025-01-09", *archive_args)
    assert values(run_cli(restored_root, "compact")) == [("Patient", 1, 2)]
    run_cli(restored_root, "silver")
    assert values(
        run_cli(restored_root, "lookup", "Patient", "p1", "--all-versions"), "city"
    ) == ["Oak"]
