"""Test what merges and lookups read, shuffle and rewrite in bucketed history tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, get_json_object

from chartlake.operators.history import by_document, by_hash, merge
from chartlake.plans import runs, upkeep
from chartlake.plans.bronze import append_bronze
from chartlake.plans.raw import land_pages
from chartlake.plans.silver import (
    backfill,
    import_history,
    lookup_records,
    merge_by_arrival_time,
    merge_into,
    merge_new_batches,
    stage_merge,
)
from chartlake.resources import CONDITION, PATIENT
from chartlake.sources import catalog
from chartlake.sources.files import Folder
from chartlake.sources.store import Store
from tests.helpers import (
    make_bronze_df,
    bundle,
    day,
    document,
    get_final_plan,
    make_page,
    make_pages_df,
    values,
)


def make_bronze_patients(
    spark, resource_ids, city: str, extraction_day: float, updated: float | None = None
):
    last_updated = day(extraction_day if updated is None else updated).isoformat()
    common_fields = {
        "city": city,
        "fhir_last_updated": last_updated,
        "extraction_timestamp": day(extraction_day),
    }
    return make_bronze_df(
        spark,
        PATIENT,
        *(
            {"resource_id": str(resource_id), **common_fields}
            for resource_id in resource_ids
        ),
    )


def corrupt_other_bucket_files(table, resource_id: str) -> int:
    """Zero out all files in buckets without this record so that reading them fails, and return the file count."""
    file_buckets = {
        path: re.search(r"_(\d+)\.c", path.name)[1]
        for path in Path(table.path).rglob("*.parquet")
    }
    target_buckets = {
        file_buckets[path]
        for path in file_buckets
        if resource_id in pq.ParquetFile(path).read()["resource_id"].to_pylist()
    }
    return len(
        [
            path.write_bytes(bytes(path.stat().st_size))
            for path in file_buckets
            if file_buckets[path] not in target_buckets
        ]
    )


@pytest.fixture
def ward(spark, tmp_path) -> Store:
    """Return a store with 60 patients in six buckets."""
    store = Store(spark, str(tmp_path / "ward"), [PATIENT], min_buckets=6)
    merge_into(
        store.history(PATIENT),
        make_bronze_patients(spark, range(60), "Elm", 0),
        by_hash(PATIENT),
        day(0),
    )
    return store


def test_merges_do_not_shuffle_existing_rows(spark, ward, monkeypatch, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.requireAllClusterKeysForCoPartition": "true",
        }
    )
    plans = []
    original_save = catalog.save_bucketed
    table = ward.history(PATIENT)

    def capture_plan_and_save(session, database, writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().executedPlan())
        original_save(session, database, writer, path)

    def get_scan_shuffle_flags(node, is_shuffled: bool = False) -> list[bool]:
        if node.nodeName().startswith("Scan parquet"):
            return [is_shuffled]
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_shuffled |= node.nodeName() == "Exchange"
        return [
            flag
            for child in children
            for flag in get_scan_shuffle_flags(child, is_shuffled)
        ]

    monkeypatch.setattr(catalog, "save_bucketed", capture_plan_and_save)
    table.commit(
        stage_merge(
            table,
            make_bronze_patients(spark, [7], "Oak", 1),
            by_hash(PATIENT),
            day(1),
            expected_rows=1,
        )
    )
    backfill(
        table,
        make_bronze_patients(spark, range(200), "Ash", 2).union(
            make_bronze_patients(spark, range(9), "Yew", 3)
        ),
        by_hash(PATIENT),
    )
    merge_by_arrival_time(
        table,
        make_bronze_patients(spark, range(30), "Fir", 4),
        by_hash(PATIENT),
        day(4),
    )
    merge_into(
        table,
        make_bronze_patients(spark, range(30), "Box", 5),
        by_document(PATIENT),
        day(5),
    )
    for plan in plans:
        assert set(get_scan_shuffle_flags(plan)) == {False}, plan.toString()
    assert len(plans) == 4
    assert (
        table.sizes()
        == (200, 130)
        == (table.outline().count(), table.versions().filter("NOT is_current").count())
    )


def test_merge_and_lookup_prune_buckets(spark, ward):
    table = ward.history(PATIENT)
    assert corrupt_other_bucket_files(table, "7") == 10
    merge_into(
        table, make_bronze_patients(spark, [7], "Oak", 1), by_hash(PATIENT), day(1)
    )
    assert len(
        list(Path(table.path, "write=000002").rglob("*.parquet"))
    ) == 3 and table.sizes() == (60, 1)

    city = get_json_object("raw_json", "$.city")
    assert values(lookup_records(ward, PATIENT, ["7", "7"]), "resource_id", city) == [
        ("7", "Oak")
    ]
    versions_df = lookup_records(ward, PATIENT, ["7"], all_versions=True)
    assert values(versions_df, "effective_to", city) == [(None, "Oak"), (day(1), "Elm")]
    assert "SelectedBucketsCount: 1 out of 6" in get_final_plan(versions_df)
    assert (
        lookup_records(ward, PATIENT, []).isEmpty()
        and lookup_records(ward, CONDITION, ["7"]).isEmpty()
    )

    Store(spark, ward.root, [PATIENT], "keyed").publish_layers()
    sql_df = spark.newSession().sql(
        "SELECT * FROM keyed.silver_patient WHERE resource_id = '7'"
    )
    assert values(sql_df, city) == ["Oak"]


def test_documents_join_to_versions_without_shuffle(ward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(ward.find("silver_patient"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_bucketed_merges_and_compaction_match_full_merge(spark, ward):
    batches = [
        make_bronze_patients(spark, ids, f"City {n}", n)
        for n, ids in enumerate([[3, 70], [], [3, 4, 5]], 1)
    ]
    for i, batch_df in enumerate(batches, 1):
        merge_into(ward.history(PATIENT), batch_df, by_hash(PATIENT), day(i))
    combined_df = (
        make_bronze_patients(spark, range(60), "Elm", 0)
        .union(batches[0])
        .union(batches[2])
    )
    columns = ward.history(PATIENT).columns()
    expected = values(
        merge(None, combined_df, by_hash(PATIENT), col("extraction_timestamp")),
        *columns,
    )
    assert values(ward.find("silver_patient_scd2")) == expected

    resized_store = Store(spark, ward.root, [PATIENT], min_buckets=9)
    upkeep.compact_silver(resized_store)
    layout = resized_store.history(PATIENT).layout()
    assert (layout.buckets, layout.current, layout.closed) == (9, 61, 4)
    assert {name.split("/")[0] for name in layout.folders} == {"write=000005"}
    assert values(resized_store.find("silver_patient_scd2")) == expected


def test_bucket_count_scales_with_total_file_size(ward, monkeypatch):
    total_bytes = sum(
        path.stat().st_size
        for path in Path(ward.history(PATIENT).path).rglob("*.parquet")
    )
    monkeypatch.setattr("chartlake.sources.histories.BUCKET_BYTES", total_bytes // 8)
    upkeep.compact_silver(ward)
    assert 8 <= ward.history(PATIENT).layout().buckets <= 16


@pytest.mark.parametrize("kept_in", ["compressed files", "no files"])
def test_imported_table_bucket_count_uses_uncompressed_size(
    spark, store, tmp_path, monkeypatch, kept_in
):
    monkeypatch.setattr("chartlake.sources.histories.MERGE_BYTES", 8_000)
    table, snapshot_df = store.history(PATIENT), make_bronze_patients(
        spark, range(200), "Elm", 0
    ).select("resource_id", "city")
    if kept_in == "compressed files":
        snapshot_df.write.parquet(str(tmp_path / "plain"))
        snapshot_df = spark.read.parquet(str(tmp_path / "plain"))
    import_history(table, snapshot_df, day(1))

    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(table.path).rglob("*.parquet")
        )
        <= 30
    )
    versions = values(
        table.read(),
        *snapshot_df.columns,
        "version_hash",
        "effective_from",
        "effective_to",
        "is_current",
    )
    assert versions == [(*row, "", day(1), None, True) for row in values(snapshot_df)]
    assert table.sizes() == (200, 0) and len(table.writes()) == 1


@pytest.mark.parametrize("adopted", [0, 5])
def test_imported_table_is_rebucketed_for_larger_batch(
    spark, store, monkeypatch, adopted
):
    monkeypatch.setattr("chartlake.sources.histories.MERGE_BYTES", 8_000, raising=False)
    table = store.history(PATIENT)
    batch_df = make_bronze_patients(spark, range(2, 102), "Oak", 1)
    snapshot_df = make_bronze_patients(spark, range(adopted), "Elm", 0).select(
        "resource_id", "city", "fhir_last_updated"
    )
    import_history(table, snapshot_df, day(1))
    expected = values(
        merge(table.read(), batch_df, by_hash(PATIENT), day(1)), *table.columns()
    )
    merge_into(table, batch_df, by_hash(PATIENT), day(1))

    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(table.path).rglob("*.parquet")
        )
        <= 25
    )
    assert values(table.read()) == expected
    assert values(lookup_records(store, PATIENT, ["1", "2"]), "city") == (
        ["Elm", "Oak"] if adopted else ["Oak"]
    )


def test_rebucketing_preserves_versions_documents_and_confirmations(
    spark, ward, monkeypatch
):
    table = ward.history(PATIENT)
    for extraction_day in (1, 3):
        merge_into(
            table,
            make_bronze_patients(spark, range(9), "Oak", extraction_day, updated=1),
            by_hash(PATIENT),
            day(extraction_day),
        )
    rows_before = values(table.read())

    monkeypatch.setattr("chartlake.sources.histories.MERGE_BYTES", 3_000, raising=False)
    merge_by_arrival_time(
        table,
        make_bronze_patients(spark, [7], "Ash", 2, updated=1),
        by_hash(PATIENT),
        day(4),
    )
    assert (
        table.layout().buckets > 12
        and table.sizes() == (60, 9)
        and values(table.read()) == rows_before
    )
    assert len(list(Path(table.path, table.writes()[-1].name).rglob("*.parquet"))) == 1

    upkeep.compact_silver(ward)
    assert table.layout().buckets > 12


def test_import_history_rejects_null_key(spark, store):
    with pytest.raises(ValueError, match="needs its resource_id"):
        import_history(
            store.history(PATIENT),
            make_bronze_df(spark, PATIENT, {"city": "Elm"}),
            day(0),
        )
    assert not store.history(PATIENT).exists()


@pytest.mark.parametrize(
    "built_by", ["one pass", "single merges", "a late confirmation"]
)
def test_late_batch_does_not_supersede_more_recently_confirmed_version(
    spark, store, built_by
):
    table = store.history(PATIENT)
    initial_df, late_df, confirming_df = (
        make_bronze_patients(spark, [1], city, n, updated=0)
        for n, city in enumerate("ABA", 1)
    )
    if built_by == "one pass":
        backfill(table, initial_df.union(confirming_df), by_hash(PATIENT))
        upkeep.compact_silver(store)
    elif built_by == "single merges":
        merge_into(table, initial_df, by_hash(PATIENT), day(1))
        merge_into(table, confirming_df, by_hash(PATIENT), day(3))
    else:
        merge_into(table, initial_df, by_hash(PATIENT), day(5))
        backfill(table, confirming_df, by_hash(PATIENT))
    backfill(table, late_df, by_hash(PATIENT))
    merge_by_arrival_time(table, late_df, by_hash(PATIENT), day(6))
    merge_into(table, late_df, by_hash(PATIENT), day(7))
    assert values(table.versions(), "city", "is_current") == [("A", True)]
    assert "confirmed_at" not in table.read().columns


def test_deferred_batch_merges_later_without_superseding_confirmed_version(
    spark, store
):
    pages = (
        make_page("Patient", n, bundle(document("1", address=[{"city": city}])))
        for n, city in enumerate("ABA", 1)
    )
    land_pages(store, make_pages_df(spark, *pages))
    merge_new_batches(store, PATIENT, hold_back=append_bronze(store, PATIENT)[1:2])
    assert [
        (batch.run_id, batch.opened_versions)
        for batch in merge_new_batches(store, PATIENT)
    ] == [("run-2", 0)]
    assert merge_new_batches(store, PATIENT) == [] and values(
        store.history(PATIENT).versions(), "city"
    ) == ["A"]


def test_load_reads_only_latest_commit_metadata_per_table(spark, tmp_path, monkeypatch):
    def load_run(run_number: int) -> None:
        store = Store(spark, str(tmp_path), [PATIENT, CONDITION], "receipts")
        runs.load_pages(
            store,
            make_pages_df(
                spark,
                make_page("Patient", run_number, bundle(document(str(run_number)))),
            ),
        )

    load_run(1)
    load_run(2)
    files_read = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name)
        or original_read_text(folder, name),
    )
    load_run(3)
    assert set(files_read) == {"write=000002/_receipt.json"}
    assert values(spark.table("receipts.silver_patient"), "resource_id") == [
        "1",
        "2",
        "3",
    ]
