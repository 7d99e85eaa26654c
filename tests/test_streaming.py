"""Streaming tests. Each query is stopped and restarted from its checkpoint after every input batch."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartlake.resources import ENCOUNTER, OBSERVATION, PATIENT
from chartlake.schemas import LINEAGE_TYPES, PAGES_SCHEMA, build_record_schema
from chartlake.sources.store import Store
from chartlake.sources.stored import StoredTable
from chartlake.streaming import feeds, summary, upserts
from chartlake.streaming.pages import stream_pages_to_bronze, stream_pages_to_silver
from chartlake.streaming.runner import STATE_STORE_SETTINGS, read_file_stream
from tests.helpers import (
    make_bronze_df,
    bundle,
    day,
    document,
    make_page,
    make_pages_df,
    values,
)


class ParquetStreamSource:
    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.path = str(folder)
        self.stream = read_file_stream(spark, self.path, schema)

    def deliver(self, df) -> None:
        df.write.parquet(self.path, mode="append")


@pytest.fixture
def die_after_commit(monkeypatch):
    """Return a function that injects one failure right after a table commits, so Spark replays the micro-batch."""

    def inject_failure(table_name: str) -> None:
        original_commit = StoredTable.commit

        def commit_then_fail(table, write, **metadata):
            committed = original_commit(table, write, **metadata)
            if table.path.endswith(table_name):
                monkeypatch.undo()
                raise OSError("power cut")
            return committed

        monkeypatch.setattr(StoredTable, "commit", commit_then_fail)

    return inject_failure


def test_pages_are_written_to_bronze_exactly_once(
    spark, store, tmp_path, die_after_commit
):
    source = ParquetStreamSource(spark, tmp_path / "pages", PAGES_SCHEMA)
    first_page = make_page("Patient", 9, bundle(document("a"), document("a")))
    late_page = make_page("Patient", 1, bundle(document("b")))
    source.deliver(make_pages_df(spark, first_page, first_page))
    die_after_commit("bronze_patient")
    with pytest.raises(StreamingQueryException):
        stream_pages_to_bronze(store, source.stream).awaitTermination()

    source.deliver(make_pages_df(spark, first_page, late_page))
    stream_pages_to_bronze(Store(spark, store.root), source.stream).awaitTermination()
    assert values(store.find("bronze_patient"), "resource_id") == ["a", "a", "b"]


def test_late_pages_keep_scd2_intervals_contiguous(
    spark, store, tmp_path, die_after_commit
):
    source = ParquetStreamSource(spark, tmp_path / "pages", PAGES_SCHEMA)
    source.deliver(
        make_pages_df(
            spark,
            make_page(
                "Patient", 9, bundle(document("a", 9), document("b", 2, updated=5))
            ),
        )
    )
    die_after_commit("silver_patient_scd2")
    with pytest.raises(StreamingQueryException):
        stream_pages_to_silver(store, source.stream).awaitTermination()

    source.deliver(
        make_pages_df(
            spark,
            make_page(
                "Patient", 1, bundle(document("a", 10), document("b", 3, updated=4))
            ),
        )
    )
    stream_pages_to_silver(Store(spark, store.root), source.stream).awaitTermination()
    next_microsecond = day(9).replace(microsecond=1)
    assert values(
        store.find("silver_patient_scd2"),
        "resource_id",
        "effective_from",
        "effective_to",
        "resource_version_id",
    ) == [
        ("a", day(9), next_microsecond, "9"),
        ("a", next_microsecond, None, "10"),
        ("b", day(9), None, "2"),
    ]


def test_history_bucket_count_fits_first_batch_and_grows_with_data(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("chartlake.sources.histories.MERGE_BYTES", 8_000, raising=False)
    source = ParquetStreamSource(spark, tmp_path / "pages", PAGES_SCHEMA)
    bucket_counts = []
    for version, record_count in ((1, 40), (2, 80)):
        documents = (document(str(i), version) for i in range(record_count))
        source.deliver(
            make_pages_df(spark, make_page("Patient", version, bundle(*documents)))
        )
        stream_pages_to_silver(
            Store(spark, store.root), source.stream
        ).awaitTermination()
        bucket_counts.append(store.history(PATIENT).layout().buckets)

    assert bucket_counts[0] >= 3 and bucket_counts[1] >= 9
    versions_df = store.find("silver_patient_scd2").selectExpr(
        "*", "get_json_object(raw_json, '$.meta.versionId') AS own"
    )
    closed, current = (
        [(str(i), *rest) for i in range(n)]
        for n, *rest in ((40, "1", day(2)), (80, "2", None))
    )
    assert values(versions_df, "resource_id", "own", "effective_to") == sorted(
        closed + current
    )


def test_lineage_is_independent_of_micro_batch_boundaries(spark, tmp_path):
    pages = [
        make_page(
            "Patient",
            1,
            bundle(document(str(n))),
            page_no=n,
            saved_timestamp=day(1 + n),
        )
        for n in range(2)
    ]
    results = []
    for name, batches in (("whole", [pages]), ("cut", [pages[1:], pages[:1]])):
        store, source = Store(
            spark, str(tmp_path / f"{name}-store")
        ), ParquetStreamSource(spark, tmp_path / name, PAGES_SCHEMA)
        for batch in batches:
            source.deliver(make_pages_df(spark, *batch))
            for query in (
                stream_pages_to_bronze(store, source.stream),
                stream_pages_to_silver(store, source.stream),
            ):
                query.awaitTermination()
        results += [
            values(store.find(table), "resource_id", *LINEAGE_TYPES)
            for table in ("bronze_patient", "silver_patient")
        ]
    assert len(results[0]) == 2 and all(rows == results[0] for rows in results)


def test_version_feed_deduplicates_on_normalized_id_and_timestamp(
    spark, store, tmp_path
):
    source = ParquetStreamSource(
        spark, tmp_path / "rows", build_record_schema(OBSERVATION)
    )
    assert feeds.get_version_feed_table(store, OBSERVATION).read().isEmpty()
    for resource_id, last_updated in (
        ("o", "2025-01-01T00:00:00Z"),
        (" o", "2025-01-01T09:00:00+09:00"),
    ):
        source.deliver(
            make_bronze_df(
                spark,
                OBSERVATION,
                {"resource_id": resource_id, "fhir_last_updated": last_updated},
                {"resource_id": "o"},
            )
        )
        feeds.emit_versions(store, OBSERVATION, source.stream).awaitTermination()
    assert values(feeds.get_version_feed_table(store, OBSERVATION).read()) == [
        ("o", None, None),
        ("o", None, day(0)),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_late_rows_are_counted_once_in_their_event_time_hour(
    spark, store, tmp_path, die_after_commit
):
    source = ParquetStreamSource(
        spark, tmp_path / "rows", build_record_schema(ENCOUNTER)
    )

    def run_and_get_metrics(extraction_day: int, *updates: tuple[str, float]) -> list:
        rows = (
            {
                "resource_id": resource_id,
                "fhir_last_updated": day(updated_day).isoformat(),
                "extraction_timestamp": day(extraction_day),
            }
            for resource_id, updated_day in updates
        )
        source.deliver(make_bronze_df(spark, ENCOUNTER, *rows))
        feeds.track_hourly_updates(store, source.stream).awaitTermination()
        return values(feeds.hourly_updates(store).read().drop("class_code"))

    assert run_and_get_metrics(99, ("a", 0.01), ("a", 90)) == [
        (day(0), 1, 1, day(99)),
        (day(90), 1, 1, day(99)),
    ]
    assert run_and_get_metrics(100, ("a", 0.02), ("b", 0)) == [
        (day(0), 3, 2, day(100)),
        (day(90), 1, 1, day(99)),
    ]
    die_after_commit("hourly_updates")
    with pytest.raises(StreamingQueryException):
        run_and_get_metrics(101, ("c", 0))
    assert run_and_get_metrics(102, ("c", 0))[0] == (day(0), 5, 3, day(102))


@pytest.fixture(params=["appending", "combining"])
def either_way_of_upserting(request):
    """Run a test with default upserts, and again with every upsert compacting all earlier writes."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "combining":
            patch.setattr(upserts, "_due_to_combine", list)
        yield


@pytest.mark.usefixtures("either_way_of_upserting")
def test_summary_applies_corrections_and_is_idempotent_on_replay(
    spark, store, tmp_path, die_after_commit
):
    sources = {
        resource: ParquetStreamSource(
            spark, tmp_path / resource.name, build_record_schema(resource)
        )
        for resource in (PATIENT, OBSERVATION)
    }

    def write_observations(*observations: tuple[str, str | None, str]) -> None:
        rows = (
            dict(zip(("resource_id", "patient_id", "fhir_last_updated"), observation))
            for observation in observations
        )
        sources[OBSERVATION].deliver(make_bronze_df(spark, OBSERVATION, *rows))

    def run_and_get_counts() -> list:
        streams = {resource: source.stream for resource, source in sources.items()}
        summary.maintain_summary(store, streams).awaitTermination()
        return values(summary.read_summary(store), "patient_id", "observation_count")

    write_observations(
        ("moved", "p1", "2021"),
        ("kept", "p1", "2021"),
        ("orphaned", "p1", "2021"),
        ("early", "p2", "2021"),
    )
    sources[PATIENT].deliver(make_bronze_df(spark, PATIENT, {"resource_id": "p1"}))
    assert run_and_get_counts() == [("p1", 3)]

    write_observations(
        ("moved", "p2", "2022"),
        ("kept", "p2", "2020"),
        ("orphaned", None, "2022"),
        ("early", "p2", "2021"),
    )
    sources[PATIENT].deliver(make_bronze_df(spark, PATIENT, {"resource_id": "p2"}))
    die_after_commit("fact_ledger")
    with pytest.raises(StreamingQueryException):
        run_and_get_counts()
    assert run_and_get_counts() == [("p1", 1), ("p2", 2)]

    # Timestamp ties are broken by the greater raw_json, and these synthetic documents first differ in the patient id.
    write_observations(("kept", "p2", "2021"), ("moved", "p1", "2022"))
    assert run_and_get_counts() == [("p1", 0), ("p2", 3)]
