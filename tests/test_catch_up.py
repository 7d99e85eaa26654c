"""Test windowed backfills and restoring date ranges from the archive. All endpoints are fake."""

from dataclasses import replace
from datetime import date

import pytest

from chartlake.operators.frames import literal_df
from chartlake.plans.bronze import append_bronze
from chartlake.plans.catch_up import backfill_period, restore_from_archive
from chartlake.plans.raw import land_pages
from chartlake.resources import ENCOUNTER, PATIENT
from chartlake.schemas import SEARCH_PARAMETERS_SCHEMA
from chartlake.sources.archive import write_archive
from chartlake.sources.runlog import parse_log_records
from chartlake.sources.store import Store
from chartlake.sources.windows import Period, build_window_urls
from tests.helpers import bundle, day, document, make_page, make_pages_df, values
from tests.test_searches import (
    BUSY,
    TIMEOUT,
    make_search_response,
    endpoints,
    live,
    recorded,
)

PERIOD = Period(date(2025, 1, 1), date(2025, 1, 3), search_date=date(2025, 1, 3))
SEARCH_URL_PREFIX = "https://0.example/Patient?_count=50&_lastUpdated="
FIRST, SECOND = (
    f"{SEARCH_URL_PREFIX}ge2025-01-0{n}&_lastUpdated=lt2025-01-0{n + 1}" for n in (1, 2)
)
OPEN_ENDED_SEARCH_URL = f"{SEARCH_URL_PREFIX}ge2025-01-03"


def waiting_live(spark, replies: dict):
    source = live(spark, replies)
    return replace(
        source,
        pager=replace(source.pager, backoff_seconds=2, sleep=lambda seconds: None),
    )


def test_search_parameters_are_encoded_sorted_and_override_defaults(spark):
    overrides = {
        "z": "a b*~é/+",
        "_count": "7",
        "Z": "",
        "a&b": "=",
        "_lastUpdated": "gt2020",
    }
    rows = [
        {"slice_no": 0, "resource": "Encounter", "param_name": n, "param_value": v}
        for n, v in overrides.items()
    ]
    parameters_df = literal_df(
        spark, [*rows, rows[0] | {"resource": "patient"}], SEARCH_PARAMETERS_SCHEMA
    )
    urls = values(
        build_window_urls(
            endpoints(spark, 1), PERIOD, [PATIENT, ENCOUNTER], parameters_df
        ),
        "api_url",
    )
    encounter_url = "https://0.example/Encounter?_count=7&_lastUpdated=gt2020&Z=&a%26b=%3D&z=a+b%2A~%C3%A9%2F%2B"
    assert urls == [encounter_url] * 3 + [FIRST, SECOND, OPEN_ENDED_SEARCH_URL]


def test_open_ended_window_has_different_run_id_than_closed_window():
    later_period = Period(
        PERIOD.first_date, PERIOD.last_date, search_date=date(2025, 1, 9)
    )
    assert [
        run_id in PERIOD.run_ids().values()
        for run_id in later_period.run_ids().values()
    ] == [True, True, False]
    with pytest.raises(ValueError):
        Period(date(2025, 1, 2), date(2025, 1, 1), date(2025, 1, 9))


@pytest.mark.parametrize("source_of", [recorded, waiting_live])
def test_backfill_rerun_fetches_only_missing_windows(spark, tmp_path, source_of):
    def run_backfill(replies: dict, attempts: int) -> list:
        store = Store(spark, str(tmp_path), [PATIENT])
        report_df = backfill_period(
            store,
            source_of(spark, replies),
            endpoints(spark, 1),
            PERIOD,
            attempts=attempts,
        )
        return values(
            report_df,
            "first_url",
            "outcome",
            "pending_url",
            "pages",
            "bronze_rows",
            "wait_seconds",
        )

    flaky_replies = {
        SECOND: [make_search_response("c", next_url="late")],
        "late": [BUSY, TIMEOUT, BUSY, make_search_response("d", "")],
    }
    assert run_backfill(
        {FIRST: [BUSY, make_search_response("a", "a")], **flaky_replies}, 3
    ) == [
        (FIRST, "loaded", None, 1, 2, 2),
        (SECOND, "failed", "late", 0, 0, 6),
        (OPEN_ENDED_SEARCH_URL, "failed", OPEN_ENDED_SEARCH_URL, 0, 0, 6),
    ]
    assert run_backfill(flaky_replies, 5) == [
        (FIRST, "present", None, 1, 2, 0),
        (SECOND, "loaded", None, 2, 2, 12),
        (OPEN_ENDED_SEARCH_URL, "failed", OPEN_ENDED_SEARCH_URL, 0, 0, 20),
    ]
    store = Store(spark, str(tmp_path))
    assert values(store.find("bronze_patient"), "resource_id") == ["a", "a", "c", "d"]
    assert values(store.failed_searches.read(), "api_url") == [
        OPEN_ENDED_SEARCH_URL,
        OPEN_ENDED_SEARCH_URL,
        "late",
    ]
    log_records = values(
        parse_log_records(store.ingestion_log.read()), "run_id", "pages", "entries"
    )
    assert log_records == [("20250101-window", 1, 2), ("20250102-window", 2, 3)]


def test_restore_completes_run_spanning_midnight_and_is_idempotent(
    spark, store, tmp_path
):
    before_midnight = make_page("Patient", 0.999, bundle(document("1")))
    after_midnight = make_page(
        "Patient",
        0.999,
        bundle(document("2"), document("2")),
        page_no=1,
        saved_timestamp=day(1.001),
    )
    other_pages = [
        make_page("Patient", 2, bundle(document("3"))),
        make_page("Encounter", 1, bundle(document("e"))),
    ]
    archive_path = str(tmp_path / "archive")
    write_archive(
        make_pages_df(spark, before_midnight, after_midnight, *other_pages),
        archive_path,
    )
    land_pages(store, make_pages_df(spark, before_midnight))
    append_bronze(store, PATIENT)
    existing_rows = values(store.find("bronze_patient"))

    for restore_date, expected_batches in (
        (date(2025, 1, 2), 1),
        (date(2025, 1, 2), 0),
        (date(2024, 6, 1), 0),
    ):
        assert (
            len(
                restore_from_archive(
                    store, archive_path, PATIENT, restore_date, restore_date
                )
            )
            == expected_batches
        )
    assert values(store.find("bronze_patient"), "resource_id") == ["1", "2", "2"]
    assert (
        values(store.find("bronze_patient").filter("resource_id = '1'"))
        == existing_rows
    )
