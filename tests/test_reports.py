"""Edge-case tests for the report definitions, using datasets small enough to verify by hand."""

import json
from datetime import date

import pytest

from chartlake.operators.frames import literal_df
from chartlake.quality import pages, runs
from chartlake.queries import analytics, jobs, quality, silver, sql
from chartlake.reports import conditions, encounters, labs, patients, star
from chartlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from chartlake.schemas import LOG_LINES_SCHEMA
from tests.helpers import (
    assert_matches_sql,
    make_bronze_df,
    bundle,
    day,
    make_page,
    make_pages_df,
    values,
)


def make_current_records(spark, resource, columns: str, *rows: tuple, **shared_values):
    """Build a DataFrame of current records with the given columns and sequential ids starting at 0."""
    records = (
        {"resource_id": str(n), **shared_values, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows)
    )
    return make_bronze_df(spark, resource, *records)


@pytest.mark.parametrize(
    "query",
    [
        analytics.conditions_with_code_key,
        analytics.lab_monthly_stats,
        analytics.observation_encounter_match,
        analytics.patient_timeline,
        analytics.readmissions,
        jobs.metadata_audit,
        quality.history_integrity,
        quality.missed_versions,
        silver.encounters_as_of_patient,
        silver.history_field_changes,
    ],
)
def test_results_are_unchanged_when_groups_span_partitions(
    spark, table_folders, many_partitions, query
):
    folder = table_folders["odd"]
    assert_matches_sql(
        query(spark, str(folder)), sql.load_statements()[query.__name__], folder
    )


def test_readmission_starts_after_discharge_and_within_720_hours(spark):
    periods = [
        ("2025-01-01", "2025-01-02"),
        ("2025-01-02", "2025-01-02"),
        ("2025-02-01", "2025-02-01"),
        ("2025-03-03T00:00:01", "2025-03-04"),
        ("2025-03-05", "2025-03-04"),
    ]
    inpatient_df = make_current_records(
        spark,
        ENCOUNTER,
        "period_start period_end",
        *periods,
        class_code="IMP",
        patient_id="p"
    )
    assert values(
        encounters.flag_readmissions(inpatient_df),
        "encounter_id",
        "next_encounter_id",
        "readmitted",
    ) == [
        ("0", "2", True),
        ("1", "2", True),
        ("2", "3", False),
        ("3", None, False),
    ]


def test_census_counts_distinct_patients_and_skips_empty_days(spark):
    periods = [
        ("p", "2025-01-01", "2025-01-03"),
        ("p", "2025-01-02", "2025-01-02"),
        (None, "2025-01-05", "2025-01-05"),
    ]
    census_df = encounters.compute_daily_census(
        make_current_records(
            spark, ENCOUNTER, "patient_id period_start period_end", *periods
        )
    )
    assert values(census_df.drop("class_code")) == [
        (date(2025, 1, 1), 1, 1, 0, 1),
        (date(2025, 1, 2), 2, 1, 1, 1),
        (date(2025, 1, 3), 1, 0, 1, 1),
        (date(2025, 1, 5), 1, 1, 1, 0),
    ]


def test_median_of_even_count_averages_middle_values(spark):
    lab_results = [
        (code, value)
        for code, digits in {"even": "1149", "odd": "119", "tied": "1449"}.items()
        for value in digits
    ]
    observations_df = make_current_records(
        spark,
        OBSERVATION,
        "code value",
        *lab_results,
        value_type="Quantity",
        effective_datetime="2025"
    )
    assert values(
        labs.compute_monthly_stats(observations_df), "code", "median_value"
    ) == [("even", 2.5), ("odd", 1), ("tied", 4)]


def test_reference_range_bounds_are_inclusive(spark):
    both_bounds = {"low": {"value": 2}, "high": {"value": 4.0}}
    upper_only = {"high": {"value": 4}}
    cases = [
        ("1", both_bounds),
        ("2", both_bounds),
        ("4", both_bounds),
        ("4.1", both_bounds),
        ("1", upper_only),
        ("<5", both_bounds),
        ("1", {}),
    ]
    lab_results = (
        (value, json.dumps({"referenceRange": [bounds]})) for value, bounds in cases
    )
    flagged_df = labs.flag_against_reference_range(
        make_current_records(
            spark, OBSERVATION, "value raw_json", *lab_results, value_type="Quantity"
        )
    )
    flags = [flag for _, flag in values(flagged_df, "observation_id", "range_flag")]
    assert flags == ["low", "normal", "normal", "high", "normal", None, None]


def test_code_gets_surrogate_key_per_display_without_join_fan_out(spark):
    conditions_df = make_current_records(
        spark,
        CONDITION,
        "code code_display",
        ("c", "Cold"),
        ("c", None),
        ("c", "Cold"),
        (None, "Cold"),
    )
    assert values(
        star.dim_condition_code(conditions_df), "condition_code_sk", "code_display"
    ) == [(1, None), (2, "Cold")]
    assert values(
        conditions.with_code_key(conditions_df),
        "condition_id",
        "condition_code_sk",
        "code_matches",
    ) == [
        ("0", 2, 2),
        ("1", 1, 2),
        ("2", 2, 2),
        ("3", None, 0),
    ]


def test_duplicate_clustering_is_transitive_and_ignores_empty_values(spark):
    patient_rows = [
        ("Ada Quill", "1990", "Ada", "555"),
        ("ADA QUILL", "1990", "Ada", "556"),
        ("Ada Reed", "1991", "ada", "556"),
        ("Ada Reed", "", "Ada", ""),
        ("Ada Reed", "", "Ada", ""),
    ]
    clusters_df = patients.find_duplicate_clusters(
        make_current_records(
            spark, PATIENT, "full_name birth_date given_name phone", *patient_rows
        )
    )
    assert values(clusters_df) == [
        ("0", "0", 3),
        ("1", "0", 3),
        ("2", "0", 3),
        ("3", "3", 1),
        ("4", "4", 1),
    ]


def test_page_chain_audit_reports_every_link_state(spark):
    # The last response body is deliberately truncated.
    bodies = {
        0: bundle(next_url="1"),
        1: bundle(next_url="x"),
        2: bundle(),
        3: bundle(next_url="4"),
        5: bundle(),
        7: "{",
    }
    pages_df = make_pages_df(
        spark,
        *(
            make_page("Patient", 0, body, page_no=n, api_url=str(n))
            for n, body in bodies.items()
        )
    )
    assert values(
        pages.audit_page_chain(pages_df), "page_no", "link_state", "follows_gap"
    ) == [
        (0, "linked", False),
        (1, "mismatch", False),
        (2, "unlinked", False),
        (3, "lost", False),
        (5, "last", True),
        (7, "unreadable", True),
    ]


def test_reconciliation_compares_last_log_line_per_fetch_with_bronze(spark):
    logged_counts = [
        (0, {"rows": 9}),
        (0, {"rows": 1}),
        (1, {"rows": 1}),
        (1, None),
        (2, {"rows": 2}),
    ]
    lines = (
        json.dumps(
            {
                "resource": "Patient",
                "api_call_timestamp": day(n).isoformat(),
                "bronze": counts,
            }
        )
        for n, counts in logged_counts
    )
    log_df = literal_df(
        spark,
        ({"line_no": n, "line": line} for n, line in enumerate(lines)),
        LOG_LINES_SCHEMA,
    )
    bronze_df = make_current_records(
        spark,
        PATIENT,
        "api_call_timestamp",
        *((day(day_offset),) for day_offset in range(4))
    )
    verdicts = values(
        runs.reconcile_row_counts(log_df, {PATIENT: bronze_df}),
        "api_call_timestamp",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == [
        "match",
        "uncounted",
        "mismatch",
        "unlogged",
    ]
