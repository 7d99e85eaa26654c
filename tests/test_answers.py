"""Test queries on small synthetic datasets against hand-computed results covering nulls, ties and boundary values."""

import hashlib
import json

import pytest

from chartlake.queries import analytics, bronze, gold, quality, raw, silver
from tests.helpers import bundle, day, make_page, values
from tests.odd_tables import write_tables


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a query against the given tables, leaving all other tables empty."""

    def run_query(query, **tables):
        return query(
            spark, str(write_tables(tmp_path_factory.mktemp("tables"), tables))
        )

    return run_query


def table(columns: str, *rows, **common_fields) -> list[dict]:
    defaults = {"raw_json": "{}", "extraction_timestamp": day(0), **common_fields}
    return [
        defaults | dict(zip(columns.split(), row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]


def make_fact_rows(*patient_ids) -> list[dict]:
    return table(
        "resource_id patient_id",
        *((f"f{index}", patient_id) for index, patient_id in enumerate(patient_ids)),
    )


def test_encounter_summary(ask):
    encounters = table(
        "resource_id patient_id period_start period_end",
        ("a", "p", "2025-01-01T00:00:00.9Z", "2025-01-01T01:00:02+01:00"),
        ("b", None, "2025", "2025-01-01"),
        ("c", "p", "2025-01-01T00:00:00.5Z", "2025"),
        ("d", "p", "2025", None),
    )
    fact_rows = table(
        "resource_id encounter_id patient_id",
        ("1", "a", "p"),
        ("2", "a", "q"),
        ("3", "a", None),
        ("4", "b", "q"),
    )
    fact_rows += table("resource_id encounter_id", ("5", None), ("6", "unknown"))
    result_df = ask(
        analytics.encounter_summary,
        bronze_encounter=encounters,
        bronze_observation=fact_rows,
        bronze_condition=fact_rows[1:2],
    )
    assert values(result_df.drop("patient_id", "class_code")) == [
        ("a", 1, 3, 1, 2),
        ("b", 0, 1, 0, 0),
        ("c", None, 0, 0, 0),
        ("d", None, 0, 0, 0),
    ]


def test_condition_prevalence_and_pairs(ask):
    tables = {
        "bronze_patient": table("resource_id", "p", "q", "r", "s"),
        "bronze_condition": table(
            "resource_id patient_id code_system code code_display clinical_status",
            ("1", "p", "S", "x", "b", "active"),
            ("2", "p", "S", "x", "B", "active"),
            ("3", "q", "S", "x", None, "Active"),
            ("4", "p", None, "x", None, None),
            ("5", "p", "S", "Y", "y", "active"),
            ("6", "p", "S", "", None, None),
            ("7", "p", "S", None, "none", "active"),
            ("8", "unknown", "S", "x", "b", "active"),
            ("9", "unknown", "S", "Y", "b", "active"),
        ),
    }
    assert values(ask(analytics.condition_prevalence, **tables)) == [
        (None, "x", None, 1, 1, 0, 0.0),
        ("S", "", None, 1, 1, 0, 0.0),
        ("S", "Y", "y", 1, 1, 1, 0.25),
        ("S", "x", "B", 3, 2, 1, 0.25),
    ]
    assert values(ask(analytics.condition_pairs, **tables)) == [
        ("Y", "x", 1, 1, 2, 2.0)
    ]


def test_patient_timeline(ask):
    result_df = ask(
        analytics.patient_timeline,
        bronze_encounter=table(
            "resource_id period_start type_code",
            ("9", "2025", "t"),
            ("10", "2025", None),
            patient_id="p",
        ),
        bronze_observation=table(
            "resource_id patient_id effective_datetime",
            ("1", None, "2025"),
            ("2", "p", "2025-02-30"),
        ),
        bronze_condition=table(
            "resource_id onset_datetime recorded_date",
            ("c", "junk", "2025-01-02"),
            ("d", "2025", "2026"),
            patient_id="p",
        ),
    )
    assert values(result_df.drop("patient_id")) == [
        (1, "Condition", "d", None, day(0), None),
        (2, "Encounter", "10", None, day(0), day(0)),
        (3, "Encounter", "9", "t", day(0), day(0)),
        (4, "Condition", "c", None, day(1), day(0)),
    ]


def test_missing_patients(ask):
    references = [
        ("1", "P", "b/P"),
        ("2", "P", "B/P"),
        ("3", "P", None),
        ("4", " ", None),
        ("5", None, "x"),
        ("6", "p", "p"),
    ]
    result_df = ask(
        analytics.missing_patients,
        bronze_patient=table("resource_id", "p"),
        bronze_observation=table(
            "resource_id patient_id patient_reference", *references
        ),
        bronze_condition=make_fact_rows("P"),
    )
    assert values(result_df) == [("", 0, 1, 0, None), ("P", 0, 3, 1, "B/P")]


def test_latest_lab_values(ask):
    observations = table(
        "resource_id value value_unit effective_datetime",
        ("9", "1e1", "mg", "2025-01-02"),
        ("10", "2", "mg", "2025-01-02T01:00:00+01:00"),
        ("99", "3", "mg", "2025"),
        ("a", "NaN", "mg", "2026"),
        ("b", "4", "mg", None),
        ("c", "-.5", None, "2025"),
        patient_id="p",
        code="k",
        value_type="Quantity",
    )
    assert values(
        ask(analytics.latest_lab_values, bronze_observation=observations).drop(
            "patient_id", "code"
        )
    ) == [
        (None, "c", day(0), -0.5, None, 1),
        ("mg", "9", day(1), 10.0, 2.0, 3),
    ]


def test_foreign_key_audit(ask):
    conditions = [
        ("1", "e", "x", "one"),
        ("2", "E", "x", None),
        ("3", None, None, "none"),
    ]
    result_df = ask(
        quality.foreign_key_audit,
        bronze_patient=table("resource_id", "p", "p"),
        bronze_encounter=table(
            "resource_id patient_id", ("e", "p"), ("f", ""), ("g", ""), ("h", None)
        ),
        bronze_condition=table(
            "resource_id encounter_id code code_display", *conditions
        ),
    )
    assert values(result_df) == [
        ("condition_code", 3, 1, 0, 0, 4),
        ("condition_encounter", 3, 1, 1, 1, 1),
        ("condition_patient", 3, 3, 0, 0, 0),
        ("encounter_patient", 4, 1, 2, 1, 1),
        ("observation_encounter", 0, 0, 0, 0, 0),
        ("observation_patient", 0, 0, 0, 0, 0),
    ]


def test_column_completeness(ask):
    patients = table(
        "resource_id city active",
        ("1", "😀a", False),
        ("2", "😀A", True),
        ("3", " ", True),
        ("4", None, None),
    )
    stats = {
        row[:2]: row[2:]
        for row in values(ask(quality.column_completeness, bronze_patient=patients))
    }
    assert len(stats) == 59 and stats["Encounter", "status"] == (0, 0, 0, 0, None)
    assert [stats["Patient", column] for column in ("city", "active", "phone")] == [
        (4, 1, 1, 3, 2),
        (4, 1, 0, 2, 5),
        (4, 4, 0, 0, None),
    ]


def test_history_integrity_field_changes_and_repair(ask):
    valid_hash = hashlib.sha256(b"sound" + b"||" * 14).hexdigest()
    versions = table(
        "resource_id effective_from effective_to is_current version_hash city active",
        ("sound", day(0), None, True, valid_hash, None, None),
        ("torn", day(0), day(1), False, "", None, True),
        ("torn", day(2), None, False, "b", "elm", True),
        ("torn", day(2), day(2), True, "B", "", True),
        ("torn", day(3), None, True, "", "elm", None),
    )
    assert values(ask(quality.history_integrity, patient_history=versions)) == [
        ("sound", 1, 1, 0, 0, 0, 0, True),
        ("torn", 4, 2, 1, 1, 2, 4, False),
    ]
    assert values(
        ask(silver.history_field_changes, patient_history=versions).drop("resource_id")
    ) == [
        (2, "city", day(2), None, ""),
        (3, "city", day(2), "", "elm"),
        (4, "active", day(3), "true", None),
    ]
    repaired_df = ask(silver.history_repair, patient_history=versions)
    assert values(
        repaired_df.drop("resource_version_id", "fhir_last_updated", "version_hash")
    ) == [
        ("sound", day(0), None, True, False, False, False),
        ("torn", day(0), day(2), False, True, False, True),
        ("torn", day(2), day(3), False, True, True, True),
        ("torn", day(3), None, True, False, False, True),
    ]


def test_arrival_lag_and_version_gaps(ask):
    deliveries = table(
        "resource_id fhir_last_updated extraction_timestamp resource_version_id",
        ("a", "2025-01-01T23:59:59Z", day(1), "10"),
        ("a", "2025-01-02T08:59:59+09:00", day(7), "010"),
        ("a", "2025-01-09", day(7), "3"),
        ("a", None, day(7), "2"),
        ("a", "junk", day(7), "-5"),
    )
    assert values(ask(quality.arrival_lag, bronze_condition=deliveries)) == [
        ("Condition", -1, 1, 0.5),
        ("Condition", 1, 1, 1.0),
    ]
    assert values(ask(quality.missed_versions, bronze_condition=deliveries)) == [
        ("Condition", "a", 3, 10, 6)
    ]


def test_run_throughput(ask):
    def line(called_at, saved_at, resource="Patient", **counts):
        return json.dumps(
            {
                "resource": resource,
                "api_call_timestamp": called_at,
                "saved_timestamp": saved_at,
                **counts,
            }
        )

    overnight = line(
        "2025-01-01T23:59:59Z",
        "2025-01-02T00:00:00.5Z",
        raw_pages=2,
        pages=9,
        entries=8,
    )
    lines = [
        overnight,
        overnight,
        line("2025", "2025-01-01T00:00:00.5Z"),
        line("2025", "2025", "patient", raw_entries=3),
    ]
    lines += [line("2026", "2025"), line("2025", "2026", None), line(None, "2025"), "{"]
    assert values(
        ask(
            quality.run_throughput,
            ingestion_log=table("line_no line", *enumerate(lines)),
        )
    ) == [
        ("Patient", day(0).date(), 2, 2, 8, 2.0, 1.5, 4.0),
        ("patient", day(0).date(), 1, 0, 3, 0.0, 0.0, None),
    ]


def test_document_field_drift(ask):
    documents = [
        ('{"a":null,"a":1}', day(2)),
        ('{"A":{"b":1},"a":2}', day(1)),
        ('{"c":1', day(0)),
        ('[{"d":1}]', day(3)),
    ]
    result_df = ask(
        quality.document_field_drift,
        bronze_patient=table("raw_json extraction_timestamp", *documents),
    )
    assert values(result_df) == [
        ("Patient", "A", 1, 0.25, day(1), day(1)),
        ("Patient", "a", 2, 0.5, day(1), day(2)),
    ]


def test_batch_change_counts_and_version_summary(ask):
    columns = "resource_id fhir_last_updated city"
    first_batch = table(
        columns, ("a", "2021", None), ("b", "2021", "Elm"), ("c", "2021", "Elm")
    )
    second_batch = [
        ("a", "2021", ""),
        (" a", "2020", "Old"),
        ("b", None, "Oak"),
        ("c", "2021", " Elm"),
        ("d", None, None),
        (" ",),
        (None,),
    ]
    rows = first_batch + table(columns, *second_batch, extraction_timestamp=day(1))
    assert values(ask(quality.batch_change_counts, bronze_patient=rows)) == [
        ("Patient", day(0), 3, 0, 0, 3, 0, 0, 0),
        ("Patient", day(1), 7, 2, 1, 1, 1, 1, 1),
    ]
    assert values(ask(quality.version_summary, bronze_patient=rows))[2:] == [
        ("Observation", 0, 0, 0, 0, 0),
        ("Patient", 5, 4, 1, 1, 2),
    ]


def test_layer_stats(ask):
    rows = table(
        "resource_id resource_type is_current",
        ("a", "P", True),
        ("a", "P", None),
        (" a", "P", False),
        (None, "p", True),
    )
    stats = {
        row[:2]: row[2:]
        for row in values(
            ask(quality.layer_stats, bronze_patient=rows, patient_history=rows)
        )
    }
    keys = [("bronze_patient", "P"), ("patient_history", "P"), ("patient_history", "p")]
    assert [stats[key][:3] for key in keys] == [
        (3, 3, 2),
        (3, 1, 2),
        (1, 1, 0),
    ]
    assert stats["bronze_patient", "p"][3].startswith("resource_id,resource_type,")
    assert stats["bronze_condition", None] == (0, 0, 0, "")


def test_page_validation(ask):
    entries = bundle(
        {"id": "1", "resourceType": "Patient"},
        {"id": ""},
        {"id": " "},
        {"id": "2"},
        {"id": "3", "resourceType": "patient"},
    )
    pages = [
        make_page("patient", 0, "<x/>", format="xml"),
        make_page("Patient", 1, "{}", format="xml"),
        make_page("Patient", 2, '{},"entry":[]'),
    ]
    pages += [
        make_page("Patient", 3, "{}"),
        make_page("Patient", 4, entries),
        make_page("Patient", 4, entries),
    ]
    assert values(
        ask(raw.page_validation, raw_pages=pages),
        "run_id",
        "entry_no",
        "reason",
        "reaches_bronze",
    ) == [
        ("run-0", -1, "unknown_resource", False),
        ("run-1", -1, "xml", False),
        ("run-2", -1, "unreadable", False),
        ("run-4", 1, "no_id", False),
        ("run-4", 2, "blank_id", True),
        ("run-4", 3, "other_type", True),
        ("run-4", 4, "other_type", True),
    ]


def test_observation_components(ask):
    component = (
        '{"code":{"coding":[{"code":" k","display":""}],"text":"t"},'
        '"valueString":"x","valueQuantity":{"value":7.10,"unit":"u"}}'
    )
    payload = f'{{"component":[{component},{component},{{"valueBoolean":null,"valueInteger":1}},{{"valueInteger":1.5}},7]}}'
    rows = table(
        "resource_id raw_json",
        ("a", payload),
        ("b", payload[:-1]),
        ("c", '{"component":[]}'),
    )
    assert values(
        ask(bronze.observation_components, bronze_observation=rows).drop("patient_id")
    ) == [
        ("a", 0, " k", "t", "7.10", "u", "Quantity"),
        ("a", 1, " k", "t", "7.10", "u", "Quantity"),
        ("a", 2, None, None, "None", None, "Boolean"),
        ("a", 3, None, None, None, None, "Integer"),
        ("a", 4, None, None, None, None, None),
    ]


def test_patient_link_resolution_and_merged_summary(ask):
    def make_replaced_by_json(*targets):
        links = [{"type": "seealso", "other": {"reference": "Patient/self"}}]
        return json.dumps(
            {
                "link": links
                + [
                    {"type": "replaced-by", "other": {"reference": ref}}
                    for ref in targets
                ]
            }
        )

    patients = table(
        "resource_id raw_json",
        ("a", make_replaced_by_json("Patient/ b ")),
        ("b", make_replaced_by_json("c")),
        ("c", make_replaced_by_json("Patient/unknown", "Patient/a")),
        ("self", make_replaced_by_json("Patient/self")),
        ("tail", make_replaced_by_json("Patient/self")),
    )
    assert values(ask(analytics.patient_link_resolution, bronze_patient=patients)) == [
        ("a", "c", 2, False),
        ("b", "c", 1, False),
        ("c", "c", 0, False),
        ("self", None, None, True),
        ("tail", None, None, True),
    ]
    merged_df = ask(
        analytics.merged_patient_summary,
        bronze_patient=patients,
        bronze_encounter=make_fact_rows("a", "b", "c", "tail", None),
    )
    assert values(merged_df, "patient_id", "encounter_count") == [
        ("c", 3),
        ("self", 0),
        ("tail", 1),
    ]


def test_dashboard_metrics(ask):
    tables = {
        "bronze_patient": table(
            "resource_id gender state",
            ("9", "f", None),
            ("10", "F", ""),
            ("010", "f", None),
            ("a", None, ""),
        ),
        "bronze_encounter": make_fact_rows("010", "unknown"),
        "bronze_observation": make_fact_rows("9", "9", "10", "10", "A", "A", "A", None),
    }
    assert values(ask(gold.distinct_patients, **tables)) == [(4, 1, 2, 0, 1)]
    assert values(ask(gold.activity_by_demographic, **tables)) == [
        ("gender", None, 1, 0, 0, 0),
        ("gender", "F", 1, 0, 2, 0),
        ("gender", "f", 2, 1, 2, 0),
        ("state", None, 2, 1, 2, 0),
        ("state", "", 2, 0, 2, 0),
    ]
    tables["bronze_patient"] += table(
        "resource_id", *(f"z{index:02}" for index in range(60))
    )
    ranked = values(ask(gold.top_patients, **tables), "patient_rank", "patient_id")
    assert ranked[:4] == [(1, "10"), (2, "9"), (3, "010"), (4, "a")] and ranked[-1] == (
        20,
        "z15",
    )
    preview = values(
        ask(gold.summary_preview, **tables), "patient_id", "observation_count"
    )
    assert preview[:3] == [("010", 0), ("10", 2), ("9", 2)] and preview[-1] == (
        "z45",
        0,
    )
