from chartlake.operators.frames import literal_df
from chartlake.operators.records import (
    clean_records,
    current_rows,
    get_current_values,
    get_record_ids,
    filter_by_lookback,
)
from chartlake.resources import PATIENT, RESOURCES
from tests.helpers import make_bronze_df, day, values


def test_resources_are_in_load_order():
    assert [(resource.name, len(resource.flat_columns)) for resource in RESOURCES] == [
        ("Patient", 15),
        ("Encounter", 13),
        ("Observation", 16),
        ("Condition", 15),
    ]


def test_cleaning_trims_strings_except_raw_json_and_drops_rows_without_id(spark):
    padded_row = {
        "resource_id": "\t1\u3000",
        "city": "\xa0Elm  Row\n",
        "state": " ",
        "raw_json": " {} ",
    }
    bronze_df = make_bronze_df(
        spark,
        PATIENT,
        padded_row,
        *({"resource_id": blank_id} for blank_id in (None, "", " \x1f")),
    )
    assert values(
        clean_records(bronze_df), "resource_id", "city", "state", "gender", "raw_json"
    ) == [("1", "Elm  Row", "", None, " {} ")]
    assert values(clean_records(clean_records(bronze_df))) == values(
        clean_records(bronze_df)
    )


def test_deduplication_keeps_latest_record(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    same_timestamp = {"fhir_last_updated": "2025-01-01"}
    stale_and_latest_by_case = {
        "later": (
            {"fhir_last_updated": "2025-01-01", "extraction_timestamp": day(9)},
            {"fhir_last_updated": "2025-01-02"},
        ),
        "offset": (
            {"fhir_last_updated": "2025-01-01T10:00:00+09:00"},
            {"fhir_last_updated": "2025-01-01T02:00:00Z"},
        ),
        "undated": (
            {"fhir_last_updated": "unknown", "extraction_timestamp": day(9)},
            {"fhir_last_updated": "1999"},
        ),
        "extracted": (
            same_timestamp | {"resource_version_id": "9"},
            same_timestamp | {"extraction_timestamp": day(1)},
        ),
        "version": (
            same_timestamp | {"resource_version_id": "9"},
            same_timestamp | {"resource_version_id": "10"},
        ),
        "document": ({"raw_json": "\uffff"}, {"raw_json": "😀"}),
    }
    rows = [
        {"resource_id": case, "gender": label, **columns}
        for case, pair in stale_and_latest_by_case.items()
        for label, columns in zip(("loser", "winner"), pair)
    ]
    for input_rows in (rows, rows[::-1] * 2):
        assert (
            values(current_rows(make_bronze_df(spark, PATIENT, *input_rows)), "gender")
            == ["winner"] * 6
        )
        assert (
            values(
                get_current_values(
                    make_bronze_df(spark, PATIENT, *input_rows), ["gender"]
                ),
                "gender",
            )
            == ["winner"] * 6
        )


def test_ranking_without_raw_json_returns_same_rows(spark, table_folders, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for folder in table_folders.values():
        bronze_df = spark.read.parquet(f"{folder}/bronze_patient.parquet")
        expected = values(current_rows(bronze_df), *PATIENT.flat_columns)
        assert values(get_current_values(bronze_df, PATIENT.flat_columns)) == expected


def test_ranking_uses_available_columns(spark):
    rows = [
        {"resource_id": "1", "extraction_timestamp": value, "gender": value}
        for value in "bca"
    ]
    narrow_df = literal_df(
        spark, rows, "resource_id string, extraction_timestamp string, gender string"
    )
    assert values(current_rows(narrow_df), "gender") == ["c"]


def test_ids_are_compared_as_strings(spark):
    bronze_df = make_bronze_df(
        spark,
        PATIENT,
        *(
            {"resource_id": resource_id}
            for resource_id in ("1", " 1", "01", "a", "A", None)
        ),
    )
    assert (
        values(get_record_ids(bronze_df, "id"), "id")
        == values(current_rows(bronze_df), "resource_id")
        == ["01", "1", "A", "a"]
    )


def test_lookback_has_no_upper_bound(spark):
    timestamps = [
        "2025-01-02T08:59:59+09:00",
        "2025-01-01T19:00:00-05:00",
        "2030",
        "junk",
        None,
    ]
    bronze_df = make_bronze_df(
        spark, PATIENT, *({"fhir_last_updated": timestamp} for timestamp in timestamps)
    )
    assert (
        values(filter_by_lookback(bronze_df, day(4.5), 3), "fhir_last_updated")
        == timestamps[1:3]
    )
