import hashlib
import sys
from datetime import UTC, date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.functions import text, times
from chartlake.functions.hashing import canonical_hash, concat_hash
from chartlake.operators.frames import literal_df
from tests.helpers import collect_as_dicts, values


def apply(spark, column_fn, inputs) -> list:
    df = literal_df(spark, ({"text": value} for value in inputs), "text string")
    return [
        row["result"]
        for row in collect_as_dicts(df.select(column_fn("text").alias("result")))
    ]


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def utc_datetime(*fields) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(text.WHITESPACE + "a~!\x00\x7fé\u200b😀", max_size=6),
        min_size=40,
        max_size=40,
    )
)
def test_strip_functions_match_python_strip(spark, texts):
    for strip in (text.strip, text.strip_column):
        assert apply(spark, strip, [*texts, None]) == [*map(str.strip, texts), None]


def test_number(spark):
    valid = {
        "7": 7.0,
        "+7": 7.0,
        "\u3000-1.50\n": -1.5,
        "1.5e2": 150.0,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        "",
        "<5",
        "12,5",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        ".",
        "1e",
        "٣",
        None,
    ]
    assert_function_outputs(spark, text.number, valid | dict.fromkeys(invalid))


def test_version_number(spark):
    invalid = ["", "v2", "-1", "1.0", "9" * 19, None]
    assert_function_outputs(
        spark,
        text.version_number,
        {"10": 10, " 007\t": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(invalid),
    )


def test_reference_id(spark):
    cases = {
        "Patient/1": "1",
        "Patient/1/_history/2": "2",
        "urn:uuid:9": "urn:uuid:9",
        "Patient/": None,
        None: None,
    }
    assert_function_outputs(spark, text.reference_id, cases)


def test_query_parameter(spark):
    cases = {
        "https://a.example/P?_count=20&_count=30": "20",
        "https://a.example/P?x_count=1&_count=a%20b=c#_count=9": "a%20b=c",
        "https://a.example/P?_count=": "",
        "https://a.example/P&_count=5": None,
        "https://a.example/P?_counter=5": None,
    }
    assert_function_outputs(
        spark, lambda url: text.query_parameter(url, "_count"), cases
    )


def test_instant(spark):
    valid = {
        "2024": utc_datetime(2024, 1, 1),
        "2024-02": utc_datetime(2024, 2, 1),
        " 2024-02-29\n": utc_datetime(2024, 2, 29),
        "2024-02-29T10:00:00": utc_datetime(2024, 2, 29, 10),
        "2024-02-29T10:00:00.5": utc_datetime(2024, 2, 29, 10, 0, 0, 500000),
        "2024-02-29T10:00:00.1234567+09:30": utc_datetime(
            2024, 2, 29, 0, 30, 0, 123456
        ),
        "2024-02-29T23:00:00-05:00": utc_datetime(2024, 3, 1, 4),
        "1500-01-01T00:00:00Z": utc_datetime(1500, 1, 1),
    }
    invalid = [
        "",
        "unknown",
        "0000",
        "2023-02-29",
        "2024-13",
        "2024-1-1",
        "01/02/2024",
        "2024-01-01Z",
        None,
    ]
    invalid += [
        "2024-01-01 10:00:00",
        "2024-01-01T10:00",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60Z",
    ]
    assert_function_outputs(spark, times.instant, valid | dict.fromkeys(invalid))


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    def apply_to_instants(column_fn):
        return apply(
            spark,
            lambda name: column_fn(times.instant(name)),
            ["2025-03-14T23:59:07.9Z", "1969-12-31T23:30:00.5Z"],
        )

    assert apply_to_instants(times.utc_date) == [date(2025, 3, 14), date(1969, 12, 31)]
    assert apply_to_instants(times.utc_hour) == [
        utc_datetime(2025, 3, 14, 23),
        utc_datetime(1969, 12, 31, 23),
    ]
    assert apply_to_instants(times.run_id_at) == [
        "20250314T235907Z",
        "19691231T233000Z",
    ]


def test_lookback_starts_at_utc_midnight():
    local_time_ahead_of_utc_date = datetime(
        2025, 3, 12, 8, tzinfo=timezone(timedelta(hours=9))
    )
    assert times.lookback_start(local_time_ahead_of_utc_date, 3) == utc_datetime(
        2025, 3, 8
    )


def test_concat_hash(spark):
    df = spark.sql("SELECT 'é' AS a, string(NULL) AS b, true AS c")
    assert values(df, concat_hash(["a", "b", "c"])) == [
        hashlib.sha256("é||||true".encode()).hexdigest()
    ]


def test_canonical_hash_depends_only_on_content(spark):
    def compute_hash(columns: str) -> str:
        df = spark.sql(f"SELECT {columns}")
        return values(df, canonical_hash(df.schema, ignore=["extraction_timestamp"]))[0]

    baseline_hash = compute_hash(
        "'1' AS id, 'female' AS gender, 't1' AS extraction_timestamp"
    )
    assert baseline_hash == compute_hash(
        "'female' AS gender, '1' AS id, 't2' AS extraction_timestamp"
    )
    assert baseline_hash == compute_hash(
        "'1' AS id, 'female' AS gender, string(NULL) AS city, double('NaN') AS weight"
    )
    assert baseline_hash != compute_hash("'1' AS id, 'female' AS gender, '' AS city")
    assert baseline_hash != compute_hash("'1' AS id, 'Female' AS gender")
    nested_hash = compute_hash(
        "array(struct(1 AS a, map('x', 1, 'y', 2) AS b)) AS parts"
    )
    assert nested_hash == compute_hash(
        "array(struct(map('y', 2, 'x', 1) AS b, 1 AS a)) AS parts"
    )
