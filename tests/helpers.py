"""Test data builders and result comparison helpers. All people and records built here are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from chartlake.operators.frames import literal_df
from chartlake.resources import Resource
from chartlake.schemas import PAGES_SCHEMA, build_record_schema

START = datetime(2025, 1, 1, tzinfo=UTC)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def document(resource_id, version=1, updated: float | None = 0, **members) -> dict:
    """Build a document last updated `updated` days after `START`."""
    meta = {"versionId": str(version)} | (
        {} if updated is None else {"lastUpdated": day(updated).isoformat()}
    )
    return {"id": resource_id, "meta": meta, **members}


def make_patient_reference(patient_id: str) -> dict:
    return {"subject": {"reference": f"Patient/{patient_id}"}}


def bundle(*documents: dict, next_url: str | None = None) -> str:
    links = [{"relation": "self", "url": "here"}] + (
        [{"relation": "next", "url": next_url}] if next_url else []
    )
    return json.dumps(
        {"link": links, "entry": [{"resource": doc} for doc in documents]}
    )


def make_page(resource: str, run_day: float, body: str, **overrides) -> dict:
    """Build the first page of a run on the given day, applying any column `overrides`."""
    return {
        "resource": resource,
        "run_id": f"run-{run_day}",
        "slice_no": 0,
        "page_no": 0,
        "api_url": f"https://records.example/{resource}?_count=50&_lastUpdated=ge2024-12-29",
        "api_call_timestamp": day(run_day) - timedelta(seconds=5),
        "saved_timestamp": day(run_day),
        "format": "json",
        "body": body,
        **overrides,
    }


def make_pages_df(spark: SparkSession, *pages: dict) -> DataFrame:
    return literal_df(spark, pages, PAGES_SCHEMA)


def make_bronze_df(spark: SparkSession, resource: Resource, *rows: dict) -> DataFrame:
    """Build a Bronze DataFrame with only the given columns, `raw_json` and `extraction_timestamp` populated."""
    rows_with_defaults = (
        {"raw_json": json.dumps(row, default=str), "extraction_timestamp": START, **row}
        for row in rows
    )
    return literal_df(spark, rows_with_defaults, build_record_schema(resource))


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns) -> list:
    """Collect sorted rows as tuples, or as scalars if one column is given. Nulls sort first."""
    rows = _sort_nulls_first(
        [tuple(row.values()) for row in collect_as_dicts(df.select(*columns or "*"))]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a row is read."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()())


def connect(table_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in table_dir.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, table_dir: Path) -> None:
    expected = connect(table_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    expected_rows = _sort_nulls_first(
        [tuple(map(_to_utc, row)) for row in expected.fetchall()]
    )
    actual_rows = _sort_nulls_first(
        [tuple(map(_to_utc, row.values())) for row in collect_as_dicts(df)]
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_nulls_first(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
