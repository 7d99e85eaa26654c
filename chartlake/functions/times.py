"""Timestamp parsing and UTC date helpers. All results are independent of the session time zone."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
)

from chartlake.functions.text import strip_sql

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Options that make Spark write timestamps to JSON in UTC with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_WITH_ZONE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d{_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"
_WITHOUT_ZONE_PATTERN = rf"^{_YEAR_PATTERN}(?:-\d\d(?:-\d\d(?:{_TIME_PATTERN})?)?)?\z"
_TIMESTAMP_PADDING = "0001-01-01T00:00:00"


def instant(name: str) -> Column:
    """Parse a column of FHIR date/time strings (year, year-month, date, or date and time) as timestamps.

    Missing components default to their earliest value and the zone to UTC. Other formats and invalid dates yield null.
    """
    return expr(parse_timestamp_sql(strip_sql(name)))


def parse_timestamp_sql(text: str) -> str:
    padded_sql = (
        f"concat({text}, substr('{_TIMESTAMP_PADDING}', length({text}) + 1), 'Z')"
    )
    zoned_sql = f"""CASE WHEN {text} RLIKE r'{_WITH_ZONE_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_WITHOUT_ZONE_PATTERN}' THEN {padded_sql} END"""
    return f"try_cast({zoned_sql} AS TIMESTAMP)"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(at: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(at) / 86400).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day) * MICROS_PER_DAY)


def utc_hour(at: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(at) / 3600) * 3600)


def format_utc_timestamp(at: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with second precision, such as `2025-03-16T00:10:00Z`."""
    second_of_day = pmod(unix_seconds(at), lit(86400))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return concat(
        utc_date(at).cast("string"), format_string("T%02d:%02d:%02dZ", *time_parts)
    )


def run_id_at(started: Column | str) -> Column:
    """Build a run ID from the run's UTC start time, such as `20250316T001000Z`."""
    return translate(format_utc_timestamp(started), "-:", "")


def lookback_start(run_at: datetime, days: int) -> datetime:
    """Return the earliest update time a run requests: midnight UTC, `days` days before `run_at`."""
    return datetime.combine(
        run_at.astimezone(UTC).date() - timedelta(days=days), time.min, UTC
    )
