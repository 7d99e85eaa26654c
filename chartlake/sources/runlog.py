"""Parse the run log: JSON lines with the counts and timestamps of each fetch or batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from chartlake.functions.documents import JsonNode, with_parsed_json
from chartlake.functions.times import instant

_LAYER_STATS_TYPE = "struct<rows: bigint, columns: array<string>, current_rows: bigint>"

# Covers both record formats: the long format has raw_pages, raw_entries and per-layer stats; the short
# format has pages and entries. Text fields are declared as variants because a string would accept any value.
LOG_RECORD_SCHEMA = f"""
    resource: variant, run_id: variant, api_call_timestamp: variant, saved_timestamp: variant,
    raw_pages: bigint, raw_entries: bigint, pages: bigint, entries: bigint,
    bronze: {_LAYER_STATS_TYPE}, silver_current: {_LAYER_STATS_TYPE}, silver_scd2: {_LAYER_STATS_TYPE}
"""


def parse_log_records(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into additional columns, dropping rows where it is not a well-formed JSON object.

    Both record formats populate `pages` and `entries`. Missing fields and fields of the wrong type are null.
    """
    timestamp_cols = ("api_call_timestamp", "saved_timestamp")
    parsed_cols = {
        "resource": JsonNode("_record.resource").text(),
        "run_id": JsonNode("_record.run_id").text(),
        "pages": coalesce("_record.raw_pages", "_record.pages"),
        "entries": coalesce("_record.raw_entries", "_record.entries"),
        **{
            layer: col(f"_record.{layer}")
            for layer in ("bronze", "silver_current", "silver_scd2")
        },
        **{name: JsonNode(f"_record.{name}").text() for name in timestamp_cols},
    }
    return (
        with_parsed_json(lines_df, "_record", "line", LOG_RECORD_SCHEMA)
        .filter("_record IS NOT NULL")
        .withColumns(parsed_cols)
        .withColumns({name: instant(name) for name in timestamp_cols})
        .drop("_record")
    )
