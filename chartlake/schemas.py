"""Explicit schemas and the column groups shared across layers.

Schemas are never inferred: sparse records leave entire columns null, and empty tables still need a schema.
"""

from chartlake.resources import PATIENT, RESOURCES, Resource

# A fetch is one search against one endpoint (`slice_no`). All fetches for a resource in a run form a batch.
BATCH_KEY = ("resource", "run_id")
FETCH_KEY = (*BATCH_KEY, "slice_no")
PAGE_KEY = (*FETCH_KEY, "page_no")

# Lineage columns record a row's source and load time. They are metadata, so changes never create a new version.
LINEAGE_TYPES = {
    "extraction_timestamp": "timestamp",
    "api_url_or_params": "string",
    "api_call_timestamp": "timestamp",
    "saved_timestamp": "timestamp",
    "load_timestamp": "timestamp",
    "run_id": "string",
}
POSITION_TYPES = {"slice_no": "bigint", "page_no": "int", "entry_no": "int"}
VERSION_TYPES = {
    "version_hash": "string",
    "effective_from": "timestamp",
    "effective_to": "timestamp",
    "is_current": "boolean",
}
VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")

# The update timestamp stored in compacted Bronze tables, and the time a current version was last extracted.
UPDATED_AT = "updated_at"
CONFIRMED_AT = "confirmed_at"

BRONZE_ONLY_COLUMNS = (*POSITION_TYPES, UPDATED_AT)
METADATA_COLUMNS = ("raw_json", *LINEAGE_TYPES, *POSITION_TYPES, *VERSION_TYPES)

ENDPOINTS_SCHEMA = "slice_no bigint, base_url string, page_size int, lookback_days int"
SEARCH_PARAMETERS_SCHEMA = (
    "slice_no bigint, resource string, param_name string, param_value string"
)
RESPONSES_SCHEMA = "request_url string, attempt int, responded_at timestamp, http_status int, content_type string, body string"
PAGES_SCHEMA = (
    "resource string, run_id string, slice_no bigint, page_no int, api_url string, "
    "api_call_timestamp timestamp, saved_timestamp timestamp, format string, body string"
)
PAGE_COLUMNS = tuple(column.split()[0] for column in PAGES_SCHEMA.split(","))
LOG_LINES_SCHEMA = "line_no bigint, line string"


def build_record_schema(resource: Resource, **extra_types: str) -> str:
    """Build a DDL schema with a resource's flattened columns, raw JSON, lineage columns and any extra columns."""
    types = {name: resource.types.get(name, "string") for name in resource.flat_columns}
    types |= {"raw_json": "string", **LINEAGE_TYPES, **extra_types}
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


INPUT_TABLE_SCHEMAS = {
    "source_endpoints": ENDPOINTS_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "search_params": SEARCH_PARAMETERS_SCHEMA,
    "window_responses": RESPONSES_SCHEMA,
    "raw_pages": PAGES_SCHEMA,
    "ingestion_log": LOG_LINES_SCHEMA,
    "patient_history": build_record_schema(PATIENT, **VERSION_TYPES),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string",
    **{resource.bronze_table: build_record_schema(resource) for resource in RESOURCES},
}
