"""Flatten JSON documents into Bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    get_json_object,
    isnotnull,
    json_object_keys,
    when,
    zeroifnull,
)

from chartlake.functions.documents import (
    FieldExtractors,
    with_json_fields,
    with_parsed_json,
)
from chartlake.operators.pages import explode_entries
from chartlake.resources import IDENTITY_FIELDS, Resource, document_id
from chartlake.schemas import LINEAGE_TYPES, PAGE_KEY, POSITION_TYPES


def with_json_keys(df: DataFrame) -> DataFrame:
    """Add `member_names`: the distinct top-level keys of `raw_json`, or null if it is not a JSON object."""
    parsed = with_parsed_json(df, "_object", "raw_json", "id: string")
    json_keys = when(isnotnull("_object"), array_distinct(json_object_keys("raw_json")))
    return parsed.withColumn("member_names", json_keys).drop("_object")


def describe_entries(pages: DataFrame) -> DataFrame:
    """Return the URL, document type, id, key count and raw JSON of every entry in distinct pages, even without an id."""
    return with_json_fields(explode_entries(pages), IDENTITY_FIELDS).select(
        *PAGE_KEY,
        "entry_no",
        get_json_object("entry", "$.fullUrl").alias("full_url"),
        *IDENTITY_FIELDS,
        zeroifnull(array_size(array_distinct(json_object_keys("raw_json")))).alias(
            "member_count"
        ),
        "raw_json",
    )


def flatten(df: DataFrame, fields: FieldExtractors) -> DataFrame:
    """Extract `resource_id` and `fields` from `raw_json` into columns, dropping documents without an id.

    Values are not trimmed, and the document's resourceType is not validated.
    """
    return with_json_fields(df, {"resource_id": document_id, **fields}).filter(
        "resource_id != ''"
    )


def with_lineage(df: DataFrame, extracted_at: Column) -> DataFrame:
    """Add lineage timestamps set to the batch time, which is also the default for a missing API call timestamp."""
    called_at = (
        coalesce("api_call_timestamp", extracted_at)
        if "api_call_timestamp" in df.columns
        else extracted_at
    )
    timestamps = dict.fromkeys(
        ("extraction_timestamp", "saved_timestamp", "load_timestamp"), extracted_at
    )
    return df.withColumns({**timestamps, "api_call_timestamp": called_at})


def bronze_rows(
    pages: DataFrame, resource: Resource, extracted_at: Column
) -> DataFrame:
    """Build Bronze rows from a resource's distinct pages, which must include the fetch's `api_url_or_params`."""
    flattened = flatten(
        explode_entries(with_lineage(pages, extracted_at)), resource.fields
    )
    return flattened.select(
        *resource.flat_columns, "raw_json", *LINEAGE_TYPES, *POSITION_TYPES
    )
