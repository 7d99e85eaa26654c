"""Extract links, entries and fetch lineage from search result pages (FHIR bundles)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    date_format,
    expr,
    get_json_object,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from chartlake.functions.documents import (
    JsonNode,
    restore_json_literals,
    is_non_empty_object,
    wrap_numbers,
    with_parsed_json,
)
from chartlake.functions.text import null_if_empty, query_parameter
from chartlake.functions.times import utc_date
from chartlake.operators.ordering import top_n_per_group
from chartlake.schemas import FETCH_KEY, PAGE_KEY

# FHIR search parameters for page size and earliest update time.
COUNT_PARAMETER = "_count"
SINCE_PARAMETER = "_lastUpdated"

# Maximum number of URLs recorded in a fetch's lineage.
MAX_LINEAGE_URLS = 3

# Spark unquotes JSON strings, which can make them indistinguishable from other JSON types. These expressions
# reparse the text to recover the actual types, but only when it could be ambiguous.
_ENTRIES_AS_JSON_SQL = r"""CASE
    WHEN contains(body, '"{') OR contains(body, r'"\u007') OR exists(_bundle.entry, text -> NOT startswith(text, '{'))
    THEN zip_with(
        _bundle.entry,
        if(_bundle.entry IS NULL, NULL, try_variant_get(try_parse_json(body), '$.entry', 'array<variant>')),
        (text, typed) -> if(schema_of_variant(typed) = 'STRING', to_json(typed), text)
    )
    ELSE _bundle.entry END"""
_RESOURCE_IS_STRING_SQL = """contains(entry, '"resource":"{')
    AND schema_of_variant(try_variant_get(try_parse_json(entry), '$.resource', 'variant')) = 'STRING'"""


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page. Rows with the same page key are assumed to be identical."""
    return pages.dropDuplicates(list(PAGE_KEY))


def limit_pages(pages: DataFrame, max_pages: int | None) -> DataFrame:
    """Keep the first `max_pages` pages of each fetch, for a trial load. None keeps all pages; 0 keeps none."""
    return pages if max_pages is None else pages.filter(col("page_no") < max_pages)


def landing_partition_columns() -> dict[str, Column]:
    """Return the landing partition columns in directory order: resource type, then the UTC save date."""
    saved_date = utc_date("saved_timestamp")
    return {
        "kind": lower("resource"),
        "year": date_format(saved_date, "yyyy"),
        "month": date_format(saved_date, "MM"),
        "day": date_format(saved_date, "dd"),
    }


def with_page_metadata(pages: DataFrame) -> DataFrame:
    """Parse each page's body and add `readable`, `entry_count` and `next_url`.

    A page is readable if its format is json and its body is a well-formed JSON object. Other pages have
    no entries and no next URL.
    """
    parsed = with_parsed_json(
        pages, "_bundle", _json_body(), "link: variant, entry: array<string>"
    )
    links = JsonNode("_bundle.link")
    metadata = {
        "readable": col("_bundle").isNotNull(),
        "entry_count": coalesce(array_size("_bundle.entry"), lit(0)),
        "next_url": null_if_empty(links.first_where("relation", "next").text("url")),
    }
    return parsed.withColumns(metadata).drop("_bundle")


def explode_entries(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Explode readable pages into one row per entry, adding `entry_no`, `entry` and `raw_json`.

    `raw_json` is the entry's document: its `resource` if that is a non-empty object, otherwise the entry
    itself. It is compact JSON that preserves unknown fields, field order and numeric precision.
    With `keep_pages`, a page without entries produces one row with a null `entry_no`, and
    `readable` distinguishes empty pages from unreadable ones.
    """
    parsed = with_parsed_json(
        pages, "_bundle", wrap_numbers(_json_body()), "entry: array<string>"
    )
    explode = posexplode_outer if keep_pages else posexplode
    entries = parsed.select(
        *(name for name in pages.columns if name != "body"),
        col("_bundle").isNotNull().alias("readable"),
        explode(expr(_ENTRIES_AS_JSON_SQL)).alias("entry_no", "entry"),
    )
    resource = col("_resource")
    is_document = is_non_empty_object(resource) & ~expr(_RESOURCE_IS_STRING_SQL)
    return (
        entries.withColumn("_resource", get_json_object("entry", "$.resource"))
        .withColumn(
            "raw_json", coalesce(when(is_document, resource), "entry", lit("null"))
        )
        .withColumn("raw_json", restore_json_literals(col("raw_json")))
        .drop("_resource")
    )


def describe_fetches(pages: DataFrame, **sums: Column) -> DataFrame:
    """Aggregate deduplicated pages into one row per fetch, with `page_count`, any extra `sums` and request metadata.

    `api_url_or_params` is the lineage JSON stored on Bronze rows. Its components are also returned as `urls`,
    `count_param` and `since_param`.
    """
    page = struct("page_no", "api_url")
    fetches = top_n_per_group(
        pages, FETCH_KEY, page, MAX_LINEAGE_URLS, sums={"page_count": lit(1), **sums}
    )
    first_url = expr("get(filter(top, page -> page.page_no = 0), 0).api_url")
    return _with_description(fetches, col("top.api_url"), first_url).drop("top")


def describe_pages(pages: DataFrame) -> DataFrame:
    """Add the `api_url_or_params` lineage column, treating each page as a single-page fetch."""
    with_lineage = _with_description(
        pages.withColumn("page_count", lit(1)), array("api_url"), col("api_url")
    )
    return with_lineage.select(*pages.columns, "api_url_or_params")


def _with_description(fetches: DataFrame, urls: Column, first_url: Column) -> DataFrame:
    request_columns = {
        "urls": urls,
        "count_param": query_parameter(first_url, COUNT_PARAMETER),
        "since_param": query_parameter(first_url, SINCE_PARAMETER),
    }
    parameters = struct(
        col("count_param").alias(COUNT_PARAMETER),
        col("since_param").alias(SINCE_PARAMETER),
    )
    lineage_json = to_json(
        struct("urls", "page_count", parameters.alias("params")),
        {"ignoreNullFields": "true"},
    )
    return fetches.withColumns(request_columns).withColumn(
        "api_url_or_params", lineage_json
    )


def _json_body() -> Column:
    return expr("CASE WHEN format = 'json' THEN body END")
