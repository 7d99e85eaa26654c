"""Queries on FHIR searches and their raw response pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, lower, octet_length, sha2

from chartlake.operators.flatten import describe_entries, flatten
from chartlake.operators.frames import lookup_join
from chartlake.operators.pages import (
    describe_fetches,
    deduplicate_pages,
    explode_entries,
    landing_partition_columns,
    with_page_metadata,
)
from chartlake.plans.ingest import record_failed_searches
from chartlake.plans.raw import land_pages
from chartlake.quality.pages import audit_page_chain, find_rejects
from chartlake.queries import inputs
from chartlake.resources import RESOURCES, VERSION_FIELDS
from chartlake.schemas import FETCH_KEY, PAGE_KEY
from chartlake.session import new_scratch_path
from chartlake.sources.archive import read_archive, write_archive
from chartlake.sources.recorded import RecordedSource
from chartlake.sources.searches import (
    SEARCH_KEY,
    SearchPlan,
    get_failed_searches,
    outcomes,
)
from chartlake.sources.store import create_scratch_store
from chartlake.sources.tables import read_table


def search_scan(
    spark: SparkSession, folder: str, search_date: date = inputs.SEARCH_DATE
) -> DataFrame:
    """Return one row per page of a day's recorded searches. Failed searches are logged and excluded."""
    requests = _scan_recorded_requests(spark, folder, SearchPlan(search_date))
    record_failed_searches(create_scratch_store(spark), requests)
    succeeded_df = lookup_join(
        requests,
        get_failed_searches(requests).select(*SEARCH_KEY),
        SEARCH_KEY,
        "left_anti",
    )
    return succeeded_df.select(
        *SEARCH_KEY, "page_no", "api_url", "attempt", "format", "entry_count"
    )


def search_page_limit(
    spark: SparkSession,
    folder: str,
    search_date: date = inputs.SEARCH_DATE,
    max_pages: int = 2,
) -> DataFrame:
    """Return each search's outcome under a page limit (complete, limited or failed) and the URL where it stopped."""
    requests = _scan_recorded_requests(
        spark, folder, SearchPlan(search_date, max_pages=max_pages)
    )
    return outcomes(requests).drop("api_call_timestamp")


def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to Raw and read them back with their partition path, body size and body hash."""
    store = create_scratch_store(spark)
    land_pages(store, read_table(spark, folder, "raw_pages"))
    return store.raw.read().select(
        *PAGE_KEY,
        "format",
        "api_url",
        "api_call_timestamp",
        "saved_timestamp",
        array_join(array(*landing_partition_columns()), "/", "").alias("landing_path"),
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def raw_file_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each page as a separate file, then read the documents back using only the archive."""
    archive_path = new_scratch_path(spark, "archive")
    is_known_resource = col("resource").isin([resource.name for resource in RESOURCES])
    write_archive(
        read_table(spark, folder, "raw_pages").filter(is_known_resource), archive_path
    )
    return flatten(
        explode_entries(read_archive(spark, archive_path)), VERSION_FIELDS
    ).select(
        lower("resource").alias("resource"),
        "api_url",
        "api_call_timestamp",
        "saved_timestamp",
        "entry_no",
        "resource_id",
        *VERSION_FIELDS,
    )


def bundle_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per Bundle entry of every parseable page, including the full document."""
    return describe_entries(inputs.pages(spark, folder))


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetch's page and entry counts and the request description recorded for lineage."""
    entry_counts = with_page_metadata(read_table(spark, folder, "raw_pages")).select(
        *PAGE_KEY, "api_url", "entry_count"
    )
    return describe_fetches(
        deduplicate_pages(entry_counts), entry_count=col("entry_count")
    ).select(
        *FETCH_KEY,
        "page_count",
        "entry_count",
        array_join("urls", " ").alias("first_urls"),
        "count_param",
        "since_param",
        "api_url_or_params",
    )


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing pages by checking that each page's next link points to the following page."""
    return audit_page_chain(read_table(spark, folder, "raw_pages"))


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages and entries that are dropped before Silver or loaded as the wrong type, with reasons."""
    return find_rejects(inputs.pages(spark, folder))


def _scan_recorded_requests(
    spark: SparkSession, folder: str, plan: SearchPlan
) -> DataFrame:
    source = RecordedSource(read_table(spark, folder, "api_responses"))
    return source.scan(read_table(spark, folder, "source_endpoints"), plan).requests
