"""Checks on landed pages: broken pagination links and data that will not reach Silver."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from chartlake.functions.documents import with_json_fields
from chartlake.functions.text import strip
from chartlake.operators.pages import explode_entries, with_page_metadata
from chartlake.resources import IDENTITY_FIELDS, RESOURCES, Resource
from chartlake.schemas import FETCH_KEY, PAGE_KEY


def audit_page_chain(pages: DataFrame) -> DataFrame:
    """Return each page's `next_url`, the state of its link to the next page, and whether the previous page is missing.

    Each page emits metadata rows keyed to its two adjacent pages, to avoid shuffling bodies or grouping a whole fetch.
    """
    adjacency_df = with_page_metadata(pages).selectExpr(
        *FETCH_KEY,
        """stack(3,
            bigint(page_no), struct(format, readable, next_url), NULL, false,
            page_no - 1L, NULL, api_url, false,
            page_no + 1L, NULL, NULL, true
        ) AS (page_no, page, follower_url, has_predecessor)""",
    )
    link_state = """CASE
        WHEN page.format = 'xml' THEN 'xml'
        WHEN NOT page.readable THEN 'unreadable'
        WHEN page.next_url IS NULL THEN if(follower_url IS NULL, 'last', 'unlinked')
        WHEN follower_url IS NULL THEN 'lost'
        ELSE if(follower_url = page.next_url, 'linked', 'mismatch')
    END"""
    return (
        adjacency_df.groupBy(*PAGE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("page", "follower_url", "has_predecessor")
            )
        )
        .filter("page IS NOT NULL")
        .selectExpr(
            *FETCH_KEY,
            "int(page_no) AS page_no",
            "page.next_url",
            f"{link_state} AS link_state",
            "page_no > 0 AND NOT has_predecessor AS follows_gap",
        )
    )


def find_rejects(
    pages: DataFrame, resources: Iterable[Resource] = RESOURCES
) -> DataFrame:
    """Find the distinct pages and the entries that never reach Silver or are loaded as the wrong resource type.

    A rejected page is reported as a single row with `entry_no` -1 that covers all its entries.
    """
    is_known_resource = col("resource").isin([resource.name for resource in resources])
    entries_df = explode_entries(
        pages.withColumn("body", when(is_known_resource, col("body"))), keep_pages=True
    )
    resource_id = col("resource_id")
    reason = (
        when(~is_known_resource, "unknown_resource")
        .when(col("format") == "xml", "xml")
        .when(~col("readable"), "unreadable")
        .when(isnull("entry_no"), None)
        .when(resource_id.isNull() | (resource_id == ""), "no_id")
        .when(strip(resource_id) == "", "blank_id")
        .when(~col("document_type").eqNullSafe(col("resource")), "other_type")
    )
    return (
        with_json_fields(entries_df, IDENTITY_FIELDS)
        .select(
            *PAGE_KEY,
            coalesce("entry_no", lit(-1)).alias("entry_no"),
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
        .withColumn("reaches_bronze", col("reason").isin("blank_id", "other_type"))
    )
