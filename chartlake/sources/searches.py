"""Start URLs and outcomes of paginated searches.

A search queries one endpoint (`slice_no`) for one resource. It follows next links until a page has none,
is XML, or links to an already visited URL. The search fails if any URL gets no successful response.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple, Protocol
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    when,
)

from chartlake.functions.times import MICROS_PER_DAY, format_utc_timestamp
from chartlake.operators.frames import sum_or_zero
from chartlake.operators.ordering import latest_per_key
from chartlake.operators.pages import COUNT_PARAMETER, SINCE_PARAMETER
from chartlake.resources import RESOURCES, Resource

# Defaults for endpoints that do not configure these settings.
DEFAULT_PAGE_SIZE = 50
DEFAULT_LOOKBACK_DAYS = 3

SEARCH_KEY = ("slice_no", "resource")
_ENDPOINT_COLUMNS = ("slice_no", "base_url", "page_size", "lookback_days")


@dataclass(frozen=True)
class SearchPlan:
    """Search configuration applied to every endpoint.

    Attributes:
        search_date: End date of the lookback window.
        resources: Resources to search for.
        max_pages: Maximum pages to request per search. None is unlimited, and 0 requests nothing.
        parameters: Additional search parameters, which override generated ones of the same name.
        run_id: Run identifier. By default each resource's run ID is derived from the time of its first request.
    """

    search_date: date
    resources: Sequence[Resource] = RESOURCES
    max_pages: int | None = None
    parameters: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    run_id: str | None = None


class Scan(NamedTuple):
    """The result of running searches against a source.

    Attributes:
        requests: One row per URL that a search reached, with the search key, `page_no`, `api_url` and `state`.
            The state is answered, failed, pending (beyond the page limit) or skipped (the endpoint failed
            earlier). Answered requests have `attempt`, `format`, `entry_count` and `responded_at`; answered and
            failed requests may have `requested_at`.
        answers: The successful requests with their response `body`.
    """

    requests: DataFrame
    answers: DataFrame


class SearchSource(Protocol):
    def scan(self, endpoints_df: DataFrame, plan: SearchPlan) -> Scan:
        """Run the plan's searches against every endpoint."""

    def follow(
        self, start_urls_df: DataFrame, key_cols: Sequence[str], max_attempts: int
    ) -> Scan:
        """Paginate independent searches, each starting from its `api_url` and identified by `key_cols`.

        Each request also has `wait_seconds`, the total backoff between its attempts.
        """


def build_start_urls(
    endpoints_df: DataFrame, plan: SearchPlan, time_slices: int | Column = 1
) -> DataFrame:
    """Return one row per endpoint, resource and `time_slice`, with the search's starting `api_url`.

    The slices evenly split the interval from the start of the lookback window to the end of the search date.
    The last slice has no upper bound, so together they cover exactly the same range as an unsliced search.
    Pass a column as `time_slices` to set the number of slices per endpoint.
    """
    lookback_days = coalesce("lookback_days", lit(DEFAULT_LOOKBACK_DAYS))
    start_date = date_sub(lit(plan.search_date.isoformat()).cast("date"), lookback_days)
    time_slice = col("time_slice")
    num_slices = col("slices")

    def get_slice_start(slice_index: Column) -> Column:
        offset_micros = floor(
            (lookback_days + 1) * slice_index * MICROS_PER_DAY / num_slices
        )
        return format_utc_timestamp(
            timestamp_micros(unix_date(start_date) * MICROS_PER_DAY + offset_micros)
        )

    lower_bound = when(time_slice == 0, start_date.cast("string")).otherwise(
        get_slice_start(time_slice)
    )
    upper_bound = when(time_slice < num_slices - 1, get_slice_start(time_slice + 1))
    default_params = [
        (COUNT_PARAMETER, coalesce("page_size", lit(DEFAULT_PAGE_SIZE)).cast("string")),
        (SINCE_PARAMETER, concat(lit("ge"), lower_bound)),
        (SINCE_PARAMETER, concat(lit("lt"), upper_bound)),
    ]
    query_params = [
        concat(lit(f"{name}="), value)
        for name, value in default_params
        if name not in plan.parameters
    ]
    query = concat_ws(
        "&", *query_params, lit(urlencode(plan.parameters, doseq=True) or None)
    )
    with_slice_count_df = endpoints_df.select(
        *_ENDPOINT_COLUMNS, lit(time_slices).cast("int").alias("slices")
    )
    return (
        with_resources(with_slice_count_df, plan.resources)
        .withColumn("time_slice", explode(sequence(lit(0), num_slices - 1)))
        .select(*SEARCH_KEY, "time_slice", build_search_url(query).alias("api_url"))
    )


def with_resources(endpoints_df: DataFrame, resources: Sequence[Resource]) -> DataFrame:
    """Explode each endpoint into one row per `resource`, with that resource's `search_path`."""
    resource_structs = (
        struct(
            lit(r.name).alias("resource"),
            lit(r.search_path or r.name).alias("search_path"),
        )
        for r in resources
    )
    return endpoints_df.select("*", inline(array(*resource_structs)))


def build_search_url(query: Column) -> Column:
    return concat(
        expr("trim(TRAILING '/' FROM base_url)"),
        lit("/"),
        "search_path",
        lit("?"),
        query,
    )


def wait_seconds(max_attempts: int, backoff_seconds: float) -> Column:
    """Sum a request's backoff: `backoff_seconds` times n after the n-th failure, and none after the last attempt."""
    num_attempts = coalesce("attempt", lit(max_attempts))
    return num_attempts * (num_attempts - 1) / 2 * backoff_seconds


def outcomes(requests_df: DataFrame) -> DataFrame:
    """Return each search's `outcome` (failed, skipped, limited or complete), page and entry counts, and start time.

    `pending_url` is the URL at which a failed or limited search stopped.
    """
    is_answered = col("state") == "answered"
    outcome_sql = """CASE WHEN bool_or(state = 'failed') THEN 'failed' WHEN bool_or(state = 'skipped') THEN 'skipped'
        WHEN bool_or(state = 'pending') THEN 'limited' ELSE 'complete' END"""
    return requests_df.groupBy(*SEARCH_KEY).agg(
        expr(outcome_sql).alias("outcome"),
        count_if(is_answered).alias("pages"),
        sum_or_zero("entry_count").alias("entries"),
        min_by("api_url", when(~is_answered, col("page_no"))).alias("pending_url"),
        F.min("requested_at").alias("api_call_timestamp"),
    )


def get_failed_searches(
    requests_df: DataFrame, key_cols: Sequence[str] = SEARCH_KEY
) -> DataFrame:
    """Return one row per failed search with its first failed URL, even if several time slices failed."""
    failed_df = requests_df.filter("state = 'failed'").select(
        *key_cols, "api_url", "page_no", "requested_at"
    )
    return latest_per_key(failed_df, key_cols, [-col("page_no")])
