"""Split a backfill period into windows, each requesting one resource's updates from one endpoint for one UTC date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    date_add,
    format_string,
    lit,
    nullif,
    posexplode,
    replace,
    sort_array,
    struct,
    url_encode,
    when,
)

from chartlake.operators.frames import literal_df
from chartlake.operators.pages import COUNT_PARAMETER, SINCE_PARAMETER
from chartlake.resources import Resource
from chartlake.schemas import FETCH_KEY, SEARCH_PARAMETERS_SCHEMA
from chartlake.sources.searches import (
    DEFAULT_PAGE_SIZE,
    SEARCH_KEY,
    build_search_url,
    with_resources,
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range to load.

    Attributes:
        search_date: The date on which the searches run. Its window has no upper bound because the day is incomplete.
        name: Included in every window's run ID. Windows loaded under a different name are fetched again.
    """

    first_date: date
    last_date: date
    search_date: date
    name: str = "window"

    def __post_init__(self) -> None:
        if not self.first_date <= self.last_date <= self.search_date:
            raise ValueError(
                "A period cannot end before it begins, nor after the search date."
            )

    def run_ids(self) -> dict[date, str]:
        """Map each date to its run ID. An open-ended window gets a distinct ID so it does not count as a complete day."""
        days = (
            self.first_date + timedelta(days=n)
            for n in range((self.last_date - self.first_date).days + 1)
        )
        return {
            day: f"{day:%Y%m%d}-{self.name}{'-open' * (day == self.search_date)}"
            for day in days
        }


def build_window_urls(
    endpoints_df: DataFrame,
    period: Period,
    resources: Sequence[Resource],
    params_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per endpoint, resource and `window_date`, with its `run_id` and initial `api_url`.

    `params_df` holds extra query parameters per search: `slice_no`, `resource`, `param_name` and `param_value`. They
    are appended in name order, except that one sharing a generated parameter's name overrides all its generated values.
    """
    if params_df is None:
        params_df = literal_df(endpoints_df.sparkSession, [], SEARCH_PARAMETERS_SCHEMA)
    encoded_param = concat(
        _form_encode("param_name"), lit("="), _form_encode("param_value")
    )
    # The collected set stays small because a search's parameters must fit in a URL.
    extra_params_df = params_df.groupBy(*SEARCH_KEY).agg(
        sort_array(
            collect_set(struct("param_name", encoded_param.alias("text")))
        ).alias("extras")
    )

    def format_extra_params(*names: str, include: bool = True) -> Column:
        selected_params = F.filter(
            "extras", lambda param: param["param_name"].isin(*names) == include
        )
        return nullif(array_join(selected_params["text"], "&"), lit(""))

    window_date = col("window_date")
    page_size_param = format_string(
        f"{COUNT_PARAMETER}=%d", coalesce("page_size", lit(DEFAULT_PAGE_SIZE))
    )
    lower_bound = concat(lit(f"{SINCE_PARAMETER}=ge"), window_date.cast("string"))
    upper_bound = concat(
        lit(f"{SINCE_PARAMETER}=lt"), date_add(window_date, 1).cast("string")
    )
    bounds = concat_ws(
        "&",
        lower_bound,
        when(window_date.cast("string") != period.search_date.isoformat(), upper_bound),
    )
    query = concat_ws(
        "&",
        coalesce(format_extra_params(COUNT_PARAMETER), page_size_param),
        coalesce(format_extra_params(SINCE_PARAMETER), bounds),
        format_extra_params(COUNT_PARAMETER, SINCE_PARAMETER, include=False),
    )
    return (
        with_resources(
            endpoints_df.select("slice_no", "base_url", "page_size"), resources
        )
        .join(extra_params_df, list(SEARCH_KEY), "left")
        .select(
            "*",
            posexplode(lit(list(period.run_ids().values()))).alias("days", "run_id"),
        )
        .withColumn(
            "window_date",
            date_add(lit(period.first_date.isoformat()).cast("date"), "days"),
        )
        .select(*FETCH_KEY, "window_date", build_search_url(query).alias("api_url"))
    )


def _form_encode(column_name: str) -> Column:
    """URL-encode everything except letters, digits and `_.-~`. Spark keeps `*` and escapes `~`, so both are corrected."""
    return replace(
        replace(url_encode(column_name), lit("*"), lit("%2A")), lit("%7E"), lit("~")
    )
