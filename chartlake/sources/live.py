"""Run searches against live endpoints from the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.operators.frames import lookup_join, union_all
from chartlake.operators.pages import SINCE_PARAMETER
from chartlake.session import as_scratch_table
from chartlake.sources import paging
from chartlake.sources.searches import (
    SEARCH_KEY,
    Scan,
    SearchPlan,
    build_start_urls,
    wait_seconds,
)

cloudpickle.register_pickle_by_value(paging)

_REQUEST_SCHEMA = (
    "page_no int, api_url string, state string, requested_at timestamp, attempt int, format string, "
    "entry_count int, responded_at timestamp, error string, body string"
)


@dataclass(frozen=True)
class LiveSource:
    """Fetches pages over HTTP, one resource at a time. A failed endpoint is skipped for the remaining resources.

    Pagination is sequential, so a large search can only be parallelized by splitting it into time slices that are
    paginated independently. A page limit or a `_lastUpdated` parameter disables slicing.

    Attributes:
        time_slices: Number of slices to use when the server does not report a match count.
        max_tasks: Maximum concurrent requests. Defaults to one task per slice, so a retry repeats only that slice.
        records_per_slice: Target number of records per slice when the server reports a match count.
        max_slices: Maximum slices per search. Past this limit the slices grow larger; no records are dropped.
    """

    pager: paging.Paginator = paging.Paginator()
    time_slices: int = 4
    max_tasks: int | None = None
    records_per_slice: int = 10_000
    max_slices: int = 4096

    def scan(self, endpoints_df: DataFrame, plan: SearchPlan) -> Scan:
        request_dfs, healthy_df = [], endpoints_df
        for resource in plan.resources:
            resource_plan = replace(plan, resources=[resource])
            fetched_df = self._fetch(
                self._starts(healthy_df, resource_plan), plan.max_pages
            )
            skipped_df = build_start_urls(
                endpoints_df.join(healthy_df, "slice_no", "left_anti"), resource_plan
            )
            request_dfs += [
                fetched_df,
                skipped_df.withColumns({"page_no": lit(0), "state": lit("skipped")}),
            ]
            healthy_df = healthy_df.join(
                fetched_df.where("state = 'failed'"), "slice_no", "left_anti"
            )
        requests_df = _renumber_pages_across_slices(union_all(request_dfs))
        return Scan(requests_df.drop("body"), requests_df.where("state = 'answered'"))

    def follow(
        self, start_urls_df: DataFrame, key_cols: Sequence[str], max_attempts: int
    ) -> Scan:
        retrying_source = replace(
            self, pager=replace(self.pager, attempts=max_attempts)
        )
        requests_df = retrying_source._fetch(
            start_urls_df.select(*key_cols, "api_url"), None
        )
        with_backoff_df = requests_df.withColumn(
            "wait_seconds", wait_seconds(max_attempts, self.pager.backoff_seconds)
        )
        return Scan(
            with_backoff_df.drop("body"), requests_df.where("state = 'answered'")
        )

    def _starts(self, endpoints_df: DataFrame, plan: SearchPlan) -> DataFrame:
        """Build the start URL of each time slice for a single-resource plan."""
        if plan.max_pages is not None or SINCE_PARAMETER in plan.parameters:
            return build_start_urls(endpoints_df, plan)
        paginator = self.pager

        def fetch_match_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                match_counts = pa.array(
                    map(paginator.count_matches, batch["api_url"].to_pylist()),
                    pa.int64(),
                )
                yield pa.record_batch(
                    {"slice_no": batch["slice_no"], "matches": match_counts}
                )

        counts_df = self._ask(
            build_start_urls(endpoints_df, plan),
            fetch_match_counts,
            "slice_no bigint, matches bigint",
        )
        target_slices = coalesce(
            ceil(col("matches") / self.records_per_slice), lit(self.time_slices)
        )
        num_slices = least(greatest(target_slices, lit(1)), lit(self.max_slices))
        return build_start_urls(
            endpoints_df.join(counts_df, "slice_no"), plan, num_slices
        )

    def _fetch(self, start_urls_df: DataFrame, max_pages: int | None) -> DataFrame:
        schema = StructType(
            [
                *start_urls_df.drop("api_url").schema.toNullable(),
                *StructType.fromDDL(_REQUEST_SCHEMA),
            ]
        )
        paginator = self.pager
        arrow_schema = to_arrow_schema(schema)

        def fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start_row in batch.to_pylist():
                    for request in paginator.follow(start_row["api_url"], max_pages):
                        yield pa.RecordBatch.from_pylist(
                            [start_row | request], arrow_schema
                        )

        return self._ask(start_urls_df, fetch_pages, schema)

    def _ask(
        self, urls_df: DataFrame, fetch_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        """Distribute the URLs evenly across tasks and materialize the responses, as refetching is nondeterministic."""
        urls_df = as_scratch_table(urls_df)
        num_partitions = self.max_tasks or max(urls_df.count(), 1)
        # Range partitioning on a hash balances the partitions and spreads a large endpoint's slices across them.
        return as_scratch_table(
            urls_df.repartitionByRange(num_partitions, xxhash64("api_url")).mapInArrow(
                fetch_fn, schema
            )
        )


def _renumber_pages_across_slices(requests_df: DataFrame) -> DataFrame:
    """Renumber `page_no` consecutively across the time slices of each search."""
    slice_key = [*SEARCH_KEY, "time_slice"]
    page_offset = F.sum("count").over(
        Window.partitionBy(*SEARCH_KEY).orderBy("time_slice")
    ) - col("count")
    offsets_df = (
        requests_df.groupBy(*slice_key)
        .count()
        .select(*slice_key, page_offset.alias("earlier_pages"))
    )
    renumbered_df = lookup_join(requests_df, offsets_df, slice_key).withColumn(
        "page_no", expr("int(earlier_pages + page_no)")
    )
    return renumbered_df.drop("earlier_pages")
