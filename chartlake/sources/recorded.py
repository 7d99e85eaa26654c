"""Replay searches from a table of recorded responses, such as a gateway's request log."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, struct, when

from chartlake.operators.frames import lookup_join
from chartlake.operators.graphs import traverse
from chartlake.operators.pages import with_page_metadata
from chartlake.session import materialize
from chartlake.sources.paging import DEFAULT_ATTEMPTS, DEFAULT_BACKOFF_SECONDS
from chartlake.sources.searches import (
    SEARCH_KEY,
    Scan,
    SearchPlan,
    build_start_urls,
    wait_seconds,
)


@dataclass(frozen=True)
class RecordedSource:
    """Serves requests from `responses`, which has one row per URL and attempt.

    Each URL resolves to its first response, within `attempts` attempts, that has a status below 400 and either
    an XML content type or a well-formed JSON object as its body. Next links are traversed on a URL-only
    table; bodies are joined back once at the end. Retry backoff is calculated without sleeping.
    """

    responses: DataFrame
    attempts: int = DEFAULT_ATTEMPTS

    def scan(self, endpoints_df: DataFrame, plan: SearchPlan) -> Scan:
        return self._walk(
            build_start_urls(endpoints_df, plan), SEARCH_KEY, plan.max_pages
        )

    def follow(
        self, start_urls_df: DataFrame, key_cols: Sequence[str], max_attempts: int
    ) -> Scan:
        requests_df, responses_df = replace(self, attempts=max_attempts)._walk(
            start_urls_df, key_cols, None
        )
        return Scan(
            requests_df.withColumn(
                "wait_seconds", wait_seconds(max_attempts, DEFAULT_BACKOFF_SECONDS)
            ),
            responses_df,
        )

    def _walk(
        self, start_urls_df: DataFrame, key_cols: Sequence[str], max_pages: int | None
    ) -> Scan:
        urls_df = materialize(self._answer_per_url())
        edges_df = urls_df.selectExpr("node", "answer.next_url AS successor")
        visited_df = traverse(
            start_urls_df.withColumnRenamed("api_url", "node"),
            edges_df,
            key_cols,
            max_pages,
        )

        is_requested = lit(True) if max_pages is None else col("step") < max_pages
        state = (
            when(~is_requested, "pending")
            .when(col("answer").isNull(), "failed")
            .otherwise("answered")
        )
        masked_cols = {
            name: when(is_requested, col(name)) for name in ("answer", "requested_at")
        }
        requests_df = materialize(
            lookup_join(visited_df, urls_df, ["node"], "left")
            .withColumns({"state": state, **masked_cols})
            .selectExpr(
                *key_cols,
                "step AS page_no",
                "node AS api_url",
                "state",
                "requested_at",
                "answer.*"
            )
            .drop("next_url")
        )
        bodies_df = self.responses.selectExpr(
            "request_url AS api_url", "attempt", "body"
        )
        return Scan(requests_df, requests_df.join(bodies_df, ["api_url", "attempt"]))

    def _answer_per_url(self) -> DataFrame:
        page_format = when(lower("content_type").contains("xml"), "xml").otherwise(
            "json"
        )
        attempts_df = self.responses.filter(col("attempt").between(1, self.attempts))
        pages_df = with_page_metadata(
            attempts_df.withColumn(
                "format", when(col("http_status") < 400, page_format)
            )
        )
        response = struct(
            "attempt", "format", "entry_count", "responded_at", "next_url"
        )
        return pages_df.groupBy(col("request_url").alias("node")).agg(
            F.min(when(expr("readable OR format = 'xml'"), response)).alias("answer"),
            F.min("responded_at").alias("requested_at"),
        )
