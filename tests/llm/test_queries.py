"""Test corpus queries against DuckDB and on empty tables, and check the physical plans of JVM-only queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chartlake.llm import queries, statements
from tests.helpers import assert_matches_sql
from tests.llm.samples import DOCUMENTS_SCHEMA

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
NATIVE_QUERIES = [
    queries.without_template_lines,
    queries.source_mix,
    queries.url_verdicts,
    queries.benchmark_overlap,
]
PYTHON_UDF_QUERIES = [
    queries.near_duplicate_documents,
    queries.token_length_histogram,
    queries.document_languages,
    queries.near_duplicate_vectors,
    queries.page_articles,
    queries.without_repeated_passages,
    queries.sentence_piece_round_trip,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, data_dir, monkeypatch, query
):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured_dfs.append(writer._df)
        or original_parquet(writer, path),
    )
    captured_dfs.append(query(spark, str(data_dir / "sf0.001")))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert len(captured_dfs) > 1 and not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", plans
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(
        query(spark, str(data_dir / "sf0.01")), statement, data_dir / "sf0.01"
    )
