"""Compare each query that has an exact result with its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartlake.queries import sql
from chartlake.queries.__main__ import discover_queries, main
from tests.helpers import assert_matches_sql

STATEMENTS = sql.load_statements()
QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, table_folders):
    """Run the selected comparisons concurrently, since one query on tables this small leaves most cores idle."""

    def compare(name: str, tables: str) -> None:
        folder = table_folders[tables]
        assert_matches_sql(
            QUERIES[name](spark.newSession(), str(folder)), STATEMENTS[name], folder
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()


def test_cli_lists_every_query_with_description(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(
        description.endswith(".") for description in descriptions.values()
    )
