from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from chartlake.llm.mixing import MixConfig, round_robin_weights, mix_documents, plan_mix
from chartlake.llm.queries import source_mix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_clashing_columns,
    with_clashing_columns,
)


def make_sized_documents(spark, sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_near_targets(rows):
    for group in group_by_source(rows).values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2 + 0.01
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)


def test_redistributes_excess_quota_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_documents(
        spark, {"Z": [10], "a": [10] * 20, "b": [10] * 10, "é": [0], None: [10] * 29}
    )
    weights = round_robin_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    rows = plan_mix(docs, weights).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"Z": 20, "a": 340, "b": 200, "é": 0, None: 340}
    )
    assert_near_targets(rows)


@pytest.mark.parametrize("unit", ["words", "documents"])
def test_samples_documents_with_lowest_pareto_ranks(spark, many_partitions, unit):
    docs = make_sized_documents(spark, {"hot": [1 + i * 37 % 900 for i in range(1500)]})
    hash_bits = shiftrightunsigned(xxhash64(lit(5), "source", "doc_id", "text"), 12)
    draws = dict(docs.select("doc_id", (hash_bits + 0.5) / 2**52).collect())
    rows = plan_mix(
        docs,
        round_robin_weights(docs, [1]),
        MixConfig(budget=1.3, quota_in=unit, seed=5),
    ).collect()
    rows.sort(
        key=lambda row: draws[row.doc_id]
        / (1 - draws[row.doc_id])
        / (row.inclusion / (1 - row.inclusion))
    )
    n_sampled = sum(row.copies == 2 for row in rows)
    assert [row.copies for row in rows] == [2] * n_sampled + [1] * (1500 - n_sampled)
    assert (
        min(rows, key=lambda row: row.size).inclusion
        < 0.2
        < 0.3
        < max(rows, key=lambda row: row.size).inclusion
    )
    if unit == "words":
        assert_near_targets(rows)
    else:
        assert n_sampled == round(sum(row.inclusion for row in rows))


def test_mix_of_edge_case_rows_matches_plan_after_repartitioning(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, source=None).union(
            make_documents_df(spark, [(1, "a b c")])
        )
    )
    weights = round_robin_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights).collect()
    assert Counter(row.size for row in plan) == {
        0: 4,
        2: 1,
        3: 1,
        4: 1,
        40: 5,
        60_000: 1,
    }
    mixed = mix_documents(docs.repartition(5), weights).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert all(row.copy_no in (1, 2) and has_clashing_columns(row) for row in mixed)


def test_source_with_null_or_missing_weight_is_not_sampled(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", None)], "source string, weight double"
    )
    rows = plan_mix(
        make_sized_documents(spark, {"a": [5], "b": [5], "c": [5]}), weights
    ).collect()
    assert {row.source: row.taken for row in rows} == {"a": 10, "b": 0, "c": 0}


def test_sample_mix_meets_budget(spark, data_dir):
    rows = source_mix(spark, str(data_dir / "sf0.01")).collect()
    assert sum(
        group[0].target for group in group_by_source(rows).values()
    ) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert_near_targets(rows)
