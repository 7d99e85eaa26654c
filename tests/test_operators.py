"""The operators that split hot keys, each against a plain loop over rows in which one key holds half."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from chartlake.operators.frames import (
    literal_df,
    lookup_join,
    split_by_bloom_filter,
    union_all,
)
from chartlake.operators.graphs import connected_components, resolve_chains, traverse
from chartlake.operators.intervals import match_intervals
from chartlake.operators.ordering import scan, top_n_per_group
from tests.helpers import day, collect_as_dicts, values


def generate_skewed_key(generator: random.Random) -> str | None:
    return (
        "hot"
        if generator.random() < 0.5
        else generator.choice([None, "", *"abcdefgxyz"])
    )


@pytest.fixture
def skewed_rows() -> list[dict]:
    generator = random.Random(1)
    return [
        {
            "key": generate_skewed_key(generator),
            "at": generator.choice([None, 1, 2, 3]),
            "id": number,
        }
        | {"rare": number if generator.random() < 0.01 else None}
        for number in range(600)
    ]


SKEWED_SCHEMA = "key string, at int, id int, rare int"


@pytest.mark.parametrize("group", [["key"], []])
def test_scan_equals_a_loop(spark, many_partitions, skewed_rows, group):
    scanned = scan(
        literal_df(spark, skewed_rows, SKEWED_SCHEMA),
        group,
        ["at", "id"],
        sums={"number": lit(1), "total": col("rare")},
        previous={"before": col("rare")},
        following={"after": col("rare")},
    )

    def group_of(row: dict) -> str:
        return repr([row[name] for name in group])

    expected = []
    for _, members in groupby(
        sorted(skewed_rows, key=lambda row: (group_of(row), row["at"] or 0, row["id"])),
        group_of,
    ):
        members = list(members)
        for place, row in enumerate(members):
            before = [
                other["rare"] for other in members[:place] if other["rare"] is not None
            ]
            after = [
                other["rare"]
                for other in members[place + 1 :]
                if other["rare"] is not None
            ]
            expected.append(
                (
                    row["id"],
                    place + 1,
                    sum(before) + (row["rare"] or 0),
                    ([None] + before)[-1],
                    (after + [None])[0],
                )
            )
    assert values(scanned, "id", "number", "total", "before", "after") == sorted(
        expected
    )


def test_scan_spreads_one_group_over_tasks(spark, many_partitions):
    numbered = scan(
        spark.range(4000).withColumn("key", lit("hot")),
        ["key"],
        ["id"],
        sums={"number": lit(1)},
    )
    per_task = numbered.groupBy(spark_partition_id()).agg(
        count("number").alias("rows"), F.max("number")
    )
    assert max(row["rows"] for row in collect_as_dicts(per_task)) <= 2000


def test_scan_gives_the_same_numbers_after_losing_all_shuffle_output(
    spark, many_partitions
):
    rows = spark.range(4000).selectExpr("id % 2 AS key", "id").distinct()
    numbered = scan(rows, ["key"], ["id"], sums={"number": lit(1)})
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        assert sorted((row.id, row.number) for row in numbered.collect()) == [
            (n, n // 2 + 1) for n in range(4000)
        ]
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())


def test_top_of_group(spark, skewed_rows):
    tops = top_n_per_group(
        literal_df(spark, skewed_rows, SKEWED_SCHEMA),
        ["key"],
        col("id"),
        3,
        greatest=True,
        sums={"rows": lit(1)},
    )
    for row in collect_as_dicts(tops):
        ids = [other["id"] for other in skewed_rows if other["key"] == row["key"]]
        assert (row["top"], row["rows"]) == (ids[:-4:-1], len(ids))


@pytest.mark.parametrize(
    ("end_included", "pick", "top_level"), [(True, min, 1), (False, max, 12)]
)
def test_interval_matching_equals_trying_every_interval(
    spark, many_partitions, end_included, pick, top_level
):
    generator = random.Random(2)

    def time():
        return None if generator.random() < 0.05 else day(generator.randrange(60))

    points = [
        {"id": number, "key": generate_skewed_key(generator), "at": time()}
        for number in range(400)
    ]
    intervals = [
        {
            "name": number,
            "key": generate_skewed_key(generator),
            "start": time(),
            "end": time(),
        }
        for number in range(200)
    ]
    points, intervals = points + points[:9], intervals + intervals[:20]

    def covers(interval: dict, point: dict) -> bool:
        if (
            None in (point["key"], point["at"], interval["start"])
            or point["key"] != interval["key"]
        ):
            return False
        end = interval["end"] or day(999)
        return interval["start"] <= point["at"] and (
            point["at"] <= end if end_included else point["at"] < end
        )

    matched = match_intervals(
        literal_df(spark, points, "id int, key string, at timestamp"),
        literal_df(
            spark, intervals, "name int, key string, start timestamp, end timestamp"
        ),
        "key",
        at="at",
        start="start",
        end="end",
        end_included=end_included,
        candidate=col("name"),
        pick=getattr(F, pick.__name__),
        top_level=top_level,
    )
    covering = {
        point["id"]: [each["name"] for each in intervals if covers(each, point)]
        for point in points
    }
    ids = sorted(point["id"] for point in points)
    assert values(matched, "id", "candidate_count", "match") == [
        (each, len(covering[each]), pick(covering[each], default=None)) for each in ids
    ]


@pytest.fixture
def successors() -> dict[int, int]:
    """A long chain, a loop with a tail, a self-link, a hub, and random links."""
    generator = random.Random(3)
    links = {node: node + 1 for node in range(40)} | {
        50: 51,
        51: 52,
        52: 53,
        53: 51,
        60: 60,
    }
    return (
        links
        | dict.fromkeys(range(70, 90), 20)
        | {node: generator.randrange(100, 170) for node in range(100, 160)}
    )


def trace_path(node: int, successors: dict[int, int]) -> list[int]:
    path = [node]
    while path[-1] in successors and successors[path[-1]] not in path:
        path.append(successors[path[-1]])
    return path


def make_edges_df(spark, successors: dict[int, int]):
    return literal_df(
        spark,
        ({"node": a, "successor": b} for a, b in successors.items()),
        "node int, successor int",
    )


@pytest.mark.parametrize("max_steps", [None, 0, 1, 4])
def test_walk(spark, successors, max_steps):
    origins = [0, 33, 50, 60, 70, 99, *range(100, 120)]
    starts = literal_df(
        spark, ({"who": node, "node": node} for node in origins), "who int, node int"
    )
    end = None if max_steps is None else max_steps + 1
    expected = [
        (who, step, node)
        for who in origins
        for step, node in enumerate(trace_path(who, successors)[:end])
    ]
    assert (
        values(
            traverse(starts, make_edges_df(spark, successors), ["who"], max_steps),
            "who",
            "step",
            "node",
        )
        == expected
    )


def test_follow_to_end(spark, successors):
    paths = {node: trace_path(node, successors) for node in sorted(successors)}
    expected = [
        (
            (node, None, None)
            if path[-1] in successors
            else (node, path[-1], len(path) - 1)
        )
        for node, path in paths.items()
    ]
    assert (
        values(resolve_chains(make_edges_df(spark, successors)), "node", "last", "hops")
        == expected
    )


def test_connected_components(spark, successors):
    names = random.Random(4).sample(range(1000), 200)
    edges = [(names[a], names[b]) for a, b in successors.items()]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        joined = groups[a] | groups[b]
        groups |= dict.fromkeys(joined, joined)
    found = connected_components(
        literal_df(spark, ({"a": a, "b": b} for a, b in edges), "a int, b int")
    )
    assert values(found, "node", "root") == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def test_size_estimates_do_not_grow_from_pass_to_pass(spark, successors):
    links = make_edges_df(spark, successors)
    start = spark.sql("SELECT 0 AS who, 0 AS node")
    for result in (
        traverse(start, links, ["who"]),
        resolve_chains(links),
        connected_components(links.toDF("a", "b")),
    ):
        assert (
            int(str(result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            < 1_000_000
        )


def test_lookup_lets_adaptive_execution_split_a_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, 60000, 1, 6).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined = (
        lookup_join(facts, facts.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(joined.collect()) == 20000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("words", "most_false_matches"), [(2**22, 0), (64, 100), (1, 2000)]
)
def test_splitting_by_keys_loses_no_row_and_no_match(spark, words, most_false_matches):
    keys = spark.range(0, 2000, 10).selectExpr("int(nullif(id, 0)) AS id")
    rows = spark.range(2000).selectExpr("nullif(id, 0) AS id")
    candidates, others = (
        values(part, "id") for part in split_by_bloom_filter(rows, keys, ["id"], words)
    )
    assert len(set(candidates + others)) == len(candidates + others) == 2000
    assert (
        set(values(keys, "id")) <= set(candidates)
        and len(candidates) <= 200 + most_false_matches
    )


def test_union_matches_columns_by_name(spark):
    both = union_all(
        [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")]
    )
    assert values(both) == [(1, 2, None), (4, None, 3)]
