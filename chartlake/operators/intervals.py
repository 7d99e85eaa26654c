"""Point-in-interval range join that avoids materializing every matching pair.

Joining on the key and filtering by time costs O(points * intervals) for a hot key. Instead, each key's
points are numbered in time order, so that an interval covers a contiguous index range. The range is split
into aligned blocks of size 1, 2, 4, ..., as in a segment tree. Intervals are aggregated per block, and
each point probes only the blocks that contain its index, one per level.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    least,
    lit,
    struct,
    unix_micros,
)

from chartlake.operators.frames import sum_or_zero, union_all
from chartlake.operators.ordering import scan

# Blocks of more than 2**TOP_LEVEL points are split into chunks of that size to avoid skewed join keys.
TOP_LEVEL = 12

_OPEN_END = 2**63 - 1


def match_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    *,
    at: str,
    start: str,
    end: str,
    end_included: bool,
    candidate: Column,
    pick: Callable[[str], Column] = F.max,
    top_level: int = TOP_LEVEL,
) -> DataFrame:
    """Return every point with the count of same-key intervals that contain it and the best match among them.

    An interval runs from `start` to `end`; a null end is unbounded. `candidate` is the value to return for
    an interval, and `pick` (`F.max` or `F.min`) selects among the candidates. Adds `candidate_count` and
    `match`, which are 0 and null if no interval matches or the point's key or timestamp is null.
    """
    numbered = _number_points(
        points, intervals, key, at, start, end, end_included, candidate
    )
    index_ranges = (
        numbered.filter("_span IS NOT NULL")
        .groupBy(key, "_span")
        .agg(
            expr("min(_number) + 1 AS _low"),
            expr("max(_number) + 1 AS _high"),
            expr("count(*) DIV 2 AS _count"),
        )
        .filter("_low < _high")
    )
    blocks = (
        _split_into_blocks(index_ranges)
        .groupBy(key, "_level", "_block")
        .agg(
            F.sum("_count").alias("_count"), pick("_span.candidate").alias("_candidate")
        )
        .withColumn(
            "_pieces", expr(f"shiftleft(1L, greatest(_level - {top_level}, 0))")
        )
        .withColumn(
            "_block",
            explode(expr("sequence(_block * _pieces, (_block + 1) * _pieces - 1)")),
        )
        .select(
            key,
            least("_level", lit(top_level)).alias("_level"),
            "_block",
            "_count",
            "_candidate",
        )
    )
    # Indexes start at 1, so no range includes block 0 and a point needs only as many levels as its index has bits.
    probes = (
        numbered.filter("_point IS NOT NULL")
        .withColumn(
            "_level",
            explode(expr(f"sequence(0, least(length(bin(_number)) - 1, {top_level}))")),
        )
        .selectExpr(
            key,
            "_number",
            "_level",
            "shiftright(_number, _level) AS _block",
            "if(_level = 0, _point, NULL) AS _point",
        )
    )
    # A sort-merge join redistributes a hot key's probes; a broadcast join would leave them in a few partitions.
    return (
        probes.join(blocks.hint("merge"), [key, "_level", "_block"], "left")
        .filter("_level = 0 OR _count IS NOT NULL")
        .groupBy(key, "_number")
        .agg(
            F.max("_point").alias("_point"),
            sum_or_zero("_count").alias("candidate_count"),
            pick("_candidate").alias("match"),
        )
        .select("_point.*", "candidate_count", "match")
    )


def _number_points(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    end_included: bool,
    candidate: Column,
) -> DataFrame:
    """Combine points and interval endpoints into one timeline per key, with a running point count in `_number`."""
    stop = coalesce(unix_micros(end) + int(end_included), lit(_OPEN_END))
    span = struct(
        unix_micros(start).alias("start"),
        stop.alias("stop"),
        candidate.alias("candidate"),
    )
    endpoints = (
        intervals.select(key, span.alias("_span"))
        .filter(f"{key} IS NOT NULL AND _span.start < _span.stop")
        .withColumn("_at", explode(array("_span.start", "_span.stop")))
    )
    events = union_all(
        [
            points.select(
                key, unix_micros(at).alias("_at"), struct("*").alias("_point")
            ),
            endpoints,
        ]
    )
    # On equal timestamps, endpoints sort before points because their `_point` is null.
    return scan(
        events,
        [key],
        ["_at", "_point", "_span"],
        sums={"_number": expr("if(_point IS NULL, 0, 1)")},
    )


def _split_into_blocks(index_ranges: DataFrame) -> DataFrame:
    """Split each index range [`_low`, `_high`) into the fewest aligned blocks, at most two per level."""
    # Of the blocks that fit at a level, only the first and last can lack the sibling needed to form a parent block.
    unpaired_blocks = expr(
        "array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 1, _high - 1, NULL))"
    )
    return (
        index_ranges.withColumn(
            "_level", explode(expr("sequence(0, length(bin(_high - _low)) - 1)"))
        )
        .withColumns(
            {
                "_low": expr("shiftright(_low - 1, _level) + 1"),
                "_high": expr("shiftright(_high, _level)"),
            }
        )
        .filter("_low < _high")
        .withColumn("_block", explode(unpaired_blocks))
        .filter("_block IS NOT NULL")
    )
