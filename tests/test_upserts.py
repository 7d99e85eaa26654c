"""Tests for the streaming upsert table (one row per key): contents, bucket pruning and writes."""

import random
from math import log2
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.operators.frames import literal_df
from chartlake.sources.stored import TableWrite
from chartlake.streaming.upserts import (
    COMPACTION_THRESHOLD,
    UpsertTable,
    _due_to_combine,
)

ROWS = "id string, value int"


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path / "table"), ["id"], ROWS, rows_per_bucket=8)


def make_key_value_df(spark, values_by_key: dict):
    return literal_df(
        spark,
        ({"id": key, "value": value} for key, value in values_by_key.items()),
        ROWS,
    )


def put(table: UpsertTable, values_by_key: dict) -> TableWrite:
    return table.upsert(
        make_key_value_df(table.spark, values_by_key), len(values_by_key)
    )


def test_upserts_match_dict_update_semantics(spark, table):
    rng = random.Random(0)
    keys = [None, "", "01", *map(str, range(40))]
    expected = {}
    assert (
        table.read().isEmpty()
        and table.rows_for(make_key_value_df(spark, {"1": 0})).isEmpty()
    )
    for step, batch_size in enumerate([0, 20, 1, 9, 0, 3, 12, 2, 5, 4]):
        updates = dict.fromkeys(rng.sample(keys, batch_size), step)
        put(table, updates)
        expected |= updates
    reopened = UpsertTable(spark, table.path, ["id"], ROWS)
    rows = reopened.read().collect()
    assert dict(rows) == expected and len(rows) == len(expected)
    assert (
        len(reopened.folders()) == 2
        and len(reopened.unused_folders()) == COMPACTION_THRESHOLD
    )
    subset = dict(list(expected.items())[::9]) | updates
    assert (
        subset.items()
        <= dict(reopened.rows_for(make_key_value_df(spark, subset)).collect()).items()
        <= expected.items()
    )


def test_small_batch_reads_one_bucket_and_writes_only_upserted_rows(spark, table):
    put(table, dict.fromkeys(map(str, range(60)), 0))
    # Corrupt the other buckets so that reading any of them fails.
    files = Path(table.path).rglob("*.parquet")
    other_bucket_files = [
        path
        for path in files
        if "7" not in pq.ParquetFile(path).read()["id"].to_pylist()
    ]
    for path in other_bucket_files:
        path.write_bytes(bytes(path.stat().st_size))
    assert len(other_bucket_files) == 7 and dict(
        table.rows_for(make_key_value_df(spark, {"7": None})).collect()
    ) == {"7": 0}
    assert put(table, {"7": 1}).counts["rows"] == 1
    assert dict(table.rows_for(make_key_value_df(spark, {"7": None})).collect()) == {
        "7": 1
    }


def test_uncommitted_write_leaves_table_unchanged(table, monkeypatch):
    put(table, {"a": 1, None: 1})
    with monkeypatch.context() as patch:
        patch.setattr(table, "commit", lambda *args, **kwargs: None)
        put(table, {"a": 2})
    put(table, {None: 3})
    assert dict(table.read().collect()) == {"a": 1, None: 3}


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=40))
def test_compaction_bounds_active_writes_and_write_amplification(size_pattern):
    batch_sizes = size_pattern * 25
    active_writes = []
    rows_written = 0
    for write_number, batch_size in enumerate(batch_sizes):
        to_compact = _due_to_combine(active_writes)
        row_count = batch_size + sum(write.counts["rows"] for write in to_compact)
        active_writes = [
            TableWrite(write_number, None, counts={"rows": row_count}),
            *active_writes[len(to_compact) :],
        ]
        rows_written = rows_written + row_count
        assert (
            len(active_writes) <= COMPACTION_THRESHOLD + log2(sum(batch_sizes) + 1) + 1
        )
    assert rows_written <= sum(batch_sizes) * (log2(sum(batch_sizes) + 1) + 1)
