"""Tests for reading and importing nested Parquet directories written by other tools."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlake.plans.bronze import import_parquet_tree
from chartlake.resources import PATIENT
from chartlake.sources.tables import make_folder_table_finder, read_table
from chartlake.sources.trees import read_parquet_tree
from tests.helpers import day, collect_as_dicts, values


def put(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_reads_files_recursively_and_merges_schemas(spark, tmp_path):
    root = tmp_path / "run [1] 50%" / "visits.parquet"
    put(root / "a.parquet", id=[1, 1])
    put(root / "2025/b.parquet", ward=["north"], id=[2])
    put(root / "2025/03/01/no suffix {3}", id=[3], bed=[7])
    put(root / "_temporary/unfinished.parquet", id=[4])
    (root / "2025/notes.txt").write_text("not a table")
    expected = [(1, None, None), (1, None, None), (2, "north", None), (3, None, 7)]
    for df in (
        make_folder_table_finder(spark, str(root.parent))("visits"),
        read_table(spark, str(root.parent), "visits"),
    ):
        assert values(df, "id", "ward", "bed") == expected
    assert values(read_parquet_tree(spark, str(root / "2025/03"))) == [(3, 7)]
    assert values(read_parquet_tree(spark, str(root / "2025/b.parquet"), "id int")) == [
        (2, "north")
    ]


@pytest.mark.parametrize("name", ["missing", "empty"])
def test_missing_or_empty_directory_returns_empty_table_with_declared_schema(
    spark, store, tmp_path, name
):
    (tmp_path / "empty/2025").mkdir(parents=True)
    df = read_parquet_tree(spark, str(tmp_path / name), "id int, ward string")
    assert df.isEmpty() and df.dtypes == [("id", "int"), ("ward", "string")]
    assert import_parquet_tree(store.bronze(PATIENT), str(tmp_path / name)) == 0
    assert tuple(store.find("bronze_patient").columns[:15]) == PATIENT.flat_columns


def test_reads_hive_partition_columns_from_mixed_directory_layout(spark, tmp_path):
    root = tmp_path / "above=root"
    put(root / "a.parquet", id=[1])
    put(root / "old/ward=a%2Fb+c é/bed=07/b.parquet", id=[2])
    put(root / "bed=__HIVE_DEFAULT_PARTITION__/ward=01/c.parquet", id=[3])
    put(root / "ward=folder/d.parquet", id=[4], ward=["own"])
    assert values(read_parquet_tree(spark, str(root), "id long, bed int")) == [
        (1, None, None),
        (2, 7, "a/b+c é"),
        (3, None, "01"),
        (4, None, "own"),
    ]


def test_imports_files_with_conflicting_column_types(spark, store, tmp_path):
    root = tmp_path / "tree"
    timestamps = ["2025-01-02T05:30:00.000000+05:30", "2025-01-03 00:00:00"]
    put(
        root / "1.parquet",
        resource_id=["a", "b"],
        phone=[None, None],
        saved_timestamp=timestamps,
        beds=[1, 2],
    )
    put(
        root / "2.parquet",
        resource_id=["c"],
        phone=["007"],
        active=[True],
        saved_timestamp=[day(3)],
        beds=[2.5],
    )
    put(
        root / "3.parquet",
        resource_id=["d"],
        active=[None],
        saved_timestamp=[day(4).replace(tzinfo=None)],
    )
    assert import_parquet_tree(store.bronze(PATIENT), str(root)) == 4
    assert values(
        store.find("bronze_patient"),
        "resource_id",
        "phone",
        "active",
        "saved_timestamp",
        "beds",
    ) == [
        ("a", None, None, day(1), 1),
        ("b", None, None, day(2), 2),
        ("c", "007", True, day(3), 2.5),
        ("d", None, None, day(4), None),
    ]
    with pytest.raises(ValueError, match="already"):
        import_parquet_tree(store.bronze(PATIENT), str(root))


def test_import_fails_on_invalid_timestamp_or_corrupt_file(store, tmp_path):
    put(tmp_path / "times/a.parquet", saved_timestamp=["yesterday"])
    put(tmp_path / "cut/a.parquet", resource_id=["a"])
    # Truncate the file to simulate an interrupted copy.
    (tmp_path / "cut/b.parquet").write_bytes(
        (tmp_path / "cut/a.parquet").read_bytes()[:-9]
    )
    for folder, expected_error in (
        ("times", "no time: yesterday"),
        ("cut", "b.parquet"),
    ):
        with pytest.raises(Exception, match=expected_error):
            import_parquet_tree(store.bronze(PATIENT), str(tmp_path / folder))
    assert store.find("bronze_patient") is None


def test_struct_schema_evolves_across_files_and_appends(spark, store, tmp_path):
    put(
        tmp_path / "tree/a.parquet",
        resource_id=["a"],
        place=[{"ward": "north"}],
        stays=[[{"nights": 1}]],
    )
    put(
        tmp_path / "tree/2025/b.parquet",
        resource_id=["b"],
        place=[{"bed": 7, "ward": "south"}],
    )
    table = store.bronze(PATIENT)
    import_parquet_tree(table, str(tmp_path / "tree"))
    table.write(
        spark.sql(
            "SELECT 'c' resource_id, struct(2 AS floor) place, array(struct(true AS planned)) stays"
        )
    )
    assert collect_as_dicts(
        table.read().orderBy("resource_id").select("place", "stays")
    ) == [
        {
            "place": {"ward": "north", "bed": None, "floor": None},
            "stays": [{"nights": 1, "planned": None}],
        },
        {"place": {"ward": "south", "bed": 7, "floor": None}, "stays": None},
        {
            "place": {"ward": None, "bed": None, "floor": 2},
            "stays": [{"nights": None, "planned": True}],
        },
    ]
    with pytest.raises(ValueError, match="place.bed is bigint"):
        table.write(spark.sql("SELECT struct('7' AS bed) AS place"))
