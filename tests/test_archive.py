import json
from pathlib import Path

import pyarrow as pa
import pytest

from chartlake.plans.bronze import append_bronze
from chartlake.plans.raw import land_pages
from chartlake.resources import PATIENT
from chartlake.sources.archive import (
    create_archive_session,
    register_archive_table,
    read_archive,
    write_archive,
)
from chartlake.sources.named_files import StagedWriter
from tests.helpers import bundle, day, document, make_page, make_pages_df, values


def read_all_files(root: Path) -> dict[str, bytes]:
    """Return the contents of all files under `root`, including hidden files, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_single_file_batches(folder: str, name: str) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {"folder": [folder], "name": [name], "content": [name.encode()]}
        )
    ]


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    root = tmp_path / "page archive"
    valid_pages = [
        make_page(
            "Patient", 0.000001, '{ "entry": [\n{"id": "é😀", "value": 7.10} ] }'
        ),
        make_page("Patient", 0.000001, bundle(), page_no=1, saved_timestamp=day(1)),
        make_page(
            "Condition",
            2,
            bundle(document("1")),
            run_id="a/b_p1 50%",
            slice_no=-7,
            page_no=12345,
        ),
    ]
    xml_page = make_page("Patient", 3, "<Bundle/>", format="xml")
    truncated_page = make_page("Patient", 4, '{"entry": [')
    for _ in range(2):
        assert (
            write_archive(
                make_pages_df(
                    spark, *valid_pages, *valid_pages, xml_page, truncated_page
                ),
                str(root),
            )
            == 4
        )

    files = sorted(path for path in root.rglob("*") if path.is_file())
    assert [(str(path.parent.relative_to(root)), path.suffix) for path in files] == [
        ("condition/2025/01/03", ".json"),
        ("patient/2025/01/01", ".json"),
        ("patient/2025/01/02", ".json"),
        ("patient/2025/01/04", ".xml"),
    ]
    assert files[-1].read_text() == "<Bundle/>"
    assert list(json.loads(files[0].read_text())) == [
        "api_url",
        "api_call_timestamp",
        "saved_timestamp",
        "bundle",
    ]
    assert values(read_archive(spark, str(root))) == values(
        make_pages_df(spark, *valid_pages)
    )


def test_reads_single_endpoint_archive_without_slice_in_filenames(spark, tmp_path):
    path = tmp_path / "observation/2025/01/01/bundle_20250101T000000Z_p0033.json"
    path.parent.mkdir(parents=True)
    path.write_text(
        json.dumps(
            {"api_url": "u", "saved_timestamp": day(0).isoformat(), "bundle": {}},
            indent=2,
        )
    )
    assert values(
        read_archive(spark, str(tmp_path)),
        "resource",
        "run_id",
        "slice_no",
        "page_no",
        "saved_timestamp",
    ) == [("Observation", "20250101T000000Z", 0, 33, day(0))]


def test_corrupt_file_does_not_fail_load(spark, store, tmp_path):
    root = tmp_path / "archive"
    write_archive(
        make_pages_df(
            spark,
            *(make_page("Patient", run, bundle(document(str(run)))) for run in (1, 2))
        ),
        str(root),
    )
    # Truncate the file to simulate an interrupted copy.
    next(root.rglob("bundle_run-1_*")).write_text('{"api_url": "htt')
    land_pages(store, read_archive(spark, str(root)))
    assert {
        batch.run_id: batch.bronze["rows"] for batch in append_bronze(store, PATIENT)
    } == {"run-1": 0, "run-2": 1}


def test_missing_archive_reads_as_empty(spark, tmp_path):
    assert read_archive(spark, str(tmp_path / "none")).isEmpty()
    assert (
        register_archive_table(spark, str(tmp_path / "none"))
        .filter("save_date > '2025-01-01'")
        .isEmpty()
    )


def test_failed_write_leaves_no_partial_output_and_retry_adds_no_duplicates(
    spark, tmp_path
):
    pages = [
        make_page("Patient", run, bundle(document(str(run)))) for run in (1, 1.5, 2, 3)
    ]
    write_archive(make_pages_df(spark, pages[0]), str(tmp_path))
    files_before = read_all_files(tmp_path)
    with pytest.raises(Exception, match="too long"):
        write_archive(
            make_pages_df(
                spark, *pages, make_page("Patient", 4, bundle(), run_id="z" * 300)
            ),
            str(tmp_path),
        )
    assert read_all_files(tmp_path) == files_before and [
        path.name for path in tmp_path.iterdir()
    ] == ["patient"]
    write_archive(make_pages_df(spark, *pages), str(tmp_path))
    assert (
        len(read_all_files(tmp_path)) == 4
        and files_before.items() <= read_all_files(tmp_path).items()
    )


def test_staged_files_stay_hidden_until_commit_despite_task_retries(tmp_path):
    writer = StagedWriter(tmp_path.as_uri())
    messages = [
        writer.write(make_single_file_batches("a/1", name)) for name in ("x", "x", "y")
    ]
    assert not (tmp_path / "a").exists()
    writer.commit(messages[1:])
    with pytest.raises(OSError):
        writer.write(make_single_file_batches("a/1", "from a straggler"))
    assert read_all_files(tmp_path) == {"a/1/x": b"x", "a/1/y": b"y"}


def test_failed_commit_rolls_back_moved_files(tmp_path):
    writer = StagedWriter(tmp_path.as_uri())
    messages = [
        writer.write(make_single_file_batches(folder, "x")) for folder in ("a/1", "a/2")
    ]
    (tmp_path / "a/2/x/in the way").mkdir(parents=True)
    with pytest.raises(OSError):
        writer.commit(messages)
    writer.abort(messages)
    assert read_all_files(tmp_path) == {}


def test_filter_on_resource_and_date_prunes_partitions(spark, tmp_path):
    root = str(tmp_path / "page archive")
    pages = [
        make_page(resource, run, bundle())
        for resource in ("Patient", "Encounter")
        for run in (0, 1, 1.5, 40)
    ]
    write_archive(make_pages_df(spark, *pages), root)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    baseline = files_discovered.getCount()
    archive_df = register_archive_table(spark, root)
    single_day_df = archive_df.filter(
        "resource = 'Patient' AND save_date = '2025-01-02'"
    )
    assert values(single_day_df.drop("save_date")) == values(
        make_pages_df(spark, *pages[1:3])
    )
    assert (
        files_discovered.getCount() - baseline == 2 * 2
    ), "two files, each listed for the JSON and for the XML reader"
    assert (
        single_day_df.union(archive_df.filter("month(save_date) = 2")).count() == 4
        and archive_df.count() == 8
    )

    xml_pages = (
        make_page("Patient", 1, body, format="xml", page_no=n)
        for n, body in enumerate(["<a>\n</a>", ""], 1)
    )
    write_archive(make_pages_df(spark, *xml_pages), root)
    xml_df = register_archive_table(spark, root).filter("format = 'xml'")
    assert values(xml_df, "page_no", "saved_timestamp", "body") == [
        (1, day(1), "<a>\n</a>"),
        (2, day(1), "\n"),
    ]


def test_archive_session_reads_same_pages_in_fewer_size_based_partitions(
    spark, tmp_path, configure
):
    def count_partitions(session) -> int:
        return (
            register_archive_table(session, str(tmp_path))
            .filter("format = 'json'")
            .rdd.getNumPartitions()
        )

    def write_pages(page_numbers: range) -> None:
        pages = [
            make_page("Patient", 1, bundle(document("1")), page_no=n, api_url=None)
            for n in page_numbers
        ]
        write_archive(
            make_pages_df(
                spark, *pages, *pages, make_page("Patient", 2, "", format="xml")
            ),
            str(tmp_path),
        )

    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    archive_session = create_archive_session(spark)
    archive_session.conf.set("spark.sql.files.minPartitionNum", "1")
    write_pages(range(60))
    assert (count_partitions(spark), count_partitions(archive_session)) == (60, 2)
    write_pages(range(60, 120))
    assert count_partitions(archive_session) == 4
    assert values(register_archive_table(archive_session, str(tmp_path))) == values(
        register_archive_table(spark, str(tmp_path))
    )
