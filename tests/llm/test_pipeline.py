from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("benchmark item", 20)
CLEAN_TEXTS = {
    doc_id: "\n".join(generate_text((doc_id, line_no), 40) for line_no in range(3))
    for doc_id in range(40)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        (doc_id, f"{text}\nVisitor number {doc_id} says hello")
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    texts += [(100 + i, replace_random_words(CLEAN_TEXTS[0], i, 1)) for i in range(12)]
    texts += [
        (200, CLEAN_TEXTS[1]),
        (300, f"{generate_text(300, 50)} {BENCHMARK_ITEM}"),
        (400, "ξψζ ωθφ " * 20),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, texts).selectExpr(
        "doc_id",
        "text",
        "if(doc_id IN (400, 9005), NULL, lang) AS lang",
        "if(doc_id % 2 = 0, source, NULL) AS source",
        "n_chars",
        "'replaced' AS copy_no",
    )
    path = tmp_path_factory.mktemp("corpus")
    with_clashing_columns(docs).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, folder, tmp_path
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == {
        "language_id": {400, 9001, 9002, 9003, 9004, 9005, None},
        "line_dedup": set(),
        "near_dedup": {*range(100, 112), 200, 9007},
        "decontamination": {300},
    }
    clean_rows = docs.filter("doc_id < 100").collect()
    assert {row.doc_id: row.text for row in clean_rows} == CLEAN_TEXTS and all(
        row.n_chars == len(row.text) for row in clean_rows
    )

    mixed = corpus_pipeline.run(spark, folder).collect()
    assert Counter(mixed) == Counter(
        corpus_pipeline.mix_sources(spark, docs, folder).collect()
    )
    assert {row.copy_no for row in mixed} == {1, 2} and all(
        map(has_clashing_columns, mixed)
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_table_and_null_rows(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).count() == 0
    output_count = stage(
        spark, make_documents_df(spark, [(None, None)], lang=None, source=None), folder
    ).count()
    assert output_count == (
        stage not in (corpus_pipeline.keep_known_languages, corpus_pipeline.mix_sources)
    )
