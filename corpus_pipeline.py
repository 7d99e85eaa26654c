"""Build a training mix from raw documents: `python corpus_pipeline.py FOLDER OUTPUT`.

The folder contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`) and `benchmark.parquet`.
Each stage processes the full output of the previous stage. Every stage handles nulls in any column, duplicate rows
and empty input, and processes texts of any length without truncation. Extra columns pass through, except that the last
stage overwrites an existing `copy_no` column.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from chartlake.llm.contamination import drop_contaminated
from chartlake.llm.corpus import pack_rows, unpack_rows
from chartlake.llm.language import filter_identified, fit_language_filters
from chartlake.llm.line_templates import TemplateTreeConfig, drop_template_lines
from chartlake.llm.mixing import round_robin_weights, mix_documents
from chartlake.llm.near_duplicates import drop_near_duplicates
from chartlake.llm.queries import WEIGHT_CYCLE
from chartlake.session import as_scratch_table, build_session
from chartlake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled documents."""
    return filter_identified(docs, fit_language_filters(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring template lines and any documents left blank as a result. Recompute `n_chars` for changed texts.

    Lines of heavily duplicated documents are preserved so that deduplication can keep one intact copy.
    """
    cleaned_df = drop_template_lines(
        pack_rows(docs, text=col("text")), TemplateTreeConfig(copy_share=0.75)
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(
        cleaned_df.filter(r"n_dropped = 0 OR text RLIKE r'\S'"),
        text=col("text"),
        n_chars=n_chars,
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one document with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or hold all of a shorter one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights; `copy_no` numbers the copies."""
    return mix_documents(docs, round_robin_weights(docs, WEIGHT_CYCLE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, as_scratch_table(docs) if stage_index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
