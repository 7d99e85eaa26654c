"""Test physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array, spark_partition_id

from chartlake.operators.history import by_hash, merge
from chartlake.operators.records import clean_records
from chartlake.queries import analytics, bronze, gold, quality, raw, silver
from chartlake.reports import conditions, star
from chartlake.resources import PATIENT
from chartlake.sources.tables import read_table
from tests.helpers import values

FORBIDDEN_PLAN_PATTERN = (
    "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop|SinglePartition"
)


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        analytics.condition_pairs,
        analytics.condition_prevalence,
        analytics.observation_encounter_match,
        analytics.patient_timeline,
        bronze.flatten_observation,
        gold.patient_summary,
        quality.foreign_key_audit,
        raw.bundle_entries,
        silver.encounters_as_of_patient,
    ],
)
def test_plan_avoids_python_udfs_cartesian_products_and_single_partition(
    spark, folder, many_partitions, query
):
    # Ignore scalar subqueries: they use a single partition only to sum partial counts.
    plan = re.sub(
        r"(?m)^\s*:.*SinglePartition.*$", "", get_physical_plan(query(spark, folder))
    )
    assert not re.search(FORBIDDEN_PLAN_PATTERN, plan)


def test_large_table_plan_assigns_same_surrogate_keys_without_single_partition(
    spark, folder, many_partitions, configure
):
    small_table_result = values(gold.dim_condition_code(spark, folder))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    codes_df = gold.dim_condition_code(spark, folder)
    assert (
        not re.search(FORBIDDEN_PLAN_PATTERN, get_physical_plan(codes_df))
        and values(codes_df) == small_table_result
    )


def test_pages_and_documents_are_each_parsed_once(spark, folder):
    plan = get_physical_plan(
        bronze.flatten_observation(spark, folder).where("status = 'final'")
    )
    assert plan.count("from_json(") == 2
    assert "EqualTo(resource,Observation)" in plan


def test_deduplication_applies_partial_group_limit_before_single_shuffle(spark, folder):
    pre_shuffle_plans = get_physical_plan(gold.fact_observation(spark, folder)).split(
        "Exchange"
    )[1:]
    assert len(pre_shuffle_plans) == 1 and re.search(
        "WindowGroupLimit.*Partial", pre_shuffle_plans[0]
    )


def test_gold_does_not_read_documents_from_silver(spark, folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    assert "raw_json" not in get_physical_plan(
        star.dim_patient(read_table(spark, folder, "patient_history"))
    )


def test_multi_batch_merge_uses_two_shuffles(spark, folder):
    history_df = read_table(spark, folder, "patient_history")
    incoming_df = clean_records(read_table(spark, folder, "bronze_patient"))
    assert (
        get_physical_plan(
            merge(
                history_df,
                incoming_df,
                by_hash(PATIENT),
                incoming_df.extraction_timestamp,
            )
        ).count("Exchange")
        == 2
    )


def test_code_pairs_for_skewed_patient_are_distributed_across_partitions(spark):
    patient_codes_df = spark.range(1500).selectExpr(
        "'ward' AS patient_id", "string(id) AS code"
    )
    code_set_df = patient_codes_df.agg(
        sort_array(collect_list("code")).alias("codes"), lit(1).alias("patients")
    )
    assert (
        conditions.generate_block_pairs(code_set_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 8
    )
    pairs_df = conditions.compute_co_occurrence(
        patient_codes_df.select("patient_id").distinct(), patient_codes_df
    )
    assert tuple(pairs_df.selectExpr("count(*)", "max(both_patients)").first()) == (
        1500 * 1499 // 2,
        1,
    )
