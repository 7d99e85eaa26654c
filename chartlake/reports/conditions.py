"""Diagnosis reports built from the current conditions and patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, expr, sort_array

from chartlake.operators.frames import lookup_join, row_count
from chartlake.reports.star import CODE_COLUMNS, dim_condition_code
from chartlake.session import materialize

# Block size for pairing a patient's codes. Each block pair explodes to at most CODES_PER_BLOCK ** 2 rows.
CODES_PER_BLOCK = 128


def with_code_key(conditions: DataFrame) -> DataFrame:
    """Return each condition with its surrogate key from the code dimension.

    `code_matches` is the number of dimension rows that share the condition's code, which is the fan-out
    of a join on `code` alone.
    """
    conditions = materialize(
        conditions.selectExpr(
            "resource_id AS condition_id", "patient_id", *CODE_COLUMNS
        )
    )
    dim_df = dim_condition_code(conditions)
    code_counts_df = dim_df.groupBy("code").agg(count("*").alias("code_matches"))
    lookup_df = lookup_join(dim_df, code_counts_df, ["code"])
    joined_df = lookup_join(conditions, lookup_df, CODE_COLUMNS, "left").fillna(
        0, "code_matches"
    )
    return joined_df.select(
        "condition_id", "patient_id", "code", "condition_code_sk", "code_matches"
    )


def compute_prevalence(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute condition counts, patient counts and active prevalence among all patients per code system and code.

    Uses the most frequent display, breaking ties by lowest value. `patients` must have one row per `patient_id`.
    """
    code_keys = ["code_system", "code"]
    counts_df = (
        lookup_join(
            conditions.filter("code IS NOT NULL"),
            patients.select("patient_id"),
            ["patient_id"],
            "left_semi",
        )
        .groupingSets(
            [[*code_keys, "patient_id"], [*code_keys, "code_display"]],
            *code_keys,
            "patient_id",
            "code_display",
        )
        .agg(
            count("*").alias("conditions"),
            bool_or(col("clinical_status") == "active").alias("active"),
        )
    )
    display_mode_expr = "min_by(code_display, struct(-conditions, code_display)) FILTER (WHERE code_display IS NOT NULL)"
    code_stats_df = counts_df.groupBy(*code_keys).agg(
        expr(display_mode_expr).alias("code_display"),
        expr(
            "sum(conditions) FILTER (WHERE patient_id IS NOT NULL) AS condition_count"
        ),
        count("patient_id").alias("patient_count"),
        expr("count_if(patient_id IS NOT NULL AND active) AS active_patients"),
    )
    return code_stats_df.withColumn(
        "prevalence", col("active_patients") / row_count(patients)
    )


def compute_co_occurrence(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the patient count and lift for each pair of codes that co-occur in at least one patient.

    Patients with identical code sets are aggregated first. Each set is split into blocks, and the block pairs
    are repartitioned before being exploded into code pairs, so a patient with thousands of codes does not
    cause a straggler task. Set size is bounded by the number of distinct codes, not the number of conditions.
    """
    patient_codes_df = conditions.filter("code != ''").select("patient_id", "code")
    code_sets_df = materialize(
        patient_codes_df.groupBy("patient_id")
        .agg(sort_array(collect_set("code")).alias("codes"))
        .join(patients, "patient_id", "left_semi")
        .groupBy("codes")
        .agg(count("*").alias("patients"))
    )
    pairs_df = (
        generate_block_pairs(code_sets_df)
        .selectExpr("explode(lower) AS code_a", "upper", "patients")
        .selectExpr("code_a", "explode(upper) AS code_b", "patients")
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("patients").alias("both_patients"))
    )
    code_counts_df = (
        code_sets_df.selectExpr("explode(codes) AS code", "patients")
        .groupBy("code")
        .agg(F.sum("patients"))
    )
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            code_counts_df.toDF(f"code_{side}", f"patients_{side}"),
            [f"code_{side}"],
        )
    lift = (
        expr("double(both_patients)")
        * row_count(patients)
        / expr("double(patients_a) * patients_b")
    )
    return pairs_df.withColumn("lift", lift)


def generate_block_pairs(code_sets_df: DataFrame) -> DataFrame:
    """Pair each block of the sorted `codes` (`lower`) with itself and every later block (`upper`), then repartition."""
    block_size = CODES_PER_BLOCK
    pairs_df = (
        code_sets_df.withColumn(
            "first", expr(f"explode(sequence(1, size(codes), {block_size}))")
        )
        .withColumn(
            "second", expr(f"explode(sequence(first, size(codes), {block_size}))")
        )
        .selectExpr(
            f"slice(codes, first, {block_size}) AS lower",
            f"slice(codes, second, {block_size}) AS upper",
            "patients",
        )
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small until they are exploded.
    return pairs_df.repartition(
        int(code_sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "lower",
        "upper",
    )
