"""Measurement reports built from the current observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
)

from chartlake.functions import clinical
from chartlake.functions.documents import JsonNode, with_json_fields
from chartlake.functions.text import number
from chartlake.functions.times import instant, utc_date
from chartlake.operators.frames import lookup_join
from chartlake.operators.ordering import scan, top_n_per_group
from chartlake.session import materialize

# Accuracy for `percentile_approx`. The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_quantity_observations(observations: DataFrame) -> DataFrame:
    """Return Quantity observations with `observation_id` and the nullable `value_num` and `observed_at` columns."""
    return (
        observations.filter("value_type = 'Quantity'")
        .withColumnRenamed("resource_id", "observation_id")
        .withColumns(
            {"value_num": number("value"), "observed_at": instant("effective_datetime")}
        )
    )


def flag_against_reference_range(observations: DataFrame) -> DataFrame:
    """Extract each Quantity observation's category and first reference range from its JSON, and flag its value.

    The flag is low, high or normal, or null if the numeric value or both bounds are missing. Bounds are inclusive.
    """
    extractors = {
        "category_code": lambda doc: clinical.concept_code(doc.at("category[0]")),
        "range_low": lambda doc: doc.text_or_number("referenceRange[0].low.value"),
        "range_high": lambda doc: doc.text_or_number("referenceRange[0].high.value"),
    }
    flag_expr = """CASE WHEN value_num < range_low THEN 'low' WHEN value_num > range_high THEN 'high'
        WHEN value_num >= range_low OR value_num <= range_high THEN 'normal' END"""
    return (
        with_json_fields(filter_quantity_observations(observations), extractors)
        .select(
            "observation_id",
            "patient_id",
            "code",
            "category_code",
            "value_num",
            "range_low",
            "range_high",
        )
        .withColumns(
            {"range_low": number("range_low"), "range_high": number("range_high")}
        )
        .withColumn("range_flag", expr(flag_expr))
    )


def explode_components(observations: DataFrame) -> DataFrame:
    """Explode observation documents into one row per component, such as systolic and diastolic blood pressure."""
    component = JsonNode("component")
    exploded_df = with_json_fields(
        observations, {"components": lambda doc: doc.elements("component")}
    ).select(
        "resource_id",
        "patient_id",
        posexplode("components").alias("component_no", "component"),
    )
    return exploded_df.select(
        col("resource_id").alias("observation_id"),
        "component_no",
        "patient_id",
        clinical.concept_code(component.at("code")).alias("code"),
        clinical.concept_display(component.at("code")).alias("code_display"),
        clinical.value_text(component).alias("value"),
        clinical.value_unit(component).alias("value_unit"),
        clinical.value_type(component).alias("value_type"),
    )


def get_latest_results(observations: DataFrame) -> DataFrame:
    """Return the latest result, previous value and result count per patient, test and unit."""
    results_df = filter_quantity_observations(observations).dropna(
        subset=["patient_id", "code", "value_num", "observed_at"]
    )
    group_keys = ["patient_id", "code", "value_unit"]
    sort_key = struct("observed_at", "observation_id", "value_num")
    return top_n_per_group(
        results_df,
        group_keys,
        sort_key,
        2,
        greatest=True,
        sums={"result_count": lit(1)},
    ).selectExpr(
        *group_keys,
        *(
            f"top[0].{name} AS {name}"
            for name in ("observation_id", "observed_at", "value_num")
        ),
        "get(top, 1).value_num AS previous_value",
        "result_count",
    )


def compute_monthly_stats(observations: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and exact median per test, unit and UTC month.

    Spark's built-in median collects all of a group's values in one task. To avoid that, rows are counted per
    distinct value first, and a distributed cumulative count locates the middle values.
    """
    results_df = filter_quantity_observations(observations).dropna(
        subset=["code", "value_num", "observed_at"]
    )
    group_keys = ["code", "value_unit", "month_start"]
    counts_df = materialize(
        results_df.withColumn("month_start", trunc(utc_date("observed_at"), "month"))
        .groupingSets(
            [[*group_keys, "value_num"], [*group_keys, "patient_id"]],
            *group_keys,
            "value_num",
            "patient_id",
        )
        .agg(count("*").alias("results"))
    )
    stats_df = counts_df.groupBy(*group_keys).agg(
        expr("sum(results) FILTER (WHERE value_num IS NOT NULL) AS result_count"),
        count("patient_id").alias("patient_count"),
        F.min("value_num").alias("min_value"),
        F.max("value_num").alias("max_value"),
        expr(
            "sum(value_num * results) / sum(results) FILTER (WHERE value_num IS NOT NULL) AS mean_value"
        ),
    )
    cumulative_df = scan(
        counts_df.filter("value_num IS NOT NULL"),
        group_keys,
        ["value_num"],
        sums={"up_to": col("results")},
    )
    middle_df = lookup_join(cumulative_df, stats_df, group_keys).filter(
        "2 * (up_to - results) <= result_count AND 2 * up_to >= result_count"
    )
    return middle_df.groupBy(*group_keys).agg(
        *(
            F.max(name).alias(name)
            for name in stats_df.columns
            if name not in group_keys
        ),
        avg("value_num").alias("median_value"),
    )


def estimate_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the median and central 95% range per test and unit using a mergeable quantile sketch."""
    results_df = filter_quantity_observations(observations).dropna(
        subset=["code", "value_num"]
    )
    quantiles = percentile_approx("value_num", [0.025, 0.5, 0.975], QUANTILE_ACCURACY)
    return (
        results_df.groupBy("code", "value_unit")
        .agg(count("*").alias("result_count"), quantiles.alias("q"))
        .selectExpr(
            "code",
            "value_unit",
            "result_count",
            "q[0] AS p025",
            "q[1] AS p500",
            "q[2] AS p975",
        )
    )
