"""Dashboard metrics computed from the patient summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    struct,
)

from chartlake.reports.star import COUNT_COLUMNS


def compute_patient_kpis(summary_df: DataFrame) -> DataFrame:
    """Return a single row of patient counts: total, with each type of activity, and with no activity."""
    return summary_df.selectExpr(
        "count(DISTINCT patient_id) AS patient_count",
        "count_if(encounter_count > 0) AS with_encounters",
        "count_if(observation_count > 0) AS with_observations",
        "count_if(condition_count > 0) AS with_conditions",
        "count_if(encounter_count + observation_count + condition_count = 0) AS without_activity",
    )


def aggregate_activity_by(
    summary_df: DataFrame, dimensions: Sequence[str] = ("gender", "state")
) -> DataFrame:
    """Aggregate patient and fact counts for each value of each dimension. Nulls form their own group."""
    return (
        summary_df.unpivot(
            list(COUNT_COLUMNS), list(dimensions), "dimension", "dimension_value"
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            count("*").alias("patient_count"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
    )


def get_top_patients(summary_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` patients by observation count, ranked from 1. Ties are broken by lowest id."""
    sort_key = struct((-col("observation_count")).alias("fewer"), "*")
    top_df = summary_df.orderBy(desc("observation_count"), "patient_id").limit(n)
    ranked_df = top_df.agg(array_sort(collect_list(sort_key)).alias("leaders")).select(
        posexplode("leaders")
    )
    return ranked_df.selectExpr("pos + 1 AS patient_rank", "col.*").drop("fewer")


def preview_summary(summary_df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` patients ordered by id, so the preview is stable across loads."""
    return summary_df.orderBy("patient_id").limit(n)
