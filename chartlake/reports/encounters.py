"""Reports on encounters and their related facts, built from the current records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from chartlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    instant,
    micros_between,
    utc_date,
)
from chartlake.operators.frames import lookup_join, sum_or_zero, union_labelled
from chartlake.operators.intervals import match_intervals
from chartlake.operators.ordering import scan

INPATIENT = "IMP"
READMISSION_HOURS = 720


def with_period(encounters: DataFrame) -> DataFrame:
    """Add `encounter_id` and the `started_at` and `ended_at` timestamps, which may be null or out of order."""
    return encounters.withColumns(
        {
            "encounter_id": col("resource_id"),
            "started_at": instant("period_start"),
            "ended_at": instant("period_end"),
        }
    )


def summarize_encounters(
    encounters: DataFrame, observations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return each encounter's duration, fact counts, and number of facts that reference a different patient."""
    facts = {"observation": observations, "condition": conditions}
    fact_counts_df = (
        union_labelled(
            {
                kind: df.select("encounter_id", "patient_id")
                for kind, df in facts.items()
            },
            "kind",
        )
        .filter("encounter_id IS NOT NULL")
        .groupBy("encounter_id", col("patient_id").alias("filed_under"))
        .agg(*(count_if(col("kind") == kind).alias(f"{kind}s") for kind in facts))
    )
    duration_expr = (
        f"(unix_micros(ended_at) - unix_micros(started_at)) DIV {MICROS_PER_SECOND}"
    )
    durations_df = with_period(encounters).selectExpr(
        "encounter_id",
        "patient_id",
        "class_code",
        f"if(ended_at >= started_at, {duration_expr}, NULL) AS duration_seconds",
    )
    totals_df = (
        lookup_join(
            fact_counts_df,
            durations_df.select("encounter_id", "patient_id"),
            ["encounter_id"],
        )
        .groupBy("encounter_id")
        .agg(
            F.sum("observations").alias("observation_count"),
            F.sum("conditions").alias("condition_count"),
            sum_or_zero(
                expr("if(filed_under != patient_id, observations + conditions, 0)")
            ).alias("other_patient_count"),
        )
    )
    return durations_df.join(totals_df, "encounter_id", "left").fillna(
        0, totals_df.columns[1:]
    )


def compute_daily_census(encounters: DataFrame) -> DataFrame:
    """Count active, started and ended encounters and their distinct patients per class and UTC date.

    Running totals are computed only for dates with a start or end event, then forward-filled over the
    gaps. Each window partition therefore has at most one row per calendar day.
    """
    date_ranges_df = (
        with_period(encounters)
        .filter("ended_at >= started_at")
        .select(
            "class_code",
            "patient_id",
            utc_date("started_at").alias("first"),
            utc_date("ended_at").alias("last"),
        )
    )
    deltas_df = date_ranges_df.selectExpr(
        "class_code",
        "patient_id",
        "stack(3, first, 1, 1, 0, last, 0, 0, 1, date_add(last, 1), -1, 0, 0) AS (day, change, started, ended)",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "started", "ended")]
    patient_window = Window.partitionBy("class_code", "patient_id").orderBy("day")
    class_window = Window.partitionBy("class_code").orderBy("day")
    patient_delta_expr = (
        "if(patient_id IS NULL, 0, int(open > 0) - int(open - change > 0))"
    )
    running_totals_df = (
        deltas_df.groupBy("class_code", "patient_id", "day")
        .agg(*sum_exprs)
        .withColumn("open", F.sum("change").over(patient_window))
        .groupBy("class_code", "day")
        .agg(*sum_exprs, F.sum(expr(patient_delta_expr)).alias("patient_change"))
        .withColumns(
            {
                "under_way": F.sum("change").over(class_window),
                "patient_count": F.sum("patient_change").over(class_window),
                "until": date_sub(lead("day").over(class_window), 1),
            }
        )
    )
    return (
        running_totals_df.filter("under_way > 0")
        .withColumn("census_date", explode(sequence("day", "until")))
        .selectExpr(
            "class_code",
            "census_date",
            "under_way",
            *(
                f"if(census_date = day, {name}, 0) AS {name}"
                for name in ("started", "ended")
            ),
            "patient_count",
        )
    )


def filter_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Return the inpatient encounters that have a patient id and a valid period."""
    return (
        with_period(encounters)
        .filter(
            f"class_code = '{INPATIENT}' AND patient_id IS NOT NULL AND ended_at >= started_at"
        )
        .selectExpr(
            "encounter_id",
            "patient_id",
            "started_at AS admitted_at",
            "ended_at AS discharged_at",
        )
    )


def flag_readmissions(
    encounters: DataFrame, window_hours: int = READMISSION_HOURS
) -> DataFrame:
    """Link each stay to the patient's next admission after discharge and flag readmissions within `window_hours`.

    `earlier_stays` counts the patient's other stays that started at or before the discharge.
    """
    # An admission sorts before a discharge with the same timestamp, so it does not count as the next admission.
    events_expr = (
        "stack(2, admitted_at, false, discharged_at, true) AS (at, is_discharge)"
    )
    events_df = scan(
        filter_inpatient_stays(encounters).selectExpr("*", events_expr),
        ["patient_id"],
        ["at", "is_discharge", "encounter_id"],
        sums={"admissions": expr("int(NOT is_discharge)")},
        following={
            "next": when(~col("is_discharge"), struct("encounter_id", "admitted_at"))
        },
    )
    is_within_window = (
        micros_between("discharged_at", "next.admitted_at")
        <= window_hours * MICROS_PER_HOUR
    )
    return events_df.filter("is_discharge").select(
        "encounter_id",
        "patient_id",
        "admitted_at",
        "discharged_at",
        col("next.encounter_id").alias("next_encounter_id"),
        col("next.admitted_at").alias("next_admitted_at"),
        coalesce(is_within_window, lit(False)).alias("readmitted"),
        expr("admissions - 1 AS earlier_stays"),
    )


def with_patient_as_of_start(
    encounters: DataFrame, patient_history: DataFrame
) -> DataFrame:
    """Add the patient's name and address to each encounter using a point-in-time join on its start time.

    If versions overlap, the latest `effective_from` is used. If none matches, the version's columns are null.
    """
    matched_df = match_intervals(
        with_period(encounters).select("encounter_id", "patient_id", "started_at"),
        patient_history.withColumnRenamed("resource_id", "patient_id"),
        "patient_id",
        at="started_at",
        start="effective_from",
        end="effective_to",
        end_included=False,
        candidate=struct(
            "effective_from", "version_hash", "full_name", "city", "state"
        ),
    )
    return matched_df.selectExpr(
        "encounter_id",
        "patient_id",
        "started_at",
        "match.effective_from AS version_from",
        "match.full_name",
        "match.city",
        "match.state",
    )


def match_observations_to_encounters(
    observations: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Match observations with a patient and timestamp but no encounter id to the encounters active at that time.

    The encounter with the latest start time is selected. Ties are broken by lowest id.
    """
    unassigned_df = (
        observations.filter("encounter_id IS NULL")
        .withColumn("observed_at", instant("effective_datetime"))
        .selectExpr("resource_id AS observation_id", "patient_id", "observed_at")
        .dropna()
    )
    matched_df = match_intervals(
        unassigned_df,
        with_period(encounters).filter("ended_at IS NOT NULL"),
        "patient_id",
        at="observed_at",
        start="started_at",
        end="ended_at",
        end_included=True,
        candidate=struct((-unix_micros("started_at")).alias("age"), "encounter_id"),
        pick=F.min,
    )
    return matched_df.selectExpr(
        *unassigned_df.columns,
        "candidate_count",
        "match.encounter_id AS matched_encounter_id",
    )
