"""Star schema tables, views and dashboard metrics, computed directly from Bronze."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.queries import inputs
from chartlake.reports import dashboard, star
from chartlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from chartlake.session import map_parallel


def dim_patient(
    spark: SparkSession, folder: str, at: datetime = inputs.SILVER_TIME
) -> DataFrame:
    """Build the patient dimension from an initial load of Bronze at time `at`."""
    return star.dim_patient(inputs.build_initial_history(spark, folder, PATIENT, at))


def dim_condition_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct codes and display texts of the current conditions, with surrogate keys."""
    return star.dim_condition_code(inputs.current(spark, folder, CONDITION))


def fact_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per current encounter, regardless of status or patient."""
    return star.fact_encounter(inputs.current(spark, folder, ENCOUNTER))


def fact_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per current observation, regardless of status or patient."""
    return star.fact_observation(inputs.current(spark, folder, OBSERVATION))


def fact_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per current condition, regardless of status or patient."""
    return star.fact_condition(inputs.current(spark, folder, CONDITION))


def counts_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts per referenced patient ID, including IDs with no patient record."""
    return star.counts_per_patient(
        *inputs.read_current_facts(spark, folder, ["patient_id"])
    )


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report: encounter, observation and condition counts for every patient."""

    def read_required_columns(resource: Resource) -> DataFrame:
        if resource != PATIENT:
            return inputs.current(spark, folder, resource, ["patient_id"])
        patients = inputs.current(spark, folder, PATIENT, star.SUMMARY_ATTRIBUTES)
        return patients.withColumnRenamed("resource_id", "patient_id")

    return star.patient_summary(*map_parallel(spark, read_required_columns, RESOURCES))


def encounters_by_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounters that match a patient record, with the patient's name and gender."""
    return star.encounters_by_patient(
        *_read_current_with_star_keys(spark, folder, PATIENT, ENCOUNTER)
    )


def conditions_by_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return conditions that match a patient record, with the patient's name."""
    return star.conditions_by_patient(
        *_read_current_with_star_keys(spark, folder, PATIENT, CONDITION)
    )


def observations_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantity observations with their values parsed as numbers."""
    return star.observations_numeric(fact_observation(spark, folder))


def distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients overall and by activity type."""
    return dashboard.compute_patient_kpis(patient_summary(spark, folder))


def activity_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients, encounters, observations and conditions by gender and by state."""
    return dashboard.aggregate_activity_by(patient_summary(spark, folder))


def top_patients(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the patients with the most observations."""
    return dashboard.get_top_patients(patient_summary(spark, folder), count)


def summary_preview(spark: SparkSession, folder: str, count: int = 50) -> DataFrame:
    """Return a deterministic preview of the patient summary for spot checks after a load."""
    return dashboard.preview_summary(patient_summary(spark, folder), count)


def _read_current_with_star_keys(
    spark: SparkSession, folder: str, *resources: Resource
) -> list[DataFrame]:
    """Read current records and rename `resource_id` to the star schema key; the views need no other transformation."""
    resource_dfs = zip(resources, inputs.read_all_current(spark, folder, resources))
    return [
        df.withColumnRenamed("resource_id", f"{resource.name.lower()}_id")
        for resource, df in resource_dfs
    ]
