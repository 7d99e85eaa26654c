"""Clinical reports and ML models built on the current records."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import coding, readmission, segments
from chartlake.queries import inputs
from chartlake.queries.gold import patient_summary
from chartlake.reports import conditions, encounters, labs, patients
from chartlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT


def encounter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each encounter's duration and linked facts, including facts that reference a different patient."""
    return encounters.summarize_encounters(*inputs.read_current_facts(spark, folder))


def encounter_daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count started, ended and active encounters by day and class."""
    return encounters.compute_daily_census(inputs.current(spark, folder, ENCOUNTER))


def readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each inpatient stay with the patient's next stay and flag 30-day readmissions."""
    return encounters.flag_readmissions(inputs.current(spark, folder, ENCOUNTER)).drop(
        "earlier_stays"
    )


def observation_encounter_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match observations with no encounter reference to the patient's encounter that was active at the time."""
    return encounters.match_observations_to_encounters(
        *inputs.read_all_current(spark, folder, (OBSERVATION, ENCOUNTER))
    )


def latest_lab_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest and previous numeric results per patient, test and unit."""
    return labs.get_latest_results(inputs.current(spark, folder, OBSERVATION))


def lab_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly count, range, mean and exact median of each numeric test."""
    return labs.compute_monthly_stats(inputs.current(spark, folder, OBSERVATION))


def approx_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and central 95% range of each numeric test."""
    return labs.estimate_quantiles(inputs.current(spark, folder, OBSERVATION))


def conditions_with_code_key(spark: SparkSession, folder: str) -> DataFrame:
    """Link each condition to exactly one row of the code dimension."""
    return conditions.with_code_key(inputs.current(spark, folder, CONDITION))


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient count and most common display text for each condition code."""
    return conditions.compute_prevalence(
        inputs.read_patient_ids(spark, folder), inputs.current(spark, folder, CONDITION)
    )


def condition_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of condition codes that co-occur in patients, with their lift."""
    return conditions.compute_co_occurrence(
        inputs.read_patient_ids(spark, folder), inputs.current(spark, folder, CONDITION)
    )


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build a numbered timeline of each patient's encounters, observations and conditions."""
    return patients.build_timeline(*inputs.read_current_facts(spark, folder))


def missing_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Find patient IDs that are referenced by facts but were never loaded, so they can be fetched."""
    return patients.find_missing_patients(
        inputs.read_patient_ids(spark, folder),
        *inputs.read_current_facts(spark, folder)
    )


def patient_link_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each patient to the surviving record by following replaced-by links."""
    return patients.resolve_links(inputs.read_current_documents(spark, folder, PATIENT))


def merged_patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts per surviving patient record, including facts from the records it replaced."""
    return patients.summarize_merged_patients(
        patient_summary(spark, folder), patient_link_resolution(spark, folder)
    )


def duplicate_patient_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster likely duplicate patient records by transitive matches on name, birth date and phone number."""
    return patients.find_duplicate_clusters(inputs.current(spark, folder, PATIENT))


def readmission_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the 30-day readmission risk of each inpatient stay."""
    return readmission.predict_readmission_risk(
        *inputs.read_all_current(spark, folder, (PATIENT, ENCOUNTER))
    )


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into five segments by healthcare utilization."""
    return segments.segment_patients(patient_summary(spark, folder))


def condition_code_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Predict codes for free-text conditions and for a holdout set of coded conditions."""
    return coding.suggest_codes(inputs.current(spark, folder, CONDITION))
