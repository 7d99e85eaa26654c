"""Star schema built from the current records: two dimension tables, three fact tables and four views.

Foreign keys are not enforced. A fact with a null or unknown patient stays in its table and is excluded only
from views that join to the patient dimension. Timestamps and values are kept as the source strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lit

from chartlake.functions.text import number_sql
from chartlake.operators.frames import is_broadcastable
from chartlake.operators.ordering import scan

CODE_COLUMNS = ("code_system", "code", "code_display")
SUMMARY_ATTRIBUTES = ("full_name", "gender", "birth_date", "city", "state")
COUNT_COLUMNS = ("encounter_count", "observation_count", "condition_count")

# Views are SQL templates with table placeholders, so one definition works for both DataFrames and catalog tables.
COUNTS_PER_PATIENT_SQL = """
    SELECT patient_id, count_if(kind = 'encounter') AS encounter_count,
        count_if(kind = 'observation') AS observation_count, count_if(kind = 'condition') AS condition_count
    FROM (
        SELECT 'encounter' AS kind, patient_id FROM {encounters}
        UNION ALL SELECT 'observation', patient_id FROM {observations}
        UNION ALL SELECT 'condition', patient_id FROM {conditions}
    )
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
"""
PATIENT_SUMMARY_SQL = f"""
    SELECT patient_id, {", ".join(SUMMARY_ATTRIBUTES)},
        {", ".join(f"zeroifnull({name}) AS {name}" for name in COUNT_COLUMNS)}
    FROM {{patients}} LEFT JOIN ({COUNTS_PER_PATIENT_SQL}) USING (patient_id)
"""
# As in `lookup_join`, a struct join key lets AQE split the skewed partition of a patient with very many facts.
ENCOUNTERS_BY_PATIENT_SQL = """
    SELECT fact.patient_id, full_name, gender, encounter_id, status, class_code, type_display, period_start, period_end
    FROM {encounters} fact JOIN {patients} person ON struct(fact.patient_id) = struct(person.patient_id)
"""
CONDITIONS_BY_PATIENT_SQL = """
    SELECT fact.patient_id, full_name, condition_id, clinical_status, code, code_display, onset_datetime, encounter_id
    FROM {conditions} fact JOIN {patients} person ON struct(fact.patient_id) = struct(person.patient_id)
"""
OBSERVATIONS_NUMERIC_SQL = f"""
    SELECT observation_id, patient_id, encounter_id, code, code_display, {number_sql("value")} AS value_num,
        value_unit, effective_datetime
    FROM {{observations}}
    WHERE value_type = 'Quantity'
"""


def dim_patient(patients: DataFrame) -> DataFrame:
    """Build the patient dimension from the versions where `is_current` is true or null."""
    return patients.filter("is_current IS NOT FALSE").selectExpr(
        "resource_id AS patient_id",
        "gender",
        "birth_date",
        "full_name",
        "family_name",
        "given_name",
        "city",
        "state",
        "country",
        "active",
        "fhir_last_updated",
        "version_hash",
        "effective_from",
    )


def condition_codes(conditions: DataFrame) -> DataFrame:
    """Return the distinct system, code and display combinations, excluding null codes."""
    return conditions.filter("code IS NOT NULL").select(*CODE_COLUMNS).distinct()


def dim_condition_code(conditions: DataFrame) -> DataFrame:
    """Build the code dimension with surrogate keys numbered from 1 in sort order. Adding a code shifts later keys.

    An input small enough to broadcast uses a global window, as range partitioning is not worth the overhead.
    """
    codes_df = condition_codes(conditions)
    if is_broadcastable(conditions):
        dim_df = codes_df.withColumn(
            "condition_code_sk", count("*").over(Window.orderBy(*CODE_COLUMNS))
        )
    else:
        dim_df = scan(codes_df, [], CODE_COLUMNS, sums={"condition_code_sk": lit(1)})
    return dim_df.select("condition_code_sk", *CODE_COLUMNS)


def fact_encounter(encounters: DataFrame) -> DataFrame:
    return encounters.selectExpr(
        "resource_id AS encounter_id",
        "patient_id",
        "status",
        "class_code",
        "type_code",
        "type_display",
        "period_start",
        "period_end",
        "fhir_last_updated",
    )


def fact_observation(observations: DataFrame) -> DataFrame:
    return observations.selectExpr(
        "resource_id AS observation_id",
        "patient_id",
        "encounter_id",
        "status",
        "code",
        "code_display",
        "effective_datetime",
        "value",
        "value_unit",
        "value_type",
        "fhir_last_updated",
    )


def fact_condition(conditions: DataFrame) -> DataFrame:
    return conditions.selectExpr(
        "resource_id AS condition_id",
        "patient_id",
        "encounter_id",
        "clinical_status",
        "code",
        "code_display",
        "onset_datetime",
        "recorded_date",
        "fhir_last_updated",
    )


def counts_per_patient(
    encounters: DataFrame, observations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count facts of each type per referenced patient id, including ids missing from the patient dimension."""
    return _run_view_sql(
        COUNTS_PER_PATIENT_SQL,
        encounters=encounters,
        observations=observations,
        conditions=conditions,
    )


def patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Return every patient with their fact counts. Facts are aggregated before the join to avoid fan-out."""
    facts = {
        "encounters": encounters,
        "observations": observations,
        "conditions": conditions,
    }
    return _run_view_sql(PATIENT_SUMMARY_SQL, patients=patients, **facts)


def encounters_by_patient(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Inner join encounters to patients, adding the patient's name and gender."""
    return _run_view_sql(
        ENCOUNTERS_BY_PATIENT_SQL, patients=patients, encounters=encounters
    )


def conditions_by_patient(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Inner join conditions to patients, adding the patient's name."""
    return _run_view_sql(
        CONDITIONS_BY_PATIENT_SQL, patients=patients, conditions=conditions
    )


def observations_numeric(observations: DataFrame) -> DataFrame:
    """Return Quantity observations with `value_num`, which is null for non-numeric values."""
    return _run_view_sql(OBSERVATIONS_NUMERIC_SQL, observations=observations)


def _run_view_sql(view_sql: str, **tables: DataFrame) -> DataFrame:
    return next(iter(tables.values())).sparkSession.sql(view_sql, **tables)
