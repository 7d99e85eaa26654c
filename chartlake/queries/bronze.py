"""Queries that flatten documents into Bronze and extract additional fields from the stored documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit

from chartlake.operators.flatten import flatten
from chartlake.operators.frames import union_all
from chartlake.operators.pages import explode_entries
from chartlake.operators.records import filter_by_lookback
from chartlake.plans.bronze import append_all_bronze
from chartlake.plans.field_rules import publish_rules
from chartlake.plans.raw import land_pages
from chartlake.queries import inputs
from chartlake.reports import labs
from chartlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    VERSION_FIELDS,
    Resource,
)
from chartlake.schemas import POSITION_TYPES
from chartlake.sources.searches import DEFAULT_LOOKBACK_DAYS
from chartlake.sources.store import new_scratch_database_name, create_scratch_store
from chartlake.sources.tables import read_table

OBSERVATION_FIELDS_SQL = """
    WITH documents AS (
        SELECT resource_id, extraction_timestamp, value, fhir_document(raw_json) AS document FROM bronze_observation
    ), coded AS (
        SELECT *, fhir_concept(document:code) AS concept, fhir_concept(document:category[0]) AS category FROM documents
    )
    SELECT resource_id, extraction_timestamp, fhir_number(value) AS value_num,
        concept.system AS code_system, concept.code, concept.display AS code_display, category.code AS category_code,
        fhir_reference_id(fhir_text(document:subject.reference)) AS patient_id,
        fhir_reference_id(fhir_text(document:encounter.reference)) AS encounter_id,
        fhir_reference_id(fhir_text(document:device.reference)) AS device_id
    FROM coded
"""


def flatten_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten Patient documents from the raw pages, using the first entry of name, telecom and address."""
    return _flatten_resource(spark, folder, PATIENT)


def flatten_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten Encounter documents from the raw pages into class, first type, patient and period columns."""
    return _flatten_resource(spark, folder, ENCOUNTER)


def flatten_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten Observation documents from the raw pages, including the value, unit and value type."""
    return _flatten_resource(spark, folder, OBSERVATION)


def flatten_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten Condition documents from the raw pages into status, code, reference and onset columns."""
    return _flatten_resource(spark, folder, CONDITION)


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all batches to Bronze, retry each resource's last batch idempotently, and return the stored rows."""
    store = create_scratch_store(spark)
    pages = read_table(spark, folder, "raw_pages")
    land_pages(store, pages)
    last_runs = {batch.resource: batch.run_id for batch in append_all_bronze(store)}

    retry_filters = [
        (col("resource") == resource) & (col("run_id") == run_id)
        for resource, run_id in last_runs.items()
    ]
    land_pages(
        store, pages.filter(array_contains(array(lit(False), *retry_filters), True))
    )
    append_all_bronze(store)

    columns = (
        "resource_type",
        "resource_id",
        *VERSION_FIELDS,
        "run_id",
        "extraction_timestamp",
        "api_call_timestamp",
        "saved_timestamp",
        "load_timestamp",
        "api_url_or_params",
        "raw_json",
    )
    return union_all(
        store.bronze(resource).read().select(*columns) for resource in RESOURCES
    )


def bronze_schema_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Append wider encounter rows to the snapshot with schema evolution, then read all rows by column name."""
    table = create_scratch_store(spark).bronze(ENCOUNTER)
    table.write(read_table(spark, folder, "encounter_snapshot"))
    table.write(inputs.bronze(spark, folder, ENCOUNTER))
    return table.read().select(
        *ENCOUNTER.flat_columns, "extraction_timestamp", "run_id"
    )


def lookback_filter(
    spark: SparkSession,
    folder: str,
    run_at: datetime = inputs.LOOKBACK_RUN_TIME,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the Bronze observation rows selected by an incremental run with the given lookback window."""
    filtered_df = filter_by_lookback(
        inputs.bronze(spark, folder, OBSERVATION), run_at, days
    )
    return filtered_df.select(
        "resource_id", *VERSION_FIELDS, "patient_id", "run_id", "updated_at"
    )


def observation_range_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag quantities against the reference range in their stored document, without refetching."""
    return labs.flag_against_reference_range(
        inputs.read_current_documents(spark, folder, OBSERVATION)
    )


def observation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored documents' component measurements, which the flat columns omit, into one row each."""
    return labs.explode_components(
        inputs.read_current_documents(spark, folder, OBSERVATION)
    )


def sql_field_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Bronze and the field rule SQL functions to one database, then query them from a separate session."""
    store = create_scratch_store(
        spark, resources=[OBSERVATION], database=new_scratch_database_name()
    )
    store.bronze(OBSERVATION).write(inputs.bronze(spark, folder, OBSERVATION))
    store.publish_layers()
    publish_rules(spark, store.database)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(store.database)
    return reader_session.sql(OBSERVATION_FIELDS_SQL)


def _flatten_resource(
    spark: SparkSession, folder: str, resource: Resource
) -> DataFrame:
    pages = inputs.pages(spark, folder).filter(col("resource") == resource.name)
    return flatten(explode_entries(pages), resource.fields).select(
        "run_id", *POSITION_TYPES, *resource.flat_columns
    )
