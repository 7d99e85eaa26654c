"""Input readers and default run timestamps shared by the queries."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.history import init_history, by_hash
from chartlake.operators.pages import deduplicate_pages
from chartlake.operators.records import current_rows, get_current_values, get_record_ids
from chartlake.plans.silver import import_history
from chartlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from chartlake.session import map_parallel
from chartlake.sources.store import Store, create_scratch_store
from chartlake.sources.tables import read_table
from chartlake.sources.windows import Period

# Results never contain wall-clock times: queries that need a time take it as an argument with one of these defaults.
LOOKBACK_RUN_TIME = datetime(2025, 3, 12, 0, 10, tzinfo=UTC)
MID_PERIOD = datetime(2025, 3, 7, tzinfo=UTC)
SILVER_TIME = datetime(2025, 3, 13, tzinfo=UTC)
DAILY_RUN_TIME = datetime(2025, 3, 15, 1, tzinfo=UTC)
SEARCH_DATE = date(2025, 3, 16)
SEARCH_RUN_TIME = datetime(2025, 3, 16, 1, tzinfo=UTC)
BACKFILL_PERIOD = Period(
    date(2025, 3, 3), date(2025, 3, 17), search_date=date(2025, 3, 17)
)
AS_OF_TIME = datetime(2024, 7, 1, 0, 30, tzinfo=UTC)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the raw pages."""
    return deduplicate_pages(read_table(spark, folder, "raw_pages"))


def bronze(spark: SparkSession, folder: str, resource: Resource) -> DataFrame:
    return read_table(spark, folder, resource.bronze_table)


def read_all_bronze(spark: SparkSession, folder: str) -> dict[Resource, DataFrame]:
    return {resource: bronze(spark, folder, resource) for resource in RESOURCES}


def current(
    spark: SparkSession,
    folder: str,
    resource: Resource,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the ID and `columns` (default: all flat columns) from each record's latest cleaned Bronze row."""
    return get_current_values(
        bronze(spark, folder, resource), columns or resource.flat_columns
    )


def read_current_documents(
    spark: SparkSession, folder: str, resource: Resource
) -> DataFrame:
    """Read each record's latest cleaned Bronze row, including its raw document and lineage columns."""
    return current_rows(bronze(spark, folder, resource))


def read_all_current(
    spark: SparkSession,
    folder: str,
    resources: Sequence[Resource] = RESOURCES,
    columns: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Read the current records of several resources in parallel."""
    return map_parallel(
        spark, lambda resource: current(spark, folder, resource, columns), resources
    )


def read_current_facts(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> list[DataFrame]:
    """Read the current encounters, observations and conditions."""
    return read_all_current(spark, folder, (ENCOUNTER, OBSERVATION, CONDITION), columns)


def read_patient_ids(spark: SparkSession, folder: str) -> DataFrame:
    return get_record_ids(bronze(spark, folder, PATIENT), "patient_id")


def build_initial_history(
    spark: SparkSession, folder: str, resource: Resource, at: datetime
) -> DataFrame:
    """Build the initial SCD2 history at time `at` from a resource's full Bronze table, without documents or lineage."""
    return init_history(
        current(spark, folder, resource).withColumn(
            "version_hash", by_hash(resource).version_hash
        ),
        at,
    )


def create_store_with_patient_history(spark: SparkSession, folder: str) -> Store:
    """Create a scratch store seeded with the existing patient history."""
    store = create_scratch_store(spark)
    import_history(store.history(PATIENT), read_table(spark, folder, "patient_history"))
    return store
