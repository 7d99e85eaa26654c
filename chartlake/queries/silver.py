"""Silver layer queries for cleaning, deduplication and SCD2 versioning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    desc,
    lit,
    next_day,
    struct,
    timestamp_micros,
    unix_micros,
)

from chartlake.functions import hashing
from chartlake.functions.times import utc_date, utc_midnight
from chartlake.operators import history
from chartlake.operators.frames import lookup_join, union_labelled
from chartlake.operators.records import clean_records
from chartlake.plans.silver import (
    backfill,
    import_history,
    lookup_records,
    merge_by_arrival_time,
    merge_into,
    repair_history,
)
from chartlake.queries import inputs
from chartlake.reports.encounters import with_patient_as_of_start
from chartlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    VERSION_FIELDS,
)
from chartlake.schemas import VALIDITY_COLUMNS, VERSION_TYPES
from chartlake.sources.store import create_scratch_store
from chartlake.sources.tables import read_table

ADDRESS_COLUMNS = ("city", "state", "country", "postal_code")


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze patient rows that have an id, with whitespace trimmed from string columns."""
    cleaned_df = clean_records(inputs.bronze(spark, folder, PATIENT))
    return cleaned_df.select(*PATIENT.flat_columns, "raw_json", "extraction_timestamp")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row for each observation, deduplicating overlapping, late and replayed batches."""
    latest_df = inputs.read_current_documents(spark, folder, OBSERVATION)
    return latest_df.select(
        *OBSERVATION.flat_columns, "raw_json", "extraction_timestamp"
    )


def canonical_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct condition record with its content hash, row count and first extraction time."""
    distinct_df = (
        clean_records(inputs.bronze(spark, folder, CONDITION))
        .groupBy(*CONDITION.flat_columns)
        .agg(
            count("*").alias("row_count"),
            F.min("extraction_timestamp").alias("first_extracted"),
        )
    )
    version_hash = hashing.canonical_hash(
        distinct_df.schema, ignore=("row_count", "first_extracted")
    )
    return distinct_df.select(
        *CONDITION.flat_columns,
        version_hash.alias("version_hash"),
        "row_count",
        "first_extracted",
    )


def scd2_initial_load(
    spark: SparkSession, folder: str, at: datetime = inputs.SILVER_TIME
) -> DataFrame:
    """Build the initial SCD2 history from Bronze conditions, with one version per record effective from `at`."""
    return inputs.build_initial_history(spark, folder, CONDITION, at).select(
        *CONDITION.flat_columns, *VERSION_TYPES
    )


def scd2_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a merge of Bronze patients into the stored history and classify the change for each patient."""
    incoming_df = clean_records(inputs.bronze(spark, folder, PATIENT))
    preview_df = history.preview_merge(
        read_table(spark, folder, "patient_history"),
        incoming_df,
        history.by_hash(PATIENT),
    )
    return preview_df.withColumnRenamed("version_hash", "incoming_hash")


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each Bronze batch into the stored patient history at its own timestamp and return all versions."""
    table = inputs.create_store_with_patient_history(spark, folder).history(PATIENT)
    cleaned_df = clean_records(inputs.bronze(spark, folder, PATIENT))
    backfill(table, cleaned_df, history.by_hash(PATIENT))
    return table.versions().select(
        *PATIENT.flat_columns, "extraction_timestamp", *VERSION_TYPES
    )


def scd2_adopt(
    spark: SparkSession, folder: str, at: datetime = inputs.SILVER_TIME
) -> DataFrame:
    """Migrate the unversioned encounter snapshot to SCD2, merge in Bronze encounters and return all versions."""
    table = create_scratch_store(spark).history(ENCOUNTER)
    import_history(table, read_table(spark, folder, "encounter_snapshot"), at)
    merge_into(
        table,
        clean_records(inputs.bronze(spark, folder, ENCOUNTER)),
        history.by_hash(ENCOUNTER),
        at,
    )
    return table.versions().select(*ENCOUNTER.flat_columns, *VERSION_TYPES)


def scd2_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the full observation history from Bronze in one pass, with the same result as daily merges."""
    table = create_scratch_store(spark).history(OBSERVATION)
    cleaned_df = clean_records(inputs.bronze(spark, folder, OBSERVATION))
    backfill(table, cleaned_df, history.by_columns(OBSERVATION))
    return table.versions().select(*OBSERVATION.flat_columns, *VALIDITY_COLUMNS)


def keyed_silver_store(
    spark: SparkSession, folder: str, records: int = 10, min_buckets: int = 32
) -> DataFrame:
    """Merge the last observation batch into the history of earlier batches, then look up the most frequent ids."""
    store = create_scratch_store(spark, min_buckets=min_buckets)
    rule = history.by_columns(OBSERVATION)
    cleaned_df = clean_records(inputs.bronze(spark, folder, OBSERVATION))
    batch_micros = unix_micros("extraction_timestamp")
    is_last_batch = batch_micros == lit(cleaned_df.agg(F.max(batch_micros)).first()[0])
    for batch_filter in (~is_last_batch, is_last_batch):
        backfill(store.history(OBSERVATION), cleaned_df.filter(batch_filter), rule)

    most_frequent = (
        cleaned_df.groupBy("resource_id")
        .count()
        .orderBy(desc("count"), "resource_id")
        .take(records)
    )
    ids = ["no-such-id", *(row.resource_id for row in most_frequent)]
    columns = (
        "resource_id",
        *VERSION_FIELDS,
        "status",
        "patient_id",
        "value",
        "raw_json",
        *VALIDITY_COLUMNS,
    )
    results = {
        name: lookup_records(store, OBSERVATION, ids, all_versions=name == "history")
        for name in ("current", "history")
    }
    return union_labelled(results, "read_from").select("read_from", *columns)


def late_batch_merge(
    spark: SparkSession, folder: str, first_run: datetime = inputs.MID_PERIOD
) -> DataFrame:
    """Build the observation history in two runs, with batches from odd-numbered days arriving 84 hours late.

    The first run merges the batches that have arrived by `first_run`. The second replays the full input.
    """
    table = create_scratch_store(spark).history(OBSERVATION)
    rule = history.by_columns(OBSERVATION)
    cleaned_df = clean_records(inputs.bronze(spark, folder, OBSERVATION))
    hours_late = dayofmonth(utc_date("extraction_timestamp")) % 2 * 84
    arrived_at = timestamp_micros(
        unix_micros("extraction_timestamp") + hours_late * 3_600_000_000
    )
    merge_by_arrival_time(
        table, cleaned_df.filter(arrived_at <= first_run), rule, arrived_at
    )
    merge_by_arrival_time(table, cleaned_df, rule, arrived_at)
    return table.versions().select(
        *OBSERVATION.flat_columns, "extraction_timestamp", *VALIDITY_COLUMNS
    )


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored patient history and report whether each version's end time, current flag or hash changed."""
    table = inputs.create_store_with_patient_history(spark, folder).history(PATIENT)
    version_keys = ["resource_id", "effective_from"]
    before_df = history.deduplicate_versions(table.read()).select(
        *version_keys, struct(*VERSION_TYPES).alias("before")
    )
    repair_history(table, history.by_hash(PATIENT))
    change_flags = {
        "end_changed": "effective_to",
        "flag_changed": "is_current",
        "hash_changed": "version_hash",
    }
    return lookup_join(table.read(), before_df, version_keys).selectExpr(
        *version_keys,
        *VERSION_FIELDS,
        *change_flags.values(),
        *(
            f"{column} IS DISTINCT FROM before.{column} AS {flag}"
            for flag, column in change_flags.items()
        ),
    )


def scd2_tracked_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD2 patient history in which only address changes create a new version."""
    cleaned_df = clean_records(inputs.bronze(spark, folder, PATIENT))
    rule = history.by_columns(PATIENT, ADDRESS_COLUMNS)
    columns = ("resource_id", *ADDRESS_COLUMNS, "fhir_last_updated")
    return history.merge(None, cleaned_df, rule, col("extraction_timestamp")).select(
        *columns, *VALIDITY_COLUMNS
    )


def scd2_other_key(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the SCD2 merge to a non-clinical table, tracking each user's event type in weekly batches."""
    events = read_table(spark, folder, "events").dropna(subset=["user_id", "ts"])
    rule = history.MergeRule(
        ["user_id"],
        ["event_type"],
        recency=col("ts"),
        tie_breaks=["event_id", "event_type"],
    )
    week_end = utc_midnight(next_day(utc_date("ts"), "Monday"))
    return history.merge(None, events, rule, week_end).select(
        "user_id", "event_id", "event_type", *VALIDITY_COLUMNS
    )


def silver_current(
    spark: SparkSession, folder: str, at: datetime = inputs.SILVER_TIME
) -> DataFrame:
    """Merge Bronze patients into their history and return the stored table of current patients."""
    table = inputs.create_store_with_patient_history(spark, folder).history(PATIENT)
    merge_into(
        table,
        clean_records(inputs.bronze(spark, folder, PATIENT)),
        history.by_hash(PATIENT),
        at,
    )
    return table.outline().select(
        *PATIENT.flat_columns, "version_hash", "effective_from"
    )


def history_change_feed(
    spark: SparkSession, folder: str, since: datetime = inputs.AS_OF_TIME
) -> DataFrame:
    """Return the patient versions inserted or expired after `since`, as a change feed for incremental consumers."""
    changes_df = history.changes_since(
        read_table(spark, folder, "patient_history"), since
    )
    return changes_df.select(
        "changed_at", "change", "resource_id", "effective_from", "version_hash"
    )


def patient_as_of(
    spark: SparkSession, folder: str, at: datetime = inputs.AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the patient table as of `at`."""
    return history.as_of(read_table(spark, folder, "patient_history"), at).select(
        *PATIENT.flat_columns, *VERSION_TYPES
    )


def encounters_as_of_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return each encounter with the patient's name and address as of the encounter start."""
    return with_patient_as_of_start(
        inputs.current(spark, folder, ENCOUNTER),
        read_table(spark, folder, "patient_history"),
    )


def history_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient fields that changed between consecutive versions, with their old and new values."""
    return history.field_changes(
        read_table(spark, folder, "patient_history"), list(PATIENT.own_fields)
    )
