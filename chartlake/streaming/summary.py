"""Incrementally maintain the patient summary from Bronze streams.

Whenever a record's latest version changes, a ledger entry stores its current and previous patient IDs.
Each micro-batch applies its entries as deltas to the stored counts instead of re-aggregating all facts.
It reads, shuffles and writes data only for the buckets of the affected records and patients, and
reads a stored document only to break a tie.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, struct
from pyspark.sql.streaming import StreamingQuery

from chartlake.operators.frames import (
    lookup_join,
    sum_or_zero,
    union_all,
    union_labelled,
)
from chartlake.operators.ordering import latest_per_key
from chartlake.operators.records import clean_records, recency_ranking
from chartlake.reports.star import COUNT_COLUMNS, SUMMARY_ATTRIBUTES
from chartlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from chartlake.session import as_scratch_table
from chartlake.sources.store import Store
from chartlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    is_batch_committed,
    start,
)
from chartlake.streaming.upserts import UpsertTable

_COUNT_COLUMN_BY_RESOURCE = dict(
    zip((ENCOUNTER.name, OBSERVATION.name, CONDITION.name), COUNT_COLUMNS)
)
_RECORD_KEY = ["resource", "resource_id"]
_PATIENT_STRUCT = (
    f"struct<{', '.join(f'{name}: string' for name in SUMMARY_ATTRIBUTES)}>"
)
_TOTALS_SCHEMA = f"patient_id string, patient {_PATIENT_STRUCT}, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"


def maintain_summary(
    store: Store,
    bronze_streams: Mapping[Resource, DataFrame],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Update the stored summary after each micro-batch of the four Bronze streams."""
    updates_by_resource = {
        resource.name: _prepare_bronze_updates(resource, df)
        for resource, df in bronze_streams.items()
    }
    ledger = _get_ledger_table(store)
    totals = _get_totals_table(store)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(ledger, batch_id):
            candidates_df = as_scratch_table(
                latest_per_key(batch_df, _RECORD_KEY, ["rank", "raw_json"])
            )
            entries_df = _build_ledger_entries(candidates_df, ledger).withColumn(
                "entry_no", lit(batch_id)
            )
            ledger.upsert(entries_df, candidates_df.count(), micro_batch=batch_id)
        if not is_batch_committed(totals, batch_id):
            entries_df = ledger.read_writes([next(ledger.newest_first())]).filter(
                col("entry_no") == batch_id
            )
            totals.upsert(
                _compute_updated_totals(totals, entries_df),
                entries_df.count(),
                micro_batch=batch_id,
            )

    writer = union_labelled(updates_by_resource, "resource").writeStream
    return start(writer.foreachBatch(upsert_batch), store, "patient_summary", trigger)


def read_summary(store: Store) -> DataFrame:
    """Read the summary as of the last micro-batch. Facts are excluded until their patient record arrives."""
    return (
        _get_totals_table(store)
        .read()
        .filter("patient IS NOT NULL")
        .select("patient_id", "patient.*", *COUNT_COLUMNS)
    )


def _get_ledger_table(store: Store) -> UpsertTable:
    return UpsertTable(store.spark, f"{store.root}/live/fact_ledger", _RECORD_KEY)


def _get_totals_table(store: Store) -> UpsertTable:
    return UpsertTable(
        store.spark,
        f"{store.root}/live/patient_summary",
        ["patient_id"],
        _TOTALS_SCHEMA,
    )


def _prepare_bronze_updates(resource: Resource, bronze_df: DataFrame) -> DataFrame:
    """Clean Bronze rows and select their `rank` by time and version, raw document, and the columns the summary needs."""
    rank = struct(*recency_ranking(set(bronze_df.columns) - {"raw_json"}))
    if resource == PATIENT:
        patient_id = col("resource_id")
        patient = struct(*SUMMARY_ATTRIBUTES)
    else:
        patient_id = col("patient_id")
        patient = lit(None).cast(_PATIENT_STRUCT)
    columns = {
        "rank": rank,
        "digest": sha2("raw_json", 256),
        "patient_id": patient_id,
        "patient": patient,
    }
    return (
        clean_records(bronze_df)
        .withColumns(columns)
        .select("resource_id", "raw_json", *columns)
    )


def _build_ledger_entries(candidates_df: DataFrame, ledger: UpsertTable) -> DataFrame:
    """Return candidates that are new or supersede their ledger entry, with that entry's patient as `former_patient_id`."""
    if not ledger.exists():
        return candidates_df.withColumn("former_patient_id", lit(None).cast("string"))
    existing_df = ledger.rows_for(candidates_df).selectExpr(
        *_RECORD_KEY, "struct(rank, digest, patient_id) AS held"
    )
    compared_df = lookup_join(
        candidates_df.select(*_RECORD_KEY, "rank", "digest"),
        existing_df,
        _RECORD_KEY,
        "left",
    )
    may_supersede = "held IS NULL OR rank > held.rank OR (rank = held.rank AND digest != held.digest)"
    compared_df = as_scratch_table(compared_df.filter(may_supersede))
    tied_keys_df = compared_df.filter("rank = held.rank").select(*_RECORD_KEY)
    existing_json_df = lookup_join(
        ledger.rows_for(tied_keys_df), tied_keys_df, _RECORD_KEY
    ).selectExpr(*_RECORD_KEY, "raw_json AS held_json")
    joined_df = lookup_join(
        lookup_join(
            candidates_df, compared_df.select(*_RECORD_KEY, "held"), _RECORD_KEY
        ),
        existing_json_df,
        _RECORD_KEY,
        "left",
    )
    upserts_df = joined_df.filter("held_json IS NULL OR raw_json > held_json")
    return upserts_df.select(
        *candidates_df.columns, col("held.patient_id").alias("former_patient_id")
    )


def _compute_updated_totals(totals: UpsertTable, entries_df: DataFrame) -> DataFrame:
    """Compute updated totals for the patients affected by the ledger entries."""
    patients_df = entries_df.filter("patient IS NOT NULL").selectExpr(
        "patient_id", "patient AS arrived"
    )
    adjustments_df = entries_df.filter(
        "NOT patient_id <=> former_patient_id"
    ).selectExpr(
        "resource",
        "stack(2, patient_id, 1L, former_patient_id, -1L) AS (patient_id, change)",
    )
    count_deltas_df = adjustments_df.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id",
        *(
            f"if(resource = '{resource}', change, 0) AS {name}"
            for resource, name in _COUNT_COLUMN_BY_RESOURCE.items()
        ),
    )
    updates_df = union_all([patients_df, count_deltas_df])
    existing_df = totals.rows_for(updates_df).withColumn("stored", lit(True))
    patient = coalesce(F.max("arrived"), F.max("patient")).alias("patient")
    count_exprs = (sum_or_zero(name).alias(name) for name in COUNT_COLUMNS)
    is_affected = expr("bool_or(stored IS NULL) AS concerned")
    aggregated_df = (
        union_all([existing_df, updates_df])
        .groupBy("patient_id")
        .agg(patient, *count_exprs, is_affected)
    )
    return aggregated_df.filter("concerned").drop("concerned")
