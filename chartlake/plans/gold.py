"""Gold layer: the star schema, fully refreshed from the current records and registered for SQL queries."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from chartlake.functions.text import sql_text
from chartlake.operators.frames import literal_df, row_counts, union_labelled
from chartlake.reports import star
from chartlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from chartlake.session import map_parallel, run_parallel
from chartlake.sources.store import Store
from chartlake.sources.stored import TableWrite

# Table name -> (builder function, resource whose current records are its input).
TABLES = {
    "gold_dim_patient": (star.dim_patient, PATIENT),
    "gold_dim_condition_code": (star.dim_condition_code, CONDITION),
    "gold_fact_encounter": (star.fact_encounter, ENCOUNTER),
    "gold_fact_observation": (star.fact_observation, OBSERVATION),
    "gold_fact_condition": (star.fact_condition, CONDITION),
}

VIEWS = {
    "gold_vw_patient_summary": star.PATIENT_SUMMARY_SQL,
    "gold_vw_encounters_by_patient": star.ENCOUNTERS_BY_PATIENT_SQL,
    "gold_vw_conditions_by_patient": star.CONDITIONS_BY_PATIENT_SQL,
    "gold_vw_observations_numeric": star.OBSERVATIONS_NUMERIC_SQL,
}
_VIEW_INPUTS = {
    "patients": "gold_dim_patient",
    "encounters": "gold_fact_encounter",
    "observations": "gold_fact_observation",
    "conditions": "gold_fact_condition",
}
_CODE_DIMENSION = "gold_dim_condition_code"
_LISTING_SCHEMA = (
    "object_name string, object_type string, row_count bigint, patient_count bigint"
)


def publish_gold(
    store: Store, current_dfs: Mapping[Resource, DataFrame] | None = None
) -> dict[str, int]:
    """Overwrite the Gold tables, register them and their views, and log the row counts.

    Reads the store's current records unless `current_dfs` is provided. All tables are staged
    before any is committed. Returns the logged counts.
    """

    def stage_table(name: str) -> TableWrite:
        build_table, resource = TABLES[name]
        return store.gold(name).stage(
            build_table(
                current_dfs[resource]
                if current_dfs
                else store.history(resource).outline()
            )
        )

    staged_writes = dict(zip(TABLES, map_parallel(store.spark, stage_table, TABLES)))
    map_parallel(
        store.spark, lambda name: store.gold(name).commit(staged_writes[name]), TABLES
    )

    counts = _build_log_counts(
        {name: write.counts["rows"] for name, write in staged_writes.items()}
    )
    schema = ", ".join(["built_at timestamp", *(f"{name} bigint" for name in counts)])
    log_df = literal_df(
        store.spark, [{"built_at": datetime.now(UTC), **counts}], schema
    )
    run_parallel(
        store.spark, lambda: register_gold(store), lambda: store.gold_log.write(log_df)
    )
    return counts


def count_gold_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row counts that `publish_gold` would log for the five given Gold tables."""
    return _build_log_counts(dict(row_counts(tables).collect()))


def register_gold(store: Store) -> None:
    """Register the store's Gold tables and their views so they can be queried by name in SQL."""
    map_parallel(
        store.spark, lambda name: store.register(name, store.gold(name)), TABLES
    )
    input_tables = {
        placeholder: store.sql_name(name) for placeholder, name in _VIEW_INPUTS.items()
    }
    view_type = "VIEW" if store.database else "TEMPORARY VIEW"
    for name, query in VIEWS.items():
        store.spark.sql(
            f"CREATE OR REPLACE {view_type} {store.sql_name(name)} AS {query.format(**input_tables)}"
        )


def list_gold_objects(store: Store) -> DataFrame:
    """Return the name, type, row count and distinct patient count of each registered Gold table and view."""
    database_clause = f"IN {store.database}" if store.database else ""
    registered_names = {
        row.tableName
        for row in store.spark.sql(
            f"SHOW TABLES {database_clause} LIKE 'gold_*'"
        ).collect()
    }
    names = [name for name in (*TABLES, *VIEWS) if name in registered_names]
    if not names:
        return literal_df(store.spark, [], _LISTING_SCHEMA)

    patient_id_exprs = dict.fromkeys(names, "patient_id") | {_CODE_DIMENSION: "NULL"}
    queries = [
        f"SELECT '{name}', 1, {patient_id_exprs[name]} FROM {store.sql_name(name)}"
        for name in names
    ]
    # Add a zero-weight row per object so that empty tables and views still appear in the result.
    queries.append(f"SELECT explode(array({', '.join(map(sql_text, names))})), 0, NULL")
    return store.spark.sql(
        f"""SELECT object_name, if(startswith(object_name, 'gold_vw_'), 'view', 'table') AS object_type,
            sum(weight) AS row_count,
            if(object_name = '{_CODE_DIMENSION}', NULL, count(DISTINCT patient_id)) AS patient_count
        FROM ({" UNION ALL ".join(queries)}) AS listed(object_name, weight, patient_id)
        GROUP BY object_name"""
    )


def _build_log_counts(table_counts: Mapping[str, int]) -> dict[str, int]:
    """Key the table row counts by log column name and add the patient summary count (one row per patient)."""
    counts = {name.removeprefix("gold_"): table_counts[name] for name in TABLES}
    return {**counts, "gold_patient_summary": counts["dim_patient"]}
