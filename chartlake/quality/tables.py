"""Checks on stored tables: row counts, completeness, foreign keys and SCD Type 2 history integrity."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
)

from chartlake.functions.hashing import concat_hash
from chartlake.operators.frames import (
    literal_df,
    sum_or_zero,
    union_all,
    union_labelled,
)
from chartlake.operators.history import with_previous_version
from chartlake.resources import Resource


class ForeignKey(NamedTuple):
    child: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.child}_{self.parent}"


FOREIGN_KEYS = (
    ForeignKey("encounter", "patient_id", "patient"),
    ForeignKey("observation", "patient_id", "patient"),
    ForeignKey("condition", "patient_id", "patient"),
    ForeignKey("observation", "encounter_id", "encounter"),
    ForeignKey("condition", "encounter_id", "encounter"),
    ForeignKey("condition", "code", "code"),
)

# Maps each parent to its table, its key column, and an expression that distinguishes rows sharing a key.
# The code dimension has one row per combination of code, system and display.
_PARENT_KEYS = {
    "patient": ("patient", "patient_id", "''"),
    "encounter": ("encounter", "resource_id", "''"),
    "code": ("condition", "code", "to_json(array(code_system, code_display))"),
}


def compute_layer_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, current row and distinct id counts, plus column names, per table and resource type.

    Without an `is_current` column, all rows count as current. An empty table produces one row of zeros.
    """

    def compute_table_stats(df: DataFrame) -> DataFrame:
        counts = df.groupBy("resource_type").agg(
            count("*").alias("row_count"),
            count_if("is_current" if "is_current" in df.columns else lit(True)).alias(
                "current_rows"
            ),
            count_distinct("resource_id").alias("distinct_ids"),
            lit(",".join(df.columns)).alias("column_names"),
        )
        empty_table_exprs = (
            f"count(*) AS {name}"
            for name in ("row_count", "current_rows", "distinct_ids")
        )
        return union_all(
            [
                counts,
                df.selectExpr(*empty_table_exprs, "'' AS column_names").filter(
                    "row_count = 0"
                ),
            ]
        )

    return union_labelled(
        {name: compute_table_stats(df) for name, df in tables.items()}, "table_name"
    )


def profile_completeness(current_tables: Mapping[Resource, DataFrame]) -> DataFrame:
    """Profile each resource's flat columns: null, empty string and exact distinct counts, and maximum length."""

    def unpivot_columns(resource: Resource, df: DataFrame) -> DataFrame:
        string_df = df.selectExpr(
            *(f"string({name}) AS {name}" for name in resource.flat_columns)
        )
        return string_df.unpivot([], None, "column_name", "cell")

    unpivoted_df = union_labelled(
        {
            resource.name: unpivot_columns(resource, df)
            for resource, df in current_tables.items()
        },
        "resource",
    )
    all_columns_df = literal_df(
        unpivoted_df.sparkSession,
        (
            {"resource": resource.name, "column_name": name}
            for resource in current_tables
            for name in resource.flat_columns
        ),
        "resource string, column_name string",
    )
    value_counts = unpivoted_df.groupBy("resource", "column_name", "cell").agg(
        count("*").alias("cells")
    )
    return (
        union_all([value_counts, all_columns_df])
        .groupBy("resource", "column_name")
        .agg(
            sum_or_zero("cells").alias("row_count"),
            sum_or_zero(expr("if(cell IS NULL, cells, 0)")).alias("null_count"),
            sum_or_zero(expr("if(cell = '', cells, 0)")).alias("empty_count"),
            count("cell").alias("distinct_count"),
            F.max(length("cell")).alias("max_length"),
        )
    )


def audit_foreign_keys(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Count null keys, orphans and joined rows for each foreign key in the star schema, without running the joins.

    Each table is scanned once, and its rows are tagged as child or parent for each relevant foreign key. Join
    cardinality per key is the child count times the parent count. `patients` must have one row per `patient_id`.
    """

    def tag_key_roles(table: str, df: DataFrame) -> DataFrame:
        role_exprs = []
        for fk in FOREIGN_KEYS:
            parent_table, parent_key, discriminator = _PARENT_KEYS[fk.parent]
            if table == fk.child:
                role_exprs.append(f"'{fk.name}', {fk.column}, 1, string(NULL)")
            if table == parent_table:
                role_exprs.append(f"'{fk.name}', {parent_key}, 0, {discriminator}")
        return df.selectExpr(
            f"stack({len(role_exprs)}, {', '.join(role_exprs)}) AS (link_name, key, children, parent)"
        )

    tables = {
        "patient": patients,
        "encounter": encounters,
        "observation": observations,
        "condition": conditions,
    }
    tagged_df = union_all(tag_key_roles(table, df) for table, df in tables.items())
    key_counts = tagged_df.groupBy("link_name", "key").agg(
        F.sum("children").alias("children"), count_distinct("parent").alias("parents")
    )
    fk_rows = ({"link_name": fk.name} for fk in FOREIGN_KEYS)
    all_fks_df = literal_df(patients.sparkSession, fk_rows, "link_name string")
    is_orphan = "key IS NOT NULL AND parents = 0"
    return (
        union_all([key_counts, all_fks_df])
        .groupBy("link_name")
        .agg(
            sum_or_zero("children").alias("child_rows"),
            sum_or_zero(expr("if(key IS NULL, children, 0)")).alias("null_keys"),
            sum_or_zero(expr(f"if({is_orphan}, children, 0)")).alias("orphan_rows"),
            expr(f"count_if({is_orphan}) AS orphan_keys"),
            sum_or_zero(expr("if(key IS NULL, 0, children * parents)")).alias(
                "joined_rows"
            ),
        )
    )


def check_history_integrity(history: DataFrame, resource: Resource) -> DataFrame:
    """Count gaps, overlaps, `is_current` errors and hash mismatches per record, and flag valid histories."""
    hash_mismatch = ~col("version_hash").eqNullSafe(concat_hash(resource.flat_columns))
    versions_df = history.select(
        "resource_id",
        "effective_from",
        "effective_to",
        "version_hash",
        "is_current",
        hash_mismatch.alias("wrong_hash"),
    )
    error_conditions = {
        "gap_count": "before.effective_to < effective_from",
        "overlap_count": "version_no > 1 AND (before.effective_to IS NULL OR before.effective_to > effective_from)",
        "flag_errors": "is_current != (effective_to IS NULL)",
        "hash_errors": "wrong_hash",
    }
    return (
        with_previous_version(versions_df, ["effective_to"])
        .groupBy("resource_id")
        .agg(
            count("*").alias("version_count"),
            count_if("is_current").alias("current_count"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in error_conditions.items()
            ),
        )
        .withColumn(
            "is_sound",
            expr(f"current_count = 1 AND {' + '.join(error_conditions)} = 0"),
        )
    )
