"""Patient reports: event timelines, orphaned patient references and record linkage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, lower

from chartlake.functions.documents import JsonNode, with_json_fields
from chartlake.functions.text import reference_id, strip
from chartlake.functions.times import instant
from chartlake.operators.frames import lookup_join, union_labelled
from chartlake.operators.graphs import connected_components, resolve_chains
from chartlake.operators.ordering import scan
from chartlake.reports.star import COUNT_COLUMNS
from chartlake.session import materialize


def build_timeline(
    encounters: DataFrame, observations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Number each patient's timestamped events chronologically and add the previous event's timestamp."""
    onset = coalesce(instant("onset_datetime"), instant("recorded_date"))
    sources = {
        "Encounter": (encounters, "type_code", instant("period_start")),
        "Observation": (observations, "code", instant("effective_datetime")),
        "Condition": (conditions, "code", onset),
    }
    event_dfs = {
        name: df.select(
            "patient_id",
            "resource_id",
            col(code_column).alias("code"),
            event_at.alias("event_at"),
        )
        for name, (df, code_column, event_at) in sources.items()
    }
    timeline_df = scan(
        union_labelled(event_dfs, "resource").dropna(subset=["patient_id", "event_at"]),
        ["patient_id"],
        ["event_at", "resource", "resource_id"],
        sums={"event_no": lit(1)},
        previous={"previous_event_at": col("event_at")},
    )
    return timeline_df.select(
        "patient_id",
        "event_no",
        "resource",
        "resource_id",
        "code",
        "event_at",
        "previous_event_at",
    )


def find_missing_patients(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Return ids referenced by facts but missing from `patients`, with fact counts and a reference for fetching them."""
    reference_dfs = (
        df.select("patient_id", "patient_reference")
        for df in (encounters, observations, conditions)
    )
    count_exprs = (
        count_if(col("counted_as") == name).alias(name) for name in COUNT_COLUMNS
    )
    return (
        union_labelled(dict(zip(COUNT_COLUMNS, reference_dfs)), "counted_as")
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(*count_exprs, F.min("patient_reference").alias("example_reference"))
        .join(patients, "patient_id", "left_anti")
    )


def resolve_links(patients: DataFrame) -> DataFrame:
    """Resolve each current patient to its surviving record by following `replaced-by` links.

    Links to unknown patients are ignored. Chains that lead into a cycle have a null `survivor_id`.
    """

    def extract_successor_id(doc: JsonNode) -> Column:
        return strip(
            reference_id(
                doc.at("link")
                .first_where("type", "replaced-by")
                .text("other.reference")
            )
        )

    nodes_df = materialize(
        with_json_fields(patients, {"successor": extract_successor_id}).selectExpr(
            "resource_id AS node", "successor"
        )
    )
    known_ids_df = nodes_df.selectExpr("node AS successor")
    edges_df = lookup_join(
        nodes_df.filter("successor IS NOT NULL"),
        known_ids_df,
        ["successor"],
        "left_semi",
    )
    resolved_df = resolve_chains(edges_df).withColumn("in_loop", isnull("last"))
    return nodes_df.join(resolved_df, "node", "left").selectExpr(
        "node AS patient_id",
        "if(in_loop IS NULL, node, last) AS survivor_id",
        "int(if(in_loop IS NULL, 0, hops)) AS hops",
        "in_loop IS TRUE AS in_loop",
    )


def summarize_merged_patients(summary_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Roll up patient summary counts to the surviving patients identified by `resolve_links`.

    `record_count` is the number of records per survivor. A record whose links lead into a cycle keeps its own id.
    """
    return (
        summary_df.join(links_df, "patient_id")
        .groupBy(coalesce("survivor_id", "patient_id").alias("patient_id"))
        .agg(
            count("*").alias("record_count"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
    )


def find_duplicate_clusters(patients: DataFrame) -> DataFrame:
    """Cluster likely duplicates and return each current patient's cluster id (the lowest member id) and size.

    Two records match on full name and birth date, or on given name and phone. Names are compared in
    lowercase. Each record is linked only to the lowest id with the same match key, avoiding all-pairs edges.
    """
    lowercase_names = (lower(name).alias(name) for name in ("full_name", "given_name"))
    nodes_df = materialize(
        patients.select(
            col("resource_id").alias("node"), *lowercase_names, "birth_date", "phone"
        )
    )
    join_keys = ["rule", "name", "detail"]
    match_keys_expr = "stack(2, 'birth', full_name, birth_date, 'phone', given_name, phone) AS (rule, name, detail)"
    match_keys_df = nodes_df.selectExpr("node AS a", match_keys_expr).filter(
        "name != '' AND detail != ''"
    )
    duplicate_keys_df = (
        match_keys_df.groupBy(*join_keys)
        .agg(F.min("a").alias("b"), count("*").alias("records"))
        .filter("records > 1")
    )
    components_df = connected_components(
        lookup_join(match_keys_df, duplicate_keys_df, join_keys)
    )
    sizes_df = components_df.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    members_df = nodes_df.join(components_df, "node", "left").selectExpr(
        "node AS patient_id", "coalesce(root, node) AS cluster_id"
    )
    return lookup_join(members_df, sizes_df, ["cluster_id"], "left").fillna(
        1, ["cluster_size"]
    )
