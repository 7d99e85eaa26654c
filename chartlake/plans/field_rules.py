"""The field extraction rules used in flattening, published as SQL UDFs for analysts who query raw documents.

    SELECT clinic.fhir_concept(clinic.fhir_document(raw_json):category[0]).code FROM clinic.bronze_observation

The catalog stores the function bodies, and Spark inlines them into each calling query. They therefore need neither
this package nor Python, and surrounding filters and projections are optimised as usual.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from chartlake.functions.clinical import concept_sql
from chartlake.functions.documents import (
    JsonNode,
    allow_duplicate_json_keys,
    parse_object_sql,
)
from chartlake.functions.text import number_sql, reference_id_sql, sql_text
from chartlake.sources import catalog


class FieldRule(NamedTuple):
    parameters: str
    returns: str
    body: str
    comment: str


FIELD_RULES = {
    "fhir_document": FieldRule(
        "raw_json STRING",
        "VARIANT",
        parse_object_sql("raw_json"),
        "The document in a text; null unless all of the text is one well-formed JSON object.",
    ),
    "fhir_text": FieldRule(
        "member VARIANT",
        "STRING",
        JsonNode("member").text_sql(),
        "The text of a JSON string; null for any other value.",
    ),
    "fhir_concept": FieldRule(
        "concept VARIANT",
        "STRUCT<system: STRING, code: STRING, display: STRING>",
        f"if(concept IS NULL, NULL, {concept_sql(JsonNode('concept'))})",
        "System, code and display of the first coding. A missing or empty display is the text of the concept.",
    ),
    "fhir_reference_id": FieldRule(
        "reference STRING",
        "STRING",
        reference_id_sql("reference"),
        "What follows the last slash, or all of the text if it has none; null if that is empty.",
    ),
    "fhir_number": FieldRule(
        "value STRING",
        "DOUBLE",
        number_sql("value"),
        "The finite number that a text spells in plain or exponent form, else null.",
    ),
}


def publish_rules(spark: SparkSession, database: str) -> None:
    """Create or replace the `FIELD_RULES` UDFs in a database. Other sessions keep definitions they have already used."""
    # A SQL UDF captures the session config in effect when it is created.
    allow_duplicate_json_keys(spark)
    for name, rule in FIELD_RULES.items():
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {catalog.qualify_name(spark, database, name)}({rule.parameters})"
            f" RETURNS {rule.returns} COMMENT {sql_text(rule.comment)} RETURN {rule.body}"
        )
