"""Test that the published SQL functions match the column expressions used for flattening."""

import json
import re

from pyspark.sql.functions import col

from chartlake.functions.documents import with_json_fields
from chartlake.functions.text import number
from chartlake.plans import field_rules
from chartlake.queries.bronze import OBSERVATION_FIELDS_SQL
from chartlake.resources import OBSERVATION
from chartlake.sources.store import Store
from tests.helpers import make_bronze_df, get_final_plan, values
from tests.odd_tables import NUMBERS, EdgeCaseTableGenerator

SHARED_COLUMNS = (
    "resource_id",
    "value_num",
    "code_system",
    "code",
    "code_display",
    "patient_id",
    "encounter_id",
)

# Synthetic documents; some are intentionally malformed.
CODED_DOCUMENT = (
    '{"code": {"coding": [{"code": "c", "display": ""}], "text": " Pulse "}}'
)
DOCUMENTS = [
    CODED_DOCUMENT,
    f" {CODED_DOCUMENT}\n",
    f"{CODED_DOCUMENT} x",
    f"{CODED_DOCUMENT}]",
    f"{CODED_DOCUMENT},{CODED_DOCUMENT}",
    f"[{CODED_DOCUMENT}]",
    json.dumps(CODED_DOCUMENT),
    CODED_DOCUMENT.replace('"', "'"),
    '{"code": {"text": "first", "text": "last"}, "subject": {}, "subject": {"reference": "a/b/"}}',
    '{"code": {"coding": [{"code": 7.10, "system": "é😀"}]}, "n": 1e999, "encounter": {"reference": "urn:x"}}',
    "",
    None,
]


def test_sql_functions_match_flattening_in_new_session_without_python_udfs(
    spark, tmp_path
):
    generator = EdgeCaseTableGenerator(3)
    documents = DOCUMENTS + [
        generator.damaged(generator.document(OBSERVATION.name)) for _ in range(200)
    ]
    rows = (
        {
            "resource_id": str(n),
            "raw_json": doc,
            "value": generator.choice([*NUMBERS, "1d", "NaN", "　5."]),
        }
        for n, doc in enumerate(documents)
    )
    store = Store(spark, str(tmp_path), [OBSERVATION], "rules")
    store.bronze(OBSERVATION).write(make_bronze_df(spark, OBSERVATION, *rows))
    store.publish_layers()
    field_rules.publish_rules(spark.newSession(), "rules")

    query_session = spark.newSession()
    query_session.catalog.setCurrentDatabase("rules")
    sql_df = query_session.sql(OBSERVATION_FIELDS_SQL)
    bronze_df = (
        store.bronze(OBSERVATION).read().withColumn("value_num", number("value"))
    )
    flattened_df = with_json_fields(bronze_df, OBSERVATION.own_fields)
    assert values(sql_df, *SHARED_COLUMNS) == values(flattened_df, *SHARED_COLUMNS)
    assert values(
        sql_df.filter(col("resource_id").isin("0", "2", "8")), "code_display"
    ) == [None, " Pulse ", "last"]
    assert not re.search("Python|Arrow|Exchange", get_final_plan(sql_df))


def test_rules_propagate_nulls_and_republishing_replaces_definitions(
    spark, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setitem(
            field_rules.FIELD_RULES,
            "fhir_number",
            field_rules.FIELD_RULES["fhir_number"]._replace(body="0D"),
        )
        field_rules.publish_rules(spark, "revised")
    assert values(spark.sql("SELECT revised.fhir_number(NULL)")) == [(0,)]
    field_rules.publish_rules(spark, "revised")
    null_checks = ", ".join(
        f"revised.{name}(NULL) IS NULL AS {name}" for name in field_rules.FIELD_RULES
    )
    for session in (spark, spark.newSession()):
        assert values(session.sql(f"SELECT {null_checks}")) == [(True,) * 5]
