"""Column expressions that flatten FHIR data types: coded concepts, names, event times and measured values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, when

from chartlake.functions.documents import JsonNode
from chartlake.functions.text import null_if_empty, strip

# Supported `value[x]` types, in order of precedence if a document has several.
VALUE_TYPES = ("Quantity", "String", "CodeableConcept", "Boolean", "Integer")

# Strings used in the `value` column for booleans, and for an explicitly null boolean or integer.
TRUE_TEXT = "True"
FALSE_TEXT = "False"
NULL_TEXT = "None"


def concept_system(concept: JsonNode) -> Column:
    return F.expr(_concept_field_exprs(concept)["system"])


def concept_code(concept: JsonNode) -> Column:
    return F.expr(_concept_field_exprs(concept)["code"])


def concept_display(concept: JsonNode) -> Column:
    """Return the display of the first coding, falling back to the concept's text."""
    return F.expr(_concept_field_exprs(concept)["display"])


def concept_sql(concept: JsonNode) -> str:
    """Return SQL for a struct of the concept's system, code and display."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in _concept_field_exprs(concept).items())})"


def given_names(name: JsonNode) -> Column:
    """Join all given names with spaces, returning an empty string if there are none."""
    return concat_ws(" ", name.texts("given"))


def full_name(name: JsonNode) -> Column:
    """Join the given names and family name, returning null if both are missing."""
    return null_if_empty(
        strip(concat_ws(" ", name.texts("given"), name.text("family")))
    )


def event_time(document: JsonNode, prefix: str) -> Column:
    """Return `<prefix>DateTime` as a string, falling back to `<prefix>Period.start`."""
    return coalesce(
        null_if_empty(document.text(f"{prefix}DateTime")),
        document.text(f"{prefix}Period.start"),
    )


def value_type(measurement: JsonNode) -> Column:
    """Return the `value[x]` type of an observation or component."""
    return coalesce(
        *(
            when(measurement.has(f"value{type_name}"), type_name)
            for type_name in VALUE_TYPES
        )
    )


def value_text(measurement: JsonNode) -> Column:
    """Return the value selected by `value_type` as a string."""
    concept = measurement.at("valueCodeableConcept")
    boolean_value = measurement.boolean("valueBoolean")
    boolean_text = (
        when(measurement.is_null("valueBoolean"), NULL_TEXT)
        .when(boolean_value, TRUE_TEXT)
        .when(~boolean_value, FALSE_TEXT)
    )
    integer_text = when(measurement.is_null("valueInteger"), NULL_TEXT)
    return (
        when(
            measurement.has("valueQuantity"),
            measurement.text_or_number("valueQuantity.value"),
        )
        .when(measurement.has("valueString"), measurement.text("valueString"))
        .when(
            measurement.has("valueCodeableConcept"),
            coalesce(null_if_empty(concept_display(concept)), concept_code(concept)),
        )
        .when(measurement.has("valueBoolean"), boolean_text)
        .otherwise(integer_text.otherwise(measurement.integer_text("valueInteger")))
    )


def value_unit(measurement: JsonNode) -> Column:
    """Return the unit of a quantity, or null for other value types."""
    return measurement.text("valueQuantity.unit")


def _concept_field_exprs(concept: JsonNode) -> dict[str, str]:
    exprs = {
        name: concept.text_sql(f"coding[0].{name}")
        for name in ("system", "code", "display")
    }
    return exprs | {
        "display": f"coalesce(nullif({exprs['display']}, ''), {concept.text_sql('text')})"
    }
