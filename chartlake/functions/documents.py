"""Defensive parsing of JSON that may be incomplete or may not match the expected schema."""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get_json_object,
    lit,
    regexp_replace,
    replace,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# Sentinel key, randomized to avoid collisions with input. It tags injected values and never appears in results.
_MARKER = f"m{secrets.token_hex(8)}"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Numbers that round-trip through Spark unchanged: moderate magnitude, few digits and no trailing fractional zero.
_ROUND_TRIP_NUMBER_PATTERN = (
    r"(?:-?(?!0\.000)\d{1,6}\.\d{0,5}[1-9]|-?[1-9]\d{0,17}|0)(?![\d.eE])"
)
_SURROGATE_PAIR_OR_BACKSLASHES = r"(\\uD[89AB]\w\w\\uD[C-F]\w\w)|(\\\\?)"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, unless the session already sets this option."""
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, fields_ddl: str
) -> DataFrame:
    """Parse `text` into the struct `output_col` using `fields_ddl`; null unless it is exactly one valid JSON object.

    A field with a type mismatch becomes null without affecting the other fields. For duplicate keys,
    the last value is kept.
    """
    allow_duplicate_json_keys(df.sparkSession)
    # Spark ignores content after the first JSON value. The input is exactly one value if the sentinel comes second.
    envelope = concat(lit(f'{{"{_MARKER}":['), text, lit(f',{{"{_MARKER}":true}}]}}'))
    parsed = from_json(
        envelope,
        f"{_MARKER} array<struct<{fields_ddl}, {_MARKER}: boolean>>, suspect string",
        _STRICT_JSON_OPTIONS,
    )
    # Both syntax errors and type mismatches set the corrupt record column `suspect`; recheck syntax only for those rows.
    is_well_formed = f"get(_json.{_MARKER}, 1).{_MARKER} AND (_json.suspect IS NULL OR json_object_keys(_json.suspect) IS NOT NULL)"
    # `explode` acts as an optimizer barrier, so the parse runs once instead of being inlined into every later filter.
    return (
        df.withColumn("_json", explode(array(parsed)))
        .withColumn(
            output_col,
            expr(f"CASE WHEN {is_well_formed} THEN get(_json.{_MARKER}, 0) END"),
        )
        .drop("_json")
    )


def parse_object_sql(text: str) -> str:
    """Return SQL that parses `text` once into a variant; null unless it is exactly one valid JSON object."""
    # The sentinel comes second only after exactly one value. If the input closes the array itself, parsing stops before it.
    pair_sql = (
        f"""CAST(try_parse_json('[' || {text} || ',"{_MARKER}"]') AS array<variant>)"""
    )
    validated_sql = f"transform(array({pair_sql}), pair -> if(try_cast(get(pair, 1) AS string) = '{_MARKER}', get(pair, 0), NULL))[0]"
    return rf"if({text} RLIKE r'^\s*\{{', {validated_sql}, NULL)"


def wrap_numbers(text: Column) -> Column:
    """Wrap numbers that Spark would reformat or round in sentinel objects to preserve precision (`7.10` vs. `7.1`)."""
    next_lossy_number_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_ROUND_TRIP_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    may_have_lossy_number = text.rlike(
        rf"[:,\[]\s*+(?=[-\d])(?!{_ROUND_TRIP_NUMBER_PATTERN}){_NUMBER_PATTERN}\s*+[,\]}}]"
    )
    return when(
        may_have_lossy_number,
        regexp_replace(text, next_lossy_number_pattern, f'$1{{"{_MARKER}":"$2"}}'),
    ).otherwise(text)


def is_non_empty_object(text: Column) -> Column:
    """Check whether compact JSON is a non-empty object, excluding wrapped numbers."""
    return text.startswith('{"') & ~text.startswith(f'{{"{_MARKER}')


def restore_json_literals(text: Column) -> Column:
    """Unwrap numbers and unescape characters above U+FFFF in JSON serialized by Spark."""
    # Escape quotes and all backslashes outside surrogate pairs, so parsing as a JSON string decodes only those pairs.
    escaped = replace(
        regexp_replace(text, _SURROGATE_PAIR_OR_BACKSLASHES, "$1$2$2"),
        lit('"'),
        lit('\\"'),
    )
    decoded = when(
        text.contains("\\uD"),
        get_json_object(concat(lit('["'), escaped, lit('"]')), "$[0]"),
    )
    restored = regexp_replace(
        decoded.otherwise(text), rf'\{{"{_MARKER}":"([^"]+)"\}}', "$1"
    )
    return when(text.contains("\\uD") | text.contains(_MARKER), restored).otherwise(
        text
    )


class JsonNode:
    """Null-safe accessor for a path in a JSON value. Missing fields and type mismatches yield null.

    `variant_sql` is the SQL expression for a variant column. Paths are relative to the node, such as
    `name[0].family`; the empty path refers to the node itself.
    """

    def __init__(self, variant_sql: str, path: str = ""):
        self._variant = variant_sql
        self._path = path

    def at(self, path: str) -> JsonNode:
        return JsonNode(
            self._variant, self._path + ("." if path[:1].isalpha() else "") + path
        )

    def first_where(self, field: str, value: str) -> JsonNode:
        """Return the first element of this array whose `field` equals the string `value`."""
        predicate = f"element -> {JsonNode('element').at(field)._text()} = '{value}'"
        return JsonNode(f"get(filter({self._as('array<variant>')}, {predicate}), 0)")

    def has(self, path: str) -> Column:
        """Check whether the field exists, even if it is a JSON null."""
        return expr(f"{self.at(path)._as('variant')} IS NOT NULL")

    def is_null(self, path: str) -> Column:
        """Check whether the field is an explicit JSON null."""
        return expr(f"is_variant_null({self.at(path)._as('variant')})")

    def text(self, path: str = "") -> Column:
        return expr(self.text_sql(path))

    def text_sql(self, path: str = "") -> str:
        return self.at(path)._text()

    def texts(self, path: str) -> Column:
        """Extract an array of strings, with null in place of non-string elements."""
        return expr(f"CAST({self.at(path)._as('array<binary>')} AS ARRAY<STRING>)")

    def text_or_number(self, path: str) -> Column:
        """Extract a string, or the original text of a number."""
        node = self.at(path)
        number_sql = node._if_type("BIGINT|DECIMAL|DOUBLE", "string")
        return expr(
            f"coalesce({node._text()}, {node.at(_MARKER)._text()}, {number_sql})"
        )

    def integer_text(self, path: str) -> Column:
        """Extract the original text of a number that has no decimal point or exponent."""
        node = self.at(path)
        wrapped_integer_sql = f"regexp_substr({node.at(_MARKER)._text()}, '^-?[0-9]+$')"
        return expr(
            f"coalesce({node._if_type('BIGINT', 'string')}, {wrapped_integer_sql})"
        )

    def boolean(self, path: str) -> Column:
        return expr(self.at(path)._if_type("BOOLEAN", "boolean"))

    def elements(self, path: str) -> Column:
        """Extract an array of variants."""
        return expr(self.at(path)._as("array<variant>"))

    def _as(self, data_type: str) -> str:
        if data_type == "variant" and not self._path:
            return self._variant
        return f"try_variant_get({self._variant}, '${self._path}', '{data_type}')"

    def _text(self) -> str:
        # Any variant can be cast to string, but only a JSON string can be cast to binary.
        return f"CAST({self._as('binary')} AS STRING)"

    def _if_type(self, type_pattern: str, data_type: str) -> str:
        actual_type_sql = f"schema_of_variant({self._as('variant')})"
        return f"CASE WHEN {actual_type_sql} RLIKE '^({type_pattern})' THEN {self._as(data_type)} END"


# Maps each output column name to a function that extracts its value from a document.
FieldExtractors = Mapping[str, Callable[[JsonNode], Column]]


class _RootNode(JsonNode):
    """Document root that tracks which top-level fields are accessed, so the parser can skip the rest."""

    def __init__(self) -> None:
        super().__init__("_document")
        self.members: set[str] = set()

    def at(self, path: str) -> JsonNode:
        field, subpath = re.fullmatch(r"(\w+)(.*)", path).groups()
        self.members.add(field)
        return JsonNode(f"_document.`{field}`", subpath)


def with_json_fields(
    df: DataFrame, extractors: FieldExtractors, source_col: str = "raw_json"
) -> DataFrame:
    """Add one column per extractor from the JSON document in `source_col`, preserving number formatting.

    If a document is not a valid JSON object, all of its fields are treated as missing.
    """
    document = _RootNode()
    columns = {name: extract(document) for name, extract in extractors.items()}
    fields_ddl = ", ".join(f"`{field}`: variant" for field in sorted(document.members))
    return (
        with_parsed_json(df, "_document", wrap_numbers(col(source_col)), fields_ddl)
        .withColumns(columns)
        .drop("_document")
    )
