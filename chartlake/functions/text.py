"""String helpers for trimming whitespace and parsing numbers and IDs.

Functions that take a column name build a single SQL expression. They are applied to dozens of
columns in every job, and building them through Column API calls would take longer than running a small job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    substr,
    substring_index,
)

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_SQL = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in WHITESPACE) + "'"
)

_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_VERSION_NUMBER_PATTERN = r"^\d{1,18}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_sql(name: str) -> str:
    return f"btrim({quoted(name)}, {_WHITESPACE_SQL})"


def strip_column(name: str) -> Column:
    """Strip a stored column. The expression is longer than `strip`, but 4x as fast if both ends are visible ASCII."""
    text = quoted(name)
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    has_visible_ascii_ends = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return expr(
        f"CASE WHEN {has_visible_ascii_ends} THEN {text} ELSE {strip_sql(name)} END"
    )


def number(name: str) -> Column:
    """Parse a string column in decimal or scientific notation as a finite double, or null if invalid.

    A plain cast is too permissive for lab results: it also accepts `1d`, `0x1p3` and `NaN`.
    """
    return expr(number_sql(name))


def number_sql(name: str) -> str:
    value = (
        f"try_cast(regexp_substr({strip_sql(name)}, r'{_NUMBER_PATTERN}') AS DOUBLE)"
    )
    return f"nullif(nullif({value}, double('inf')), double('-inf'))"


def version_number(name: str) -> Column:
    """Parse version IDs as integers so that version 10 sorts after version 9; null unless all digits."""
    return expr(
        f"try_cast(regexp_substr({strip_sql(name)}, r'{_VERSION_NUMBER_PATTERN}') AS BIGINT)"
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def reference_id(reference: Column | str) -> Column:
    """Extract the ID after the last slash of a reference such as `Patient/17`, or null if it is empty."""
    return null_if_empty(substring_index(reference, "/", -1))


def reference_id_sql(name: str) -> str:
    return f"nullif(substring_index({quoted(name)}, '/', -1), '')"


def query_parameter(url: Column | str, name: str) -> Column:
    """Return the undecoded value of the first query parameter called `name`, or null if it is absent."""
    parameters = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    matches = F.filter(
        parameters, lambda parameter: substring_index(parameter, "=", 1) == name
    )
    return substr(get(matches, 0), lit(len(name) + 2))
