"""Row hashes for change detection."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    col,
    concat_ws,
    expr,
    isnan,
    map_from_arrays,
    map_keys,
    sha2,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from chartlake.functions.text import quoted
from chartlake.functions.times import JSON_TIMESTAMP_OPTIONS

CONCAT_HASH_SEPARATOR = "||"


def concat_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns cast to strings and concatenated in order. Nulls hash as empty strings."""
    string_cols = (
        expr(f"coalesce(CAST({quoted(name)} AS STRING), '')") for name in columns
    )
    return sha2(concat_ws(CONCAT_HASH_SEPARATOR, *string_cols), 256)


def canonical_hash(schema: StructType, ignore: Collection[str] = ()) -> Column:
    """Return the SHA-256 of a row serialized as JSON, with keys sorted recursively.

    Null and NaN columns are omitted, so neither reordering columns nor adding a null column changes
    the hash. Nulls and empty strings hash differently.
    """
    names = sorted(name for name in schema.names if name not in ignore)
    canonical_row = struct(
        *(
            _canonicalize(col(quoted(name)), schema[name].dataType).alias(name)
            for name in names
        )
    )
    options = {
        **JSON_TIMESTAMP_OPTIONS,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "true",
    }
    return sha2(to_json(canonical_row, options), 256)


def _canonicalize(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _canonicalize(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = array_sort(map_keys(value))
        return map_from_arrays(
            keys,
            transform(keys, lambda key: _canonicalize(value[key], data_type.valueType)),
        )
    if isinstance(data_type, StructType):
        fields = (
            _canonicalize(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        )
        return when(value.isNotNull(), struct(*fields))
    return value
