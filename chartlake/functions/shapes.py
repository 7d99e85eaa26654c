"""Schema evolution helpers for merging data types and casting columns to a declared type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from chartlake.functions.text import quoted, strip_sql
from chartlake.functions.times import parse_timestamp_sql

# Takes a column path and two conflicting types. Returns the type to use, or raises.
TypeResolver = Callable[[str, DataType, DataType], DataType]


def merge_types(
    existing: DataType,
    incoming: DataType,
    resolve_conflict: TypeResolver,
    path: str = "",
) -> DataType:
    """Merge two types recursively. Struct fields are matched by case-insensitive name, and new fields are appended."""
    match existing, incoming:
        case StructType(), StructType():
            fields: dict[str, StructField] = {}
            for field in (*existing, *incoming):
                base_field = fields.get(field.name.lower(), field)
                data_type = merge_types(
                    base_field.dataType,
                    field.dataType,
                    resolve_conflict,
                    f"{path}.{base_field.name}".lstrip("."),
                )
                fields[field.name.lower()] = StructField(base_field.name, data_type)
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_types(
                    existing.elementType, incoming.elementType, resolve_conflict, path
                )
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                merge_types(
                    existing.valueType, incoming.valueType, resolve_conflict, path
                ),
            )
        case (NullType(), other) | (other, NullType()):
            return other
    return (
        existing if existing == incoming else resolve_conflict(path, existing, incoming)
    )


def cast_column(field: StructField, target_type: DataType) -> Column:
    """Cast a column to `target_type`. Timestamps default to UTC, and unparseable ones raise instead of becoming null."""
    name = quoted(field.name)
    if target_type == TimestampType() and field.dataType in (
        StringType(),
        TimestampNTZType(),
        DateType(),
    ):
        text = (
            strip_sql(field.name)
            if field.dataType == StringType()
            else f"string({name})"
        )
        parse_error = raise_error(
            concat(lit(f"{field.name} holds text that is no time: "), expr(text))
        )
        return coalesce(
            expr(parse_timestamp_sql(f"replace({text}, ' ', 'T')")),
            when(expr(text) != "", parse_error),
        )
    return col(name).cast(target_type)
