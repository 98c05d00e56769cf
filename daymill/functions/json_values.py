"""Strictly typed access to JSON through Spark's VARIANT type.

``from_json`` coerces numbers in string fields to strings and drops the fields after an invalid
one. Here a value of the wrong type becomes null without affecting the other fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    forall,
    get,
    lit,
    schema_of_variant,
    size,
    substring,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Preserve null fields and microsecond timestamp precision.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# JSON types, keyed by the first three letters of the corresponding VARIANT type.
_JSON_TYPE_BY_PREFIX = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}
_COMPATIBLE_TYPE_PREFIXES = {
    StringType: ["STR"],
    LongType: ["BIG"],
    DoubleType: ["BIG", "DEC", "DOU"],
    BooleanType: ["BOO"],
}


def to_json_text(value: Column) -> Column:
    """Serialize a struct or array as single-line JSON, preserving null fields."""
    return to_json(value, JSON_WRITE_OPTIONS)


def parse_json_strict(text: Column) -> Column:
    """Parse text as a VARIANT, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value, so it would accept ``{} junk``. To reject trailing
    content, the text is wrapped in an array with its own hash as a sentinel second element. The
    parser only reaches the sentinel if it directly follows the value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    valid_pairs = F.filter(
        array(wrapped.try_cast("array<variant>")),
        lambda pair: (size(pair) == 2) & (get(pair, 1).try_cast("string") == sentinel),
    )
    return get(get(valid_pairs, 0), 0)


def get_json_type(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return create_map(
        *[lit(item) for pair in _JSON_TYPE_BY_PREFIX.items() for item in pair]
    )[_get_variant_type_prefix(value)]


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON string, integer, number or boolean to ``data_type``, returning null on a type mismatch."""
    return when(
        _get_variant_type_prefix(value).isin(
            _COMPATIBLE_TYPE_PREFIXES[type(data_type)]
        ),
        value.try_cast(data_type),
    )


def members(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object as a struct of VARIANTs, returning null for non-objects."""
    return value.try_cast(_build_variant_schema(keys))


def parse_object_array(value: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON array into structs with the given ``keys``. Non-object elements become null."""
    return value.try_cast(ArrayType(_build_variant_schema(keys)))


def is_object_array(objects: Column) -> Column:
    """Check whether a ``parse_object_array`` result came from an array containing only objects."""
    return coalesce(forall(objects, lambda element: element.isNotNull()), lit(False))


def cast_members(record: Column, schema: StructType) -> list[Column]:
    """Cast a struct of VARIANTs to one column per ``schema`` field. Values of the wrong type become null."""
    return [
        cast_json_value(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _get_variant_type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _build_variant_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, VariantType()) for key in keys])
