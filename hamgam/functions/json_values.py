"""Strict JSON parsing and exact serialization.

Responses and requests are often truncated or have an unexpected structure, and `7`, `7.0` and `"7"`
mean different things in them. Each string is parsed once into a variant, which preserves the distinction.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from hamgam.functions.text import WHITESPACE_CHARS

# Spark's parsers ignore anything after the first value, so the input is wrapped in an array followed by this sentinel.
# The sentinel is random, so it is the second element only if the input contains exactly one value.
END_SENTINEL = f"end_{uuid.uuid4().hex}"
# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
)


def parse_json_object(text: Column | str) -> Column:
    """Parse a string into a variant, returning null unless it is a single valid JSON object."""
    return _parse_if_enclosed(text, "{", "}")


def parse_json_array(text: Column | str) -> Column:
    """Parse a string into an array of variants, returning null unless it is a single valid JSON array."""
    return json_list(_parse_if_enclosed(text, "[", "]"), "$")


def quote_json_numbers(text: Column | str) -> Column:
    """Quote every number in a JSON document so that parsing preserves its original representation."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def is_json_object(value: Column | str) -> Column:
    return coalesce(schema_of_variant(value).startswith("OBJECT"), lit(False))


def json_integer(value: Column | str, path: str) -> Column:
    """Return the JSON integer at `path`, or null for strings, fractional numbers and any other type."""
    return when(
        _has_type(value, path, "BIGINT"), try_variant_get(value, path, "bigint")
    )


def json_id(value: Column | str, path: str) -> Column:
    """Return the JSON integer at `path`, treating 0 (no ID) as null."""
    number = try_variant_get(value, path, "bigint")
    return when((number != 0) & _has_type(value, path, "BIGINT"), number)


def json_string(value: Column | str, path: str) -> Column:
    """Return the JSON string at `path`, or null for any other type."""
    return when(_has_type(value, path, "STRING"), json_text(value, path))


def json_text(value: Column | str, path: str) -> Column:
    """Return the value at `path` cast to a string, or null if it is missing or JSON null."""
    return try_variant_get(value, path, "string")


def json_list(value: Column | str, path: str) -> Column:
    """Return the value at `path` as an array of variants, or null if it is not a JSON array."""
    return try_variant_get(value, path, "array<variant>")


def build_struct(fields: dict[str, object]) -> Column:
    """Build a struct from field names and values. Plain Python values, including `[]`, become literals."""
    return struct(*(_to_literal(value).alias(name) for name, value in fields.items()))


def to_json_object(fields: dict[str, object]) -> Column:
    """Serialize fields as a JSON object. Nulls are included because they tell the CRM to clear a value."""
    return to_json(build_struct(fields), {"ignoreNullFields": "false"})


def prepend_array_field(json_object: Column, name: str, elements: Column) -> Column:
    """Prepend an array field to a non-empty JSON object. `elements` must already be serialized as JSON."""
    return concat(
        lit(f'{{"{name}":['), elements, lit("],"), substr(json_object, lit(2))
    )


def _parse_if_enclosed(text: Column | str, opening: str, closing: str) -> Column:
    """Parse only strings enclosed in the expected delimiters, since parse failures are slow."""
    trimmed = btrim(text, lit(WHITESPACE_CHARS))
    has_delimiters = trimmed.startswith(opening) & trimmed.endswith(closing)
    wrapped = try_parse_json(
        when(has_delimiters, concat(lit("["), text, lit(f',"{END_SENTINEL}"]')))
    )
    # Extracting the value inside a `when` branch would parse the string twice.
    return get(
        array(_get_field(wrapped, "$[0]")),
        when(json_text(wrapped, "$[1]") == END_SENTINEL, 0),
    )


def _get_field(value: Column | str, path: str) -> Column:
    return try_variant_get(value, path, "variant")


def _has_type(value: Column | str, path: str, sql_type: str) -> Column:
    return schema_of_variant(_get_field(value, path)) == sql_type


def _to_literal(value: object) -> Column:
    return value if isinstance(value, Column) else lit(value)
