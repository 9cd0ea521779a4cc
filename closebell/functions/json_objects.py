"""Strict JSON object parsing that distinguishes missing keys from null values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_strict(json_col: str) -> Column:
    """Parse a JSON string into a variant for :func:`is_object` and :func:`top_level_text`.

    Spark stops parsing after the first value and so accepts trailing garbage. To detect this, the
    input is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the input is exactly one JSON value.
    """
    return F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )


def is_object(json_col: str, parsed_col: str) -> Column:
    """Return whether the string is exactly one valid JSON object. Never null."""
    sentinel_matches = (
        f"try_variant_get({parsed_col}, '$[1]', 'bigint') = xxhash64({json_col})"
    )
    return F.expr(rf"({sentinel_matches} AND {json_col} RLIKE r'\A\s*\{{') IS TRUE")


def top_level_text(parsed_col: str, key: str, default: str | None = None) -> Column:
    """Return a top-level field as a string: ``default`` if missing, null for JSON null."""
    value = _top_level_value(parsed_col, key)
    return F.nvl2(value, F.try_variant_get(value, "$", "string"), F.lit(default))


def is_string_field(parsed_col: str, key: str) -> Column:
    """Return whether a top-level field is a JSON string."""
    return F.schema_of_variant(_top_level_value(parsed_col, key)) == "STRING"


def top_level_array(parsed_col: str, key: str) -> Column:
    """Return a top-level field as an array of variants, or null if it is not an array."""
    return F.try_variant_get(parsed_col, f"$[0].{key}", "array<variant>")


def string_member(element: Column, key: str) -> Column:
    """Return an object's field if it is a JSON string, otherwise null."""
    return _typed_member(element, key, "STRING", "string")


def number_member(element: Column, key: str) -> Column:
    """Return an object's field if it is a JSON number, otherwise null."""
    return _typed_member(element, key, "BIGINT|DECIMAL|DOUBLE", "double")


def _typed_member(element: Column, key: str, json_types: str, sql_type: str) -> Column:
    dtype = F.schema_of_variant(F.try_variant_get(element, f"$.{key}", "variant"))
    return F.when(
        dtype.rlike(f"^({json_types})"),
        F.try_variant_get(element, f"$.{key}", sql_type),
    )


def _top_level_value(parsed_col: str, key: str) -> Column:
    return F.try_variant_get(parsed_col, f"$[0].{key}", "variant")
