"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, trailing text and the valid prefix of a malformed document. Landed
payloads are often truncated, so these functions accept only a single complete document.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    rlike,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tickertone.functions.numbers import parse_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse standard JSON into ``schema``. Declare a field as ``variant`` if its type may vary."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null."""
    return _is_complete_json(text, r"\{")


def is_json_array(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one complete JSON array. Never returns null."""
    return _is_complete_json(text, r"\[")


def is_json_document(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one complete JSON object or array. Never returns null."""
    return _is_complete_json(text, r"[\[{]")


def _is_complete_json(text: Column | str, start_pattern: str) -> Column:
    # Only a single complete value parses both as an object field and as the sole element of an array.
    wrapped = parse_strict_json(
        concat(lit('{"document":'), text, lit(',"reached_end":true}')),
        "reached_end boolean",
    )
    is_single = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return coalesce(
        rlike(text, lit(rf"^\s*{start_pattern}")) & wrapped["reached_end"] & is_single,
        lit(False),
    )


def parse_json_records(text: Column | str, schema: str) -> Column:
    """Parse a JSON array into an array of structs. Non-object elements get null fields without affecting the rest."""
    per_element = transform(
        parse_strict_json(text, "array<string>"),
        lambda element: parse_strict_json(element, schema),
    )
    return coalesce(parse_strict_json(text, f"array<{schema}>"), per_element)


def json_member(value: Column | str, name: str) -> Column:
    """Return the field ``name`` of a variant, or null if it is missing or the variant is not an object."""
    return try_variant_get(value, f"$['{name}']", "variant")


def json_number(value: Column | str) -> Column:
    """Convert a variant to a double if it is a finite JSON number. Numeric strings and booleans return null."""
    return parse_number(to_json(value))


def json_string(value: Column | str) -> Column:
    """Convert a variant to a string if it is a JSON string, otherwise return null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )
