"""Parsing of strings that should each contain exactly one JSON object."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The key is random so that input cannot collide with it, accidentally or deliberately.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse JSON as a STRUCT or MAP. Return null unless the entire string is one well-formed object.

    A field of the wrong type becomes null without affecting the others. On its own, ``from_json`` ignores
    anything after the first object, and returns the same value for malformed input as for ``{}``. The string
    is therefore parsed as an array element, and is valid only if the next element is the end sentinel.
    Structs get an extra field for that sentinel.
    """
    if data_type.startswith("STRUCT"):
        data_type = f"{data_type.removesuffix('>')}, {_END_SENTINEL} INT>"
    json_array = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    items = F.from_json(json_array, f"ARRAY<{data_type}>", _STANDARD_JSON)
    return F.get(items, F.when(F.get(items, 1)[_END_SENTINEL].isNotNull(), 0))


def json_value_type(variant_type: Column) -> Column:
    """Map the ``schema_of_variant`` of a JSON value to ``number``, ``text``, ``null`` or ``other``."""
    return (
        F.when(
            variant_type.startswith("DECIMAL") | variant_type.isin("BIGINT", "DOUBLE"),
            "number",
        )
        .when(variant_type == "STRING", "text")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .otherwise("other")
    )
