"""Strict JSON parsing that accepts exactly one complete object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_AMBIGUOUS_STRING_PATTERN = r'\A(?:["\[{]|(?:true|false|[-+.\deE]++)\z)'


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` into a struct with the given schema, or return null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content and returns partial results for truncated objects. To detect both, the text
    is parsed as the first element of an array, followed by a sentinel object holding the text's hash. The parser only
    reaches the sentinel if the text is one complete value. Numeric fields with a value of another type are null.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped_json, f"array<struct<{schema_ddl}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    # Bind the parsed array to a lambda variable so the text is parsed only once despite multiple references.
    return transform(
        array(parsed),
        lambda pair: when(get(pair, 1)["_seal"] == sentinel, get(pair, 0)),
    )[0]


def json_string(text: Column, parsed: Column, field: str) -> Column:
    """Return ``field`` of the object ``parsed`` from ``text`` if it is a JSON string, otherwise null.

    Spark coerces any JSON value into a string field. Only ambiguous values, such as 12 versus "12", are parsed again.
    """
    value = parsed[field]
    json_type = schema_of_variant(from_json(text, f"{field} variant")[field])
    return when(
        value.isNotNull()
        & (~value.rlike(_AMBIGUOUS_STRING_PATTERN) | (json_type == "STRING")),
        value,
    )
