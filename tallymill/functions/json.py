"""Strict parsing of JSON documents stored in a string column."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    when,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# Randomly generated so that it cannot collide with a field name in the input.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse the text into a struct of ``fields_ddl``, or null unless it is exactly one complete JSON object.

    ``from_json`` alone ignores trailing content and parses a truncated document as an empty object. To detect
    both, the text is wrapped in an array that ends with a sentinel. The sentinel is the array's second element
    only if the text is a single balanced value. Fields with a type mismatch become null, except that string fields
    accept any value as text.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY} boolean>>, faulty string"

    def unwrap_object(parsed: Column) -> Column:
        # A corrupt record means a type mismatch or invalid syntax. Only those records are reparsed to tell which.
        is_well_formed = (
            parsed["faulty"].isNull() | try_parse_json(parsed["faulty"]).isNotNull()
        )
        return when(
            get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY] & is_well_formed,
            get(parsed[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY),
        )

    return get(
        transform(
            array(from_json(envelope, schema, STRICT_JSON_OPTIONS)), unwrap_object
        ),
        0,
    )


def variant_to_string(variant: Column) -> Column:
    """Cast a string or integer variant to string; return null for other types."""
    return when(
        schema_of_variant(variant).rlike(r"\A(STRING|BIGINT|DECIMAL\(\d+,0\))\z"),
        variant.cast("string"),
    )
