"""Parsers for person records in comma-delimited text, JSON Lines and pipe-delimited viewer profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    schema_of_variant_agg,
    size,
    split,
    trim,
    try_parse_json,
)

from tallymill.functions.generators import eval_once_drop_nulls, eval_once
from tallymill.functions.json import parse_json_object
from tallymill.functions.numbers import parse_bigint
from tallymill.functions.text import empty_to_null

PERSON_FIELDS = "name string, age int, address struct<city string, state string>"

# The fields of a viewer profile, in file order.
PROFILE_SCHEMA = {
    "user_id": "bigint",
    "age": "int",
    "gender": "string",
    "occupation": "string",
    "zip_code": "string",
}
MAX_DIGITS = 9


def parse_text_people(lines_df: DataFrame) -> DataFrame:
    """Parse 'name, age' lines into ``line_no``, ``name`` (untrimmed) and ``age``. Extra fields are ignored."""
    fields = col("fields")
    age = parse_bigint(trim(get(fields, 1)), MAX_DIGITS).cast("int")
    return (
        lines_df.withColumn("fields", eval_once(split("line", ",", 3)))
        .select("line_no", fields[0].alias("name"), age.alias("age"))
        .filter(col("age").isNotNull())
    )


def parse_json_people(lines_df: DataFrame) -> DataFrame:
    """Parse lines that are one complete JSON object into ``line_no``, ``name``, ``age`` and ``address``."""
    person = parse_json_object(col("line"), PERSON_FIELDS)
    return lines_df.select(
        "line_no", eval_once_drop_nulls(person).alias("person")
    ).select("line_no", "person.*")


def infer_json_schema(lines_df: DataFrame) -> str:
    """Infer the merged schema of all JSON object lines, to reveal fields that a load would miss."""
    objects_df = lines_df.filter(col("line").rlike(r"\A\s*\{"))
    return objects_df.select(schema_of_variant_agg(try_parse_json("line"))).first()[0]


def parse_viewer_profiles(lines_df: DataFrame) -> DataFrame:
    """Parse pipe-delimited lines into ``line_no`` and the ``PROFILE_SCHEMA`` columns.

    Lines with the wrong field count or a non-numeric user ID are dropped. Fields are not unquoted or trimmed.
    Empty strings and numeric fields that are not plain digits become null.
    """

    def parse_field(index: int, name: str):
        text = get("fields", index)
        data_type = PROFILE_SCHEMA[name]
        return (
            empty_to_null(text)
            if data_type == "string"
            else parse_bigint(text, MAX_DIGITS).cast(data_type)
        ).alias(name)

    return (
        lines_df.withColumn("fields", eval_once(split("line", r"\|")))
        .filter(size("fields") == len(PROFILE_SCHEMA))
        .select(
            "line_no",
            *[parse_field(index, name) for index, name in enumerate(PROFILE_SCHEMA)]
        )
        .filter(col("user_id").isNotNull())
    )
