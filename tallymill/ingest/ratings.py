"""Parser for rating lines of the form 'user item rating [epoch seconds]', delimited by tabs, commas or '::'."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, replace, split

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import DECIMAL_PATTERN, is_finite, parse_bigint

RATING_SCHEMA = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "rated_seconds": "bigint",
}

SEPARATOR_PATTERN = r"(?:\t|,|::)"
VALID_PREFIX_PATTERN = rf"\A[0-9]{{1,9}}{SEPARATOR_PATTERN}[0-9]{{1,9}}{SEPARATOR_PATTERN}{DECIMAL_PATTERN}(?:{SEPARATOR_PATTERN}|\z)"


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the ``RATING_SCHEMA`` columns; a missing or invalid timestamp becomes null.

    Delimiters may be mixed. Headers, truncated lines and ratings that are not finite decimals are dropped.
    """
    normalised_line = replace(replace("line", lit("::"), lit(",")), lit("\t"), lit(","))
    raw_fields = [
        get("fields", 0),
        get("fields", 1),
        get("fields", 2),
        parse_bigint(get("fields", 3), 10),
    ]
    typed_cols = [
        field.try_cast(dtype).alias(name)
        for field, (name, dtype) in zip(raw_fields, RATING_SCHEMA.items())
    ]
    return (
        lines_df.filter(col("line").rlike(VALID_PREFIX_PATTERN))
        .withColumn("fields", eval_once(split(normalised_line, ",", 5)))
        .select(*lines_df.drop("line").columns, *typed_cols)
        .filter(is_finite(col("rating")))
    )
