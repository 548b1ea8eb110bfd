"""The similarity dictionary, which maps each ``goods_id`` to a ``similar_goods`` string 'other:similarity,...'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import DECIMAL_PATTERN, is_finite
from tallymill.functions.text import is_full_match


def parse_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return ``goods_id`` and its valid ``entries`` (``other_id``, ``similarity``), keeping order and duplicates."""

    def parse_entry(entry: Column) -> Column:
        return struct(
            substring_index(entry, ":", 1).alias("other_id"),
            substring_index(entry, ":", -1).try_cast("double").alias("similarity"),
        )

    well_formed = F.filter(
        split("similar_goods", ","),
        lambda entry: is_full_match(entry, f"[0-9]+:{DECIMAL_PATTERN}"),
    )
    entries = F.filter(
        transform(well_formed, parse_entry),
        lambda entry: is_finite(entry["similarity"]),
    )
    return dictionary.select("goods_id", eval_once(entries).alias("entries"))


def format_dictionary(neighbours: DataFrame) -> DataFrame:
    """Build the dictionary from top-k neighbour rows (``goods_id``, ``place``, ``other_id``, ``similarity``)."""
    entry = struct("place", concat_ws(":", "other_id", "similarity").alias("text"))
    similar_goods = array_join(sort_array(collect_list(entry))["text"], ",")
    return neighbours.groupBy("goods_id").agg(similar_goods.alias("similar_goods"))
