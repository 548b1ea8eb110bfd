"""Parsing of click events and browsing histories (traces). Goods ids are strings; account ids are numeric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    try_url_decode,
)

from tallymill.functions.generators import eval_once_drop_nulls, eval_once
from tallymill.functions.json import parse_json_object
from tallymill.functions.text import empty_to_null, is_full_match
from tallymill.operators.ordering import top_rows_per_group

DEFAULT_ACTION = "click"

# Captures account:goods from the second '='-separated field of the decoded click data.
CLICK_DATA_PATTERN = r"\A[^=]*=([0-9]{1,18}:[0-9]{1,18})(?:=|\z)"
INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Parse message payloads into one row per click. Supports batch and streaming input.

    A payload is a space-separated series of JSON envelopes, each with URL-encoded ``Data``. Malformed envelopes are
    dropped without affecting the others or their ``piece_no``.
    """
    data = col("data")
    encoded_data = data.cast("string")
    is_valid = (schema_of_variant(data) == "STRING") & ~encoded_data.rlike(
        INVALID_ESCAPE_PATTERN
    )
    click_fields = split(
        regexp_extract(try_url_decode(encoded_data), CLICK_DATA_PATTERN, 1), ":"
    )
    return (
        messages.select(
            "partition_no",
            "log_offset",
            "sent_at",
            posexplode(split("payload", " ")).alias("piece_no", "piece"),
        )
        .withColumn(
            "data",
            eval_once_drop_nulls(
                parse_json_object(col("piece"), "Data variant")["Data"]
            ),
        )
        .filter(is_valid)
        .withColumn("click", eval_once(click_fields))
        .filter(size("click") == 2)
        .select(
            "partition_no",
            "log_offset",
            "piece_no",
            "sent_at",
            get("click", 0).try_cast("bigint").alias("account_id"),
            get("click", 1).alias("goods_id"),
        )
    )


def get_latest_trace_actions(traces: DataFrame) -> DataFrame:
    """Return the last action per item in each account's latest trace, with no fallback to older traces."""
    valid_traces = traces.filter(col("account_id").isNotNull())
    return get_last_actions_per_trace(
        top_rows_per_group(
            valid_traces,
            ["account_id"],
            [desc_nulls_last("mtime"), desc("trace_id")],
            1,
        )
    )


def get_last_actions_per_trace(traces: DataFrame) -> DataFrame:
    """Return ``account_id``, ``goods_id``, ``last_action`` and ``trace_id`` for each item in each trace.

    An entry is either 'goods:action:time' or a bare goods id, which counts as a click.
    """

    def parse_event(entry: Column, position: Column) -> Column:
        action = coalesce(
            empty_to_null(split_part(entry, lit(":"), lit(2))), lit(DEFAULT_ACTION)
        )
        return struct(
            _extract_goods_id(entry).alias("goods_id"),
            position.alias("position"),
            action.alias("last_action"),
        )

    # Events are sorted by goods id and position, so an item's last event is the one just before the id changes.
    events = col("mentions")
    last_events = F.filter(
        events,
        lambda event, i: ~event["goods_id"].eqNullSafe(get(events, i + 1)["goods_id"]),
    )
    return (
        traces.withColumn(
            "mentions",
            eval_once(sort_array(transform(split("goods_ids", ","), parse_event))),
        )
        .select("account_id", "trace_id", inline(last_events))
        .filter(is_full_match(col("goods_id"), "[0-9]+"))
        .select("account_id", "goods_id", "last_action", "trace_id")
    )


def get_seen_goods(traces: DataFrame) -> DataFrame:
    """Return the distinct (``account_id``, ``goods_id``) pairs across all traces."""
    entries = traces.filter(col("account_id").isNotNull()).withColumn(
        "entry", explode(split("goods_ids", ","))
    )
    pairs = entries.select(
        "account_id", _extract_goods_id(col("entry")).alias("goods_id")
    )
    return pairs.filter(is_full_match(col("goods_id"), "[0-9]+")).distinct()


def _extract_goods_id(entry: Column) -> Column:
    return substring_index(entry, ":", 1)
