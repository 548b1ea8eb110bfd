"""Item-based recommendations from a similarity dictionary and user histories that are updated as clicks stream in."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct

from tallymill.functions.time import format_timestamp
from tallymill.operators.as_of import join_as_of
from tallymill.operators.joins import LookupTable
from tallymill.recommend.browsing import get_last_actions_per_trace
from tallymill.recommend.dictionary import parse_dictionary
from tallymill.recommend.interest import InterestModel
from tallymill.sources.tables import StoredTable


@dataclass(frozen=True)
class LiveInterest:
    """Recommender that re-reads both tables for each batch of clicks and parses only the rows the batch needs."""

    dictionary: StoredTable
    histories: StoredTable

    def model_for(self, clicks: DataFrame) -> InterestModel:
        """Build a model for ``clicks`` from the current dictionary and each account's latest history."""
        return InterestModel.of_newest(
            self._lists_for(clicks), self._histories_for(clicks)
        )

    def ranked_lists(self, clicks: DataFrame) -> DataFrame:
        """Return ``InterestModel.ranked_lists`` using each account's latest history."""
        return self.model_for(clicks).ranked_lists(clicks)

    def with_lists_as_of(self, clicks: DataFrame, event_time: Column) -> DataFrame:
        """Return the clicks that have candidates, ``ranked`` by the account's latest history as of ``event_time``.

        Adds the matched history's id as ``trace_id``, or null if there is no match. A history without a timestamp is
        treated as the oldest.
        """
        traces = self._histories_for(clicks)
        timestamped = clicks.withColumn("mtime", format_timestamp(event_time))
        matched = join_as_of(
            timestamped,
            traces.drop("goods_ids"),
            ["account_id"],
            "mtime",
            ties=["trace_id"],
        )
        # Wrap the id in a struct to make the join key null-safe.
        join_key = {"history": struct("trace_id")}
        model = InterestModel(
            self._lists_for(clicks),
            get_last_actions_per_trace(traces).withColumns(join_key),
            owner="history",
        )
        lookup = LookupTable(
            model.ranked_lists(matched.withColumns(join_key)),
            ["history", "clicked_goods"],
        )
        return lookup.join_to(
            matched.withColumns({**join_key, "clicked_goods": col("goods_id")})
        ).drop(*lookup.keys)

    def _histories_for(self, clicks: DataFrame) -> DataFrame:
        traces = self.histories.scan(
            clicks.sparkSession, ["trace_id", "account_id", "goods_ids", "mtime"]
        )
        return _filter_by_keys(traces, clicks.select("account_id"))

    def _lists_for(self, clicks: DataFrame) -> DataFrame:
        """Return the dictionary rows for the clicked items and their candidates."""
        dictionary = self.dictionary.scan(
            clicks.sparkSession, ["goods_id", "similar_goods"]
        )
        clicked = clicks.select("goods_id")
        candidates = parse_dictionary(_filter_by_keys(dictionary, clicked)).select(
            explode("entries.other_id")
        )
        return _filter_by_keys(dictionary, clicked.union(candidates))


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return LookupTable(keys_df.distinct(), keys_df.columns).join_to(df, "left_semi")
