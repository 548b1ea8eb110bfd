"""Streaming jobs that generate recommendations from a clickstream."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    current_timestamp,
    desc,
    lit,
    split,
    timestamp_add,
    unix_millis,
)

from tallymill.operators.joins import LookupTable
from tallymill.paths import Location
from tallymill.plans.lineage import cached
from tallymill.recommend.browsing import parse_clicks
from tallymill.recommend.interest import InterestModel
from tallymill.recommend.live import LiveInterest
from tallymill.streaming.job import StreamJob
from tallymill.streaming.outputs import (
    KeyedTable,
    appending,
    merge_keep_first,
    write_and_read,
)

LIST_SEPARATOR = "{/c}"
CLICK_POSITION = ("partition_no", "log_offset", "piece_no")
CLICK_ORDER = ("sent_at", *CLICK_POSITION)
POSITION_SCHEMA = "partition_no bigint, log_offset bigint, piece_no int"
SERVING_SCHEMA = f"account_id bigint, clicked_goods string, recommended string, sent_at timestamp_ntz, {POSITION_SCHEMA}"


@dataclass
class _ClickJob(StreamJob):
    """Base class for clickstream jobs.

    An ``InterestModel`` is static once loaded; a ``LiveInterest`` picks up changes to its stores on each batch.
    """

    model: InterestModel | LiveInterest

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_clicks(stream)


class _PerClickRecommendationJob(_ClickJob):
    """Writes each batch's records to ``lists`` and appends them to the ``all-lists`` table."""

    schema: str

    def __post_init__(self):
        super().__post_init__()
        self._all_lists = KeyedTable(self.batches, "all-lists", self.schema, appending)

    @abstractmethod
    def records(self, clicks: DataFrame) -> DataFrame:
        """Return one record matching ``schema`` for each click that has recommendations."""

    def process(self, batch: DataFrame, pending: Location) -> None:
        with cached(batch) as clicks:
            self._all_lists.upsert(
                write_and_read(self.records(clicks), pending / "lists"), pending
            )

    def result(self) -> DataFrame:
        return self._all_lists.read()


class RecommendationLists(_PerClickRecommendationJob):
    """Writes per-click records with the account ID, recommendations as '<epoch millis>:<list>' and click position."""

    schema = f"account_id bigint, stamped_list string, {POSITION_SCHEMA}"

    def records(self, clicks: DataFrame) -> DataFrame:
        stamped_list = concat_ws(
            ":", unix_millis(current_timestamp()), array_join("ranked", LIST_SEPARATOR)
        )
        ranked_lookup = LookupTable(
            self.model.ranked_lists(clicks), ["account_id", "clicked_goods"]
        )
        enriched = ranked_lookup.join_to(
            clicks.withColumnRenamed("goods_id", "clicked_goods")
        )
        return enriched.select(
            "account_id", stamped_list.alias("stamped_list"), *CLICK_POSITION
        )

    def result(self) -> DataFrame:
        """Return the ``recommended`` list for each click so far, with the timestamp prefix removed."""
        recommended = split("stamped_list", ":", 2)[1].alias("recommended")
        return super().result().select(*CLICK_POSITION, "account_id", recommended)


@dataclass
class PointInTimeRecommendations(_PerClickRecommendationJob):
    """Ranks recommendations using the account's latest history as of ``delay`` before each click's event time.

    As long as histories reach their store within that delay, the results do not depend on processing time.
    """

    model: LiveInterest
    delay: timedelta = timedelta(days=7)

    schema = (
        f"{POSITION_SCHEMA}, account_id bigint, trace_id bigint, recommended string"
    )

    def records(self, clicks: DataFrame) -> DataFrame:
        as_of_time = timestamp_add(
            "SECOND", lit(-int(self.delay.total_seconds())), "sent_at"
        )
        recommended = array_join("ranked", ",").alias("recommended")
        enriched = self.model.with_lists_as_of(clicks, as_of_time)
        return enriched.select(*CLICK_POSITION, "account_id", "trace_id", recommended)


class RecommendationTable(_ClickJob):
    """Upserts into ``serving`` the recommendations for each account's latest click (by event time) that has any.

    The similarity lookup alone determines which clicks have recommendations, so each batch ranks only one click per
    account.
    """

    def __post_init__(self):
        super().__post_init__()
        self._newest = merge_keep_first(
            ["account_id"], [desc(name) for name in CLICK_ORDER]
        )
        self._serving = KeyedTable(
            self.batches, "serving", SERVING_SCHEMA, self._newest
        )
        # Build the lookup table up front, because one created inside a batch is only valid for that batch.
        self._listed_goods = (
            None
            if isinstance(self.model, LiveInterest)
            else self.model.goods_with_candidates()
        )

    def process(self, batch: DataFrame, pending: Location) -> None:
        if isinstance(self.model, LiveInterest):
            with cached(batch) as clicks:
                model = self.model.model_for(clicks)
                self._serve(clicks, model, model.goods_with_candidates(), pending)
        else:
            self._serve(batch, self.model, self._listed_goods, pending)

    def result(self) -> DataFrame:
        return self._serving.read().drop(*CLICK_ORDER)

    def _serve(
        self,
        clicks: DataFrame,
        model: InterestModel,
        eligible_goods: LookupTable,
        pending: Location,
    ) -> None:
        # Deduplicating to one click per account makes the join key below unique.
        with cached(
            self._newest(eligible_goods.join_to(clicks, "left_semi"))
        ) as latest_clicks:
            enriched = latest_clicks.join(
                model.ranked_lists(latest_clicks), "account_id"
            )
            recommended = array_join("ranked", ",").alias("recommended")
            self._serving.upsert(
                enriched.select(
                    "account_id", "clicked_goods", recommended, *CLICK_ORDER
                ),
                pending,
            )
