"""Item-based collaborative filtering that scores an account's interest in items similar to those it clicked."""

from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import rank_key
from tallymill.functions.vectors import array_sum
from tallymill.operators.joins import HotKeys, LookupTable
from tallymill.plans.lineage import checkpoint
from tallymill.plans.parallelism import (
    TASKS_PER_CORE,
    run_concurrently,
    shuffle_partitions,
)
from tallymill.recommend.browsing import get_latest_trace_actions
from tallymill.recommend.dictionary import parse_dictionary

# Interest weight of an account's last action on an item. Unlisted actions have weight 0.
ACTION_WEIGHTS = {"click": 0.2, "add_cart": 0.6, "order": 0.8}
UNSEEN_WEIGHT = 0.1

# Histories are hashed into pages of up to roughly this many items, so lookups stay fast however long the history is.
GOODS_PER_PAGE = 64


class InterestModel:
    """Item-based recommender that parses the dictionary and histories once and reuses them across click batches.

    A click's candidates are the distinct neighbours of the clicked item. A candidate's score is the similarity-weighted
    mean of its own neighbours' interest weights. It is dropped unless those similarities sum to more than 0.

    Scoring shuffles one row per candidate and history page rather than one per neighbour. Each row carries only the
    neighbours that may be in the history, according to a 64-bit Bloom filter of its items (``signature``).
    """

    def __init__(
        self,
        dictionary: DataFrame,
        actions: DataFrame,
        owner: str = "account_id",
        action_weights: Mapping[str, float] = ACTION_WEIGHTS,
    ):
        """``actions`` has one ``last_action`` per ``goods_id`` and ``owner``, the join key to the clicks."""
        self._owner = owner
        neighbour_lists = parse_dictionary(dictionary).withColumn(
            "total", array_sum(col("entries.similarity"))
        )
        weight_cases = [
            when(col("last_action") == action, weight)
            for action, weight in action_weights.items()
        ]
        weights = actions.select(
            owner,
            col("goods_id").alias("other_id"),
            coalesce(*weight_cases, lit(0.0)).alias("weight"),
        )
        paged_weights = _paginate_weights(weights, owner)
        self._lists, self._weights = run_concurrently(
            actions.sparkSession,
            [
                partial(LookupTable, neighbour_lists, ["goods_id"]),
                partial(LookupTable, paged_weights, [owner, "page"]),
            ],
        )
        self._outlines = LookupTable(
            self._weights.rows.select(owner, "pages", "signature").distinct(), [owner]
        )

    @classmethod
    def of_newest(cls, dictionary: DataFrame, traces: DataFrame) -> Self:
        """Build a model from each account's latest browsing history."""
        return cls(dictionary, get_latest_trace_actions(traces))

    def scores(self, clicks: DataFrame) -> DataFrame:
        """Return the owner, ``goods_id`` and ``score`` for each distinct candidate across the owner's clicks."""
        partial_scores = self._interest_by_page(
            self._candidates(clicks).drop("clicked_goods").distinct()
        )
        return _aggregate_scores(partial_scores, self._owner, "goods_id")

    def ranked_lists(self, clicks: DataFrame) -> DataFrame:
        """Return the candidates ``ranked`` by descending score for each distinct owner and ``clicked_goods``.

        Pairs with no remaining candidates are omitted. A list is never longer than the clicked item's neighbour list.
        """
        sort_key = struct(-rank_key(col("score")).cast("double"), "goods_id")
        # Repartition once so that both aggregations share a single shuffle.
        partial_scores = self._interest_by_page(self._candidates(clicks))
        partial_scores = partial_scores.repartition(
            _tasks(clicks), "clicked_goods", self._owner
        )
        return (
            _aggregate_scores(partial_scores, self._owner, "clicked_goods", "goods_id")
            .groupBy(self._owner, "clicked_goods")
            .agg(sort_array(collect_list(sort_key))["goods_id"].alias("ranked"))
        )

    def goods_with_candidates(self) -> LookupTable:
        """Return each ``goods_id`` that yields a ranked list when clicked. Histories only affect a list's order."""
        neighbour_lists = self._lists.rows
        scorable_goods = LookupTable(
            neighbour_lists.filter(col("total") > 0).select(
                col("goods_id").alias("other_id")
            ),
            ["other_id"],
        )
        candidates = neighbour_lists.select(
            "goods_id", explode("entries.other_id").alias("other_id")
        )
        return LookupTable(
            scorable_goods.join_to(candidates, "left_semi")
            .select("goods_id")
            .distinct(),
            ["goods_id"],
        )

    def _candidates(self, clicks: DataFrame) -> DataFrame:
        pairs = self._outlines.join_to(
            clicks.select(self._owner, "goods_id").distinct(), "left"
        )
        # Fix the partition count: each pair fans out about 100x, which AQE cannot anticipate.
        # The keys are swapped because Spark would optimise away a repartition that matches the previous shuffle.
        candidate_lists = self._lists.join_to(
            pairs.repartition(_tasks(clicks), "goods_id", self._owner)
        ).select(
            self._owner,
            "pages",
            "signature",
            col("goods_id").alias("clicked_goods"),
            array_distinct("entries.other_id").alias("offered"),
        )
        # Each hot key detection pass reads the candidates, which would reshuffle a large dictionary unless checkpointed.
        candidate_lists = (
            candidate_lists if self._lists.is_small else checkpoint(candidate_lists)
        )
        return candidate_lists.withColumn("goods_id", explode("offered")).drop(
            "offered"
        )

    def _interest_by_page(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's ``total`` similarity and partial sums of its weighted similarity (``interest``)."""

        def may_be_in_history(entry: Column) -> Column:
            return (
                coalesce("signature", lit(0)).bitwiseAND(
                    _signature_bit(entry["other_id"])
                )
                != 0
            )

        def apply_weight(entry: Column) -> Column:
            weight = try_element_at("weights", entry["other_id"])
            return coalesce(weight, lit(UNSEEN_WEIGHT)) * entry["similarity"]

        passthrough_cols = [*candidates.drop("pages", "signature").columns, "total"]
        unseen_entries = F.filter("entries", lambda entry: ~may_be_in_history(entry))
        unseen_interest = array_sum(
            transform(unseen_entries, lambda entry: UNSEEN_WEIGHT * entry["similarity"])
        )
        pages = array_distinct(
            transform("open", lambda entry: _page(entry["other_id"]))
        )
        page_lookups = (
            self._lists.join_to(candidates)
            .filter(col("total") > 0)
            .select(
                *passthrough_cols,
                "pages",
                unseen_interest.alias("settled"),
                eval_once(F.filter("entries", may_be_in_history)).alias("open"),
            )
            .select("*", posexplode_outer(pages).alias("visit_no", "page"))
            .select(
                *passthrough_cols,
                "page",
                when(col("visit_no") > 0, 0.0)
                .otherwise(col("settled"))
                .alias("settled"),
                F.filter(
                    "open", lambda entry: _page(entry["other_id"]) == col("page")
                ).alias("open"),
            )
        )
        if self._weights.is_small:
            page_lookups = self._weights.join_to(page_lookups, "left")
        else:
            hot_keys = HotKeys.find(candidates, [self._owner])
            weights = hot_keys.replicate(self._weights.rows).hint("merge")
            page_lookups = hot_keys.split(page_lookups).join(
                weights, [*hot_keys.join_columns, "page"], "left"
            )
        return page_lookups.select(
            *passthrough_cols,
            (col("settled") + array_sum(transform("open", apply_weight))).alias(
                "interest"
            ),
        )


def _paginate_weights(weights: DataFrame, owner: str) -> DataFrame:
    """Build a ``weights`` map per owner and ``page``, with the owner's page count (``pages``) and ``signature``."""
    owner_window = Window.partitionBy(owner)
    goods_id = col("other_id")
    summary_cols = {
        "pages": ceil(count("*").over(owner_window) / GOODS_PER_PAGE),
        "signature": bit_or(_signature_bit(goods_id)).over(owner_window),
    }
    return (
        weights.repartition(owner)
        .groupBy(owner, goods_id)
        .agg(F.sum("weight").alias("weight"))
        .withColumns(summary_cols)
        .groupBy(owner, *summary_cols, _page(goods_id).alias("page"))
        .agg(
            map_from_entries(collect_list(struct(goods_id, "weight"))).alias("weights")
        )
    )


def _page(goods_id: Column) -> Column:
    return pmod(F.hash(goods_id), col("pages"))


def _signature_bit(goods_id: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(xxhash64(goods_id), lit(64)).cast("int"),
    )


def _aggregate_scores(partial_scores: DataFrame, *keys: str) -> DataFrame:
    return partial_scores.groupBy(*keys).agg(
        (F.sum("interest") / F.max("total")).alias("score")
    )


def _tasks(clicks: DataFrame) -> int:
    spark = clicks.sparkSession
    return min(
        shuffle_partitions(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
