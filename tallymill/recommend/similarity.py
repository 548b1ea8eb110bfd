"""Exact top-k item cosine similarity over viewing accounts, without expanding long histories into pairs.

Co-occurrences are counted directly only for light accounts, which have viewed few items. A crawler that has viewed
half the catalogue would produce a quadratic number of pairs, so heavy accounts are handled through *profiles*. Items
with the same heavy accounts and the same total account count share a profile and are interchangeable with respect to
heavy accounts. Only the few items with the smallest ids in a profile can therefore enter another item's top k without
also sharing a light account, in which case the pair was already counted directly. Profile overlaps are computed in
tiles, which keep only the top matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    sqrt,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.numbers import rank_key
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import top_rows_per_group
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics
from tallymill.plans.parallelism import tasks_for
from tallymill.recommend.overlaps import (
    SETS_PER_BLOCK,
    TILE_KEYS,
    count_tile_overlaps,
    with_blocks,
)

# Accounts with more items than this are heavy and handled through profiles. Affects performance only, not the result.
MAX_ORDINARY_HISTORY = 256
MIN_SEEN_PER_TASK = 3_000
MAX_SEEN_PER_TASK = 500_000


def most_similar_goods(
    views: DataFrame,
    k: int,
    heavy_threshold: int = MAX_ORDINARY_HISTORY,
    profiles_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` most similar items for each item, given distinct (``account_id``, ``goods_id``) pairs.

    The output columns are ``goods_id``, ``other_id``, ``place`` (the rank, with ties going to the smaller id),
    ``shared_accounts`` and ``similarity``.
    """
    views, metrics = checkpoint_with_metrics(views, rows=count("*"))
    history_sizes = views.groupBy("account_id").count()
    heavy = LookupTable(
        history_sizes.filter(col("count") > heavy_threshold).select("account_id"),
        ["account_id"],
    )
    view_counts = LookupTable(
        views.groupBy("goods_id").agg(count("*").alias("accounts")), ["goods_id"]
    )

    num_partitions = tasks_for(
        views.sparkSession, metrics["rows"], MIN_SEEN_PER_TASK, MAX_SEEN_PER_TASK
    )
    pairs = _count_pairs(
        heavy.join_to(views, "left_anti").repartition(num_partitions, "account_id")
    )
    if heavy.count:
        pairs = _add_heavy_accounts(
            pairs, heavy.join_to(views, "left_semi"), view_counts, k, profiles_per_block
        )

    other_view_counts = view_counts.view(
        ["other_id"], other_id="goods_id", other_accounts="accounts"
    )
    scored = other_view_counts.join_to(view_counts.join_to(pairs)).withColumn(
        "similarity", _cosine("shared_accounts")
    )
    top_k = top_rows_per_group(
        scored, ["goods_id"], _similarity_order("shared_accounts"), k
    )
    return top_k.select(
        "goods_id", "other_id", "place", "shared_accounts", "similarity"
    )


def _count_pairs(light_views: DataFrame) -> DataFrame:
    return (
        light_views.groupBy("account_id")
        .agg(collect_list("goods_id").alias("history"))
        .withColumn("goods_id", explode("history"))
        .withColumn("other_id", explode("history"))
        .filter(col("goods_id") != col("other_id"))
        .groupBy("goods_id", "other_id")
        .agg(count("*").alias("shared_accounts"))
    )


def _add_heavy_accounts(
    pairs: DataFrame,
    heavy_views: DataFrame,
    view_counts: LookupTable,
    k: int,
    profiles_per_block: int,
) -> DataFrame:
    """Add heavy-account overlaps to ``pairs``, plus any pairs that could reach the top k on heavy accounts alone."""
    profiles, item_profiles = _find_profiles(
        heavy_views, view_counts, profiles_per_block
    )
    other_profiles = item_profiles.view(
        ["other_id"], other_id="goods_id", other_number="number", other_block="block"
    )
    joined = checkpoint(
        other_profiles.join_to(item_profiles.join_to(pairs, "left"), "left").drop(
            "accounts", "first_id"
        )
    )
    requested_pairs = (
        joined.select(*TILE_KEYS, "number", "other_number").dropna().distinct()
    )
    members = item_profiles.join_to(heavy_views).filter(
        col("goods_id") == col("first_id")
    )
    # Use k + 1 throughout because an item can appear among its own profile's top matches.
    overlaps = checkpoint(count_tile_overlaps(members, requested_pairs, k + 1))

    requested_overlaps = LookupTable(
        overlaps.filter("is_asked"), ["number", "other_number"]
    )
    direct_pairs = requested_overlaps.join_to(joined, "left").select(
        "goods_id",
        "other_id",
        (col("shared_accounts") + zeroifnull("overlap")).alias("shared_accounts"),
    )

    first_items = top_rows_per_group(
        item_profiles.rows, ["number"], ["goods_id"], k + 1
    )
    first_items = first_items.select("number", "goods_id", "accounts").toDF(
        "other_number", "other_id", "other_accounts"
    )
    overlaps_with_counts = profiles.view(["number"], "number", "accounts").join_to(
        overlaps
    )
    candidates = LookupTable(first_items, ["other_number"]).join_to(
        overlaps_with_counts
    )
    top_candidates = top_rows_per_group(
        candidates, ["number"], _similarity_order("overlap"), k + 1
    )
    heavy_pairs = (
        LookupTable(top_candidates.select("number", "other_id", "overlap"), ["number"])
        .join_to(item_profiles.rows)
        .filter(col("goods_id") != col("other_id"))
        .select("goods_id", "other_id", col("overlap").alias("shared_accounts"))
    )
    all_pairs = direct_pairs.unionByName(heavy_pairs)
    return all_pairs.groupBy("goods_id", "other_id").agg(
        F.max("shared_accounts").alias("shared_accounts")
    )


def _find_profiles(
    heavy_views: DataFrame, view_counts: LookupTable, per_block: int
) -> tuple[LookupTable, LookupTable]:
    """Return the profiles, numbered by their smallest item id (``first_id``), and an item-to-profile lookup."""
    # Identify each set of heavy accounts by a 128-bit fingerprint to avoid collecting it into a single row.
    fingerprint = [
        bit_xor(xxhash64(lit(half), "account_id")).alias(half)
        for half in ("low", "high")
    ]
    fingerprinted = heavy_views.groupBy("goods_id").agg(
        count("*").alias("heavy"), *fingerprint
    )
    item_stats = checkpoint(view_counts.join_to(fingerprinted))
    profile_keys = ["accounts", "heavy", "low", "high"]
    distinct = item_stats.groupBy(*profile_keys).agg(
        F.min("goods_id").alias("first_id"), count("*").alias("goods")
    )
    profiles = LookupTable(
        with_blocks(distinct, ["first_id"], "heavy", per_block),
        profile_keys,
        load="goods",
    )
    item_profiles = profiles.join_to(item_stats).select(
        "goods_id", "accounts", "first_id", "number", "block"
    )
    return profiles, LookupTable(item_profiles, ["goods_id"])


def _cosine(overlap_col: str) -> Column:
    return col(overlap_col) / sqrt(
        col("accounts").cast("double") * col("other_accounts")
    )


def _similarity_order(overlap_col: str) -> list[Column]:
    return [rank_key(_cosine(overlap_col)).desc(), col("other_id")]
