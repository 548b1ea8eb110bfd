"""Test item-to-item similarity against a brute-force, all-pairs implementation."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest

from tallymill.plans.bounded import create_local_dataframe
from tallymill.recommend import jobs
from tallymill.recommend.overlaps import count_tile_overlaps
from tallymill.recommend.similarity import most_similar_goods
from tests.support import collect_sorted_rows

TOP_K = 3


def histories(seed: int) -> list[set[str]]:
    """Generate account histories: many short, a few long, and two from crawlers that viewed nearly every item."""
    rng = random.Random(seed)
    items = [str(i) for i in range(60)]
    short_histories = [
        {"0", *rng.sample(items[:35], rng.randint(0, 3))} for _ in range(25)
    ]
    return [
        *short_histories,
        set(items),
        set(items[5:]),
        *(set(rng.sample(items, 20)) for _ in range(3)),
    ]


def brute_force_similar_goods(account_histories: list[set[str]]) -> list[tuple]:
    item_counts = Counter(item for history in account_histories for item in history)
    cooccurrences = Counter(
        pair for history in account_histories for pair in permutations(history, 2)
    )
    cosine = {
        (item, other): n / math.sqrt(item_counts[item] * item_counts[other])
        for (item, other), n in cooccurrences.items()
    }
    rows = []
    for item in item_counts:
        ranked_pairs = sorted(
            (pair for pair in cosine if pair[0] == item),
            key=lambda pair: (-round(cosine[pair], 9), pair),
        )
        rows += [
            (*pair, rank, cooccurrences[pair], cosine[pair])
            for rank, pair in enumerate(ranked_pairs[:TOP_K], 1)
        ]
    return sorted(rows)


def collect_similar_goods(
    spark,
    account_histories: list[set[str]],
    heavy_account_threshold: int,
    block_size: int = 7,
) -> list[tuple]:
    interactions = [
        (account_id, item)
        for account_id, history in enumerate(account_histories)
        for item in history
    ]
    interactions_df = create_local_dataframe(
        spark, interactions, "account_id bigint, goods_id string"
    )
    return collect_sorted_rows(
        most_similar_goods(interactions_df, TOP_K, heavy_account_threshold, block_size)
    )


@pytest.mark.parametrize("ordinary_history", [0, 4, 30, 100])
def test_similarity_is_independent_of_heavy_account_threshold(spark, ordinary_history):
    account_histories = histories(seed=ordinary_history)
    assert collect_similar_goods(
        spark, account_histories, ordinary_history
    ) == brute_force_similar_goods(account_histories)


@pytest.mark.parametrize(("seen", "per_block"), [(40, 16), (40, 1000), (3, 30)])
def test_similarity_matches_brute_force_for_long_random_histories(
    spark, seen, per_block
):
    rng = random.Random(seen)
    account_histories = [
        set(map(str, rng.sample(range(80), seen))) for _ in range(20)
    ] + [{"1", "2"}]
    assert collect_similar_goods(
        spark, account_histories, 2, per_block
    ) == brute_force_similar_goods(account_histories)


def test_each_tile_emits_only_top_k_overlaps_per_item(spark):
    cells_df = spark.range(20 * 2000).selectExpr(
        "id % 20 AS account_id", "id DIV 20 AS number", "id DIV 20000 AS block"
    )
    interactions_df = cells_df.filter("hash(account_id, number) % 2 = 0").selectExpr(
        "*", "20L AS accounts"
    )
    empty_pairs_df = create_local_dataframe(
        spark,
        [],
        "block bigint, other_block bigint, number bigint, other_number bigint",
    )
    assert (
        count_tile_overlaps(interactions_df, empty_pairs_df, TOP_K).count()
        == 2000 * 2 * TOP_K
    )


def test_similarity_matches_brute_force_without_broadcast_joins(spark, as_if_large):
    assert collect_similar_goods(
        spark, histories(seed=1), 4
    ) == brute_force_similar_goods(histories(seed=1))


def test_similarity_table_round_trips_through_storage(spark, awkward_dir, tmp_path):
    written_df = jobs.goods_similarity_build(spark, awkward_dir, str(tmp_path))
    loaded_df = jobs.goods_similarity_entries(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        written_df.selectExpr("goods_id", "place - 1", "other_id", "similarity")
    )
