"""Test frequent pattern mining against brute-force search."""

import random
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from tallymill.mining import sequences
from tallymill.mining.baskets import min_support_count
from tallymill.mining.itemsets import mine_itemsets
from tallymill.mining.sequences import BLOCK_SIZE, mine_sequences
from tallymill.plans.bounded import create_local_dataframe
from tests.support import collect_sorted_rows

PRODUCTS = "abcd"
SCHEMA = "basket_id bigint, shopper_id bigint, bought_at timestamp_ntz, products array<string>"


def timestamp_for_day(day_offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(day_offset)


def has_pattern(history: list[list[str]], pattern: tuple) -> bool:
    baskets = iter(history)
    return all(
        any(set(itemset) <= set(basket) for basket in baskets) for itemset in pattern
    )


def make_shopping_histories() -> list[list[list[str]]]:
    """Build short histories, plus long ones with a few relevant baskets in different blocks and at block boundaries."""
    rng = random.Random(5)
    histories = [
        [rng.sample(PRODUCTS, rng.randint(1, 3)) for _ in range(length)]
        for length in (1, 2, 3, 5)
    ]
    for length in (BLOCK_SIZE, BLOCK_SIZE + 1, 4 * BLOCK_SIZE):
        history = [[f"own{length}"] for _ in range(length)]
        for position in {0, BLOCK_SIZE - 1, length // 2, length - 1}:
            history[position] = rng.sample(PRODUCTS, 2)
        histories.append(history)
    return histories


@pytest.mark.parametrize("large", [False, True])
def test_finds_sequences_across_block_boundaries(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    histories = make_shopping_histories()
    baskets = [
        (
            1000 * shopper_id + position,
            shopper_id,
            datetime(2024, 1, 1) + timedelta(position // 2),
            basket,
        )
        for shopper_id, history in enumerate(histories)
        for position, basket in enumerate(history)
    ]
    itemsets = [
        subset for size in (1, 2, 3, 4) for subset in combinations(PRODUCTS, size)
    ]
    candidates = (
        pattern
        for length in (1, 2, 3, 4)
        for pattern in product(itemsets, repeat=length)
    )
    pattern_sizes = {
        pattern: size for pattern in candidates if (size := sum(map(len, pattern))) <= 4
    }
    support_rows = [
        (
            " > ".join(map(" ".join, pattern)),
            size,
            sum(has_pattern(history, pattern) for history in histories),
        )
        for pattern, size in pattern_sizes.items()
    ]
    result_df = mine_sequences(
        create_local_dataframe(spark, baskets[::-1], SCHEMA),
        min_support=0.25,
        max_products=4,
    )
    assert collect_sorted_rows(result_df) == sorted(
        row for row in support_rows if row[2] >= 2
    )


def test_basket_shuffles_exclude_infrequent_products_and_long_names(spark, shuffles):
    names = [letter * 100 for letter in "abc"]
    baskets = [
        (i, i % 10, timestamp_for_day(i), [*names, f"rare{i}"]) for i in range(100)
    ]
    baskets += [
        (i, i % 10, timestamp_for_day(i), [f"rare{i}"]) for i in range(100, 200)
    ]
    result_df = mine_sequences(
        create_local_dataframe(spark, baskets, SCHEMA), min_support=0.5, max_products=1
    )
    assert collect_sorted_rows(result_df) == [(name, 1, 10) for name in names]
    basket_shuffles = [
        shuffle for shuffle in shuffles if {"bought_at", "start"} & set(shuffle.columns)
    ]
    assert [shuffle.rows for shuffle in basket_shuffles] == [100, 100]
    assert all(
        shuffle.size < shuffle.rows * len(names[0]) for shuffle in basket_shuffles
    )


@pytest.mark.parametrize("max_codes", [1, 3])
def test_support_counts_distinct_shoppers_regardless_of_basket_pruning(
    spark, monkeypatch, max_codes
):
    monkeypatch.setattr(sequences, "MAX_CODES", max_codes)
    duplicate_rows = [
        (1, 1, timestamp_for_day(1), ["é", "a"]),
        (2, 2, timestamp_for_day(1), ["a", "é"]),
        (3, 3, timestamp_for_day(1), ["a"]),
    ] * 2
    other_rows = [
        (4, 3, timestamp_for_day(0), ["é", "of-two"]),
        (5, 1, timestamp_for_day(2), ["of-two"]),
        (6, 4, timestamp_for_day(0), ["rare"]),
    ]
    single_shopper_rows = [
        (i, 5, timestamp_for_day(i), ["habit"]) for i in range(7, 12)
    ]
    invalid_rows = [
        (12, None, timestamp_for_day(0), ["of-two"]),
        (13, 6, None, ["of-two"]),
        (14, 7, timestamp_for_day(0), []),
        (15, 8, timestamp_for_day(0), None),
    ]
    baskets_df = create_local_dataframe(
        spark, duplicate_rows + other_rows + single_shopper_rows + invalid_rows, SCHEMA
    )
    assert collect_sorted_rows(mine_sequences(baskets_df, 0.5, 3)) == [
        ("a", 1, 3),
        ("a > a", 2, 3),
        ("é", 1, 3),
        ("é > a", 2, 3),
    ]


def test_returns_no_patterns_without_frequent_products(spark):
    baskets = [(i, i, timestamp_for_day(0), [str(i)]) for i in range(4)]
    assert mine_sequences(
        create_local_dataframe(spark, baskets, SCHEMA), 0.5, 3
    ).isEmpty()


def test_itemset_exactly_at_min_support_is_frequent(spark):
    baskets_df = create_local_dataframe(
        spark, [(["a"],)] * 7 + [(["b"],)] * 6 + [([],)] * 87, "products array<string>"
    )
    assert 0.07 * 100 > 7
    assert collect_sorted_rows(mine_itemsets(baskets_df, 0.07)) == [(["a"], 7)]


@pytest.mark.parametrize("support", [0, -0.1, 1.1])
def test_rejects_out_of_range_min_support(support):
    with pytest.raises(ValueError, match="minimum support"):
        min_support_count(support, 10)
