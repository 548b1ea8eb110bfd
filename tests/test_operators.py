"""Test the generic operators against plain Python, using skewed data and multiple partitions."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators import bloom, ordering
from tallymill.operators.as_of import join_as_of
from tallymill.operators.joins import HotKeys, LookupTable, RepeatedJoin
from tallymill.operators.moments import compute_moments, compute_moments_by_group
from tallymill.operators.sets import mark_sample_and_rest
from tallymill.plans.bounded import create_local_dataframe
from tallymill.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tests.support import get_physical_plan, collect_sorted_rows

# (id, key): the key 'hot' accounts for more than half of the rows.
SKEWED_FACT_ROWS = [(i, "hot" if i % 2 or i < 20 else f"k{i % 13}") for i in range(200)]


@pytest.fixture
def facts(spark):
    return create_local_dataframe(
        spark,
        random.Random(1).sample(SKEWED_FACT_ROWS, len(SKEWED_FACT_ROWS)),
        "id bigint, key string",
    )


@pytest.fixture
def names(spark):
    rows = [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("x", "e")]
    return create_local_dataframe(spark, rows, "key string, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, names, as_if_large, how):
    facts = facts.union(
        create_local_dataframe(spark, [(-1, None)] * 5, "id bigint, key string")
    )
    assert collect_sorted_rows(
        LookupTable(names, ["key"]).join_to(facts, how)
    ) == collect_sorted_rows(facts.join(names, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join_despite_false_positives(
    spark, configure, monkeypatch, how
):
    configure(BROADCAST_BYTES.key, -1)
    monkeypatch.setattr(bloom, "WORDS", 2)
    facts_df = spark.range(400).selectExpr(
        "CAST(nullif(id % 200, 0) AS int) AS key", "id"
    )
    lookup_df = spark.range(0, 250, 5).selectExpr("nullif(id, 0) AS key", "-id AS note")
    assert collect_sorted_rows(
        LookupTable(lookup_df, ["key"]).join_to_few(facts_df, how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large):
    facts_df = spark.range(30).selectExpr("id", "CAST(7 AS int) AS key")
    assert (
        LookupTable(spark.range(9).toDF("key"), ["key"]).join_to(facts_df).count() == 30
    )


def test_salted_join_rejects_full_outer_join(facts, names):
    with pytest.raises(ValueError, match="more than once"):
        HotKeys(["key"]).join(facts, names, "full")


def test_salting_applies_only_to_hot_keys_and_bounds_rows_per_salt(facts, configure):
    configure(ROWS_PER_SALT.key, 20)
    rows_per_salt = Counter(
        (key, salt)
        for _, key, salt in collect_sorted_rows(
            HotKeys.find(facts, ["key"]).split(facts)
        )
    )
    assert {salt for key, salt in rows_per_salt if key != "hot"} == {0}
    assert max(rows_per_salt.values()) <= 30


def test_salting_distributes_duplicate_rows_deterministically(spark, as_if_large):
    duplicates_df = spark.range(0, 800, numPartitions=8).selectExpr("'hot' AS key")
    salted_df = HotKeys.find(duplicates_df, ["key"]).split(duplicates_df)
    assert max(Counter(collect_sorted_rows(salted_df)).values()) <= 300
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(salted_df.select("*"))


def test_salting_supports_map_and_variant_columns(facts, as_if_large):
    tagged_df = facts.selectExpr(
        "*", "struct(array(map(key, id))) AS tags", "parse_json('1') AS note"
    )
    assert (
        HotKeys.find(tagged_df, ["key"])
        .split(tagged_df)
        .select("_lane")
        .distinct()
        .count()
        > 1
    )


def test_hot_key_detection_uses_join_output_size(facts, configure):
    configure(ROWS_PER_SALT.key, 500)
    assert HotKeys.find(facts, ["key"]).join_columns == ["key"]
    assert HotKeys.of_join(facts, facts, ["key"]).join_columns == ["key", "_lane"]


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, facts, configure):
    configure(BROADCAST_BYTES.key, 1000)
    for length, expected in [(1, True), (200, False)]:
        lookup_df = create_local_dataframe(
            spark, [("hot", ["text"] * length)], "key string, notes array<string>"
        )
        table = LookupTable(lookup_df, ["key"])
        assert (
            table.is_small
            == ("BroadcastHashJoin" in get_physical_plan(table.join_to(facts)))
            == expected
        )


def test_lookup_join_delegates_skew_handling_to_aqe(spark, configure):
    configure(BROADCAST_BYTES.key, -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "if(id % 50 = 0, id, 0) AS key"
    )
    totals_df = (
        LookupTable(spark.range(20_000).toDF("key").distinct(), ["key"])
        .join_to(facts_df)
        .groupBy("key")
        .sum("id")
    )
    assert len(totals_df.collect()) == 400
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(("tasks", "shuffle_partitions"), [(2, 3), (5, 3), (2, 40)])
def test_repeated_join_does_not_shuffle_cached_side(
    facts, names, configure, tasks, shuffle_partitions
):
    configure("spark.sql.shuffle.partitions", shuffle_partitions)
    with RepeatedJoin(facts, HotKeys(["key"]), tasks) as repeated_join:
        plan_above_cache = get_physical_plan(
            repeated_join.join(names.groupBy("key").count())
        ).partition("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache


def test_repeated_join_handles_hot_key(facts, names, as_if_large):
    with RepeatedJoin(facts, HotKeys.find(facts, ["key"]), tasks=2) as repeated_join:
        joined_df = repeated_join.join(names)
        plan_above_cache = get_physical_plan(joined_df).partition("InMemoryTableScan")[
            0
        ]
        assert "SortMergeJoin" in plan_above_cache
        assert "Exchange" not in plan_above_cache
        assert "InMemoryTableScan" in get_physical_plan(repeated_join.rows())
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts.join(names, "key")
        )


def test_row_numbers_and_ntiles(facts, as_if_large):
    sorted_rows = sorted(SKEWED_FACT_ROWS, key=lambda row: (row[1], -row[0]))
    numbered_df, count = ordering.with_row_number(
        facts, ["key", desc("id")], "n", first=1
    )
    assert count == len(SKEWED_FACT_ROWS)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == sorted(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    )
    ntile_df = ordering.with_tile(facts, ["id"], 3, "tile")
    assert [tile for *_, tile in collect_sorted_rows(ntile_df)] == [1] * 67 + [
        2
    ] * 67 + [3] * 66


def test_row_numbers_per_group(facts, as_if_large):
    expected = [
        (
            row_id,
            key,
            sum(other_key == key for _, other_key in SKEWED_FACT_ROWS[:row_id]),
        )
        for row_id, key in SKEWED_FACT_ROWS
    ]
    assert (
        collect_sorted_rows(
            ordering.with_row_number_per_group(facts, ["key"], ["id"], "n")
        )
        == expected
    )


def test_running_totals(facts, as_if_large):
    running_totals_df, totals = ordering.with_running_totals(
        facts, ["id"], {"so_far": "id"}
    )
    assert [
        running_total for *_, running_total in collect_sorted_rows(running_totals_df)
    ] == list(accumulate(range(200)))
    assert totals == {"so_far": sum(range(200))}


def test_top_rows(facts, as_if_large):
    assert collect_sorted_rows(ordering.top_rows(facts, [desc("id")], 2)) == [
        (1, *SKEWED_FACT_ROWS[199]),
        (2, *SKEWED_FACT_ROWS[198]),
    ]
    top_df = ordering.top_rows_per_group(facts, ["key"], ["id"], 2)
    assert collect_sorted_rows(top_df.filter("key = 'hot'")) == [
        (0, "hot", 1),
        (1, "hot", 2),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_moments_are_numerically_stable_and_mergeable(spark):
    vectors = np.column_stack(
        [np.random.default_rng(3).normal(1e8, 1, (50, 2)), np.full(50, 0.1)]
    )
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id int, v array<double>"
    )
    group_moments = compute_moments_by_group(df, col("v"), 3, col("id") < 10)
    for moments in (
        compute_moments(df, col("v"), 3),
        group_moments[True] + group_moments[False] + group_moments["absent"],
    ):
        assert moments.count == 50
        assert moments.mean == pytest.approx(vectors.mean(axis=0))
        assert moments.covariance == pytest.approx(
            np.cov(vectors.T, bias=True), abs=1e-6
        )
        assert not moments.covariance[2].any()


def test_sample_complement_excludes_only_sampled_rows_and_their_duplicates(
    spark, as_if_large
):
    values = [
        None,
        [],
        [None],
        [float("nan")],
        [0.0],
        [-0.0],
        *[[float(i)] for i in range(1, 150)],
    ]
    rows = [(row_id, values[row_id % len(values)]) for row_id in range(300)]
    df = create_local_dataframe(spark, rows, "id bigint, v array<double>")
    marked_rows = collect_sorted_rows(mark_sample_and_rest(df, "id", ["v"], 0.4))
    normalized_values = [str(value).replace("-", "") for _, value in rows]
    sampled_values = {
        normalized_values[row_id] for row_id, in_sample, _ in marked_rows if in_sample
    }
    assert [in_rest for *_, in_rest in marked_rows] == [
        value not in sampled_values for value in normalized_values
    ]
    assert sum(in_sample for _, in_sample, _ in marked_rows) == pytest.approx(
        120, abs=30
    )
    assert (
        collect_sorted_rows(mark_sample_and_rest(df.repartition(5), "id", ["v"], 0.4))
        == marked_rows
    )


def test_as_of_join_selects_latest_effective_version_with_hot_key(
    spark, facts, as_if_large
):
    rng = random.Random(2)
    versions = [
        (rng.choice(["hot", "hot", "k1", "k2"]), 10 * rng.randrange(3, 15), version)
        for version in range(60)
    ]
    versions.append(("k1", None, 60))
    versions_df = create_local_dataframe(
        spark, versions, "key string, id bigint, version int"
    )
    joined_df = join_as_of(facts, versions_df, ["key"], "id", ["version"])

    def get_version_as_of(time: int, key: str) -> int | None:
        candidates = [
            (valid_from or 0, version)
            for version_key, valid_from, version in versions
            if version_key == key and (valid_from or 0) <= time
        ]
        return max(candidates, default=(0, None))[1]

    assert collect_sorted_rows(joined_df) == [
        (time, key, get_version_as_of(time, key)) for time, key in SKEWED_FACT_ROWS
    ]
