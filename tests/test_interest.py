"""Tests for scoring candidates from browsing history. All goods and histories are synthetic."""

import numpy as np
import pytest

from tallymill.plans.bounded import create_local_dataframe
from tallymill.recommend.interest import ACTION_WEIGHTS, UNSEEN_WEIGHT, InterestModel
from tallymill.settings import BROADCAST_BYTES
from tallymill.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows

CLICK_SCHEMA = "account_id bigint, goods_id string"


def make_interest_model(spark, similarities: dict, histories: dict) -> InterestModel:
    similarity_rows = [
        (goods_id, ",".join(f"{neighbour}:{value}" for neighbour, value in entries))
        for goods_id, entries in similarities.items()
    ]
    action_rows = [
        (account, *action)
        for account, history in histories.items()
        for action in history.items()
    ]
    similarity_df = create_local_dataframe(
        spark, similarity_rows, SCHEMAS["goods_similarity"]
    )
    return InterestModel(
        similarity_df,
        create_local_dataframe(
            spark, action_rows, f"{CLICK_SCHEMA}, last_action string"
        ),
    )


def max_shuffle_write(plan) -> int:
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_maxima = [
        max_shuffle_write(children.apply(i)) for i in range(children.size())
    ]
    return max(
        [
            records_written.get().value() if records_written.isDefined() else 0,
            *child_maxima,
        ]
    )


def test_shuffles_at_most_one_row_per_candidate_without_broadcast(spark, configure):
    configure(BROADCAST_BYTES.key, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    goods_ids = [str(i) for i in range(30)]
    similarities = dict.fromkeys(
        goods_ids, [(neighbour, 0.5) for neighbour in goods_ids]
    )
    model = make_interest_model(
        spark,
        similarities,
        {account: dict.fromkeys(goods_ids, "order") for account in range(10)},
    )
    ranked_df = model.ranked_lists(
        create_local_dataframe(
            spark, [(account, "0") for account in range(10)], CLICK_SCHEMA
        )
    )
    assert [row["ranked"] for row in ranked_df.collect()] == [sorted(goods_ids)] * 10
    assert (
        0
        < max_shuffle_write(ranked_df._jdf.queryExecution().executedPlan())
        <= 10 * len(goods_ids)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_scores_weight_each_entry_once_for_long_short_and_missing_histories(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(3)
    actions = [*ACTION_WEIGHTS, "view"]
    similarities = {
        str(goods_id): [
            (str(rng.integers(300)), rng.uniform(-0.6, 1)) for _ in range(12)
        ]
        for goods_id in range(280)
    }
    histories = {
        size: {str(goods_id): actions[goods_id % 4] for goods_id in range(size)}
        for size in (1, 30, 70, 250)
    }
    accounts, expected = [*histories, 0, None], {}
    for account in accounts:
        weights = {
            goods_id: ACTION_WEIGHTS.get(action, 0)
            for goods_id, action in histories.get(account, {}).items()
        }
        for candidate, _ in similarities["1"] + similarities["2"]:
            if (
                total := sum(value for _, value in similarities.get(candidate, []))
            ) > 0:
                weighted_sum = sum(
                    weights.get(neighbour, UNSEEN_WEIGHT) * value
                    for neighbour, value in similarities[candidate]
                )
                expected[account, candidate] = weighted_sum / total
    clicks_df = create_local_dataframe(
        spark,
        [(account, goods_id) for account in accounts for goods_id in "121"],
        CLICK_SCHEMA,
    )
    scores = collect_sorted_rows(
        make_interest_model(spark, similarities, histories).scores(clicks_df)
    )
    assert {
        (account, goods_id): score for account, goods_id, score in scores
    } == pytest.approx(expected)
    assert len(scores) == len(expected)
