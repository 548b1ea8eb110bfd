"""Tests for matrix factorisation: model quality on the supplied ratings and component checks against NumPy."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallymill.ingest.inputs import read_ratings
from tallymill.plans.arrays import as_lists, as_matrix
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.pages import ROWS_PER_PAGE, PagedTable
from tallymill.recommend import jobs, least_squares
from tallymill.recommend.factors import FactorModel, fit_factors
from tallymill.recommend.top_items import recommend_to_all
from tallymill.settings import RATINGS_PER_TASK
from tallymill.sources.models import save_and_reload
from tests.support import collect_column_arrays, read_output_lines, collect_sorted_rows


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return collect_column_arrays(read_ratings(spark, data_dir), "line_no")


@pytest.fixture(scope="module")
def rated(ratings):
    return set(zip(ratings["user_id"], ratings["item_id"]))


def make_factor_model(spark, user_factors, item_factors):
    schema = "id bigint, factors array<double>"
    factor_dfs = (
        create_local_dataframe(spark, enumerate(factors.tolist()), schema)
        for factors in (user_factors, item_factors)
    )
    return FactorModel.of(*factor_dfs)


def test_rating_fit_explains_most_variance(spark, data_dir, ratings):
    result = collect_column_arrays(jobs.als_rating_fit(spark, data_dir), "line_no")
    mse = np.mean((result["prediction"] - ratings["rating"]) ** 2)
    assert result["mse"] == pytest.approx(mse)
    assert mse <= 0.3 * ratings["rating"].var()


def test_exported_factors_reconstruct_ratings(spark, data_dir, ratings, tmp_path):
    factors = {
        (side, key): vector
        for side, key, vector in collect_sorted_rows(
            jobs.als_factor_export(spark, data_dir, str(tmp_path))
        )
    }
    user_factors, item_factors = (
        np.array([factors[side, key] for key in ratings[f"{side}_id"]])
        for side in ("user", "item")
    )
    assert user_factors.shape[1] == 50
    assert len(factors) == len(set(ratings["user_id"])) + len(set(ratings["item_id"]))
    assert (
        np.mean(((user_factors * item_factors).sum(axis=1) - ratings["rating"]) ** 2)
        <= 0.15 * ratings["rating"].var()
    )
    assert re.fullmatch(
        r"\d+,\[[-.\dE]+(, [-.\dE]+){49}\]",
        read_output_lines(tmp_path / "item_factors")[0],
    )


def test_lookups_and_sorted_predictions(spark, data_dir, ratings, rated, tmp_path):
    lookups_df = jobs.als_lookups(spark, data_dir, str(tmp_path))
    for kind, size in [("items_for_user", 20), ("users_for_item", 12)]:
        result = collect_column_arrays(lookups_df.filter(col("kind") == kind), "place")
        assert list(result["place"]) == list(range(1, size + 1))
        assert result["score"] == pytest.approx(
            (result["user_factors"] * result["item_factors"]).sum(axis=1)
        )
        assert (np.diff(result["score"]) <= 0).all()
        assert result["score"][0] > ratings["rating"].mean()
    both_ids_exist = 18 in ratings["user_id"] and 177 in ratings["item_id"]
    assert (
        lookups_df.filter("kind = 'pair' AND user_id = 18 AND item_id = 177").count()
        == both_ids_exist
    )
    files = sorted((tmp_path / "predictions").glob("range_no=*/part-*"))
    scores = [
        row.score for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert {file.parent.name for file in files} == {
        "range_no=1",
        "range_no=2",
        "range_no=3",
    }
    assert len(scores) == len(rated)
    assert scores == sorted(scores)


def test_ranking_report_recommends_liked_items(spark, data_dir, ratings, rated):
    liked = set(
        zip(
            *(ratings[name][ratings["rating"] > 2.5] for name in ("user_id", "item_id"))
        )
    )
    report = jobs.als_ranking_report(spark, data_dir).collect()
    recommended = {(row.user_id, item) for row in report for item in row.recommended}
    assert len(recommended) == 10 * len(set(ratings["user_id"]))
    assert {(row.user_id, item) for row in report for item in row.liked} == liked
    assert len(recommended & liked) >= 0.95 * len(recommended & rated)
    for row in report:
        assert row.precision_3 == len(set(row.recommended[:3]) & set(row.liked)) / 3
        assert 0 <= min(row.scores) <= max(row.scores) <= 1


def test_implicit_recommendations_beat_popularity_baseline(spark, data_dir, rated):
    result = collect_column_arrays(
        jobs.als_implicit_recommend(spark, data_dir), "user_id", "place"
    )
    users_per_item = np.unique([item for _, item in rated], return_counts=True)[1]
    assert (np.diff(result["score"].reshape(-1, 10)) <= 0).all()
    assert (
        len(rated & set(zip(result["user_id"], result["item_id"])))
        > np.sort(users_per_item)[-10:].sum()
    )


@pytest.mark.parametrize(
    ("items_per_slice", "count"), [(100, 5), (7, 5), (3, 5), (9, 40)]
)
def test_top_items_match_full_matrix_product_for_any_slice_size(
    spark, items_per_slice, count
):
    rng = np.random.default_rng(1)
    user_factors = rng.normal(size=(25, 3))
    item_factors = rng.normal(size=(16, 3)) * rng.uniform(0, 4, (16, 1))
    result = collect_column_arrays(
        recommend_to_all(
            make_factor_model(spark, user_factors, item_factors), count, items_per_slice
        ),
        "user_id",
    )
    assert (
        result["recommended"] == np.argsort(-(user_factors @ item_factors.T))[:, :count]
    ).all()
    assert result["scores"] == pytest.approx(
        -np.sort(-(user_factors @ item_factors.T))[:, :count]
    )


def test_reloaded_model_has_identical_factors(spark, tmp_path):
    model = make_factor_model(
        spark, np.array([[1 / 3, -1e-300], [0.0, 1e22]]), np.array([[np.pi, -2.5]])
    )
    reloaded = save_and_reload(model, tmp_path / "model")
    assert collect_sorted_rows(reloaded.users.rows) == collect_sorted_rows(
        model.users.rows
    )
    assert collect_sorted_rows(reloaded.items.rows) == collect_sorted_rows(
        model.items.rows
    )


def test_lookups_break_ties_by_id_and_skip_unknown_ids(spark):
    model = make_factor_model(spark, np.array([[1.0]]), np.array([[1.0], [2.0], [2.0]]))
    assert collect_sorted_rows(
        model.best_items_for(0, 2).select("place", "item_id")
    ) == [(1, 1), (2, 2)]
    assert model.best_items_for(5, 2).isEmpty()
    assert model.best_users_for(5, 2).isEmpty()


def test_ids_without_positive_ratings_get_zero_factors(spark):
    ratings_df = create_local_dataframe(
        spark,
        [(1, 1, 5.0), (1, 2, 0.0), (2, 1, -1.0)],
        "user_id bigint, item_id bigint, rating double",
    )
    (_, items, scores), (_, _, zero_factor_scores) = collect_sorted_rows(
        recommend_to_all(fit_factors(ratings_df, 4, 3, implicit=True), 10)
    )
    assert items == [1, 2]
    assert scores == pytest.approx([1, 0], abs=0.01)
    assert zero_factor_scores == [0, 0]


@pytest.mark.parametrize("implicit", [False, True])
def test_user_factors_solve_normal_equations_with_hot_item(
    spark, configure, as_if_large, implicit
):
    configure(RATINGS_PER_TASK.key, 10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(2)
    users = rng.integers(0, 30, 300)
    items = np.where(np.arange(300) % 3, rng.integers(0, 12, 300), 0)
    values = rng.integers(-1, 6, 300).astype(float)
    ratings_df = create_local_dataframe(
        spark,
        zip(users, items, values),
        "user_id bigint, item_id bigint, rating double",
    )
    model = fit_factors(
        ratings_df, rank=3, iterations=2, regularisation=0.1, implicit=implicit
    )
    item_factors = collect_column_arrays(model.items.rows, "item_id")["item_factors"]
    for user, actual in collect_sorted_rows(model.users.rows):
        user_mask = users == user
        design = item_factors[items[user_mask]]
        targets = values[user_mask]
        weights = 1.0
        count = user_mask.sum()
        if implicit:
            strength = np.bincount(
                items[user_mask], np.maximum(values[user_mask], 0), minlength=12
            )
            design = item_factors
            targets = strength > 0
            weights = 1 + strength
            count = (strength > 0).sum()
        expected = np.linalg.solve(
            design.T * weights @ design + 0.1 * count * np.eye(3),
            design.T * weights @ targets,
        )
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("implicit", [False, True])
def test_factors_are_independent_of_partitioning(spark, data_dir, configure, implicit):
    def fit_user_factors() -> np.ndarray:
        model = fit_factors(
            read_ratings(spark, data_dir), rank=10, iterations=4, implicit=implicit
        )
        return collect_column_arrays(model.users.rows, "user_id")["user_factors"]

    baseline = fit_user_factors()
    configure(RATINGS_PER_TASK.key, read_ratings(spark, data_dir).count() // 12)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(least_squares, "LANES_PER_TASK", 30)
        assert fit_user_factors() == pytest.approx(baseline, abs=1e-7)


def test_hot_item_ratings_are_split_across_blocks(spark, configure):
    configure(RATINGS_PER_TASK.key, 300)
    pairs = spark.range(3000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id) AS item_id"
    )
    assigned_df, num_blocks, has_hot_ids = least_squares.assign_pair_blocks(pairs)
    assert (num_blocks, has_hot_ids) == (10, True)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                assigned_df.groupBy("item_block").count()
            )
        )
        < 450
    )


def measure_solver_memory_ratio(ids: np.ndarray, implicit: bool) -> float:
    """Solve a block with unique partner IDs, verify the first ID's factors, and return peak memory / input size."""
    rng = np.random.default_rng(4)
    ones = np.ones(len(ids))
    partner_ids = rng.permutation(len(ids))
    partner_factors = rng.normal(size=(len(ids), 10))
    columns = {
        "id": ids,
        "is_split": ones < 0,
        "is_home": ones > 0,
        "partner_block": 0 * ids,
        "partner_id": partner_ids,
    }
    pairs = pa.table({**columns, **dict.fromkeys(least_squares.TERM_COLUMNS, ones)})
    gram_root = np.eye(10)[: 10 * implicit]
    sender_ids = pa.array([*partner_ids.tolist(), *[None] * len(gram_root)])
    in_messages = pa.table(
        {"id": sender_ids, "numbers": as_lists(np.vstack([partner_factors, gram_root]))}
    )
    pairs, in_messages = (
        pa.Table.from_batches(table.to_batches(10_000))
        for table in (pairs, in_messages)
    )
    tracemalloc.start()
    try:
        out_messages = least_squares._Solver(10, 0.1, implicit, blocks=1).solve_block(
            pairs, in_messages, with_result=False
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    design = partner_factors[ids == 0]
    vectors = as_matrix(out_messages["numbers"].combine_chunks())
    normal_matrix = (
        design.T @ design + gram_root.T @ gram_root + 0.1 * len(design) * np.eye(10)
    )
    assert vectors[0] == pytest.approx(
        np.linalg.solve(normal_matrix, design.sum(axis=0))
    )
    assert out_messages["id"].drop_null().to_pylist() == list(range(ids[-1] + 1))
    if implicit:
        assert vectors[-10:].T @ vectors[-10:] == pytest.approx(
            vectors[:-10].T @ vectors[:-10]
        )
    return peak_bytes / (pairs.nbytes + in_messages.nbytes)


def test_implicit_solver_does_not_copy_block():
    assert measure_solver_memory_ratio(np.arange(400_000) // 20, implicit=True) < 0.5


def test_explicit_solver_does_not_copy_block():
    assert (
        measure_solver_memory_ratio(
            np.sqrt(np.arange(400_000) / 5).astype(np.int64), implicit=False
        )
        < 0.5
    )


def test_normal_equations_for_hot_id_are_built_in_chunks():
    assert (
        measure_solver_memory_ratio(np.arange(800_000) // 200_000, implicit=False) < 0.5
    )


@pytest.mark.parametrize(
    ("rows_per_batch", "large_types"), [(3_000, False), (100_000, True)]
)
def test_rating_blocks_are_compressed_losslessly(
    spark, configure, rows_per_batch, large_types
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    configure("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    ratings_df = spark.range(40_000).selectExpr(
        "id % 800 AS user_id", "id % 4001 AS item_id", "pmod(hash(id), 5) AS rating"
    )
    pairs, num_blocks, _ = least_squares.assign_pair_blocks(
        least_squares._aggregate_ratings(ratings_df, implicit=False)
    )
    pages = least_squares._partition_pairs(pairs, num_blocks, "user", "item").toArrow()
    assert pages.nbytes < 8 * 40_000
    batches = list(PagedTable(pages[::-1]).to_batches())
    assert max(map(len, batches)) <= ROWS_PER_PAGE
    actual = pa.Table.from_batches(batches).to_pydict()
    assert list(zip(actual["id"], actual["partner_id"], actual["target"])) == sorted(
        map(tuple, ratings_df.collect())
    )


@pytest.mark.parametrize("rows_per_page", [1, 2, 3, 5, 20])
def test_id_spanning_pages_stays_in_one_chunk(rows_per_page):
    pages = pa.table({"id": [1, 2, 3, 3, 3, 3, 3, 4, 4, 5, 6, 6, 6, 6, 7]}).to_batches(
        rows_per_page
    )
    chunks = [
        chunk["id"].tolist() for chunk in least_squares._iter_id_chunks(iter(pages), 3)
    ]
    assert chunks == [[1, 2, 3, 3, 3, 3, 3], [4, 4, 5], [6, 6, 6, 6], [7]]


@pytest.mark.parametrize("with_result", [False, True])
def test_solver_emits_factors_once_per_id_for_all_receiver_blocks(with_result):
    ids, ones = np.arange(4_000) // 40, np.ones(4_000)
    partner_ids = ids + 2 * (np.arange(4_000) % 40)
    columns = {
        "id": ids,
        "is_split": ones < 0,
        "is_home": ones > 0,
        "partner_block": partner_ids % 60,
    }
    pairs = pa.table(
        {
            **columns,
            "partner_id": partner_ids,
            **dict.fromkeys(least_squares.TERM_COLUMNS, ones),
        }
    )
    in_messages = pa.table(
        {
            "id": np.arange(180),
            "numbers": as_lists(np.random.default_rng(5).normal(size=(180, 10))),
        }
    )
    out_messages = least_squares._Solver(10, 0.1, False, blocks=60).solve_block(
        pairs, in_messages, with_result
    )
    assert out_messages["id"].to_pylist() == list(range(100))
    for sender_id, receivers in enumerate(out_messages["receivers"].to_pylist()):
        assert receivers == [least_squares.RESULT_RECEIVER] * with_result + sorted(
            set(partner_ids[ids == sender_id] % 60)
        )


def test_cross_validation_predictions_are_out_of_fold(spark, data_dir, ratings):
    result = collect_column_arrays(
        jobs.als_cross_validation(spark, data_dir), "line_no"
    )
    assert (
        result["fold"]
        == 1 + 5 * np.arange(len(ratings["rating"])) // len(ratings["rating"])
    ).all()
    for fold in range(1, 6):
        fold_mask = result["fold"] == fold
        warm_mask = fold_mask & np.all(
            [
                np.isin(result[key], result[key][~fold_mask])
                for key in ("user_id", "item_id")
            ],
            axis=0,
        )
        assert (result["is_cold"] == ~warm_mask)[fold_mask].all()
        errors = result["prediction"][warm_mask] - result["rating"][warm_mask]
        assert result["fold_mse"][fold_mask] == pytest.approx(np.mean(errors**2))
    is_last_fold = col("line_no") >= int(result["line_no"][fold_mask][0])
    ratings_df = read_ratings(spark, data_dir)
    expected = collect_column_arrays(
        fit_factors(ratings_df.filter(~is_last_fold), rank=10).predict(
            ratings_df.filter(is_last_fold)
        ),
        "line_no",
    )
    assert list(result["prediction"][warm_mask]) == pytest.approx(
        list(expected["score"]), abs=1e-6
    )
    if len(fold_mask) >= 50_000:
        assert all(
            0.15 < mse / ratings["rating"].var() < 0.7
            for mse in set(result["fold_mse"])
        )
