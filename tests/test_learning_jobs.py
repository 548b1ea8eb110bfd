"""Validate the training jobs on the supplied tables using NumPy reference optimisers and holdout error."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import array_min, col

from tallymill.catalog import JOBS
from tallymill.ingest.inputs import (
    read_complete_points,
    read_dense_points,
    read_sparse_points,
)
from tests.support import collect_column_arrays, roc_area


@pytest.fixture(scope="module")
def points(spark, data_dir):
    """Return a function that collects the complete points matching a condition as column arrays, ordered by ID."""
    return lambda condition: collect_column_arrays(
        read_complete_points(spark, data_dir).filter(condition), "point_id"
    )


@pytest.fixture(scope="module")
def clicks(points):
    return points("clicked IN (0, 1)")


@pytest.fixture(scope="module")
def grades(points):
    return points("grade IN (0, 1, 2)")


@pytest.fixture(scope="module")
def amounts(points):
    return points("abs(amount) < double('inf')")


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a job and collects its output as column arrays, ordered by the first column."""

    def run_job(name, *output_dir):
        result_df = JOBS[name](spark, data_dir, *map(str, output_dir))
        return collect_column_arrays(result_df, result_df.columns[0])

    return run_job


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def add_intercept(features):
    return np.column_stack([features, np.ones(len(features))])


def logistic_objective(design, labels, weights, lasso=0.0, ridge=0.0):
    margins = design @ weights
    loss = np.mean(np.logaddexp(0, margins) - labels * margins)
    return loss + np.sum(lasso * np.abs(weights)) + np.sum(ridge * weights**2) / 2


def solve_coordinate_descent(hessian, linear_term, lasso, weights):
    """Return the weights w that minimise w'Hw/2 - linear_term'w + lasso'|w|, where H is the Hessian."""
    weights, lasso = weights.copy(), np.broadcast_to(lasso, weights.shape)
    for _ in range(500):
        for i in np.flatnonzero(np.diag(hessian) > 0):
            rho = linear_term[i] - hessian[i] @ weights + hessian[i, i] * weights[i]
            weights[i] = np.sign(rho) * max(abs(rho) - lasso[i], 0) / hessian[i, i]
    return weights


def min_logistic_objective(design, labels, lasso=0.0, ridge=0.0):
    weights = np.zeros(design.shape[1])
    for _ in range(12):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels)
        linear_term = hessian @ weights - design.T @ (probs - labels) / len(labels)
        weights = solve_coordinate_descent(
            hessian + np.eye(len(weights)) * ridge, linear_term, lasso, weights
        )
    return logistic_objective(design, labels, weights, lasso, ridge)


def recover_weights(design, margins):
    weights = np.linalg.lstsq(design, margins)[0]
    assert design @ weights == pytest.approx(margins, abs=1e-5)
    return weights


def assert_near_minimum(design, labels, probs, **penalties):
    weights = recover_weights(design, np.log(probs / (1 - probs)))
    min_objective = min_logistic_objective(design, labels, **penalties)
    assert logistic_objective(design, labels, weights, **penalties) == pytest.approx(
        min_objective, rel=1e-3
    )


def feature_stddevs(features):
    return np.append(features.std(axis=0, ddof=1), 0)


def held_out(result, test_fraction):
    is_test = result["is_test"]
    assert abs(is_test.mean() - test_fraction) <= 3 / np.sqrt(len(is_test))
    return is_test


def test_logistic_elastic_net(run, clicks):
    result = run("logistic_elastic_net")
    design = add_intercept(clicks["features"])
    stddevs = feature_stddevs(clicks["features"])
    penalties = {"lasso": 0.24 * stddevs, "ridge": 0.06 * stddevs**2}
    weights = np.append(result["weights"][0], result["intercept"][0])
    assert result["points"] == [len(design)]
    assert result["objective"][0] == pytest.approx(
        logistic_objective(design, clicks["clicked"], weights, **penalties)
    )
    assert_near_minimum(
        design, clicks["clicked"], sigmoid(design @ weights), **penalties
    )
    assert weights[9] == 0


def test_logistic_best_threshold(spark, run, clicks, tmp_path):
    result = run("logistic_best_threshold", tmp_path)
    probs = result["probability"]
    labels = clicks["clicked"]
    stddevs = feature_stddevs(clicks["features"])
    assert_near_minimum(
        add_intercept(clicks["features"]),
        labels,
        probs,
        lasso=0.24 * stddevs,
        ridge=0.06 * stddevs**2,
    )
    f1, threshold = max(
        (
            2
            * labels[probs >= cutoff].sum()
            / ((probs >= cutoff).sum() + labels.sum()),
            cutoff,
        )
        for cutoff in np.unique(probs)
    )
    assert set(result["threshold"]) == {threshold}
    assert set(result["best_f1"]) == {f1}
    assert spark.read.parquet(str(tmp_path / "roc")).count() == len(np.unique(probs))
    assert LogisticRegressionModel.load(
        str(tmp_path / "model")
    ).getThreshold() == pytest.approx(threshold)


def test_logistic_ridge_holdout(run, clicks):
    result = run("logistic_ridge_holdout")
    is_test = held_out(result, 0.4)
    labels = clicks["clicked"]
    probs = result["probability"]
    assert_near_minimum(
        add_intercept(clicks["features"])[~is_test],
        labels[~is_test],
        probs[~is_test],
        ridge=0.1,
    )
    assert result["test_auc"] == pytest.approx(
        roc_area(labels[is_test], probs[is_test])
    )


def test_refit_with_overrides(run, clicks):
    result = run("refit_with_overrides")
    design = add_intercept(clicks["features"])
    stddevs = feature_stddevs(clicks["features"])
    assert_near_minimum(
        design, clicks["clicked"], result["probability"], ridge=0.01 * stddevs**2
    )
    assert_near_minimum(
        design, clicks["clicked"], result["my_probability"], ridge=0.1 * stddevs**2
    )
    assert (result["prediction"] == (result["my_probability"] > 0.55)).all()


def test_multinomial_logistic(run, grades):
    result = run("multinomial_logistic")
    is_test = held_out(result, 0.4)
    design = grades["features"][~is_test]
    one_hot = np.eye(3)[grades["grade"][~is_test]]
    weights = np.zeros((10, 3))
    for _ in range(15):
        exp_logits = np.exp(design @ weights)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        softmax_jacobian = np.einsum("nk,kl->nkl", probs, np.eye(3)) - np.einsum(
            "nk,nl->nkl", probs, probs
        )
        hessian = np.einsum(
            "ni,nj,nkl->ikjl", design, design, softmax_jacobian, optimize=True
        ).reshape(30, 30)
        weights -= np.linalg.lstsq(
            hessian, (design.T @ (probs - one_hot)).ravel(), rcond=1e-12
        )[0].reshape(10, 3)
    losses = [
        -np.log((predicted * one_hot).sum(axis=1)).mean()
        for predicted in (result["probabilities"][~is_test], probs)
    ]
    assert losses[0] == pytest.approx(losses[1], abs=1e-3)
    assert (result["prediction"] == result["probabilities"].argmax(axis=1)).all()
    assert result["test_accuracy"] == pytest.approx(
        (result["prediction"] == grades["grade"])[is_test].mean()
    )


def test_one_vs_rest_classifier(run, grades):
    result = run("one_vs_rest_classifier")
    is_train = ~held_out(result, 0.2)
    design = add_intercept(grades["features"])[is_train]
    for grade in range(3):
        labels = (grades["grade"][is_train] == grade).astype(float)
        loss = logistic_objective(
            design, labels, recover_weights(design, result["margins"][is_train, grade])
        )
        assert loss == pytest.approx(min_logistic_objective(design, labels), abs=1e-3)
    assert (result["prediction"] == result["margins"].argmax(axis=1)).all()


def test_linear_elastic_net(spark, run, amounts, tmp_path):
    result = run("linear_elastic_net", tmp_path)
    design = add_intercept(amounts["features"])
    target = amounts["amount"]
    stddevs = design.std(axis=0)
    hessian = design.T @ design / len(target) + np.diag(
        0.06 * stddevs**2 / target.std()
    )
    expected_weights = solve_coordinate_descent(
        hessian, design.T @ target / len(target), 0.24 * stddevs, np.zeros(11)
    )
    weights = np.append(result["weights"][0], result["intercept"][0])
    residuals = target - design @ weights
    assert weights == pytest.approx(expected_weights, abs=1e-4)
    assert result["rmse"] == pytest.approx(np.sqrt(np.mean(residuals**2)))
    assert result["r2"] == pytest.approx(1 - np.mean(residuals**2) / target.var())
    written = collect_column_arrays(
        spark.read.parquet(str(tmp_path / "residuals")), "point_id"
    )
    assert written["residual"] == pytest.approx(residuals)


def test_linear_least_squares(run, amounts):
    result = run("linear_least_squares")
    target = amounts["amount"]
    expected_weights = np.linalg.lstsq(amounts["features"], target)[0]
    predicted = amounts["features"] @ expected_weights
    assert result["weights"][0] == pytest.approx(expected_weights, abs=1e-8)
    assert result["mse"] == pytest.approx(np.mean((target - predicted) ** 2))
    assert result["mae"] == pytest.approx(np.mean(np.abs(target - predicted)))
    assert result["explained_variance"] == pytest.approx(
        np.mean((predicted - target.mean()) ** 2)
    )


def test_regression_grid_search(spark, run, amounts, tmp_path):
    result = run("regression_grid_search", tmp_path)
    design = add_intercept(amounts["features"])
    target = amounts["amount"]
    (best_idx,) = np.flatnonzero(result["is_best"])
    best_weights = np.append(result["weights"][best_idx], result["intercept"][best_idx])
    ols_weights = np.linalg.lstsq(design, target)[0]
    rmses = [
        np.sqrt(np.mean((target - design @ weights) ** 2))
        for weights in (best_weights, ols_weights)
    ]
    assert (
        len(set(zip(result["penalty"], result["l1_share"], result["with_intercept"])))
        == 12
    )
    assert result["validation_rmse"][best_idx] == result["validation_rmse"].min()
    assert rmses[0] <= 1.05 * rmses[1]
    assert not result["intercept"][~result["with_intercept"]].any()
    test_count = spark.read.parquet(str(tmp_path / "test_predictions")).count()
    assert test_count == pytest.approx(len(target) / 10, abs=np.sqrt(len(target)))


def test_isotonic_regression(run, as_if_large):
    result = run("isotonic_regression")
    is_test = held_out(result, 0.4)
    features = result["feature"]
    labels = result["label"]
    knots, knot_indices = np.unique(features[~is_test], return_inverse=True)
    pools = []
    for total, count in zip(
        np.bincount(knot_indices, labels[~is_test]), np.bincount(knot_indices)
    ):
        pools.append(np.array([total, count, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    fitted = np.concatenate(
        [np.full(int(width), total / count) for total, count, width in pools]
    )
    assert result["prediction"] == pytest.approx(np.interp(features, knots, fitted))
    assert result["test_mse"] == pytest.approx(
        np.mean((result["prediction"] - labels)[is_test] ** 2)
    )


def test_survival_regression(run, points):
    result = run("survival_regression")
    data = points("lifetime > 0 AND lifetime < double('inf') AND ended IN (0, 1)")
    design = add_intercept(data["features"])
    events = data["ended"]
    sigma = result["sigma"][0]
    # The log-likelihood is concave in (weights / sigma, 1 / sigma), so the Newton decrement bounds the optimality gap.
    augmented_design = np.column_stack([-design, np.log(data["lifetime"])])
    cum_hazard = np.exp(
        augmented_design
        @ np.append(recover_weights(design, np.log(result["prediction"])), 1)
        / sigma
    )
    gradient = augmented_design.T @ (events - cum_hazard) / len(events) + np.append(
        np.zeros(11), events.mean() * sigma
    )
    hessian = augmented_design.T * cum_hazard @ augmented_design / len(
        events
    ) + np.diag(np.append(np.zeros(11), events.mean() * sigma**2))
    assert gradient @ np.linalg.lstsq(hessian, gradient)[0] / 2 < 5e-4
    assert result["quantile_30"] == pytest.approx(
        result["prediction"] * (-np.log(0.7)) ** sigma
    )
    assert result["quantile_60"] == pytest.approx(
        result["prediction"] * (-np.log(0.4)) ** sigma
    )


@pytest.mark.parametrize(
    ("name", "max_error"),
    [
        ("tree_classifier", 0.15),
        ("forest_classifier", 0.2),
        ("boosted_classifier", 0.15),
    ],
)
def test_tree_classifiers(run, clicks, name, max_error):
    result = run(name)
    error = (result["prediction"] != clicks["clicked"])[held_out(result, 0.3)].mean()
    assert result["test_error"] == pytest.approx(error)
    assert error <= max_error


@pytest.mark.parametrize(
    ("name", "max_share"),
    [("tree_regressor", 0.3), ("forest_regressor", 0.6), ("boosted_regressor", 0.2)],
)
def test_tree_regressors(run, amounts, name, max_share):
    result = run(name)
    is_test = held_out(result, 0.3)
    target = amounts["amount"]
    predicted = result["prediction"]
    mse = np.mean((predicted - target)[is_test] ** 2)
    assert result["test_mse"] == pytest.approx(mse)
    assert mse <= max_share * target[is_test].var()
    if name == "tree_regressor":
        leaves = np.unique(predicted)
        assert len(leaves) <= 32
        assert leaves == pytest.approx(
            [target[~is_test & (predicted == leaf)].mean() for leaf in leaves]
        )


def test_perceptron_classifier(run, grades):
    result = run("perceptron_classifier")
    accuracy = (result["prediction"] == grades["grade"])[held_out(result, 0.4)].mean()
    assert result["test_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.8


def test_naive_bayes_classifier(spark, data_dir, run):
    result = run("naive_bayes_classifier")
    counts = collect_column_arrays(
        read_sparse_points(spark, data_dir).filter(array_min("features") >= 0),
        "line_no",
    )["features"]
    train_one_hot = np.eye(3)[result["label"]] * ~held_out(result, 0.4)[:, None]
    smoothed_counts = train_one_hot.T @ counts + 1
    scores = (
        np.log(train_one_hot.sum(axis=0) + 1)
        + counts
        @ np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).T
    )
    assert scores[np.arange(len(scores)), result["prediction"]] == pytest.approx(
        scores.max(axis=1), abs=1e-9, rel=0
    )


@pytest.mark.parametrize(
    ("name", "max_share"), [("kmeans_clusters", 0.1), ("bisecting_clusters", 0.15)]
)
def test_clusters(spark, data_dir, run, name, max_share):
    result = run(name)
    data = collect_column_arrays(read_dense_points(spark, data_dir, "bare"), "line_no")[
        "features"
    ]
    centres = np.unique(result["centre"], axis=0)
    cost = result["squared_distance"].sum()
    means = np.array(
        [data[result["cluster_no"] == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert len(centres) == 4
    assert result["squared_distance"] == pytest.approx(
        ((data - result["centre"]) ** 2).sum(axis=1)
    )
    assert result["squared_distance"] == pytest.approx(
        ((data[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
    )
    assert ((data - means[result["cluster_no"]]) ** 2).sum() >= 0.99 * cost
    assert cost <= max_share * ((data - data.mean(axis=0)) ** 2).sum()


def term_probabilities(counts):
    """Return corpus term probabilities, floored to avoid log(0). Unseen terms contribute nothing, so this is safe."""
    return np.maximum(counts.sum(axis=0) / counts.sum(), 1e-300)


def test_topic_term_matrix(spark, data_dir):
    topics = collect_column_arrays(
        JOBS["topic_term_matrix"](spark, data_dir), "topic_no", "term_no"
    )["weight"].reshape(3, 30)
    counts = collect_column_arrays(read_dense_points(spark, data_dir, "counts"))[
        "features"
    ]
    term_probs = term_probabilities(counts)
    assert (topics > 0).all()
    assert topics.sum(axis=1) == pytest.approx(1)
    assert (counts @ np.log((topics + term_probs) / (2 * term_probs)).T).max(
        axis=1
    ).sum() >= 0.1 * counts.sum()


def test_online_topic_summary(spark, data_dir):
    summary_df = JOBS["online_topic_summary"](spark, data_dir)
    topics, documents, corpus = (
        collect_column_arrays(summary_df.filter(col("kind") == kind), "entity_id")
        for kind in ("topic", "document", "corpus")
    )
    counts = collect_column_arrays(
        read_dense_points(spark, data_dir, "counts"), "line_no"
    )["features"]
    term_probs = term_probabilities(counts)
    assert topics["top_terms"].shape == (10, 3)
    assert (np.diff(topics["term_weights"]) <= 0).all()
    assert documents["mixture"].shape == (len(counts), 10)
    assert documents["mixture"].sum(axis=1) == pytest.approx(1)
    assert documents["perplexity"] == pytest.approx(
        np.exp(-documents["log_likelihood"] / counts.sum(axis=1))
    )
    assert corpus["log_likelihood"][0] < documents["log_likelihood"].sum()
    assert corpus["perplexity"] == pytest.approx(
        np.exp(-corpus["log_likelihood"] / counts.sum())
    )
    assert corpus["perplexity"][0] < np.exp(-term_probs @ np.log(term_probs))


def test_text_classifier(run):
    result = run("text_classifier")
    is_labelled = np.isin(result["quality"], [0, 1])
    assert (
        roc_area(result["quality"][is_labelled], result["probability"][is_labelled])
        >= 0.85
    )
    assert (result["prediction"] == (result["probability"] > 0.5)).all()
    assert not is_labelled.all()


def test_text_cross_validation(spark, run, tmp_path):
    result = run("text_cross_validation", tmp_path)
    (best_idx,) = np.flatnonzero(result["is_best"])
    assert len(set(zip(result["buckets"], result["penalty"]))) == 6
    assert result["mean_auc"] == pytest.approx(result["fold_aucs"].mean(axis=1))
    assert 0.75 <= result["mean_auc"][best_idx] == result["mean_auc"].max() <= 0.99
    assert spark.read.parquet(str(tmp_path / "scores")).count() > 0
