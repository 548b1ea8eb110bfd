"""Test that the metrics and diagnostics logged by jobs are consistent with their results."""

import logging
from collections import Counter

import numpy as np
import pytest

from tallymill.catalog import JOBS
from tallymill.ingest.inputs import read_complete_points, read_ratings
from tallymill.reporting import MAX_LOGGED_ROWS, report
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import collect_column_arrays, roc_area, collect_sorted_rows


class Reports:
    def __init__(self, caplog):
        self._caplog = caplog

    def values(self, prefix: str) -> list[tuple]:
        """Return the arguments of each log message that starts with ``prefix``."""
        logged_args = [
            record.args
            for record in self._caplog.records
            if record.getMessage().startswith(prefix)
        ]
        return [args if isinstance(args, tuple) else (args,) for args in logged_args]

    def table(self, title: str) -> list[dict[str, str]]:
        ((_, text),) = self.values(title)
        header, *rows = (line.split("\t") for line in text.split("\n"))
        return [dict(zip(header, row)) for row in rows]


@pytest.fixture
def reports(caplog) -> Reports:
    caplog.set_level(logging.INFO, "tallymill")
    return Reports(caplog)


@pytest.fixture
def run(spark, data_dir):
    def run_job(name: str) -> dict[str, np.ndarray]:
        result_df = JOBS[name](spark, data_dir)
        return collect_column_arrays(result_df, result_df.columns[0])

    return run_job


def test_report_exceeding_log_limit_is_written_in_full(spark, reports):
    report("numbers", spark.range(100 * MAX_LOGGED_ROWS))
    ((_, path),) = reports.values("numbers: written")
    assert spark.read.parquet(path).count() == 100 * MAX_LOGGED_ROWS


def test_reports_learned_trees_and_test_mse(run, reports):
    result = run("tree_regressor")
    ((trees,),) = reports.values("learned trees")
    leaf_predictions = [
        float(line.split(": ")[1]) for line in trees.split("\n") if "Predict" in line
    ]
    assert set(leaf_predictions) == set(result["prediction"])
    assert reports.values("test_mse") == [("test_mse", result["test_mse"][0])]


def test_reports_kmeans_centroids_and_cost(run, reports):
    result = run("kmeans_clusters")
    ((centroids, cost),) = reports.values("centres")
    assert (np.array(centroids)[result["cluster_no"]] == result["centre"]).all()
    assert cost == pytest.approx(result["squared_distance"].sum())


def test_reports_initial_and_final_weights(run, reports):
    result = run("logistic_decaying_steps")
    assert list(reports.values("initial weights")[0][0]) == [0, 0]
    assert list(reports.values("final weights")[0][0]) == list(result["weight"])


def test_reports_click_model_objective_history_auc_and_threshold(run, reports):
    result = run("logistic_best_threshold")
    ((objectives,),) = reports.values("objective per iteration")
    assert (
        objectives[0]
        >= objectives[-1]
        == pytest.approx(run("logistic_elastic_net")["objective"][0])
    )
    expected = (
        roc_area(result["clicked"], result["probability"]),
        result["threshold"][0],
    )
    assert reports.values("area under the ROC curve") == [pytest.approx(expected)]


def test_ridge_loss_decreases_but_stays_above_log_loss(run, reports):
    result = run("logistic_ridge_holdout")
    ((losses,),) = reports.values("loss per iteration")
    likelihoods = np.where(
        result["clicked"] == 1, result["probability"], 1 - result["probability"]
    )
    assert losses[0] == pytest.approx(np.log(2))
    assert -np.log(likelihoods[~result["is_test"]]).mean() < losses[-1] < losses[0]


@pytest.mark.parametrize(
    ("job", "title"),
    [
        ("multinomial_logistic", "metrics per grade"),
        ("one_vs_rest_classifier", "false-positive rate per grade"),
    ],
)
def test_reports_holdout_confusion_matrix_and_false_positive_rates(
    run, reports, job, title
):
    result = run(job)
    grades, predictions = (
        result[name][result["is_test"]] for name in ("grade", "prediction")
    )
    cells = [tuple(map(int, row.values())) for row in reports.table("confusion matrix")]
    assert {cell[:2]: cell[2] for cell in cells} == Counter(zip(grades, predictions))
    rates = [float(row["false_positive_rate"]) for row in reports.table(title)[:3]]
    assert rates == pytest.approx(
        [np.mean(predictions[grades != grade] == grade) for grade in range(3)]
    )


def test_reports_hyperparameters_for_both_fits(run, reports):
    run("refit_with_overrides")
    hyperparameters = [
        (params["regParam"], params["threshold"])
        for (params,) in reports.values("model fitted with")
    ]
    assert hyperparameters == [(0.01, 0.5), (0.1, 0.55)]


def test_reports_elastic_net_objective_history(run, reports):
    result = run("linear_elastic_net")
    ((num_iterations, objectives),) = reports.values("objective after each")
    assert num_iterations == len(objectives)
    assert objectives[0] >= objectives[-1] > result["rmse"][0] ** 2 / 2


def test_reports_survival_coefficients(run, reports, spark, data_dir):
    result = run("survival_regression")
    ((weights, intercept, scale),) = reports.values("coefficients")
    first_point = (
        read_complete_points(spark, data_dir)
        .filter(f"point_id = {result['point_id'][0]}")
        .first()
    )
    assert np.exp(weights.dot(first_point.features) + intercept) == pytest.approx(
        result["prediction"][0]
    )
    assert scale == result["sigma"][0]


def test_reports_als_ranking_and_regression_metrics(spark, data_dir, reports):
    result = collect_column_arrays(
        JOBS["als_ranking_report"](spark, data_dir).drop("liked")
    )
    ranking_metrics, (regression_metrics,) = reports.table(
        "quality of the lists"
    ), reports.table("error of the predicted ratings")
    variance = collect_column_arrays(read_ratings(spark, data_dir))["rating"].var()
    assert [row["k"] for row in ranking_metrics] == ["1", "3", "5"]
    for row in ranking_metrics:
        assert float(row["mean_precision"]) == pytest.approx(
            result[f"precision_{row['k']}"].mean()
        )
    assert float(ranking_metrics[0]["mean_ndcg"]) == pytest.approx(
        result["precision_1"].mean()
    )
    assert (
        0.7
        < float(regression_metrics["r2"])
        == pytest.approx(1 - float(regression_metrics["rmse"]) ** 2 / variance)
    )


def test_reports_mse_per_fold(run, reports):
    result = run("als_cross_validation")
    mse_per_fold = [
        result["fold_mse"][result["fold"] == fold][0] for fold in range(1, 6)
    ]
    assert reports.values("mean squared error of each fold") == [
        (mse_per_fold, pytest.approx(np.mean(mse_per_fold)))
    ]


def test_reports_transitive_closure_size_and_json_schema(spark, awkward_dir, reports):
    pair_count = JOBS["transitive_closure"](spark, awkward_dir).count()
    assert reports.values(f"{pair_count} pairs of pages") == [(pair_count,)]
    JOBS["people_json_cities"](spark, awkward_dir)
    assert all(
        name in reports.values("schema of the JSON people")[0][0]
        for name in ("address", "age", "name")
    )


def test_reports_batch_sizes_and_malformed_message_counts(spark, awkward_dir, reports):
    collect_sorted_rows(JOBS["message_count_per_interval"](spark, awkward_dir))
    sizes = [size for (size,) in reports.values("received")]
    assert (len(sizes), sum(sizes)) == (3, len(EDGE_CASE_TABLES["topic_messages"]))
    JOBS["capture_daily_counts"](spark, awkward_dir)
    assert sum(count for (count,) in reports.values("setting")) == 6
