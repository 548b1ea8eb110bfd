"""Jobs that fit linear, isotonic and survival regression models."""

import logging
from itertools import product

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.evaluation.regression import compute_regression_metrics
from tallymill.functions.numbers import is_finite
from tallymill.functions.sampling import DEFAULT_SEED, is_sampled
from tallymill.functions.vectors import literal_array
from tallymill.ingest.inputs import (
    FEATURE_COUNT,
    read_complete_points,
    read_dense_points,
    read_training_points,
)
from tallymill.learning.data import (
    get_test_split,
    get_train_split,
    with_holdout,
    with_test_metric,
    with_vector,
)
from tallymill.learning.isotonic import fit_isotonic
from tallymill.learning.linear import (
    LinearModel,
    LinearParams,
    fit_linear,
    run_grid_search,
)
from tallymill.learning.results import with_result_schema
from tallymill.learning.survival import fit_survival
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.workspace import output_folder
from tallymill.sources.models import save_and_reload

log = logging.getLogger(__name__)

ZERO_WEIGHTS = [0.0] * FEATURE_COUNT
PARAM_GRID = [
    LinearParams(*values)
    for values in product([0.1, 0.01], [0.0, 0.5, 1.0], [True, False])
]
TRIAL_SCHEMA = (
    "penalty double, l1_share double, with_intercept boolean, weights array<double>, intercept double, "
    "validation_rmse double, is_best boolean"
)


@with_result_schema(
    "points bigint, weights array<double>, intercept double, rmse double, r2 double",
    untrained=[(0, ZERO_WEIGHTS, 0.0, None, None)],
)
def linear_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an elastic net model of ``amount``, write per-row ``residuals`` and return its coefficients and metrics."""
    points_df = _read_amount_points(spark, data_dir)
    model = fit_linear(
        points_df, "amount", FEATURE_COUNT, LinearParams(penalty=0.3, l1_share=0.8)
    )
    log.info(
        "objective after each of %d sweeps: %s",
        len(model.objective_history),
        model.objective_history,
    )
    residuals_df = points_df.select(
        "point_id", (col("amount") - model.predict(col("features"))).alias("residual")
    )
    residuals_df.write.parquet(str(output_folder(spark, output_dir) / "residuals"))
    return _summarise_model(model, points_df)


@with_result_schema(
    "points bigint, weights array<double>, mse double, rmse double, mae double, r2 double, explained_variance double",
    untrained=[(0, ZERO_WEIGHTS, *[None] * 5)],
)
def linear_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an OLS model of ``amount`` without an intercept, save it as ``model`` and return its weights and metrics."""
    points_df = _read_amount_points(spark, data_dir)
    model = fit_linear(
        points_df, "amount", FEATURE_COUNT, LinearParams(with_intercept=False)
    )
    return _summarise_model(
        save_and_reload(model, output_folder(spark, output_dir) / "model"), points_df
    )


@with_result_schema(
    TRIAL_SCHEMA,
    untrained=[
        (*params, ZERO_WEIGHTS, 0.0, None, params == PARAM_GRID[0])
        for params in PARAM_GRID
    ],
)
def regression_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate twelve hyperparameter combinations for a linear model on a validation split.

    A 10% test split is held out. The best model is refitted on the remaining rows, and its predictions for the
    test split are written to ``test_predictions``.
    """
    points_df = with_holdout(_read_amount_points(spark, data_dir), "point_id", 0.1)
    is_validation = is_sampled("point_id", 0.2, seed=DEFAULT_SEED + 1)
    search_result = run_grid_search(
        get_train_split(points_df), "amount", FEATURE_COUNT, is_validation, PARAM_GRID
    )
    prediction = search_result.refitted.predict(col("features")).alias("prediction")
    predictions_df = get_test_split(points_df).select("point_id", "amount", prediction)
    predictions_df.write.parquet(
        str(output_folder(spark, output_dir) / "test_predictions")
    )
    rows = [
        (
            *trial.setting,
            trial.model.weights,
            trial.model.intercept,
            trial.validation_rmse,
            trial is search_result.best,
        )
        for trial in search_result.trials
    ]
    return create_local_dataframe(spark, rows, TRIAL_SCHEMA)


@with_result_schema(
    "line_no bigint, label double, feature double, is_test boolean, prediction double, test_mse double"
)
def isotonic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit isotonic regression on a single feature, save it as ``model`` and evaluate it on a 40% test split."""
    pairs_df = read_dense_points(spark, data_dir, "pair").withColumn(
        "feature", col("features")[0] + 0.0
    )
    points_df = with_holdout(pairs_df.drop("features"), "line_no", 0.4)
    model = save_and_reload(
        fit_isotonic(get_train_split(points_df)),
        output_folder(spark, output_dir) / "model",
    )
    return with_test_metric(
        model.transform(points_df), (col("prediction") - col("label")) ** 2, "test_mse"
    )


@with_result_schema(
    "point_id bigint, lifetime double, ended int, prediction double, sigma double, "
    "quantile_30 double, quantile_60 double"
)
def survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull survival model on possibly censored lifetimes and predict each row's 0.3 and 0.6 quantiles."""
    lifetime = col("lifetime")
    is_valid = is_finite(lifetime) & (lifetime > 0) & col("ended").isin(0, 1)
    points_df = with_vector(
        read_training_points(spark, data_dir, is_valid), FEATURE_COUNT
    )
    model = fit_survival(points_df, "lifetime", "ended", quantiles=[0.3, 0.6])
    log.info(
        "coefficients: %s; intercept: %s; scale: %s",
        model.coefficients,
        model.intercept,
        model.scale,
    )
    quantiles = vector_to_array(col("quantiles"))
    return model.transform(points_df).withColumns(
        {
            "sigma": lit(model.scale),
            "quantile_30": quantiles[0],
            "quantile_60": quantiles[1],
        }
    )


def _read_amount_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_complete_points(spark, data_dir).filter(is_finite(col("amount")))


def _summarise_model(model: LinearModel, points_df: DataFrame) -> DataFrame:
    metrics_df = compute_regression_metrics(
        points_df.withColumn("prediction", model.predict(col("features"))),
        "amount",
        "prediction",
    )
    coefficient_cols = {
        "weights": literal_array(model.weights),
        "intercept": lit(model.intercept),
    }
    return metrics_df.withColumnRenamed("cases", "points").withColumns(coefficient_cols)
