"""Tree model training jobs. Each holds out 30% of the rows, logs the fitted trees and saves them as ``model``."""

import logging

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.numbers import is_finite
from tallymill.ingest.inputs import FEATURE_COUNT, read_training_points
from tallymill.learning import trees
from tallymill.learning.data import with_holdout, with_test_metric
from tallymill.learning.results import with_result_schema
from tallymill.plans.workspace import output_folder
from tallymill.sources.models import save_and_reload

log = logging.getLogger(__name__)

CLICK_PREDICTION_SCHEMA = (
    "point_id bigint, clicked int, is_test boolean, prediction int, test_error double"
)
AMOUNT_PREDICTION_SCHEMA = "point_id bigint, amount double, is_test boolean, prediction double, test_mse double"


@with_result_schema(CLICK_PREDICTION_SCHEMA)
def tree_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict clicks with a decision tree and report the test error."""
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32)
    return _predict_clicks(spark, data_dir, output_dir, tree)


@with_result_schema(CLICK_PREDICTION_SCHEMA)
def forest_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict clicks with a random forest of three trees and report the test error."""
    forest = RandomForestClassifier(numTrees=3, impurity="gini", maxDepth=5, maxBins=32)
    return _predict_clicks(spark, data_dir, output_dir, forest)


@with_result_schema(CLICK_PREDICTION_SCHEMA)
def boosted_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict clicks with ten gradient-boosted trees and report the test error."""
    return _predict_clicks(
        spark, data_dir, output_dir, GBTClassifier(maxIter=10, maxDepth=5)
    )


@with_result_schema(AMOUNT_PREDICTION_SCHEMA)
def tree_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict amounts with a regression tree and report the test MSE."""
    return _predict_amounts(
        spark, data_dir, output_dir, DecisionTreeRegressor(maxDepth=5, maxBins=32)
    )


@with_result_schema(AMOUNT_PREDICTION_SCHEMA)
def forest_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict amounts with a random forest of three trees and report the test MSE."""
    return _predict_amounts(
        spark,
        data_dir,
        output_dir,
        RandomForestRegressor(numTrees=3, maxDepth=4, maxBins=32),
    )


@with_result_schema(AMOUNT_PREDICTION_SCHEMA)
def boosted_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict amounts with ten gradient-boosted trees and report the test MSE."""
    return _predict_amounts(
        spark,
        data_dir,
        output_dir,
        GBTRegressor(maxIter=10, maxDepth=5, lossType="squared"),
    )


def _predict_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: Estimator
) -> DataFrame:
    points = read_training_points(spark, data_dir, col("clicked").isin(0, 1))
    predictions = _fit_and_predict(points, "clicked", learner, output_dir)
    return with_test_metric(
        predictions, col("prediction") != col("clicked"), "test_error"
    )


def _predict_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: Estimator
) -> DataFrame:
    points = read_training_points(spark, data_dir, is_finite(col("amount")))
    predictions = _fit_and_predict(points, "amount", learner, output_dir)
    return with_test_metric(
        predictions, (col("prediction") - col("amount")) ** 2, "test_mse"
    )


def _fit_and_predict(
    points: DataFrame, label_col: str, learner: Estimator, output_dir: str | None
) -> DataFrame:
    features_df = trees.with_tree_features(
        with_holdout(points, "point_id", 0.3), FEATURE_COUNT
    )
    model = trees.fit_trees(features_df, label_col, learner)
    log.info("learned trees:\n%s", trees.describe_trees(model))
    model = save_and_reload(
        model, output_folder(features_df.sparkSession, output_dir) / "model"
    )
    return model.transform(features_df).select(
        "point_id", label_col, "is_test", "prediction"
    )
