"""Jobs that fit logistic regression models."""

import logging
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymill.functions.vectors import literal_array, append_bias
from tallymill.ingest.inputs import (
    FEATURE_COUNT,
    read_dense_points,
    read_training_points,
)
from tallymill.ingest.points import DENSE_LAYOUTS
from tallymill.learning import gradient_descent, logistic
from tallymill.learning.data import (
    get_test_split,
    positive_probability,
    get_train_split,
    with_holdout,
    with_vector,
)
from tallymill.learning.results import compute_test_confusion_matrix, with_result_schema
from tallymill.plans.parallelism import run_concurrently
from tallymill.plans.workspace import output_folder
from tallymill.reporting import report
from tallymill.sources.models import save_and_reload

log = logging.getLogger(__name__)

ELASTIC_NET_PARAMS = {"regParam": 0.3, "elasticNetParam": 0.8, "family": "binomial"}
GRADE_COUNT = 3


def logistic_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression weights for -1/1 labels after ten fixed-step gradient descent updates from zero."""
    initial_weights = [0.0] * DENSE_LAYOUTS["space"].width
    weights = gradient_descent.run_gradient_descent(
        _read_signed_points(spark, data_dir),
        initial_weights,
        10,
        gradient_descent.summed_steps,
    )
    return gradient_descent.weights_to_dataframe(spark, weights)


def logistic_decaying_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression weights for 0/1 labels after twenty gradient descent updates with step size decay."""
    points_df = read_dense_points(spark, data_dir, "comma").filter(
        col("label").isin(0, 1)
    )
    initial_weights = [0.0] * DENSE_LAYOUTS["comma"].width
    weights = gradient_descent.run_gradient_descent(
        points_df, initial_weights, 20, gradient_descent.make_decaying_step_rule(1.0)
    )
    return gradient_descent.weights_to_dataframe(spark, weights)


@with_result_schema("line_no bigint, margin double, prediction int")
def custom_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the custom ``MarginClassifier`` through the MLlib estimator API and return margins and predictions."""
    points_df = _read_signed_points(spark, data_dir)
    return (
        gradient_descent.MarginClassifier(maxIter=10)
        .fit(points_df)
        .transform(points_df)
    )


@with_result_schema(
    "points bigint, weights array<double>, intercept double, objective double",
    untrained=[(0, [0.0] * FEATURE_COUNT, 0.0, None)],
)
def logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net click model (regularisation 0.3, L1 ratio 0.8) and return its coefficients."""
    points_df = _read_click_points(spark, data_dir)
    model = logistic.fit_logistic(points_df, "clicked", **ELASTIC_NET_PARAMS)
    return points_df.agg(
        count("*").alias("points"),
        literal_array(model.coefficients.toArray()).alias("weights"),
        lit(model.intercept).alias("intercept"),
        lit(model.summary.objectiveHistory[-1]).alias("objective"),
    )


@with_result_schema(
    "point_id bigint, clicked int, probability double, threshold double, best_f1 double"
)
def logistic_best_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return click probabilities and the decision threshold that maximises F1.

    The ``model`` is saved with that threshold, and its ROC curve is written to ``roc``.
    """
    points_df = _read_click_points(spark, data_dir)
    model = logistic.fit_logistic(points_df, "clicked", **ELASTIC_NET_PARAMS)
    log.info("objective per iteration: %s", model.summary.objectiveHistory)
    scored_df = model.transform(points_df).withColumn(
        "probability", positive_probability()
    )
    threshold_counts = logistic.compute_probability_threshold_counts(
        scored_df, "clicked"
    )
    roc_df = threshold_counts.curves().select(
        "threshold", "false_positive_rate", "recall_value"
    )
    output_path = output_folder(spark, output_dir)
    write_roc = partial(roc_df.write.parquet, str(output_path / "roc"))
    best, auc_metrics, _ = run_concurrently(
        spark, [threshold_counts.best_by_f1, threshold_counts.areas().first, write_roc]
    )
    log.info(
        "area under the ROC curve: %s; best threshold: %s",
        auc_metrics.roc_area,
        best.threshold,
    )
    logistic.set_inclusive_threshold(model, best.threshold)
    model.save(str(output_path / "model"))
    return scored_df.withColumns(
        {"threshold": lit(best.threshold), "best_f1": lit(best.f1)}
    )


@with_result_schema(
    "point_id bigint, clicked int, is_test boolean, probability double, test_auc double"
)
def logistic_ridge_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click probabilities from a ridge model with a bias feature, and its ROC AUC on a 40% test split."""
    points_df = with_holdout(
        _read_click_points(spark, data_dir).select("point_id", "clicked", "features"),
        "point_id",
        0.4,
    )
    model = logistic.fit_with_penalised_bias(
        get_train_split(points_df), "clicked", FEATURE_COUNT, penalty=0.1
    )
    log.info("loss per iteration: %s", model.summary.objectiveHistory)
    scored_df = model.transform(
        with_vector(points_df, FEATURE_COUNT + 1, append_bias(col("features")))
    )
    scored_df = scored_df.withColumn("probability", positive_probability())
    auc_metrics = (
        logistic.compute_probability_threshold_counts(
            get_test_split(scored_df), "clicked"
        )
        .areas()
        .first()
    )
    return scored_df.withColumn("test_auc", lit(auc_metrics.roc_area))


@with_result_schema(
    "point_id bigint, grade int, is_test boolean, probabilities array<double>, prediction int, test_accuracy double"
)
def multinomial_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a three-class grade model without intercepts, save it as ``model`` and evaluate it on a 40% test split."""
    points_df = with_holdout(_read_grade_points(spark, data_dir), "point_id", 0.4)
    model = logistic.fit_multinomial(
        get_train_split(points_df), "grade", GRADE_COUNT, fitIntercept=False
    )
    model = save_and_reload(model, output_folder(spark, output_dir) / "model")
    predictions_df = model.transform(points_df).withColumn(
        "probabilities", vector_to_array(col("probability"))
    )
    confusion_matrix = compute_test_confusion_matrix(predictions_df, "grade")
    report("confusion matrix", confusion_matrix.cells)
    report("metrics per grade", confusion_matrix.class_metrics())
    return predictions_df.withColumn("test_accuracy", lit(confusion_matrix.accuracy))


@with_result_schema(
    "point_id bigint, grade int, is_test boolean, margins array<double>, prediction int"
)
def one_vs_rest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grades with a one-vs-rest classifier, evaluated on a 20% test split."""
    points_df = with_holdout(_read_grade_points(spark, data_dir), "point_id", 0.2)
    predictions_df = logistic.OneVersusRest.fit(
        get_train_split(points_df), "grade", GRADE_COUNT
    ).transform(points_df)
    confusion_matrix = compute_test_confusion_matrix(predictions_df, "grade")
    report("confusion matrix", confusion_matrix.cells)
    report(
        "false-positive rate per grade",
        confusion_matrix.class_metrics().select("class_name", "false_positive_rate"),
    )
    return predictions_df


@with_result_schema(
    "point_id bigint, clicked int, probability double, my_probability double, prediction int"
)
def refit_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one estimator twice and return the click probabilities from both models.

    The second fit overrides the regularisation, threshold and probability column.
    """
    points_df = _read_click_points(spark, data_dir)
    estimator = logistic.build_logistic_estimator(
        "clicked", regParam=0.01, family="binomial"
    )
    overrides = [
        {"regParam": 0.1, "threshold": 0.55},
        {"probabilityCol": "my_probability"},
    ]
    base_model = logistic.fit_with_overrides(estimator, points_df)
    override_model = logistic.fit_with_overrides(estimator, points_df, *overrides)
    for model in (base_model, override_model):
        log.info("model fitted with %s", logistic.get_stage_params(model))
    scored_df = override_model.transform(
        base_model.transform(points_df).drop("rawPrediction", "prediction")
    )
    return scored_df.withColumns(
        {name: positive_probability(name) for name in ("probability", "my_probability")}
    )


def _read_signed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dense_points(spark, data_dir, "space").filter(F.abs("label") == 1)


def _read_click_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_vector(
        read_training_points(spark, data_dir, col("clicked").isin(0, 1)), FEATURE_COUNT
    )


def _read_grade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    graded_df = read_training_points(
        spark, data_dir, col("grade").between(0, GRADE_COUNT - 1)
    )
    return with_vector(graded_df, FEATURE_COUNT)
