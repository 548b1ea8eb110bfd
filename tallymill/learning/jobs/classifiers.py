"""Jobs that fit a neural network, naive Bayes and text classifiers."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col

from tallymill.ingest.inputs import (
    read_documents,
    read_sparse_points,
    read_training_points,
)
from tallymill.ingest.points import DEFAULT_SPARSE_WIDTH
from tallymill.learning import text_models
from tallymill.learning.classifiers import NaiveBayesModel, fit_perceptron
from tallymill.learning.data import (
    get_train_split,
    with_holdout,
    with_test_metric,
    with_vector,
)
from tallymill.learning.results import with_result_schema
from tallymill.learning.text_models import TextParams
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.workspace import output_folder
from tallymill.sources.models import save_and_reload
from tallymill.sources.tables import read_table

TEXT_PARAM_GRID = [
    TextParams(*values) for values in product([10, 100, 1000], [0.1, 0.01])
]
TEXT_TRIAL_SCHEMA = "buckets int, penalty double, fold_aucs array<double>, mean_auc double, is_best boolean"


@with_result_schema(
    "point_id bigint, grade int, is_test boolean, prediction int, test_accuracy double"
)
def perceptron_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grades from the first four features with a multilayer perceptron, evaluated on a 40% test split."""
    graded_df = read_training_points(spark, data_dir, col("grade").isin(0, 1, 2))
    points_df = with_vector(
        with_holdout(graded_df, "point_id", 0.4), 4, F.slice("features", 1, 4)
    )
    model = fit_perceptron(get_train_split(points_df), "grade", layers=[4, 5, 4, 3])
    predictions_df = model.transform(points_df).select(
        "point_id", "grade", "is_test", "prediction"
    )
    return with_test_metric(
        predictions_df, col("prediction") == col("grade"), "test_accuracy"
    )


@with_result_schema("line_no bigint, label int, is_test boolean, prediction int")
def naive_bayes_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit multinomial naive Bayes on sparse counts, save it as ``model`` and evaluate it on a 40% test split."""
    counts_df = read_sparse_points(spark, data_dir).filter(
        col("label").isin(0, 1, 2) & (array_min("features") >= 0)
    )
    points_df = with_holdout(
        counts_df.withColumn("label", col("label").cast("int")), "line_no", 0.4
    )
    model = NaiveBayesModel.fit(get_train_split(points_df), DEFAULT_SPARSE_WIDTH)
    model = save_and_reload(model, output_folder(spark, output_dir) / "model")
    predictions_df = points_df.select(
        "line_no",
        "label",
        "is_test",
        model.predict(col("features")).alias("prediction"),
    )
    return with_test_metric(
        predictions_df, col("prediction") == col("label"), "test_accuracy"
    )


@with_result_schema("doc_id bigint, quality int, probability double, prediction int")
def text_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a quality classifier on hashed term frequencies, save it as ``model`` and score every document."""
    documents_df = read_documents(spark, data_dir)
    labels_df = _read_quality_labels(spark, data_dir)
    params = TextParams(buckets=1000, penalty=0.001)
    model = text_models.fit_text_classifier(
        documents_df.join(labels_df, "doc_id"), "quality", params
    )
    model.save(str(output_folder(spark, output_dir) / "model"))
    return text_models.score_documents(model, documents_df).join(
        labels_df, "doc_id", "left"
    )


@with_result_schema(
    TEXT_TRIAL_SCHEMA,
    untrained=[
        (*params, [None, None], None, params == TEXT_PARAM_GRID[0])
        for params in TEXT_PARAM_GRID
    ],
)
def text_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate six hyperparameter combinations for the text classifier with two-fold cross-validation.

    The best model is refitted on all labelled documents. Its predictions for the unlabelled documents are written
    to ``scores``.
    """
    documents_df = read_documents(spark, data_dir)
    labels_df = _read_quality_labels(spark, data_dir)
    cv_result = text_models.cross_validate(
        documents_df.join(labels_df, "doc_id"), "quality", TEXT_PARAM_GRID, folds=2
    )
    scores_df = text_models.score_documents(
        cv_result.refitted, documents_df.join(labels_df, "doc_id", "left_anti")
    )
    scores_df.write.parquet(str(output_folder(spark, output_dir) / "scores"))
    rows = [
        (*trial.setting, trial.fold_aucs, trial.mean_auc, trial is cv_result.best)
        for trial in cv_result.trials
    ]
    return create_local_dataframe(spark, rows, TEXT_TRIAL_SCHEMA)


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(col("quality").isin(0, 1))
