"""Jobs that evaluate logged predictions from external models against ground truth. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.evaluation.binary import compute_threshold_counts
from tallymill.evaluation.multiclass import Confusion
from tallymill.evaluation.multilabel import compute_multilabel_metrics
from tallymill.evaluation.ranking import compute_ranking_metrics
from tallymill.evaluation.regression import compute_regression_metrics
from tallymill.sources.tables import read_table


def binary_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binary classifier's precision, recall, F-measures and false-positive rate at every threshold."""
    return compute_threshold_counts(
        read_table(spark, data_dir, "scored_cases")
    ).curves()


def binary_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact areas under a binary classifier's ROC and precision-recall curves."""
    return compute_threshold_counts(read_table(spark, data_dir, "scored_cases")).areas()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions for each pair of true and predicted class."""
    return Confusion(read_table(spark, data_dir, "scored_cases")).matrix()


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and weighted precision, recall, F1 and false-positive rate."""
    return Confusion(read_table(spark, data_dir, "scored_cases")).class_metrics()


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample-averaged, micro-averaged and per-tag metrics for predicted tag sets."""
    return compute_multilabel_metrics(read_table(spark, data_dir, "scored_cases"))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and NDCG at 1, 3 and 5, and mean average precision, for ranked lists."""
    return compute_ranking_metrics(read_table(spark, data_dir, "scored_cases"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for regression predictions."""
    return compute_regression_metrics(
        read_table(spark, data_dir, "scored_cases"), "true_value", "predicted_value"
    )
