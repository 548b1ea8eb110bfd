"""Threshold curves for binary classifiers. Every distinct score is a threshold; scores are not binned.

Only rows with an ``outcome`` of 0 or 1 and a finite ``score`` are evaluated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, try_divide, when

from tallymill.functions.numbers import is_finite, safe_divide
from tallymill.operators.ordering import with_running_totals


@dataclass(frozen=True)
class ThresholdCounts:
    """Positive and negative counts per ``threshold``, both at that exact score and at or above it."""

    counts: DataFrame
    positives: int
    negatives: int

    def curves(self) -> DataFrame:
        """Return precision, recall, false-positive rate, F1 and F2 at every threshold."""
        tp = col("true_positives")
        fp = col("false_positives")
        return self.counts.select(
            "threshold",
            tp,
            fp,
            safe_divide(tp, tp + fp).alias("precision_value"),
            safe_divide(tp, lit(self.positives)).alias("recall_value"),
            safe_divide(fp, lit(self.negatives)).alias("false_positive_rate"),
            self._f_measure(1).alias("f1"),
            self._f_measure(2).alias("f2"),
        )

    def areas(self) -> DataFrame:
        """Return one row with the trapezoidal ROC AUC and precision-recall AUC; both are null if a class is absent.

        The previous point on the curve is derived from each threshold's own counts, so no lag window is needed.
        """
        tp = col("true_positives")
        delta_tp = col("new_positives")
        delta_fp = col("new_negatives")
        predicted_pos = tp + col("false_positives")
        prev_precision = coalesce(
            try_divide(tp - delta_tp, predicted_pos - delta_tp - delta_fp), lit(1.0)
        )
        roc_auc = F.sum(delta_fp * (tp - delta_tp / 2)) / float(
            self.positives * self.negatives
        )
        pr_auc = (
            F.sum(delta_tp * (tp / predicted_pos + prev_precision) / 2) / self.positives
        )
        has_both_classes = lit(self.positives > 0 and self.negatives > 0)
        return self.counts.agg(
            lit(self.positives).cast("bigint").alias("positives"),
            lit(self.negatives).cast("bigint").alias("negatives"),
            when(has_both_classes, roc_auc).alias("roc_area"),
            when(has_both_classes, pr_auc).alias("pr_area"),
        )

    def best_by_f1(self) -> Row | None:
        """Return the row of ``curves`` with the highest F1, breaking ties by highest threshold."""
        return self.curves().orderBy(desc("f1"), desc("threshold")).first()

    def _f_measure(self, beta: int) -> Column:
        # Use a single division of integer counts so that floating-point rounding cannot break ties.
        tp = col("true_positives")
        return safe_divide(
            (1 + beta**2) * tp, beta**2 * self.positives + tp + col("false_positives")
        )


def compute_threshold_counts(predictions: DataFrame) -> ThresholdCounts:
    """Count the outcomes per score and compute running totals in descending score order."""
    sum_columns = {
        "true_positives": "new_positives",
        "false_positives": "new_negatives",
    }
    counts, totals = with_running_totals(
        _count_outcomes_by_score(predictions), [desc("threshold")], sum_columns
    )
    return ThresholdCounts(counts, totals["true_positives"], totals["false_positives"])


def compute_roc_auc_by_group(predictions: DataFrame, group_column: str) -> DataFrame:
    """Compute ``roc_area`` per group with a single global sort; null for a group that lacks a class."""
    counts, _ = with_running_totals(
        _count_outcomes_by_score(predictions, group_column),
        [group_column, desc("threshold")],
        {"hits": "new_positives"},
    )
    tp = col("hits")
    delta_tp = col("new_positives")
    delta_fp = col("new_negatives")
    mean_tp_above = try_divide(F.sum(delta_fp * (tp - delta_tp / 2)), F.sum(delta_fp))
    prev_groups_tp = F.min(tp - delta_tp)
    roc_auc = try_divide(mean_tp_above - prev_groups_tp, F.sum(delta_tp))
    return counts.groupBy(group_column).agg(roc_auc.alias("roc_area"))


def _count_outcomes_by_score(predictions: DataFrame, *group_columns: str) -> DataFrame:
    outcome = col("outcome")
    return (
        predictions.filter(outcome.isin(0, 1) & is_finite(col("score")))
        .groupBy(*group_columns, col("score").alias("threshold"))
        .agg(
            count_if(outcome == 1).alias("new_positives"),
            count_if(outcome == 0).alias("new_negatives"),
        )
    )
