"""Multiclass metrics over rows with non-null integer ``true_class`` and ``predicted_class`` values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    stack,
    when,
)

from tallymill.functions.numbers import safe_divide
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import with_row_number
from tallymill.plans.lineage import checkpoint_with_metrics


class Confusion:
    """Counts of the observed (true class, predicted class) pairs, computed in a single pass."""

    def __init__(self, cases: DataFrame):
        pairs = cases.select("true_class", "predicted_class").dropna()
        self.cells, stats = checkpoint_with_metrics(
            pairs.groupBy(*pairs.columns).agg(F.count("*").alias("cases")),
            cases=F.sum("cases"),
            right=F.sum(
                when(
                    col("true_class") == col("predicted_class"), col("cases")
                ).otherwise(0)
            ),
        )
        self.cases: int = stats["cases"] or 0
        self.accuracy: float | None = (
            stats["right"] / self.cases if self.cases else None
        )

    def matrix(self) -> DataFrame:
        """Return the ``cases`` count for every ordered pair of classes seen in either column, including zeros."""
        classes = self.cells.select(
            explode(array("true_class", "predicted_class")).alias("name")
        ).distinct()
        indexed_classes, size = with_row_number(classes, ["name"], "number")
        class_lookup = LookupTable(indexed_classes, ["number"])
        grid = self.cells.sparkSession.range(size * size).select(
            call_function("div", "id", lit(max(size, 1))).alias("row"),
            (col("id") % max(size, 1)).alias("column"),
        )
        grid = class_lookup.view(["row"], row="number", true_class="name").join_to(grid)
        grid = class_lookup.view(
            ["column"], column="number", predicted_class="name"
        ).join_to(grid)
        zeros = grid.select("true_class", "predicted_class", lit(0).alias("cases"))
        return (
            self.cells.unionByName(zeros)
            .groupBy("true_class", "predicted_class")
            .agg(F.sum("cases").alias("cases"))
        )

    def class_metrics(self) -> DataFrame:
        """Return precision, recall, F1 and false-positive rate for each true class.

        The 'weighted' row holds the averages weighted by support (``cases``); its recall equals the accuracy.
        """
        count = col("cases")
        true_class = col("true_class")
        predicted_class = col("predicted_class")
        stacked_counts = stack(
            lit(2),
            *(
                true_class,
                count,
                count * 0,
                count * (true_class == predicted_class).cast("int"),
            ),
            *(predicted_class, count * 0, count, count * 0),
        )
        class_counts = (
            self.cells.select(
                stacked_counts.alias("class", "actual", "called", "right")
            )
            .groupBy("class")
            .agg(*[F.sum(name).alias(name) for name in ("actual", "called", "right")])
        )
        actual = col("actual")
        predicted = col("called")
        correct = col("right")
        metrics = {
            "precision_value": safe_divide(correct, predicted),
            "recall_value": safe_divide(correct, actual),
            "f1": safe_divide(2 * correct, predicted + actual),
            "false_positive_rate": safe_divide(
                predicted - correct, self.cases - actual
            ),
        }
        weighted_metrics = [
            (F.sum(metric * actual) / F.sum(actual)).alias(name)
            for name, metric in metrics.items()
        ]
        return (
            class_counts.filter(actual > 0)
            .rollup("class")
            .agg(F.sum(actual).alias("cases"), *weighted_metrics)
            .withColumn(
                "class_name", coalesce(col("class").cast("string"), lit("weighted"))
            )
            .select("class_name", "cases", *metrics)
        )
