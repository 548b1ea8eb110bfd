"""Multilabel classification metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from tallymill.functions.numbers import safe_divide
from tallymill.plans.lineage import checkpoint_with_metrics


def compute_multilabel_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 of ``predicted_tags`` against ``true_tags``, ignoring null and duplicate tags.

    ``level_name`` is 'cases' (sample average), 'micro' (micro average) or a tag that occurs in the ground truth.
    Only 'cases' has ``accuracy`` (mean Jaccard index), ``hamming_loss`` and ``subset_accuracy``.
    """
    tag_sets = predictions.dropna(subset=["true_tags", "predicted_tags"]).select(
        array_distinct(array_compact("true_tags")).alias("actual"),
        array_distinct(array_compact("predicted_tags")).alias("called"),
    )
    tag_sets = tag_sets.withColumn("right", array_intersect("actual", "called"))
    actual = col("actual")
    predicted = col("called")
    correct = col("right")

    tags = tag_sets.unpivot([], tag_sets.columns, "role", "tags").select(
        "role", explode("tags").alias("tag")
    )
    tag_counts, stats = checkpoint_with_metrics(
        tags.groupBy("tag").agg(
            *[count_if(col("role") == role).alias(role) for role in tag_sets.columns]
        ),
        true_tags=count_if(actual > 0),
    )
    tag_metrics = tag_counts.filter(actual > 0).select(
        *_build_metric_columns(
            col("tag").cast("string"), _precision_recall_f1(actual, predicted, correct)
        )
    )

    errors = actual + predicted - 2 * correct
    sample_avg = _build_metric_columns(
        lit("cases"),
        {
            name: avg(metric)
            for name, metric in _precision_recall_f1(actual, predicted, correct).items()
        },
        accuracy=avg(safe_divide(correct, actual + predicted - correct)),
        hamming_loss=safe_divide(avg(errors), lit(stats["true_tags"])),
        subset_accuracy=avg((errors == 0).cast("int")),
    )
    micro_avg = _build_metric_columns(
        lit("micro"),
        _precision_recall_f1(F.sum(actual), F.sum(predicted), F.sum(correct)),
    )
    overall_metrics = (
        tag_sets.select(*[size(role).alias(role) for role in tag_sets.columns])
        .agg(
            when(count("*") > 0, array(struct(*sample_avg), struct(*micro_avg))).alias(
                "levels"
            )
        )
        .select(inline("levels"))
    )
    return overall_metrics.unionByName(tag_metrics)


def _precision_recall_f1(
    actual: Column, predicted: Column, correct: Column
) -> dict[str, Column]:
    return {
        "precision_value": safe_divide(correct, predicted),
        "recall_value": safe_divide(correct, actual),
        "f1": safe_divide(2 * correct, actual + predicted),
    }


def _build_metric_columns(
    level_name: Column, metrics: dict[str, Column], **sample_metrics: Column
) -> list[Column]:
    null_defaults = dict.fromkeys(
        ("accuracy", "hamming_loss", "subset_accuracy"), lit(None).cast("double")
    )
    columns = {"level_name": level_name, **metrics, **null_defaults, **sample_metrics}
    return [value.alias(column) for column, value in columns.items()]
