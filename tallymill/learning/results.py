"""Declaring and judging the results of a training job."""

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallymill.evaluation.multiclass import Confusion
from tallymill.learning.data import NoTrainingRows, get_test_split
from tallymill.plans.bounded import create_local_dataframe

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def with_result_schema(
    schema: str, untrained: Sequence[Sequence] = ()
) -> Callable[[Job], Job]:
    """Give a job's result these columns and types. With nothing to train on it warns and returns ``untrained``.

    For a result of fixed size those rows hold neutral weights and null measures.
    """

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                result = job(spark, *args, **kwargs)
            except NoTrainingRows as reason:
                log.warning("%s: %s", job.__name__, reason)
                return create_local_dataframe(spark, untrained, schema)
            return result.select(
                *[
                    col(field.name).cast(field.dataType)
                    for field in StructType.fromDDL(schema)
                ]
            )

        return run

    return decorate


def compute_test_confusion_matrix(predictions: DataFrame, label: str) -> Confusion:
    """The confusion of ``prediction`` with ``label`` over the test rows."""
    pairs = get_test_split(predictions).select(
        col(label).cast("int"), col("prediction").cast("int")
    )
    return Confusion(pairs.toDF("true_class", "predicted_class"))
