"""Decision trees, random forests and gradient-boosted trees."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.sampling import DEFAULT_SEED
from tallymill.functions.vectors import normalize_negative_zero
from tallymill.learning.data import VECTOR_COLUMN, fit, get_train_split, with_vector
from tallymill.plans.lineage import cached
from tallymill.plans.workspace import enable_checkpoints

MAX_CATEGORIES = 4


def with_tree_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add the feature vector column required by ``fit_trees`` and its models."""
    return with_vector(
        df, num_features, normalize_negative_zero(col("features"), num_features)
    )


def fit_trees(
    df: DataFrame, label_col: str, estimator: Estimator, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Fit an MLlib tree estimator on the rows where ``is_test`` is false.

    Features with at most ``MAX_CATEGORIES`` distinct values are treated as categorical. The indexer is fitted on
    all rows to avoid unseen categories in the test split; it does not use the label, so there is no label leakage.
    """
    enable_checkpoints(df.sparkSession)
    configured = estimator.copy(
        {
            estimator.featuresCol: "indexed",
            estimator.labelCol: label_col,
            estimator.seed: seed,
        }
    )
    with cached(df.select(label_col, "is_test", VECTOR_COLUMN)) as input_df:
        indexer = fit(
            VectorIndexer(
                inputCol=VECTOR_COLUMN,
                outputCol="indexed",
                maxCategories=MAX_CATEGORIES,
            ),
            input_df,
        )
        return PipelineModel(
            [indexer, fit(configured, indexer.transform(get_train_split(input_df)))]
        )


def describe_trees(model: PipelineModel) -> str:
    """Return the learned splits as indented if/else text."""
    return model.stages[-1].toDebugString
