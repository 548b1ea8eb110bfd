"""K-means clustering on a ``features`` column."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

from tallymill.functions.sampling import DEFAULT_SEED
from tallymill.functions.vectors import literal_array, squared_distance
from tallymill.learning.data import VECTOR_COLUMN
from tallymill.plans.lineage import checkpoint_with_metrics

log = logging.getLogger(__name__)

Centres = Sequence[Sequence[float]]


def fit_kmeans(
    points_df: DataFrame, k: int, max_iterations: int = 20, seed: int = DEFAULT_SEED
) -> Centres:
    """Fit k-means|| and return ``k`` cluster centres, or fewer if there are not enough distinct points."""
    return _fit_centres(
        KMeans(featuresCol=VECTOR_COLUMN, k=k, maxIter=max_iterations, seed=seed),
        points_df,
    )


def fit_bisecting_kmeans(
    points_df: DataFrame, k: int, max_iterations: int = 10, seed: int = DEFAULT_SEED
) -> Centres:
    """Fit bisecting k-means with ``max_iterations`` per level and return the cluster centres."""
    return _fit_centres(
        BisectingKMeans(
            featuresCol=VECTOR_COLUMN, k=k, maxIter=max_iterations, seed=seed
        ),
        points_df,
    )


def assign_clusters(points_df: DataFrame, centres: Centres) -> DataFrame:
    """Assign each point to its nearest centre, adding ``cluster_no``, ``centre`` and ``squared_distance``."""
    distances = array(
        *[squared_distance(col("features"), centre) for centre in centres]
    ).cast("array<double>")
    centres_array = array(*[literal_array(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    return (
        points_df.withColumn("_distances", distances)
        .withColumn(
            "cluster_no",
            (array_position("_distances", array_min("_distances")) - 1).cast("int"),
        )
        .withColumns(
            {
                "centre": centres_array[col("cluster_no")],
                "squared_distance": array_min("_distances"),
            }
        )
        .drop("_distances")
    )


def assign_clusters_and_log(points_df: DataFrame, centres: Centres) -> DataFrame:
    """Replace ``features`` with the ``assign_clusters`` columns, and log the centres and the clustering cost."""
    assigned_df, metrics = checkpoint_with_metrics(
        assign_clusters(points_df, centres).drop("features"),
        cost=F.sum("squared_distance"),
    )
    log.info("centres: %s; cost: %s", centres, metrics["cost"])
    return assigned_df


def _fit_centres(estimator: KMeans | BisectingKMeans, points_df: DataFrame) -> Centres:
    if points_df.isEmpty():
        return []
    model = estimator.fit(
        points_df.select(array_to_vector(col("features")).alias(VECTOR_COLUMN))
    )
    return [centre.tolist() for centre in model.clusterCenters()]
