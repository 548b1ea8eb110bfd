"""Commands that train a model on text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.functions.text import split_on_whitespace
from tallymill.ingest.points import (
    DEFAULT_SPARSE_WIDTH,
    DenseLayout,
    parse_dense_points,
    parse_sparse_points,
)
from tallymill.ingest.ratings import parse_ratings
from tallymill.learning import clustering
from tallymill.learning.data import (
    get_test_split,
    get_train_split,
    with_holdout,
    with_vector,
)
from tallymill.learning.gradient_descent import (
    make_decaying_step_rule,
    run_gradient_descent,
    summed_steps,
    weights_to_dataframe,
)
from tallymill.learning.logistic import OneVersusRest
from tallymill.learning.results import compute_test_confusion_matrix
from tallymill.plans.lineage import cached
from tallymill.recommend.factors import fit_factors
from tallymill.reporting import report
from tallymill.sources.text_files import read_lines, read_numbered_lines
from tallymill.text import embeddings


def gradient_descent(
    spark: SparkSession,
    path: str,
    iterations: int,
    *,
    initial: Sequence[float] = (0.0,) * 10,
) -> DataFrame:
    """Logistic weights for lines 'y x1 x2 ...' with y 1 or -1, by plain steps from the initial weights."""
    points = parse_dense_points(
        read_lines(spark, path), DenseLayout(len(initial), " ")
    ).filter(F.abs("label") == 1)
    return weights_to_dataframe(
        spark, run_gradient_descent(points, initial, iterations, summed_steps)
    )


def decaying_descent(
    spark: SparkSession,
    path: str,
    step_size: float,
    iterations: int,
    *,
    features: int = 2,
) -> DataFrame:
    """Fit logistic regression to 'y,x1 x2 ...' lines (y is 0 or 1) by gradient descent with a decaying step size."""
    points = parse_dense_points(
        read_lines(spark, path), DenseLayout(features, ",")
    ).filter(col("label").isin(0, 1))
    return weights_to_dataframe(
        spark,
        run_gradient_descent(
            points, [0.0] * features, iterations, make_decaying_step_rule(step_size)
        ),
    )


def kmeans(
    spark: SparkSession,
    path: str,
    clusters: int,
    max_iterations: int,
    *,
    features: int = 3,
) -> DataFrame:
    """Cluster lines of space-separated coordinates with k-means, and log the centroids and the cost."""
    with cached(
        parse_dense_points(
            read_numbered_lines(spark, path), DenseLayout(features)
        ).drop("label")
    ) as points:
        return clustering.assign_clusters_and_log(
            points, clustering.fit_kmeans(points, clusters, max_iterations)
        )


def one_vs_rest(
    spark: SparkSession,
    path: str,
    *,
    test_share: float = 0.2,
    test_path: str | None = None,
    features: int = DEFAULT_SPARSE_WIDTH,
    classes: int = 3,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
    intercept: bool = True,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    confusion_to: str | None = None,
) -> DataFrame:
    """Fit one-vs-rest logistic regression to LIBSVM data, and evaluate it on a holdout split or separate test files.

    --confusion-to specifies a new directory for the confusion matrix.
    """

    def read_points(input_path: str) -> DataFrame:
        points = parse_sparse_points(read_numbered_lines(spark, input_path), features)
        return with_vector(points.filter(col("label").isin(*range(classes))), features)

    points = with_holdout(read_points(path), "line_no", 0 if test_path else test_share)
    test_df = (
        read_points(test_path).withColumn("is_test", lit(True))
        if test_path
        else get_test_split(points)
    )
    params = {
        "maxIter": max_iterations,
        "tol": tolerance,
        "regParam": penalty,
        "elasticNetParam": l1_share,
    }
    model = OneVersusRest.fit(
        get_train_split(points), "label", classes, fitIntercept=intercept, **params
    )
    confusion = compute_test_confusion_matrix(model.transform(test_df), "label")
    report("confusion matrix", confusion.matrix(), confusion_to)
    return confusion.class_metrics()


def factorise(
    spark: SparkSession,
    path: str,
    rank: int,
    iterations: int,
    output: str,
    *,
    implicit: bool = False,
) -> None:
    """Learn user and item factors from rating files and export them as text."""
    fit_factors(
        parse_ratings(read_lines(spark, path)), rank, iterations, implicit=implicit
    ).save(output)


def word_vectors(
    spark: SparkSession, path: str, *, size: int = 3, window: int = 5
) -> DataFrame:
    """Learn an embedding for each word in text files from its context window."""
    documents = read_lines(spark, path).select(
        split_on_whitespace(col("line")).alias("tokens")
    )
    return embeddings.learn_word_vectors(documents, size, window)
