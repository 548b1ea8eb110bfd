"""Clustering and topic modelling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.functions.text import is_full_match
from tallymill.ingest.inputs import read_dense_points, read_lines_by_layout
from tallymill.ingest.points import DENSE_LAYOUTS, parse_dense_points
from tallymill.learning import clustering, topics
from tallymill.learning.data import with_vector
from tallymill.learning.results import with_result_schema
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.lineage import cached, checkpoint, checkpoint_with_metrics
from tallymill.plans.parallelism import tasks_for

CLUSTERED_POINT_SCHEMA = (
    "line_no bigint, cluster_no int, centre array<double>, squared_distance double"
)
VOCABULARY_SIZE = DENSE_LAYOUTS["counts"].width
TOPIC_TERM_SCHEMA = "topic_no int, term_no int, weight double"
TOPIC_ROW_SCHEMA = (
    "kind string, entity_id bigint, top_terms array<int>, term_weights array<double>"
)

# Topic inference is expensive even for a short line, so partitions are sized by row count rather than bytes.
MIN_DOCUMENTS_PER_TASK = 100
MAX_DOCUMENTS_PER_TASK = 200_000


@with_result_schema(CLUSTERED_POINT_SCHEMA)
def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to four clusters using k-means."""
    with cached(read_dense_points(spark, data_dir, "bare")) as points:
        return clustering.assign_clusters_and_log(
            points, clustering.fit_kmeans(points, 4)
        )


@with_result_schema(CLUSTERED_POINT_SCHEMA)
def bisecting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to four clusters using bisecting k-means."""
    with cached(read_dense_points(spark, data_dir, "bare")) as points:
        return clustering.assign_clusters_and_log(
            points, clustering.fit_bisecting_kmeans(points, 4)
        )


@with_result_schema(
    TOPIC_TERM_SCHEMA,
    untrained=[
        (topic, term, 1 / VOCABULARY_SIZE)
        for topic in range(3)
        for term in range(VOCABULARY_SIZE)
    ],
)
def topic_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-topic LDA model to the term counts and return each topic's term distribution."""
    model = topics.fit_lda(_read_term_counts(spark, data_dir), topics=3, iterations=10)
    probabilities = topics.term_probabilities(model).tolist()
    entries = [
        (topic, term, weight)
        for topic, row in enumerate(probabilities)
        for term, weight in enumerate(row)
    ]
    return create_local_dataframe(spark, entries, TOPIC_TERM_SCHEMA)


@with_result_schema(
    f"{TOPIC_ROW_SCHEMA}, mixture array<double>, log_likelihood double, perplexity double"
)
def online_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and summarise a ten-topic LDA model, using ten online iterations over all documents.

    Rows of kind 'topic' hold the top three terms. Rows of kind 'document' are keyed by line number and hold the
    topic mixture, log-likelihood and perplexity. The row of kind 'corpus' holds the variational lower bound on the
    corpus log-likelihood, and the perplexity derived from it.
    """
    documents = _read_term_counts(spark, data_dir)
    model = topics.fit_lda(documents, topics=10, iterations=10)
    doc_topics, metrics = checkpoint_with_metrics(
        topics.infer_document_topics(model, documents), words=F.sum("words")
    )
    corpus_row = ("corpus", metrics["words"], model.logLikelihood(documents))
    summary = (
        doc_topics.withColumnRenamed("line_no", "entity_id")
        .withColumn("kind", lit("document"))
        .unionByName(
            create_local_dataframe(
                spark,
                [("topic", *row) for row in topics.top_terms(model, 3)],
                TOPIC_ROW_SCHEMA,
            ),
            True,
        )
        .unionByName(
            create_local_dataframe(
                spark, [corpus_row], "kind string, words double, log_likelihood double"
            ),
            True,
        )
    )
    return summary.withColumn(
        "perplexity", topics.perplexity(col("log_likelihood"), col("words"))
    )


def _read_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = DENSE_LAYOUTS["counts"]
    lines = read_lines_by_layout(spark, data_dir, "point_lines", "counts")
    num_partitions = tasks_for(
        spark, lines.count(), MIN_DOCUMENTS_PER_TASK, MAX_DOCUMENTS_PER_TASK
    )
    has_valid_counts = is_full_match(col("line"), "[0-9]{1,9}+(?: [0-9]{1,9}+)*+")
    documents = parse_dense_points(
        lines.filter(has_valid_counts).repartition(num_partitions, "line_no"), layout
    )
    # MLlib seeds inference by row position, so the row order within each partition must be deterministic.
    return with_vector(
        checkpoint(documents.sortWithinPartitions("line_no")), layout.width
    )
