"""Count vectors and TF-IDF weights for documents with ``doc_id`` and ``tokens`` columns."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    zip_with,
)

from tallymill.functions.vectors import literal_array
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint_with_metrics
from tallymill.text.tokens import count_terms


def inverse_document_frequency(doc_count: Column, num_documents: int) -> Column:
    """Return the smoothed IDF, ln((m + 1) / (d + 1)), of a term in d of m documents; 0 if it is in all of them."""
    return log((num_documents + 1) / (doc_count + 1))


def compute_tfidf(documents: DataFrame) -> DataFrame:
    """Compute ``term_count``, ``doc_count`` and the TF-IDF ``weight`` for each document and distinct ``term``."""
    # Append a null sentinel term to every document, so that its count equals the total number of documents.
    terms = array_append(array_distinct("tokens"), lit(None).cast("string"))
    doc_counts = (
        documents.select(explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_count"))
    )
    lookup = LookupTable(
        doc_counts, ["term"], load="doc_count", documents=F.max("doc_count")
    )
    weight = col("term_count") * inverse_document_frequency(
        col("doc_count"), lookup.measured["documents"] or 0
    )
    return lookup.join_to(count_terms(documents)).select(
        "doc_id", "term", "term_count", "doc_count", weight.alias("weight")
    )


def compute_hashed_tfidf(documents: DataFrame, buckets: int) -> DataFrame:
    """Compute each document's token count (``tokens``) and its ``counts`` and TF-IDF ``weights`` per hash bucket.

    Feature hashing needs no vocabulary, so the documents are scanned once and there is no shuffle.
    """
    hashed = HashingTF(
        numFeatures=buckets, inputCol="tokens", outputCol="hashed"
    ).transform(documents)
    bucket_counts, metrics = checkpoint_with_metrics(
        hashed.select(
            "doc_id",
            F.size("tokens").cast("bigint").alias("tokens"),
            _vector_to_counts("hashed").alias("counts"),
        ),
        documents=F.count("*"),
        doc_counts=array(
            *[count_if(col("counts")[bucket] > 0) for bucket in range(buckets)]
        ),
    )
    weights = zip_with(
        "counts",
        literal_array(metrics["doc_counts"], "bigint"),
        lambda count, doc_count: count
        * inverse_document_frequency(doc_count, metrics["documents"]),
    )
    return bucket_counts.withColumn("weights", weights)


def fit_vocabulary(
    documents: DataFrame, size: int, min_documents: int = 1
) -> list[str]:
    """Return the ``size`` most frequent terms found in at least ``min_documents`` documents, breaking ties by term."""
    top_terms = (
        count_terms(documents)
        .groupBy("term")
        .agg(F.sum("term_count").alias("occurrences"), F.count("*").alias("documents"))
        .filter(col("documents") >= min_documents)
        .orderBy(desc("occurrences"), "term")
        .limit(size)
    )
    return [row.term for row in top_terms.collect()]


def with_vocabulary_counts(
    documents: DataFrame, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add a dense array of term counts for a fitted or fixed vocabulary, in vocabulary order."""
    if not vocabulary:
        return documents.withColumn(output_col, literal_array([], "bigint"))
    model = CountVectorizerModel.from_vocabulary(
        list(vocabulary), inputCol="tokens", outputCol=output_col
    )
    return model.transform(documents).withColumn(
        output_col, _vector_to_counts(output_col)
    )


def _vector_to_counts(vector_col: str) -> Column:
    return vector_to_array(col(vector_col)).cast("array<bigint>")
