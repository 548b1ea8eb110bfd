"""Text processing jobs on the documents table. Documents are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions.generators import eval_once
from tallymill.functions.text import (
    ASCII_WHITESPACE,
    unicode_lower,
    split_fields,
    split_on_whitespace,
    extract_words,
)
from tallymill.ingest.inputs import read_documents
from tallymill.plans.workspace import output_folder
from tallymill.text import embeddings, weighting, words
from tallymill.text.tokens import remove_stop_words, to_ngrams

EMBEDDING_SIZE = 3


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(words.split_lines(read_documents(spark, data_dir)))


def word_count_filtered_sorted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words that are neither blank nor all digits, sorted by word descending. Also write them to ``words``."""
    sorted_counts = words.list_words_descending(
        words.split_lines(read_documents(spark, data_dir))
    )
    words.write_word_list(sorted_counts, output_folder(spark, output_dir) / "words")
    return sorted_counts


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document and tokenise it in two ways: on whitespace and on non-word characters."""
    text = unicode_lower(col("text"))
    return read_documents(spark, data_dir).select(
        "doc_id",
        split_fields(text, ASCII_WHITESPACE).alias("space_tokens"),
        extract_words(text).alias("word_tokens"),
    )


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each document's tokens."""
    return remove_stop_words(_read_tokenised_documents(spark, data_dir))


def text_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the word bigrams of each document."""
    return to_ngrams(_read_tokenised_documents(spark, data_dir), 2, "bigrams")


def hashed_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a TF-IDF vector over 20 hash buckets for each document."""
    return weighting.compute_hashed_tfidf(
        _read_tokenised_documents(spark, data_dir, lower=True), buckets=20
    )


def term_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each document."""
    return weighting.compute_tfidf(
        _read_tokenised_documents(spark, data_dir, lower=True)
    )


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document count vectors for the corpus's top three terms and for the fixed vocabulary 'a', 'b', 'c'."""
    documents = _read_tokenised_documents(spark, data_dir)
    vocabulary = weighting.fit_vocabulary(documents, size=3, min_documents=2)
    vectorised = weighting.with_vocabulary_counts(documents, vocabulary, "counts")
    vectorised = weighting.with_vocabulary_counts(
        vectorised, ["a", "b", "c"], "given_counts"
    )
    vocabulary_col = lit(vocabulary).cast("array<string>")
    return vectorised.select(
        "doc_id", vocabulary_col.alias("vocabulary"), "counts", "given_counts"
    )


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a three-dimensional embedding for each word from its context words."""
    return embeddings.learn_word_vectors(
        _read_tokenised_documents(spark, data_dir), EMBEDDING_SIZE
    )


def word_embedding_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each document as the mean of its learned word vectors."""
    return embeddings.embed_documents(
        _read_tokenised_documents(spark, data_dir),
        word_embeddings(spark, data_dir),
        EMBEDDING_SIZE,
    )


def _read_tokenised_documents(
    spark: SparkSession, data_dir: str, lower: bool = False
) -> DataFrame:
    text = unicode_lower(col("text")) if lower else col("text")
    return read_documents(spark, data_dir).select(
        "doc_id", eval_once(split_on_whitespace(text)).alias("tokens")
    )
