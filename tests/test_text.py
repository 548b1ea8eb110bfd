"""Tests for text features that have no SQL reference definition. Inline sample texts are synthetic."""

import random

import numpy as np
import pytest

from tallymill.plans.bounded import create_local_dataframe
from tallymill.text import embeddings, jobs, weighting
from tallymill.text.tokens import remove_stop_words
from tests.support import collect_column_arrays, collect_sorted_rows, run_sql


def make_documents(spark, texts):
    return create_local_dataframe(
        spark,
        enumerate(text.split() for text in texts),
        "doc_id bigint, tokens array<string>",
    )


def test_hashed_counts_depend_only_on_tokens(spark):
    documents = make_documents(spark, ["a", "b", "b a b", "a b b", ""])
    result = collect_column_arrays(
        weighting.compute_hashed_tfidf(documents, 20), "doc_id"
    )
    a, b, mixed, shuffled, empty = result["counts"]
    assert list(mixed) == list(shuffled) == list(a + 2 * b)
    assert not empty.any()
    assert result["weights"] == pytest.approx(
        result["counts"] * np.log(6 / ((result["counts"] > 0).sum(axis=0) + 1))
    )


def test_hashed_counts_cover_all_tokens_and_buckets(spark, data_dir):
    result = collect_column_arrays(jobs.hashed_tf_idf(spark, data_dir), "doc_id")
    sql = r"SELECT len(regexp_extract_all(text, '[^\t-\r ]+')) FROM documents WHERE text NOT NULL ORDER BY doc_id"
    assert (
        list(result["tokens"])
        == list(result["counts"].sum(axis=1))
        == run_sql(data_dir, sql)[0].to_pylist()
    )
    assert result["counts"].any(axis=0).all()


def test_custom_stop_words_replace_defaults(spark):
    documents = make_documents(spark, ["Über the über, ÜBER"])
    assert collect_sorted_rows(remove_stop_words(documents, ["über"])) == [
        (0, ["the", "über,"], 2)
    ]


def test_vocabulary_applies_min_document_frequency_and_breaks_ties_alphabetically(
    spark,
):
    documents = make_documents(spark, ["x x x x b a", "b a c", "c"])
    assert weighting.fit_vocabulary(documents, size=2, min_documents=2) == ["a", "b"]
    assert weighting.fit_vocabulary(documents, size=2, min_documents=9) == []


def test_word_vectors_cluster_by_context_and_document_vectors_are_mean_pooled(
    spark, as_if_large
):
    rng = random.Random(4)
    topics = [
        ["cat", "dog", "fur", "paw"],
        ["ship", "sail", "mast", "keel"],
        ["tax", "fee", "loan", "debt"],
    ]
    texts = [" ".join(rng.choices(topic, k=12)) for topic in topics * 8] + ["", "alone"]
    documents = make_documents(spark, texts)
    word_vectors_df = embeddings.learn_word_vectors(documents, size=2)
    vectors = {
        word: np.array(vector) for word, vector in collect_sorted_rows(word_vectors_df)
    }
    assert set(vectors) == {word for text in texts for word in text.split()}
    for topic in topics:
        nearest = sorted(
            vectors, key=lambda word: np.linalg.norm(vectors[word] - vectors[topic[0]])
        )
        assert set(nearest[:4]) == set(topic)
    document_embeddings = collect_sorted_rows(
        embeddings.embed_documents(documents, word_vectors_df, 2)
    )
    for (_, count, vector), words in zip(
        document_embeddings, map(str.split, texts), strict=True
    ):
        assert count == len(words)
        assert vector == pytest.approx(
            np.mean([vectors[word] for word in words] or [np.zeros(2)], axis=0)
        )


def test_document_vectors_predict_language_of_held_out_documents(spark, data_dir):
    languages = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "lang")
        .dropna()
    )
    result = collect_column_arrays(
        jobs.word_embedding_documents(spark, data_dir).join(languages, "doc_id"),
        "doc_id",
    )
    labels = np.unique(result["lang"])
    train_mask = np.arange(len(result["lang"])) % 2 == 0
    centroids = np.array(
        [
            np.median(result["vector"][train_mask & (result["lang"] == label)], axis=0)
            for label in labels
        ]
    )
    predictions = labels[
        ((result["vector"][:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ]
    assert (predictions == result["lang"])[~train_mask].mean() >= 0.8
