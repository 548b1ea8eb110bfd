import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm import jobs
from tallymill.llm.class_model import interpolate_transitions, score_fluency
from tallymill.llm.exchange import (
    END_CLASS,
    FIXED_CLASSES,
    RARE_CLASS,
    class_bigrams,
    exchange_classes,
    log_likelihood,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, in_order, tokenize_words
from tests.support import collect_column_arrays, collect_sorted_rows

WORD_CLASSES = ("det", "noun", "verb")


def generate_sentence(seed: int, word_classes=WORD_CLASSES) -> str:
    """Generate a sentence of synthetic words that cycle through ``word_classes`` in order."""
    rng = random.Random(seed)
    return " ".join(
        f"{tag}{int(rng.paretovariate(0.7)) % 20}"
        for _ in range(rng.randint(1, 9))
        for tag in word_classes
    )


def expected_unigram_scores(rows, is_training) -> list[tuple]:
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in [*tokenize_words(text), ""]
    )
    total, scores = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), ""]]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scores.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    return in_order(scores)


def assert_unigram_scores(scored_df, rows, is_training) -> None:
    actual = collect_sorted_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    )
    expected = expected_unigram_scores(rows, is_training)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_outperforms_unigram_baseline_on_documents_table(spark, data_dir, supplied):
    scored_df = jobs.class_model_scores(spark, data_dir)
    assert_unigram_scores(
        scored_df, supplied, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    holdout = collect_column_arrays(scored_df.filter("held_out"))
    assert holdout["score"].sum() > 0.98 * holdout["base_score"].sum()
    assert holdout["perplexity"] == pytest.approx(
        10 ** (-holdout["score"] / holdout["n_tokens"])
    )


def test_handles_edge_case_rows(odd_docs):
    scored_df, _ = score_fluency(
        odd_docs, col("doc_id") > 0, class_count=6, frequent_words=20, chunk_bytes=500
    )
    assert_unigram_scores(scored_df, EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) > 0)
    assert all(
        -math.inf < score < 0 for score in collect_column_arrays(scored_df)["score"]
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored_df, _ = score_fluency(
        make_corpus(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert collect_sorted_rows(scored_df) == [
        (1, 3, 0, 0, 0, 0, 1),
        (2, 1, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_and_vocabulary_is_independent_of_chunking(
    spark, configure, order
):
    rows = [(seed, generate_sentence(seed)) for seed in range(300)] + [
        (300, None),
        (301, "once"),
    ]
    params = {"class_count": 5, "order": order, "frequent_words": 12}
    scored_df, model = score_fluency(make_corpus(spark, rows), **params)
    vocabulary = collect_sorted_rows(model.vocabulary)
    counts, classes = ({row[0]: row[column] for row in vocabulary} for column in (1, 2))
    class_totals = np.bincount([RARE_CLASS], minlength=5)
    ngram_counts = np.zeros((5,) * order)
    for word, count, word_class in vocabulary:
        class_totals[word_class] += count + 1

    def extract_ngrams(text):
        tokens = [*tokenize_words(text), ""]
        tags = [END_CLASS] * (order - 1) + [
            classes.get(token, RARE_CLASS) for token in tokens
        ]
        return [(token, tuple(tags[i : i + order])) for i, token in enumerate(tokens)]

    for _, ngram in (pair for _, text in rows for pair in extract_ngrams(text)):
        ngram_counts[ngram] += 1
    transitions = interpolate_transitions(ngram_counts, class_totals)

    def score_text(text):
        probs = (
            transitions[ngram] * (counts.get(token, 0) + 1) / class_totals[ngram[-1]]
            for token, ngram in extract_ngrams(text)
        )
        return sum(map(math.log10, probs))

    assert transitions.sum(axis=-1) == pytest.approx(1)
    assert collect_column_arrays(scored_df, "doc_id")["score"] == pytest.approx(
        [score_text(text) for _, text in rows]
    )
    assert model.score(
        make_corpus(spark, [(0, "det1 unseen")])
    ).first().score == pytest.approx(score_text("det1 unseen"))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    _, chunked_model = score_fluency(
        make_corpus(spark, rows).repartition(5), chunk_bytes=300, **params
    )
    assert collect_sorted_rows(chunked_model.vocabulary) == vocabulary


def test_clusters_frequent_and_infrequent_words_by_class(spark):
    docs_df = make_corpus(
        spark, [(seed, generate_sentence(seed)) for seed in range(900)]
    )
    _, model = score_fluency(docs_df, class_count=5, frequent_words=24)
    assignments = {
        (word.rstrip("0123456789"), word_class)
        for word, count, word_class in collect_sorted_rows(model.vocabulary)
    }
    assert (
        len(assignments)
        == len({word_class for _, word_class in assignments})
        == len(WORD_CLASSES) + 1
    )
    eval_df = make_corpus(
        spark,
        [(0, generate_sentence(-5)), (1, generate_sentence(-5, WORD_CLASSES[::-1]))],
    )
    fluent_perplexity, reversed_perplexity = collect_column_arrays(
        model.score(eval_df), "doc_id"
    )["perplexity"]
    assert 10 * fluent_perplexity < reversed_perplexity


def test_clusters_words_without_frequent_neighbors(spark, monkeypatch):
    # Synthetic words in tiers, where only adjacent tiers co-occur. Tier 0 holds the frequent words.
    rng = random.Random(1)
    tiers = [(0,), (0,), (0, 1), (1, 2), (2, 3), (3, 4)] * 40
    texts = (
        " ".join(f"{tag}{rng.choice(doc_tiers)}" for tag in WORD_CLASSES * 6)
        for doc_tiers in tiers
    )
    docs_df = make_corpus(spark, list(enumerate(texts)))
    vocabulary = collect_sorted_rows(
        score_fluency(docs_df, class_count=5, frequent_words=3)[1].vocabulary
    )
    assignments = {
        (word.rstrip("0123456789"), word_class) for word, _, word_class in vocabulary
    }
    assert (
        len(assignments)
        == len({word_class for _, word_class in assignments})
        == len(WORD_CLASSES) + 1
    )
    monkeypatch.setattr("tallymill.llm.word_bigrams.BLOCK_TOKENS", 1500)
    monkeypatch.setattr("tallymill.llm.word_bigrams.PIECE_WORDS", 2)
    assert (
        collect_sorted_rows(
            score_fluency(docs_df, class_count=5, frequent_words=3)[1].vocabulary
        )
        == vocabulary
    )


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(4).zipf(1.3, 3000) % 14
    bigrams = (
        np.bincount(np.roll(tokens, 1) * 14 + tokens, minlength=196)
        .reshape(14, 14)
        .astype(float)
    )
    classes = exchange_classes(bigrams, 6)
    best_log_likelihood = log_likelihood(class_bigrams(bigrams, classes, 6))
    for word_id in range(FIXED_CLASSES, 14):
        for target_class in range(FIXED_CLASSES, 6):
            reassigned = np.where(np.arange(14) == word_id, target_class, classes)
            assert (
                log_likelihood(class_bigrams(bigrams, reassigned, 6))
                <= best_log_likelihood + 1e-6
            )
