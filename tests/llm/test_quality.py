import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallymill.llm import jobs
from tallymill.llm.quality import estimate_prior, fit_non_negative_pu, score_quality
from tallymill.llm.text_features import compute_style_features
from tallymill.plans.bounded import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import collect_column_arrays, roc_area, collect_sorted_rows


def generate_web_text(doc_id: int) -> str:
    """Generate synthetic web page text, deliberately corrupting 30% of the documents."""
    words = generate_text(doc_id, 80).split()
    corrupted = [
        " ### ".join(words),
        " ".join(words[:2] * 40),
        "!! ".join(words).upper(),
    ]
    return corrupted[doc_id % 10] if doc_id % 10 < 3 else " ".join(words)


def ids(spark, values):
    return create_local_dataframe(spark, zip(values), "doc_id bigint")


def test_classifies_holdout_documents_accurately(spark, data_dir):
    scored_df = jobs.quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    result = collect_column_arrays(scored_df.filter("quality IS NOT NULL"))
    assert list(result["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result["doc_id"]
    ]
    assert (result["predicted"] == (result["score"] >= 0.5)).all()
    quality, score, predicted = (
        result[name][result["held_out"]] for name in ("quality", "score", "predicted")
    )
    assert roc_area(quality, score) >= 0.97
    assert predicted[quality == 1].mean() >= 0.97
    assert predicted[quality == 0].mean() <= 0.1


@pytest.mark.parametrize("sample_size", [100, 10_000])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, sample_size
):
    docs = make_corpus(
        spark, [(doc_id, generate_web_text(doc_id)) for doc_id in range(600)]
    )
    positive_ids = ids(spark, [doc_id for doc_id in range(300) if doc_id % 10 >= 3])
    scored_df, model = score_quality(docs, positive_ids, sample_size=sample_size)
    result = collect_column_arrays(scored_df, "doc_id")
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert np.mean((result["score"] >= 0.5) == (result["doc_id"] % 10 >= 3)) >= 0.98
    rescored = collect_column_arrays(
        docs.select("doc_id", model.score(col("text")).alias("score")), "doc_id"
    )
    assert rescored["score"] == pytest.approx(result["score"])


def test_model_is_independent_of_holdout_labels_and_partitioning(spark):
    docs = make_corpus(
        spark, [(doc_id, generate_web_text(doc_id)) for doc_id in range(100)]
    )
    is_training = col("doc_id") < 80
    _, model = score_quality(docs, ids(spark, range(3, 80, 10)), is_training)
    _, other_model = score_quality(
        docs.repartition(5),
        ids(spark, [*range(3, 80, 10), *range(80, 100)]),
        is_training,
    )
    assert model == other_model


def test_pu_fit_keeps_negative_class_risk_non_negative():
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(10, 40))
    unlabelled = rng.normal(size=(20, 40))
    model = fit_non_negative_pu(positives, unlabelled, prior=0.6)
    negative_class_losses = [
        np.logaddexp(0, features @ model.weights + model.bias).mean()
        for features in (positives, unlabelled)
    ]
    assert negative_class_losses[1] - 0.6 * negative_class_losses[0] > -0.1


def test_prior_is_ratio_of_positive_only_tails():
    assert estimate_prior(
        np.array([0, 0, 500, 500]), np.array([3000, 1000, 3000, 3000])
    ) == pytest.approx(0.6)


def test_style_features_are_independent_of_batching():
    texts = pa.array(
        [text or "" for _, text in EDGE_CASE_ROWS[:-1]]
        + ["a a a a a\na a a a a", "a", "a"]
    )
    batch_features = compute_style_features(texts)
    assert (
        batch_features
        == np.vstack(
            [compute_style_features(texts[i : i + 1]) for i in range(len(texts))]
        )
    ).all()
    assert batch_features[-3, -3:] == pytest.approx([0.9, 0.7, 0.5])


def test_scores_edge_case_rows(spark, odd_docs):
    actual = collect_sorted_rows(
        score_quality(odd_docs, ids(spark, [1, 1, None, 3, 99]))[0]
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in actual)
    assert [score for doc_id, score in actual if doc_id in (2, 3, 4)] == [0, 0, 0]


def test_text_gets_neutral_score_without_positive_labels(spark):
    assert collect_sorted_rows(
        score_quality(make_corpus(spark, [(1, "text"), (2, None)]), ids(spark, []))[0]
    ) == [(1, 0.5), (2, 0)]
