import zlib

import numpy as np
import pytest

from tallymill.llm import jobs
from tallymill.llm.byte_network import WINDOW_BYTES, ByteNetwork, compute_gradients
from tallymill.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from tests.llm.corpora import SYLLABLES, make_corpus, in_order, generate_text
from tests.support import collect_column_arrays, collect_sorted_rows

DOCS_PER_LANGUAGE = dict(zip(SYLLABLES, (300, 20, 6)))
LABELLED_ROWS = [
    (seed, generate_text(seed, 40, lang), lang)
    for lang, count in DOCS_PER_LANGUAGE.items()
    for seed in range(count)
]
LABELLED_ROWS += [(None, None, "dd"), (1, "123", "dd"), (2, generate_text(9, 40), None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus(spark, LABELLED_ROWS, "lang string"), sample_size=30
    )


@pytest.fixture
def windows_learned(spark, monkeypatch):
    """Return a function that counts the training windows per language, with network training stubbed out."""
    monkeypatch.setattr(
        "tallymill.llm.language.train_network",
        lambda _, labels, __: np.bincount(labels).tolist(),
    )
    return lambda rows, **kwargs: fit_language_model(
        make_corpus(spark, rows, "lang string"), **kwargs
    ).network


def test_holdout_accuracy_on_documents_table(spark, data_dir):
    labels_df = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .dropna()
        .select("doc_id", "lang")
    )
    result = collect_column_arrays(
        jobs.language_predictions(spark, data_dir).join(labels_df, "doc_id")
    )
    assert list(result["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result["doc_id"]
    ]
    assert (result["lang_pred"] == result["lang"])[result["held_out"]].mean() >= 0.98


def test_small_sample_includes_rare_languages_and_is_independent_of_partitioning(
    spark, model
):
    assert model.languages == tuple(SYLLABLES)
    repartitioned_model = fit_language_model(
        make_corpus(spark, LABELLED_ROWS[::-1], "lang string").repartition(5),
        sample_size=30,
    )
    assert (repartitioned_model.network.filters == model.network.filters).all()


def test_duplicates_and_non_alphabetic_texts_do_not_reduce_sample_size(windows_learned):
    rows = [
        (doc_id, f"{lang} {doc_id}", lang)
        for lang in ("aa", "bb")
        for doc_id in range(20)
    ]
    noise_rows = rows[:1] * 500 + [
        (doc_id, str(doc_id), lang) for lang in ("bb", "cc") for doc_id in range(200)
    ]
    assert windows_learned(rows + noise_rows, sample_size=40) == [20, 20]


@pytest.mark.parametrize("count", [1, 20])
def test_windows_per_example_is_configurable(windows_learned, count):
    assert windows_learned(
        [(1, generate_text(1, 500), "aa")], windows_per_example=count
    ) == [count]


def test_prediction_uses_full_text(spark, model):
    mixed_text = generate_text(1, 2000, "aa") + " " + generate_text(2, 6000, "bb")
    ((_, lang, score),) = collect_sorted_rows(
        identify_languages(make_corpus(spark, [(1, mixed_text)]), model)
    )
    assert lang == "bb"
    assert score == pytest.approx(
        len(generate_text(2, 6000, "bb").encode()) / len(mixed_text.encode()), abs=0.02
    )


def test_handles_edge_case_rows(odd_docs, model):
    predictions = collect_sorted_rows(identify_languages(odd_docs, model))
    identified = [(1, "aa")] * 3 + [
        (None, "aa"),
        (None, "bb"),
        (-(2**63), "cc"),
        (2**63 - 1, "cc"),
        (7, "aa"),
    ]
    undetermined = [(doc_id, "und") for doc_id in (None, 2, 3, 4, 6)]
    assert [row[:2] for row in predictions if row[0] != 5] == in_order(
        identified + undetermined
    )
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )


def test_rejects_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(5, 9000, lang).encode()[:20_000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs_df = make_corpus(
        spark, [(1, generate_text(7, 50)), (2, mixed_text), (3, "?!"), (4, None)]
    )
    assert collect_sorted_rows(keep_identified(docs_df, model).select("doc_id")) == [
        (1,)
    ]


def test_untrained_model_rejects_only_non_alphabetic_texts(spark):
    docs_df = make_corpus(spark, [(1, "text", None), (2, "12", "aa")], "lang string")
    untrained_model = fit_language_model(docs_df)
    assert collect_sorted_rows(identify_languages(docs_df, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(keep_identified(docs_df, untrained_model)) == [
        (1, "text", None)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    params = [
        rng.normal(0, 0.3, shape).astype(np.float32)
        for shape in [(4, 256, 6), 6, (6, 3), 3]
    ]
    windows = rng.integers(97, 123, (5, WINDOW_BYTES), np.uint8)
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss(index: int, delta: np.ndarray) -> float:
        perturbed_params = [
            *params[:index],
            params[index] + delta,
            *params[index + 1 :],
        ]
        return -np.log(
            ByteNetwork(*perturbed_params).probabilities(windows)[np.arange(5), labels]
        ).mean()

    for index, gradient in enumerate(
        compute_gradients(ByteNetwork(*params), windows, labels)
    ):
        slope = (
            compute_loss(index, 0.01 * gradient) - compute_loss(index, -0.01 * gradient)
        ) / 0.02
        assert slope == pytest.approx((gradient**2).sum(), rel=0.02)
