"""Test estimator parameters and model save/load round trips on small synthetic tables."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.evaluation.binary import compute_roc_auc_by_group
from tallymill.evaluation.multiclass import Confusion
from tallymill.learning import logistic, text_models, topics, trees
from tallymill.learning.classifiers import NaiveBayesModel
from tallymill.learning.data import (
    VECTOR_COLUMN,
    NoTrainingRows,
    positive_probability,
    with_holdout,
    with_vector,
)
from tallymill.learning.gradient_descent import MarginClassifier
from tallymill.learning.isotonic import fit_isotonic
from tallymill.learning.linear import LinearParams, fit_linear
from tallymill.plans.bounded import create_local_dataframe
from tallymill.sources.models import save_and_reload
from tests.support import (
    collect_column_arrays,
    get_physical_plan,
    roc_area,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(6)
    features = np.column_stack(
        [rng.normal(size=80), rng.normal(20, 9, 80), rng.integers(0, 3, 80)]
    )
    amounts = features @ [2, 0.1, 0] + rng.normal(size=80)
    rows = zip(range(80), features.tolist(), amounts, (amounts > 2).astype(float))
    df = create_local_dataframe(
        spark, rows, "id bigint, features array<double>, amount double, label double"
    )
    return with_holdout(df, "id", 0.3)


def assert_save_load_round_trip(model, df, path) -> None:
    reloaded = save_and_reload(model, path)
    before, after = (
        collect_sorted_rows(m.transform(df).select("id", "prediction"))
        for m in (model, reloaded)
    )
    assert before == after
    assert len({prediction for _, prediction in before}) > 1


@pytest.mark.parametrize(
    "kind", [DecisionTreeRegressor, RandomForestClassifier, GBTClassifier]
)
def test_tree_models_describe_splits_and_round_trip(points, tmp_path, kind):
    df = trees.with_tree_features(points, 3)
    model = trees.fit_trees(
        df, "label", kind(maxIter=2) if kind is GBTClassifier else kind()
    )
    assert "If (feature 0" in trees.describe_trees(model)
    assert_save_load_round_trip(model, df, tmp_path / "model")


def test_multinomial_model_includes_absent_classes_and_round_trips(points, tmp_path):
    model = logistic.fit_multinomial(
        with_vector(points, 3), "label", classes=3, fitIntercept=False, maxIter=10
    )
    assert model.numClasses == 3
    assert_save_load_round_trip(model, with_vector(points, 3), tmp_path / "model")


def test_isotonic_model_round_trips(points, tmp_path):
    df = points.withColumn("feature", col("features")[0])
    assert_save_load_round_trip(fit_isotonic(df), df, tmp_path / "model")


@pytest.mark.parametrize(
    "shape", ["rising", "falling", "noisy", "rising with a collapse", "saw"]
)
def test_isotonic_fit_across_partitions_matches_max_min_formula(
    spark, configure, as_if_large, shape
):
    configure("spark.sql.shuffle.partitions", 7)
    features = np.arange(120.0)
    labels = {
        "rising": features**2,
        "falling": -features,
        "noisy": features + np.random.default_rng(1).normal(0, 30, 120),
        "rising with a collapse": np.where(features == 100, -1000, features),
        "saw": features % 45 + features / 5,
    }[shape]
    prefix_sums = np.append(0, np.cumsum(labels))
    interval_means = (prefix_sums[1:] - prefix_sums[:-1, None]) / np.maximum(
        features + 1 - features[:, None], 1
    )
    fitted = [interval_means[: i + 1, i:].min(axis=1).max() for i in range(120)]
    model = fit_isotonic(
        create_local_dataframe(
            spark, zip(features, labels), "feature double, label double"
        )
    )
    actual = collect_column_arrays(
        model.transform(spark.range(-9, 500).selectExpr("id / 4 AS feature")), "feature"
    )
    assert actual["prediction"] == pytest.approx(
        np.interp(actual["feature"], features, fitted)
    )


def test_single_class_fold_has_no_auc(spark):
    rows = [(i, f"word{i % 3}", int(i > 0)) for i in range(12)]
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string, quality int")
    (trial,) = text_models.cross_validate(
        df, "quality", [text_models.TextParams(10, 0.1)], folds=2
    ).trials
    assert set(trial.fold_aucs) == {None, trial.mean_auc}


def test_text_model_round_trips_and_ignores_case_and_word_order(spark, tmp_path):
    rows = [(0, "good fine", 1), (1, "FINE\tGood", 1), (2, "bad poor", 0), (3, "", 0)]
    df = create_local_dataframe(spark, rows, "id bigint, text string, quality int")
    model = text_models.fit_text_classifier(
        df, "quality", text_models.TextParams(100, 0.1)
    )
    probs = dict(
        collect_sorted_rows(
            text_models.score_documents(model, df).select("id", "probability")
        )
    )
    assert probs[0] == probs[1] > 0.5 > probs[2]
    assert_save_load_round_trip(model, df, tmp_path / "model")


@pytest.mark.parametrize(
    "setting",
    [(0.3, 0.8, True), (0.1, 0.0, False), (0.5, 1.0, False), (0.0, 0.0, True)],
)
def test_linear_models_match_mllib_and_round_trip(points, tmp_path, setting):
    reg_param, l1_ratio, fit_intercept = setting
    model = fit_linear(points, "amount", 3, LinearParams(*setting))
    params = {
        "regParam": reg_param,
        "elasticNetParam": l1_ratio,
        "fitIntercept": fit_intercept,
        "tol": 1e-12,
    }
    mllib_model = LinearRegression(
        featuresCol=VECTOR_COLUMN, labelCol="amount", **params
    ).fit(with_vector(points, 3))
    assert model.weights == pytest.approx(mllib_model.coefficients.toArray(), abs=1e-4)
    assert model.intercept == pytest.approx(mllib_model.intercept, abs=1e-4)
    assert (np.diff(model.objective_history) <= 1e-12).all()
    assert save_and_reload(model, tmp_path / "model") == model


def test_naive_bayes_predicts_non_contiguous_labels(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(0, [3.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 0.0])],
        "label int, features array<double>",
    )
    model = save_and_reload(NaiveBayesModel.fit(df, 2), tmp_path / "model")
    assert np.exp(model.log_priors) == pytest.approx([2 / 5, 3 / 5])
    assert np.exp(model.log_chances) == pytest.approx(
        np.array([[4 / 5, 1 / 5], [1 / 3, 2 / 3]])
    )
    assert collect_sorted_rows(df.select("label", model.predict(col("features")))) == [
        (0, 0),
        (2, 2),
        (2, 2),
    ]


def test_overrides_apply_to_single_fit_and_last_takes_precedence(points):
    estimator = logistic.build_logistic_estimator("label", regParam=0.01, maxIter=3)
    overrides = [{"regParam": 0.5, "maxIter": 2}, {"regParam": 0.1}]
    model = logistic.fit_with_overrides(estimator, with_vector(points, 3), *overrides)
    assert (
        logistic.get_stage_params(model).items()
        >= {"regParam": 0.1, "maxIter": 2}.items()
    )
    assert (
        logistic.get_stage_params(estimator).items()
        >= {"regParam": 0.01, "maxIter": 3}.items()
    )
    assert (
        logistic.fit_with_overrides(
            estimator, with_vector(points, 3)
        ).summary.totalIterations
        == 3
    )


def test_threshold_is_inclusive(points):
    df = with_vector(points, 3)
    model = logistic.fit_logistic(df, "label", maxIter=3)
    max_prob = model.transform(df).agg(F.max(positive_probability())).first()[0]
    logistic.set_inclusive_threshold(model, max_prob)
    assert model.transform(df).filter("prediction = 1").count() == 1


def test_penalised_bias_is_learned_from_single_class(points):
    model = logistic.fit_with_penalised_bias(
        points.filter("label = 1"), "label", 3, penalty=0.1
    )
    assert model.coefficients[3] > 0
    assert (np.diff(model.summary.objectiveHistory) <= 0).all()


def test_margin_classifier_follows_estimator_api(points, tmp_path):
    estimator = MarginClassifier()
    assert "default: 100" in estimator.explainParam("maxIter")
    untrained_model = estimator.copy({estimator.maxIter: 0}).fit(points)
    assert collect_sorted_rows(
        untrained_model.transform(points).select("prediction").distinct()
    ) == [(0.0,)]
    assert estimator.getOrDefault("maxIter") == 100

    df = points.withColumn("first", F.slice("features", 1, 1))
    (model,) = (
        Pipeline(stages=[MarginClassifier(maxIter=2, featuresCol="first")])
        .fit(df)
        .stages
    )
    assert "raw" in model.copy({model.marginCol: "raw"}).transform(df).columns
    assert "margin" in model.transform(df).columns
    assert_save_load_round_trip(model, df, tmp_path / "model")


@pytest.mark.parametrize("optimizer", ["online", "em"])
def test_lda_recovers_two_disjoint_vocabularies(spark, optimizer):
    counts_df = create_local_dataframe(
        spark,
        [([9.0, 8.0, 0.0, 0.0],), ([0.0, 0.0, 7.0, 9.0],)] * 10,
        "features array<double>",
    )
    model = topics.fit_lda(
        with_vector(counts_df.coalesce(1), 4),
        topics=2,
        iterations=15,
        optimizer=optimizer,
    )
    assert model.getSubsamplingRate() == 1
    assert topics.term_probabilities(model).sum(axis=1) == pytest.approx(1)
    assert sorted(sorted(terms) for _, terms, _ in topics.top_terms(model, 2)) == [
        [0, 1],
        [2, 3],
    ]


@pytest.mark.parametrize(("size", "tasks"), [(90, 3), (2, 1)])
def test_lda_inference_is_batched_and_matches_mllib(
    spark, configure, monkeypatch, tmp_path, size, tasks
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = np.random.default_rng(8)
    counts = np.vstack([np.zeros(6), rng.poisson(rng.gamma(0.5, 8, (size - 1, 6)))])
    counts_df = create_local_dataframe(
        spark, enumerate(counts.tolist()), "id bigint, features array<double>"
    )
    documents_df = with_vector(counts_df.coalesce(tasks), 6)
    params = {
        "featuresCol": VECTOR_COLUMN,
        "topicDistributionCol": "mixture",
        "subsamplingRate": 1.0,
        "learningOffset": 0.1,
    }
    mllib_model = LDA(k=3, maxIter=6, seed=5, **params).fit(documents_df)
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("the documents were inferred one by one")
    )
    model = topics.fit_lda(documents_df, topics=3, iterations=6, seed=5)
    assert model.logLikelihood(documents_df) == pytest.approx(
        mllib_model.logLikelihood(documents_df), rel=1e-8
    )
    actual, expected = (
        collect_column_arrays(topics.infer_document_topics(m, documents_df), "id")
        for m in (model, mllib_model)
    )
    assert actual["mixture"] == pytest.approx(expected["mixture"], abs=1e-8)
    reloaded = save_and_reload(model, tmp_path / "model")
    assert reloaded.topicsMatrix().toArray() == pytest.approx(
        mllib_model.topicsMatrix().toArray(), rel=1e-8
    )


def test_roc_auc_by_group(spark, as_if_large):
    rng = np.random.default_rng(7)
    groups = rng.integers(0, 3, 90)
    labels = rng.integers(0, 2, 90)
    scores = rng.integers(0, 6, 90) / 5
    predictions_df = create_local_dataframe(
        spark,
        [*zip(groups, labels, scores), (3, 1, 0.5)],
        "trial int, outcome int, score double",
    )
    expected = {
        group: roc_area(labels[groups == group], scores[groups == group])
        for group in range(3)
    }
    assert dict(
        collect_sorted_rows(compute_roc_auc_by_group(predictions_df, "trial"))
    ) == pytest.approx({**expected, 3: None})


def test_confusion_matrix_supports_large_class_counts(spark):
    predictions_df = spark.range(150_000).selectExpr(
        "int(id) AS true_class", "int(id) AS predicted_class"
    )
    assert "Range (0, 22500000000" in get_physical_plan(
        Confusion(predictions_df).matrix()
    )


def test_holdout_split_is_independent_of_partitioning(spark):
    ids_df = spark.range(50)
    assert collect_sorted_rows(with_holdout(ids_df, "id", 0.3)) == collect_sorted_rows(
        with_holdout(ids_df.repartition(7), "id", 0.3)
    )


def test_fit_rejects_empty_training_set(points):
    with pytest.raises(NoTrainingRows):
        logistic.fit_logistic(with_vector(points.limit(0), 3), "label")
