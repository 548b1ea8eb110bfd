"""Classification of raw ``text`` using hashed term frequencies, with hyperparameter tuning by cross-validation."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, posexplode, when

from tallymill.evaluation.binary import compute_roc_auc_by_group
from tallymill.functions.sampling import DEFAULT_SEED, deterministic_uniform
from tallymill.learning.data import fit, positive_probability
from tallymill.plans.lineage import cached, checkpoint
from tallymill.plans.parallelism import run_concurrently

MAX_ITERATIONS = 10

# Count vectors are much smaller than the source text, so the optimiser is more efficient with fewer partitions.
MIN_VECTORS_PER_TASK = 10_000

# Written in SQL so the tokeniser is saved with the model. MLlib's own tokenisers lower-case using the JVM locale.
TOKENISE_SQL = r"""
    SELECT *, regexp_extract_all(CAST(lower(collate(text, 'UNICODE')) AS STRING), r'\S+', 0) AS tokens FROM __THIS__
"""


class TextParams(NamedTuple):
    buckets: int
    penalty: float


@dataclass(frozen=True)
class CrossValidationTrial:
    """The area under the ROC curve on each held-out fold; None where a fold lacks a class."""

    setting: TextParams
    fold_aucs: list[float | None]

    @property
    def mean_auc(self) -> float | None:
        """The mean AUC over the folds where it is defined."""
        valid_aucs = [auc for auc in self.fold_aucs if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None


@dataclass(frozen=True)
class CrossValidationResult:
    """All ``trials``, the ``best`` one, and its model ``refitted`` on all folds."""

    trials: list[CrossValidationTrial]
    best: CrossValidationTrial
    refitted: PipelineModel


def fit_text_classifier(
    documents: DataFrame, label_col: str, params: TextParams
) -> PipelineModel:
    """Fit a pipeline that tokenises, hashes and scores raw text."""
    with _cached_count_vectors(documents, [params], label_col) as vectors:
        return _fit_pipeline_model(vectors, label_col, params)


def score_documents(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Score documents, replacing ``text`` with the positive-class ``probability`` and the ``prediction``."""
    scored = model.transform(documents).withColumn(
        "probability", positive_probability()
    )
    prediction = (col("probability") > 0.5).cast("int").alias("prediction")
    return scored.select(*documents.drop("text").columns, "probability", prediction)


def cross_validate(
    documents: DataFrame,
    label_col: str,
    settings: Sequence[TextParams],
    folds: int,
    seed: int = DEFAULT_SEED,
) -> CrossValidationResult:
    """Evaluate every parameter combination on the same folds, assigned deterministically by ``doc_id``.

    The text is tokenised once, whereas MLlib's CrossValidator would repeat this for every fit. Models are fitted
    concurrently, and all AUCs are computed with a single scoring pass and a single sort.
    """
    fold_col = floor(deterministic_uniform("doc_id", seed) * folds).alias("fold")
    with _cached_count_vectors(documents, settings, label_col, fold_col) as vectors:
        aucs = _compute_fold_aucs(
            vectors, label_col, list(product(settings, range(folds)))
        )
        trials = [
            CrossValidationTrial(
                params,
                [
                    aucs.get((params, validation_fold))
                    for validation_fold in range(folds)
                ],
            )
            for params in settings
        ]
        best = max(trials, key=lambda trial: trial.mean_auc or 0.0)
        return CrossValidationResult(
            trials, best, _fit_pipeline_model(vectors, label_col, best.setting)
        )


def _compute_fold_aucs(
    vectors: DataFrame, label_col: str, runs: Sequence[tuple[TextParams, int]]
) -> dict[tuple, float]:
    """Compute the ROC AUC for each (parameters, validation fold) pair, omitting pairs where it is undefined."""

    def fit_run(
        run_id: int, params: TextParams, validation_fold: int
    ) -> LogisticRegressionModel:
        output_cols = {
            "probabilityCol": f"run_{run_id}",
            "rawPredictionCol": "",
            "predictionCol": f"call_{run_id}",
        }
        return fit(
            _build_estimator(label_col, params, **output_cols),
            vectors.filter(col("fold") != validation_fold),
        )

    models = run_concurrently(
        vectors.sparkSession,
        [partial(fit_run, run_id, *run) for run_id, run in enumerate(runs)],
    )
    scores = [
        when(col("fold") == validation_fold, positive_probability(f"run_{run_id}"))
        for run_id, (_, validation_fold) in enumerate(runs)
    ]
    scored = PipelineModel(models).transform(vectors)
    run_scores = scored.select(
        col(label_col).alias("outcome"),
        posexplode(array(*scores)).alias("run", "score"),
    )
    aucs = compute_roc_auc_by_group(checkpoint(run_scores.dropna()), "run").dropna()
    return {runs[run_id]: auc for run_id, auc in aucs.collect()}


@contextmanager
def _cached_count_vectors(
    documents: DataFrame, settings: Iterable[TextParams], *kept: Column | str
) -> Iterator[DataFrame]:
    tokeniser, *hashers = _build_text_stages(settings)
    term_counts = PipelineModel([tokeniser, *hashers]).transform(documents)
    with cached(
        term_counts.select(*kept, *[hasher.getOutputCol() for hasher in hashers])
    ) as vectors:
        yield vectors.coalesce(
            max(1, math.ceil(vectors.count() / MIN_VECTORS_PER_TASK))
        )


def _fit_pipeline_model(
    vectors: DataFrame, label_col: str, params: TextParams
) -> PipelineModel:
    return PipelineModel(
        [
            *_build_text_stages([params]),
            fit(_build_estimator(label_col, params), vectors),
        ]
    )


def _build_text_stages(settings: Iterable[TextParams]) -> list[Transformer]:
    sizes = sorted({params.buckets for params in settings})
    hashers = [
        HashingTF(numFeatures=size, inputCol="tokens", outputCol=f"counts_{size}")
        for size in sizes
    ]
    return [SQLTransformer(statement=TOKENISE_SQL), *hashers]


def _build_estimator(
    label_col: str, params: TextParams, **output_cols: str
) -> LogisticRegression:
    columns = {
        "featuresCol": f"counts_{params.buckets}",
        "labelCol": label_col,
        **output_cols,
    }
    return LogisticRegression(
        regParam=params.penalty, maxIter=MAX_ITERATIONS, **columns
    )
