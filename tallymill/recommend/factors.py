"""Matrix factorisation of ratings by alternating least squares (ALS)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    desc,
    format_string,
    from_json,
    lit,
    split,
    zip_with,
)

from tallymill.functions.sampling import DEFAULT_SEED
from tallymill.functions.vectors import literal_array, array_sum
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import top_rows
from tallymill.paths import Location
from tallymill.plans.lineage import checkpoint_with_metrics
from tallymill.plans.parallelism import run_concurrently
from tallymill.recommend.least_squares import SIDES, fit_als
from tallymill.sources.text_files import write_lines


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for ``users`` (``user_id``, ``user_factors``) and ``items`` (``item_id``, ``item_factors``)."""

    users: LookupTable
    items: LookupTable

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Build a model from two (id, factors) DataFrames."""

        def build_lookup(side: str, df: DataFrame) -> LookupTable:
            typed_df = df.toDF("id", "factors").selectExpr(
                "CAST(id AS bigint)", "CAST(factors AS array<double>)"
            )
            return LookupTable(
                typed_df.toDF(f"{side}_id", f"{side}_factors"), [f"{side}_id"]
            )

        return cls(
            *run_concurrently(
                users.sparkSession,
                [
                    partial(build_lookup, "user", users),
                    partial(build_lookup, "item", items),
                ],
            )
        )

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add both factor vectors and their dot product ``score``. Only a left join keeps pairs with an unknown id."""
        return self.items.join_to(self.users.join_to(pairs, how), how).withColumn(
            "score", _score()
        )

    def best_items_for(self, user_id: int, k: int) -> DataFrame:
        """Return the user's top ``k`` items by score, with their rank in ``place``. Empty for an unknown user."""
        return _top_matches(self.users.rows, user_id, self.items.rows, k)

    def best_users_for(self, item_id: int, k: int) -> DataFrame:
        """Return the item's top ``k`` users by score, with their rank in ``place``. Empty for an unknown item."""
        return _top_matches(self.items.rows, item_id, self.users.rows, k)

    def save(self, path: str) -> None:
        """Save the model losslessly as 'id,[f1, f2, ...]' lines under ``user_factors`` and ``item_factors``."""

        def write_factors(df: DataFrame) -> None:
            id_col, factors_col = df.columns
            line = format_string(
                "%d,[%s]",
                id_col,
                array_join(col(factors_col).cast("array<string>"), ", "),
            )
            write_lines(df, line, Location(df.sparkSession, path) / factors_col)

        run_concurrently(
            self.users.rows.sparkSession,
            [partial(write_factors, table.rows) for table in (self.users, self.items)],
        )

    @classmethod
    def load(cls, path: str) -> FactorModel:
        spark = SparkSession.active()
        id_col, factors_col = (split("value", ",", 2)[i] for i in range(2))
        text_dfs = (
            spark.read.text(str(Location(spark, path) / f"{side}_factors"))
            for side in SIDES
        )
        return cls.of(
            *(
                df.select(id_col, from_json(factors_col, "array<double>"))
                for df in text_dfs
            )
        )


def fit_factors(
    ratings: DataFrame,
    rank: int,
    iterations: int = 10,
    regularisation: float = 0.01,
    implicit: bool = False,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit ``rank`` latent factors per user and item to ``rating``, including duplicate ratings.

    With ``implicit`` feedback, a pair with positive ratings has preference 1 and a confidence of 1 plus their sum.
    Every other pair has preference 0 and confidence 1.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, got {iterations}")
    return FactorModel.of(
        *fit_als(ratings, rank, iterations, regularisation, implicit, seed)
    )


def predict_held_out(
    ratings: DataFrame, folds: Sequence[int], **fit_params: Any
) -> tuple[DataFrame, list[float | None]]:
    """Cross-validate on ``fold``, adding each rating's out-of-fold ``prediction`` and its ``fold_mse``.

    The prediction is null if the user or item occurs in no other fold. Also returns each fold's mean squared error.
    """

    def predict_fold(fold: int) -> tuple[DataFrame, float | None]:
        is_test = col("fold") == fold
        scored_df = fit_factors(ratings.filter(~is_test), **fit_params).predict(
            ratings.filter(is_test), "left"
        )
        predictions, metrics = checkpoint_with_metrics(
            scored_df.select(*ratings.columns, col("score").alias("prediction")),
            mse=avg((col("rating") - col("prediction")) ** 2),
        )
        return (
            predictions.withColumn("fold_mse", lit(metrics["mse"]).cast("double")),
            metrics["mse"],
        )

    fold_predictions, fold_mses = zip(
        *run_concurrently(
            ratings.sparkSession, [partial(predict_fold, fold) for fold in folds]
        )
    )
    return reduce(DataFrame.union, fold_predictions), list(fold_mses)


def _score() -> Column:
    return array_sum(
        zip_with("user_factors", "item_factors", lambda left, right: left * right)
    )


def _top_matches(
    query_factors: DataFrame, query_id: int, candidates: DataFrame, k: int
) -> DataFrame:
    id_col, factors_col = query_factors.columns
    query_row = query_factors.filter(col(id_col) == query_id).first()
    query_cols = {
        id_col: lit(query_id).cast("bigint"),
        factors_col: literal_array(query_row[factors_col] if query_row else []),
    }
    scored_df = (
        candidates.filter(lit(query_row is not None))
        .withColumns(query_cols)
        .withColumn("score", _score())
    )
    return top_rows(scored_df, [desc("score"), candidates.columns[0]], k)
