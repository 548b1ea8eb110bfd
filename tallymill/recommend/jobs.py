"""Batch jobs for clicks, browsing histories and film ratings."""

import logging
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
)

from tallymill.evaluation.ranking import (
    DEFAULT_CUTOFFS,
    compute_ranking_metrics,
    precision_at_k,
)
from tallymill.evaluation.regression import compute_regression_metrics
from tallymill.functions.vectors import literal_array
from tallymill.ingest.inputs import read_ratings
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics
from tallymill.plans.workspace import output_folder
from tallymill.recommend import browsing, splits
from tallymill.recommend.dictionary import format_dictionary, parse_dictionary
from tallymill.recommend.factors import SIDES, fit_factors, predict_held_out
from tallymill.recommend.interest import InterestModel
from tallymill.recommend.similarity import most_similar_goods
from tallymill.recommend.top_items import recommend_to_all
from tallymill.reporting import report
from tallymill.sources.models import save_and_reload
from tallymill.sources.tables import read_table, table_path, write_range_partitioned

log = logging.getLogger(__name__)

CLICK_TOPIC = "user_trace"

# Ratings above this threshold count as likes.
NEUTRAL_RATING = 2.5


def browse_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse URL-encoded click events from their JSON envelopes into typed rows."""
    return browsing.parse_clicks(
        read_table(spark, data_dir, "topic_messages").filter(
            col("topic") == CLICK_TOPIC
        )
    )


def latest_user_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest browsing history as one row per item with its last action."""
    return browsing.get_latest_trace_actions(read_table(spark, data_dir, "user_traces"))


def goods_similarity_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the similarity dictionary into one row per valid entry, numbered from 0 within its list."""
    neighbour_lists = parse_dictionary(read_table(spark, data_dir, "goods_similarity"))
    entries = neighbour_lists.select(
        "goods_id", posexplode("entries").alias("entry_no", "entry")
    )
    return entries.select("goods_id", "entry_no", "entry.*")


def goods_interest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's interest in items similar to those it clicked."""
    dictionary, traces = (
        read_table(spark, data_dir, name)
        for name in ("goods_similarity", "user_traces")
    )
    return InterestModel.of_newest(dictionary, traces).scores(
        browse_events_parse(spark, data_dir)
    )


def goods_similarity_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each item's 20 nearest neighbours and write them to a ``goods_similarity`` table for the recommender."""
    neighbours = checkpoint(
        most_similar_goods(
            browsing.get_seen_goods(read_table(spark, data_dir, "user_traces")), 20
        )
    )
    format_dictionary(neighbours).write.parquet(
        table_path(output_folder(spark, output_dir), "goods_similarity")
    )
    return neighbours


def ratings_holdout_per_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build two train/test splits, holding out each user's ratings 1-10 and 11-20, and write them to ``splits``."""
    ratings = splits.with_rating_number(read_ratings(spark, data_dir))
    test_conditions = {
        "a": splits.is_held_out(ratings, 1, 10),
        "b": splits.is_held_out(ratings, 11, 20),
    }
    splits.write_splits(
        ratings, test_conditions, output_folder(spark, output_dir) / "splits"
    )
    test_flags = [
        is_test.alias(f"test_{name}") for name, is_test in test_conditions.items()
    ]
    return ratings.select("line_no", "user_id", "item_id", "rating_no", *test_flags)


def ratings_five_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the ratings into five consecutive folds and write each fold's training and test sets to ``splits``."""
    ratings = splits.with_consecutive_folds(read_ratings(spark, data_dir), 5)
    splits.write_splits(
        ratings,
        splits.fold_test_conditions(5),
        output_folder(spark, output_dir) / "splits",
    )
    return ratings.select("line_no", "user_id", "item_id", "fold")


def als_rating_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a rank-10 model, save it to ``model``, and return each rating with its prediction and the training MSE."""
    ratings = checkpoint(read_ratings(spark, data_dir).drop("rated_seconds"))
    model = save_and_reload(
        fit_factors(ratings, rank=10), output_folder(spark, output_dir) / "model"
    )
    predictions, metrics = checkpoint_with_metrics(
        model.predict(ratings).select(
            *ratings.columns, col("score").alias("prediction")
        ),
        mse=avg((col("rating") - col("prediction")) ** 2),
    )
    return predictions.withColumn("mse", lit(metrics["mse"]).cast("double"))


def als_factor_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a rank-50 model, export it as text to ``user_factors`` and ``item_factors``, and read the factors back."""
    model = save_and_reload(
        fit_factors(read_ratings(spark, data_dir), rank=50),
        output_folder(spark, output_dir),
    )
    users, items = (
        table.rows.select(lit(side), "*")
        for side, table in zip(SIDES, (model.users, model.items))
    )
    return users.union(items).toDF("side", "entity_id", "factors")


def als_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 20 films for user 1, the top 12 users for film 20, and user 18's predicted rating of film 177.

    Predictions for all rated pairs are written to ``predictions`` in three range partitions, by ascending score.
    """
    ratings = checkpoint(read_ratings(spark, data_dir).drop("rated_seconds"))
    model = fit_factors(ratings, rank=10)
    predictions = model.predict(ratings.select("user_id", "item_id").distinct()).select(
        "user_id", "item_id", "score"
    )
    write_range_partitioned(
        predictions,
        ["score", "user_id", "item_id"],
        3,
        output_folder(spark, output_dir) / "predictions",
    )
    pair = create_local_dataframe(
        spark, [(1, 18, 177)], "place int, user_id bigint, item_id bigint"
    )
    results = {
        "items_for_user": model.best_items_for(1, 20),
        "users_for_item": model.best_users_for(20, 12),
        "pair": model.predict(pair),
    }
    columns = ["place", "user_id", "item_id", "user_factors", "item_factors", "score"]
    return reduce(
        DataFrame.union,
        [df.select(lit(kind).alias("kind"), *columns) for kind, df in results.items()],
    )


def als_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 10 recommendations against the films they liked, and log the aggregate metrics."""
    centred_ratings = read_ratings(spark, data_dir).withColumn(
        "rating", col("rating") - NEUTRAL_RATING
    )
    ratings = checkpoint(centred_ratings.drop("rated_seconds"))
    model = fit_factors(ratings, rank=10)
    likes = ratings.filter(col("rating") > 0).select("user_id", "item_id").distinct()
    likes_by_user = likes.groupBy("user_id").agg(
        sort_array(collect_list("item_id")).alias("liked")
    )
    recommendations = recommend_to_all(model, 10).join(likes_by_user, "user_id", "left")
    recommendations = checkpoint(
        recommendations.withColumn(
            "liked", coalesce("liked", literal_array([], "bigint"))
        )
    )
    eval_df = recommendations.withColumnsRenamed(
        {"recommended": "ranked_items", "liked": "relevant_items"}
    )
    report("quality of the lists", compute_ranking_metrics(eval_df))
    report(
        "error of the predicted ratings",
        compute_regression_metrics(model.predict(ratings), "rating", "score"),
    )
    recommended = col("recommended")
    return recommendations.select(
        "user_id",
        recommended,
        transform(
            "scores", lambda score: least(greatest(score, lit(0.0)), lit(1.0))
        ).alias("scores"),
        "liked",
        *[
            precision_at_k(recommended, col("liked"), k).alias(f"precision_{k}")
            for k in DEFAULT_CUTOFFS
        ],
    )


def als_implicit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 films per user, treating ratings as implicit feedback."""
    recommendations = recommend_to_all(
        fit_factors(read_ratings(spark, data_dir), rank=10, implicit=True), 10
    )
    exploded_df = recommendations.select(
        "*", posexplode("recommended").alias("position", "item_id")
    )
    position = col("position")
    return exploded_df.select(
        "user_id",
        (position + 1).alias("place"),
        "item_id",
        col("scores")[position].alias("score"),
    )


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a rank-10 model on five consecutive folds and return the out-of-fold predictions.

    Cold-start ratings, whose user or film occurs in no other fold, are flagged ``is_cold`` and have no prediction.
    """
    ratings = splits.with_consecutive_folds(
        read_ratings(spark, data_dir).drop("rated_seconds"), 5
    )
    predictions, fold_mses = predict_held_out(ratings, range(1, 6), rank=10)
    valid_mses = [mse for mse in fold_mses if mse is not None]
    log.info(
        "mean squared error of each fold: %s; their mean: %s",
        fold_mses,
        fmean(valid_mses) if valid_mses else None,
    )
    return predictions.select(
        *ratings.columns,
        isnull("prediction").alias("is_cold"),
        "prediction",
        "fold_mse",
    )
