"""Ranking metrics."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_repeat,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    inline_outer,
    least,
    lit,
    log2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import safe_divide
from tallymill.functions.vectors import literal_array, array_sum

DEFAULT_CUTOFFS = (1, 3, 5)

# Use a linear search for up to this many relevant items; above that, sort-merge them with the ranked items.
MAX_LINEAR_SEARCH_ITEMS = 100


def precision_at_k(ranked: Column, relevant: Column, k: int) -> Column:
    """Return the number of relevant items in the top ``k`` of a deduplicated ranking, divided by ``k``."""
    return size(array_intersect(relevant, F.slice(ranked, 1, k))) / k


def compute_ranking_metrics(
    predictions: DataFrame, cutoffs: Sequence[int] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Compute mean precision and mean NDCG at each cutoff ``k``, plus mean average precision over the full lists.

    Uses rows with both ``ranked_items`` (best first) and ``relevant_items``. Null items are removed, and duplicates
    keep their first occurrence. A row without relevant items scores 0. All cutoffs are computed in a single pass.
    """
    ranked = col("ranked")
    relevant = col("relevant")
    hits = col("hits")
    rankings = (
        predictions.dropna(subset=["ranked_items", "relevant_items"])
        .withColumn("ranked", array_distinct(array_compact("ranked_items")))
        .withColumn(
            "relevant", eval_once(array_distinct(array_compact("relevant_items")))
        )
        .withColumn("hits", eval_once(_hit_positions(ranked, relevant)))
    )
    average_precision = safe_divide(
        array_sum(transform(hits, lambda rank, i: (i + 1) / rank)), size(relevant)
    )
    metrics_at_k = [
        struct(
            lit(k).alias("k"),
            count("*").alias("cases"),
            avg(precision_at_k(ranked, relevant, k)).alias("mean_precision"),
            avg(_ndcg(hits, size(relevant), k)).alias("mean_ndcg"),
            avg(average_precision).alias("mean_average_precision"),
        )
        for k in cutoffs
    ]
    return rankings.agg(array(*metrics_at_k).alias("cutoffs")).select(
        inline_outer("cutoffs")
    )


def _hit_positions(ranked: Column, relevant: Column) -> Column:
    """Return the 1-based ranks of the relevant items in ``ranked``, in ascending order."""
    linear_hits = transform(
        ranked, lambda item, i: when(array_contains(relevant, item), i + 1)
    )

    ranks = concat(
        array_repeat(lit(0), size(relevant)), transform(ranked, lambda _, i: i + 1)
    )
    merged = sort_array(
        arrays_zip(concat(relevant, ranked).alias("item"), ranks.alias("place"))
    )
    sort_merge_hits = zip_with(
        merged,
        F.slice(merged, 2, size(ranks)),
        lambda prev, curr: when(prev["item"] == curr["item"], curr["place"]),
    )
    use_linear_search = size(relevant) <= MAX_LINEAR_SEARCH_ITEMS
    return array_compact(
        when(use_linear_search, linear_hits).otherwise(sort_array(sort_merge_hits))
    )


def _ndcg(hits: Column, relevant_count: Column, k: int) -> Column:
    dcg = array_sum(
        transform(hits, lambda rank: when(rank <= k, 1 / log2(rank + 1)).otherwise(0.0))
    )
    ideal_dcgs = literal_array(
        accumulate((1 / math.log2(rank + 1) for rank in range(1, k + 1)), initial=0.0)
    )
    return safe_divide(dcg, ideal_dcgs[least(relevant_count, lit(k))])
