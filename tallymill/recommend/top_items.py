"""Exact top-k items for every user, without materializing the user-item cross join.

Items are partitioned into slices by descending L2 norm of their factor vectors. Each task multiplies one slice by one
block of users and keeps each user's top k. All users are scored against the first slice. A score is bounded by the
product of the two vectors' norms, so a single second pass scores each user against only the remaining slices whose
norms are large enough to reach that user's top k.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    collect_list,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from tallymill.functions.vectors import literal_array
from tallymill.operators.ordering import top_rows_per_group, with_row_number
from tallymill.plans.arrays import as_lists, as_matrix
from tallymill.plans.lineage import checkpoint
from tallymill.plans.parallelism import tasks_for
from tallymill.plans.shipping import register_pickle_by_value
from tallymill.recommend.factors import FactorModel

ITEMS_PER_SLICE = 100_000
MIN_USERS_PER_BLOCK = 500
MAX_USERS_PER_BLOCK = 100_000
SCORES_PER_MATMUL = 2_000_000
RECOMMENDATION_SCHEMA = "user_id bigint, user_factors array<double>, recommended array<bigint>, scores array<double>"

register_pickle_by_value(__name__)


def recommend_to_all(
    model: FactorModel, k: int, items_per_slice: int = ITEMS_PER_SLICE
) -> DataFrame:
    """Return each ``user_id`` with its top ``k`` items as ``recommended`` (best first) and their ``scores``."""
    with_norms = model.items.rows.withColumn("length", _l2_norm("item_factors"))
    numbered, num_items = with_row_number(
        with_norms, [desc("length"), "item_id"], "place"
    )
    items = numbered.withColumn(
        "slice", floor(F.col("place") / items_per_slice).cast("int")
    )
    first_pass = _top_items_per_slice(
        model.users.rows.withColumn("slice", lit(0)), items, {0: model.users.count}, k
    )
    if num_items <= items_per_slice:
        return first_pass.drop("user_factors")

    first_pass = checkpoint(first_pass)
    slice_norms = (
        items.filter(F.col("place") % items_per_slice == 0)
        .select("slice", "length")
        .collect()
    )
    max_norms = literal_array(norm for _, norm in sorted(slice_norms)[1:])
    score_threshold = coalesce(get("scores", k - 1), lit(-math.inf))
    candidate_norms = F.filter(
        max_norms, lambda norm: norm * F.col("own_length") > score_threshold
    )
    user_slices = (
        first_pass.withColumn("own_length", _l2_norm("user_factors"))
        .select("user_id", "user_factors", posexplode(candidate_norms))
        .select("user_id", "user_factors", (F.col("pos") + 1).alias("slice"))
    )
    second_pass = _top_items_per_slice(
        user_slices, items, dict(user_slices.groupBy("slice").count().collect()), k
    )
    candidates = first_pass.union(second_pass).select(
        "user_id", inline(arrays_zip("recommended", "scores"))
    )
    top_k = top_rows_per_group(
        candidates, ["user_id"], [desc("scores"), "recommended"], k
    )
    ranked = sort_array(collect_list(struct("place", "recommended", "scores")))
    return top_k.groupBy("user_id").agg(
        *[ranked[name].alias(name) for name in ("recommended", "scores")]
    )


def _top_items_per_slice(
    user_slices: DataFrame, items: DataFrame, user_counts: Mapping[int, int], k: int
) -> DataFrame:
    """Return the top ``k`` items for each (user, slice) pair.

    Each slice is replicated once per user block. Its entry in ``user_counts`` determines the number of blocks.
    """
    count_blocks = partial(
        tasks_for,
        user_slices.sparkSession,
        worthwhile=MIN_USERS_PER_BLOCK,
        limit=MAX_USERS_PER_BLOCK,
    )
    # A user scored against a slice is also scored against all earlier ones, so the slice ids are consecutive.
    slice_ids = sorted(user_counts)
    blocks_per_slice = literal_array(
        [count_blocks(user_counts[slice_id]) for slice_id in slice_ids], "int"
    )
    num_blocks = get(blocks_per_slice, F.col("slice") - min(slice_ids, default=0))
    user_blocks = user_slices.withColumn("block", pmod(F.hash("user_id"), num_blocks))
    replicated_items = items.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    tiles = user_blocks.groupBy("slice", "block").cogroup(
        replicated_items.groupBy("slice", "block")
    )
    return tiles.applyInArrow(
        lambda users, item_slice: _top_items_in_tile(users, item_slice, k),
        RECOMMENDATION_SCHEMA,
    )


def _l2_norm(factors_col: str) -> Column:
    return sqrt(aggregate(factors_col, lit(0.0), lambda acc, x: acc + x * x))


def _top_items_in_tile(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items, k = items.sort_by("place"), min(k, len(items))
    ids, scores = np.zeros((len(users), k), np.int64), np.zeros((len(users), k))
    if ids.size:
        user_mat, item_mat = (
            as_matrix(col.combine_chunks())
            for col in (users["user_factors"], items["item_factors"])
        )
        item_ids = items["item_id"].to_numpy()
        batch_size = max(1, SCORES_PER_MATMUL // len(items))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(users), batch_size)
        ):
            batch_scores = user_mat[batch] @ item_mat.T
            top_indices = np.argpartition(batch_scores, -k, axis=1)[:, -k:]
            ids[batch], scores[batch] = item_ids[top_indices], np.take_along_axis(
                batch_scores, top_indices, axis=1
            )
    order = np.lexsort((ids, -scores))
    recommended, scores = (
        as_lists(np.take_along_axis(values, order, axis=1)) for values in (ids, scores)
    )
    return pa.table(
        [users["user_id"], users["user_factors"], recommended, scores],
        ["user_id", "user_factors", "recommended", "scores"],
    )
