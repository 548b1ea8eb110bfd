"""Intersection sizes of account sets, computed per tile without materializing every overlapping pair.

Sets are numbered and partitioned into blocks; a tile is a pair of blocks. Each account is shuffled to a tile as two
lists of its sets rather than their cross product. The task counts the tile's overlaps and emits only each set's top
matches and the explicitly requested pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, floor, struct

from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import Order, with_running_totals
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SETS_PER_BLOCK = 1024

# A set with more accounts than this takes several slots in its block, which bounds a tile's input size.
ACCOUNTS_PER_SLOT = 1024

ACCOUNTS_PER_MATMUL = 1024
TILE_KEYS = ("block", "other_block")


def with_blocks(
    sets: DataFrame,
    order_by: Order,
    size_col: str,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Assign each set a ``number``, increasing by ``order_by``, and a ``block``. ``size_col`` is its account count."""
    with_slots = sets.withColumn("places", ceil(col(size_col) / ACCOUNTS_PER_SLOT))
    numbered, _ = with_running_totals(with_slots, order_by, {"number": "places"})
    return numbered.drop("places").withColumn(
        "block", floor(col("number") / sets_per_block)
    )


def count_tile_overlaps(
    members: DataFrame, requested_pairs: DataFrame, k: int
) -> DataFrame:
    """Return ``number``, ``other_number``, a positive ``overlap`` and an ``is_asked`` flag for requested pairs.

    ``members`` maps each ``account_id`` to a set's ``block``, ``number`` and ``accounts`` (the size used for cosine
    similarity). The result contains the ``requested_pairs``, identified by block and number, plus each set's top ``k``
    matches per tile by cosine similarity, with ties broken by number.
    """
    grouped = members.groupBy("account_id", "block").agg(
        collect_list(struct("number", "accounts")).alias("sets")
    )
    lookup = LookupTable(grouped, ["account_id"])
    block_pairs = lookup.view(
        ["account_id"], "account_id", other_block="block", other_sets="sets"
    ).expand(lookup.rows)
    tiles = (
        block_pairs.drop("account_id")
        .groupBy(*TILE_KEYS)
        .cogroup(requested_pairs.groupBy(*TILE_KEYS))
    )
    schema = "number bigint, other_number bigint, overlap bigint, is_asked boolean"
    return tiles.applyInArrow(
        lambda tile, requested: _count_tile(tile, requested, k), schema
    )


class _TileSide:
    """Sparse account-by-set membership matrix for one side of a tile."""

    def __init__(self, set_lists: pa.ChunkedArray):
        numbers, account_counts = (
            field.to_numpy() for field in set_lists.combine_chunks().flatten().flatten()
        )
        self.numbers, first_indices, self.slots = np.unique(
            numbers, return_index=True, return_inverse=True
        )
        self.accounts = account_counts[first_indices].astype(np.float64)
        self.sizes = pc.list_value_length(set_lists).to_numpy().astype(np.int64)
        self.starts = np.append(0, np.cumsum(self.sizes))

    def indicators(self, start: int) -> np.ndarray:
        """Return the dense account-by-set indicator matrix for the batch of accounts beginning at ``start``."""
        sizes = self.sizes[start : start + ACCOUNTS_PER_MATMUL]
        matrix = np.zeros((len(sizes), len(self.numbers)), np.float32)
        matrix[
            np.repeat(np.arange(len(sizes)), sizes),
            self.slots[self.starts[start] :][: sizes.sum()],
        ] = 1
        return matrix


def _count_tile(tile: pa.Table, requested_pairs: pa.Table, k: int) -> pa.Table:
    left = _TileSide(tile["sets"])
    right = _TileSide(tile["other_sets"])
    cells, overlaps = _nonzero_overlaps(left, right)
    rows, cols = np.divmod(cells, max(len(right.numbers), 1))
    # Same sort key as ``rank_key``. The stable sort breaks ties by set number.
    similarity = np.floor(
        overlaps / np.sqrt(left.accounts[rows] * right.accounts[cols]) * 1e9 + 0.5
    ).astype(np.int64)
    order = np.argsort((rows << 32) - similarity, kind="stable")
    is_top_k = np.zeros(len(cells), bool)
    is_top_k[
        order[
            np.arange(len(cells))
            - np.searchsorted(rows, np.arange(len(left.numbers)))[rows]
            < k
        ]
    ] = True

    left_ids, right_ids = (
        requested_pairs[name].to_numpy() for name in ("number", "other_number")
    )
    is_present = np.isin(left_ids, left.numbers) & np.isin(right_ids, right.numbers)
    requested = np.searchsorted(left.numbers, left_ids) * len(
        right.numbers
    ) + np.searchsorted(right.numbers, right_ids)
    is_requested = np.isin(cells, requested[is_present])
    result = {
        "number": left.numbers[rows],
        "other_number": right.numbers[cols],
        "overlap": overlaps,
    }
    return pa.table({**result, "is_asked": is_requested}).filter(
        is_top_k | is_requested
    )


def _nonzero_overlaps(
    left: _TileSide, right: _TileSide
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices and values of the non-zero overlaps.

    Enumerates the pairs for sparse tiles and uses matrix multiplication otherwise.
    """
    pair_counts = left.sizes * right.sizes
    if pair_counts.sum() <= len(left.numbers) * len(right.numbers):
        accounts = np.repeat(np.arange(len(pair_counts)), pair_counts)
        pair_offsets = (
            np.arange(len(accounts)) - (np.cumsum(pair_counts) - pair_counts)[accounts]
        )
        left_idx, right_idx = np.divmod(pair_offsets, right.sizes[accounts])
        rows = left.slots[left.starts[accounts] + left_idx]
        cols = right.slots[right.starts[accounts] + right_idx]
        return np.unique(rows * len(right.numbers) + cols, return_counts=True)
    products = (
        left.indicators(i).T @ right.indicators(i)
        for i in range(0, len(pair_counts), ACCOUNTS_PER_MATMUL)
    )
    overlaps = sum(product.astype(np.int64) for product in products).ravel()
    return np.flatnonzero(overlaps), overlaps[overlaps > 0]
