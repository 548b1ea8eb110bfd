"""Blocked alternating least squares (ALS) for ratings that may be heavily skewed by user or item.

User and item ids are hash-partitioned into blocks, each storing the ratings of its ids. In a half-step, a block receives
the factors of its partners (the ids on the other side of those ratings), solves its own ids' normal equations, and sends
the new factors to the blocks on the other side that need them.

MLlib takes a similar approach, but keeps all ratings of an id in one task and initialises factors per block. Here, hot
ids are salted across several blocks, whose partial equations are summed before solving, and initialisation depends only
on the id and seed. The factors are therefore independent of partitioning, up to floating-point error. The objective
matches MLlib's, including scaling the regularisation by each id's rating count.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    explode,
    greatest,
    lit,
    pmod,
    signum,
    xxhash64,
)

from tallymill.functions.sampling import deterministic_uniform
from tallymill.operators.joins import LookupTable
from tallymill.plans.arrays import as_lists, as_matrix
from tallymill.plans.lineage import cached, checkpoint, checkpoint_with_metrics
from tallymill.plans.pages import PagedTable, to_pages
from tallymill.plans.parallelism import run_concurrently, tasks_for
from tallymill.plans.shipping import register_pickle_by_value
from tallymill.settings import RATINGS_PER_TASK

register_pickle_by_value(__name__)

SIDES = ("user", "item")
TERM_COLUMNS = ("weight", "target", "count")
MIN_RATINGS_PER_TASK = 25_000
ITERATIONS_PER_CHECKPOINT = 2

# Hot ids are salted into buckets (lanes), each sized for at most 1 / LANES_PER_TASK of a task's ratings.
LANES_PER_TASK = 4

# Tasks leave paged pairs and received batches in place, copying out only about this many factor values at a time.
VALUES_PER_STEP = 1 << 18

# A message holds one copy of an id's factors, which Spark replicates to each receiving block. With implicit feedback,
# rows with a null id have the same Gram matrix (sum of outer products) as the full factor matrix, which accounts for
# the unrated pairs.
MESSAGE_SCHEMA = "receivers array<int>, id bigint, numbers array<double>"

# Partial results have no receivers until the relay (reduce) stage has combined them.
RELAY_RECEIVERS = ()

# Sentinel receiver that marks the final factors.
RESULT_RECEIVER = -1


def fit_als(
    ratings: DataFrame,
    rank: int,
    iterations: int,
    regularisation: float,
    implicit: bool,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return the user and item factors as (id, factors) DataFrames.

    The first half-step, which starts from random factors, fits only the rated pairs.
    """
    pairs, blocks, has_hot_ids = assign_pair_blocks(
        _aggregate_ratings(ratings, implicit)
    )
    solver = _Solver(rank, regularisation, implicit, blocks)
    initial_factors = array(
        *[deterministic_uniform("id", seed + i) / rank**0.5 for i in range(rank)]
    )
    user_routes = pairs.select("item_block", "user_id").distinct().toDF("block", "id")
    users = user_routes.select(
        array("block").alias("receivers"), "id", initial_factors.alias("numbers")
    )

    def run_half_step(
        pair_blocks: DataFrame, messages: DataFrame, is_last: bool
    ) -> DataFrame:
        replicated = messages.select(
            explode("receivers").alias("block"), "id", "numbers"
        )
        incoming = replicated.filter(F.col("block") != RESULT_RECEIVER).repartitionById(
            blocks, "block"
        )
        cogrouped = pair_blocks.groupBy("block").cogroup(incoming.groupBy("block"))
        outgoing = cogrouped.applyInArrow(
            lambda pages, received: solver.solve_block(
                PagedTable(pages), received, is_last
            ),
            MESSAGE_SCHEMA,
        )
        if has_hot_ids or implicit:
            relay_groups = outgoing.groupBy(
                F.size("receivers") == 0, pmod(F.hash("id"), blocks)
            )
            outgoing = relay_groups.applyInArrow(
                lambda received: solver.relay(received), MESSAGE_SCHEMA
            )
        return outgoing

    by_user = _partition_pairs(pairs, blocks, "user", "item")
    by_item = _partition_pairs(pairs, blocks, "item", "user")
    with cached(by_user), cached(by_item):
        # Spark only uses a cached table's partitioning once the cache is materialised.
        run_concurrently(ratings.sparkSession, [by_user.count, by_item.count])
        for remaining in reversed(range(iterations)):
            items = run_half_step(by_item, users, not remaining)
            items = items if remaining else checkpoint(items)
            users = run_half_step(by_user, items, not remaining)
            users = (
                users if remaining % ITERATIONS_PER_CHECKPOINT else checkpoint(users)
            )
    return tuple(
        df.filter(array_contains("receivers", RESULT_RECEIVER)).drop("receivers")
        for df in (users, items)
    )


def _aggregate_ratings(ratings: DataFrame, implicit: bool) -> DataFrame:
    """Compute each user-item pair's normal equation terms: ``weight``, weighted ``target`` and ``count``."""
    weight, target, count = F.count("*"), F.sum("rating"), F.count("*")
    if implicit:
        weight = F.sum(greatest("rating", lit(0.0)))
        count = signum(weight)
        target = count + weight
    terms = [
        term.cast("double").alias(name)
        for term, name in zip((weight, target, count), TERM_COLUMNS)
    ]
    id_cols = [F.col(f"{side}_id").cast("bigint").alias(f"{side}_id") for side in SIDES]
    return ratings.groupBy(*id_cols).agg(*terms)


def assign_pair_blocks(pairs: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the pairs with their user and item blocks, the number of blocks, and whether any id is hot.

    On each side, ``is_split`` flags salted ids and ``is_home`` flags the block that holds the id's lowest partner id.
    """
    spark = pairs.sparkSession
    max_ratings_per_task = RATINGS_PER_TASK.get(pairs.sparkSession)
    checkpointed_df, metrics = checkpoint_with_metrics(pairs, size=F.count("*"))
    blocks = tasks_for(
        spark, metrics["size"], MIN_RATINGS_PER_TASK, max_ratings_per_task
    )
    assigned_df = checkpointed_df
    has_hot_ids = False
    bucket_size = math.ceil(max_ratings_per_task / LANES_PER_TASK)
    for side, other in (SIDES, SIDES[::-1]):
        key, partner_key, num_salts, first_partner = (
            f"{side}_id",
            f"{other}_id",
            lit(1),
            lit(0),
        )
        if metrics["size"] > bucket_size:
            key_stats = checkpointed_df.groupBy(key).agg(
                F.count("*").alias("size"), F.min(partner_key).alias("first")
            )
            hot_ids = LookupTable(
                key_stats.filter(F.col("size") > bucket_size), [key], load="size"
            )
            if hot_ids.count:
                assigned_df = hot_ids.join_to(assigned_df, "left")
                has_hot_ids = True
                num_salts, first_partner = coalesce(
                    ceil(F.col("size") / bucket_size), num_salts
                ), F.col("first")
        block, home_block = (
            pmod(F.hash(key) + pmod(xxhash64(salt_key), num_salts), blocks)
            for salt_key in (partner_key, first_partner)
        )
        block_cols = {
            "block": block.cast("int"),
            "is_split": num_salts > 1,
            "is_home": block == home_block,
        }
        assigned_df = assigned_df.withColumns(
            {f"{side}_{name}": col for name, col in block_cols.items()}
        ).drop("size", "first")
    return assigned_df, blocks, has_hot_ids


def _partition_pairs(pairs: DataFrame, blocks: int, side: str, other: str) -> DataFrame:
    side_cols = [
        F.col(f"{side}_{name}").alias(name)
        for name in ("block", "id", "is_split", "is_home")
    ]
    partner_cols = [
        F.col(f"{other}_{name}").alias(f"partner_{name}") for name in ("block", "id")
    ]
    return to_pages(
        pairs.select(*side_cols, *partner_cols, *TERM_COLUMNS),
        blocks,
        "id",
        "partner_id",
    )


def _iter_id_chunks(
    pairs: Iterable[pa.RecordBatch], size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield id-sorted pairs as columnar chunks of ``size`` rows, extended as needed so that no id spans two chunks."""
    buffer, rows_needed = [], size
    for batch in pairs:
        while len(batch):
            ids = batch["id"].to_numpy()
            if rows_needed > 0:
                last_id = ids[:rows_needed][-1]
            end = np.searchsorted(ids, last_id, side="right")
            buffer.append(batch[:end])
            batch = batch[end:]
            rows_needed = rows_needed - end
            if len(batch):
                columns = _to_numpy_columns(buffer)
                buffer = []
                rows_needed = size
                yield columns
    if buffer:
        yield _to_numpy_columns(buffer)


def _to_numpy_columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


class _ReceivedFactors:
    """Index over a block's received factors that leaves their batches in place. ``roots`` holds the null-id rows."""

    def __init__(self, messages: pa.Table, rank: int):
        self._rank = rank
        self._batches = [
            as_matrix(chunk) for chunk in messages["numbers"].chunks if len(chunk)
        ]
        self._starts = np.cumsum([0, *map(len, self._batches)])
        has_id = messages["id"].is_valid().to_numpy()
        ids = messages["id"].drop_null().to_numpy()
        order = np.argsort(ids)
        self._ids = ids[order]
        self._places = np.flatnonzero(has_id)[order]
        self.roots = self._rows(np.flatnonzero(~has_id))

    def factors_of(self, ids: np.ndarray) -> np.ndarray:
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        return self._rows(self._places[np.searchsorted(self._ids, unique_ids)])[
            inverse.reshape(ids.shape)
        ]

    def _rows(self, indices: np.ndarray) -> np.ndarray:
        rows = np.empty((len(indices), self._rank))
        order = np.argsort(indices)
        bounds = np.searchsorted(indices[order], self._starts)
        for batch, batch_offset, (start, end) in zip(
            self._batches, self._starts, pairwise(bounds)
        ):
            if start < end:
                rows[order[start:end]] = batch[indices[order[start:end]] - batch_offset]
        return rows


@dataclass(frozen=True)
class _Solver:
    """Executor-side ALS solver. Each id's normal equations are stored as an augmented matrix ``[A | b]``."""

    rank: int
    regularisation: float
    implicit: bool
    blocks: int

    def solve_block(
        self, pairs: pa.Table | PagedTable, messages: pa.Table, with_result: bool
    ) -> pa.Table:
        # The relay stage also sends messages to blocks that have no pairs.
        if not pairs:
            return _build_multicast_messages(
                RELAY_RECEIVERS, None, np.zeros((0, self.rank))
            )
        return pa.concat_tables(
            self._messages_of_block(
                pairs.to_batches(), _ReceivedFactors(messages, self.rank), with_result
            )
        )

    def relay(self, messages: pa.Table) -> pa.Table:
        """Combine partial results and send the output to every block. Other messages pass through unchanged."""
        if len(messages["receivers"][0]):
            return messages
        gram_roots, ids, partial_equations = self._open(messages)
        ids, starts = np.unique(ids, return_index=True)
        factors = self._solve(np.add.reduceat(partial_equations, starts))
        gram_roots = self._condense(np.vstack([gram_roots, factors]))
        all_blocks = range(self.blocks)
        outgoing = [
            _build_multicast_messages([RESULT_RECEIVER, *all_blocks], ids, factors),
            _build_multicast_messages(all_blocks, None, gram_roots),
        ]
        return pa.concat_tables(outgoing).combine_chunks()

    def _messages_of_block(
        self,
        pairs: Iterable[pa.RecordBatch],
        received: _ReceivedFactors,
        with_result: bool,
    ) -> Iterator[pa.Table]:
        gram_roots = np.zeros((0, self.rank))
        for columns in _iter_id_chunks(pairs, max(VALUES_PER_STEP // self.rank, 1)):
            ids, starts, sizes = np.unique(
                columns["id"], return_index=True, return_counts=True
            )
            is_unsplit = ~columns["is_split"][starts]
            factors = np.zeros((len(ids), self.rank))
            for indices, equations in self._equations(columns, starts, sizes, received):
                factors[indices[is_unsplit[indices]]] = self._solve(
                    equations[is_unsplit[indices]]
                )
                if len(split_ids := ids[indices[~is_unsplit[indices]]]):
                    yield _build_multicast_messages(
                        RELAY_RECEIVERS,
                        split_ids,
                        equations[~is_unsplit[indices]].reshape(len(split_ids), -1),
                    )
            yield _build_messages(
                self._receivers(columns["partner_block"], sizes, with_result),
                ids,
                factors,
            ).filter(is_unsplit)
            gram_roots = self._condense(np.vstack([gram_roots, factors]))
        if self.implicit:
            yield _build_multicast_messages(RELAY_RECEIVERS, None, gram_roots)

    def _receivers(
        self, partner_blocks: np.ndarray, sizes: np.ndarray, with_result: bool
    ) -> pa.ListArray:
        """Return each id's distinct partner blocks. ``sizes`` gives the number of consecutive pairs per id."""
        routes = np.unique(
            np.repeat(np.arange(len(sizes)), sizes) * self.blocks + partner_blocks
        )
        offsets = np.searchsorted(routes, np.arange(len(sizes) + 1) * self.blocks)
        receivers = routes % self.blocks
        if with_result:
            offsets, receivers = offsets + np.arange(len(offsets)), np.insert(
                receivers, offsets[:-1], RESULT_RECEIVER
            )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), receivers.astype(np.int32)
        )

    def _equations(
        self,
        pairs: dict[str, np.ndarray],
        starts: np.ndarray,
        sizes: np.ndarray,
        received: _ReceivedFactors,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of id indices with their normal equations.

        Ids with similar pair counts are padded to the same width for batched matrix multiplication.
        """
        gram_matrix = received.roots.T @ received.roots
        max_width = max(VALUES_PER_STEP // self.rank, 1)
        widths = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
        for width in np.unique(widths):
            group_indices = np.flatnonzero(widths == width)
            batch_size = max(VALUES_PER_STEP // (self.rank * max(width, self.rank)), 1)
            for indices in np.split(
                group_indices, range(batch_size, len(group_indices), batch_size)
            ):
                equations = np.zeros((len(indices), self.rank, self.rank + 1))
                for chunk_start in range(0, sizes[indices].max(), max_width):
                    offsets = np.arange(
                        chunk_start, min(chunk_start + max_width, width)
                    )
                    valid_mask = offsets < sizes[indices, None]
                    row_indices = starts[indices, None] + offsets * valid_mask
                    weight, target, count = (
                        (pairs[name][row_indices] * valid_mask)[..., None]
                        for name in TERM_COLUMNS
                    )
                    design = received.factors_of(pairs["partner_id"][row_indices])
                    equations += design.transpose(0, 2, 1) @ np.concatenate(
                        [design * weight, target], axis=2
                    )
                    equations[..., :-1] += (
                        self.regularisation
                        * count.sum(axis=1, keepdims=True)
                        * np.eye(self.rank)
                    )
                equations[..., :-1] += (
                    pairs["is_home"][starts[indices], None, None] * gram_matrix
                )
                yield indices, equations

    def _open(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack relay messages into the null-id rows, the sorted non-null ids, and those ids' partial equations."""
        without_id = messages.filter(messages["id"].is_null())
        with_id = messages.filter(messages["id"].is_valid()).sort_by("id")
        gram_roots, partial_equations = (
            table["numbers"].combine_chunks().flatten().to_numpy()
            for table in (without_id, with_id)
        )
        return (
            gram_roots.reshape(-1, self.rank),
            with_id["id"].to_numpy(),
            partial_equations.reshape(-1, self.rank, self.rank + 1),
        )

    def _solve(self, equations: np.ndarray) -> np.ndarray:
        """Solve each id's normal equations.

        Ids with no preferences have a zero right-hand side and possibly a singular matrix, so they get zero factors.
        """
        factors = np.zeros((len(equations), self.rank))
        has_nonzero_rhs = equations[..., -1].any(axis=1)
        factors[has_nonzero_rhs] = np.linalg.solve(
            equations[has_nonzero_rhs, :, :-1], equations[has_nonzero_rhs, :, -1:]
        )[..., 0]
        return factors

    def _condense(self, factors: np.ndarray) -> np.ndarray:
        """Return at most ``rank`` rows with the same Gram matrix as ``factors``, or no rows for explicit feedback."""
        return np.linalg.qr(factors, mode="r") if self.implicit else factors[:0]


def _build_messages(
    receivers: pa.ListArray, ids: np.ndarray | None, numbers: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "receivers": receivers,
            "id": pa.nulls(len(numbers), pa.int64()) if ids is None else ids,
            "numbers": as_lists(numbers),
        }
    )


def _build_multicast_messages(
    receivers: Sequence[int], ids: np.ndarray | None, numbers: np.ndarray
) -> pa.Table:
    return _build_messages(
        as_lists(np.tile(np.array(receivers, np.int32), (len(numbers), 1))),
        ids,
        numbers,
    )
