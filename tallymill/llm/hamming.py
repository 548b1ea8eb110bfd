"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Each fingerprint is expanded to all its variants within half the radius, and two fingerprints can match only if they
share a variant. At radius 4 there are 2,081 variants each. To limit shuffle size, the shuffle key is a variant's bit
prefix (its *stem*): one row is shuffled per fingerprint and stem, and the receiving task enumerates the variants.
Skewed stems are extended until they fit in one task. This always terminates, because the number of fingerprints that
share a full variant is bounded by the number of variants per fingerprint.
"""

import math
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit

from tallymill.functions.vectors import literal_array
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BITS = 64
MIN_STEM_BITS, STEM_STEP_BITS = 10, 10
VARIANTS_PER_STEM = 1 << 21


def find_hamming_edges(
    fingerprints: DataFrame,
    fingerprint_count: int,
    radius: int,
    variants_per_stem: int = VARIANTS_PER_STEM,
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have ``fingerprint_count`` distinct values in its ``fingerprint`` column.
    """
    max_flips = math.ceil(radius / 2)
    stems_needed = max(
        2 * fingerprint_count * hamming_ball_size(BITS, max_flips) / variants_per_stem,
        1,
    )
    prev_bits = 0
    stem_bits = min(max(MIN_STEM_BITS, math.ceil(math.log2(stems_needed))), BITS)
    stems = fingerprints.select(lit(0).cast("bigint").alias("stem"), "fingerprint")
    edge_dfs = []
    while True:
        stems = _extend_stems(stems, prev_bits, stem_bits, max_flips)
        counts = stems.groupBy("stem").agg(
            F.sum(_remaining_ball_size(BITS - stem_bits, stem_bits, max_flips)).alias(
                "variants"
            )
        )
        skewed_stems = LookupTable(
            counts.filter(col("variants") > variants_per_stem),
            ["stem"],
            load="variants",
        )
        if stem_bits == BITS or not skewed_stems.count:
            return reduce(
                DataFrame.union, [*edge_dfs, _link_by_stem(stems, stem_bits, radius)]
            )
        edge_dfs.append(
            _link_by_stem(skewed_stems.join_to(stems, "left_anti"), stem_bits, radius)
        )
        stems = checkpoint(skewed_stems.join_to(stems, "left_semi"))
        prev_bits = stem_bits
        stem_bits = min(stem_bits + STEM_STEP_BITS, BITS)


def hamming_ball_size(bits: int, max_flips: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(max_flips + 1))


def flip_masks(positions: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``max_flips`` of the bits at ``positions``, fewest flips first."""
    subsets = (
        subset
        for flips in range(max_flips + 1)
        for subset in combinations(positions, flips)
    )
    return np.array(
        [sum(1 << position for position in subset) for subset in subsets], np.uint64
    )


def _extend_stems(
    stems: DataFrame, prev_bits: int, stem_bits: int, max_flips: int
) -> DataFrame:
    """Expand each stem of length ``prev_bits`` to all stems of length ``stem_bits`` within its remaining flips."""
    masks = literal_array(
        flip_masks(range(BITS - stem_bits, BITS - prev_bits), max_flips)
        .view(np.int64)
        .tolist(),
        "bigint",
    )
    exploded = stems.withColumn(
        "mask",
        explode(
            F.slice(
                masks,
                1,
                _remaining_ball_size(stem_bits - prev_bits, prev_bits, max_flips),
            )
        ),
    )
    new_bits = (
        col("fingerprint")
        .bitwiseXOR(col("mask"))
        .bitwiseAND(_prefix_mask(stem_bits) ^ _prefix_mask(prev_bits))
    )
    return exploded.select(col("stem").bitwiseOR(new_bits).alias("stem"), "fingerprint")


def _remaining_ball_size(free_bits: int, stem_bits: int, max_flips: int) -> Column:
    """Return each row's Hamming ball size over ``free_bits`` bits, after deducting the flips used by its stem."""
    flips_used = bit_count(
        col("stem").bitwiseXOR(col("fingerprint")).bitwiseAND(_prefix_mask(stem_bits))
    )
    return literal_array(
        [
            hamming_ball_size(free_bits, max_flips - used)
            for used in range(max_flips + 1)
        ],
        "int",
    )[flips_used]


def _prefix_mask(bits: int) -> int:
    """Return a signed 64-bit mask that selects the leading ``bits`` bits."""
    return -1 << BITS - bits if bits else 0


def _link_by_stem(stems: DataFrame, stem_bits: int, radius: int) -> DataFrame:
    masks = flip_masks(range(BITS - stem_bits), math.ceil(radius / 2))
    find_edges = partial(_link_stem, BITS - stem_bits, masks, radius)
    return stems.groupBy("stem").applyInArrow(
        lambda group: find_edges(group), "fingerprint bigint, other bigint"
    )


def _link_stem(
    free_bits: int, masks: np.ndarray, radius: int, group: pa.Table
) -> pa.Table:
    """Enumerate one stem's variants and link colliding fingerprints. Returns fewer edges than input rows."""
    fingerprints = np.sort(group["fingerprint"].to_numpy()).view(np.uint64)
    centres = group["stem"].to_numpy().view(np.uint64) | fingerprints & np.uint64(
        (1 << free_bits) - 1
    )
    flips_left = math.ceil(radius / 2) - np.bitwise_count(centres ^ fingerprints)
    variants, source_ids = [], []
    for flips in np.unique(flips_left).tolist():
        indices = np.flatnonzero(flips_left == flips)
        ball_masks = masks[: hamming_ball_size(free_bits, flips)]
        variants.append((centres[indices, None] ^ ball_masks).ravel())
        source_ids.append(np.repeat(indices.astype(np.int32), len(ball_masks)))
    src, dst = _colliding_pairs(
        fingerprints, np.concatenate(variants), np.concatenate(source_ids)
    )
    within_radius = np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= radius
    roots = _find_component_roots(
        len(fingerprints), src[within_radius], dst[within_radius]
    )
    non_root = roots != np.arange(len(fingerprints))
    signed = fingerprints.view(np.int64)
    return pa.table({"fingerprint": signed[non_root], "other": signed[roots[non_root]]})


def _colliding_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking each fingerprint that shares a variant to the one nearest that variant.

    If two fingerprints that share a variant are within the radius, both are within the radius of the nearest one, so
    no other pairs are needed. A pair is also skipped if the variant is not on a shortest path between its
    fingerprints, since the pair also collides on a variant that is.
    """
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    collisions = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    variants = variants[collisions]
    source_ids = source_ids[collisions].astype(np.int64)
    distances = np.bitwise_count(variants ^ fingerprints[source_ids]).astype(np.int64)
    _, starts, sizes = np.unique(variants, return_index=True, return_counts=True)
    nearest_keys = np.repeat(
        np.minimum.reduceat(distances * len(fingerprints) + source_ids, starts), sizes
    )
    nearest_distances, nearest_ids = np.divmod(nearest_keys, len(fingerprints))
    is_shortest = (
        np.bitwise_count(fingerprints[nearest_ids] ^ fingerprints[source_ids])
        == nearest_distances + distances
    )
    return np.divmod(
        np.unique(
            nearest_ids[is_shortest] * len(fingerprints) + source_ids[is_shortest]
        ),
        len(fingerprints),
    )


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given the edges (``src``, ``dst``)."""
    roots = np.arange(node_count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
