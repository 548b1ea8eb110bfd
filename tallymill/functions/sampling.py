"""Deterministic sampling based on a hash of the row key.

``rand`` and ``randomSplit`` depend on partitioning and row order, so a retried task could move a row from
the test set to the training set. Hashing the key keeps the assignment stable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 11
_MANTISSA_BITS = 53


def deterministic_uniform(key_col: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform value in [0, 1), independent across keys and seeds."""
    return shiftrightunsigned(
        xxhash64(lit(seed), key_col), 64 - _MANTISSA_BITS
    ) / float(1 << _MANTISSA_BITS)


def is_sampled(key_col: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that selects each key with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, got {fraction}")
    return deterministic_uniform(key_col, seed) < fraction
