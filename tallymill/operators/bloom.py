"""A Bloom filter stored as a table of 64-bit words, with a bounded size regardless of the number of keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from tallymill.plans.lineage import checkpoint

WORDS, BITS_PER_KEY = 1 << 21, 3

# At this many keys, the false positive rate is about 50%.
CAPACITY = 32 * WORDS


def with_bloom_filter_flag(
    rows: DataFrame, members: DataFrame, key_hash: Column, name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging rows whose ``key_hash`` is in ``members``, plus a few false positives."""
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(WORDS))
    bit_offsets = (
        pmod(shiftright(key_hash, 6 * i), lit(64)).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    words = checkpoint(
        members.groupBy(word_index.alias("_word")).agg(
            bit_or(key_mask).alias("_filled")
        )
    )
    joined = rows.join(broadcast(words), word_index == col("_word"), "left")
    return joined.withColumn(
        name, zeroifnull("_filled").bitwiseAND(key_mask) == key_mask
    ).drop("_word", "_filled")
