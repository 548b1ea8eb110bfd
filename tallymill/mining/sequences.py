"""Sequential pattern mining over purchases, extending patterns one product at a time (SPAM; Ayres et al., 2002).

MLlib's PrefixSpan needs each shopper's whole history in one row, which fails for a shared till account with a
third of all baskets. Here a history is split into *blocks* of consecutive baskets, each with one bitmask per
frequent product. A *match* is a block, a pattern, and the mask of the baskets at which the pattern can end. A
*projection* is a block, a pattern, and the mask of the baskets that may supply its next product.

Only a *candidate* product, one whose basket count reaches the minimum support count, can be frequent. Baskets are
pruned to the candidates and dictionary-encoded before they are shuffled. The number of candidates depends on the
purchases per shopper and on the minimum support, not on the number of shoppers.

An extension is counted only if it was also frequent for the pattern's parent. Each pattern stores those products
in two 64-bit Bloom filters, one for itemset extensions (same basket) and one for sequence extensions (later basket).

Nearly every history fits in one block, in which case only the pattern counts are shuffled. Only longer histories
need a join, to propagate the position where a pattern first ends to their later blocks.
"""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallymill.functions.generators import eval_once
from tallymill.mining.baskets import (
    MAX_BASKETS_PER_TASK,
    MIN_BASKETS_PER_TASK,
    min_support_count,
)
from tallymill.operators.joins import HotKeys, LookupTable
from tallymill.operators.ordering import with_row_number
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics
from tallymill.plans.parallelism import tasks_for

BASKET_ORDER = ("shopper_id", "bought_at", "basket_id")

# Maximum size of the product dictionary, which is broadcast and scanned for each purchase.
MAX_CODES = 1_000

# One bit per basket, leaving the sign bit of a bigint free.
BLOCK_SIZE = 63
BLOCK_COLUMNS = ("shopper_id", "start", "products", "masks")

# A pattern extends its parent by one product, which is added to the last basket or starts a new one.
EXTENSION_COLUMNS = ("parent", "product", "starts_basket")
BLOOM_FILTER_COLUMNS = ("same_sieve", "later_sieve")


def mine_sequences(
    baskets: DataFrame, min_support: float, max_products: int
) -> DataFrame:
    """Find patterns of up to ``max_products`` products supported by at least a ``min_support`` fraction of shoppers.

    A shopper supports a pattern if its itemsets occur in order in different baskets; gaps are allowed.
    Baskets without ``products``, ``shopper_id`` or ``bought_at`` are skipped. Returns ``pattern_text`` (such as
    'bread milk > tea'), ``total_products`` and the number of ``shoppers``.
    """
    if max_products < 1:
        raise ValueError(
            f"a pattern has at least one product, got a limit of {max_products}"
        )
    valid_baskets = baskets.dropna(subset=["shopper_id", "bought_at"]).filter(
        size("products") > 0
    )
    min_count, candidates = _find_candidate_products(valid_baskets, min_support)
    encoded, names = _encode_products(valid_baskets, candidates)
    ordered, num_baskets = with_row_number(encoded, BASKET_ORDER, "position")
    histories = ordered.groupBy("shopper_id").agg(
        F.min("position").alias("first"), count("*").alias("baskets")
    )
    shoppers = LookupTable(histories, ["shopper_id"], load="baskets")

    products = _find_frequent_products(ordered, names, min_count)
    tasks = tasks_for(
        baskets.sparkSession, num_baskets, MIN_BASKETS_PER_TASK, MAX_BASKETS_PER_TASK
    )
    blocks = checkpoint(_to_blocks(shoppers.join_to(ordered), products, tasks))
    matchers = [_SingleBlockHistories(blocks.filter(~col("is_long")))]
    if (shoppers.measured["heaviest"] or 0) > BLOCK_SIZE:
        matchers.append(_MultiBlockHistories(blocks.filter(col("is_long"))))

    levels = [products]
    while levels[-1].count and len(levels) < max_products:
        extensions = reduce(
            DataFrame.unionByName,
            [matcher.next_steps(levels[-1]) for matcher in matchers],
        )
        levels.append(
            _find_frequent_patterns(extensions, min_count, levels[-1], products)
        )
    level_dfs = [
        level.rows.select(
            "pattern_text", lit(length).alias("total_products"), "shoppers"
        )
        for length, level in enumerate(levels, 1)
    ]
    return reduce(DataFrame.unionByName, level_dfs)


class _Histories(ABC):
    """Matches frequent patterns against the blocks of a subset of shoppers, level by level."""

    def __init__(self, blocks: DataFrame):
        self._blocks = blocks.select(*BLOCK_COLUMNS)
        self._openings: DataFrame | None = None

    def next_steps(self, patterns: LookupTable) -> DataFrame:
        """Return one row of ``EXTENSION_COLUMNS`` per shopper and extension of ``patterns``.

        Calls are stateful: ``patterns`` must be the level after the one passed to the previous call.
        """
        self._openings = self._open(self._match(patterns)).filter(
            (col("open") != 0) & (col("sieve") != 0)
        )
        candidates = self._openings.select(
            "*", posexplode("products").alias("slot", "product")
        )
        overlaps = col("open").bitwiseAND(col("masks")[col("slot")]) != 0
        in_filter = col("sieve").bitwiseAND(_bloom_filter_bit()) != 0
        return self._once_per_shopper(
            candidates.filter(in_filter & overlaps & (col("product") > col("above")))
        )

    def _match(self, patterns: LookupTable) -> DataFrame:
        if self._openings is None:
            exploded = self._blocks.select(
                "*", posexplode("products").alias("slot", "product")
            )
            match_all_filters = dict.fromkeys(
                BLOOM_FILTER_COLUMNS, lit(-1).cast("bigint")
            )
            match_columns = {
                "pattern": col("product"),
                "mask": col("masks")[col("slot")],
            }
            return exploded.withColumns({**match_columns, **match_all_filters})
        children = patterns.view(
            ["parent", "starts_basket"],
            "pattern",
            *EXTENSION_COLUMNS,
            *BLOOM_FILTER_COLUMNS,
        ).join_to(self._openings)
        product_mask = get(
            "masks", (array_position("products", col("product")) - 1).cast("int")
        )
        return children.withColumn("mask", col("open").bitwiseAND(product_mask)).filter(
            col("mask") != 0
        )

    @abstractmethod
    def _open(self, matches: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _once_per_shopper(self, extensions: DataFrame) -> DataFrame: ...


class _SingleBlockHistories(_Histories):
    """Shopper histories that fit in one block."""

    def _open(self, matches: DataFrame) -> DataFrame:
        projections = array(
            struct(*_itemset_extension()),
            struct(*_sequence_extension(_first_match_end())),
        )
        return matches.select(*BLOCK_COLUMNS, inline(projections))

    def _once_per_shopper(self, extensions: DataFrame) -> DataFrame:
        return extensions.select(*EXTENSION_COLUMNS)


class _MultiBlockHistories(_Histories):
    """Shopper histories that span several blocks, possibly in different partitions."""

    def __init__(self, blocks: DataFrame):
        super().__init__(blocks)
        self._hot = HotKeys.find(
            self._blocks, ["shopper_id"], load=size("masks") * BLOCK_SIZE
        )

    def _open(self, matches: DataFrame) -> DataFrame:
        matches = checkpoint(
            matches.select(
                *BLOCK_COLUMNS, "pattern", "product", "mask", *BLOOM_FILTER_COLUMNS
            )
        )
        ends = matches.groupBy("shopper_id", "pattern", "later_sieve").agg(
            F.min(_first_match_end()).alias("end")
        )
        suffixes = self._hot.join(self._blocks, ends).select(
            *BLOCK_COLUMNS, *_sequence_extension(col("end"))
        )
        return matches.select(*BLOCK_COLUMNS, *_itemset_extension()).unionByName(
            suffixes
        )

    def _once_per_shopper(self, extensions: DataFrame) -> DataFrame:
        return (
            extensions.select("shopper_id", *EXTENSION_COLUMNS)
            .distinct()
            .drop("shopper_id")
        )


def _find_candidate_products(
    baskets: DataFrame, min_support: float
) -> tuple[int, DataFrame]:
    """Return the minimum support count and the ``pattern_text`` of products in at least that many baskets."""
    keys = ["shopper_id", "pattern_text"]
    purchases = baskets.select("shopper_id", explode("products").alias("pattern_text"))
    counts = purchases.groupingSets([[key] for key in keys], *keys).count()
    counts, metrics = checkpoint_with_metrics(counts, shoppers=count("shopper_id"))
    min_count = min_support_count(min_support, metrics["shoppers"])
    return min_count, counts.filter(
        col("shopper_id").isNull() & (col("count") >= min_count)
    ).select("pattern_text")


def _encode_products(
    baskets: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, LookupTable]:
    """Dictionary-encode the candidate products in each basket and drop the others.

    Also returns a lookup from ``code`` to ``pattern_text``. With more than ``MAX_CODES`` candidates, the baskets
    are returned unchanged and each product's name serves as its code.
    """
    if candidates.count() > MAX_CODES:
        return baskets, LookupTable(
            candidates.withColumn("code", col("pattern_text")), ["code"]
        )

    def encode(name: Column) -> Column:
        return array_position("names", name).cast("smallint")

    dictionary = broadcast(
        candidates.agg(sort_array(collect_list("pattern_text")).alias("names"))
    )
    codes = sort_array(
        array_remove(transform("products", encode), lit(0).cast("smallint"))
    )
    encoded = baskets.crossJoin(dictionary).select(
        *BASKET_ORDER, eval_once(codes).alias("products")
    )
    names = candidates.crossJoin(dictionary).select(
        "pattern_text", encode(col("pattern_text")).alias("code")
    )
    # Gaps are allowed, so dropping empty baskets does not affect any pattern.
    non_empty = encoded.filter(size("products") > 0)
    # Checkpoint because the downstream sort reads its input twice.
    return checkpoint(non_empty), LookupTable(names, ["code"])


def _find_frequent_products(
    baskets: DataFrame, names: LookupTable, min_count: int
) -> LookupTable:
    """Find the frequent single-product patterns. Their IDs increase in name order and also serve as product IDs."""
    purchases = baskets.withColumn("code", explode("products"))
    counts = purchases.groupBy("code").agg(
        count_distinct("shopper_id").alias("shoppers")
    )
    frequent = names.join_to(
        counts.filter(col("shoppers") >= min_count), "left"
    ).orderBy("pattern_text")
    return LookupTable(
        frequent.withColumn("pattern", monotonically_increasing_id()), ["code"]
    )


def _find_frequent_patterns(
    df: DataFrame, min_count: int, parents: LookupTable, products: LookupTable
) -> LookupTable:
    frequent = (
        df.groupBy(*EXTENSION_COLUMNS)
        .agg(count("*").alias("shoppers"))
        .filter(col("shoppers") >= min_count)
    )
    frequent = parents.view(
        ["parent"], parent="pattern", parent_text="pattern_text"
    ).join_to(frequent)
    frequent = products.view(
        ["product"], product="pattern", product_text="pattern_text"
    ).join_to(frequent)
    text = concat(
        "parent_text", when(col("starts_basket"), " > ").otherwise(" "), "product_text"
    )
    starts_basket = col("starts_basket")
    parent_window = Window.partitionBy("parent")
    sequence_bits, itemset_bits = (
        zeroifnull(bit_or(when(condition, _bloom_filter_bit())).over(parent_window))
        for condition in (starts_basket, ~starts_basket)
    )
    bloom_filters = when(starts_basket, sequence_bits).otherwise(itemset_bits).alias(
        "same_sieve"
    ), sequence_bits.alias("later_sieve")
    patterns = frequent.select(
        *EXTENSION_COLUMNS, "shoppers", text.alias("pattern_text"), *bloom_filters
    )
    return LookupTable(
        patterns.withColumn("pattern", monotonically_increasing_id()), ["pattern"]
    )


def _to_blocks(baskets: DataFrame, products: LookupTable, tasks: int) -> DataFrame:
    basket_index = col("position") - col("first")
    bit = basket_index % BLOCK_SIZE
    is_long = col("baskets") > BLOCK_SIZE
    block_keys = ["shopper_id", "start", "is_long"]
    indexed = baskets.withColumns(
        {"start": basket_index - bit, "is_long": is_long, "bit": bit}
    )
    # Use a fixed partition count because blocks are small but expensive to process.
    purchases = indexed.repartition(tasks, "shopper_id", "start").withColumn(
        "code", explode("products")
    )
    return (
        products.join_to(purchases)
        .groupBy(*block_keys, "pattern")
        .agg(bit_or(_shift_left(1, col("bit"))).alias("mask"))
        .groupBy(*block_keys)
        .agg(collect_list(struct("pattern", "mask")).alias("held"))
        .select(
            *block_keys,
            col("held.pattern").alias("products"),
            col("held.mask").alias("masks"),
        )
    )


def _itemset_extension() -> list[Column]:
    """Build the same-basket projection columns. Itemsets are sorted, so only a greater product ID can be added."""
    return _extension_columns(False, col("mask"), above=col("product"))


def _sequence_extension(end: Column) -> list[Column]:
    skipped_bits = least(greatest(end + 1 - col("start"), lit(0)), lit(BLOCK_SIZE))
    return _extension_columns(
        True, _shift_left(-1, skipped_bits), above=lit(-1).cast("bigint")
    )


def _extension_columns(
    starts_basket: bool, basket_mask: Column, above: Column
) -> list[Column]:
    columns = {
        "parent": col("pattern"),
        "starts_basket": lit(starts_basket),
        "open": basket_mask,
        "above": above,
    }
    return [
        *(value.alias(name) for name, value in columns.items()),
        col(BLOOM_FILTER_COLUMNS[starts_basket]).alias("sieve"),
    ]


def _bloom_filter_bit() -> Column:
    return _shift_left(1, F.hash("product").bitwiseAND(63))


def _first_match_end() -> Column:
    mask = col("mask")
    return col("start") + bit_count(bitwise_not(mask).bitwiseAND(mask - 1))


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("bigint"), num_bits.cast("int"))
