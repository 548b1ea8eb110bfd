"""Skew-aware equi-joins that broadcast based on measured size and salt hot keys."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallymill.operators import bloom
from tallymill.plans.lineage import checkpoint_with_metrics
from tallymill.plans.parallelism import TASKS_PER_CORE, shuffle_partitions
from tallymill.settings import BROADCAST_BYTES, ROWS_PER_SALT

# Only this many of the hottest keys are salted, which bounds the size of their broadcast table. Any other key
# holds at most 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000

# More salts would increase replication of the other table without distributing the key any more evenly.
SALTS_PER_PARTITION = 4

_ADAPTIVE_SKEW_SETTINGS = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")


class LookupTable:
    """The smaller side of a join, checkpointed with size metrics.

    It is broadcast if it fits the broadcast threshold. Otherwise a shuffle join splits the other side's hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        load: str | None = None,
        **metrics: Column,
    ):
        """``load`` optionally names a column that holds the other side's row count for each key.

        Additional ``metrics`` are aggregates evaluated in the same pass and stored in ``measured``.
        """
        self.keys, self._load = list(keys), load
        self.rows, self.measured = checkpoint_with_metrics(
            rows,
            count=F.count("*"),
            size=F.sum(_estimate_size_bytes(struct(*rows.columns), rows.schema)),
            heaviest=F.max(load or lit(0)),
            **metrics,
        )
        self._broadcast_limit = BROADCAST_BYTES.get(rows.sparkSession)

    @classmethod
    def together(cls, tables: Sequence[LookupTable]) -> LookupTable:
        """Union lookup tables that have the same columns, without checkpointing again."""
        combined = tables[0].view(tables[0].keys, "*")
        combined.rows = reduce(DataFrame.unionByName, [table.rows for table in tables])
        combined.measured = {
            name: sum(table.measured[name] or 0 for table in tables)
            for name in ("count", "size")
        }
        return combined

    @property
    def count(self) -> int:
        return self.measured["count"]

    @property
    def is_small(self) -> bool:
        return (self.measured["size"] or 0) <= self._broadcast_limit

    def view(
        self, keys: Sequence[str], /, *columns: str, **aliases: str
    ) -> LookupTable:
        """Return a view that joins on ``keys`` and selects ``columns`` plus ``aliases`` given as new_name=old_name."""
        view = copy.copy(self)
        view.rows = self.rows.select(
            *columns, *[col(old).alias(new) for new, old in aliases.items()]
        )
        view.keys, view._load = list(keys), None
        return view

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table, assuming it has few rows per key. ``how`` is inner or a left join type."""
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        if self._load:
            return self.hot_keys().join(facts, self.rows, how)
        if _is_adaptive_skew_join_enabled(facts.sparkSession):
            return facts.join(self.rows.hint("merge"), self.keys, how)
        return HotKeys.find(facts, self.keys).join(facts, self.rows, how)

    def join_to_few(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``join_to``, for selective joins where ``facts`` is cheaper to scan twice than to shuffle.

        If this table is too large to broadcast, a Bloom filter on its keys lets most unmatched rows skip the shuffle.
        """
        if self.is_small or self.count > bloom.CAPACITY:
            return self.join_to(facts, how)
        flagged = bloom.with_bloom_filter_flag(
            facts, self.rows, _key_hash(self.rows, self.keys), "_may_match"
        )
        candidates, unmatched = (
            flagged.filter(col("_may_match") == flag).drop("_may_match")
            for flag in (True, False)
        )
        joined = self.join_to(candidates, how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )

    def expand(self, facts: DataFrame) -> DataFrame:
        """Inner-join ``facts`` when this table has many rows per key, balancing by each key's output row count."""
        if self.is_small:
            return self.join_to(
                facts.repartition(
                    facts.sparkSession.sparkContext.defaultParallelism, *facts.columns
                )
            )
        return HotKeys.of_join(facts, self.rows, self.keys).join(facts, self.rows)

    def hot_keys(self) -> HotKeys:
        """Find hot keys from the ``load`` column, without scanning the other side."""
        if (self.measured["heaviest"] or 0) <= ROWS_PER_SALT.get(
            self.rows.sparkSession
        ):
            return HotKeys(self.keys)
        return HotKeys.find(self.rows, self.keys, col(self._load))


class HotKeys:
    """The join keys with too many rows for one task, each with its number of salts.

    ``split`` salts the skewed table and ``replicate`` copies the other table's rows for every salt of their key,
    so joining the two on ``join_columns`` is equivalent to the unsalted join. Hot keys are tracked by hash: a
    collision only salts a key unnecessarily.
    """

    def __init__(
        self,
        keys: Sequence[str],
        key_hash: Column | None = None,
        salt_counts: DataFrame | None = None,
    ):
        self._key_hash = key_hash
        self._lanes = salt_counts
        self.join_columns = list(keys) if salt_counts is None else [*keys, "_lane"]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], load: Column | None = None
    ) -> HotKeys:
        """Find the hot keys in ``rows``, weighting each row by ``load`` (1 by default)."""
        spark = rows.sparkSession
        key_hash = _key_hash(rows, keys)
        hot_keys = (
            rows.groupBy(key_hash.alias("_hot_hash"))
            .agg(
                ceil(
                    F.sum(lit(1) if load is None else load) / ROWS_PER_SALT.get(spark)
                ).alias("_lanes")
            )
            .filter(col("_lanes") > 1)
            .orderBy(desc("_lanes"), "_hot_hash")
            .limit(MAX_HOT_KEYS)
            .withColumn(
                "_lanes",
                least("_lanes", lit(SALTS_PER_PARTITION * shuffle_partitions(spark))),
            )
        )
        salt_counts, metrics = checkpoint_with_metrics(hot_keys, count=F.count("*"))
        return cls(keys, key_hash, salt_counts) if metrics["count"] else cls(keys)

    @classmethod
    def of_join(
        cls, facts: DataFrame, other: DataFrame, keys: Sequence[str]
    ) -> HotKeys:
        """Find the keys whose join output is too large for one task."""
        counts = (
            facts.groupBy(*keys)
            .count()
            .join(other.groupBy(*keys).agg(F.count("*").alias("partners")), list(keys))
        )
        return cls.find(counts, keys, col("count").cast("double") * col("partners"))

    def join(self, facts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Sort-merge join the two tables, salting the hot keys of ``facts``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the replicated rows more than once"
            )
        return (
            self.split(facts)
            .join(self.replicate(other).hint("merge"), self.join_columns, how)
            .drop("_lane")
        )

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt each row by hashing its content and partition ID, so that task retries assign the same salt.

        Including the partition ID also spreads out exact duplicates.
        """
        hashable_cols = [
            field.name for field in rows.schema if _is_hashable(field.dataType)
        ]
        return self._with_lane(
            rows, pmod(xxhash64(*hashable_cols, spark_partition_id()), col("_lanes"))
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._with_lane(rows, explode(sequence(lit(0), col("_lanes") - 1)))

    def _with_lane(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._lanes is None:
            return rows
        joined = rows.join(
            broadcast(self._lanes), self._key_hash == col("_hot_hash"), "left"
        )
        return joined.fillna({"_lanes": 1}).select(*rows.columns, salt.alias("_lane"))


class RepeatedJoin:
    """A large table that is joined to a different table in each iteration of an algorithm.

    It is salted, partitioned and sorted once and cached for the ``with`` block, so each iteration shuffles only
    the other table.
    """

    def __init__(self, facts: DataFrame, hot_keys: HotKeys, tasks: int):
        spark = facts.sparkSession
        keys = hot_keys.join_columns
        # Matching the session's shuffle partition count avoids reshuffling a table that was just aggregated.
        self._usual = shuffle_partitions(spark)
        use_default = (
            tasks
            <= self._usual
            <= TASKS_PER_CORE * max(tasks, spark.sparkContext.defaultParallelism)
        )
        self._hot, self._tasks = hot_keys, self._usual if use_default else tasks
        self._arranged = (
            hot_keys.split(facts)
            .repartition(self._tasks, *keys)
            .sortWithinPartitions(*keys)
        )

    def __enter__(self) -> RepeatedJoin:
        # Spark uses a cached table's partitioning and sort order only once the cache is materialised.
        self._arranged.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._arranged.unpersist()

    def rows(self) -> DataFrame:
        return self._arranged.drop("_lane")

    def join(self, other: DataFrame) -> DataFrame:
        other = self._hot.replicate(other)
        keys = self._hot.join_columns
        if self._tasks != self._usual:
            other = other.repartition(self._tasks, *keys)
        return self._arranged.join(other.hint("merge"), keys).drop("_lane")


def _is_adaptive_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE is configured to split every skewed join, which avoids an extra pass to find hot keys."""
    return all(
        spark.conf.get(f"spark.sql.adaptive.{name}") == "true"
        for name in _ADAPTIVE_SKEW_SETTINGS
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``rows``, because equal values of different types hash differently."""
    return xxhash64(*[col(key).try_cast(dict(rows.dtypes)[key]) for key in keys])


def _is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash this type. Maps and variants are rejected at any nesting depth."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the memory used by a value in a broadcast row, in bytes."""
    slot_size = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return reduce(
            add,
            [
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ],
            slot_size,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        array_size = aggregate(
            value,
            slot_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return slot_size + coalesce(array_size, lit(0))
    return slot_size
