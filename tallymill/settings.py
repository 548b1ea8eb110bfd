"""Tuning thresholds read from the Spark session config. They affect the execution strategy, not the semantics."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Setting("spark.tallymill.broadcastBytes", 64 << 20)

# Maximum rows per task for a single join key before the key is salted.
ROWS_PER_SALT = Setting("spark.tallymill.rowsPerLane", 200_000)

# Maximum ratings per matrix factorization task. An id that takes up a large share of this limit is split.
RATINGS_PER_TASK = Setting("spark.tallymill.ratingsPerTask", 1_000_000)

# Keyed tables up to this size are rewritten on every batch; larger ones accumulate deltas before compaction.
REWRITE_BYTES = Setting("spark.tallymill.rewriteBytes", 64 << 20)
