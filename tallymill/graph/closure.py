"""Transitive closure by path doubling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallymill.operators.joins import LookupTable

PAIR_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class TransitiveClosure:
    """Reachable pairs and their ``count``. ``paths`` has ``source``, ``target`` and shortest-path ``hops``."""

    paths: DataFrame
    count: int


def compute_transitive_closure(links_df: DataFrame) -> TransitiveClosure:
    """Find every ordered pair of pages connected by a path of one or more links.

    Once all pairs up to ``max_hops`` apart are known, any new shortest path up to twice as long consists of a path
    of exactly ``max_hops`` followed by a known one. Extending only that frontier makes the iteration count
    logarithmic in the graph diameter and avoids joining all paths into a hub with all paths out of it. Each
    iteration materializes only the new pairs.
    """
    max_hops, path_batches = 1, []
    new_paths_df = (
        links_df.select("source", "target").distinct().withColumn("hops", lit(1))
    )
    while True:
        is_frontier = col("hops") == max_hops
        path_batches.append(
            LookupTable(new_paths_df, ["source"], frontier=count_if(is_frontier))
        )
        known_paths = LookupTable.together(path_batches)
        if not path_batches[-1].measured["frontier"]:
            return TransitiveClosure(known_paths.rows, known_paths.count)
        frontier_df = (
            path_batches[-1]
            .rows.filter(is_frontier)
            .select("source", col("target").alias("via"))
        )
        extended_df = known_paths.view(["via"], "target", "hops", via="source").expand(
            frontier_df
        )
        candidates_df = extended_df.groupBy(*PAIR_COLUMNS).agg(
            (F.min("hops") + max_hops).alias("hops")
        )
        new_paths_df = candidates_df.join(known_paths.rows, PAIR_COLUMNS, "left_anti")
        max_hops *= 2
