"""Link parsing and iterative value propagation along weighted edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import parse_double
from tallymill.functions.text import split_on_whitespace
from tallymill.operators.joins import LookupTable, RepeatedJoin
from tallymill.plans.lineage import checkpoint
from tallymill.plans.parallelism import tasks_for

STEPS_PER_CHECKPOINT = 5
MIN_EDGES_PER_TASK = 10_000
MAX_EDGES_PER_TASK = 5_000_000


def parse_links(lines_df: DataFrame) -> DataFrame:
    """Parse lines with at least two fields into ``source``, ``target`` and ``weight`` (null if missing or invalid)."""
    return (
        lines_df.select(eval_once(split_on_whitespace(col("line"))).alias("fields"))
        .filter(size("fields") >= 2)
        .select(
            get("fields", 0).alias("source"),
            get("fields", 1).alias("target"),
            parse_double(get("fields", 2)).alias("weight"),
        )
    )


class WeightedGraph:
    """A graph of distinct edges (``source``, ``target``, positive ``weight``), prepared for random walk iterations.

    ``degrees`` contains each ``page`` that has outgoing edges, with its weighted out-degree as ``degree``.
    """

    def __init__(self, edges: DataFrame):
        edges = checkpoint(edges.withColumnRenamed("source", "page"))
        degrees_df = edges.groupBy("page").agg(
            F.sum("weight").alias("degree"), count("*").alias("edges")
        )
        degree_lookup = LookupTable(
            degrees_df, ["page"], load="edges", edges=F.sum("edges")
        )
        transitions_df = degree_lookup.join_to(edges).select(
            "page", "target", (col("weight") / col("degree")).alias("share")
        )
        self.degrees = degree_lookup.rows.drop("edges")
        num_tasks = tasks_for(
            edges.sparkSession,
            degree_lookup.measured["edges"] or 0,
            MIN_EDGES_PER_TASK,
            MAX_EDGES_PER_TASK,
        )
        self._shares = RepeatedJoin(transitions_df, degree_lookup.hot_keys(), num_tasks)

    def propagate(
        self,
        values_df: DataFrame,
        iterations: int,
        update_fn: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Iteratively distribute the ``value`` of each ``page`` to its targets in proportion to edge weight.

        A page's next value is the sum of its incoming contributions, passed through ``update_fn`` if given. Pages
        with no contributions are dropped. To handle skew, high-degree sources are split across tasks, and sums for
        high-degree targets are partially aggregated before the shuffle.
        """
        if iterations < 0:
            raise ValueError(
                f"the number of iterations cannot be negative, got {iterations}"
            )
        incoming_sum = F.sum(col("value") * col("share"))
        with self._shares as transitions:
            for iteration in range(1, iterations + 1):
                values_df = (
                    transitions.join(values_df)
                    .groupBy(col("target").alias("page"))
                    .agg(
                        (update_fn(incoming_sum) if update_fn else incoming_sum).alias(
                            "value"
                        )
                    )
                )
                if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                    values_df = checkpoint(values_df)
        return values_df
