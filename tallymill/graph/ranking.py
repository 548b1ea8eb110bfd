"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.graph.links import WeightedGraph

BASE_RANK = 0.15
DAMPING = 0.85


def compute_pagerank(links_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute ``page_rank`` per ``page``, initializing every page with outgoing links to rank 1.

    Links are deduplicated. Ranks are not normalized: the rank of dangling nodes is not redistributed, and pages
    with no incoming contributions are dropped.
    """
    graph = WeightedGraph(
        links_df.select("source", "target").distinct().withColumn("weight", lit(1))
    )
    initial_ranks_df = graph.degrees.select("page", lit(1.0).alias("value"))
    ranks_df = graph.propagate(
        initial_ranks_df,
        iterations,
        lambda incoming_sum: BASE_RANK + DAMPING * incoming_sum,
    )
    return ranks_df.withColumnRenamed("value", "page_rank")
