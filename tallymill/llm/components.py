"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint_with_metrics


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    In each iteration, every node picks its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent, and every other edge is redirected to the parents of its endpoints. The edge count never grows,
    path lengths halve, and no task has to collect a node's adjacency list.
    """
    edges, changed_count = _materialize_edges(
        edge_list, *map(col, edge_list.columns), moved=lit(True)
    )
    while changed_count:
        parents = LookupTable(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), ["node"]
        )
        joined = parents.view(["lower"], lower="node", above="parent").join_to(
            parents.join_to(edges), "left"
        )
        is_parent_edge = col("lower") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges, changed_count = _materialize_edges(
            joined,
            src,
            coalesce("above", "lower"),
            moved=~is_parent_edge | isnotnull("above"),
        )
    return edges.select("node", col("lower").alias("root"))


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> tuple[DataFrame, int]:
    """Checkpoint the distinct edges, directed from larger to smaller node, and return them with the number changed."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    edges = df.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    checkpointed, metrics = checkpoint_with_metrics(edges, moved=count_if("moved"))
    return checkpointed.drop("moved"), metrics["moved"]
