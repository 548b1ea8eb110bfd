"""Power iteration clustering (Lin and Cohen, 2010)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, struct

from tallymill.graph.links import WeightedGraph
from tallymill.learning.clustering import assign_clusters, fit_kmeans
from tallymill.plans.lineage import checkpoint_with_metrics


def build_affinity_edges(links_df: DataFrame) -> DataFrame:
    """Build a symmetric edge list, summing the weights of all links between each pair of pages.

    Missing weights default to 1. Self-loops and links with non-positive weights carry no affinity and are dropped.
    """
    weighted_df = links_df.fillna({"weight": 1.0}).filter(
        (col("source") != col("target")) & (col("weight") > 0)
    )
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    symmetric_df = weighted_df.select(
        inline(array(struct("source", "target"), reverse_edge)), "weight"
    )
    return symmetric_df.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def cluster_pages(
    links_df: DataFrame, clusters: int = 2, iterations: int = 10
) -> DataFrame:
    """Return ``page``, ``cluster_no`` and ``embedding`` for every page with an affinity edge.

    Each page is initialized to its degree and repeatedly updated to the weighted mean of its neighbours. Values
    converge much faster within a well-connected cluster than between clusters, so k-means can separate them.
    The embedding is scaled to a mean of 1, and clusters are numbered in ascending centroid order.
    """
    graph = WeightedGraph(build_affinity_edges(links_df))
    degree = col("degree")
    # On undirected edges, averaging is equivalent to propagating value * degree and dividing by degree at the end.
    propagated_df = graph.propagate(
        graph.degrees.select("page", (degree * degree).alias("value")), iterations
    )
    smoothed_df = propagated_df.join(graph.degrees, "page").select(
        "page", (col("value") / degree).alias("value")
    )
    smoothed_df, metrics = checkpoint_with_metrics(smoothed_df, mean=avg("value"))
    embeddings_df = smoothed_df.select(
        "page", array(col("value") / metrics["mean"]).alias("features")
    )
    clustered_df = assign_clusters(
        embeddings_df, sorted(fit_kmeans(embeddings_df, clusters))
    )
    return clustered_df.select(
        "page", "cluster_no", col("features")[0].alias("embedding")
    )
