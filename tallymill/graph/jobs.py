"""Graph jobs for the page links table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.graph.closure import compute_transitive_closure
from tallymill.graph.clustering import cluster_pages
from tallymill.graph.links import parse_links
from tallymill.graph.ranking import compute_pagerank
from tallymill.plans.parallelism import repartition_small_input
from tallymill.sources.tables import read_table

log = logging.getLogger(__name__)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of PageRank on the link graph."""
    return compute_pagerank(_read_links(spark, data_dir), iterations=10)


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of pages where the target is reachable from the source."""
    closure = compute_transitive_closure(_read_links(spark, data_dir))
    log.info("%d pairs of pages are connected", closure.count)
    return closure.paths.select(
        col("source").alias("source_page"), col("target").alias("target_page")
    )


def power_iteration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pages of the weighted link graph into two clusters using ten power iterations."""
    return cluster_pages(_read_links(spark, data_dir), clusters=2, iterations=10)


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_links(
        repartition_small_input(read_table(spark, data_dir, "link_lines"))
    )
