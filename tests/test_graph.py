"""Tests for the graph jobs, using graphs with known results."""

from itertools import combinations

import numpy as np
import pytest

from tallymill.graph import jobs
from tallymill.graph.closure import compute_transitive_closure
from tallymill.graph.clustering import cluster_pages
from tallymill.graph.ranking import compute_pagerank
from tallymill.plans.bounded import create_local_dataframe
from tests.support import collect_column_arrays, collect_sorted_rows

SCHEMA = "source int, target int, weight double"


def test_star_graph_pagerank_matches_recurrence_across_checkpoints(spark, as_if_large):
    spokes = range(1, 21)
    edges = create_local_dataframe(
        spark,
        [edge for spoke in spokes for edge in [(0, spoke, None), (spoke, 0, None)]],
        SCHEMA,
    )
    hub_rank = spoke_rank = 1.0
    for _ in range(12):
        hub_rank, spoke_rank = (
            0.15 + 0.85 * 20 * spoke_rank,
            0.15 + 0.85 * hub_rank / 20,
        )
    assert dict(
        collect_sorted_rows(compute_pagerank(edges, iterations=12))
    ) == pytest.approx({0: hub_rank, **dict.fromkeys(spokes, spoke_rank)})


def test_transitive_closure_of_long_chain_returns_all_pairs_with_distances(spark):
    closure = compute_transitive_closure(
        create_local_dataframe(
            spark, [(page, page + 1, None) for page in range(32)], SCHEMA
        )
    )
    assert collect_sorted_rows(closure.paths) == [
        (source, target, target - source)
        for source, target in combinations(range(33), 2)
    ]
    assert closure.count == 33 * 32 // 2


def test_power_iteration_separates_two_weakly_linked_cliques(spark):
    edges = [
        (*pair, 1.0)
        for clique in (range(4), range(4, 10))
        for pair in combinations(clique, 2)
    ] + [(3, 4, 0.1)]
    ignored_edges = [(0, 0, 9.0), (1, 8, -2.0), (11, 12, 0.0)]
    result = collect_column_arrays(
        cluster_pages(
            create_local_dataframe(
                spark, [(1, 0, None), *edges, *ignored_edges], SCHEMA
            )
        ),
        "page",
    )
    weights = np.zeros((10, 10))
    for source, target, weight in [(1, 0, 1.0), *edges]:
        weights[[source, target], [target, source]] += weight
    degrees = weights.sum(axis=1)
    embedding = np.linalg.matrix_power(weights / degrees[:, None], 10) @ degrees
    assert result["embedding"] == pytest.approx(embedding / embedding.mean())
    assert list(result["cluster_no"]) == [0] * 4 + [1] * 6


def test_power_iteration_job_splits_embedding_into_two_contiguous_clusters(
    spark, data_dir
):
    result = collect_column_arrays(
        jobs.power_iteration_clusters(spark, data_dir), "embedding"
    )
    assert len(set(result["page"])) == len(result["page"])
    assert list(result["cluster_no"]) == sorted(result["cluster_no"])
    assert 0.05 < result["cluster_no"].mean() < 0.95
