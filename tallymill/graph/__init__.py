"""Ranking, reachability and clustering on a link graph stored as an edge list."""
