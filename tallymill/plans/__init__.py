"""Query execution helpers: shared scratch space, lineage truncation, parallelism and bounded collects."""
