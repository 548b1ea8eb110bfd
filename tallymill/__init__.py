"""Aggregation, ranking, recommendation and machine learning jobs for Apache Spark."""

__version__ = "0.1.0"
