"""Exact evaluation metrics for classification, regression and ranking. Ratios with a zero denominator are 0."""
