"""Chi-square feature selection."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, when

from tallymill.functions.vectors import total
from tallymill.plans.bounded import collect_at_most

MAX_LABELS = 1_000
MAX_FEATURES = 1_000_000

# Floating-point sums vary with summation order, so statistics equal to this many digits are treated as ties.
SIGNIFICANT_DIGITS = 11


def chi_square_tests(df: DataFrame, label_col: str) -> list[Row]:
    """Run Pearson's chi-square test of independence between each feature and the label.

    Each result has ``feature_no``, ``statistic`` and ``freedom`` (degrees of freedom). Every distinct feature
    value is a category. The contingency tables stay distributed, so unlike MLlib's test this one accepts
    continuous features of any cardinality.
    """
    label_counts = collect_at_most(df.groupBy(label_col).count(), MAX_LABELS, "labels")
    if not label_counts:
        return []
    row_count = sum(count for _, count in label_counts)
    cell_terms = []
    for label, count in label_counts:
        expected = F.count("*") * float(count) / row_count
        residual = count_if(col(label_col) == label) - expected
        cell_terms.append(residual * residual / expected)
    dof = (F.count("*") - 1) * (len(label_counts) - 1)
    results_df = (
        df.select(label_col, posexplode("features").alias("feature_no", "category"))
        .groupBy("feature_no", "category")
        .agg(total(cell_terms).alias("part"))
        .groupBy("feature_no")
        .agg(
            when(dof > 0, F.sum("part")).otherwise(0.0).alias("statistic"),
            dof.alias("freedom"),
        )
    )
    return sorted(collect_at_most(results_df, MAX_FEATURES, "features"))


def select_top_features(test_results: list[Row], k: int) -> list[int]:
    """Return the indices of the ``k`` features with the largest statistics, breaking ties by lowest index."""
    ranked = sorted(
        test_results,
        key=lambda row: (
            -float(f"{row.statistic:.{SIGNIFICANT_DIGITS}g}"),
            row.feature_no,
        ),
    )
    return sorted(row.feature_no for row in ranked[:k])
