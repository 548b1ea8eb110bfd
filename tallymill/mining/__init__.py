"""Market basket analysis: frequent itemsets, association rules and sequential patterns."""
