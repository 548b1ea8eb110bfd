"""Feature engineering on numeric, string and ``array<double>`` columns."""
