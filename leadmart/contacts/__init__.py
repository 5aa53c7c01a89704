"""Current state, history, data quality checks and maintenance for the raw contact version log."""
