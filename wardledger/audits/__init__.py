"""Data quality checks for source data and charges that would make the reports incorrect."""
