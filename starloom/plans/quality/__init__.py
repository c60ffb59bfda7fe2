"""Data quality checks on the extracts before a load and on the warehouse after it."""
