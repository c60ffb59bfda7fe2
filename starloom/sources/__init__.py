"""I/O for extracts, CSV files, databases, warehouse tables and scratch storage."""
