"""Data corrections and summary tables that the insert-only load does not handle."""
