"""Data import and export: CSV exports, the companies' source databases and a warehouse database."""
