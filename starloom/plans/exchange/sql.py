"""DuckDB reference query for the row counts of an initial database load."""

from starloom.plans.load.sql import CUSTOMER_DIMENSION, LOAD_SUMMARY

# A SQL database ignores trailing spaces when it compares customer ids.
INSERTED_ROWS = f"""
SELECT table_name, inserted FROM ({LOAD_SUMMARY}) WHERE table_name <> 'customer'
UNION ALL
SELECT 'customer', count(DISTINCT (customer_source, rtrim(customer_id, ' '))) FROM ({CUSTOMER_DIMENSION})
"""
