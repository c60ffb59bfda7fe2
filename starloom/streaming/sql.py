"""DuckDB reference queries for the expected output of the streaming jobs once all rows have arrived."""

from starloom.functions.sql import REVENUE
from starloom.plans.load.sql import CALENDAR_FIELDS, WITH_LOAD
from starloom.plans.models.sql import SEASON, WITH_TREE
from starloom.plans.reports.sql import NAMED_LINES_CTE, WITH_RANKINGS

AC_ORDER_LINES = (
    f"{WITH_LOAD} SELECT * EXCLUDE (fault) FROM file_candidates WHERE fault IS NULL"
)

MATCHED_LINES = """
SELECT source, order_id, product_id, quantity, unit_price, customer_id, employee_id, order_date::DATE AS order_date,
       ship_date::DATE AS ship_date
FROM src_order_line JOIN src_order USING (source, order_id)
"""

# Excludes customer_sk, whose values depend on arrival order.
CUSTOMER_ARRIVALS = "SELECT source, customer_id, count(*) - 1 AS skipped_rows FROM src_customer GROUP BY ALL"

FACT_DATES = f"""
SELECT DISTINCT {CALENDAR_FIELDS}
FROM (SELECT unnest([order_date, shipping_date]) AS date_date FROM dw_order_details) WHERE date_date IS NOT NULL
"""

BEST_SELLING_NAMES = f"""{WITH_RANKINGS}
SELECT position, product_name, total_quantity FROM best_sellers WHERE period = 'all'
"""

CATEGORY_COUNTS = f"""WITH {NAMED_LINES_CTE}
SELECT order_year, product_category, count(*) AS line_count FROM named WHERE product_category IS NOT NULL GROUP BY ALL
"""

COMPANY_CUSTOMER_FEATURES = f"""
SELECT source, customer_id, count(DISTINCT order_date) AS amountoforders, {REVENUE} AS totalpurchaseamount
FROM dw_order_details WHERE customer_id IS NOT NULL GROUP BY ALL
"""

ORDER_PREDICTIONS = f"""{WITH_TREE}
SELECT o.source, o.order_id, o.season,
       coalesce(grandchild.predicted_code, child.predicted_code, root.predicted_code) AS predicted_code
FROM (SELECT source, order_id, {SEASON} AS season, 'root' AS start FROM src_order) o
LEFT JOIN nodes root ON root.node_path = o.start
LEFT JOIN nodes child ON child.node_path = if(o.season <= root.threshold, 'L', 'R')
LEFT JOIN nodes grandchild ON grandchild.node_path = child.node_path || if(o.season <= child.threshold, 'L', 'R')
"""
