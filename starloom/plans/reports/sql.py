"""DuckDB SQL equivalents of the reports, computed directly from the order lines."""

from starloom.functions.sql import REVENUE
from starloom.plans.load.sql import WITH_LOAD

_TOTAL_QUANTITY = "coalesce(sum(product_quantity), 0)::BIGINT"

# Facts enriched with order year, product name and product category.
NAMED_LINES_CTE = """named AS (
    SELECT f.*, year(order_date)::INTEGER AS order_year, p.product_name, p.product_category
    FROM dw_order_details f LEFT JOIN dw_product p ON p.product_sk = f.product_sk
)"""

_RANKING_CTES = """totalled AS (
    SELECT *, CASE WHEN product_productid IS NOT NULL
                   THEN coalesce(sum(product_quantity) OVER (PARTITION BY product_productid), 0)::BIGINT
              END AS total_quantity
    FROM named
), lines AS (
    SELECT *, (total_quantity::DECIMAL(18, 0) * product_listprice)::DECIMAL(38, 4) AS total_winst FROM totalled
), period_lines AS (
    SELECT *, unnest(['all', order_year::VARCHAR]) AS period FROM lines
), best_sellers AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY total_quantity DESC NULLS LAST, product_name)::INTEGER
                  AS position
    FROM (SELECT * FROM period_lines
          QUALIFY row_number() OVER (
              PARTITION BY period, product_name
              ORDER BY total_quantity DESC NULLS LAST, order_id, product_sk, product_listprice, order_details_sk) = 1)
    QUALIFY position <= 10
), slices AS (
    SELECT *, line_count / sum(line_count) OVER (PARTITION BY period) AS share
    FROM (SELECT period, product_category, count(*) AS line_count,
                 row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, product_category)::INTEGER AS position
          FROM period_lines WHERE product_category IS NOT NULL
          GROUP BY period, product_category QUALIFY position <= 10)
)"""

WITH_RANKINGS = f"WITH {NAMED_LINES_CTE}, {_RANKING_CTES}"

SALES_LINES = f"""{WITH_RANKINGS}
SELECT order_details_sk, order_id, product_name, product_category, total_quantity, total_winst, order_year FROM lines
"""

TOP_PRODUCTS = f"""{WITH_RANKINGS}
SELECT position, product_name, product_category, order_id, total_quantity, total_winst, order_year
FROM best_sellers WHERE period = 'all'
"""

TOP_PRODUCTS_SORTED = f"""{WITH_RANKINGS}
SELECT sort_by,
       row_number() OVER (
           PARTITION BY sort_by
           ORDER BY CASE sort_by WHEN 'quantity' THEN total_quantity WHEN 'winst' THEN total_winst END, b.position
       )::INTEGER AS position,
       product_name, total_quantity, total_winst
FROM (SELECT *, unnest(['quantity', 'winst', 'none']) AS sort_by FROM best_sellers WHERE period = 'all') b
"""

TOP_PRODUCTS_BY_YEAR = f"""{WITH_RANKINGS}
SELECT order_year, position, product_name, product_category, order_id, total_quantity, total_winst
FROM best_sellers WHERE period <> 'all'
"""

TOP_CATEGORIES = f"""{WITH_RANKINGS}
SELECT position, product_category, line_count, share FROM slices WHERE period = 'all'
"""

TOP_CATEGORIES_BY_YEAR = f"""{WITH_RANKINGS}
SELECT try_cast(period AS INTEGER) AS order_year, position, product_category, line_count, share
FROM slices WHERE period <> 'all'
"""

DASHBOARD_VIEWS = f"""{WITH_RANKINGS}
SELECT 'products' AS view_name, period, position, product_name AS label, total_quantity AS measure, total_winst
FROM best_sellers
UNION ALL
SELECT 'categories', period, position, product_category, line_count, NULL FROM slices
"""

PRODUCT_YEAR_SERIES = f"""{WITH_RANKINGS}
SELECT product_name, order_year, count(*) AS line_count,
       coalesce(sum(total_quantity), 0)::DECIMAL(38, 0) AS stacked_quantity, {_TOTAL_QUANTITY} AS year_quantity
FROM lines GROUP BY ALL
"""

TOP_PRODUCTS_OF_EXTRACTS = f"""{WITH_LOAD}, named AS (
    SELECT l.*, 0 AS order_details_sk, year(order_date) AS order_year, product_sk, product_name, product_category
    FROM loaded_lines l
    LEFT JOIN loaded_products p ON p.product_source = l.source AND p.product_productid = l.product_productid
), {_RANKING_CTES}
SELECT position, product_name, order_id, total_quantity, total_winst FROM best_sellers WHERE period = 'all'
"""

ORDER_YEARS = (
    "SELECT DISTINCT year(order_date)::INTEGER AS order_year FROM dw_order_details"
)

YEARLY_CONTROL_TOTALS = f"""
SELECT year(order_date)::INTEGER AS order_year, count(*) AS line_count,
       count(DISTINCT (source, order_id)) AS order_count, {REVENUE} AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM dw_order_details GROUP BY ALL
"""

SALES_CUBE = f"""WITH {NAMED_LINES_CTE}
SELECT grouping(source, order_year, product_category)::INTEGER AS total_level, source, order_year, product_category,
       count(*) AS line_count, count(DISTINCT (source, order_id)) AS order_count, {_TOTAL_QUANTITY} AS quantity,
       {REVENUE} AS revenue
FROM named GROUP BY CUBE (source, order_year, product_category) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_SOURCE_YEAR = f"""
SELECT source, order_year,
       row_number() OVER (PARTITION BY source, order_year ORDER BY quantity DESC, product_productid)::INTEGER
           AS position,
       product_productid,
       (SELECT product_name FROM dw_product p
        WHERE p.product_source = s.source AND p.product_productid = s.product_productid
        ORDER BY product_sk LIMIT 1) AS product_name,
       quantity, revenue
FROM (SELECT source, year(order_date)::INTEGER AS order_year, product_productid, {_TOTAL_QUANTITY} AS quantity,
             {REVENUE} AS revenue
      FROM dw_order_details WHERE product_productid IS NOT NULL GROUP BY ALL) s
QUALIFY position <= 10
"""

PRODUCT_PROFIT = f"""
SELECT product_sk, product_name, coalesce(units, 0) AS quantity, coalesce(amount, 0)::DECIMAL(38, 4) AS revenue,
       (quantity::DECIMAL(18, 0) * product_standardcost)::DECIMAL(38, 4) AS cost, revenue - cost AS profit,
       product_standardcost <> 0 AS cost_known
FROM dw_product
LEFT JOIN (SELECT product_sk, {_TOTAL_QUANTITY} AS units, {REVENUE} AS amount FROM dw_order_details
           WHERE product_quantity IS NOT NULL AND product_listprice IS NOT NULL GROUP BY ALL) USING (product_sk)
"""

CUSTOMER_FEATURES = f"""
SELECT customer_id, count(DISTINCT order_date) AS amountoforders, {REVENUE} AS totalpurchaseamount
FROM dw_order_details WHERE customer_id IS NOT NULL GROUP BY ALL
"""

CUSTOMER_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY totalpurchaseamount DESC, customer_id) AS position FROM ({CUSTOMER_FEATURES})
"""

SALES_BY_COUNTRY = f"""{WITH_LOAD}
SELECT year(order_date)::INTEGER AS order_year, employee_country, product_category, count(*) AS line_count,
       coalesce(sum(l.product_quantity * l.product_listprice), 0)::DECIMAL(38, 4) AS revenue,
       count(DISTINCT customer_sk) AS customer_count, count(DISTINCT customer_city) AS city_count
FROM loaded_lines l
LEFT JOIN loaded_products p ON p.product_source = l.source AND p.product_productid = l.product_productid
LEFT JOIN loaded_customers c ON c.customer_source = l.source AND c.customer_id = l.customer_id
LEFT JOIN loaded_employees e ON e.employee_source = l.source AND e.employee_employeeid = l.employee_employeeid
GROUP BY ALL
"""

# Exact values for validating the approximate reports.
EXACT_CUSTOMERS_PER_CATEGORY = f"""{WITH_RANKINGS}
SELECT product_category, period, count(*) AS line_count, count(DISTINCT (source, customer_id)) AS customers
FROM period_lines WHERE product_category IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
"""

EXACT_LINES_PER_PRODUCT = """
SELECT source, product_productid, count(*) AS line_count, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM dw_order_details WHERE product_productid IS NOT NULL GROUP BY source, product_productid
"""

WIDE_SALES = """
SELECT order_details_sk, source, order_id, order_date, year(order_date)::INTEGER AS order_year, shipping_date,
       f.product_quantity AS quantity, f.product_listprice AS price,
       (f.product_quantity * f.product_listprice)::DECIMAL(38, 4) AS revenue,
       f.product_productid, product_name, product_category, product_subcategory, product_standardcost,
       f.customer_id, customer_company_name, customer_city, customer_zip,
       f.employee_employeeid, employee_title, employee_city, employee_country
FROM dw_order_details f
LEFT JOIN dw_product USING (product_sk)
LEFT JOIN dw_customer USING (customer_sk)
LEFT JOIN dw_employee USING (employee_sk)
"""
