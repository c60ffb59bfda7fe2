"""DuckDB reference queries for the data quality checks."""

from starloom.plans.load.sql import WITH_LOAD

CANDIDATE_COUNTS = f"""{WITH_LOAD}
SELECT table_name, source, fault.bad_column, fault.reason, count(*) AS candidates
FROM (SELECT 'order_details' AS table_name, source, fault FROM order_candidates
      UNION ALL SELECT 'product', product_source, fault FROM product_candidates
      UNION ALL SELECT 'customer', source, NULL FROM customer_candidates
      UNION ALL SELECT 'employee', employee_source, fault FROM employee_candidates)
GROUP BY ALL
"""

LINE_RECONCILIATION = """
WITH matches AS (
    SELECT source, (SELECT count(*) FROM src_order h WHERE h.source = l.source AND h.order_id = l.order_id) AS headers,
           1 AS products
    FROM src_order_line l WHERE source IN ('AW', 'NW')
    UNION ALL
    SELECT 'AC', (SELECT count(*) FROM ac_sales_order h WHERE h.id = i.id),
           (SELECT count(*) FROM src_product p WHERE p.source = 'AC' AND p.product_id = i.prod_id)
    FROM ac_sales_order_item i
)
SELECT source, count(headers) AS source_lines, count(*) FILTER (headers = 0) AS no_header,
       count(*) FILTER (headers > 0 AND products = 0) AS no_product,
       coalesce(sum(headers * products - 1) FILTER (headers * products > 0), 0)::BIGINT AS multiplied,
       any_value(empty_orders) AS empty_orders,
       (coalesce(sum(headers * products), 0) + any_value(empty_orders))::BIGINT AS candidates
FROM (SELECT source, (SELECT count(*) FROM src_order h ANTI JOIN src_order_line l USING (source, order_id)
                      WHERE h.source = c.source AND c.source <> 'AC') AS empty_orders
      FROM (VALUES ('AW'), ('NW'), ('AC')) c(source))
LEFT JOIN matches USING (source)
GROUP BY source
"""

UNMATCHED_IDS = """
WITH used(kind, source, missing_id) AS (
    SELECT 'product', source, product_id::VARCHAR FROM src_order_line
    UNION ALL SELECT 'product', 'AC', prod_id::VARCHAR FROM ac_sales_order_item
    UNION ALL SELECT 'customer', source, customer_id FROM src_order
    UNION ALL SELECT 'customer', 'AC', cust_id FROM ac_sales_order
    UNION ALL SELECT 'employee', source, employee_id::VARCHAR FROM src_order
    UNION ALL SELECT 'employee', 'AC', sales_rep::VARCHAR FROM ac_sales_order
), known(kind, source, missing_id) AS (
    SELECT 'product', source, product_id::VARCHAR FROM src_product
    UNION ALL SELECT 'customer', source, customer_id FROM src_customer
    UNION ALL SELECT 'employee', source, employee_id::VARCHAR FROM src_employee
)
SELECT kind, source, missing_id, count(*) AS reference_count
FROM used ANTI JOIN known USING (kind, source, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""

SHARED_IDS = """
WITH ids(kind, shared_id, source) AS (
    SELECT 'order', order_id::VARCHAR, source FROM dw_order_details
    UNION ALL SELECT 'product', product_productid::VARCHAR, source FROM dw_order_details
    UNION ALL SELECT 'customer', customer_id, source FROM dw_order_details
)
SELECT kind, shared_id, string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(*) AS line_count
FROM ids WHERE shared_id IS NOT NULL
GROUP BY kind, shared_id HAVING count(DISTINCT source) > 1
"""

CONSTRAINT_SUMMARY = """
SELECT check_name, checked_rows, failed_rows FROM (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (f.product_productid IS NOT NULL AND f.product_sk IS NULL) AS missing_product_key,
           count(*) FILTER (customer_id IS NOT NULL AND customer_sk IS NULL) AS missing_customer_key,
           count(*) FILTER (employee_employeeid IS NOT NULL AND employee_sk IS NULL) AS missing_employee_key,
           count(f.product_sk) - count(p.product_sk) AS unknown_product_key,
           count(p.product_sk) FILTER (p.product_source <> f.source
                                       OR p.product_productid IS DISTINCT FROM f.product_productid)
               AS wrong_product_key,
           count(*) FILTER (shipping_date < order_date) AS shipped_before_ordered
    FROM dw_order_details f LEFT JOIN dw_product p ON p.product_sk = f.product_sk
) UNPIVOT (failed_rows FOR check_name IN (missing_product_key, missing_customer_key, missing_employee_key,
                                          unknown_product_key, wrong_product_key, shipped_before_ordered))
UNION ALL
SELECT 'repeated_product', count(*), count(*) - count(DISTINCT (product_source, product_productid)) FROM dw_product
"""
