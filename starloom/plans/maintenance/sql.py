"""DuckDB SQL queries that reproduce the results of the maintenance jobs."""

from starloom.functions.sql import REVENUE, parse_clock_time_sql
from starloom.plans.load.sql import WITH_RELOAD

_PRODUCT_VALUE_COLUMNS = (
    "product_name",
    "product_color",
    "product_standardcost",
    "product_listprice",
    "product_category",
    "product_subcategory",
    "product_quantity",
)
_PRODUCT_CHANGED = " OR ".join(
    f"incoming.{name} IS DISTINCT FROM stored_row.{name}"
    for name in _PRODUCT_VALUE_COLUMNS
)

PRODUCTS_AFTER_UPSERT = f"""{WITH_RELOAD}
SELECT incoming.* REPLACE (stored_row.product_sk AS product_sk),
       CASE WHEN {_PRODUCT_CHANGED} THEN 'updated' ELSE 'unchanged' END AS action
FROM loaded_products incoming JOIN dw_product stored_row USING (product_source, product_productid)
UNION ALL
SELECT *, 'kept' FROM dw_product ANTI JOIN loaded_products USING (product_source, product_productid)
UNION ALL
SELECT *, 'inserted' FROM new_products
"""

_CUSTOMER_CHANGED = " OR ".join(
    f"incoming.customer_{name} IS DISTINCT FROM stored_row.customer_{name}"
    for name in ("company_name", "address", "city", "zip", "phone")
)

CUSTOMERS_AFTER_UPSERT = f"""{WITH_RELOAD}
SELECT incoming.* REPLACE (stored_row.customer_sk AS customer_sk),
       CASE WHEN {_CUSTOMER_CHANGED} THEN 'updated' ELSE 'unchanged' END AS action
FROM loaded_customers incoming JOIN dw_customer stored_row USING (customer_source, customer_id)
UNION ALL
SELECT *, 'kept' FROM dw_customer ANTI JOIN loaded_customers USING (customer_source, customer_id)
UNION ALL
SELECT *, 'inserted' FROM new_customers
"""

MERGED_DIMENSION_ROWS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, removed_sk, kept_sk, source, natural_id, moved_facts, kept_facts
FROM (SELECT {name}_sk AS removed_sk, min({name}_sk) OVER alike AS kept_sk, {name}_source AS source,
             {natural_id}::VARCHAR AS natural_id, coalesce(facts, 0) AS moved_facts,
             (sum(coalesce(facts, 0)) OVER alike)::BIGINT AS kept_facts
      FROM dw_{name}
      LEFT JOIN (SELECT {name}_sk, count(*) AS facts FROM dw_order_details GROUP BY ALL) USING ({name}_sk)
      WINDOW alike AS (PARTITION BY {name}_source, {natural_id}))
WHERE removed_sk > kept_sk
"""
    for name, natural_id in [
        ("product", "product_productid"),
        ("customer", "customer_id"),
        ("employee", "employee_employeeid"),
    ]
)

CUSTOMER_AND_EMPLOYEE_KEY_REPAIRS = """
SELECT order_details_sk, source, customer_id, employee_employeeid,
       if(customer_broken, customer_found, customer_sk) AS customer_sk,
       if(employee_broken, employee_found, employee_sk) AS employee_sk,
       customer_broken AND customer_found IS NOT NULL AS customer_repaired,
       employee_broken AND employee_found IS NOT NULL AS employee_repaired
FROM (SELECT *,
             customer_id IS NOT NULL
                 AND NOT EXISTS (FROM dw_customer c WHERE c.customer_sk = f.customer_sk) AS customer_broken,
             employee_employeeid IS NOT NULL
                 AND NOT EXISTS (FROM dw_employee e WHERE e.employee_sk = f.employee_sk) AS employee_broken,
             (SELECT min(c.customer_sk) FROM dw_customer c
              WHERE customer_source = f.source AND c.customer_id = f.customer_id) AS customer_found,
             (SELECT min(e.employee_sk) FROM dw_employee e
              WHERE employee_source = f.source AND e.employee_employeeid = f.employee_employeeid) AS employee_found
      FROM dw_order_details f)
WHERE customer_broken OR employee_broken
"""

SHIPPING_DATE_CHANGES = f"""
SELECT * FROM (
    SELECT order_details_sk, source, order_id, f.shipping_date AS old_shipping_date,
           (CASE WHEN source = 'AC'
                 THEN (SELECT max({parse_clock_time_sql("i.ship_date")}) FROM ac_sales_order_item i
                       WHERE i.id = f.order_id AND i.prod_id = f.product_productid)
                 ELSE (SELECT h.ship_date FROM src_order h WHERE h.source = f.source AND h.order_id = f.order_id)
            END)::DATE AS shipping_date
    FROM dw_order_details f)
WHERE shipping_date IS NOT NULL AND shipping_date IS DISTINCT FROM old_shipping_date
"""

PRODUCT_KEY_REPAIRS = """
SELECT f.order_details_sk, f.source, f.product_productid, min(p.product_sk) AS product_sk,
       count(p.product_sk) > 0 AS is_repaired
FROM dw_order_details f
LEFT JOIN dw_product p ON p.product_source = f.source AND p.product_productid = f.product_productid
WHERE f.product_productid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_product k WHERE k.product_sk = f.product_sk)
GROUP BY ALL
"""

DEDUPLICATED_LINES = """
SELECT min(order_details_sk) AS order_details_sk, source, order_id, product_productid, count(*) - 1 AS removed_copies
FROM dw_order_details
GROUP BY source, order_id, product_productid, product_quantity, product_listprice, order_date, shipping_date,
         customer_id, employee_employeeid
"""

MONTHLY_SALES = f"""{WITH_RELOAD}
SELECT source, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       coalesce(sum(product_quantity), 0)::BIGINT AS quantity, {REVENUE} AS revenue, count(added) AS added_lines
FROM (SELECT * FROM dw_order_details UNION ALL BY NAME SELECT *, true AS added FROM new_lines)
GROUP BY ALL
"""
