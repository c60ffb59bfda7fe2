"""The load's results in DuckDB SQL. These spell out every candidate, where the jobs avoid building them."""

from starloom.functions.sql import (
    parse_any_date_sql,
    parse_clock_time_sql,
    fault,
    number,
)

_PRODUCT_CTES = f"""
product_candidates AS (
    SELECT p.source AS product_source, p.product_id AS product_productid, p.name AS product_name,
           p.color AS product_color, coalesce(p.standard_cost, 0)::DECIMAL(19, 4) AS product_standardcost,
           {number("p.list_price")} AS product_listprice,
           CASE p.source WHEN 'AW' THEN aw.category WHEN 'NW' THEN nw.label ELSE p.category END AS product_category,
           CASE p.source WHEN 'AW' THEN aw.subcategory END AS product_subcategory,
           (CASE p.source
                WHEN 'AW' THEN coalesce(i.on_hand, 0)
                ELSE trunc({number("p.stock")})::BIGINT END)::BIGINT AS product_quantity,
           coalesce({fault("list_price", "p.list_price", "product_listprice")},
                    {fault("stock", "p.stock", "product_quantity", required=True)}) AS fault
    FROM src_product p
    LEFT JOIN (SELECT product_id, sum(quantity) AS on_hand FROM aw_inventory GROUP BY ALL) i USING (product_id)
    LEFT JOIN (SELECT s.code, s.label AS subcategory, c.label AS category
               FROM src_lookup s JOIN src_lookup c ON c.code = s.parent_code
               WHERE s.source = 'AW' AND s.kind = 'subcategory' AND c.source = 'AW' AND c.kind = 'category') aw
           ON aw.code = p.category_code
    LEFT JOIN src_lookup nw ON nw.source = 'NW' AND nw.kind = 'category' AND nw.code = p.category_code
    WHERE p.source IN ('AW', 'NW', 'AC')
), loaded_products AS (
    SELECT row_number() OVER (ORDER BY list_position(['AW', 'NW', 'AC'], product_source), product_productid)
               AS product_sk, *
    FROM (SELECT * EXCLUDE (fault) FROM product_candidates WHERE fault IS NULL
          QUALIFY row_number() OVER (
              PARTITION BY product_source, product_productid
              ORDER BY product_name, product_color, product_standardcost, product_listprice, product_category,
                       product_subcategory, product_quantity) = 1)
)"""

_CUSTOMER_CTES = """
contacts AS (
    SELECT c.customer_id, s.store_name AS company_name, coalesce(c.person_id, s.sales_person_id) AS contact_id,
           p.phone, a.address, a.city, a.zip
    FROM src_customer c
    LEFT JOIN aw_entity s ON s.kind = 'store' AND s.entity_id = c.store_id
    LEFT JOIN aw_entity p ON p.kind = 'phone' AND p.entity_id = coalesce(c.person_id, s.sales_person_id)
    LEFT JOIN aw_entity a ON a.kind = 'address' AND a.entity_id = p.entity_id
    WHERE c.source = 'AW'
), customer_candidates AS (
    SELECT 'AW' AS source, customer_id, company_name, address, city, zip, phone FROM contacts
    UNION ALL
    SELECT source, customer_id, company_name, address, city, zip, phone FROM src_customer WHERE source IN ('NW', 'AC')
), loaded_customers AS (
    SELECT row_number() OVER (ORDER BY list_position(['NW', 'AC', 'AW'], source), customer_id) AS customer_sk,
           source AS customer_source, customer_id, company_name AS customer_company_name,
           address AS customer_address, city AS customer_city, zip AS customer_zip, phone AS customer_phone
    FROM (SELECT * FROM customer_candidates
          QUALIFY row_number() OVER (
              PARTITION BY source, customer_id ORDER BY company_name, address, city, zip, phone) = 1)
)"""

_EMPLOYEE_CTES = f"""
located_employees AS (
    SELECT * FROM src_employee WHERE source = 'NW'
    UNION ALL
    SELECT e.* REPLACE (a.city AS city, s.label AS country)
    FROM src_employee e
    JOIN aw_entity a ON a.kind = 'address' AND a.entity_id = e.employee_id
    JOIN src_lookup s ON s.kind = 'state' AND s.source = 'AW' AND s.code = a.state_code
    WHERE e.source = 'AW'
    UNION ALL
    SELECT e.* REPLACE (s.label AS country)
    FROM src_employee e JOIN src_lookup s ON s.kind = 'state' AND s.source = 'AC' AND s.code = e.state_code
    WHERE e.source = 'AC'
), employee_candidates AS (
    SELECT source AS employee_source, employee_id AS employee_employeeid, nullif(title, '') AS employee_title,
           nullif(gender, '') AS employee_gender, nullif(city, '') AS employee_city,
           nullif(region, '') AS employee_region, nullif(country, '') AS employee_country,
           {parse_any_date_sql("hire_date")} AS employee_hiredate, {parse_any_date_sql("birth_date")} AS employee_birthdate,
           coalesce({fault("hire_date", "hire_date", "employee_hiredate", required=True)},
                    {fault("birth_date", "birth_date", "employee_birthdate", required=True)}) AS fault
    FROM located_employees
), loaded_employees AS (
    SELECT row_number() OVER (ORDER BY list_position(['NW', 'AW', 'AC'], employee_source), employee_employeeid)
               AS employee_sk, *
    FROM (SELECT * EXCLUDE (fault) FROM employee_candidates WHERE fault IS NULL
          QUALIFY row_number() OVER (
              PARTITION BY employee_source, employee_employeeid
              ORDER BY employee_title, employee_gender, employee_city, employee_region, employee_country,
                       employee_hiredate, employee_birthdate) = 1)
)"""

_ORDER_CTES = f"""
file_candidates AS (
    SELECT 'AC' AS source, h.id AS order_id, i.prod_id AS product_productid,
           trunc({number("i.quantity")})::INTEGER AS product_quantity, {number("p.list_price")} AS product_listprice,
           {parse_clock_time_sql("h.order_date")}::DATE AS order_date, {parse_clock_time_sql("i.ship_date")}::DATE AS shipping_date,
           h.cust_id AS customer_id, h.sales_rep AS employee_employeeid,
           coalesce({fault("order_date", "h.order_date", parse_clock_time_sql("h.order_date"), required=True)},
                    {fault("ship_date", "i.ship_date", "shipping_date")},
                    {fault("quantity", "i.quantity", "product_quantity")},
                    {fault("list_price", "p.list_price", "product_listprice")}) AS fault
    FROM ac_sales_order h
    JOIN ac_sales_order_item i ON i.id = h.id
    JOIN src_product p ON p.source = 'AC' AND p.product_id = i.prod_id
), order_candidates AS (
    SELECT * FROM file_candidates
    UNION ALL
    SELECT h.source, h.order_id, l.product_id, l.quantity, l.unit_price, h.order_date::DATE, h.ship_date::DATE,
           h.customer_id, h.employee_id, {fault("order_date", "h.order_date::VARCHAR", "h.order_date", required=True)}
    FROM src_order h LEFT JOIN src_order_line l ON l.source = h.source AND l.order_id = h.order_id
), loaded_lines AS (
    SELECT * EXCLUDE (fault) FROM order_candidates WHERE fault IS NULL
)"""

# The start of a statement that can use every table of a first load.
WITH_LOAD = f"""
WITH {_PRODUCT_CTES}, {_CUSTOMER_CTES}, {_EMPLOYEE_CTES}, {_ORDER_CTES}, date_candidates AS (
    SELECT * FROM (
        SELECT unnest([employee_hiredate, employee_birthdate]) AS date_date FROM employee_candidates WHERE fault IS NULL
        UNION ALL
        SELECT unnest([order_date, shipping_date]) FROM loaded_lines)
    WHERE date_date IS NOT NULL
)"""

# The same, with the rows that a load into the exported warehouse adds.
WITH_RELOAD = f"""{WITH_LOAD}, new_products AS (
    SELECT * REPLACE ((SELECT coalesce(max(product_sk), 0) FROM dw_product) + row_number() OVER (ORDER BY product_sk)
                          AS product_sk)
    FROM loaded_products ANTI JOIN dw_product USING (product_source, product_productid)
), new_customers AS (
    SELECT * REPLACE ((SELECT coalesce(max(customer_sk), 0) FROM dw_customer) + row_number() OVER (ORDER BY customer_sk)
                          AS customer_sk)
    FROM loaded_customers ANTI JOIN dw_customer USING (customer_source, customer_id)
), new_employees AS (
    SELECT * REPLACE ((SELECT coalesce(max(employee_sk), 0) FROM dw_employee) + row_number() OVER (ORDER BY employee_sk)
                          AS employee_sk)
    FROM loaded_employees ANTI JOIN dw_employee USING (employee_source, employee_employeeid)
), new_lines AS (
    SELECT * FROM loaded_lines l
    WHERE NOT EXISTS (SELECT 1 FROM dw_order_details f
                      WHERE f.source = l.source AND f.order_id = l.order_id
                        AND f.product_productid IS NOT DISTINCT FROM l.product_productid)
)"""

CALENDAR_FIELDS = """date_date, year(date_date)::INTEGER AS date_year_nr, month(date_date)::INTEGER AS date_month_nr,
       day(date_date)::INTEGER AS date_day_nr"""

PRODUCT_DIMENSION = f"{WITH_LOAD} SELECT * FROM loaded_products"
CUSTOMER_DIMENSION = f"{WITH_LOAD} SELECT * FROM loaded_customers"
EMPLOYEE_DIMENSION = f"{WITH_LOAD} SELECT * FROM loaded_employees"
DATE_DIMENSION = f"{WITH_LOAD} SELECT DISTINCT {CALENDAR_FIELDS} FROM date_candidates"
CONTACT_ROWS = f"{WITH_LOAD} SELECT * FROM contacts"

# Both without order_details_sk, whose values are free.
ORDER_LINES = f"{WITH_LOAD} SELECT * FROM loaded_lines"
NEW_ORDER_LINES = f"""{WITH_RELOAD}
SELECT *, (SELECT min(product_sk) FROM dw_product p
           WHERE p.product_source = l.source AND p.product_productid = l.product_productid) AS product_sk
FROM new_lines l
"""

PRODUCTS_AFTER_RELOAD = f"""{WITH_RELOAD}
SELECT *, false AS is_new FROM dw_product UNION ALL SELECT *, true FROM new_products
"""

APPENDED_ROWS = f"""{WITH_RELOAD}
SELECT 'product' AS table_name, product_source AS source, product_productid::VARCHAR AS natural_id, product_sk,
       NULL::BIGINT AS customer_sk, NULL::BIGINT AS employee_sk
FROM new_products
UNION ALL SELECT 'customer', customer_source, customer_id, NULL, customer_sk, NULL FROM new_customers
UNION ALL SELECT 'employee', employee_source, employee_employeeid::VARCHAR, NULL, NULL, employee_sk FROM new_employees
UNION ALL
SELECT DISTINCT 'date_table', NULL, date_date::VARCHAR, NULL, NULL, NULL
FROM date_candidates ANTI JOIN dw_date USING (date_date)
UNION ALL
SELECT 'order_details', source, order_id::VARCHAR,
       (SELECT min(product_sk) FROM (FROM dw_product UNION ALL FROM new_products) p
        WHERE product_source = l.source AND p.product_productid = l.product_productid),
       (SELECT min(customer_sk) FROM (FROM dw_customer UNION ALL FROM new_customers) c
        WHERE customer_source = l.source AND c.customer_id = l.customer_id),
       (SELECT min(employee_sk) FROM (FROM dw_employee UNION ALL FROM new_employees) e
        WHERE employee_source = l.source AND e.employee_employeeid = l.employee_employeeid)
FROM new_lines l
"""

REJECTED_ROWS = f"""{WITH_LOAD}
SELECT table_name, source, source_id, fault.bad_column, fault.reason, fault.bad_value
FROM (SELECT 'order_details' AS table_name, source, order_id AS source_id, fault FROM order_candidates
      UNION ALL SELECT 'product', product_source, product_productid, fault FROM product_candidates
      UNION ALL SELECT 'employee', employee_source, employee_employeeid, fault FROM employee_candidates)
WHERE fault IS NOT NULL
"""

_WITH_LOAD_SUMMARY = f"""{WITH_LOAD}, tallies(table_name, candidates, rejected, inserted) AS (
    SELECT 'product', count(*), count(fault), (SELECT count(*) FROM loaded_products) FROM product_candidates
    UNION ALL
    SELECT 'customer', count(*), 0, (SELECT count(*) FROM loaded_customers) FROM customer_candidates
    UNION ALL
    SELECT 'employee', count(*), count(fault), (SELECT count(*) FROM loaded_employees) FROM employee_candidates
    UNION ALL
    SELECT 'date_table', count(*), 0, count(DISTINCT date_date) FROM date_candidates
    UNION ALL
    SELECT 'order_details', count(*), count(fault), (SELECT count(*) FROM loaded_lines) FROM order_candidates
)"""

LOAD_SUMMARY = f"""{_WITH_LOAD_SUMMARY}
SELECT table_name, candidates, inserted, candidates - inserted - rejected AS skipped, rejected FROM tallies
"""

RESTART_COUNTS = f"""{_WITH_LOAD_SUMMARY}, stopped AS (
    SELECT table_name, inserted AS complete,
           CASE WHEN table_name IN ('product', 'customer') THEN inserted
                WHEN table_name = 'date_table' THEN (
                    SELECT count(DISTINCT seen)
                    FROM (SELECT unnest([employee_hiredate, employee_birthdate]) AS seen
                          FROM employee_candidates WHERE fault IS NULL))
                ELSE 0 END AS at_stop
    FROM tallies
)
SELECT 1 AS run_no, table_name, at_stop AS inserted, at_stop AS total_rows FROM stopped
UNION ALL SELECT 2, table_name, complete - at_stop, complete FROM stopped
UNION ALL SELECT 3, table_name, 0, complete FROM stopped
"""

FACT_KEYS = f"""{WITH_LOAD}
SELECT l.source, l.order_id, l.product_productid, l.customer_id, l.employee_employeeid,
       p.product_sk, c.customer_sk, e.employee_sk
FROM loaded_lines l
LEFT JOIN loaded_products p ON p.product_source = l.source AND p.product_productid = l.product_productid
LEFT JOIN loaded_customers c ON c.customer_source = l.source AND c.customer_id = l.customer_id
LEFT JOIN loaded_employees e ON e.employee_source = l.source AND e.employee_employeeid = l.employee_employeeid
"""

NUMBERED_EMPLOYEES = f"""{WITH_LOAD}
SELECT row_number() OVER (ORDER BY list_position(['NW', 'AW', 'AC'], employee_source), employee_employeeid,
                                   employee_hiredate, employee_birthdate) - 1 AS row_id,
       employee_source AS source, employee_employeeid AS employee_id,
       strftime(employee_hiredate, '%d-%m-%Y') AS hire_day_first,
       strftime(employee_birthdate, '%d-%m-%Y') AS birth_day_first,
       strftime(employee_hiredate, '%Y-%m-%d') AS hire_iso, strftime(employee_birthdate, '%Y-%m-%d') AS birth_iso
FROM employee_candidates
"""
