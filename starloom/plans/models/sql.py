"""DuckDB reference queries for the model inputs and for the models that have a unique, exact solution."""

from starloom.functions.categories import CODED_CATEGORIES
from starloom.functions.sql import REVENUE

SEASON = """CASE WHEN month(order_date) IN (12, 1, 2) THEN 1 WHEN month(order_date) IN (3, 4, 5) THEN 2
                 WHEN month(order_date) IN (6, 7, 8) THEN 3 ELSE 4 END"""

_WITH_EXAMPLES = f"""
WITH pairs AS (
    SELECT f.order_details_sk, p.product_sk AS matched_product_sk, {SEASON} AS season, f.product_quantity AS weight,
           CASE p.product_category WHEN 'Clothing' THEN 'Clothes' ELSE p.product_category END AS category,
           list_position({list(CODED_CATEGORIES)}, category) AS category_code
    FROM dw_order_details f JOIN dw_product p USING (product_productid)
    WHERE p.product_category IS NOT NULL
), labelled AS (
    SELECT order_details_sk, matched_product_sk, season, category_code, weight
    FROM pairs WHERE weight > 0 AND category_code IS NOT NULL
)"""

CATEGORY_CODES = f"""{_WITH_EXAMPLES}
SELECT category, category_code, count(*) AS pair_count, count(*) OVER () AS category_count
FROM pairs GROUP BY category, category_code
"""

SEASON_EXAMPLES = f"{_WITH_EXAMPLES} SELECT * FROM labelled"


def _build_child_nodes_sql(parent_cte: str) -> str:
    return f"""
    SELECT unnest([turns || 'L', turns || 'R']) AS turns, unnest([low, right_low]) AS low,
           unnest([left_high, high]) AS high
    FROM {parent_cte} JOIN best_cuts USING (low, high)"""


# Each node covers a range of seasons. Precompute the best split for every range, then build the tree from the root.
WITH_TREE = f"""{_WITH_EXAMPLES}, seasons AS (
    SELECT season, lead(season) OVER (ORDER BY season) AS next_season FROM labelled GROUP BY season
), spans AS (
    SELECT low, high, sum(examples)::BIGINT AS examples, sum(units)::BIGINT AS weight,
           1 - sum(units * units) / (sum(units) * sum(units)) AS gini,
           first(category_code ORDER BY units DESC, category_code) AS predicted_code
    FROM (SELECT a.season AS low, b.season AS high, category_code, count(*) AS examples, sum(weight) AS units
          FROM labelled e JOIN seasons a ON a.season <= e.season JOIN seasons b ON b.season >= e.season GROUP BY ALL)
    GROUP BY low, high
), best_cuts AS (
    SELECT l.low, r.high, l.high AS left_high, r.low AS right_low
    FROM spans l JOIN seasons s ON s.season = l.high JOIN spans r ON r.low = s.next_season
    QUALIFY row_number() OVER (
        PARTITION BY l.low, r.high ORDER BY (l.gini * l.weight + r.gini * r.weight)::DECIMAL(30, 7), l.high) = 1
), depth_0 AS (
    SELECT '' AS turns, min(season) AS low, max(season) AS high FROM seasons
), depth_1 AS ({_build_child_nodes_sql("depth_0")}
), depth_2 AS ({_build_child_nodes_sql("depth_1")}
), nodes AS (
    SELECT coalesce(nullif(turns, ''), 'root') AS node_path,
           CASE WHEN length(turns) < 2 THEN (left_high + right_low) / 2 END AS threshold,
           examples, weight, gini, predicted_code
    FROM (FROM depth_0 UNION ALL FROM depth_1 UNION ALL FROM depth_2)
    JOIN spans USING (low, high) LEFT JOIN best_cuts USING (low, high)
)"""

TREE_NODES = f"{WITH_TREE} SELECT * FROM nodes"

MONTHLY_DEMAND = f"""
SELECT product_sk, month(order_date)::INTEGER AS order_month, sum(product_quantity)::BIGINT AS quantity,
       {REVENUE} AS total_price, sum(employee_sk)::DECIMAL(38, 0) AS employee_sk_sum,
       sum(customer_sk)::DECIMAL(38, 0) AS customer_sk_sum
FROM dw_order_details
WHERE product_quantity IS NOT NULL AND product_listprice IS NOT NULL AND product_sk IS NOT NULL
  AND employee_sk IS NOT NULL AND customer_sk IS NOT NULL
GROUP BY ALL
"""

DEMAND_CORRELATIONS = f"""
SELECT feature, CASE WHEN isfinite(pearson) THEN pearson END AS correlation
FROM (SELECT unnest(['product_sk', 'order_month', 'quantity', 'total_price', 'employee_sk', 'customer_sk']) AS feature,
             unnest([corr(product_sk, quantity), corr(order_month, quantity), corr(quantity, quantity),
                     corr(total_price, quantity), corr(employee_sk_sum, quantity), corr(customer_sk_sum, quantity)])
                 AS pearson
      FROM ({MONTHLY_DEMAND}))
"""

DEMAND_BACKTEST = """
WITH sold AS (
    SELECT product_sk, date_trunc('month', order_date)::DATE AS order_month, sum(product_quantity) AS units
    FROM dw_order_details WHERE product_sk IS NOT NULL AND product_quantity IS NOT NULL GROUP BY ALL
), lagged AS (
    SELECT e.product_sk, e.order_month, coalesce(own.units, 0) AS y, coalesce(recent.units, 0) AS a,
           coalesce(yearly.units, 0) AS b,
           e.order_month > (SELECT max(order_month) FROM sold) - INTERVAL 12 MONTH AS is_test
    FROM (SELECT product_sk, (order_month + INTERVAL 1 MONTH)::DATE AS order_month FROM sold
          UNION SELECT product_sk, (order_month + INTERVAL 12 MONTH)::DATE FROM sold) e
    LEFT JOIN sold own ON own.product_sk = e.product_sk AND own.order_month = e.order_month
    LEFT JOIN sold recent ON recent.product_sk = e.product_sk AND recent.order_month = e.order_month - INTERVAL 1 MONTH
    LEFT JOIN sold yearly ON yearly.product_sk = e.product_sk AND yearly.order_month = e.order_month - INTERVAL 1 YEAR
    WHERE e.order_month BETWEEN (SELECT min(order_month) FROM sold) + INTERVAL 12 MONTH
                            AND (SELECT max(order_month) FROM sold)
), moments AS (
    SELECT avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b, var_pop(a) AS aa, var_pop(b) AS bb,
           covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM lagged WHERE NOT is_test
)
SELECT product_sk, order_month, y::BIGINT AS quantity,
       (SELECT mean_y + ((ay * bb - yb * ab) * (a - mean_a) + (yb * aa - ay * ab) * (b - mean_b)) / (aa * bb - ab * ab)
        FROM moments WHERE aa * bb - ab * ab > 1e-12 * aa * bb) AS predicted_quantity
FROM lagged WHERE is_test
"""
