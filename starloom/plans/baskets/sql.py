"""DuckDB reference queries for basket analysis. A recursive CTE extends frequent itemsets one item at a time."""


def _build_rules_cte(
    basket_key: str = "f.order_id", item: str = "p.product_name", market: str = "'all'"
) -> str:
    return f"""
WITH RECURSIVE lines AS (
    SELECT {market} AS market, {basket_key} AS basket, {item} AS item, f.order_date
    FROM dw_order_details f JOIN dw_product p USING (product_sk)
), contents AS (
    SELECT market, basket, list_sort(list_distinct(list(item))) AS held, year(min(order_date))::INTEGER AS order_year,
           count(*) OVER (PARTITION BY market) AS n
    FROM lines GROUP BY market, basket
), members AS (
    SELECT basket, unnest(held) AS item FROM contents
), grown(market, basket, n, items) AS (
    SELECT market, basket, n, []::VARCHAR[] FROM contents
    UNION ALL
    SELECT g.market, g.basket, g.n, list_append(g.items, m.item)
    FROM grown g JOIN members m ON m.basket = g.basket
    WHERE len(g.items) = 0 OR m.item > g.items[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY g.market, g.items, m.item) >= g.n
), itemsets AS (
    SELECT market, items, n, count(*) AS baskets FROM grown WHERE len(items) > 0 GROUP BY ALL
), rules AS (
    SELECT a.items AS if_items, c.items AS then_items, array_to_string(a.items, '|') AS antecedents,
           array_to_string(c.items, '|') AS consequents, a.baskets / s.n AS antecedent_support,
           c.baskets / s.n AS consequent_support, s.baskets / s.n AS support, s.baskets / a.baskets AS confidence,
           s.baskets * s.n / (a.baskets * c.baskets) AS lift
    FROM itemsets s
    JOIN itemsets a ON len(a.items) < len(s.items) AND list_has_all(s.items, a.items)
    JOIN itemsets c ON c.items = list_filter(s.items, lambda item: NOT list_contains(a.items, item))
    WHERE s.baskets * s.n >= a.baskets * c.baskets
), ranked_rules AS (
    SELECT row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedents, consequents)::INTEGER AS position, *
    FROM rules
)"""


_COMPANY_ORDER_KEY = "f.source || ':' || f.order_id"
_CATEGORY = (
    "CASE p.product_category WHEN 'Clothing' THEN 'Clothes' ELSE p.product_category END"
)
_ITEMSET_COLUMNS = "array_to_string(items, '|') AS itemset, len(items)::INTEGER AS item_count, baskets, baskets / n AS support"

ORDER_BASKETS = """
SELECT order_id, count(DISTINCT product_name)::INTEGER AS item_count,
       coalesce(string_agg(DISTINCT product_name, '|' ORDER BY product_name), '') AS item_names
FROM dw_order_details JOIN dw_product USING (product_sk) GROUP BY order_id
"""

INDICATOR_MATRIX = """
SELECT DISTINCT order_id, dense_rank() OVER (ORDER BY product_name) - 1 AS column_no, product_name
FROM dw_order_details JOIN dw_product USING (product_sk) WHERE product_name IS NOT NULL
"""

FREQUENT_ITEMSETS = f"{_build_rules_cte()} SELECT {_ITEMSET_COLUMNS} FROM itemsets"

FREQUENT_ITEMSETS_BY_SOURCE = f"""{_build_rules_cte(_COMPANY_ORDER_KEY, market="f.source")}
SELECT market AS source, {_ITEMSET_COLUMNS} FROM itemsets
"""

PRODUCT_RULES = f"""{_build_rules_cte()}
SELECT * EXCLUDE (if_items, then_items), support - antecedent_support * consequent_support AS leverage,
       CASE WHEN confidence = 1 THEN 'inf'::DOUBLE ELSE (1 - consequent_support) / (1 - confidence) END AS conviction,
       coalesce(leverage / nullif(greatest(support * (1 - antecedent_support),
                                           antecedent_support * (consequent_support - support)), 0), 0) AS zhangs_metric
FROM ranked_rules
"""

CATEGORY_RULES = f"""{_build_rules_cte(_COMPANY_ORDER_KEY, _CATEGORY)}
SELECT antecedents, consequents, support, confidence, lift FROM rules
"""

BASKET_SUGGESTIONS = f"""{_build_rules_cte()}
SELECT basket AS order_id, antecedents, consequents, confidence, lift
FROM contents JOIN ranked_rules ON list_has_all(held, if_items) AND NOT list_has_any(held, then_items)
QUALIFY position = min(position) OVER (PARTITION BY basket)
"""

RULE_STRENGTH_BY_YEAR = f"""{_build_rules_cte()}
SELECT antecedents, consequents, order_year,
       count(*) FILTER (list_has_all(held, if_items)) AS antecedent_baskets,
       count(*) FILTER (list_has_all(held, if_items || then_items)) AS rule_baskets,
       rule_baskets / nullif(antecedent_baskets, 0) AS confidence,
       rule_baskets * count(*) / nullif(antecedent_baskets * count(*) FILTER (list_has_all(held, then_items)), 0)
           AS lift
FROM (SELECT held, order_year,
             unnest((SELECT list(struct_pack(antecedents, consequents, if_items, then_items)) FROM rules),
                    max_depth := 2)
      FROM contents)
GROUP BY antecedents, consequents, if_items, then_items, order_year
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_sk) AS baskets
    FROM (SELECT DISTINCT source, order_id, product_sk FROM dw_order_details WHERE product_sk IS NOT NULL)
)
SELECT a.product_sk,
       row_number() OVER (PARTITION BY a.product_sk ORDER BY count(*) DESC, b.product_sk)::INTEGER AS position,
       b.product_sk AS partner_sk, count(*) AS shared_baskets, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / b.baskets * (SELECT count(DISTINCT (source, order_id)) FROM members) AS lift
FROM members a JOIN members b ON b.source = a.source AND b.order_id = a.order_id AND b.product_sk <> a.product_sk
GROUP BY a.product_sk, a.baskets, b.product_sk, b.baskets
QUALIFY position <= 5
"""
