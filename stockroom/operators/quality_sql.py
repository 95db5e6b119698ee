"""Reference SQL (DuckDB) for the conform, key and quality operators.

Each constant states over the raw tables what the operator of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from stockroom.operators.sql_common import NULL_TOKEN_LIST, NUMBER_TEXT, number, sale_day

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM product_catalog WHERE category IS NOT NULL"

UNKNOWN_CATEGORIES_SQL = f"""
SELECT DISTINCT category FROM sale_records
WHERE category IS NOT NULL AND category NOT IN ({DISTINCT_CATEGORIES_SQL})
"""

CHECK_CATEGORIES_SQL = f"""
SELECT category, CAST(COUNT(*) AS BIGINT) AS n_sales FROM sale_records
WHERE category IS NOT NULL AND category NOT IN ({DISTINCT_CATEGORIES_SQL})
GROUP BY 1
"""

_NUMERIC_BODY = f"NULLIF(regexp_extract(price, '{NUMBER_TEXT}', 1), '')"

CHECK_PRICES_SQL = f"""
SELECT id, price AS price_text,
       CASE WHEN TRY_CAST({_NUMERIC_BODY} AS DOUBLE) < 0 THEN 'negative' ELSE 'not_a_number' END AS reason
FROM product_catalog
WHERE TRY_CAST({_NUMERIC_BODY} AS DOUBLE) < 0
   OR ({_NUMERIC_BODY} IS NULL AND price IS NOT NULL AND price NOT IN ({NULL_TOKEN_LIST}))
"""

CHECK_STOCK_SQL = """
SELECT product_id, current_stock, 'fractional' AS reason FROM stock_levels
WHERE NOT isnan(current_stock) AND (isinf(current_stock) OR current_stock <> trunc(current_stock))
UNION ALL
SELECT product_id, current_stock, 'negative' AS reason FROM stock_levels WHERE current_stock < 0
"""

CHECK_DATES_SQL = f"SELECT sale_id, product_id, sale_date FROM sale_records WHERE {sale_day('sale_date')} IS NULL"

RENAME_KEY_SQL = (
    "SELECT id AS product_id, title, price, description, category, image, rating, updated_at FROM product_catalog"
)

CONFORM_COLUMNS_SQL = RENAME_KEY_SQL

COERCE_NUMERIC_SQL = f"SELECT id, price AS price_text, {number('price')} AS price FROM product_catalog"

CONFORM_CATALOG_SQL = f"""
SELECT id AS product_id, title, {number('price')} AS price, description, category, image, rating, updated_at
FROM product_catalog
"""

STRICT_KEY_CAST_SQL = """
SELECT 'sales' AS source, product_id FROM sale_records
UNION ALL SELECT 'inventory' AS source, product_id FROM stock_levels
"""

MANY_TO_ONE_VIOLATIONS_SQL = """
SELECT 'catalog' AS source, id AS product_id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM product_catalog
GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inventory' AS source, product_id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM stock_levels
GROUP BY product_id HAVING COUNT(*) > 1
"""

CATALOG_STOCK_MISMATCH_SQL = """
SELECT COALESCE(c.id, s.product_id) AS product_id, c.id IS NOT NULL AS in_catalog, s.product_id IS NOT NULL AS in_stock
FROM (SELECT DISTINCT id FROM product_catalog) c
FULL OUTER JOIN (SELECT DISTINCT product_id FROM stock_levels) s ON c.id = s.product_id
WHERE c.id IS NULL OR s.product_id IS NULL
"""

QUALITY_GATE_SQL = f"""
WITH counts AS (
  SELECT 1 AS check_order, 'negative_price' AS check_name, (SELECT COUNT(*) FROM ({CHECK_PRICES_SQL}) x) AS n
  UNION ALL SELECT 2, 'fractional_stock', (SELECT COUNT(*) FROM ({CHECK_STOCK_SQL}) x WHERE reason = 'fractional')
  UNION ALL SELECT 3, 'negative_stock', (SELECT COUNT(*) FROM ({CHECK_STOCK_SQL}) x WHERE reason = 'negative')
  UNION ALL SELECT 4, 'unknown_category', (SELECT COALESCE(SUM(n_sales), 0) FROM ({CHECK_CATEGORIES_SQL}) x)
  UNION ALL SELECT 5, 'invalid_sale_date', (SELECT COUNT(*) FROM ({CHECK_DATES_SQL}) x)
  UNION ALL SELECT 6, 'bad_sales_key', (SELECT COUNT(*) FROM sale_records WHERE product_id IS NULL)
  UNION ALL SELECT 7, 'bad_inventory_key', (SELECT COUNT(*) FROM stock_levels WHERE product_id IS NULL)
  UNION ALL SELECT 8, 'repeated_catalog_key',
            (SELECT COUNT(*) FROM (SELECT id FROM product_catalog GROUP BY id HAVING COUNT(*) > 1) x)
  UNION ALL SELECT 9, 'repeated_inventory_key',
            (SELECT COUNT(*) FROM (SELECT product_id FROM stock_levels GROUP BY product_id HAVING COUNT(*) > 1) x)
)
SELECT CAST(check_order AS INTEGER) AS check_order, check_name, CAST(n AS BIGINT) AS n_violations, n = 0 AS passed
FROM counts
"""

CRITICAL_STOCK_SQL = """
SELECT product_id,
       COALESCE(CASE WHEN isnan(current_stock) OR isinf(current_stock) THEN NULL
                     ELSE TRY_CAST(trunc(current_stock) AS BIGINT) END, 0) AS current_stock,
       COALESCE(min_stock, 0) AS min_stock,
       COALESCE(CASE WHEN isnan(current_stock) OR isinf(current_stock) THEN NULL
                     ELSE TRY_CAST(trunc(current_stock) AS BIGINT) END, 0) < COALESCE(min_stock, 0)
         AS is_critical_stock
FROM stock_levels
"""
