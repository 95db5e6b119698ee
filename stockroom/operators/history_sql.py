"""Reference SQL (DuckDB) for the price history, dated totals and replenishment.

Each constant states over the raw tables what the operator of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from stockroom.operators.sql_common import filled_count_double, filled_count_text, filled_price_double, money, number, sale_day

FEED_RECORDS = """
SELECT fetch_id, fetched_at, position, CAST(o->>'id' AS BIGINT) AS id, o->>'title' AS title, o->>'price' AS price,
       o->>'category' AS category
FROM (
  SELECT fetch_id, fetched_at, unnest(CAST(body AS JSON[])) AS o, generate_subscripts(CAST(body AS JSON[]), 1) AS position
  FROM catalog_feed WHERE status BETWEEN 200 AND 299
)
"""

CATALOG_HISTORY_SQL = f"""
WITH last_record AS (
  SELECT id, fetched_at, title, {number('price')} AS price, category FROM ({FEED_RECORDS}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY fetch_id DESC, position DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 OR lag(title) OVER w IS DISTINCT FROM title OR lag(price) OVER w IS DISTINCT FROM price
            OR lag(category) OVER w IS DISTINCT FROM category AS starts
  FROM last_record WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to, title, price, category
FROM compared WHERE starts
"""

LIST_PRICE_REALIZATION_SQL = f"""
WITH lines AS (
  SELECT product_id, {sale_day('sale_date')} AS day, price, {filled_count_text('quantity')} AS units FROM sale_records
), started AS (
  SELECT id, CAST(valid_from AS DATE) AS day, last(price ORDER BY valid_from) AS list_price FROM ({CATALOG_HISTORY_SQL}) GROUP BY 1, 2
), listed AS (
  SELECT l.*, s.list_price, l.price IS NOT NULL AND NOT isnan(l.price) AND coalesce(s.list_price > 0, false) AS compared
  FROM lines l ASOF LEFT JOIN started s ON l.product_id = s.id AND l.day >= s.day
), totals AS (
  SELECT c.category, COUNT(*) AS n_sales, COUNT(*) FILTER (compared) AS n_compared,
         COALESCE(CAST(SUM({money('list_price')} * units) FILTER (compared) AS DOUBLE), 0.0) AS list_value,
         COALESCE(CAST(SUM({money("CASE WHEN compared THEN l.price ELSE 0 END")} * units) AS DOUBLE), 0.0) AS paid_value
  FROM listed l LEFT JOIN product_catalog c ON l.product_id = c.id GROUP BY 1
)
SELECT *, CASE WHEN list_value > 0 THEN paid_value / list_value END AS realization FROM totals
"""

BACKFILL_CATEGORY_HISTORY_SQL = f"""
WITH arrived AS (
  SELECT CAST(s.loaded_at AS DATE) AS run_date, c.category,
         {money(filled_price_double('s.price'))} * {filled_count_text('s.quantity')} AS value,
         {sale_day('s.sale_date')} IS NOT NULL
           AND (s.category IS NULL OR s.category IN (SELECT category FROM product_catalog WHERE category IS NOT NULL)) AS ok
  FROM sale_records s LEFT JOIN product_catalog c ON s.product_id = c.id
)
SELECT d.run_date, a.category, COUNT(*) AS n_sales, CAST(SUM(a.value) AS DOUBLE) AS total_sales
FROM (SELECT DISTINCT run_date FROM arrived) d JOIN (SELECT run_date, category, value FROM arrived WHERE ok) a ON a.run_date <= d.run_date
GROUP BY 1, 2
"""

_RELIABLE_SALES = f"""
SELECT product_id, CASE WHEN {sale_day('sale_date')} <= CAST(loaded_at AS DATE) THEN {sale_day('sale_date')} END AS day,
       {filled_count_text('quantity')} AS quantity
FROM sale_records
"""

REORDER_LIST_SQL = f"""
WITH sales AS ({_RELIABLE_SALES}), sold AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold FROM sales
  WHERE day > (SELECT MAX(day) FROM sales) - 28 GROUP BY 1 HAVING SUM(quantity) > 0
), stock AS (
  SELECT product_id, {filled_count_double('current_stock')} AS current_stock, COALESCE(min_stock, 0) AS min_stock FROM stock_levels
)
SELECT product_id, title, current_stock, min_stock, units_sold, min_stock - current_stock + units_sold AS reorder_quantity
FROM stock JOIN sold USING (product_id) LEFT JOIN product_catalog c ON product_id = c.id WHERE current_stock < min_stock
"""

IDLE_STOCK_SQL = f"""
WITH last_sale AS (
  SELECT product_id, MAX(day) AS last_sale_day FROM ({_RELIABLE_SALES}) WHERE quantity > 0 GROUP BY 1
), stock AS (
  SELECT product_id, {filled_count_double('current_stock')} AS current_stock FROM stock_levels
)
SELECT product_id, title, category, current_stock, last_sale_day,
       CASE WHEN {number('price')} >= 0 THEN {number('price')} * current_stock END AS stock_value
FROM stock LEFT JOIN last_sale USING (product_id) LEFT JOIN product_catalog c ON product_id = c.id
WHERE current_stock > 0
  AND (last_sale_day IS NULL OR (SELECT MAX(last_sale_day) FROM last_sale) - last_sale_day >= 90)
"""
