"""Reference SQL (DuckDB) for the joins, metrics, rankings and rollups.

Each constant states over the raw tables what the operator of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from stockroom.operators.sql_common import (
    CATEGORY_TOTALS,
    MERGED,
    PRODUCTS,
    RANKED,
    filled_count_text,
    filled_price_double,
    money,
    number,
    sale_day,
)

JOIN_PRODUCTS_SQL = f"""
SELECT s.sale_id, s.product_id, s.sale_date, s.quantity, s.price AS price_x, s.category AS category_x,
       s.channel, s.loaded_at, c.title, {number('c.price')} AS price_y, c.description,
       c.category AS category_y, c.image, c.rating, c.updated_at
FROM sale_records s LEFT JOIN product_catalog c ON s.product_id = c.id
"""

ENRICHED_SALES_SQL = f"""
SELECT j.*, i.current_stock, i.min_stock, i.location, i.counted_at
FROM ({JOIN_PRODUCTS_SQL}) j LEFT JOIN stock_levels i ON j.product_id = i.product_id
"""

RESOLVED_PRICE_SQL = "SELECT sale_id, product_id, 'price_x' AS price_source, price AS price FROM sale_records"

FILLED_PRICE_SQL = f"SELECT sale_id, product_id, {filled_price_double('price')} AS price FROM sale_records"

FILLED_COUNTS_SQL = f"""
SELECT sale_id, product_id, quantity AS quantity_text, {filled_count_text('quantity')} AS quantity
FROM sale_records
"""

MERGED_SALES_SQL = MERGED

CATEGORY_SALES_SQL = CATEGORY_TOTALS

PRODUCT_SALES_SQL = PRODUCTS

PROFIT_ESTIMATE_SQL = f"""
SELECT product_id, total_quantity, avg_price, estimated_revenue, estimated_cost, estimated_profit
FROM ({PRODUCTS}) p
"""

PROFIT_MARGIN_SQL = f"""
SELECT product_id, estimated_revenue, estimated_profit, profit_margin FROM ({PRODUCTS}) p
"""

SALES_BANDS_SQL = f"SELECT product_id, total_quantity, sales_category FROM ({PRODUCTS}) p"

RUN_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM ({CATEGORY_TOTALS}) c) AS BIGINT) AS n_categories
FROM sale_records
"""

BEST_SELLERS_SQL = RANKED

TOP_PRODUCTS_SQL = f"""
SELECT rank, product_id, title, total_quantity, estimated_revenue FROM ({RANKED}) r WHERE rank <= 5
"""

CRITICAL_SALES_BY_CATEGORY_SQL = f"""
SELECT category_y AS category, CAST(COUNT(*) AS BIGINT) AS n_sales,
       CAST(COUNT(*) FILTER (WHERE is_critical_stock) AS BIGINT) AS n_critical
FROM ({MERGED}) m GROUP BY 1
"""

BAND_DISTRIBUTION_SQL = f"""
SELECT sales_category, CAST(COUNT(*) AS BIGINT) AS n_products, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity
FROM ({PRODUCTS}) p GROUP BY 1
"""

CATEGORY_PROFIT_SQL = f"""
WITH s AS (
  SELECT category, CAST(COUNT(*) AS BIGINT) AS n_products,
         CAST(SUM(CAST(estimated_revenue AS DECIMAL(38,12))) AS DOUBLE) AS estimated_revenue,
         CAST(SUM(CAST(estimated_profit AS DECIMAL(38,12))) AS DOUBLE) AS estimated_profit
  FROM ({PRODUCTS}) p GROUP BY 1
)
SELECT *, CASE WHEN estimated_revenue > 0 THEN estimated_profit / estimated_revenue ELSE 0.0 END AS profit_margin
FROM s
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH c AS ({CATEGORY_TOTALS}),
     p AS (SELECT category, CAST(SUM(CAST(estimated_revenue AS DECIMAL(38,12))) AS DOUBLE) AS product_revenue
           FROM ({PRODUCTS}) x GROUP BY 1)
SELECT COALESCE(c.category, p.category) AS category, COALESCE(c.total_sales, 0.0) AS total_sales,
       COALESCE(p.product_revenue, 0.0) AS product_revenue,
       COALESCE(c.total_sales, 0.0) - COALESCE(p.product_revenue, 0.0) AS difference
FROM c FULL OUTER JOIN p ON c.category IS NOT DISTINCT FROM p.category
"""

SALES_BY_DAY_SQL = f"""
SELECT {sale_day('sale_date')} AS sale_day, CAST(COUNT(*) AS BIGINT) AS n_sales,
       CAST(SUM({filled_count_text('quantity')}) AS BIGINT) AS total_quantity,
       CAST(SUM({money(filled_price_double('price'))} * {filled_count_text('quantity')}) AS DOUBLE) AS total_value
FROM sale_records GROUP BY 1
"""

ORPHAN_SALES_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS n_sales,
       CAST(SUM({filled_count_text('quantity')}) AS BIGINT) AS total_quantity,
       CAST(SUM({money(filled_price_double('price'))} * {filled_count_text('quantity')}) AS DOUBLE) AS total_value
FROM sale_records s WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.id = s.product_id)
GROUP BY 1
"""

CHANNEL_SALES_SQL = f"""
SELECT channel, CAST(COUNT(*) AS BIGINT) AS n_sales,
       CAST(SUM({filled_count_text('quantity')}) AS BIGINT) AS total_quantity,
       CAST(SUM({money(filled_price_double('price'))} * {filled_count_text('quantity')}) AS DOUBLE) AS total_value
FROM sale_records GROUP BY 1
"""

STOCK_COVER_DAYS_SQL = f"""
WITH d AS (
  SELECT product_id, {sale_day('sale_date')} AS sale_day, {filled_count_text('quantity')} AS quantity,
    CAST(loaded_at AS DATE) AS arrived FROM sale_records
), e AS (SELECT max(sale_day) FILTER (WHERE sale_day <= arrived) AS as_of FROM d),
u AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_in_window FROM d, e
  WHERE sale_day <= as_of AND sale_day > as_of - INTERVAL 28 DAY GROUP BY 1
), s AS (
  SELECT product_id, COALESCE(CASE WHEN isnan(current_stock) OR isinf(current_stock) THEN NULL
                                   ELSE TRY_CAST(trunc(current_stock) AS BIGINT) END, 0) AS current_stock
  FROM stock_levels
)
SELECT s.product_id, s.current_stock, COALESCE(u.units_in_window, 0) AS units_in_window,
       COALESCE(u.units_in_window, 0) / 28.0 AS daily_units,
       CASE WHEN COALESCE(u.units_in_window, 0) > 0 THEN s.current_stock / (COALESCE(u.units_in_window, 0) / 28.0) END
         AS cover_days
FROM s LEFT JOIN u ON s.product_id = u.product_id
"""
