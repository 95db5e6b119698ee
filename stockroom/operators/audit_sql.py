"""Reference SQL (DuckDB) for the audits and the feed operators.

Each constant states over the raw tables what the operator of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from stockroom.operators.quality_sql import CHECK_CATEGORIES_SQL
from stockroom.operators.sql_common import sale_day

INGEST_PROFILE_SQL = """
SELECT 'products' AS source, CAST(COUNT(*) AS BIGINT) AS n_rows, 8 AS n_columns FROM product_catalog
UNION ALL SELECT 'sales', CAST(COUNT(*) AS BIGINT), 8 FROM sale_records
UNION ALL SELECT 'inventory', CAST(COUNT(*) AS BIGINT), 5 FROM stock_levels
"""

REPEATED_SALE_ROWS_SQL = """
SELECT sale_id, product_id, sale_date, quantity, price, category, channel, loaded_at,
       CAST(COUNT(*) AS BIGINT) AS n_copies
FROM sale_records GROUP BY ALL HAVING COUNT(*) > 1
"""

REUSED_SALE_IDS_SQL = """
WITH d AS (
  SELECT sale_id, COUNT(*) AS n FROM sale_records
  GROUP BY sale_id, product_id, sale_date, quantity, price, category, channel, loaded_at
)
SELECT sale_id, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_distinct
FROM d GROUP BY sale_id HAVING COUNT(*) >= 2
"""

LATE_SALE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT sale_id, product_id, sale_date, loaded_at,
         CAST(date_diff('day', {sale_day('sale_date')}, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
  FROM sale_records WHERE {sale_day('sale_date')} IS NOT NULL
) x WHERE days_late > 2
"""

SALE_QUARANTINE_SQL = f"""
SELECT sale_id, product_id,
       list_filter([CASE WHEN {sale_day('sale_date')} IS NULL THEN 'invalid_sale_date' END,
                    CASE WHEN category IN (SELECT category FROM ({CHECK_CATEGORIES_SQL}) u)
                         THEN 'unknown_category' END], lambda r: r IS NOT NULL) AS reasons,
       {sale_day('sale_date')} IS NOT NULL
         AND NOT COALESCE(category IN (SELECT category FROM ({CHECK_CATEGORIES_SQL}) u), false) AS ok
FROM sale_records
"""

FEED_FETCH_FAILURES_SQL = """
SELECT fetch_id, source_url, fetched_at, status, content_type FROM catalog_feed
WHERE status < 200 OR status > 299
"""

PARQUET_SINK_SQL = "SELECT * FROM sale_records"
