"""DuckDB expressions shared by the reference SQL of the operators.

The reference SQL restates, in plain SQL over the raw tables, what each
operator returns; the tests run it in DuckDB and compare.  These fragments
mirror the library's column rules: numeric text, filled counts and prices,
valid sale dates and exact money sums.
"""

from __future__ import annotations

NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?))?$"


def number(x: str) -> str:
    """Numeric text to a finite double, else NULL."""
    raw = f"TRY_CAST(NULLIF(regexp_extract({x}, '{NUMBER_TEXT}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isinf({raw}) THEN NULL ELSE {raw} END)"


def count(x: str) -> str:
    """Text to whole units truncated toward zero, else NULL."""
    exact = f"TRY_CAST(NULLIF(regexp_extract({x}, '{INTEGER_TEXT}', 1), '') AS BIGINT)"
    return f"COALESCE({exact}, TRY_CAST(trunc({number(x)}) AS BIGINT))"


def filled_count_text(x: str) -> str:
    """Text to whole units, null and junk becoming 0."""
    return f"COALESCE({count(x)}, 0)"


def filled_count_double(x: str) -> str:
    """A double to whole units; NULL, NaN, infinities and out-of-range give 0."""
    return f"COALESCE(CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE TRY_CAST(trunc({x}) AS BIGINT) END, 0)"


def filled_price_double(x: str) -> str:
    """A double price, null, NaN and infinities becoming 0.0."""
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END)"


def money(x: str) -> str:
    """A price as an exact decimal for sums."""
    return f"CAST({x} AS DECIMAL(28,10))"


def sale_day(x: str) -> str:
    """The calendar day of a valid sale date, else NULL."""

    def g(i: int) -> str:
        return f"regexp_extract({x}, '{DATE_TEXT}', {i})"

    has_time = f"{g(4)} <> ''"
    time_ok = (
        f"(NOT ({has_time}) OR (CAST({g(4)} AS INTEGER) < 24 AND CAST({g(5)} AS INTEGER) < 60 "
        f"AND CAST({g(6)} AS DOUBLE) < 60))"
    )
    day = (
        f"TRY_CAST(try_strptime(printf('%04d-%02d-%02d', CAST({g(1)} AS INTEGER), CAST({g(2)} AS INTEGER), "
        f"CAST({g(3)} AS INTEGER)), '%Y-%m-%d') AS DATE)"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{DATE_TEXT}') AND CAST({g(1)} AS INTEGER) >= 1 AND {time_ok} "
        f"THEN {day} END)"
    )


NULL_TOKEN_LIST = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

# Merged sales: sales, then the conformed catalog, then inventory, with filled
# quantity, counts, price and the critical-stock flag.
MERGED = f"""
SELECT s.sale_id, s.product_id, s.sale_date, {filled_count_text('s.quantity')} AS quantity,
       s.price AS price_x, s.category AS category_x, s.channel, s.loaded_at,
       c.title, {number('c.price')} AS price_y, c.description, c.category AS category_y, c.image,
       c.rating, c.updated_at,
       {filled_count_double('i.current_stock')} AS current_stock,
       COALESCE(i.min_stock, 0) AS min_stock, i.location, i.counted_at,
       {filled_price_double('s.price')} AS price,
       {filled_count_double('i.current_stock')} < COALESCE(i.min_stock, 0) AS is_critical_stock
FROM sale_records s
LEFT JOIN product_catalog c ON s.product_id = c.id
LEFT JOIN stock_levels i ON s.product_id = i.product_id
"""

PRODUCTS = f"""
WITH g AS (
  SELECT product_id, title, category_y AS category, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
         CAST(SUM({money('price')}) AS DOUBLE) / COUNT(*) AS avg_price
  FROM ({MERGED}) m GROUP BY ALL
), r AS (
  SELECT *, avg_price * total_quantity AS estimated_revenue FROM g
), c AS (
  SELECT *, estimated_revenue * CAST(0.6 AS DOUBLE) AS estimated_cost FROM r
), p AS (
  SELECT *, estimated_revenue - estimated_cost AS estimated_profit FROM c
)
SELECT product_id, title, category, total_quantity, avg_price, estimated_revenue, estimated_cost,
       estimated_profit,
       CASE WHEN estimated_revenue > 0 THEN estimated_profit / estimated_revenue ELSE 0.0 END AS profit_margin,
       CASE WHEN total_quantity > -1 AND total_quantity <= 0 THEN 'sin_ventas'
            WHEN total_quantity > 0 AND total_quantity <= 10 THEN 'bajas'
            WHEN total_quantity > 10 AND total_quantity <= 50 THEN 'medias'
            WHEN total_quantity > 50 AND total_quantity <= 999999 THEN 'altas' END AS sales_category
FROM p
"""

CATEGORY_TOTALS = f"""
SELECT category_y AS category, CAST(SUM({money('price')} * quantity) AS DOUBLE) AS total_sales
FROM ({MERGED}) m GROUP BY 1
"""

RANKED = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_quantity DESC, estimated_revenue DESC, product_id) AS BIGINT) AS rank
FROM ({PRODUCTS}) p
"""
