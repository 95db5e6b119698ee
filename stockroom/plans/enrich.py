"""Enrichment and metrics of one day's sales, as composable plans.

``enrich_sales`` checks the keys, then attaches catalog and stock columns to
every sale.  ``sales_metrics`` turns enriched sales into the three result
tables.  When the sale price comes from the sales themselves (the usual case),
the two rollups are computed from per-product totals of the sales alone, so
the large table never passes through a join to build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockroom.operators import metrics as M
from stockroom.operators.conform import conform_catalog
from stockroom.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    SALT,
    broadcast_if_small,
    find_hot_keys,
    join_inventory,
    join_products,
    salt_rows,
)
from stockroom.operators.keys import cast_key, key_violation_counts, validate_lookup_inputs
from stockroom.operators.ranking import best_sellers
from stockroom.session import cut_lineage


def enrich_sales(
    sales: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    check: bool = True,
    salt_hot_keys: bool = True,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    with_inventory: bool = True,
) -> DataFrame:
    """One row per sale with catalog then stock columns; fails on bad or repeated keys.

    The key checks and the measurement of both lookup tables run as one action
    before the joins (with ``check=False`` only the measurement runs).  A
    lookup table under ``broadcast_limit`` bytes is broadcast; otherwise it is
    joined by shuffle, with hot keys salted; two such joins shuffle the sales
    only once.  ``with_inventory=False`` stops after the catalog join.
    """
    if "product_id" not in sales.columns:
        raise KeyError("sales need a column 'product_id'")
    conformed = conform_catalog(catalog)
    sales_k, inventory_k = cast_key(sales), cast_key(inventory)
    if check:
        numbers = validate_lookup_inputs(sales, conformed, inventory, measure=True)
    else:
        stats = key_violation_counts(None, conformed, inventory, measure=True)
        numbers = {r["rule"]: r["n"] for r in stats.collect()}
    small_catalog = broadcast_if_small(conformed, numbers["catalog_bytes"], broadcast_limit)
    small_inventory = broadcast_if_small(inventory_k, numbers["inventory_bytes"], broadcast_limit)
    needs_shuffle = small_catalog is None or (with_inventory and small_inventory is None)
    hot = find_hot_keys(sales_k) if salt_hot_keys and needs_shuffle else None

    # A broadcast side needs no salting; a shuffled side salts the hot keys.
    if hot and with_inventory and small_catalog is None and small_inventory is None:
        both = join_inventory(join_products(salt_rows(sales_k, hot), conformed, hot), inventory_k, hot)
        return both.drop(SALT)
    if small_catalog is not None:
        with_products = join_products(sales_k, small_catalog)
    else:
        with_products = join_products(sales_k, conformed, hot)
    if not with_inventory:
        return with_products
    if small_inventory is not None:
        return join_inventory(with_products, small_inventory)
    return join_inventory(with_products, inventory_k, hot)


def price_source(sales: DataFrame, catalog: DataFrame, inventory: DataFrame) -> str:
    """Which input the resolved price comes from: 'inventory', 'sales' or 'catalog'.

    After the joins the first existing of ``price``, ``price_x`` and
    ``price_y`` wins: an inventory ``price`` keeps its name, a sales price
    becomes ``price_x`` because the conformed catalog always has one.
    """
    if "price" in inventory.columns:
        return "inventory"
    if "price" in sales.columns:
        return "sales"
    return "catalog"


def resolved_price(sales: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each sale's raw value of the price column that enriched sales would use, and that column's name.

    A price of the sales themselves needs no lookup.
    """
    if price_source(sales, catalog, inventory) != "sales":
        return M.resolve_price(enrich_sales(sales, catalog, inventory))
    validate_lookup_inputs(sales, conform_catalog(catalog), inventory)
    return M.resolve_price(cast_key(sales).withColumnRenamed("price", "price_x"))


class SalesMetrics:
    """The result tables of a run; merged sales are planned on first use."""

    def __init__(self, merged, category_sales: DataFrame, product_sales: DataFrame, summary: DataFrame | None = None):
        self._merged = merged
        self._summary = summary
        self.category_sales = category_sales
        self.product_sales = product_sales

    @property
    def merged(self) -> DataFrame:
        if callable(self._merged):
            self._merged = self._merged()
        return self._merged

    @property
    def summary(self) -> DataFrame:
        """Merged rows and category groups."""
        return self._summary if self._summary is not None else M.run_summary(self.merged)

    def best_sellers(self) -> DataFrame:
        return best_sellers(self.product_sales)


def metrics_from_merged(merged: DataFrame, cost_ratio: float = M.COST_RATIO) -> SalesMetrics:
    """The three tables from merged sales, for any price source."""
    return SalesMetrics(merged, M.category_sales(merged), M.product_sales(merged, cost_ratio))


def sales_metrics(
    sales: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    cost_ratio: float = M.COST_RATIO,
    check: bool = True,
    keep_totals: bool = False,
) -> SalesMetrics:
    """Merged sales, category totals and product rollup of raw inputs.

    ``merged`` is planned through the joins; when the price comes from the
    sales, the rollups come from per-product totals joined to the catalog
    only, which gives the same rows.  With ``keep_totals`` those totals are
    written once, for runs that need more than one of the rollups.
    """
    if check:
        validate_lookup_inputs(sales, conform_catalog(catalog), inventory)
    if price_source(sales, catalog, inventory) != "sales":
        return metrics_from_merged(M.merged_sales(enrich_sales(sales, catalog, inventory, check=False)), cost_ratio)
    conformed = conform_catalog(catalog)
    totals = M.sales_by_product(M.priced_sales(cast_key(sales)))
    if keep_totals:
        totals = cut_lineage(totals)
    return SalesMetrics(
        lambda: M.merged_sales(enrich_sales(sales, catalog, inventory, check=False)),
        M.category_sales_from_totals(totals, conformed),
        M.product_rollup_from_totals(totals, conformed, cost_ratio),
        M.summary_from_totals(totals, conformed),
    )
