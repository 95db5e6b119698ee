"""Every job with a reference SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from stockroom import jobs
from stockroom.operators import audit_sql as AS
from stockroom.operators import history_sql as HS
from stockroom.operators import metrics_sql as MS
from stockroom.operators import quality_sql as QS

CASES = {
    "join_products": (jobs.join_products, MS.JOIN_PRODUCTS_SQL),
    "join_inventory": (jobs.join_inventory, MS.ENRICHED_SALES_SQL),
    "enrich_sales": (jobs.enrich_sales, MS.ENRICHED_SALES_SQL),
    "resolve_price": (jobs.resolve_price, MS.RESOLVED_PRICE_SQL),
    "fill_price": (jobs.fill_price, MS.FILLED_PRICE_SQL),
    "fill_counts": (jobs.fill_counts, MS.FILLED_COUNTS_SQL),
    "merged_sales": (jobs.merged_sales, MS.MERGED_SALES_SQL),
    "category_sales": (jobs.category_sales, MS.CATEGORY_SALES_SQL),
    "product_sales": (jobs.product_sales, MS.PRODUCT_SALES_SQL),
    "profit_estimate": (jobs.profit_estimate, MS.PROFIT_ESTIMATE_SQL),
    "profit_margin": (jobs.profit_margin, MS.PROFIT_MARGIN_SQL),
    "sales_bands": (jobs.sales_bands, MS.SALES_BANDS_SQL),
    "run_summary": (jobs.run_summary, MS.RUN_SUMMARY_SQL),
    "best_sellers": (jobs.best_sellers, MS.BEST_SELLERS_SQL),
    "sales_metrics": (jobs.sales_metrics, MS.BEST_SELLERS_SQL),
    "top_products": (jobs.top_products, MS.TOP_PRODUCTS_SQL),
    "critical_sales_by_category": (jobs.critical_sales_by_category, MS.CRITICAL_SALES_BY_CATEGORY_SQL),
    "band_distribution": (jobs.band_distribution, MS.BAND_DISTRIBUTION_SQL),
    "category_profit": (jobs.category_profit, MS.CATEGORY_PROFIT_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, MS.REVENUE_RECONCILIATION_SQL),
    "sales_by_day": (jobs.sales_by_day, MS.SALES_BY_DAY_SQL),
    "orphan_sales": (jobs.orphan_sales, MS.ORPHAN_SALES_SQL),
    "channel_sales": (jobs.channel_sales, MS.CHANNEL_SALES_SQL),
    "stock_cover_days": (jobs.stock_cover_days, MS.STOCK_COVER_DAYS_SQL),
    "distinct_categories": (jobs.distinct_categories, QS.DISTINCT_CATEGORIES_SQL),
    "unknown_categories": (jobs.unknown_categories, QS.UNKNOWN_CATEGORIES_SQL),
    "check_categories": (jobs.check_categories, QS.CHECK_CATEGORIES_SQL),
    "check_prices": (jobs.check_prices, QS.CHECK_PRICES_SQL),
    "check_stock": (jobs.check_stock, QS.CHECK_STOCK_SQL),
    "check_dates": (jobs.check_dates, QS.CHECK_DATES_SQL),
    "rename_key": (jobs.rename_key, QS.RENAME_KEY_SQL),
    "conform_columns": (jobs.conform_columns, QS.CONFORM_COLUMNS_SQL),
    "coerce_numeric": (jobs.coerce_numeric, QS.COERCE_NUMERIC_SQL),
    "conform_catalog": (jobs.conform_catalog, QS.CONFORM_CATALOG_SQL),
    "strict_key_cast": (jobs.strict_key_cast, QS.STRICT_KEY_CAST_SQL),
    "many_to_one_violations": (jobs.many_to_one_violations, QS.MANY_TO_ONE_VIOLATIONS_SQL),
    "catalog_stock_mismatch": (jobs.catalog_stock_mismatch, QS.CATALOG_STOCK_MISMATCH_SQL),
    "quality_gate": (jobs.quality_gate, QS.QUALITY_GATE_SQL),
    "critical_stock": (jobs.critical_stock, QS.CRITICAL_STOCK_SQL),
    "ingest_profile": (jobs.ingest_profile, AS.INGEST_PROFILE_SQL),
    "repeated_sale_rows": (jobs.repeated_sale_rows, AS.REPEATED_SALE_ROWS_SQL),
    "reused_sale_ids": (jobs.reused_sale_ids, AS.REUSED_SALE_IDS_SQL),
    "late_sale_rows": (jobs.late_sale_rows, AS.LATE_SALE_ROWS_SQL),
    "sale_quarantine": (jobs.sale_quarantine, AS.SALE_QUARANTINE_SQL),
    "feed_fetch_failures": (jobs.feed_fetch_failures, AS.FEED_FETCH_FAILURES_SQL),
    "parquet_sink": (jobs.parquet_sink, AS.PARQUET_SINK_SQL),
    "catalog_history": (jobs.catalog_history, HS.CATALOG_HISTORY_SQL),
    "list_price_realization": (jobs.list_price_realization, HS.LIST_PRICE_REALIZATION_SQL),
    "backfill_category_history": (jobs.backfill_category_history, HS.BACKFILL_CATEGORY_HISTORY_SQL),
    "reorder_list": (jobs.reorder_list, HS.REORDER_LIST_SQL),
    "idle_stock": (jobs.idle_stock, HS.IDLE_STOCK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)


def test_best_sellers_come_in_rank_order(spark, sf001):
    ranks = [r["rank"] for r in jobs.best_sellers(spark, sf001).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
