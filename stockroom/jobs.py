"""Ready-to-run jobs over a folder of shop tables.

Each function takes a SparkSession and the folder holding ``product_catalog``,
``sale_records``, ``stock_levels`` and ``catalog_feed`` as Parquet, runs one
operation of the library over the whole tables, and returns a DataFrame.
Jobs that write outputs put them in a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from stockroom.functions.numeric import fill_count, fill_number
from stockroom.operators import approx as A
from stockroom.operators import audit as U
from stockroom.operators import conform as C
from stockroom.operators import forecast as FC
from stockroom.operators import history as H
from stockroom.operators import joins as J
from stockroom.operators import keys as K
from stockroom.operators import metrics as M
from stockroom.operators import price_profile as PP
from stockroom.operators import quality as Q
from stockroom.operators import ranking as R
from stockroom.operators import replenishment as RE
from stockroom.operators import rollups as RU
from stockroom.operators.spelling import category_repair as _category_repair
from stockroom.operators.upsert import create_store, merge_into_store, read_store
from stockroom.plans import backfill as B
from stockroom.plans import daily_job as D
from stockroom.plans.enrich import enrich_sales as _enrich, resolved_price, sales_metrics as _metrics
from stockroom.plans.quarantine import publish_without_flagged
from stockroom.plans.report import report_lines, write_report
from stockroom.session import work_folder
from stockroom.sources import csv as CSV
from stockroom.sources import sinks as S
from stockroom.sources.feed import failed_fetches, parse_catalog_feed
from stockroom.sources.tables import CATALOG, FEED, INVENTORY, SALES, read_inputs, read_table


def today() -> str:
    """The run date used when none is given: today's date in UTC."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d")


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVENTORY)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def _all_metrics(spark: SparkSession, folder: str, check: bool = True):
    i = read_inputs(spark, folder)
    return _metrics(i.sales, i.catalog, i.inventory, check=check)


# ------------------------------------------------------------ conform and keys


def rename_key(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with its key ``id`` renamed ``product_id`` in place."""
    return C.rename_key(_catalog(spark, folder))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The renamed catalog with any missing standard column added as a typed all-null column."""
    return C.conform_columns(C.rename_key(_catalog(spark, folder)))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog price text beside the number it denotes, or null when it is not numeric."""
    return C.price_coercion(_catalog(spark, folder))


def conform_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog in standard shape: key ``product_id``, standard columns present, price numeric."""
    return C.conform_catalog(_catalog(spark, folder))


def strict_key_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and inventory keys as 64-bit integers; fails the run on a null or non-integer key."""
    sales = K.strict_key_cast(_sales(spark, folder), "sales")
    inventory = K.strict_key_cast(_inventory(spark, folder), "inventory")
    return sales.select(F.lit("sales").alias("source"), "product_id").unionByName(
        inventory.select(F.lit("inventory").alias("source"), "product_id")
    )


def many_to_one_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated in the catalog or the inventory, which would multiply sales in the lookups."""
    return K.many_to_one_violations(_catalog(spark, folder), _inventory(spark, folder))


def catalog_stock_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids found in only one of catalog and inventory."""
    return K.catalog_stock_mismatch(_catalog(spark, folder), _inventory(spark, folder))


# ------------------------------------------------------------ joins


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its catalog columns (``_x``/``_y`` on clashes), without key checks."""
    i = read_inputs(spark, folder)
    return _enrich(i.sales, i.catalog, i.inventory, check=False, with_inventory=False)


def join_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with catalog then stock columns, without key checks."""
    i = read_inputs(spark, folder)
    return _enrich(i.sales, i.catalog, i.inventory, check=False)


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with catalog then stock columns, after checking keys and lookup uniqueness."""
    i = read_inputs(spark, folder)
    return _enrich(i.sales, i.catalog, i.inventory, check=True)


def category_lookup_of(sales_without_category: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog categories for sales that carry no category column."""
    return J.category_lookup(sales_without_category, catalog).select("sale_id", "product_id", "category")


# ------------------------------------------------------------ quality


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's distinct non-null categories."""
    return Q.distinct_categories(_catalog(spark, folder))


def unknown_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Sales categories the catalog does not have, compared exactly."""
    return Q.unknown_categories(_sales(spark, folder), _catalog(spark, folder))


def check_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose price is negative or not a number."""
    return Q.check_prices(_catalog(spark, folder))


def check_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows whose units on hand are fractional or negative, one row per reason."""
    return Q.check_stock(_inventory(spark, folder))


def check_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown sales categories with the number of sale rows using each."""
    return Q.check_categories(_sales(spark, folder), _catalog(spark, folder))


def category_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog categories within two edits of each unknown category on sales."""
    return _category_repair(_sales(spark, folder), _catalog(spark, folder))


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows whose sale date is missing or not a valid calendar date."""
    return Q.check_dates(_sales(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each column the daily job requires is present."""
    i = read_inputs(spark, folder)
    return Q.check_columns(spark, i.sales, i.catalog, i.inventory)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The nine data-quality counts that decide whether a run may publish, in check order."""
    i = read_inputs(spark, folder)
    return Q.quality_gate(i.catalog, i.inventory, i.sales).orderBy("check_order")


# ------------------------------------------------------------ metrics


def resolve_price(spark: SparkSession, folder: str) -> DataFrame:
    """The price column chosen for enriched sales, and each sale's raw value of it."""
    i = read_inputs(spark, folder)
    return resolved_price(i.sales, i.catalog, i.inventory)


def fill_price(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved sale price as a number, null and junk becoming 0.0."""
    resolved = resolve_price(spark, folder)
    return resolved.select(
        "sale_id", "product_id", fill_number(F.col("price"), resolved.schema["price"].dataType).alias("price")
    )


def fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale quantity text as whole units, null and junk becoming 0."""
    sales = _sales(spark, folder)
    return sales.select(
        "sale_id",
        "product_id",
        F.col("quantity").alias("quantity_text"),
        fill_count(F.col("quantity"), sales.schema["quantity"].dataType).alias("quantity"),
    )


def critical_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows with filled counts and whether units on hand are below the minimum."""
    return M.critical_stock(_inventory(spark, folder))


def merged_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales with filled counts, one numeric price and the per-sale critical-stock flag."""
    return _all_metrics(spark, folder).merged


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of price times quantity per catalog category, null included."""
    return _all_metrics(spark, folder).category_sales


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per product sold: units, mean price, estimated revenue, cost, profit, margin and band."""
    return _all_metrics(spark, folder).product_sales


def profit_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: units, mean price and the estimated revenue, cost and profit."""
    return product_sales(spark, folder).select(
        "product_id", "total_quantity", "avg_price", "estimated_revenue", "estimated_cost", "estimated_profit"
    )


def profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: estimated revenue, profit and margin."""
    return product_sales(spark, folder).select("product_id", "estimated_revenue", "estimated_profit", "profit_margin")


def sales_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: total units and its sales band."""
    return product_sales(spark, folder).select("product_id", "total_quantity", "sales_category")


def sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write merged sales and category totals to a new work folder; return the ranked product rollup."""
    metrics = _all_metrics(spark, folder)
    out = work_folder(spark, "sales-metrics")
    metrics.merged.write.parquet(f"{out}/merged_sales")
    metrics.category_sales.write.parquet(f"{out}/category_sales")
    return R.best_sellers(metrics.product_sales)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Merged sale rows and category groups, for the run report."""
    i = read_inputs(spark, folder)
    K.validate_lookup_inputs(i.sales, C.conform_catalog(i.catalog), i.inventory)
    totals = M.sales_by_product(M.priced_sales(K.cast_key(i.sales)))
    return M.summary_from_totals(totals, C.conform_catalog(i.catalog))


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The product rollup ranked by units, revenue and id, in rank order."""
    return R.best_sellers(product_sales(spark, folder))


def top_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best sellers with units and revenue, for the report."""
    return R.top_products(product_sales(spark, folder), k)


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and top-level columns delivered by each input."""
    i = read_inputs(spark, folder)
    return U.ingest_profile(i.catalog, i.sales, i.inventory)


# ------------------------------------------------------------ rollups and audits


def critical_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog category: sale rows, and rows of products below their minimum stock."""
    i = read_inputs(spark, folder)
    K.validate_lookup_inputs(i.sales, C.conform_catalog(i.catalog), i.inventory)
    return RU.critical_sales_by_category(K.cast_key(i.sales), C.conform_catalog(i.catalog), i.inventory)


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products and units per sales band."""
    return RU.band_distribution(product_sales(spark, folder))


def category_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated revenue, profit and margin per catalog category."""
    return RU.category_profit(product_sales(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: summed line values against summed mean-price revenue."""
    m = _all_metrics(spark, folder)
    return RU.revenue_reconciliation(m.category_sales, m.product_sales)


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units and value per calendar day of sale; invalid dates form one group."""
    return RU.sales_by_day(_sales(spark, folder))


def channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units and value per sales channel."""
    return RU.channel_sales(_sales(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str, window_days: int = 28) -> DataFrame:
    """Days of stock left per stocked product at the recent selling pace."""
    return RU.stock_cover_days(_sales(spark, folder), _inventory(spark, folder), window_days)


def reorder_list(spark: SparkSession, folder: str) -> DataFrame:
    """Products below their minimum stock that still sell, with a quantity to reorder."""
    i = read_inputs(spark, folder)
    return RE.reorder_list(i.sales, i.inventory, i.catalog)


def idle_stock(spark: SparkSession, folder: str, idle_days: int = 90) -> DataFrame:
    """Products on hand that have not sold lately or ever, with the value they tie up."""
    i = read_inputs(spark, folder)
    return RE.idle_stock(i.sales, i.inventory, i.catalog, idle_days)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected to sell in the 28 days after the cutoff day."""
    return FC.demand_forecast(_sales(spark, folder))


def backfill_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every past run date's category totals under that date, and read them back."""
    out = work_folder(spark, "category_history")
    B.write_history(B.category_history(_sales(spark, folder), _catalog(spark, folder)), out)
    return B.read_history(spark, out)


def price_outliers(spark: SparkSession, folder: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Quartiles of paid to list price per category, and how many sales lie far outside them.

    The price profile and the outlying sale rows are written to a new work folder.
    """
    sales, catalog, out = _sales(spark, folder), _catalog(spark, folder), work_folder(spark, "price_outliers")
    # Only three columns of all sales meet the catalog; whole rows do so when they may be outlying.
    S.write_parquet(PP.price_ratios(sales.select("product_id", "sale_date", "price"), catalog).drop("sale_date"), f"{out}/ratios")
    ratios = spark.read.parquet(f"{out}/ratios")
    S.write_parquet(PP.price_profile(ratios), f"{out}/profile")
    limits = PP.quartiles(spark.read.parquet(f"{out}/profile"), first_day, last_day)
    likely = PP.maybe_outlying(sales, PP.outlying(ratios.where(PP.in_days(first_day, last_day)), limits))
    outliers = PP.outlying(PP.price_ratios(likely, catalog).where(PP.in_days(first_day, last_day)), limits)
    S.write_parquet(outliers, f"{out}/outliers")
    counts = spark.read.parquet(f"{out}/outliers").groupBy(F.col("list_category").alias("_category")).agg(F.count("*").alias("n"))
    joined = limits.join(counts, limits["category"].eqNullSafe(counts["_category"]), "left")
    return joined.select("category", "n_compared", "low_quartile", "high_quartile", F.coalesce("n", F.lit(0)).cast("long").alias("n_outliers"))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold but missing from the catalog, with their sales volume."""
    return U.orphan_sales(_sales(spark, folder), _catalog(spark, folder))


def repeated_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows delivered more than once with identical content."""
    return U.repeated_sale_rows(_sales(spark, folder))


def reused_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids that label rows with different content."""
    return U.reused_sale_ids(_sales(spark, folder))


def late_sale_rows(spark: SparkSession, folder: str, max_days: int = 2) -> DataFrame:
    """Sale rows that arrived more than ``max_days`` after the day they record."""
    return U.late_sale_rows(_sales(spark, folder), max_days)


def sale_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every sale and write quarantined and clean rows, with all their columns, apart."""
    flagged = U.sale_flags(_sales(spark, folder), _catalog(spark, folder))
    out = work_folder(spark, "sale_quarantine")
    flagged.write.mode("overwrite").partitionBy("ok").parquet(out)
    # With the schema given, a table without rows can be read back too.
    back = spark.read.schema(flagged.schema).parquet(out)
    return back.select("sale_id", "product_id", "reasons", "ok")


def approx_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products sold per catalog category (HyperLogLog)."""
    i = read_inputs(spark, folder)
    K.validate_lookup_inputs(i.sales, C.conform_catalog(i.catalog), i.inventory)
    return A.approx_products_per_category_of_sales(K.cast_key(i.sales), C.conform_catalog(i.catalog))


def daily_category_products(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-category product sketches with their estimates."""
    i = read_inputs(spark, folder)
    return A.daily_category_sketches(K.cast_key(i.sales), C.conform_catalog(i.catalog))


def approx_best_sellers(spark: SparkSession, folder: str, k: int = 5, eps: float = 0.001) -> DataFrame:
    """Top ``k`` products by units, from exact totals."""
    return A.approx_best_sellers(_sales(spark, folder), k, eps)


# ------------------------------------------------------------ feed


def json_catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse successful responses into product rows; failed responses are written apart."""
    feed = _feed(spark, folder)
    out = work_folder(spark, "catalog_ingest")
    S.write_parquet(failed_fetches(feed).select("fetch_id", "status"), f"{out}/failed")
    return parse_catalog_feed(feed, f"{out}/landed")


def feed_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses, written apart from the parsed products."""
    out = work_folder(spark, "feed_fetch_failures")
    S.write_parquet(failed_fetches(_feed(spark, folder)), out)
    return spark.read.parquet(out)


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Land the catalog in a new store, merge the feed into it, and read the current catalog."""
    store = work_folder(spark, "catalog_store")
    create_store(_catalog(spark, folder), store)
    merge_into_store(spark, store, parse_catalog_feed(_feed(spark, folder)))
    return read_store(spark, store)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each product's title, price and category with their validity times."""
    return H.catalog_versions(parse_catalog_feed(_feed(spark, folder)))


def list_price_realization(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: what customers paid against the list price in force on the day of sale."""
    return H.list_price_realization(_sales(spark, folder), _catalog(spark, folder), catalog_history(spark, folder))


# ------------------------------------------------------------ sinks and the daily job


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write sale records as Parquet twice to one folder and read them back."""
    out = work_folder(spark, "parquet_sink")
    sales = _sales(spark, folder)
    S.write_parquet(sales, out)
    S.write_parquet(sales, out)
    return spark.read.parquet(out)


def csv_export(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Write both rollups as dated CSV and read the product rollup back by header name."""
    run_date = run_date or today()
    root = work_folder(spark, "csv_export")
    m = _all_metrics(spark, folder)
    categories = m.category_sales.orderBy(F.asc_nulls_last("category"))
    CSV.write_csv(categories, S.snapshot_path(root, "ventas_categoria", run_date))
    CSV.write_csv(m.product_sales.orderBy(*R.best_seller_order()), D.output_path(root, "ventas_producto", run_date), single_file=False)
    return D.read_product_sales(spark, root, run_date)


def sales_report(spark: SparkSession, folder: str, run_date: str | None = None, k: int = 5) -> DataFrame:
    """The report lines, also written as a text file under the run date."""
    run_date = run_date or today()
    i = read_inputs(spark, folder)
    m = _metrics(i.sales, i.catalog, i.inventory)
    totals = M.sales_by_product(M.priced_sales(K.cast_key(i.sales)))
    summary = M.summary_from_totals(totals, C.conform_catalog(i.catalog))
    lines = report_lines(summary, R.top_products(m.product_sales, k), run_date, k)
    write_report(lines, S.snapshot_path(work_folder(spark, "sales_report"), "report", run_date))
    return lines


def raw_snapshot(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Snapshot the three raw inputs under the run date; one row per table as read back."""
    run_date = run_date or today()
    root = work_folder(spark, "raw_snapshot")
    back = D.snapshot_inputs(read_inputs(spark, folder), root, run_date)
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table"),
            F.lit(run_date).alias("run_date"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in (("products", back.catalog), ("sales", back.sales), ("inventory", back.inventory))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def enriched_snapshot(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Gate the raw inputs, then write merged sales for the date only if every check passed."""
    run_date = run_date or today()
    root = work_folder(spark, "enriched_snapshot")
    i = read_inputs(spark, folder)
    schema = StructType(
        [StructField("run_date", StringType()), StructField("written", BooleanType()), StructField("n_rows", LongType())]
    )
    try:
        Q.run_gate(Q.quality_gate(i.catalog, i.inventory, i.sales))
    except Q.QualityGateError:
        return spark.createDataFrame([(run_date, False, 0)], schema)
    merged = _metrics(i.sales, i.catalog, i.inventory, check=False).merged
    S.write_snapshot(merged, root, "merged", run_date)
    back = S.read_snapshot(spark, root, "merged", run_date)
    return back.agg(F.count("*").alias("n_rows")).select(
        F.lit(run_date).alias("run_date"), F.lit(True).alias("written"), "n_rows"
    )


def daily_sales_job(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Run the daily batch into a new output folder; returns the gate table."""
    run = D.run_daily(read_inputs(spark, folder), work_folder(spark, "daily"), run_date or today())
    return run.gate(spark)


def quarantine_and_publish(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Set flagged input rows apart, publish the day's results from the rest, and read the product rollup back."""
    run_date, root = run_date or today(), work_folder(spark, "quarantine_and_publish")
    publish_without_flagged(read_inputs(spark, folder), root, run_date)
    return D.read_product_sales(spark, root, run_date)


def daily_job_restart(
    spark: SparkSession, folder: str, run_date: str | None = None, stop_after: str = "snapshots_written"
) -> DataFrame:
    """Stop the daily batch after a stage, rerun it, and list the date's outputs."""
    return D.restart_after_stop(read_inputs(spark, folder), work_folder(spark, "daily"), run_date or today(), stop_after)

