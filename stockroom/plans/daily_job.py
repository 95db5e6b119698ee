"""The daily batch: snapshot, gate, publish, report.

1. Snapshot the raw catalog, sales and inventory under the run date, before
   any validation, and read the snapshots back so every later step sees the
   same rows and no source is read twice.
2. Run the quality gate over the raw snapshots as its own action.  A failing
   gate stops the run here, naming the first failing check; only the raw
   snapshots of the date were written.
3. Publish merged sales (Parquet), both rollups (CSV, products in best-seller
   order) and, last, the report.  Each output replaces its run-date folder and
   ends with a ``_SUCCESS`` marker; the report's marker marks a finished run.

Every write replaces its folder through Spark's committer, so a run stopped
at any point and run again for the same date leaves exactly what one
uninterrupted run leaves.  Other dates are never touched.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from stockroom.operators.metrics import PRODUCT_COLUMNS
from stockroom.operators.quality import QualityGateError, quality_gate, require_columns, run_gate
from stockroom.operators.ranking import best_seller_order, top_products
from stockroom.plans.enrich import sales_metrics
from stockroom.plans.report import report_lines, write_report
from stockroom.sources.csv import read_csv, write_csv
from stockroom.sources.http import fetch_all_pages
from stockroom.sources.sinks import is_complete, read_snapshot, reopen_text, snapshot_path, write_snapshot
from stockroom.sources.tables import ShopInputs

log = logging.getLogger(__name__)

RAW_TABLES = (("products", "catalog"), ("sales", "sales"), ("inventory", "inventory"))
OUTPUTS = (
    ("raw_products", "products", "parquet"),
    ("raw_sales", "sales", "parquet"),
    ("raw_inventory", "inventory", "parquet"),
    ("merged", "merged", "parquet"),
    ("ventas_categoria", "ventas_categoria", "csv"),
    ("ventas_producto", "ventas_producto", "csv"),
    ("report", "report", "text"),
)
STAGES = ("ingested", "snapshots_written", "gate_passed", "merged_written", "rollups_written", "report_written")

GATE_SCHEMA = StructType(
    [
        StructField("check_order", IntegerType()),
        StructField("check_name", StringType()),
        StructField("n_violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)


@dataclass
class DailyRun:
    """Outcome of a daily run: the gate rows, whether the date was published, and what arrived."""

    run_date: str
    gate_rows: list
    published: bool
    profile: list | None = None

    def ingest_profile(self, spark: SparkSession) -> DataFrame:
        """Rows and columns of each raw input, counted while its snapshot was written."""
        schema = StructType(
            [StructField("source", StringType()), StructField("n_rows", LongType()), StructField("n_columns", IntegerType())]
        )
        return spark.createDataFrame(self.profile or [], schema)

    def gate(self, spark: SparkSession) -> DataFrame:
        rows = [(r["check_order"], r["check_name"], r["n_violations"], r["passed"]) for r in self.gate_rows]
        return spark.createDataFrame(rows, GATE_SCHEMA).orderBy("check_order")


def output_path(root: str, name: str, run_date: str) -> str:
    """The folder of one output for one run date."""
    return snapshot_path(root, name, run_date)


def snapshot_inputs(inputs: ShopInputs, root: str, run_date: str, profile: list | None = None) -> ShopInputs:
    """Write the raw inputs for the date and return them as read back.

    When ``profile`` is a list, it receives ``(source, n_rows, n_columns)`` per
    input, counted by an observation on the write itself (no extra scan).
    """
    spark = inputs.sales.sparkSession
    for table, attr in RAW_TABLES:
        df = getattr(inputs, attr)
        seen = Observation(f"ingest_{table}")
        write_snapshot(df.observe(seen, F.count(F.lit(1)).alias("n_rows")), root, table, run_date)
        if profile is not None:
            profile.append((table, int(seen.get["n_rows"]), len(df.columns)))
    return ShopInputs(
        catalog=read_snapshot(spark, root, "products", run_date),
        sales=read_snapshot(spark, root, "sales", run_date),
        inventory=read_snapshot(spark, root, "inventory", run_date),
    )


def daily_sales_job(
    inputs: ShopInputs,
    root: str,
    run_date: str,
    k: int = 5,
    on_stage: Callable[[str], None] | None = None,
    repair: Callable[[ShopInputs], ShopInputs] | None = None,
) -> DailyRun:
    """Run the daily batch for one date; raises QualityGateError when the gate fails.

    ``repair`` may change the inputs between their snapshots and the gate.
    """
    spark = inputs.sales.sparkSession
    notify = on_stage or (lambda stage: None)
    require_columns(inputs.sales, inputs.catalog, inputs.inventory)
    notify("ingested")

    profile: list = []
    raw = snapshot_inputs(inputs, root, run_date, profile)
    notify("snapshots_written")
    log.info("daily run %s received %s", run_date, profile)
    if repair is not None:
        raw = repair(raw)

    try:
        gate_rows = run_gate(quality_gate(raw.catalog, raw.inventory, raw.sales))
    except QualityGateError as failure:
        failure.profile = profile
        raise
    notify("gate_passed")

    # The report comes last and marks a finished run, so an earlier run's must not stand beside new tables.
    reopen_text(spark, output_path(root, "report", run_date))
    metrics = sales_metrics(raw.sales, raw.catalog, raw.inventory, check=False, keep_totals=True)
    write_snapshot(metrics.merged, root, "merged", run_date)
    notify("merged_written")

    write_csv(metrics.category_sales.orderBy(F.asc_nulls_last("category")), output_path(root, "ventas_categoria", run_date))
    write_csv(
        metrics.product_sales.orderBy(*best_seller_order()),
        output_path(root, "ventas_producto", run_date),
        single_file=False,
    )
    notify("rollups_written")

    lines = report_lines(metrics.summary, top_products(metrics.product_sales, k), run_date, k)
    write_report(lines, output_path(root, "report", run_date))
    notify("report_written")
    log.info("daily run %s published", run_date)
    return DailyRun(run_date, gate_rows, True, profile)


def run_daily(inputs: ShopInputs, root: str, run_date: str, **kwargs) -> DailyRun:
    """Run the batch and report a failing gate as an unpublished run instead of raising."""
    try:
        return daily_sales_job(inputs, root, run_date, **kwargs)
    except QualityGateError as failure:
        log.warning("daily run %s not published: %s", run_date, failure)
        return DailyRun(run_date, failure.gate_rows, False, getattr(failure, "profile", None))


PRODUCT_TYPES = {
    "product_id": "bigint",
    "total_quantity": "bigint",
    "avg_price": "double",
    "estimated_revenue": "double",
    "estimated_cost": "double",
    "estimated_profit": "double",
    "profit_margin": "double",
}


def run_from_sources(
    pages: DataFrame, sales_csv: str, inventory_csv: str, root: str, run_date: str, timeout: float = 30.0, **options
) -> DailyRun:
    """Run the daily batch from product-API pages and two CSV files.

    ``pages`` lists the API's pages (``fetch_id``, ``source_url``). A page that cannot be fetched or read
    stops the run with its name before anything is written for the date. Sales need no category of
    their own; the catalog's counts.
    """
    spark = pages.sparkSession
    catalog = fetch_all_pages(pages, timeout).select("id", "title", "price", "category")
    inputs = ShopInputs(
        catalog=catalog,
        sales=read_csv(spark, sales_csv),
        inventory=read_csv(spark, inventory_csv, {"product_id": "bigint", "current_stock": "double", "min_stock": "bigint"}),
    )
    return daily_sales_job(inputs, root, run_date, **options)


def read_product_sales(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """The product rollup that a run published for a date."""
    path = output_path(root, "ventas_producto", run_date)
    return read_csv(spark, path, PRODUCT_TYPES, multi_line=True, null_tokens=False).select(*PRODUCT_COLUMNS)


def run_outputs(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """One row per output of a date: rows as read back, and whether it is complete."""
    rows = []
    for name, folder, fmt in OUTPUTS:
        path = output_path(root, folder, run_date)
        complete = is_complete(spark, path)
        n = 0
        if complete:
            reader = spark.read.format(fmt)
            if fmt == "csv":
                reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
            n = reader.load(path).count()
        rows.append((name, n, complete))
    schema = StructType(
        [StructField("output", StringType()), StructField("n_rows", LongType()), StructField("complete", BooleanType())]
    )
    return spark.createDataFrame(rows, schema)


class StopRequested(RuntimeError):
    """Raised by a stage hook to stop a run at a chosen point."""


def stop_at(stage: str) -> Callable[[str], None]:
    """A stage hook that stops the run right after ``stage``."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")

    def hook(current: str) -> None:
        if current == stage:
            raise StopRequested(stage)

    return hook


def restart_after_stop(inputs: ShopInputs, root: str, run_date: str, stop_after: str, **kwargs) -> DataFrame:
    """Run the batch, stop it after a stage, run it again, and list the date's outputs."""
    try:
        run_daily(inputs, root, run_date, on_stage=stop_at(stop_after), **kwargs)
    except StopRequested:
        log.info("run %s stopped after %s", run_date, stop_after)
    run_daily(inputs, root, run_date, **kwargs)
    return run_outputs(inputs.sales.sparkSession, root, run_date)


__all__ = [
    "DailyRun",
    "StopRequested",
    "daily_sales_job",
    "read_product_sales",
    "restart_after_stop",
    "run_from_sources",
    "run_daily",
    "run_outputs",
    "snapshot_inputs",
    "stop_at",
]
