"""stockroom: retail sales and inventory analytics on Spark.

Ingests a product catalog, sale records and stock levels, enriches sales
through validated many-to-one lookups, computes critical-stock flags, sales by
category, best sellers, estimated profit and sales bands, and publishes the
results only after distributed data-quality checks pass.

The main entry points are importable from here; ``stockroom.jobs`` holds a
ready-to-run job per operation over a folder of tables.
"""

from stockroom.operators.conform import conform_catalog
from stockroom.operators.quality import QualityGateError, quality_gate, run_gate
from stockroom.operators.ranking import best_sellers, top_products
from stockroom.plans.daily_job import daily_sales_job, run_daily
from stockroom.plans.enrich import enrich_sales, sales_metrics
from stockroom.sources.tables import read_inputs

__version__ = "0.1.0"

__all__ = [
    "QualityGateError",
    "best_sellers",
    "conform_catalog",
    "daily_sales_job",
    "enrich_sales",
    "quality_gate",
    "read_inputs",
    "run_daily",
    "run_gate",
    "sales_metrics",
    "top_products",
]
