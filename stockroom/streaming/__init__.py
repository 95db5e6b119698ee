"""Structured Streaming jobs over sale records landing as files."""

from stockroom.streaming.sales_stream import (
    merged_stream,
    read_category_totals,
    read_latest,
    read_sales_stream,
    run_to_end,
    start_category_totals,
    start_enriched_append,
    start_product_rollup,
    start_quality_counts,
)

__all__ = [
    "merged_stream",
    "read_category_totals",
    "read_latest",
    "read_sales_stream",
    "run_to_end",
    "start_category_totals",
    "start_enriched_append",
    "start_product_rollup",
    "start_quality_counts",
]
