"""The short run report, in Spanish as the business reads it.

The report is built as a DataFrame of ``(line_no, line)`` from the run summary
and the top products, so it is computed by the cluster like any other output
and written as one small text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Printed in place of a missing product title.
NULL_TITLE = "(sin título)"


def report_lines(summary: DataFrame, top: DataFrame, run_date: str, k: int = 5) -> DataFrame:
    """Report lines from a one-row run summary and the ranked top products.

    Revenue prints with two decimals and no thousands separators; titles print
    verbatim, trailing spaces included.
    """
    header = [
        F.lit(f"# Reporte pipeline {run_date}"),
        F.lit(""),
        F.format_string("- Total filas merged: %d", F.col("n_rows")),
        F.format_string("- Categorías detectadas: %d", F.col("n_categories")),
        F.lit(""),
        F.lit(f"## Top {k} productos por cantidad"),
    ]
    head = summary.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("line_no"), text.alias("line")) for i, text in enumerate(header, 1)]))
    )
    items = top.select(
        (F.col("rank") + len(header)).cast("int").alias("line_no"),
        F.format_string(
            "- %s (id:%d): %d unidades, ingreso estimado: %.2f",
            F.coalesce(F.col("title"), F.lit(NULL_TITLE)),
            F.col("product_id"),
            F.col("total_quantity"),
            F.col("estimated_revenue"),
        ).alias("line"),
    )
    return head.unionByName(items).orderBy("line_no")


def write_report(lines: DataFrame, path: str) -> None:
    """Write the lines in order as one text file, replacing the folder."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
