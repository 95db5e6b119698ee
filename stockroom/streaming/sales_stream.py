"""Keeping results current while sale records arrive.

Sale records land as Parquet files in a folder, in arrival order; a
Structured Streaming query picks them up in micro-batches.  The catalog and
stock tables are fixed lookups joined to each batch (stream-static joins).

* ``start_enriched_append`` appends enriched, flagged rows to a Parquet
  table through the file sink, whose commit log makes every batch land
  exactly once, also across restarts.
* ``start_category_totals`` writes what each batch adds to the categories; the
  total is the sum over all batches, so no state is kept.
* ``start_product_rollup`` and ``start_quality_counts`` keep running aggregates in the state store
  (update mode) and write each batch's changed rows to
  ``<target>/batch_id=<n>``, replacing that folder, so a batch replayed after
  a failure overwrites its own output.  :func:`read_latest` takes the newest
  row per key.  The running totals are keyed by product, so their streaming
  plans hold no join to the catalog and a hot product meets only partial
  aggregation; catalog columns are joined per batch to the changed products
  only.  The quality counts join the catalog's distinct categories, broadcast
  after counting them.

Progress is saved in each query's checkpoint folder: a restarted query
resumes after the last committed batch, neither losing nor double-counting
rows.  Lateness does not matter: totals are not windowed, so no row is
dropped, and the state holds one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockroom.functions.numeric import amount, line_value, money, money_sum
from stockroom.operators import metrics as M
from stockroom.operators.conform import conform_catalog
from stockroom.operators.joins import BROADCAST_LIMIT_BYTES, lookup_join
from stockroom.operators.keys import cast_key, validate_lookup_inputs
from stockroom.operators.quality import distinct_categories, invalid_date


def read_sales_stream(
    spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Sale records as a stream of the files landing in a folder, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def merged_stream(
    stream: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    columns: Sequence[str],
    broadcast_catalog: bool = False,
    broadcast_inventory: bool = False,
) -> DataFrame:
    """Merged sales of a stream: catalog and stock columns, filled counts, price and flag."""
    sales = cast_key(stream.select(*columns))
    conformed = conform_catalog(catalog)
    inventory_k = cast_key(inventory)
    enriched = lookup_join(sales, F.broadcast(conformed) if broadcast_catalog else conformed, "product_id", ("_x", "_y"))
    enriched = lookup_join(enriched, F.broadcast(inventory_k) if broadcast_inventory else inventory_k, "product_id", ("", "_inv"))
    return M.merged_sales(enriched)


def _start(df: DataFrame, name: str, checkpoint: str, writer) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )


def _batch_writer(target: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{target.rstrip('/')}/batch_id={batch_id}"
        )

    return write


def read_latest(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key across the batch folders of a running aggregate."""
    rows = spark.read.parquet(target)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    return latest.select(*keys, "r.*")


def start_enriched_append(
    stream: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append merged rows of every arriving sale to a Parquet table, exactly once.

    One action before the start checks the lookup keys and measures both
    lookup tables; each is broadcast to the micro-batches when under the
    broadcast limit, so arriving rows are joined where they land.
    """
    numbers = validate_lookup_inputs(None, conform_catalog(catalog), inventory, measure=True)
    merged = merged_stream(
        stream,
        catalog,
        inventory,
        columns,
        broadcast_catalog=numbers["catalog_bytes"] <= BROADCAST_LIMIT_BYTES,
        broadcast_inventory=numbers["inventory_bytes"] <= BROADCAST_LIMIT_BYTES,
    )
    return (
        merged.writeStream.queryName("enriched_append")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )


def start_category_totals(
    stream: DataFrame, catalog: DataFrame, columns: Sequence[str], target: str, checkpoint: str
) -> StreamingQuery:
    """Running sum of price * quantity per catalog category.

    Each batch totals its sales per product, joins those totals to the catalog and writes what it
    adds to each category. Nothing written earlier is read, so a batch costs the same however many
    came before, and a replayed batch overwrites its own ``batch_id`` folder.
    """
    sales = M.priced_sales(cast_key(stream.select(*columns)))
    lookup = conform_catalog(catalog).select("product_id", "category")

    def added(batch: DataFrame) -> DataFrame:
        value = money_sum(line_value(F.col("price"), F.col("quantity"))).alias("value")
        per_product = batch.groupBy("product_id").agg(value)
        by_category = per_product.join(lookup, "product_id", "left").groupBy("category")
        return by_category.agg(money_sum(F.col("value")).alias("value"))

    return _start(sales, "category_totals", checkpoint, _batch_writer(target, added))


def read_category_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current category totals: the sum of what each batch of :func:`start_category_totals` added."""
    return spark.read.parquet(target).groupBy("category").agg(amount(money_sum(F.col("value"))).alias("total_sales"))


def start_product_rollup(
    stream: DataFrame,
    catalog: DataFrame,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    cost_ratio: float = M.COST_RATIO,
) -> StreamingQuery:
    """Running per-product totals, finished into product rows at each batch."""
    sales = M.priced_sales(cast_key(stream.select(*columns)))
    totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum(money(F.col("price"))).alias("price_sum"),
        F.count("*").alias("n_rows"),
    )
    conformed = conform_catalog(catalog)

    def finish(batch: DataFrame) -> DataFrame:
        return M.product_rollup_from_totals(batch, conformed, cost_ratio)

    return _start(totals, "product_rollup", checkpoint, _batch_writer(target, finish))


def start_quality_counts(
    stream: DataFrame,
    catalog: DataFrame,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    max_broadcast_categories: int = 100_000,
) -> StreamingQuery:
    """Running counts of invalid sale dates and of rows with an unknown category.

    The catalog's distinct categories are counted before the stream starts and
    broadcast when there are at most ``max_broadcast_categories``; otherwise
    only rows that carry a category meet the join, so rows without one (most
    of them) never gather in one task.
    """
    sales = stream.select(*columns).withColumn("_bad_date", invalid_date(stream))
    known = distinct_categories(catalog).select(F.col("category").alias("_known"))
    if known.count() <= max_broadcast_categories:
        flagged = sales.join(F.broadcast(known), sales["category"] == known["_known"], "left")
    else:
        with_category = sales.where(F.col("category").isNotNull())
        flagged = with_category.join(known, with_category["category"] == known["_known"], "left").unionByName(
            sales.where(F.col("category").isNull()).withColumn("_known", F.lit(None).cast("string"))
        )
    unknown = F.col("category").isNotNull() & F.col("_known").isNull()
    counts = flagged.groupBy(F.lit(1).alias("_all")).agg(
        F.count_if(F.col("_bad_date")).alias("invalid_sale_date"),
        F.count_if(unknown).alias("unknown_category"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        pairs = [
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n_violations"))
            for n in ("invalid_sale_date", "unknown_category")
        ]
        return batch.select(F.inline(F.array(*pairs)))

    return _start(counts, "quality_counts", checkpoint, _batch_writer(target, finish))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has landed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
