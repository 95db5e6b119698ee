"""Alerts for products that arriving sales bring below their minimum stock.

Each batch counts down from the stock left after the batch before it. That stock is kept for products
without an alert only, in two folders that batches write in turn: a batch reads the one and replaces
the other. A batch repeated after a failure therefore starts from the same stock and replaces its own
alerts, so that none is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.metrics import critical_stock, filled_count
from stockroom.operators.replenishment import reliable_day

ALERT_COLUMNS = ("product_id", "alert_at", "stock_left", "min_stock")


def counted_stock(inventory: DataFrame) -> DataFrame:
    """Product, units left, minimum and time of the last count."""
    filled = critical_stock(inventory).select("product_id", F.col("current_stock").alias("stock_left"), "min_stock")
    return filled.join(inventory.select("product_id", "counted_at"), "product_id")


def count_down(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """The stock rows after these sales, with ``alert_at`` where they fell below the minimum.

    A product with an alert has the stock of that moment. Sales of the day of the count or before are
    in the count already. Sales are added up per product and arrival before they meet the stock.
    """
    dated = sales.select("product_id", "loaded_at", reliable_day(sales).alias("day"), filled_count(sales, "quantity").alias("units"))
    sold = dated.where("day is not null").groupBy("product_id", "loaded_at", "day").agg(F.sum("units").alias("units"))
    later = sold.join(stock, "product_id").where(F.col("day") > F.col("counted_at").cast("date"))
    arrivals = later.groupBy("product_id", "loaded_at", "stock_left", "min_stock").agg(F.sum("units").alias("units"))
    so_far = Window.partitionBy("product_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    running = arrivals.withColumn("left", F.col("stock_left") - F.sum("units").over(so_far))
    low = F.when(F.col("left") < F.col("min_stock"), F.struct("loaded_at", "left"))
    ends = running.groupBy("product_id").agg(F.min(low).alias("low"), F.max_by("left", "loaded_at").alias("last"))
    left = F.coalesce("low.left", "last", "stock_left").cast("long")
    return stock.join(ends, "product_id", "left").select("product_id", left.alias("stock_left"), "min_stock", "counted_at", F.col("low.loaded_at").alias("alert_at"))


def start_stock_alerts(stream: DataFrame, inventory: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write the alerts of each batch of arriving sales to ``target`` as soon as it is counted.

    Batches must come in order of ``loaded_at`` and not split rows of one arrival time. Products below
    their minimum at the count have their alert before the first batch.
    """
    spark = stream.sparkSession
    stock = counted_stock(inventory)
    short = stock.where("stock_left < min_stock").withColumn("alert_at", F.col("counted_at"))
    short.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{target}/alerts/batch=-1")
    first = stock.where("stock_left >= min_stock")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(first.schema).parquet(f"{target}/stock/turn={(batch_id - 1) % 2}") if batch_id else first
        counted = count_down(batch, before).persist()
        counted.where("alert_at is not null").select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{target}/alerts/batch={batch_id}")
        counted.where("alert_at is null").select(*first.columns).write.mode("overwrite").parquet(f"{target}/stock/turn={batch_id % 2}")
        counted.unpersist()

    return stream.writeStream.queryName("stock_alerts").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def read_stock_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{target}/alerts").select(*ALERT_COLUMNS)
