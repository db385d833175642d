"""Streaming aggregates kept current as raw rows arrive: daily orders, monthly delivered
revenue (two streams matched on order id) and watermarked hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import epoch_seconds_sql, instant_sql
from shopstar.streaming.sources import read_landing, run_available


def track_daily_orders(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       delivered_status: str = "delivered") -> None:
    """Daily order counts by purchase date, late rows included however late they come.

    Orders are de-duplicated on id in streaming state, then counted per day; the complete
    result (one row per calendar day, so bounded) replaces ``table_dir`` after every batch.
    """
    orders = read_landing(spark, landing_dir, "shop_orders", files_per_batch).selectExpr(
        "order_id", "order_status",
        f"to_date({instant_sql('order_purchase_timestamp')}) AS purchase_date")
    daily = (orders.where("purchase_date IS NOT NULL").dropDuplicates(["order_id"])
             .groupBy("purchase_date")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.count_if(F.col("order_status") == delivered_status).alias("delivered_orders")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    run_available(daily.writeStream.outputMode("complete").foreachBatch(replace)
                  .option("checkpointLocation", checkpoint_dir))


def track_monthly_delivered_revenue(spark: SparkSession, orders_dir: str, items_dir: str,
                                    state_dir: str, checkpoint_dir: str,
                                    files_per_batch: int | None = None,
                                    delivered_status: str = "delivered") -> None:
    """Monthly items and revenue of delivered orders as orders and items stream in, in
    either order.

    Both streams drop repeated rows and meet in a stream-to-stream join, whose state keeps the rows
    by order id.  A micro-batch therefore only touches the orders it brings, and no earlier batch
    is read again.  The revenue of the pairs that batch n completes is written to
    ``state_dir/contrib/batch=n``, and overwritten when the batch is replayed, so a restart never
    doubles or loses a pair.  State grows with the delivered orders and all items, since a partner
    may arrive at any time.
    """
    orders = read_landing(spark, orders_dir, "shop_orders", files_per_batch).selectExpr(
        "order_id", "order_status", f"{instant_sql('order_purchase_timestamp')} AS purchase")
    orders = (orders.where((F.col("order_status") == delivered_status) & F.col("purchase").isNotNull())
                    .dropDuplicates(["order_id"]).select("order_id", "purchase"))
    items = (read_landing(spark, items_dir, "order_lines", files_per_batch)
             .select("order_id", "order_item_id", "price", "freight_value")
             .dropDuplicates(["order_id", "order_item_id"]))

    def add_up(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.year("purchase").alias("purchase_year"), F.month("purchase").alias("purchase_month"))
              .agg(F.count(F.lit(1)).alias("items"),
                   F.expr("sum(CAST(price AS DECIMAL(18,2))"
                          " + CAST(freight_value AS DECIMAL(18,2)))").alias("revenue"))
              .write.mode("overwrite").parquet(f"{state_dir}/contrib/batch={batch_id}"))

    run_available(items.join(orders, "order_id").writeStream.outputMode("append").foreachBatch(add_up)
                  .option("checkpointLocation", checkpoint_dir))


def monthly_delivered_revenue_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current monthly figures: the sum of every batch's contribution (months x batches rows)."""
    contrib = spark.read.parquet(f"{state_dir}/contrib")
    return contrib.groupBy("purchase_year", "purchase_month").agg(
        F.sum("items").cast("long").alias("items"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def track_hourly_orders(spark: SparkSession, landing_dir: str, table_dir: str,
                        checkpoint_dir: str, lateness: str = "2 hours",
                        files_per_batch: int | None = None) -> None:
    """Hourly order counts with a lateness limit.

    The event time is the purchase instant (wall-clock, read as UTC so no time zone shifts
    it).  Rows arriving after the watermark has passed their hour are dropped; repeated
    order ids within the watermark count once.  Closed hours are appended to ``table_dir``.
    """
    orders = read_landing(spark, landing_dir, "shop_orders", files_per_batch).selectExpr(
        "order_id", f"{instant_sql('order_purchase_timestamp')} AS purchase")
    timed = orders.where("purchase IS NOT NULL").selectExpr(
        "order_id", "date_trunc('HOUR', purchase) AS hour_start",
        f"timestamp_seconds({epoch_seconds_sql('purchase')}) AS event_time")
    hourly = (timed.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["order_id"])
              .groupBy(F.window("event_time", "1 hour"), "hour_start")
              .agg(F.count(F.lit(1)).alias("orders"))
              .selectExpr("hour_start", "hour_start + INTERVAL 1 HOUR AS hour_end", "orders"))
    run_available(hourly.writeStream.format("parquet").option("path", table_dir)
                  .option("checkpointLocation", checkpoint_dir).outputMode("append"))


# Reference SQL (DuckDB) for the final state of the running aggregates, over the raw tables.

DAILY_ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, order_status,
         CAST(CASE WHEN regexp_full_match(order_purchase_timestamp,
                                          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)
           AS purchase_date
  FROM shop_orders)
SELECT purchase_date, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
FROM o WHERE purchase_date IS NOT NULL GROUP BY purchase_date"""

MONTHLY_DELIVERED_REVENUE_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp,
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase
  FROM shop_orders),
i AS (SELECT * FROM (SELECT *, row_number() OVER (
                       PARTITION BY order_id, order_item_id
                       ORDER BY product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST,
                                freight_value NULLS LAST, shipping_limit_date NULLS LAST) AS rn
                     FROM order_lines) WHERE rn = 1)
SELECT CAST(year(purchase) AS INTEGER) AS purchase_year,
       CAST(month(purchase) AS INTEGER) AS purchase_month, count(*) AS items,
       CAST(sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)))
            AS DECIMAL(28,2)) AS revenue
FROM i JOIN o USING (order_id)
WHERE o.order_status = 'delivered' AND purchase IS NOT NULL
GROUP BY ALL"""
