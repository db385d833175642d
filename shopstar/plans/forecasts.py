"""What comes next: which new orders will arrive late, and what each category will sell."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import epoch_seconds_sql, instant_sql
from shopstar.operators.joins import join_spreading_hot_keys
from shopstar.operators.storage import overwrite_table, read_stored, table_path
from shopstar.plans.cleaning import dedup_order_items, parse_order_timestamps
from shopstar.plans.star import star_view
from shopstar.session import scratch_folder
from shopstar.sources.raw import RawTables

#: What is known of an order when it is placed.
FEATURES = ["promised_days", "no_promise", "handling_days", "items", "freight", "weight", "same_state"]


def days_sql(later: str, earlier: str, most: int) -> str:
    """Days between two instants, from 0 to ``most``; 0 where one is missing."""
    days = f"({epoch_seconds_sql(later)} - {epoch_seconds_sql(earlier)}) / 86400"
    return f"CAST(coalesce(least(greatest({days}, 0), {most}), 0) AS DOUBLE)"


def purchase_facts(raw: RawTables) -> DataFrame:
    """One row per order with a purchase time: :data:`FEATURES`, and whether it came late.

    ``was_late`` is NULL unless the order is delivered with both times known; a full day counts
    as late.
    """
    weights = raw.products.groupBy("product_id").agg(F.max("product_weight_g").alias("grams"))
    lines = join_spreading_hot_keys(dedup_order_items(raw.items), weights, "product_id", ["order_id"], "left")
    lines = join_spreading_hot_keys(lines, raw.sellers.select("seller_id", "seller_state"), "seller_id",
                                    ["order_id"], "left")
    parcels = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freight_value").alias("cost"), F.sum("grams").alias("grams"),
        F.collect_set("seller_state").alias("seller_states"),
        F.expr(f"max({instant_sql('shipping_limit_date')})").alias("hand_over"))
    homes = raw.customers.groupBy("customer_id").agg(F.min("customer_state").alias("home"))
    orders = parse_order_timestamps(raw.orders).where("order_purchase_timestamp IS NOT NULL")
    promised, bought, arrived = (f"order_{c}" for c in (
        "estimated_delivery_date", "purchase_timestamp", "delivered_customer_date"))
    return orders.join(parcels, "order_id", "left").join(homes, "customer_id", "left").selectExpr(
        "order_id", "order_status", f"{bought} AS bought", f"{arrived} AS arrived",
        f"{days_sql(promised, bought, 90)} AS promised_days", f"double({promised} IS NULL) AS no_promise",
        f"{days_sql('hand_over', bought, 30)} AS handling_days", "double(coalesce(n, 0)) AS items",
        "log1p(greatest(coalesce(nanvl(cost, 0), 0), 0)) AS freight",
        "log1p(greatest(coalesce(nanvl(grams, 0), 0), 0)) AS weight",
        "double(coalesce(array_contains(seller_states, home), false)) AS same_state",
        f"CASE WHEN order_status = 'delivered' THEN {epoch_seconds_sql(arrived)}"
        f" - {epoch_seconds_sql(promised)} >= 86400 END AS was_late")


def train_late_model(facts: DataFrame, before: str, folder: str) -> bool:
    """Learn from orders delivered before an instant and store the model; false without any.

    The classes keep their weights, so that the probabilities match how often orders are late.
    """
    known = facts.where(f"was_late IS NOT NULL AND bought < TIMESTAMP_NTZ'{before}'"
                        f" AND arrived < TIMESTAMP_NTZ'{before}'").select(
        F.col("was_late").cast("double").alias("label"), *FEATURES)
    if known.isEmpty():
        return False
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50)]
    Pipeline(stages=steps).fit(known).write().overwrite().save(folder)
    return True


def score_late_risk(facts: DataFrame, folder: str) -> DataFrame:
    """Each order's probability of arriving late, by the stored model."""
    scored = PipelineModel.load(folder).transform(facts)
    return scored.withColumn("late_probability", vector_to_array("probability")[1])


def late_delivery_forecast(spark: SparkSession, raw_dir: str, start: str = "2018-07-01 00:00:00") -> DataFrame:
    """The late risk of all orders placed from ``start`` on, learnt from deliveries before it."""
    stored = scratch_folder(spark, "late-delivery")
    # Training reads the orders several times, so the joins behind them run once and are stored.
    overwrite_table(purchase_facts(RawTables(spark, raw_dir)), stored, "facts")
    facts, folder = read_stored(spark, stored, "facts"), table_path(stored, "model")
    newer = facts.where(f"bought >= TIMESTAMP_NTZ'{start}'")
    if train_late_model(facts, start, folder):
        newer = score_late_risk(newer, folder)
    else:
        newer = newer.withColumn("late_probability", F.lit(None).cast("double"))
    return newer.select("order_id", "late_probability", "was_late")


def category_revenue_forecast_from(star: DataFrame, year: int = 2018, month: int = 10,
                                   months: int = 3) -> DataFrame:
    """Forecast each category's revenue for some months from the given one on.

    All sales together follow a straight line through the last twelve months, plus what the same
    calendar month stood out by in earlier years.  A category gets its share of the last twelve
    months.  Sums over all categories are much steadier than one category's few sales.
    """
    start = year * 12 + month - 1
    sales = star.groupBy("product_category", F.expr("purchase_year * 12 + purchase_month - 1").alias("m")).agg(
        F.sum("total_revenue").alias("revenue"))
    past = sales.where(F.col("m") < start)
    # From here on, tables have a row per month or per category and month.
    totals = past.groupBy("m").agg(F.sum("revenue").cast("double").alias("total"))
    history = (totals.agg(F.min("m").alias("first")).selectExpr(f"explode(sequence(first, {start - 1})) AS m")
               .join(totals, "m", "left").selectExpr("m", "m % 12 AS season", "coalesce(total, 0) AS total"))
    near = "collect_list(total) OVER (ORDER BY m ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    # A month stands out against the median of the seven months around it.
    seasons = history.selectExpr("season", "total", f"sort_array({near}) AS near").where("size(near) = 7").groupBy(
        "season").agg(F.expr("avg(total - near[3])").alias("extra"))
    level = "total - coalesce(extra, 0)"
    trend = history.where(F.col("m") >= start - 12).join(seasons, "season", "left").selectExpr(
        f"avg({level}) AS level", "avg(m) AS middle",
        f"CASE WHEN count(*) >= 6 THEN regr_slope({level}, m) ELSE 0 END AS slope")
    ahead = f"explode(sequence({start}, {start + months - 1})) AS m"
    outlook = trend.selectExpr("*", ahead).withColumn("season", F.expr("m % 12")).join(
        seasons, "season", "left").selectExpr(
        "m", "greatest(level + slope * (m - middle) + coalesce(extra, 0), 0) AS expected")
    recent = past.groupBy("product_category").agg(
        F.expr(f"CAST(coalesce(sum(revenue) FILTER (WHERE m >= {start - 12}), 0) AS DOUBLE)").alias("recent"))
    shares = recent.selectExpr("product_category",
                               "coalesce(try_divide(recent, sum(recent) OVER ()), 0) AS share")
    return shares.selectExpr("*", ahead).join(outlook, "m").join(sales, ["product_category", "m"], "left").selectExpr(
        "product_category", "CAST(m div 12 AS INT) AS year", "CAST(m % 12 + 1 AS INT) AS month",
        "expected * share AS forecast_revenue", "CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS actual_revenue")


def category_revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each category's revenue forecast for the last quarter of 2018, beside what was sold."""
    return category_revenue_forecast_from(star_view(spark, raw_dir))
