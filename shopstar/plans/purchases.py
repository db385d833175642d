"""What people buy together, how often they return, and whether orders balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import instant_sql
from shopstar.operators import keep_first, number_rows
from shopstar.plans.cleaning import dedup_order_items
from shopstar.plans.star import star_view
from shopstar.plans.warehouse_sql import instant, with_warehouse
from shopstar.sources.raw import RawTables

#: Largest difference that rounded split payments may leave in a balanced order.
ROUNDING = "0.05"


def categories_bought_together_from(star: DataFrame) -> DataFrame:
    """Pairs of categories that share orders; a lift above 1 is more often than by chance."""
    baskets = star.groupBy("order_id").agg(F.sort_array(F.collect_set("product_category")).alias("c"))
    # Each order also counts once as a whole (no categories) and once per category (a pair with
    # itself), so one pass gives all counts.
    pairs = baskets.selectExpr("""explode(concat(
        array(named_struct('a', CAST(NULL AS STRING), 'b', CAST(NULL AS STRING))),
        flatten(transform(c, (a, i) -> transform(slice(c, i + 1, size(c)),
                                                 b -> named_struct('a', a, 'b', b)))))) AS p""")
    counts = pairs.groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair of categories here.
    return counts.selectExpr(
        "a AS category_a", "b AS category_b", "n AS orders_together",
        "max(CASE WHEN a = b THEN n END) OVER (PARTITION BY a) AS orders_a",
        "max(CASE WHEN a = b THEN n END) OVER (PARTITION BY b) AS orders_b",
        "max(CASE WHEN a IS NULL THEN n END) OVER () AS orders",
    ).where("category_a < category_b").selectExpr(
        "category_a", "category_b", "orders_together", "orders_a", "orders_b",
        "CAST(orders_together AS DOUBLE) * orders / (CAST(orders_a AS DOUBLE) * orders_b) AS lift")


def person_repurchase_ladder_from(orders: DataFrame, people: DataFrame) -> DataFrame:
    """How many people reach a second, third and later delivered order, and how soon.

    ``people`` names the person of each ``customer_id``.  Days between purchases are found from
    sums: a step's later days, less the earlier days of those who went on.  So no task has to
    hold one person's orders.
    """
    bought = (orders.where("order_status = 'delivered'")
              .selectExpr("order_id", "customer_id",
                          f"{instant_sql('order_purchase_timestamp')} AS purchase")
              .where("purchase IS NOT NULL").distinct()
              .join(people.where("customer_unique_id IS NOT NULL"), "customer_id")
              .selectExpr("customer_unique_id", "order_id", "purchase", "unix_date(to_date(purchase)) AS day"))
    steps = number_rows(bought, ["purchase", "order_id"], partition_by=["customer_unique_id"])
    ends = bought.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("position"),
                                                    F.max("day").alias("day"))
    ladder = (steps.selectExpr("CAST(position AS BIGINT) AS step", "1 AS person", "day", "0 AS last_day")
              .unionByName(ends.selectExpr("position AS step", "0 AS person", "0 AS day", "day AS last_day"))
              .groupBy("step").agg(F.sum("person").alias("persons"), F.sum("day").alias("days"),
                                   F.sum("last_day").alias("last_days")))
    before = ladder.selectExpr("step + 1 AS step", "persons AS persons_before",
                               "days - last_days AS days_before")
    return ladder.join(before, "step", "left").selectExpr(
        "CAST(step AS INT) AS purchase_number", "persons",
        "persons / persons_before * 100 AS continued_pct",
        "(days - days_before) / persons AS avg_days_since_previous")


def order_payment_reconciliation_from(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, what its items cost, what was paid for it, and whether the two balance.

    An order with an unknown price, freight or payment has no total on that side.
    """
    lines = dedup_order_items(items).selectExpr(
        "order_id", "true AS is_item",
        "CAST(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS amount")
    paid = payments.selectExpr("order_id", "false AS is_item", "CAST(payment_value AS DECIMAL(18,2)) AS amount")

    def total(side: str) -> str:
        return (f"CASE WHEN count_if({side} AND amount IS NULL) = 0 THEN "
                f"CAST(coalesce(sum(amount) FILTER (WHERE {side}), 0) AS DECIMAL(28,2)) END")

    sums = lines.unionByName(paid).groupBy("order_id").agg(
        F.count_if("is_item").alias("items"), F.count_if(~F.col("is_item")).alias("payments"),
        F.expr(total("is_item")).alias("charged"), F.expr(total("NOT is_item")).alias("paid"))
    return sums.selectExpr("*", "CAST(paid - charged AS DECIMAL(28,2)) AS difference").selectExpr(
        "order_id", "charged", "paid", "difference",
        f"""CASE WHEN items = 0 THEN 'no_items' WHEN payments = 0 THEN 'no_payment'
                 WHEN difference IS NULL THEN 'unknown_amount'
                 WHEN abs(difference) <= {ROUNDING} THEN 'balanced'
                 WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS status""")


def categories_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of product categories bought in the same order, with their lift."""
    return categories_bought_together_from(star_view(spark, raw_dir))


def person_repurchase_ladder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People who go on to a second, third and later purchase, across all their customer ids."""
    raw = RawTables(spark, raw_dir)
    people = keep_first(raw.table("customers", with_position=True).select(
        "customer_id", "customer_unique_id", "_file", "_row"), ["customer_id"], ["_file", "_row"])
    return person_repurchase_ladder_from(raw.orders, people.select("customer_id", "customer_unique_id"))


def order_payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each order's items cost against what was paid for it."""
    raw = RawTables(spark, raw_dir)
    return order_payment_reconciliation_from(raw.items, raw.payments)


# Reference SQL (DuckDB) over the raw tables.

CATEGORIES_BOUGHT_TOGETHER_SQL = with_warehouse("""
, c AS (SELECT DISTINCT order_id, product_category FROM star),
n AS (SELECT product_category, count(*) AS orders FROM c GROUP BY ALL),
p AS (SELECT a.product_category AS category_a, b.product_category AS category_b,
             count(*) AS orders_together
      FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_category < b.product_category
      GROUP BY ALL)
SELECT category_a, category_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM star)
         / (na.orders * nb.orders) AS lift
FROM p JOIN n na ON category_a = na.product_category JOIN n nb ON category_b = nb.product_category""")

PERSON_REPURCHASE_LADDER_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, {instant('order_purchase_timestamp')} AS purchase
           FROM shop_orders WHERE order_status = 'delivered'),
c AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS rn
      FROM (SELECT customer_id, customer_unique_id, row_number() OVER () AS pos FROM shoppers)),
r AS (SELECT CAST(purchase AS DATE) AS day, row_number() OVER w AS n,
             lag(CAST(purchase AS DATE)) OVER w AS earlier
      FROM o JOIN c USING (customer_id)
      WHERE rn = 1 AND customer_unique_id IS NOT NULL AND purchase IS NOT NULL
      WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchase, order_id)),
g AS (SELECT n, count(*) AS persons, avg(day - earlier) AS days FROM r GROUP BY n)
SELECT CAST(n AS INTEGER) AS purchase_number, persons,
       persons / lag(persons) OVER (ORDER BY n) * 100 AS continued_pct,
       days AS avg_days_since_previous
FROM g"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT ON (order_id, order_item_id) order_id,
                  CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS amount
           FROM order_lines
           ORDER BY order_id, order_item_id, product_id NULLS LAST, seller_id NULLS LAST,
                    price NULLS LAST, freight_value NULLS LAST, shipping_limit_date NULLS LAST),
c AS (SELECT order_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS charged
      FROM i GROUP BY order_id),
p AS (SELECT order_id, CASE WHEN count(*) = count(payment_value)
                            THEN sum(CAST(payment_value AS DECIMAL(18,2))) END AS paid
      FROM order_payments GROUP BY order_id),
b AS (SELECT coalesce(c.order_id, p.order_id) AS order_id, c.order_id IS NULL AS no_items,
             p.order_id IS NULL AS no_payment,
             CASE WHEN c.order_id IS NULL THEN 0 ELSE charged END AS charged,
             CASE WHEN p.order_id IS NULL THEN 0 ELSE paid END AS paid
      FROM c FULL JOIN p ON c.order_id = p.order_id)
SELECT order_id, charged, paid, paid - charged AS difference,
       CASE WHEN no_items THEN 'no_items' WHEN no_payment THEN 'no_payment'
            WHEN paid - charged IS NULL THEN 'unknown_amount'
            WHEN paid - charged BETWEEN -0.05 AND 0.05 THEN 'balanced'
            WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS status
FROM b"""
