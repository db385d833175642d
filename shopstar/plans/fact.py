"""The order-item fact table: master rows with surrogate keys resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.joins import join_spreading_hot_keys

FACT_COLUMNS = [
    "order_item_key", "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
    "date_key", "order_status", "payment_type", "payment_installments", "price",
    "freight_value", "total_revenue", "payment_value", "review_score", "delivery_days",
    "delivery_delay_days", "is_late", "purchase_timestamp", "delivered_timestamp"]

#: Order of the key lookups and the dimension each one reads.
LOOKUP_STAGES = ["customer", "product", "seller", "date"]


def _lookups(master: DataFrame, customers: DataFrame, products: DataFrame,
             sellers: DataFrame, dates: DataFrame) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("customer", customers.select("customer_id", "customer_key"), ["customer_id"]),
        ("product", products.select("product_id", "product_key"), ["product_id"]),
        ("seller", sellers.select("seller_id", "seller_key"), ["seller_id"]),
        ("date", dates.select(F.col("full_date").alias("purchase_date"), "date_key"),
         ["purchase_date"]),
    ]


def dimension_lookups(customers: DataFrame, products: DataFrame,
                      facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """What joins to the master table while it is built: the stored ``customer`` and ``product``
    (key and columns of the star view) and the ``stored_items`` of an order in the fact."""
    lookups = {
        "customer_id": customers.selectExpr(
            "customer_id", "struct(customer_key, customer_city, customer_state) AS customer"),
        "product_id": products.selectExpr(
            "product_id", "struct(product_key, product_category, product_weight_g, product_volume_cm3) AS product")}
    if facts is not None:
        lookups["order_id"] = facts.groupBy("order_id").agg(F.collect_set("order_item_id").alias("stored_items"))
    return lookups


#: Whether an item is in the fact already, judged by the ``stored_items`` of its order.
IS_STORED = "coalesce(array_contains(stored_items, order_item_id), false)"


def resolve_keys(master: DataFrame, sellers: DataFrame, dates: DataFrame) -> DataFrame:
    """Master rows, which hold their ``customer`` and ``product``, with ``seller`` and ``date_key``.

    Whatever is not found is NULL.  The calendar is tiny and broadcast.  One seller may hold a
    large part of all items.
    """
    sellers = sellers.selectExpr("seller_id", "struct(seller_key, seller_city, seller_state) AS seller")
    dates = dates.selectExpr("full_date AS purchase_date", "date_key")
    return (join_spreading_hot_keys(master, sellers, "seller_id", ["order_id", "order_item_id"], "left",
                                    counted=master)
            .join(F.broadcast(dates), "purchase_date", "left"))


#: Keys of a resolved row, in the order of the lookups.
KEYS = ["customer.customer_key", "product.product_key", "seller.seller_key", "date_key"]


def rows_after_lookups(resolved: DataFrame) -> list[int]:
    """Rows of the master table, and those left after each key lookup."""
    found = [" AND ".join(f"{key} IS NOT NULL" for key in KEYS[:n]) or "true" for n in range(len(KEYS) + 1)]
    return list(resolved.agg(*[F.expr(f"count_if({f})").alias(f"_{n}") for n, f in enumerate(found)]).first())


def fact_measures(resolved: DataFrame) -> DataFrame:
    """Derive the fact's measures on resolved rows, keeping every other column."""
    derived = {
        "payment_installments": "coalesce(payment_installments, 0)",
        "total_revenue": "CAST(price + freight_value AS DECIMAL(18,2))",
        "is_late": "is_late = 1",
    }
    kept = [f"`{c}`" for c in resolved.columns if c not in derived]
    return resolved.selectExpr(*kept, *[f"{e} AS {c}" for c, e in derived.items()])


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Fact rows without ``order_item_key``: those with all keys, measures derived.  The columns
    that the star view takes from customers, products and sellers follow, and any ``stored_items``."""
    rows = fact_measures(resolved.where(
        " AND ".join(f"{key} IS NOT NULL" for key in KEYS)))
    return rows.select(*[c for c in FACT_COLUMNS if c != "order_item_key" and c not in
                         ("customer_key", "product_key", "seller_key")],
                       "customer_id", "product_id", "seller_id", "customer.*", "product.*", "seller.*",
                       *[c for c in rows.columns if c == "stored_items"])


def key_lookup_loss(master: DataFrame, customers: DataFrame, products: DataFrame,
                    sellers: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows left after each cumulative key lookup (customer, product, seller, date).

    All stages are counted in one pass: each row is left-joined to the four dimensions and
    the count of rows still matching every lookup so far is taken per stage.
    """
    probe = master.select("order_id", "customer_id", "product_id", "seller_id", "purchase_date")
    flags = []
    for stage, dim, on in _lookups(master, customers, products, sellers, dates):
        marker = dim.select(*on).distinct().withColumn(f"_hit_{stage}", F.lit(True))
        marker = F.broadcast(marker) if stage == "date" else marker
        probe = probe.join(marker, on, "left")
        flags.append(F.coalesce(F.col(f"_hit_{stage}"), F.lit(False)))
    surviving = [F.count(F.lit(1)).alias("master")]
    alive = F.lit(True)
    for stage, flag in zip(LOOKUP_STAGES, flags):
        alive = alive & flag
        surviving.append(F.count_if(alive).alias(stage))
    counts = probe.agg(*surviving)
    stages = ["master", *LOOKUP_STAGES]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i).alias("stage_order"),
                 F.col(s).alias("rows_remaining")) for i, s in enumerate(stages)])).alias("s"))
    rows = stacked.select("s.*")
    # Five rows: a global window over them is trivially bounded.
    prev = F.lag("rows_remaining").over(Window.orderBy("stage_order"))
    return rows.select("stage", F.col("stage_order").cast("int"),
                       F.col("rows_remaining").cast("long"),
                       F.coalesce(prev - F.col("rows_remaining"), F.lit(0)).cast("long")
                       .alias("rows_lost"))
