"""Declared schemas of the raw input tables and of the warehouse tables.

Raw timestamps arrive as text and are parsed by the jobs, so they are declared as strings;
zip prefixes are text from the start so leading zeros survive.
"""

from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S))

ORDER_ITEMS = _struct(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", D), ("freight_value", D))

PAYMENTS = _struct(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D))

REVIEWS = _struct(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S))

CUSTOMERS = _struct(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S))

PRODUCTS = _struct(
    ("product_id", S), ("product_category_name", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", D),
    ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D))

SELLERS = _struct(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S))

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", S), ("product_category_name_english", S))

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S))

#: Default file name of each raw table, by role.
RAW_TABLE_NAMES = {
    "orders": "shop_orders",
    "items": "order_lines",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "customers": "shoppers",
    "products": "catalog_products",
    "sellers": "merchants",
    "categories": "category_names",
    "geolocation": "zip_geo",
}

#: Declared schema of each raw table, by file name.
RAW_SCHEMAS = {
    "shop_orders": ORDERS,
    "order_lines": ORDER_ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "shoppers": CUSTOMERS,
    "catalog_products": PRODUCTS,
    "merchants": SELLERS,
    "category_names": CATEGORY_TRANSLATION,
    "zip_geo": GEOLOCATION,
}

#: Timestamp text columns of the raw tables.
ORDER_TIMESTAMP_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date"]

#: Warehouse tables in load order.
WAREHOUSE_TABLES = ["dim_date", "dim_customers", "dim_products", "dim_sellers", "fact_orders"]
GOLD_TABLES = ["gold_monthly_revenue", "gold_category_performance",
               "gold_seller_performance", "gold_customer_segments"]
