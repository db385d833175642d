"""Reference SQL (DuckDB dialect) for the warehouse build, used to test the Spark jobs.

``WAREHOUSE_SQL`` is a WITH-chain over the raw tables registered as views under their file
names.  It defines ``master``, ``dim_date``, ``dim_customers``, ``dim_products``,
``dim_sellers``, ``fact`` and ``star`` with the same rules as the Spark jobs; each report's
reference query appends its own CTEs and final SELECT (see :func:`with_warehouse`).
"""

from __future__ import annotations

INSTANT_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
SPACE_CLASS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _instant(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{INSTANT_RE}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def _title(text: str) -> str:
    runs = f"regexp_extract_all({text}, '(\\p{{L}}+|\\P{{L}}+)')"
    return (f"CASE WHEN {text} IS NOT NULL THEN array_to_string(list_transform({runs}, "
            f"lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') END")


def _days(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch({later}) - epoch({earlier})) / 86400) AS INTEGER)"


def _half_even(x: str) -> str:
    return f"(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100)"


WAREHOUSE_SQL = f"""
WITH
orders_p AS (
  SELECT order_id, customer_id, order_status,
         {_instant('order_purchase_timestamp')} AS purchase_timestamp,
         {_instant('order_delivered_customer_date')} AS delivered_timestamp,
         {_instant('order_estimated_delivery_date')} AS estimated_timestamp
  FROM shop_orders),
latest_review AS (
  SELECT order_id, review_score FROM (
    SELECT order_id, review_score, row_number() OVER (
             PARTITION BY order_id
             ORDER BY {_instant('review_creation_date')} DESC NULLS LAST,
                      review_score DESC NULLS LAST, review_id ASC NULLS LAST) AS rn
    FROM order_reviews) WHERE rn = 1),
largest_payment AS (
  SELECT order_id, payment_type, payment_installments, payment_value FROM (
    SELECT *, row_number() OVER (
             PARTITION BY order_id
             ORDER BY payment_value DESC NULLS LAST, payment_type ASC NULLS LAST,
                      payment_installments ASC NULLS LAST,
                      payment_sequential ASC NULLS LAST) AS rn
    FROM order_payments) WHERE rn = 1),
translation AS (
  SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
  FROM category_names GROUP BY product_category_name),
joined AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.purchase_timestamp,
         o.delivered_timestamp, o.estimated_timestamp,
         c.customer_city, c.customer_state, c.customer_zip_code_prefix,
         i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         p.product_category_name, p.product_weight_g, p.product_length_cm,
         p.product_height_cm, p.product_width_cm, s.seller_city, s.seller_state,
         t.product_category_name_english, r.review_score,
         pay.payment_type, pay.payment_installments, pay.payment_value
  FROM orders_p o
  JOIN shoppers c ON c.customer_id = o.customer_id
  JOIN order_lines i ON i.order_id = o.order_id
  JOIN catalog_products p ON p.product_id = i.product_id
  JOIN merchants s ON s.seller_id = i.seller_id
  LEFT JOIN translation t ON t.product_category_name = p.product_category_name
  LEFT JOIN latest_review r ON r.order_id = o.order_id
  LEFT JOIN largest_payment pay ON pay.order_id = o.order_id),
delivered AS (
  SELECT *,
         CAST({_days('delivered_timestamp', 'purchase_timestamp')} AS DOUBLE) AS delivery_days,
         CAST({_days('delivered_timestamp', 'estimated_timestamp')} AS DOUBLE) AS delay_days,
         product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
  FROM joined WHERE order_status = 'delivered'),
master_medians AS (
  SELECT median(delivery_days) AS m_days, median(CAST(product_weight_g AS DOUBLE)) AS m_weight,
         median(CAST(product_length_cm AS DOUBLE)) AS m_length,
         median(CAST(product_height_cm AS DOUBLE)) AS m_height,
         median(CAST(product_width_cm AS DOUBLE)) AS m_width,
         median(CAST(product_volume_cm3 AS DOUBLE)) AS m_volume
  FROM delivered),
filled AS (
  SELECT d.order_id, d.order_item_id, d.customer_id, d.customer_city, d.customer_state,
         d.customer_zip_code_prefix, d.product_id, d.seller_id, d.seller_city, d.seller_state,
         coalesce(d.product_category_name_english, d.product_category_name, 'unknown')
           AS product_category,
         d.order_status, d.purchase_timestamp, d.delivered_timestamp, d.estimated_timestamp,
         CAST(d.price AS DECIMAL(18,2)) AS price,
         CAST(d.freight_value AS DECIMAL(18,2)) AS freight_value,
         coalesce(d.payment_type, 'unknown') AS payment_type,
         CAST(d.payment_installments AS INTEGER) AS payment_installments,
         CAST(d.payment_value AS DECIMAL(18,2)) AS payment_value,
         coalesce(CAST(d.review_score AS DOUBLE), 0.0) AS review_score,
         coalesce(d.delivery_days, (SELECT m_days FROM master_medians)) AS delivery_days,
         coalesce(d.delay_days, 0.0) AS delivery_delay_days,
         CASE WHEN d.delay_days >= 1 THEN 1 ELSE 0 END AS is_late,
         coalesce(CAST(d.product_weight_g AS DOUBLE), (SELECT m_weight FROM master_medians)) AS product_weight_g,
         coalesce(CAST(d.product_length_cm AS DOUBLE), (SELECT m_length FROM master_medians)) AS product_length_cm,
         coalesce(CAST(d.product_height_cm AS DOUBLE), (SELECT m_height FROM master_medians)) AS product_height_cm,
         coalesce(CAST(d.product_width_cm AS DOUBLE), (SELECT m_width FROM master_medians)) AS product_width_cm,
         coalesce(CAST(d.product_volume_cm3 AS DOUBLE), (SELECT m_volume FROM master_medians)) AS product_volume_cm3,
         CAST(year(d.purchase_timestamp) AS INTEGER) AS purchase_year,
         CAST(month(d.purchase_timestamp) AS INTEGER) AS purchase_month,
         CAST(quarter(d.purchase_timestamp) AS INTEGER) AS purchase_quarter,
         dayname(d.purchase_timestamp) AS purchase_weekday,
         CAST(d.purchase_timestamp AS DATE) AS purchase_date
  FROM delivered d),
master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY order_id, order_item_id
             ORDER BY product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST,
                      customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST,
                      customer_state NULLS LAST) AS rn
    FROM filled) WHERE rn = 1),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(strftime(d, '%W') AS INTEGER) AS week_of_year,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
         dayname(d) AS weekday_name, isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY))),
customers_first AS (
  SELECT * EXCLUDE (rn, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM shoppers)) WHERE rn = 1),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
         coalesce({_title(_strip('customer_city'))}, 'unknown') AS customer_city,
         coalesce(upper({_strip('customer_state')}), 'unknown') AS customer_state,
         customer_zip_code_prefix AS customer_zip
  FROM customers_first),
sellers_first AS (
  SELECT * EXCLUDE (rn, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM merchants)) WHERE rn = 1),
dim_sellers AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key, seller_id,
         coalesce({_title(_strip('seller_city'))}, 'unknown') AS seller_city,
         coalesce(upper({_strip('seller_state')}), 'unknown') AS seller_state,
         seller_zip_code_prefix AS seller_zip
  FROM sellers_first),
products_first AS (
  SELECT * EXCLUDE (rn, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM catalog_products)) WHERE rn = 1),
products_shaped AS (
  SELECT p.product_id,
         {_strip(_title("replace(coalesce(t.product_category_name_english, p.product_category_name, 'unknown'), '_', ' ')"))}
           AS product_category,
         CAST(p.product_weight_g AS DOUBLE) AS product_weight_g,
         CAST(p.product_length_cm AS DOUBLE) AS product_length_cm,
         CAST(p.product_height_cm AS DOUBLE) AS product_height_cm,
         CAST(p.product_width_cm AS DOUBLE) AS product_width_cm,
         {_half_even('p.product_length_cm * p.product_height_cm * p.product_width_cm')}
           AS product_volume_cm3
  FROM products_first p LEFT JOIN translation t
    ON t.product_category_name = p.product_category_name),
product_medians AS (
  SELECT median(product_weight_g) AS m_weight, median(product_length_cm) AS m_length,
         median(product_height_cm) AS m_height, median(product_width_cm) AS m_width,
         median(product_volume_cm3) AS m_volume
  FROM products_shaped),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id,
         product_category,
         coalesce(product_weight_g, (SELECT m_weight FROM product_medians)) AS product_weight_g,
         coalesce(product_length_cm, (SELECT m_length FROM product_medians)) AS product_length_cm,
         coalesce(product_height_cm, (SELECT m_height FROM product_medians)) AS product_height_cm,
         coalesce(product_width_cm, (SELECT m_width FROM product_medians)) AS product_width_cm,
         coalesce(product_volume_cm3, (SELECT m_volume FROM product_medians)) AS product_volume_cm3
  FROM products_shaped),
fact_base AS (
  SELECT m.order_id, m.order_item_id, c.customer_key, p.product_key, s.seller_key,
         d.date_key, m.order_status, m.payment_type,
         coalesce(m.payment_installments, 0) AS payment_installments, m.price,
         m.freight_value, CAST(m.price + m.freight_value AS DECIMAL(18,2)) AS total_revenue,
         m.payment_value, m.review_score, m.delivery_days, m.delivery_delay_days,
         m.is_late = 1 AS is_late, m.purchase_timestamp, m.delivered_timestamp
  FROM master m
  JOIN dim_customers c ON c.customer_id = m.customer_id
  JOIN dim_products p ON p.product_id = m.product_id
  JOIN dim_sellers s ON s.seller_id = m.seller_id
  JOIN dim_date d ON d.full_date = m.purchase_date),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS order_item_key,
         * FROM fact_base),
star AS (
  SELECT f.order_item_key, f.order_id, f.order_item_id, f.order_status, f.payment_type,
         f.payment_installments, f.price, f.freight_value, f.total_revenue, f.payment_value,
         f.review_score, f.delivery_days, f.delivery_delay_days, f.is_late,
         f.purchase_timestamp, f.delivered_timestamp, c.customer_id, c.customer_city,
         c.customer_state, p.product_id, p.product_category, p.product_weight_g,
         p.product_volume_cm3, s.seller_id, s.seller_city, s.seller_state,
         d.full_date AS purchase_date, d.year AS purchase_year, d.month AS purchase_month,
         d.month_name, d.quarter AS purchase_quarter, d.weekday_name AS purchase_weekday,
         d.is_weekend
  FROM fact f
  JOIN dim_customers c ON c.customer_key = f.customer_key
  JOIN dim_products p ON p.product_key = f.product_key
  JOIN dim_sellers s ON s.seller_key = f.seller_key
  JOIN dim_date d ON d.date_key = f.date_key)
"""


def with_warehouse(body: str) -> str:
    """A complete reference query: the warehouse chain, then ``body``.

    ``body`` either starts with ``SELECT`` or continues the WITH chain with ``, name AS (...)``.
    """
    body = body.strip()
    return WAREHOUSE_SQL + ("\n" if body.startswith(",") else "\n") + body


def half_even(x: str) -> str:
    """DuckDB form of rounding a double to 2 places with halves to even."""
    return _half_even(x)


def ratio_half_up(numerator: str, denominator: str, places: int = 2, factor: int = 1) -> str:
    """DuckDB form of the exact half-away-from-zero rounding of factor * n / d."""
    n = f"(CAST(({numerator}) * 100 AS HUGEINT) * {factor * 10 ** places})"
    d = f"CAST(({denominator}) * 100 AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * {q} AS DOUBLE)"
            f" / {float(10 ** places)} END")


def instant(col: str) -> str:
    """DuckDB form of strict yyyy-MM-dd HH:mm:ss parsing."""
    return _instant(col)


def days_between(later: str, earlier: str) -> str:
    return _days(later, earlier)
