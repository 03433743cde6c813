"""Bundles and cart reminders for the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets as ops
from ..operators import star
from . import tables
from .sql_fragments import LATEST_CUSTOMERS_CTE, LATEST_LINES_CTE, key_sql


def frequently_bought_together(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Products that customers buy in one order more often than chance."""
    return ops.frequently_bought_together(tables.latest_sales_lines(spark, folder), min_orders)


def abandoned_cart_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in web carts, with the customer's email and the current price."""
    products = star.latest_products(star.dim_product_build(
        tables.read_table(spark, folder, "product_catalog")))
    return ops.abandoned_cart_reminders(
        tables.read_table(spark, folder, "web_events"), tables.latest_sales_lines(spark, folder),
        tables.latest_customers(spark, folder), products)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""WITH {LATEST_LINES_CTE},
held AS (SELECT DISTINCT order_id, product_key FROM latest_lines),
sizes AS (SELECT product_key, count(*) AS n FROM held GROUP BY product_key),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_key < b.product_key
  GROUP BY ALL HAVING count(*) >= 5)
SELECT product_a, product_b, orders_together, orders_together / a.n AS share_of_a,
  orders_together / b.n AS share_of_b, orders_together * t.n / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_key = product_a JOIN sizes b ON b.product_key = product_b
CROSS JOIN (SELECT count(DISTINCT order_id) AS n FROM held) t
WHERE orders_together * t.n > a.n * b.n"""

ABANDONED_CART_REMINDERS_SQL = f"""WITH {LATEST_LINES_CTE}, {LATEST_CUSTOMERS_CTE},
carts AS (
  SELECT {key_sql('customer_id')} AS customer_key, event_time, event_id, lower(event_type) AS kind,
    TRY_CAST(nullif(regexp_extract(lower(page_url)[instr(lower(page_url), 'prod-') + 5:], '^[0-9]+'), '')
             AS BIGINT) AS product_key
  FROM web_events WHERE lower(event_type) IN ('add_to_cart', 'remove_from_cart')
    AND instr(lower(page_url), 'prod-') > 0),
last_events AS (
  SELECT DISTINCT ON (customer_key, product_key) * FROM carts
  WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
  ORDER BY customer_key, product_key, event_time DESC, event_id DESC),
prices AS (
  SELECT DISTINCT ON (product_key) {key_sql('product_id')} AS product_key, unit_price
  FROM product_catalog WHERE regexp_matches(product_id, '[0-9]')
  ORDER BY product_key, updated_at DESC, unit_price DESC NULLS LAST)
SELECT n.customer_key, n.product_key, event_time AS added_at, email, unit_price
FROM last_events n LEFT JOIN latest_customers c ON n.customer_key = c.customer_key
LEFT JOIN prices p ON n.product_key = p.product_key
WHERE kind = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM latest_lines l WHERE l.customer_key = n.customer_key
    AND l.product_key = n.product_key AND order_dt >= CAST(event_time AS DATE))"""
