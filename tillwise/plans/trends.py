"""Cohort, attribution, stock and segment-movement jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import rfm as rfm_ops
from ..operators import sales as sales_ops
from ..operators import star
from ..operators import trends as ops
from ..session import fixed, stored
from . import history, tables
from .sql_fragments import SALES_LINES_CTE, key_sql

#: The first day of each calendar quarter with a full quarter of sales before it.
QUARTERS = [dt.date(2023 + q // 4, 3 * (q % 4) + 1, 1) for q in range(1, 9)]


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, and for how much."""
    return ops.cohort_retention(tables.latest_sales_lines(spark, folder))


def email_click_attribution(spark: SparkSession, folder: str, window_days: int = 7) -> DataFrame:
    """Orders with the email clicks of the week before them."""
    return ops.email_click_attribution(
        tables.latest_sales_lines(spark, folder), tables.read_table(spark, folder, "web_events"), window_days)


def inventory_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder point and stock level of each catalog product."""
    products = star.dim_product_build(tables.read_table(spark, folder, "product_catalog"))
    return ops.inventory_reorder_points(tables.latest_sales_lines(spark, folder), products)


def sales_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, channel, category and customer segment, with every subtotal."""
    products = star.latest_products(
        star.dim_product_build(tables.read_table(spark, folder, "product_catalog"))
        .select("product_key", "updated_at", "unit_price", "category"))
    return ops.sales_dashboard_cube(tables.sales_lines(spark, folder), sales_ops.CHANNEL_NAMES,
                                    products, history.segment_writeback(spark, folder))


def rfm_segment_migration(spark: SparkSession, folder: str,
                          dates: list[dt.date] | None = None) -> DataFrame:
    """Customers that moved between RFM segments from quarter to quarter.

    All snapshots look back on the same lines and customers, which are prepared once.
    """
    lines = stored(tables.sales_lines(spark, folder).select(
        "customer_key", "order_id", "order_date", "quantity", "total_amount"), "rfm-lines")
    customers = stored(tables.latest_customers(spark, folder), "rfm-customers")

    def segments(day: dt.date) -> DataFrame:
        base = fixed(rfm_ops.rfm_base(lines, customers, day))
        return fixed(rfm_ops.rfm_customer_segments(base, rfm_ops.rfm_scores(base)).select(
            "customer_key", "customer_segment_rfm", "monetary_value"))

    return ops.rfm_segment_migration([(day, segments(day)) for day in sorted(dates or QUARTERS)])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LATEST = f"""WITH order_lines AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY received_at DESC) AS rn
    FROM main.order_lines) WHERE rn = 1),
{SALES_LINES_CTE}"""

COHORT_RETENTION_SQL = _LATEST + """, first AS (
  SELECT customer_key, date_trunc('month', min(order_dt)) AS cohort FROM sales_lines GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY 1),
months AS (
  SELECT cohort, n, unnest(generate_series(cohort,
    (SELECT date_trunc('month', max(order_dt)) FROM sales_lines), INTERVAL 1 MONTH)) AS month
  FROM sizes),
cells AS (
  SELECT cohort, date_trunc('month', order_dt) AS month, count(DISTINCT customer_key) AS active,
         sum(total_amount) AS revenue
  FROM sales_lines JOIN first USING (customer_key) GROUP BY 1, 2)
SELECT CAST(m.cohort AS DATE) AS cohort_month,
  CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since, n AS cohort_size,
  coalesce(active, 0) AS active_customers,
  CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue,
  coalesce(active, 0) * 100.0::DOUBLE / n AS retention_pct
FROM months m LEFT JOIN cells c ON m.cohort = c.cohort AND m.month = c.month"""

EMAIL_CLICK_ATTRIBUTION_SQL = _LATEST + f""", clicks AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, {key_sql('customer_id')} AS customer_key
  FROM web_events WHERE lower(event_type) = 'email_click'),
orders AS (
  SELECT order_id, customer_key, order_dt,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM sales_lines GROUP BY 1, 2, 3)
SELECT order_id, o.customer_key, order_dt AS order_date, any_value(revenue) AS revenue,
  count(event_id) AS clicks, max(event_time) AS last_click_time
FROM orders o LEFT JOIN clicks c ON o.customer_key = c.customer_key
  AND CAST(event_time AS DATE) BETWEEN order_dt - 7 AND order_dt
GROUP BY 1, 2, 3"""

INVENTORY_REORDER_POINTS_SQL = _LATEST + f""", products AS (
  SELECT DISTINCT {key_sql('product_id')} AS product_key FROM product_catalog
  WHERE regexp_matches(product_id, '[0-9]')),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-02', DATE '2024-12-31',
                                            INTERVAL 1 DAY)) AS DATE) AS order_dt),
sold AS (SELECT product_key, order_dt, sum(quantity) AS q FROM sales_lines GROUP BY 1, 2),
demand AS (
  SELECT product_key, avg(coalesce(q, 0)) AS daily_demand,
         stddev_pop(coalesce(q, 0)) AS demand_stddev
  FROM products CROSS JOIN days LEFT JOIN sold USING (product_key, order_dt) GROUP BY 1)
SELECT *, daily_demand * 14 + 1.65 * demand_stddev * sqrt(14) AS reorder_point,
  daily_demand * 44 + 1.65 * demand_stddev * sqrt(14) AS stock_level
FROM demand"""
