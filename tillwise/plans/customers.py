"""Customer summary jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import customers as ops
from ..operators import people, star, web
from ..session import fixed
from . import rfm as rfm_plans
from . import tables
from .sales import fact_sales_build
from .sql_fragments import SALES_LINES_CTE, customer_date_sql, half_up_mean_sql, key_sql


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each customer's spend, mean line amount, lines, items, orders, flat CLV."""
    return tables.stored(ops.customer_metrics(fact_sales_build(spark, folder)), "customer_metrics")


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer spend, mean line amount, line count, first and last order."""
    return ops.customer_purchase_span(tables.sales_lines(spark, folder))


def _span_fixed(spark: SparkSession, folder: str) -> DataFrame:
    # The span is read twice (median and labels): checkpoint it once.
    return fixed(ops.customer_purchase_span(tables.sales_lines(spark, folder)))


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Span rows labelled Loyal, High Value or Regular."""
    return ops.customer_value_segments(_span_fixed(spark, folder))


def spend_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of per-customer spend."""
    return ops.spend_median(_span_fixed(spark, folder))


def spend_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of per-customer spend."""
    return ops.spend_median_approx(customer_purchase_span(spark, folder))


def value_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per value label, largest first."""
    return ops.value_segment_counts(customer_value_segments(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest spenders."""
    return ops.top_customers(customer_purchase_span(spark, folder))


def dim_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-dimension rows stamped as current."""
    return star.dim_customer_build(tables.read_table(spark, folder, "customer_feed"))


def dim_product_build(spark: SparkSession, folder: str) -> DataFrame:
    """Product-dimension rows with integer keys."""
    return star.dim_product_build(tables.read_table(spark, folder, "product_catalog"))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer rows per stored segment."""
    return ops.segment_counts(dim_customer_build(spark, folder))


def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with the person that it belongs to."""
    return people.customer_identity_merge(tables.read_table(spark, folder, "customer_feed"))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: spend, RFM segment and web behaviour."""
    events = tables.read_table(spark, folder, "web_events")
    return ops.customer_360(
        tables.latest_customers(spark, folder),
        ops.customer_metrics(fact_sales_build(spark, folder)),
        rfm_plans.rfm_customer_segments(spark, folder),
        web.customer_behavior_daily(events),
        web.last_event_times(events))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LINES = f"WITH {SALES_LINES_CTE}\n"

CUSTOMER_METRICS_SQL = _LINES + f""", per AS (
  SELECT customer_key, coalesce(sum(total_amount), 0) AS s, count(total_amount) AS n,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_items,
         count(DISTINCT order_id) AS unique_orders
  FROM sales_lines GROUP BY customer_key)
SELECT customer_key, CAST(s AS DECIMAL(22,2)) AS total_spent,
  CAST(CASE WHEN n > 0 THEN {half_up_mean_sql('s', 'n', 2, 2)} END AS DECIMAL(16,2))
    AS avg_order_value,
  n AS total_orders, total_items, unique_orders,
  CAST(CAST(s AS DECIMAL(22,2)) * CAST(1.5 AS DECIMAL(2,1)) AS DECIMAL(24,3)) AS estimated_clv
FROM per"""

_SPAN = _LINES + f""", span AS (
  SELECT customer_key, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_spent,
    CAST(CASE WHEN count(total_amount) > 0 THEN
      {half_up_mean_sql('sum(total_amount)', 'count(total_amount)', 2, 2)} END AS DECIMAL(16,2))
      AS avg_order_value,
    count(total_amount) AS order_count, min(order_dt) AS first_order, max(order_dt) AS last_order
  FROM sales_lines GROUP BY customer_key),
med AS (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS m FROM span),
vs AS (
  SELECT span.*, CASE WHEN order_count > 1 THEN 'Loyal'
                      WHEN total_spent > m THEN 'High Value' ELSE 'Regular' END AS value_segment
  FROM span CROSS JOIN med)
"""

CUSTOMER_PURCHASE_SPAN_SQL = _SPAN + "SELECT * FROM span"

CUSTOMER_VALUE_SEGMENTS_SQL = _SPAN + "SELECT * FROM vs"

SPEND_MEDIAN_SQL = _SPAN + "SELECT CAST(m AS DECIMAL(23,3)) AS spend_median FROM med"

VALUE_SEGMENT_COUNTS_SQL = _SPAN + """SELECT value_segment, count(*) AS customer_count FROM vs
GROUP BY value_segment ORDER BY customer_count DESC"""

TOP_CUSTOMERS_SQL = _SPAN + """SELECT CAST(row_number() OVER (
  ORDER BY total_spent DESC, customer_key) AS INTEGER) AS rank, customer_key, total_spent,
  order_count FROM vs ORDER BY total_spent DESC, customer_key LIMIT 3"""

DIM_CUSTOMER_BUILD_SQL = f"""SELECT {key_sql('customer_id')} AS customer_key, customer_id,
  first_name, last_name, email, phone, {customer_date_sql('date_of_birth')} AS date_of_birth,
  gender, address.line1 AS address_line1, address.line2 AS address_line2, address.city AS city,
  address.state AS state, address.postal_code AS postal_code, address.country AS country,
  {customer_date_sql('registration_date')} AS registration_date, interests, extracted_at,
  'Regular' AS customer_segment, true AS is_active, true AS is_current,
  DATE '2025-01-01' AS effective_date, DATE '9999-12-31' AS expiry_date
FROM customer_feed WHERE regexp_matches(customer_id, '[0-9]')"""

DIM_PRODUCT_BUILD_SQL = f"""SELECT {key_sql('product_id')} AS product_key, product_id,
  product_name, brand, category, subcategory, unit_cost, unit_price, supplier, color, size,
  weight, updated_at, true AS is_active
FROM product_catalog WHERE regexp_matches(product_id, '[0-9]')"""

SEGMENT_COUNTS_SQL = """SELECT 'Regular' AS customer_segment, count(*) AS customer_count
FROM customer_feed WHERE regexp_matches(customer_id, '[0-9]') HAVING count(*) > 0"""
