"""Sales reporting jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sales as ops
from ..operators import star
from . import tables
from .sql_fragments import LATEST_LINES_CTE, SALES_LINES_CTE, key_sql


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that carry an order, customer and product ID."""
    return star.drop_null_keys(tables.read_table(spark, folder, "order_lines"))


def fact_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact rows."""
    return star.fact_sales_build(tables.read_table(spark, folder, "order_lines"))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with every declared warehouse column, defaults filled in."""
    return star.apply_defaults(fact_sales_build(spark, folder))


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, revenue, mean line amount and items sold."""
    return ops.sales_kpis(fact_sales_build(spark, folder))


def sales_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, mean line amount, summed unit margin, distinct customers and products."""
    return ops.sales_snapshot(fact_sales_build(spark, folder))


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sales figures per day, ISO week and month."""
    return ops.sales_by_period(tables.sales_lines(spark, folder))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales figures and revenue share per channel."""
    return ops.channel_performance(fact_sales_build(spark, folder))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and quarter against the previous period."""
    return ops.revenue_growth(tables.sales_lines(spark, folder))


def top_products_by_season(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k best-selling products of each quarter."""
    return ops.top_products_by_season(tables.sales_lines(spark, folder), k)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products sold, units and revenue per category."""
    # Only the columns the pick and the report need, so the scan is pruned.
    products = star.latest_products(
        star.dim_product_build(tables.read_table(spark, folder, "product_catalog"))
        .select("product_key", "updated_at", "unit_price", "category"))
    return ops.category_performance(fact_sales_build(spark, folder), products)


def catalog_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Margins per product and month from the catalog costs of each day."""
    products = star.dim_product_build(tables.read_table(spark, folder, "product_catalog"))
    return ops.catalog_margin_report(tables.latest_sales_lines(spark, folder), products)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: lines and revenue that arrived late."""
    return ops.late_arrival_report(tables.sales_lines(spark, folder))


def order_line_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of each sales line."""
    return ops.order_line_latest(tables.read_table(spark, folder, "order_lines"))


def daily_active_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return ops.daily_active_buyers_approx(tables.sales_lines(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` sales lines by order_line_id, then received_at."""
    return tables.read_table(spark, folder, "order_lines") \
        .orderBy("order_line_id", "received_at").limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LINES = f"WITH {SALES_LINES_CTE}\n"

DROP_NULL_KEYS_SQL = """SELECT * FROM order_lines
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"""

FACT_SALES_BUILD_SQL = _LINES + """SELECT order_id, order_line_id, customer_key, product_key,
  date_key, CAST(geography_key AS INTEGER) AS geography_key, channel_key, quantity, unit_price,
  discount_amount, total_amount, profit_margin FROM sales_lines"""

SALES_KPIS_SQL = _LINES + """SELECT count(*) AS total_orders,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
  CAST(sum(quantity) AS BIGINT) AS total_items_sold FROM sales_lines"""

SALES_SNAPSHOT_SQL = _LINES + """SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_line_amount,
  CAST(sum(profit_margin) AS DECIMAL(22,2)) AS total_profit_margin,
  count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products
FROM sales_lines"""

SALES_BY_PERIOD_SQL = _LINES + """, tagged AS (
  SELECT 'day' AS period, order_dt AS period_start, * FROM sales_lines
  UNION ALL SELECT 'week', CAST(date_trunc('week', order_dt) AS DATE), * FROM sales_lines
  UNION ALL SELECT 'month', CAST(date_trunc('month', order_dt) AS DATE), * FROM sales_lines)
SELECT period, period_start, count(*) AS total_orders,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
  CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM tagged GROUP BY period, period_start"""

CHANNEL_PERFORMANCE_SQL = _LINES + """, per AS (
  SELECT channel_key, count(*) AS total_orders, sum(total_amount) AS rev,
    CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
    CAST(sum(quantity) AS BIGINT) AS total_items_sold
  FROM sales_lines GROUP BY channel_key),
total AS (SELECT sum(total_amount) AS all_rev FROM sales_lines)
SELECT channel_key,
  CASE channel_key WHEN 1 THEN 'Website' WHEN 2 THEN 'Mobile App' WHEN 3 THEN 'Retail Store' END
    AS channel_name,
  total_orders, CAST(rev AS DECIMAL(22,2)) AS total_revenue, avg_order_value, total_items_sold,
  CAST(CASE WHEN all_rev = 0 THEN NULL
            ELSE round(CAST(rev AS DECIMAL(38,10)) * 100 / all_rev, 2) END AS DECIMAL(5,2))
    AS revenue_share
FROM per CROSS JOIN total"""

REVENUE_GROWTH_SQL = _LINES + """, per AS (
  SELECT 'month' AS period, CAST(date_trunc('month', order_dt) AS DATE) AS period_start,
         sum(total_amount) AS revenue FROM sales_lines GROUP BY 1, 2
  UNION ALL
  SELECT 'quarter', CAST(date_trunc('quarter', order_dt) AS DATE), sum(total_amount)
  FROM sales_lines GROUP BY 1, 2),
bounds AS (SELECT period, min(period_start) AS lo, max(period_start) AS hi FROM per GROUP BY 1),
cal AS (
  SELECT period, CAST(unnest(generate_series(lo, hi, CASE period WHEN 'month' THEN INTERVAL 1 MONTH
         ELSE INTERVAL 3 MONTH END)) AS DATE) AS period_start FROM bounds),
filled AS (
  SELECT c.period, c.period_start, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue
  FROM cal c LEFT JOIN per p USING (period, period_start))
SELECT period, period_start, revenue,
  lag(revenue) OVER (PARTITION BY period ORDER BY period_start) AS previous_revenue,
  CASE WHEN lag(revenue) OVER (PARTITION BY period ORDER BY period_start) = 0 THEN NULL
       ELSE CAST((revenue - lag(revenue) OVER (PARTITION BY period ORDER BY period_start)) * 100
            AS DOUBLE) / CAST(lag(revenue) OVER (PARTITION BY period ORDER BY period_start) AS DOUBLE)
  END AS growth_pct
FROM filled"""

TOP_PRODUCTS_BY_SEASON_SQL = _LINES + """, per AS (
  SELECT CAST(year(order_dt) AS INTEGER) AS year, CAST(quarter(order_dt) AS INTEGER) AS quarter,
         product_key, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM sales_lines GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
      ORDER BY units DESC NULLS LAST, revenue DESC NULLS LAST, product_key) AS INTEGER) AS rank
  FROM per)
SELECT year, quarter, rank, product_key, units, revenue FROM ranked WHERE rank <= 5"""

CATEGORY_PERFORMANCE_SQL = _LINES + f""", products AS (
  SELECT product_key, category FROM (
    SELECT {key_sql('product_id')} AS product_key, category, row_number() OVER (
      PARTITION BY {key_sql('product_id')} ORDER BY updated_at DESC, unit_price DESC NULLS LAST)
      AS rn
    FROM product_catalog WHERE regexp_matches(product_id, '[0-9]')) WHERE rn = 1)
SELECT p.category, count(DISTINCT s.product_key) AS products_sold,
  CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM sales_lines s JOIN products p USING (product_key)
GROUP BY p.category ORDER BY total_revenue DESC NULLS FIRST"""

LATE_ARRIVAL_REPORT_SQL = _LINES + """SELECT order_dt AS order_date, count(*) AS lines,
  count(*) FILTER (WHERE received_at >= CAST(order_dt + 2 AS TIMESTAMPTZ)) AS late_lines,
  CAST(sum(total_amount) FILTER (WHERE received_at < CAST(order_dt + 2 AS TIMESTAMPTZ))
       AS DECIMAL(22,2)) AS on_time_revenue,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS final_revenue,
  CAST(max(CAST(received_at AS DATE) - order_dt) AS INTEGER) AS max_delay_days
FROM sales_lines GROUP BY order_dt"""

ORDER_LINE_LATEST_SQL = """SELECT order_id, order_line_id, customer_id, product_id, order_date,
  quantity, unit_price, discount_amount, total_amount, channel_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY received_at DESC) AS rn
  FROM order_lines) WHERE rn = 1"""

PREVIEW_ROWS_SQL = """SELECT * FROM order_lines ORDER BY order_line_id, received_at LIMIT 5"""

CATALOG_MARGIN_REPORT_SQL = f"""WITH {LATEST_LINES_CTE},
listings AS (SELECT {key_sql('product_id')} AS product_key, updated_at, unit_cost
             FROM product_catalog WHERE regexp_matches(product_id, '[0-9]')),
priced AS (
  SELECT l.*, (SELECT unit_cost FROM listings p WHERE p.product_key = l.product_key
                 AND p.updated_at < l.order_dt + INTERVAL 1 DAY
               ORDER BY updated_at DESC, unit_cost DESC NULLS LAST LIMIT 1) AS unit_cost
  FROM latest_lines l),
monthly AS (
  SELECT product_key, CAST(date_trunc('month', order_dt) AS DATE) AS month, count(*) AS lines,
    count(CASE WHEN c THEN 1 END) AS costed_lines,
    CAST(coalesce(sum(CASE WHEN c THEN total_amount END), 0) AS DECIMAL(22,2)) AS revenue,
    CAST(coalesce(sum(CASE WHEN c THEN quantity * unit_cost END), 0) AS DECIMAL(28,2)) AS cost
  FROM (SELECT *, unit_cost IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL AS c
        FROM priced) GROUP BY ALL)
SELECT *, CAST(revenue - cost AS DECIMAL(28,2)) AS gross_margin,
  CAST(revenue - cost AS DOUBLE) * 100 / nullif(CAST(revenue AS DOUBLE), 0) AS margin_pct
FROM monthly"""
