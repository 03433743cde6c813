"""Dimension-history jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import has_digit, id_to_key
from ..operators import history as ops
from ..operators.quality import utc_instant
from ..session import new_work_folder
from . import rfm as rfm_plans
from . import tables
from .sql_fragments import key_sql

#: Catalog rows updated before this instant form the existing product table.
CATALOG_CUTOFF = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history from every extract, written as a new table version."""
    versions = ops.scd2_versions(ops.daily_customer_records(
        tables.read_table(spark, folder, "customer_feed")))
    path = new_work_folder(spark, "dim-customer-history")
    versions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dimension_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the customer version valid on its order date."""
    versions = ops.scd2_versions(ops.daily_customer_records(
        tables.read_table(spark, folder, "customer_feed")))
    return ops.version_lookup(tables.sales_lines(spark, folder), versions)


def fiscal_holiday_calendar(spark: SparkSession, folder: str, start_month: int = 2,
                            region: str = "ALL") -> DataFrame:
    """Calendar 2023-2025 with fiscal year, fiscal quarter and holidays."""
    return ops.fiscal_holiday_calendar(spark, tables.read_table(spark, folder, "holidays"),
                                       start_month=start_month, region=region)


def segment_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's stored segment replaced by its RFM segment."""
    feed = tables.read_table(spark, folder, "customer_feed")
    keys = feed.filter(has_digit("customer_id")).select(
        id_to_key("customer_id").alias("customer_key")).distinct()
    return ops.segment_writeback(keys, rfm_plans.rfm_customer_segments(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str,
                   cutoff: dt.datetime = CATALOG_CUTOFF) -> DataFrame:
    """Product keys: existing products first, new ones after, in ID order."""
    catalog = tables.read_table(spark, folder, "product_catalog")
    existing = catalog.filter(F.col("updated_at") < utc_instant(cutoff))
    return ops.surrogate_keys(existing, catalog, "product_id", "product_key")


def bulk_apply(spark: SparkSession, folder: str,
               cutoff: dt.datetime = CATALOG_CUTOFF) -> DataFrame:
    """Upsert the catalog's later listings into its earlier product table."""
    catalog = tables.read_table(spark, folder, "product_catalog")
    at = utc_instant(cutoff)
    order = ["updated_at", "unit_price"]
    target = ops.latest_per_key(catalog.filter(F.col("updated_at") < at)
                                .filter(F.col("product_id").isNotNull()), "product_id", order)
    result = ops.bulk_apply(target, catalog.filter(F.col("updated_at") >= at), "product_id",
                            order)
    path = new_work_folder(spark, "product-snapshot")
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

#: Customer versions and what they are made of.
CUSTOMER_VERSIONS_CTE = f"""WITH usable AS (
  SELECT {key_sql('customer_id')} AS customer_key, CAST(extracted_at AS DATE) AS day, extracted_at,
    first_name, last_name, email, phone, address.line1 AS address_line1,
    address.line2 AS address_line2, address.city AS city, address.state AS state,
    address.postal_code AS postal_code, address.country AS country
  FROM customer_feed WHERE regexp_matches(customer_id, '[0-9]')),
daily AS (
  SELECT * EXCLUDE (rn, extracted_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key, day ORDER BY extracted_at DESC,
      email IS NULL, email, first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST,
      address_line1 NULLS FIRST, address_line2 NULLS FIRST, city NULLS FIRST,
      state NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST) AS rn
    FROM usable) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w AS rn,
    (first_name, last_name, email, phone, address_line1, address_line2, city, state,
     postal_code, country) IS NOT DISTINCT FROM
    (lag(first_name) OVER w, lag(last_name) OVER w, lag(email) OVER w, lag(phone) OVER w,
     lag(address_line1) OVER w, lag(address_line2) OVER w, lag(city) OVER w, lag(state) OVER w,
     lag(postal_code) OVER w, lag(country) OVER w) AS same
  FROM daily WINDOW w AS (PARTITION BY customer_key ORDER BY day)),
versions AS (
  SELECT customer_key, day AS effective_date,
    coalesce(lead(day) OVER (PARTITION BY customer_key ORDER BY day), DATE '9999-12-31')
      AS expiry_date,
    lead(day) OVER (PARTITION BY customer_key ORDER BY day) IS NULL AS is_current,
    first_name, last_name, email, phone, address_line1, address_line2, city, state,
    postal_code, country
  FROM marked WHERE rn = 1 OR NOT same)
"""

SCD2_MERGE_SQL = CUSTOMER_VERSIONS_CTE + "SELECT * FROM versions"

FISCAL_HOLIDAY_CALENDAR_SQL = """WITH cal AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY))
         AS DATE) AS d),
hol AS (SELECT holiday_date AS d, min(holiday_name) AS holiday_name FROM holidays
        WHERE region = 'ALL' GROUP BY 1)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
  CAST(year(d) + CASE WHEN month(d) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  CAST((month(d) - 2 + 12) % 12 // 3 + 1 AS INTEGER) AS fiscal_quarter,
  holiday_name IS NOT NULL AS is_holiday, holiday_name
FROM cal LEFT JOIN hol USING (d)"""

SURROGATE_KEYS_SQL = """WITH ids AS (SELECT DISTINCT product_id FROM product_catalog
                                     WHERE product_id IS NOT NULL),
old AS (SELECT DISTINCT product_id FROM product_catalog
        WHERE updated_at < TIMESTAMPTZ '2022-07-01 00:00:00+00' AND product_id IS NOT NULL),
k AS (SELECT count(*) AS k FROM old)
SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key, false AS is_new
FROM old
UNION ALL
SELECT product_id, k + row_number() OVER (ORDER BY product_id), true
FROM (SELECT * FROM ids WHERE product_id NOT IN (SELECT product_id FROM old)) CROSS JOIN k"""

BULK_APPLY_SQL = """SELECT product_id, product_name, brand, category, subcategory, unit_cost,
  unit_price, supplier, color, size, weight, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY updated_at DESC, unit_price DESC NULLS LAST) AS rn
  FROM product_catalog WHERE product_id IS NOT NULL) WHERE rn = 1"""
