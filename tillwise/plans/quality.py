"""Data-quality jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as ops
from ..operators import star
from ..session import new_work_folder
from ..sources import sinks
from . import tables
from .sql_fragments import customer_date_sql, key_sql, order_date_sql

#: Required columns per profiled source.
REQUIRED_COLUMNS = {
    "order_lines": ["order_id", "customer_id", "product_id", "order_date", "quantity",
                    "unit_price", "total_amount"],
    "customer_feed": ["customer_id"],
    "product_catalog": ["product_id"],
}
PROFILED = ["order_lines", "customer_feed", "product_catalog"]
ALL_SOURCES = ["order_lines", "customer_feed", "product_catalog", "web_events", "api_responses"]

#: The time column that dates each source's records.
SOURCE_TIME_COLUMNS = {
    "order_lines": "received_at", "customer_feed": "extracted_at",
    "product_catalog": "updated_at", "web_events": "received_at",
    "api_responses": "requested_at",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def completeness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null shares per column of the sales, customer and product sources."""
    return _union([ops.completeness_profile(tables.read_table(spark, folder, t), t,
                                            REQUIRED_COLUMNS.get(t)) for t in PROFILED])


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row and first-column repeats for each source."""
    frames = []
    for t in ALL_SOURCES:
        df = tables.read_table(spark, folder, t)
        frames.append(ops.duplicate_profile(df, t))
        frames.append(ops.duplicate_profile(df, t, [df.columns[0]], df.columns[0]))
    return _union(frames)


def type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Text values that do not convert to their expected date or key type."""
    return ops.type_conformance({t: tables.read_table(spark, folder, t)
                                 for t in ("order_lines", "customer_feed")})


def quality_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Empty-source, repeated-row and null-share warnings per source."""
    return _union([ops.quality_warnings(tables.read_table(spark, folder, t), t)
                   for t in ALL_SOURCES])


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and product rows breaking value-range rules, with reasons."""
    return ops.range_violations(tables.read_table(spark, folder, "order_lines"), "order_lines",
                                "order_line_id").unionByName(
        ops.range_violations(tables.read_table(spark, folder, "product_catalog"),
                             "product_catalog", "product_id"))


def email_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with a malformed email."""
    return ops.email_violations(tables.read_table(spark, folder, "customer_feed"))


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and product values breaking NOT NULL and length limits."""
    return ops.column_violations(tables.read_table(spark, folder, "customer_feed"),
                                 "customer_feed", "customer_id", ops.CUSTOMER_LIMITS).unionByName(
        ops.column_violations(tables.read_table(spark, folder, "product_catalog"),
                              "product_catalog", "product_id", ops.PRODUCT_LIMITS))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of natural keys that must be unique."""
    return ops.key_violations(tables.read_table(spark, folder, "order_lines"), "order_lines",
                              "order_line_id").unionByName(
        ops.key_violations(tables.read_table(spark, folder, "product_catalog"),
                           "product_catalog", "product_id"))


def freshness_check(spark: SparkSession, folder: str,
                    as_of: dt.datetime = ops.DEFAULT_FRESHNESS_AS_OF,
                    max_age_hours: float = 24) -> DataFrame:
    """Sources whose newest record is older than ``max_age_hours``."""
    return _union([ops.freshness(tables.read_table(spark, folder, t), t, c, as_of, max_age_hours)
                   for t, c in SOURCE_TIME_COLUMNS.items()])


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw IDs that reduce to the same integer key."""
    lines = tables.read_table(spark, folder, "order_lines")
    feed = tables.read_table(spark, folder, "customer_feed")
    catalog = tables.read_table(spark, folder, "product_catalog")
    return ops.key_collisions({
        "customer": lines.select("customer_id").unionByName(feed.select("customer_id")),
        "product": lines.select("product_id").unionByName(catalog.select("product_id")),
    })


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer, product, date or channel key has no dimension row."""
    facts = star.fact_sales_build(tables.read_table(spark, folder, "order_lines"))
    customers = star.dim_customer_build(tables.read_table(spark, folder, "customer_feed"))
    products = star.dim_product_build(tables.read_table(spark, folder, "product_catalog"))
    dates = star.dim_date_build(spark, dt.date(2023, 1, 1), dt.date(2025, 12, 31))
    channels = star.dim_channel_build(spark)
    return ops.foreign_key_orphans(facts, {
        "customer": ("customer_key", customers.select("customer_key")),
        "product": ("product_key", products.select("product_key")),
        "date": ("date_key", F.broadcast(dates.select("date_key"))),
        "channel": ("channel_key", F.broadcast(channels.select("channel_key"))),
    })


def validate_and_load_sales(order_lines: DataFrame, facts_path: str, quarantine_path: str,
                            counts_path: str) -> dict[str, int]:
    """Write valid lines as facts and the rest to quarantine with reasons.

    Counts are collected with ``observe`` during the writes themselves and
    appended to ``counts_path`` (outcome, row_count). The job fails unless rows
    read equal rows accepted plus rows rejected.
    """
    tagged = ops.tag_sales_reasons(order_lines)
    read_obs, acc_obs, rej_obs = Observation("read"), Observation("accepted"), Observation("rej")
    accepted = tagged.observe(read_obs, F.count(F.lit(1)).alias("n")) \
        .filter(F.size("reasons") == 0).drop("reasons")
    star.fact_sales_build(accepted).observe(acc_obs, F.count(F.lit(1)).alias("n")) \
        .write.mode("errorifexists").parquet(facts_path)
    tagged.filter(F.size("reasons") > 0).select("order_line_id", "received_at", "reasons") \
        .observe(rej_obs, F.count(F.lit(1)).alias("n")) \
        .write.mode("errorifexists").parquet(quarantine_path)
    counts = {"read": read_obs.get["n"], "accepted": acc_obs.get["n"],
              "rejected": rej_obs.get["n"]}
    if counts["read"] != counts["accepted"] + counts["rejected"]:
        raise RuntimeError(f"sales validation lost rows: {counts}")
    sinks.write_table(order_lines.sparkSession.createDataFrame(
        list(counts.items()), "outcome string, row_count bigint"), counts_path)
    return counts


def sales_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid sales lines and return the quarantined ones with reasons."""
    work = new_work_folder(spark, "quarantine")
    validate_and_load_sales(tables.read_table(spark, folder, "order_lines"),
                            f"{work}/fact_sales", f"{work}/sales_quarantine",
                            f"{work}/sales_validation_counts")
    return spark.read.parquet(f"{work}/sales_quarantine")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

EMAIL_VIOLATIONS_SQL = """SELECT customer_id, extracted_at, email FROM customer_feed
WHERE email IS NOT NULL
  AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')"""

KEY_VIOLATIONS_SQL = """SELECT 'order_lines' AS table_name, order_line_id AS key_value,
  count(*) AS occurrences FROM order_lines WHERE order_line_id IS NOT NULL
  GROUP BY order_line_id HAVING count(*) > 1
UNION ALL
SELECT 'product_catalog', product_id, count(*) FROM product_catalog
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1"""

RANGE_VIOLATIONS_SQL = """SELECT * FROM (
  SELECT 'order_lines' AS table_name, order_line_id AS record_id, list_filter([
      CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
      CASE WHEN unit_price < 0 THEN 'unit_price_nonnegative' END,
      CASE WHEN total_amount < 0 THEN 'total_nonnegative' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines
  UNION ALL
  SELECT 'product_catalog', product_id, list_filter([
      CASE WHEN unit_price < 0 THEN 'price_nonnegative' END,
      CASE WHEN unit_cost < 0 THEN 'cost_nonnegative' END], lambda x: x IS NOT NULL)
  FROM product_catalog) WHERE len(reasons) > 0"""

TYPE_CONFORMANCE_SQL = f"""SELECT 'order_lines' AS table_name, 'order_date' AS column_name,
  'date' AS expected_type, count(order_date) AS checked_values,
  count(*) FILTER (WHERE order_date IS NOT NULL AND {order_date_sql('order_date')} IS NULL)
    AS failed_values FROM order_lines
UNION ALL SELECT 'customer_feed', 'date_of_birth', 'date', count(date_of_birth),
  count(*) FILTER (WHERE date_of_birth IS NOT NULL AND {customer_date_sql('date_of_birth')} IS NULL)
  FROM customer_feed
UNION ALL SELECT 'customer_feed', 'registration_date', 'date', count(registration_date),
  count(*) FILTER (WHERE registration_date IS NOT NULL
                   AND {customer_date_sql('registration_date')} IS NULL) FROM customer_feed
""" + "".join(f"""UNION ALL SELECT 'order_lines', '{c}', 'key', count({c}),
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '[0-9]')) FROM order_lines
""" for c in ("order_id", "customer_id", "product_id", "channel_id"))

SALES_VALIDATION_QUARANTINE_SQL = f"""SELECT order_line_id, received_at, reasons FROM (
  SELECT order_line_id, received_at, list_filter([
    CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
         THEN 'missing_key' END,
    CASE WHEN (order_id IS NOT NULL AND NOT regexp_matches(order_id, '[0-9]'))
           OR (customer_id IS NOT NULL AND NOT regexp_matches(customer_id, '[0-9]'))
           OR (product_id IS NOT NULL AND NOT regexp_matches(product_id, '[0-9]'))
         THEN 'bad_key' END,
    CASE WHEN {order_date_sql('order_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN unit_price < 0 THEN 'bad_price' END,
    CASE WHEN total_amount < 0 THEN 'bad_total' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines) WHERE len(reasons) > 0"""

KEY_COLLISIONS_SQL = f"""WITH ids AS (
  SELECT 'customer' AS kind, customer_id AS id FROM order_lines
  UNION SELECT 'customer', customer_id FROM customer_feed
  UNION SELECT 'product', product_id FROM order_lines
  UNION SELECT 'product', product_id FROM product_catalog)
SELECT kind, {key_sql('id')} AS key_value, count(*) AS id_count, list_sort(list(id)) AS ids
FROM ids WHERE id IS NOT NULL AND regexp_matches(id, '[0-9]')
GROUP BY kind, key_value HAVING count(*) >= 2"""

FRESHNESS_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_name, max({c}) AS newest,
  CAST(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max({c})) AS DOUBLE) / 3600000000
    AS age_hours,
  max({c}) IS NULL OR (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max({c})))
    / 3600000000.0 > 24 AS is_stale
FROM {t} WHERE {c} <= TIMESTAMPTZ '2025-01-01 00:00:00+00'"""
    for t, c in SOURCE_TIME_COLUMNS.items())
