"""Source and sink jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_folder
from ..sources import api, files, ingest, sinks
from . import tables


def default_ingest_config(folder: str) -> dict[str, dict]:
    """The nightly sources, plus a missing path and an unsupported type."""
    base = folder.rstrip("/")
    return {
        "sales_data": {"type": "parquet", "path": f"{base}/order_lines.parquet"},
        "customer_data": {"type": "PARQUET", "path": f"{base}/customer_feed.parquet"},
        "product_catalog": {"type": "parquet", "path": f"{base}/product_catalog.parquet"},
        "web_analytics": {"type": "Parquet", "path": f"{base}/api_responses.parquet"},
        "missing_data": {"type": "parquet", "path": f"{base}/no_such_source.parquet"},
        "odd_data": {"type": "xml", "path": f"{base}/odd.xml"},
    }


def multi_source_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Status and profile of each configured source."""
    _, status = ingest.multi_source_ingest(spark, default_ingest_config(folder))
    return status


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with every nested object spread over columns."""
    return files.json_flatten(tables.read_table(spark, folder, "customer_feed"))


def table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog in fail, append, fail and replace modes into a new location."""
    catalog = tables.read_table(spark, folder, "product_catalog")
    target = new_work_folder(spark, "table-sink")
    rows = []
    for step, mode in enumerate(["fail", "append", "fail", "replace"], start=1):
        try:
            sinks.write_table(catalog, target, mode)
            outcome = "written"
        except Exception:  # the 'fail' mode refuses an existing table
            outcome = "error"
        stored = spark.read.parquet(target).count()
        rows.append((step, mode, outcome, stored))
    return spark.createDataFrame(rows, "step int, mode string, outcome string, stored_rows bigint")


def api_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Event records from stored API responses; failures go to a side table."""
    records, failures = api.unwrap_responses(tables.read_table(spark, folder, "api_responses"))
    failures.write.mode("errorifexists").parquet(new_work_folder(spark, "api-failures"))
    return records


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

JSON_FLATTEN_SQL = """SELECT customer_id, first_name, last_name, email, phone, date_of_birth, gender,
  address.line1 AS "address.line1", address.line2 AS "address.line2", address.city AS "address.city",
  address.state AS "address.state", address.postal_code AS "address.postal_code",
  address.country AS "address.country", registration_date, interests, extracted_at
FROM customer_feed"""

MULTI_SOURCE_INGEST_SQL = """
SELECT 'sales_data' AS source_name, 'parquet' AS source_type, 'ok' AS status,
  count(*) AS total_records,
  count(*) FILTER (WHERE order_id IS NULL AND order_line_id IS NULL AND customer_id IS NULL
    AND product_id IS NULL AND order_date IS NULL AND quantity IS NULL AND unit_price IS NULL
    AND discount_amount IS NULL AND total_amount IS NULL AND channel_id IS NULL
    AND received_at IS NULL) AS empty_records,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicate_count
FROM order_lines
UNION ALL
SELECT 'customer_data', 'PARQUET', 'ok', count(*), 0,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) FROM customer_feed
UNION ALL
SELECT 'product_catalog', 'parquet', 'ok', count(*), 0,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) FROM product_catalog
UNION ALL
SELECT 'web_analytics', 'Parquet', 'ok', count(*), 0,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_responses)) FROM api_responses
UNION ALL SELECT 'missing_data', 'parquet', 'failed', NULL, NULL, NULL
UNION ALL SELECT 'odd_data', 'xml', 'unknown_type', NULL, NULL, NULL"""
