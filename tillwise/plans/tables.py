"""Reading the raw tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sales, star
from ..session import new_work_folder
from ..sources import sinks

RAW_TABLES = ["order_lines", "customer_feed", "product_catalog", "web_events",
              "api_responses", "api_requests", "sales_returns", "holidays"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sales lines (fact columns plus order_date and received_at)."""
    return star.sales_lines(read_table(spark, folder, "order_lines"))


def latest_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sales lines, each in the version delivered last."""
    return star.sales_lines(sales.order_line_latest(read_table(spark, folder, "order_lines")))


def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One customer row per key: the latest feed record."""
    return star.latest_customers(read_table(spark, folder, "customer_feed"))


def stored(df: DataFrame, name: str, store: str | None = None) -> DataFrame:
    """Append ``df`` to the table ``name`` under ``store`` and read the table back.

    Without a ``store``, a new one is made in the shared working folder.
    """
    path = f"{store or new_work_folder(df.sparkSession, 'warehouse')}/{name}"
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)
