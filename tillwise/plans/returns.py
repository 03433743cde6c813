"""Posting returned goods to the stored sales facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import returns as ops
from ..session import new_work_folder
from ..sources import sinks
from . import tables
from .sql_fragments import LATEST_LINES_CTE

RESULT_COLUMNS = ["order_line_id", "order_id", "customer_key", "product_key", "date_key", "quantity",
                  "total_amount", "is_returned", "is_exchanged", "returned_quantity",
                  "refund_amount", "net_amount"]


def post_returns(lines: DataFrame, returns: DataFrame, store: str) -> DataFrame:
    """Store the sales facts with their returns, and the rejected returns beside them.

    Both tables are made from all returns, not added to, so posting the same
    parcels again can't count them twice.
    """
    parcels = ops.distinct_returns(returns)
    sinks.write_table(ops.with_returns(lines, parcels), f"{store}/fact_sales", "replace")
    facts = lines.sparkSession.read.parquet(f"{store}/fact_sales")
    sinks.write_table(ops.rejected_returns(facts, parcels), f"{store}/rejected_returns", "replace")
    return facts


def sales_returns_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with what was returned or exchanged, and its amount net of refunds."""
    return post_returns(tables.latest_sales_lines(spark, folder),
                        tables.read_table(spark, folder, "sales_returns"),
                        new_work_folder(spark, "returns")).select(*RESULT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SALES_RETURNS_POSTING_SQL = f"""WITH {LATEST_LINES_CTE},
parcels AS (
  SELECT order_line_id, quantity, refund_amount, lower(trim(return_type)) AS kind
  FROM (SELECT DISTINCT ON (return_id) * FROM sales_returns)
  WHERE lower(trim(return_type)) IN ('return', 'exchange')),
back AS (
  SELECT order_line_id, bool_or(kind = 'return') AS r, bool_or(kind = 'exchange') AS e,
         sum(quantity) AS q, sum(refund_amount) AS refund
  FROM parcels GROUP BY order_line_id)
SELECT l.order_line_id, order_id, customer_key, product_key, date_key, quantity, total_amount,
  coalesce(r, false) AS is_returned, coalesce(e, false) AS is_exchanged,
  CAST(coalesce(q, 0) AS BIGINT) AS returned_quantity,
  CAST(coalesce(refund, 0) AS DECIMAL(22,2)) AS refund_amount,
  CAST(total_amount - coalesce(refund, 0) AS DECIMAL(22,2)) AS net_amount
FROM latest_lines l LEFT JOIN back b ON l.order_line_id = b.order_line_id"""
