"""Returned and exchanged goods, posted to the sales lines that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import stripped

RETURN_TYPES = ["return", "exchange"]


def distinct_returns(returns: DataFrame) -> DataFrame:
    """Each parcel once, with its type stripped and in lower case."""
    return returns.dropDuplicates(["return_id"]).withColumn(
        "return_type", F.lower(stripped("return_type")))


def with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales lines with what came back of them.

    ``lines`` has one row per order_line_id, and ``returns`` comes from
    :func:`distinct_returns`. Parcels are summed per line before the join.
    """
    kind = F.col("return_type")
    posted = returns.where(kind.isin(RETURN_TYPES) & F.col("order_line_id").isNotNull())
    per_line = posted.groupBy("order_line_id").agg(
        F.max(kind == "return").alias("is_returned"),
        F.max(kind == "exchange").alias("is_exchanged"),
        F.sum("quantity").alias("returned_quantity"),
        F.sum("refund_amount").alias("refund_amount"))
    refund = F.coalesce("refund_amount", F.lit(0)).cast("decimal(22,2)")
    return lines.drop("is_returned", "is_exchanged").join(per_line, "order_line_id", "left").withColumns({
        "is_returned": F.coalesce("is_returned", F.lit(False)),
        "is_exchanged": F.coalesce("is_exchanged", F.lit(False)),
        "returned_quantity": F.coalesce("returned_quantity", F.lit(0)).cast("bigint"),
        "refund_amount": refund,
        "net_amount": (F.col("total_amount") - refund).cast("decimal(22,2)")})


def rejected_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """The parcels that :func:`with_returns` posts to no line, each with the reason."""
    usable = F.coalesce(F.col("return_type").isin(RETURN_TYPES), F.lit(False))
    named = F.col("order_line_id").isNotNull()
    reason = F.when(~usable, "unknown return type").otherwise("no order line")
    unlinked = returns.where(usable & named).join(
        lines.select("order_line_id"), "order_line_id", "left_anti").select(
        "return_id", F.lit("unknown order line").alias("reason"))
    return returns.where(~(usable & named)).select(
        "return_id", reason.alias("reason")).unionByName(unlinked)
