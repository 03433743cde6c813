"""Per-customer spend summaries, value labels and the customer profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import mean_half_up
from . import ranking

#: Multiplier of the flat lifetime-value estimate.
FLAT_CLV_FACTOR = "1.5"


def _spend() -> list[Column]:
    return [
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        mean_half_up("total_amount", 2, 16).alias("avg_order_value"),
    ]


def customer_metrics(facts: DataFrame) -> DataFrame:
    """Per customer: spend, mean line amount, lines, items, distinct orders, flat CLV."""
    per = facts.groupBy("customer_key").agg(
        *_spend(),
        F.count("total_amount").alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_items"),
        F.count_distinct("order_id").alias("unique_orders"),
    )
    clv = (F.col("total_spent") * F.lit(FLAT_CLV_FACTOR).cast("decimal(2,1)")).cast("decimal(24,3)")
    return per.withColumn("estimated_clv", clv)


def customer_purchase_span(lines: DataFrame) -> DataFrame:
    """Per customer: spend, mean line amount, line count, first and last order day."""
    return lines.groupBy("customer_key").agg(
        *_spend(),
        F.count("total_amount").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def spend_median(span: DataFrame) -> DataFrame:
    """Exact median of total_spent (mean of the middle two for an even count).

    Uses the distributed global numbering, so no task holds all customers.
    """
    cuts = ranking.quantile_cuts(span, "customer_key", "total_spent", [0.5])
    return cuts.select(F.col("cuts")[0].cast("decimal(23,3)").alias("spend_median"))


def customer_value_segments(span: DataFrame) -> DataFrame:
    """Span rows labelled Loyal (more than one line), High Value (spend above
    the median) or Regular."""
    median = spend_median(span)
    label = (F.when(F.col("order_count") > 1, F.lit("Loyal"))
             .when(F.col("total_spent") > F.col("spend_median"), F.lit("High Value"))
             .otherwise(F.lit("Regular")))
    return span.crossJoin(F.broadcast(median)).select(
        "customer_key", "total_spent", "avg_order_value", "order_count", "first_order",
        "last_order", label.alias("value_segment"))


def value_segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per value label, largest group first."""
    return segments.groupBy("value_segment").agg(F.count(F.lit(1)).alias("customer_count")) \
        .orderBy(F.col("customer_count").desc(), "value_segment")


def top_customers(segments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest spenders, ties to the smaller key, ranked 1..k.

    ``orderBy`` plus ``limit`` plans as a distributed top-k (each task keeps
    its best ``k``); the ranking window then sees only ``k`` rows.
    """
    top = segments.orderBy(F.col("total_spent").desc_nulls_last(), "customer_key").limit(k)
    w = Window.orderBy(F.col("total_spent").desc_nulls_last(), "customer_key")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_key",
                      "total_spent", "order_count")


def spend_median_approx(span: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of total_spent from a mergeable quantile sketch."""
    return span.groupBy().agg(
        F.percentile_approx("total_spent", 0.5, accuracy).cast("decimal(22,2)")
        .alias("spend_median"))


def segment_counts(dim_customer: DataFrame) -> DataFrame:
    """Current customer rows per stored customer segment."""
    return dim_customer.filter("is_current").groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"))


def customer_360(customers: DataFrame, metrics: DataFrame, segments: DataFrame,
                 behavior: DataFrame, last_events: DataFrame) -> DataFrame:
    """One profile row per customer: spend, RFM segment and web behaviour.

    Every input is one row per customer_key (behaviour is summed first), so
    each join is customer-sized.
    """
    web = behavior.groupBy("customer_key").agg(
        F.sum("website_visits").alias("_visits"), F.sum("pages_viewed").alias("_pages"))
    return (customers.select("customer_key", "email")
            .join(metrics.select("customer_key", "total_spent", "unique_orders"),
                  "customer_key", "left")
            .join(segments.select("customer_key", "customer_segment_rfm"), "customer_key", "left")
            .join(web, "customer_key", "left")
            .join(last_events, "customer_key", "left")
            .select("customer_key", "email",
                    F.coalesce("total_spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
                    F.coalesce("unique_orders", F.lit(0)).cast("bigint").alias("unique_orders"),
                    "customer_segment_rfm",
                    F.coalesce("_visits", F.lit(0)).cast("bigint").alias("web_visits"),
                    F.coalesce("_pages", F.lit(0)).cast("bigint").alias("pages_viewed"),
                    "last_event_time"))
