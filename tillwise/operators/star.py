"""Star-schema shaping: raw feeds into fact and dimension rows.

Every function here is a lazy, narrow transformation (no shuffle, no action),
so each also accepts a streaming DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (calendar_parts, date_key, has_digit, id_to_key, parse_customer_date,
                         parse_order_date)

DEFAULT_AS_OF = dt.date(2025, 1, 1)
OPEN_END = dt.date(9999, 12, 31)
#: Share of the unit price assumed to be cost when the unit margin is derived.
COST_RATIO = "0.6"
DEFAULT_GEOGRAPHY_KEY = 1

SALES_KEY_COLUMNS = ["order_id", "customer_id", "product_id"]

FACT_SALES_COLUMNS = ["order_id", "order_line_id", "customer_key", "product_key", "date_key",
                      "geography_key", "channel_key", "quantity", "unit_price",
                      "discount_amount", "total_amount", "profit_margin"]


def drop_null_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows whose key columns are all non-null; only null counts as missing."""
    return df.na.drop(how="any", subset=keys or SALES_KEY_COLUMNS)


def unit_margin(unit_price: Column, cost_ratio: str = COST_RATIO) -> Column:
    """Unit price less the assumed cost share, rounded half-up to cents."""
    keep = F.lit(1) - F.lit(cost_ratio).cast("decimal(4,3)")
    return F.round(unit_price * keep, 2).cast("decimal(10,2)")


def sales_lines(order_lines: DataFrame) -> DataFrame:
    """Parsed sales lines: fact columns plus ``order_date`` and ``received_at``.

    A line is kept when its order, customer and product IDs hold a digit and
    its order date parses. Repeated rows stay; the supplied total is kept.
    """
    parsed = order_lines.select(
        "*",
        id_to_key("customer_id").alias("customer_key"),
        id_to_key("product_id").alias("product_key"),
        parse_order_date("order_date").alias("_order_date"),
    )
    kept = parsed.filter(
        F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
        & has_digit("order_id") & F.col("_order_date").isNotNull())
    return kept.select(
        "order_id", "order_line_id", "customer_key", "product_key",
        date_key("_order_date").alias("date_key"),
        F.lit(DEFAULT_GEOGRAPHY_KEY).alias("geography_key"),
        id_to_key("channel_id").alias("channel_key"),
        "quantity", "unit_price", "discount_amount", "total_amount",
        unit_margin(F.col("unit_price")).alias("profit_margin"),
        F.col("_order_date").alias("order_date"),
        "received_at",
    )


def fact_sales_build(order_lines: DataFrame) -> DataFrame:
    """Order-line fact rows with integer keys, date key, channel key and unit margin."""
    return sales_lines(order_lines).select(*FACT_SALES_COLUMNS)


def dim_customer_build(customer_feed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer-dimension rows stamped as current, one per usable feed row."""
    a = F.col("address")
    return customer_feed.filter(has_digit("customer_id")).select(
        id_to_key("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "phone",
        parse_customer_date("date_of_birth").alias("date_of_birth"),
        "gender",
        a["line1"].alias("address_line1"), a["line2"].alias("address_line2"),
        a["city"].alias("city"), a["state"].alias("state"),
        a["postal_code"].alias("postal_code"), a["country"].alias("country"),
        parse_customer_date("registration_date").alias("registration_date"),
        "interests", "extracted_at",
        F.lit("Regular").alias("customer_segment"),
        F.lit(True).alias("is_active"),
        F.lit(True).alias("is_current"),
        F.lit(as_of).alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
    )


PRODUCT_COLUMNS = ["product_id", "product_name", "brand", "category", "subcategory",
                   "unit_cost", "unit_price", "supplier", "color", "size", "weight",
                   "updated_at"]


def dim_product_build(product_catalog: DataFrame) -> DataFrame:
    """Product-dimension rows with integer keys; all listings stay."""
    return product_catalog.filter(has_digit("product_id")).select(
        id_to_key("product_id").alias("product_key"), *PRODUCT_COLUMNS,
        F.lit(True).alias("is_active"))


def latest_products(dim_product: DataFrame) -> DataFrame:
    """One row per product_key: the listing with the greatest updated_at.

    Between differing listings at the same instant the greater unit price
    wins. A partial aggregate, so a heavily relisted product never lands whole
    in one task.
    """
    cols = [c for c in dim_product.columns if c != "product_key"]
    picked = dim_product.groupBy("product_key").agg(
        F.max(F.struct(F.col("updated_at").alias("_t"), F.col("unit_price").alias("_p"),
                       *[F.col(c) for c in cols])).alias("_r"))
    return picked.select("product_key", *[F.col("_r")[c].alias(c) for c in cols])


def latest_customers(customer_feed: DataFrame) -> DataFrame:
    """One row per customer_key: the feed record with the greatest extracted_at.

    Between differing records at the same instant the smallest email wins,
    nulls last. Computed as a partial aggregate (min of a struct whose first
    field is the negated time), so one very large customer cannot skew a task.
    """
    usable = customer_feed.filter(has_digit("customer_id"))
    rank = F.struct(
        (-F.unix_micros("extracted_at")).alias("_t"),
        F.col("email").isNull().alias("_null_email"),
        F.col("email").alias("_email"),
        F.col("customer_id"), F.col("first_name"), F.col("last_name"), F.col("email"),
        F.col("phone"), F.col("extracted_at"))
    picked = usable.groupBy(id_to_key("customer_id").alias("customer_key")).agg(
        F.min(rank).alias("_r"))
    return picked.select(
        "customer_key",
        *[F.col("_r")[c].alias(c) for c in
          ["customer_id", "first_name", "last_name", "email", "phone", "extracted_at"]])


def dim_date_build(spark: SparkSession, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive.

    The range is generated on the executors (``range`` plus ``date_add``), so
    a long calendar never passes through the driver.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("d"))
    parts = calendar_parts("d")
    return base.select(*[c.alias(n) for n, c in parts.items()],
                       F.lit(False).alias("is_holiday"))


#: The sales channels: key, ID, name and type.
CHANNELS = [
    (1, "CHN-001", "Website", "Online"),
    (2, "CHN-002", "Mobile App", "Mobile"),
    (3, "CHN-003", "Retail Store", "Store"),
]

#: The default geographies: key, city, state, country, region.
GEOGRAPHIES = [
    (1, "New York", "NY", "USA", "Northeast"),
    (2, "Los Angeles", "CA", "USA", "West"),
]


def dim_channel_build(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The channel dimension: a fixed three-row reference table."""
    return spark.createDataFrame(
        rows or CHANNELS,
        "channel_key bigint, channel_id string, channel_name string, channel_type string")


def dim_geography_build(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The geography dimension: a fixed two-row reference table."""
    return spark.createDataFrame(
        rows or GEOGRAPHIES,
        "geography_key int, city string, state string, country string, region string")


#: Declared defaults of fact columns the sales build does not produce.
FACT_DEFAULTS = {
    "tax_amount": ("0.00", "decimal(10,2)"),
    "shipping_cost": ("0.00", "decimal(10,2)"),
    "is_returned": (False, "boolean"),
    "is_exchanged": (False, "boolean"),
}

FACT_LOAD_COLUMNS = ["order_id", "order_line_id", "customer_key", "product_key", "date_key",
                     "geography_key", "channel_key", "quantity", "unit_price",
                     "discount_amount", "tax_amount", "shipping_cost", "total_amount",
                     "profit_margin", "is_returned", "is_exchanged", "order_timestamp",
                     "created_at"]


def apply_defaults(facts: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Fill omitted fact columns with their declared defaults.

    Only absent columns are filled; an explicit null in a supplied column
    stays null. ``order_timestamp`` is the order day at midnight, from the
    date key, and ``created_at`` the load time.
    """
    present = set(facts.columns)
    fills = {name: F.lit(value).cast(kind) for name, (value, kind) in FACT_DEFAULTS.items()
             if name not in present}
    if "order_timestamp" not in present:
        day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
        fills["order_timestamp"] = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
    if "created_at" not in present:
        fills["created_at"] = load_time if load_time is not None else F.current_timestamp()
    return facts.withColumns(fills).select(*FACT_LOAD_COLUMNS)
