"""Customer and product behaviour over time: cohorts, email credit, stock levels, segment moves."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from ..session import fixed, stored
from .web import known_customer_events


def _money(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Buyers and revenue of each first-purchase month in every later month.

    A cohort has a row for each month from its own to the last one with a
    sale, also for months in which none of its customers bought. Only one row
    per cohort and month is left after the second aggregation, so the calendar
    joins are small whatever the number of lines.
    """
    monthly = fixed(lines.groupBy("customer_key", F.trunc("order_date", "month").alias("month"))
                    .agg(F.sum("total_amount").alias("revenue")))
    first = monthly.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    cells = fixed(monthly.join(first, "customer_key").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    sizes = cells.where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_size"))
    last = cells.agg(F.max("month").alias("last"))
    span = F.sequence("cohort_month", "last", F.expr("interval 1 month"))
    calendar = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(span).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return calendar.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", active.alias("active_customers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        (active * 100 / F.col("cohort_size")).alias("retention_pct"))


def email_click_attribution(lines: DataFrame, events: DataFrame,
                            window_days: int = 7) -> DataFrame:
    """Each order with the email clicks of its day and the ``window_days`` days before.

    Clicks are first counted per customer and day. Each such day then counts
    towards the order dates that it can reach, so orders find their clicks by
    an equality join and never meet single events.
    """
    orders = lines.groupBy("order_id", "customer_key", "order_date").agg(
        _money("total_amount").alias("revenue"))
    clicks = known_customer_events(events.where("lower(event_type) = 'email_click'"))
    days = clicks.groupBy("customer_key", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(window_days)))
    reach = days.select("customer_key", "n", "last", "day", ahead.alias("ahead")).groupBy(
        "customer_key", F.date_add("day", F.col("ahead")).alias("order_date")).agg(
        F.sum("n").alias("clicks"), F.max("last").alias("last_click_time"))
    return orders.join(reach, ["customer_key", "order_date"], "left").select(
        "order_id", "customer_key", "order_date", "revenue",
        F.coalesce("clicks", F.lit(0)).alias("clicks"), "last_click_time")


def inventory_reorder_points(lines: DataFrame, products: DataFrame,
                             as_of: dt.date = dt.date(2025, 1, 1), window_days: int = 365,
                             lead_time_days: int = 14, review_days: int = 30,
                             safety_factor: float = 1.65) -> DataFrame:
    """Reorder point and stock level of each product from its daily demand.

    Demand covers the ``window_days`` days before ``as_of``; days without
    sales count as 0. The reorder point covers the lead time, plus a safety
    stock of ``safety_factor`` standard deviations. ``products`` may list a
    product_key more than once; lines of other products don't count.
    """
    window = F.col("order_date").between(F.lit(as_of - dt.timedelta(window_days)),
                                         F.lit(as_of - dt.timedelta(1)))
    daily = lines.where(window).groupBy("product_key", "order_date").agg(
        F.sum("quantity").cast("decimal(18,0)").alias("q"))
    # Exact sums, so that the order of rows can't change the deviation.
    sums = daily.groupBy("product_key").agg(F.sum("q").alias("total"),
                                            F.sum(F.col("q") * F.col("q")).alias("squares"))
    total, squares = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("total", "squares"))
    spread = F.sqrt(F.greatest(squares * window_days - total * total, F.lit(0.0))) / window_days
    reorder = (F.col("daily_demand") * lead_time_days
               + F.col("demand_stddev") * (safety_factor * lead_time_days ** 0.5))
    return products.select("product_key").distinct().join(sums, "product_key", "left").select(
        "product_key", (total / window_days).alias("daily_demand"),
        spread.alias("demand_stddev")).withColumn("reorder_point", reorder).withColumn(
        "stock_level", F.col("reorder_point") + F.col("daily_demand") * review_days)


DASHBOARD_DIMENSIONS = ["month", "channel_name", "category", "customer_segment"]


def _for_every_subset(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the dimensions; those outside it are null."""
    dims = DASHBOARD_DIMENSIONS
    subset = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dims) - 1)))
    return rows.withColumn("subset", subset).withColumns(
        {d: F.when(F.getbit("subset", F.lit(k)) == 1, F.col(d)) for k, d in enumerate(dims)})


def _distinct_per_subset(rows: DataFrame, key: str, out: str) -> DataFrame:
    """How many values of ``key`` each combination has, for every subset.

    All combinations of a key meet in one task before they are multiplied, so
    only counts are shuffled after that. They are few, however many rows a key has.
    """
    held = rows.where(F.col(key).isNotNull()).select(key, *DASHBOARD_DIMENSIONS).distinct()
    once = _for_every_subset(held.repartition(key)).distinct()
    return once.groupBy("subset", *DASHBOARD_DIMENSIONS).agg(F.count(F.lit(1)).alias(out))


def sales_dashboard_cube(lines: DataFrame, channel_names: dict[int, str], products: DataFrame,
                         segments: DataFrame) -> DataFrame:
    """Sales figures for every subset of month, channel, category and customer segment.

    A dimension outside a row's subset is null. A line without a channel,
    category or segment counts as 'unknown'. ``products`` has one row per
    product_key, ``segments`` one per customer_key. Sums are taken per
    combination of all dimensions first; orders and buyers are counted apart.
    """
    names = F.create_map(*[x for k, v in channel_names.items()
                           for x in (F.lit(k).cast("bigint"), F.lit(v))])
    known = lambda c: F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown"))
    joined = (lines.join(products.select("product_key", "category"), "product_key", "left")
              .join(segments.select("customer_key", "customer_segment"), "customer_key", "left"))
    placed = stored(joined.select(
        F.trunc("order_date", "month").alias("month"),
        known(F.try_element_at(names, F.col("channel_key"))).alias("channel_name"),
        known(F.lower(F.trim("category"))).alias("category"),
        known(F.col("customer_segment")).alias("customer_segment"),
        "order_id", "customer_key", "quantity", "total_amount"), "dashboard-lines")
    sums = _for_every_subset(placed.groupBy(*DASHBOARD_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue")))
    figures = sums.unionByName(
        _distinct_per_subset(placed, "order_id", "orders"), allowMissingColumns=True).unionByName(
        _distinct_per_subset(placed, "customer_key", "buyers"), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return figures.groupBy("subset", *DASHBOARD_DIMENSIONS).agg(
        total("lines"), total("orders"), total("buyers"), total("units"),
        _money("revenue").alias("revenue")).drop("subset")


def rfm_segment_migration(snapshots: list[tuple[dt.date, DataFrame]]) -> DataFrame:
    """Customers and value that moved between segments from one snapshot to the next.

    ``snapshots`` holds (date, segments) in order of date; segments have
    customer_key, customer_segment_rfm and monetary_value. A customer that a
    snapshot lacks has the segment 'None' and the value 0 there.
    """
    sides = []
    for k, (day, segments) in enumerate(snapshots):
        row = ["customer_key", F.col("customer_segment_rfm").alias("name"),
               F.coalesce("monetary_value", F.lit(0)).alias("value")]
        if k:
            sides.append(segments.select(F.lit(day).alias("snapshot_date"), F.lit(1).alias("now"),
                                         *row))
        if k + 1 < len(snapshots):
            sides.append(segments.select(F.lit(snapshots[k + 1][0]).alias("snapshot_date"),
                                         F.lit(0).alias("now"), *row))
    both = reduce(DataFrame.unionByName, sides).groupBy("snapshot_date", "customer_key").agg(
        F.max(F.when(F.col("now") == 0, F.col("name"))).alias("before"),
        F.max(F.when(F.col("now") == 1, F.col("name"))).alias("after"),
        F.sum(F.when(F.col("now") == 1, F.col("value")).otherwise(-F.col("value"))).alias("change"))
    return both.groupBy("snapshot_date",
                        F.coalesce("before", F.lit("None")).alias("previous_segment"),
                        F.coalesce("after", F.lit("None")).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), _money("change").alias("value_change"))
