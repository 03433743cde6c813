"""Sales figures over fact rows: totals, periods, channels, growth and top sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from .topk import top_k_per_group


def _line_figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.try_divide(F.sum("total_amount"), F.count("total_amount").cast("decimal(20,0)"))
        .cast("double").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
    ]


def sales_kpis(facts: DataFrame) -> DataFrame:
    """One row: line count, revenue, mean line amount and items sold."""
    return facts.groupBy().agg(*_line_figures())


def sales_snapshot(facts: DataFrame) -> DataFrame:
    """One row: revenue, mean line amount, summed unit margin, distinct customers and products."""
    return facts.groupBy().agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.try_divide(F.sum("total_amount"), F.count("total_amount").cast("decimal(20,0)"))
        .cast("double").alias("avg_line_amount"),
        F.sum("profit_margin").cast("decimal(22,2)").alias("total_profit_margin"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("product_key").alias("products"),
    )


PERIODS = ["day", "week", "month"]


def period_start(period: str, d: Column) -> Column:
    """The first day of the day, ISO (Monday) week or month holding ``d``."""
    if period == "day":
        return d
    if period == "week":
        return F.to_date(F.date_trunc("week", d))
    if period == "month":
        return F.trunc(d, "month")
    if period == "quarter":
        return F.trunc(d, "quarter")
    raise ValueError(f"unknown period {period!r}")


def sales_by_period(lines: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Sales figures per day, week and month, in one scan.

    Each line is tagged with its period starts and one aggregation (with a
    map-side combine) produces every period at once.
    """
    ps = periods or PERIODS
    tagged = lines.select(
        F.explode(F.array(*[F.struct(F.lit(p).alias("period"),
                                     period_start(p, F.col("order_date")).alias("period_start"))
                            for p in ps])).alias("_p"),
        "total_amount", "quantity")
    return tagged.groupBy(F.col("_p.period").alias("period"),
                          F.col("_p.period_start").alias("period_start")).agg(*_line_figures())


#: Channel names by channel key.
CHANNEL_NAMES = {1: "Website", 2: "Mobile App", 3: "Retail Store"}


def channel_performance(facts: DataFrame) -> DataFrame:
    """Sales figures and revenue share per channel key (null is a group)."""
    per = facts.groupBy("channel_key").agg(*_line_figures())
    every = Window.partitionBy()  # one row per channel
    per = per.withColumn("_all", F.sum("total_revenue").over(every))
    names = F.create_map(*[x for k, v in CHANNEL_NAMES.items()
                           for x in (F.lit(k).cast("bigint"), F.lit(v))])
    share = F.round(F.try_divide(F.col("total_revenue") * 100, F.nullif(F.col("_all"), F.lit(0))), 2)
    return per.select(
        "channel_key", F.try_element_at(names, F.col("channel_key")).alias("channel_name"),
        "total_orders", "total_revenue", "avg_order_value", "total_items_sold",
        share.cast("decimal(5,2)").alias("revenue_share"))


def revenue_growth(lines: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Revenue per calendar month and quarter against the previous one.

    The per-period totals are tiny (one row per period), so the gap-free
    calendar and the ``lag`` run on a frame whose size is set by the time
    span, not by the data volume.
    """
    ps = periods or ["month", "quarter"]
    out = None
    for p in ps:
        step = {"month": 1, "quarter": 3}[p]
        per = lines.groupBy(period_start(p, F.col("order_date")).alias("period_start")).agg(
            F.sum("total_amount").alias("revenue"))
        bounds = per.groupBy().agg(F.min("period_start").alias("_lo"),
                                   F.max("period_start").alias("_hi"))
        months = F.months_between("_hi", "_lo").cast("int")
        calendar = bounds.filter(F.col("_lo").isNotNull()).select(
            F.explode(F.sequence(F.lit(0), months, F.lit(step))).alias("_i"), "_lo") \
            .select(F.add_months("_lo", F.col("_i")).alias("period_start"))
        filled = calendar.join(per, "period_start", "left").select(
            F.lit(p).alias("period"), "period_start",
            F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
        w = Window.partitionBy("period").orderBy("period_start")
        prev = F.lag("revenue").over(w)
        growth = F.when(prev.isNull() | (prev == 0), F.lit(None)).otherwise(
            ((F.col("revenue") - prev) * 100 / prev).cast("double"))
        res = filled.select("period", "period_start", "revenue",
                            prev.alias("previous_revenue"), growth.alias("growth_pct"))
        out = res if out is None else out.unionByName(res)
    return out


def top_products_by_season(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each calendar quarter."""
    per = lines.groupBy(F.year("order_date").alias("year"),
                        F.quarter("order_date").alias("quarter"), "product_key").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    order = [F.col("units").desc_nulls_last(), F.col("revenue").desc_nulls_last(),
             F.col("product_key").asc()]
    top = top_k_per_group(per, ["year", "quarter"], order, k, salt_col="product_key")
    return top.select("year", "quarter", "rank", "product_key", "units", "revenue")


def category_performance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: distinct products sold, units and revenue, highest revenue first.

    Lines are aggregated per product before the join, so the join is
    product-sized; ``products`` must have one row per product_key.
    """
    per_product = facts.groupBy("product_key").agg(
        F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_rev"))
    joined = per_product.join(products.select("product_key", "category"), "product_key")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products_sold"),
        F.sum("_q").cast("bigint").alias("total_quantity"),
        F.sum("_rev").cast("decimal(22,2)").alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first())


def catalog_margin_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and margin of each product and month, at the costs valid on each day.

    A line costs what the newest listing at the end of its order date says. All
    lines of a product and day share that cost, so they are summed before they
    meet the listings, of which one per day counts.
    """
    whole = F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
    daily = lines.groupBy("product_key", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(whole).alias("whole_lines"),
        F.sum(F.when(whole, F.col("quantity"))).alias("units"),
        F.sum(F.when(whole, F.col("total_amount"))).alias("revenue"))
    costs = products.groupBy(F.col("product_key").alias("_product"),
                             utc_date("updated_at").alias("_from")).agg(
        F.max(F.struct("updated_at", "unit_cost"))["unit_cost"].alias("unit_cost"))
    costs = costs.withColumn("_until", F.lead("_from").over(
        Window.partitionBy("_product").orderBy("_from")))
    valid = ((F.col("product_key") == F.col("_product")) & (F.col("order_date") >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until"))))
    costed = F.col("unit_cost").isNotNull()
    cost = F.col("units").cast("decimal(18,0)") * F.col("unit_cost")
    monthly = daily.join(costs, valid, "left").groupBy(
        "product_key", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(costed, F.col("whole_lines"))), F.lit(0)).alias("costed_lines"),
        F.coalesce(F.sum(F.when(costed, F.col("revenue"))), F.lit(0)).cast("decimal(22,2)")
        .alias("revenue"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(28,2)").alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(28,2)")
    return monthly.withColumn("gross_margin", margin).withColumn(
        "margin_pct", F.try_divide(F.col("gross_margin").cast("double") * 100,
                                   F.col("revenue").cast("double")))


def _utc_midnight(d: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400)


def late_arrival_report(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per order day: lines and revenue, and how much of it arrived late.

    A line is late when it was received on or after the start of the second
    UTC day after its order date.
    """
    late = F.col("received_at") >= _utc_midnight(F.date_add("order_date", late_after_days))
    return lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(~late, F.col("total_amount"))).cast("decimal(22,2)").alias("on_time_revenue"),
        F.sum("total_amount").cast("decimal(22,2)").alias("final_revenue"),
        F.max(F.datediff(utc_date("received_at"), F.col("order_date"))).alias("max_delay_days"),
    )


def order_line_latest(order_lines: DataFrame) -> DataFrame:
    """The latest delivered version of each sales line (greatest received_at).

    A partial aggregate of a struct led by received_at, so resent copies are
    combined map-side.
    """
    cols = [c for c in order_lines.columns if c != "order_line_id"]
    ordered = ["received_at"] + [c for c in cols if c != "received_at"]
    picked = order_lines.groupBy("order_line_id").agg(
        F.max(F.struct(*[F.col(c) for c in ordered])).alias("_r"))
    return picked.select(*[F.col("_r")[c].alias(c) if c != "order_line_id" else F.col(c)
                           for c in order_lines.columns])


def daily_active_buyers_approx(lines: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct buyers per order day from one theta sketch a day.

    A sketch of 2^14 entries is exact up to about that many buyers and within
    about 2 % above, so small and large days take the same single pass.
    """
    return lines.groupBy("order_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_key", log_entries))
        .cast("bigint").alias("buyers"))
