"""Recency, frequency and monetary (RFM) customer segmentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import mean_half_up
from . import ranking

DEFAULT_AS_OF = dt.date(2025, 1, 1)
LOOKBACK_MONTHS = 24

#: Segment rules in priority order: name, then (min, max) bounds on the R, F
#: and M scores; the first matching rule wins and anything else is "Lost".
SEGMENT_RULES = [
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (4, 5)),
    ("Potential Loyalists", (4, 5), (2, 5), (3, 5)),
    ("New Customers", (4, 5), (1, 2), (1, 2)),
    ("Promising", (3, 5), (3, 5), (3, 5)),
    ("Need Attention", (2, 5), (3, 5), (3, 5)),
    ("About to Sleep", (2, 5), (1, 2), (3, 5)),
    ("At Risk", (1, 2), (2, 5), (2, 5)),
    ("Cannot Lose Them", (1, 2), (4, 5), (4, 5)),
    ("Hibernating", (1, 1), (2, 5), (2, 5)),
]
FALLBACK_SEGMENT = "Lost"

#: Marketing action per segment, as the report prints it.
SEGMENT_ACTIONS = {
    "Champions": "Reward, VIP programs, exclusive offers",
    "Loyal Customers": "Upsell higher value products, loyalty rewards",
    "Potential Loyalists": "Membership programs, recommend products",
    "New Customers": "Onboarding, welcome series, support",
    "Promising": "Create brand awareness, offer trials",
    "Need Attention": "Limited time offers, recommend based on purchase history",
    "About to Sleep": "Share valuable resources, recommend popular products",
    "At Risk": "Send personalized emails, offer discounts",
    "Lost": "Revive interest with new products, ignore otherwise",
}

#: Lifetime-value multipliers by recency: (most days since last purchase, factor).
CLV_RECENCY_WEIGHTS = [(30, "1.2"), (90, "1.0"), (180, "0.8")]
CLV_DEFAULT_WEIGHT = "0.5"

RFM_BASE_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "email",
                    "customer_segment", "recency_days", "frequency_orders", "monetary_value",
                    "avg_order_value", "total_items_purchased", "first_purchase_date",
                    "last_purchase_date"]


def lookback_lines(lines: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Lines dated from ``as_of`` minus ``months`` to ``as_of``, both inclusive."""
    start = F.add_months(F.lit(as_of), -months)
    return lines.filter((F.col("order_date") >= start) & (F.col("order_date") <= F.lit(as_of)))


def rfm_base(lines: DataFrame, customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
             months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Purchase measures per customer with at least one line in the lookback.

    ``lines`` are parsed sales lines (with ``order_date``); ``customers`` has
    one row per customer_key. Lines are aggregated per customer before the
    join, so the join is customer-sized on both sides.
    """
    per_customer = lookback_lines(lines, as_of, months).groupBy("customer_key").agg(
        F.max("order_date").alias("last_purchase_date"),
        F.min("order_date").alias("first_purchase_date"),
        F.count_distinct("order_id").alias("frequency_orders"),
        F.sum("total_amount").alias("monetary_value"),
        F.try_divide(F.sum("total_amount"), F.count("total_amount").cast("decimal(20,0)"))
        .cast("double").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_items_purchased"),
    )
    joined = per_customer.join(customers, "customer_key")
    return joined.select(
        "customer_key", "customer_id", "first_name", "last_name", "email",
        F.lit("Regular").alias("customer_segment"),
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("recency_days"),
        "frequency_orders", F.col("monetary_value").cast("decimal(22,2)").alias("monetary_value"),
        "avg_order_value", "total_items_purchased", "first_purchase_date",
        "last_purchase_date")


def rfm_scores(base: DataFrame, buckets: int = 5, num_partitions: int | None = None) -> DataFrame:
    """Equal-count quintile scores, 5 always best; ties broken by customer_key.

    The three measures are ranked together with the distributed global
    numbering in :mod:`ranking`, never with a single-partition window.
    """
    slim = base.select("customer_key", "recency_days", "frequency_orders", "monetary_value")
    return ranking.multi_ntile_scores(
        slim, "customer_key", [("recency_days", True, "r_score"),
                               ("frequency_orders", False, "f_score"),
                               ("monetary_value", False, "m_score")],
        buckets, num_partitions).select("customer_key", "r_score", "f_score", "m_score")


def rfm_percentiles(base: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Percent rank of recency, frequency and spend, all ascending."""
    slim = base.select("customer_key", "recency_days", "frequency_orders", "monetary_value")
    return ranking.multi_percent_ranks(
        slim, "customer_key", [("recency_days", "recency_percentile"),
                               ("frequency_orders", "frequency_percentile"),
                               ("monetary_value", "monetary_percentile")],
        num_partitions).select("customer_key", "recency_percentile", "frequency_percentile",
                               "monetary_percentile")


def segment_of(r: Column, f: Column, m: Column,
               rules: list[tuple] | None = None, fallback: str = FALLBACK_SEGMENT) -> Column:
    """The first rule whose score bounds all hold, else ``fallback``."""
    expr = None
    for name, (r_lo, r_hi), (f_lo, f_hi), (m_lo, m_hi) in (rules or SEGMENT_RULES):
        cond = (r.between(r_lo, r_hi) & f.between(f_lo, f_hi) & m.between(m_lo, m_hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)


def recency_weighted_clv(monetary: Column, recency: Column) -> Column:
    """Spend times a recency weight (1.2, 1.0, 0.8 or 0.5), unrounded."""
    expr = None
    for days, factor in CLV_RECENCY_WEIGHTS:
        cond = recency <= days
        val = monetary * F.lit(factor).cast("decimal(2,1)")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(monetary * F.lit(CLV_DEFAULT_WEIGHT).cast("decimal(2,1)")) \
        .cast("decimal(25,3)")


def rfm_customer_segments(base: DataFrame, scores: DataFrame) -> DataFrame:
    """Each customer's segment, three-digit score code and weighted CLV."""
    joined = base.join(scores, "customer_key")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return joined.select(
        "customer_key", "customer_id", "first_name", "last_name", "email", "recency_days",
        "frequency_orders", "monetary_value", "avg_order_value", "r_score", "f_score",
        "m_score",
        F.concat_ws("", r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        segment_of(r, f, m).alias("customer_segment_rfm"),
        recency_weighted_clv(F.col("monetary_value"), F.col("recency_days"))
        .alias("estimated_clv"))


def segment_action(segment: Column, actions: dict[str, str] | None = None) -> Column:
    """The marketing action of a segment; null for a segment without one."""
    table = actions or SEGMENT_ACTIONS
    mapping = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.try_element_at(mapping, segment)


def _half_up_mean(col: str, scale: int, precision: int) -> Column:
    return mean_half_up(F.col(col), scale, precision, input_scale=0)


def rfm_segment_report(segments: DataFrame) -> DataFrame:
    """Per segment: size, shares, averages, revenue and the marketing action.

    Aggregation is map-side combined; the shares are computed against totals
    from a one-row aggregate joined back by broadcast (at most eleven
    segments), never a window over all customers.
    """
    per = segments.groupBy("customer_segment_rfm").agg(
        F.count(F.lit(1)).alias("customer_count"),
        _half_up_mean("recency_days", 1, 12).alias("avg_recency_days"),
        _half_up_mean("frequency_orders", 1, 12).alias("avg_frequency"),
        mean_half_up("monetary_value", 2, 22).alias("avg_monetary_value"),
        F.round(F.try_divide(F.sum(F.col("avg_order_value").cast("decimal(38,12)")),
                             F.count("avg_order_value").cast("decimal(20,0)")), 2)
        .cast("decimal(22,2)").alias("avg_order_value"),
        mean_half_up("estimated_clv", 2, 22, input_scale=3).alias("avg_estimated_clv"),
        F.sum("monetary_value").cast("decimal(22,2)").alias("total_revenue"),
    )
    totals = segments.groupBy().agg(F.count(F.lit(1)).alias("_all_customers"),
                                    F.sum("monetary_value").alias("_all_revenue"))
    joined = per.crossJoin(F.broadcast(totals))
    pct_customers = F.round(F.try_divide(F.col("customer_count").cast("decimal(20,0)") * 100,
                                         F.col("_all_customers").cast("decimal(20,0)")), 2)
    pct_revenue = F.round(F.try_divide(F.col("total_revenue") * 100,
                                       F.nullif(F.col("_all_revenue"), F.lit(0))), 2)
    return joined.select(
        "customer_segment_rfm", "customer_count",
        pct_customers.cast("decimal(5,2)").alias("percentage_of_customers"),
        "avg_recency_days", "avg_frequency", "avg_monetary_value", "avg_order_value",
        "avg_estimated_clv", "total_revenue",
        pct_revenue.cast("decimal(5,2)").alias("revenue_percentage"),
        segment_action(F.col("customer_segment_rfm")).alias("marketing_recommendation"),
    ).orderBy(F.col("avg_estimated_clv").desc_nulls_first(), "customer_segment_rfm")


CAMPAIGN_EXCLUDED = ["Lost", "Hibernating"]
WINBACK_AFTER_DAYS = 180


def rfm_campaign_targets(segments: DataFrame) -> DataFrame:
    """Customers outside Lost and Hibernating with four campaign flags."""
    seg = F.col("customer_segment_rfm")
    kept = segments.filter(~seg.isin(CAMPAIGN_EXCLUDED))
    return kept.select(
        "customer_id", "first_name", "last_name", "email", "customer_segment_rfm",
        "rfm_score", "recency_days", "frequency_orders", "monetary_value", "avg_order_value",
        "estimated_clv",
        seg.isin("Champions", "Loyal Customers").alias("vip_campaign"),
        seg.isin("At Risk", "Cannot Lose Them").alias("retention_campaign"),
        seg.isin("New Customers", "Promising").alias("acquisition_campaign"),
        F.coalesce(F.col("recency_days") > WINBACK_AFTER_DAYS, F.lit(False))
        .alias("winback_campaign"),
    ).orderBy(F.col("estimated_clv").desc_nulls_first(), "customer_id")


QUANTILES = [0.2, 0.4, 0.6, 0.8]


def _scores_from_cuts(base: DataFrame, cuts: list[DataFrame]) -> DataFrame:
    joined = base.select("customer_key", "recency_days", "frequency_orders", "monetary_value")
    for frame in cuts:  # one row each
        joined = joined.crossJoin(F.broadcast(frame))
    below = {n: ranking.count_below(F.col(c), F.col(f"_{n}")) for n, c in
             [("r", "recency_days"), ("f", "frequency_orders"), ("m", "monetary_value")]}
    return joined.select(
        "customer_key",
        (F.lit(5) - below["r"]).cast("int").alias("r_score"),
        (F.lit(1) + below["f"]).cast("int").alias("f_score"),
        (F.lit(1) + below["m"]).cast("int").alias("m_score"))


def rfm_quantile_scores(base: DataFrame, quantiles: list[float] | None = None) -> DataFrame:
    """Scores against exact quantile cut points; equal values score alike.

    Each cut frame is one row (four values), so its broadcast has a fixed size.
    """
    qs = quantiles or QUANTILES
    cuts = [ranking.quantile_cuts(base, "customer_key", c, qs).withColumnRenamed("cuts", n)
            for n, c in [("_r", "recency_days"), ("_f", "frequency_orders"),
                         ("_m", "monetary_value")]]
    return _scores_from_cuts(base, cuts)


def rfm_scores_approx(base: DataFrame, quantiles: list[float] | None = None,
                      accuracy: int = 10_000) -> DataFrame:
    """Scores against approximate cut points from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error at most N / ``accuracy``; no sort of all customers.
    """
    qs = quantiles or QUANTILES
    cuts = base.groupBy().agg(*[F.percentile_approx(c, qs, accuracy).alias(n) for n, c in
                                [("_r", "recency_days"), ("_f", "frequency_orders"),
                                 ("_m", "monetary_value")]])
    return _scores_from_cuts(base, [cuts])
