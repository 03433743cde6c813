"""RFM segmentation jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import rfm as ops
from ..session import fixed
from . import tables
from .sql_fragments import LATEST_CUSTOMERS_CTE, SALES_LINES_CTE, half_up_mean_sql


def rfm_base(spark: SparkSession, folder: str, as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Per current customer: recency, orders, spend, items and purchase span."""
    return ops.rfm_base(tables.sales_lines(spark, folder), tables.latest_customers(spark, folder),
                        as_of)


def _base_fixed(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    # The base feeds several rankings; checkpointing it once keeps the
    # line-level aggregation from running again for each of them.
    return fixed(rfm_base(spark, folder, as_of))


def rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Quintile scores per customer, 5 always best."""
    return ops.rfm_scores(_base_fixed(spark, folder, as_of))


def rfm_percentiles(spark: SparkSession, folder: str,
                    as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Percent rank of recency, frequency and spend per customer."""
    return ops.rfm_percentiles(_base_fixed(spark, folder, as_of))


def rfm_customer_segments(spark: SparkSession, folder: str,
                          as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Segment, score code and recency-weighted CLV per customer."""
    base = _base_fixed(spark, folder, as_of)
    return ops.rfm_customer_segments(base, ops.rfm_scores(base))


def rfm_segment_report(spark: SparkSession, folder: str,
                       as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """The segment report: size, shares, averages, revenue and action."""
    return ops.rfm_segment_report(rfm_customer_segments(spark, folder, as_of))


def rfm_campaign_targets(spark: SparkSession, folder: str,
                         as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Campaign list with four targeting flags, highest CLV first."""
    return ops.rfm_campaign_targets(rfm_customer_segments(spark, folder, as_of))


def rfm_quantile_scores(spark: SparkSession, folder: str,
                        as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Scores against exact quantile cut points."""
    return ops.rfm_quantile_scores(_base_fixed(spark, folder, as_of))


def rfm_scores_approx(spark: SparkSession, folder: str,
                      as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Scores against approximate cut points, for very many customers."""
    return ops.rfm_scores_approx(_base_fixed(spark, folder, as_of))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default as_of of 2025-01-01.

_RFM_BASE_CTES = f"""WITH {SALES_LINES_CTE},
{LATEST_CUSTOMERS_CTE},
per_customer AS (
  SELECT customer_key, max(order_dt) AS last_purchase_date, min(order_dt) AS first_purchase_date,
         count(DISTINCT order_id) AS frequency_orders, sum(total_amount) AS monetary_value,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
         sum(quantity) AS total_items_purchased
  FROM sales_lines
  WHERE order_dt >= DATE '2023-01-01' AND order_dt <= DATE '2025-01-01'
  GROUP BY customer_key
),
base AS (
  SELECT p.customer_key, c.customer_id, c.first_name, c.last_name, c.email,
         'Regular' AS customer_segment,
         CAST(DATE '2025-01-01' - p.last_purchase_date AS INTEGER) AS recency_days,
         CAST(p.frequency_orders AS BIGINT) AS frequency_orders,
         CAST(p.monetary_value AS DECIMAL(22,2)) AS monetary_value, p.avg_order_value,
         CAST(p.total_items_purchased AS BIGINT) AS total_items_purchased,
         p.first_purchase_date, p.last_purchase_date
  FROM per_customer p JOIN latest_customers c USING (customer_key)
),
scores AS (
  SELECT customer_key,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_key) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency_orders ASC NULLS LAST, customer_key) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary_value ASC NULLS LAST, customer_key) AS INTEGER) AS m_score
  FROM base
),
segments AS (
  SELECT b.customer_key, b.customer_id, b.first_name, b.last_name, b.email, b.recency_days,
         b.frequency_orders, b.monetary_value, b.avg_order_value, s.r_score, s.f_score, s.m_score,
         CAST(s.r_score AS VARCHAR) || CAST(s.f_score AS VARCHAR) || CAST(s.m_score AS VARCHAR)
           AS rfm_score,
         CASE
           WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
           WHEN r_score >= 3 AND f_score >= 4 AND m_score >= 4 THEN 'Loyal Customers'
           WHEN r_score >= 4 AND f_score >= 2 AND m_score >= 3 THEN 'Potential Loyalists'
           WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'New Customers'
           WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Promising'
           WHEN r_score >= 2 AND f_score >= 3 AND m_score >= 3 THEN 'Need Attention'
           WHEN r_score >= 2 AND f_score <= 2 AND m_score >= 3 THEN 'About to Sleep'
           WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 2 THEN 'At Risk'
           WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose Them'
           WHEN r_score <= 1 AND f_score >= 2 AND m_score >= 2 THEN 'Hibernating'
           ELSE 'Lost' END AS customer_segment_rfm,
         CAST(CASE WHEN recency_days <= 30 THEN monetary_value * CAST(1.2 AS DECIMAL(2,1))
                   WHEN recency_days <= 90 THEN monetary_value * CAST(1.0 AS DECIMAL(2,1))
                   WHEN recency_days <= 180 THEN monetary_value * CAST(0.8 AS DECIMAL(2,1))
                   ELSE monetary_value * CAST(0.5 AS DECIMAL(2,1)) END AS DECIMAL(25,3))
           AS estimated_clv
  FROM base b JOIN scores s USING (customer_key)
)"""

RFM_BASE_SQL = _RFM_BASE_CTES + "\nSELECT * FROM base"

RFM_SCORES_SQL = _RFM_BASE_CTES + "\nSELECT * FROM scores"

RFM_PERCENTILES_SQL = _RFM_BASE_CTES + """
SELECT customer_key,
  percent_rank() OVER (ORDER BY recency_days ASC NULLS LAST) AS recency_percentile,
  percent_rank() OVER (ORDER BY frequency_orders ASC NULLS LAST) AS frequency_percentile,
  percent_rank() OVER (ORDER BY monetary_value ASC NULLS LAST) AS monetary_percentile
FROM base"""

RFM_CUSTOMER_SEGMENTS_SQL = _RFM_BASE_CTES + "\nSELECT * FROM segments"

RFM_SEGMENT_REPORT_SQL = _RFM_BASE_CTES + f"""
, per AS (
  SELECT customer_segment_rfm, count(*) AS n,
         sum(recency_days) AS s_rec, sum(frequency_orders) AS s_freq,
         sum(monetary_value) AS s_mon, count(monetary_value) AS n_mon,
         avg(avg_order_value) AS m_aov,
         sum(estimated_clv) AS s_clv, count(estimated_clv) AS n_clv
  FROM segments GROUP BY customer_segment_rfm
), totals AS (
  SELECT count(*) AS all_n, sum(monetary_value) AS all_rev FROM segments
)
SELECT customer_segment_rfm, CAST(n AS BIGINT) AS customer_count,
  CAST({half_up_mean_sql('n * 100', 'all_n', 2, 0)} AS DECIMAL(5,2)) AS percentage_of_customers,
  CAST({half_up_mean_sql('s_rec', 'n', 1, 0)} AS DECIMAL(12,1)) AS avg_recency_days,
  CAST({half_up_mean_sql('s_freq', 'n', 1, 0)} AS DECIMAL(12,1)) AS avg_frequency,
  CAST({half_up_mean_sql('s_mon', 'n_mon', 2, 2)} AS DECIMAL(22,2)) AS avg_monetary_value,
  CAST(round(CAST(m_aov AS DECIMAL(38,12)), 2) AS DECIMAL(22,2)) AS avg_order_value,
  CAST({half_up_mean_sql('s_clv', 'n_clv', 2, 3)} AS DECIMAL(22,2)) AS avg_estimated_clv,
  CAST(s_mon AS DECIMAL(22,2)) AS total_revenue,
  CAST(CASE WHEN all_rev = 0 OR all_rev IS NULL THEN NULL
            ELSE round(CAST(s_mon AS DECIMAL(38,10)) * 100 / all_rev, 2) END AS DECIMAL(5,2))
    AS revenue_percentage,
  CASE customer_segment_rfm
    WHEN 'Champions' THEN 'Reward, VIP programs, exclusive offers'
    WHEN 'Loyal Customers' THEN 'Upsell higher value products, loyalty rewards'
    WHEN 'Potential Loyalists' THEN 'Membership programs, recommend products'
    WHEN 'New Customers' THEN 'Onboarding, welcome series, support'
    WHEN 'Promising' THEN 'Create brand awareness, offer trials'
    WHEN 'Need Attention' THEN 'Limited time offers, recommend based on purchase history'
    WHEN 'About to Sleep' THEN 'Share valuable resources, recommend popular products'
    WHEN 'At Risk' THEN 'Send personalized emails, offer discounts'
    WHEN 'Lost' THEN 'Revive interest with new products, ignore otherwise'
  END AS marketing_recommendation
FROM per CROSS JOIN totals
ORDER BY avg_estimated_clv DESC NULLS FIRST"""

RFM_CAMPAIGN_TARGETS_SQL = _RFM_BASE_CTES + """
SELECT customer_id, first_name, last_name, email, customer_segment_rfm, rfm_score, recency_days,
  frequency_orders, monetary_value, avg_order_value, estimated_clv,
  customer_segment_rfm IN ('Champions', 'Loyal Customers') AS vip_campaign,
  customer_segment_rfm IN ('At Risk', 'Cannot Lose Them') AS retention_campaign,
  customer_segment_rfm IN ('New Customers', 'Promising') AS acquisition_campaign,
  coalesce(recency_days > 180, false) AS winback_campaign
FROM segments WHERE customer_segment_rfm NOT IN ('Lost', 'Hibernating')
ORDER BY estimated_clv DESC NULLS FIRST"""

RFM_QUANTILE_SCORES_SQL = _RFM_BASE_CTES + """
, cuts AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS rc,
         quantile_cont(frequency_orders, [0.2, 0.4, 0.6, 0.8]) AS fc,
         quantile_cont(monetary_value, [0.2, 0.4, 0.6, 0.8]) AS mc
  FROM base
)
SELECT customer_key,
  CAST(5 - len(list_filter(rc, lambda c: c < recency_days)) AS INTEGER) AS r_score,
  CAST(1 + len(list_filter(fc, lambda c: c < frequency_orders)) AS INTEGER) AS f_score,
  CAST(1 + len(list_filter(mc, lambda c: c < monetary_value)) AS INTEGER) AS m_score
FROM base CROSS JOIN cuts"""
