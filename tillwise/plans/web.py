"""Web analytics jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators import web as ops
from ..session import fixed, stored
from ..sources import api, sinks
from . import tables
from .sql_fragments import key_sql


def web_events_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The web event feed with each event once."""
    return ops.web_events_deduplicated(tables.read_table(spark, folder, "web_events"))


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of known customers, split at more than 30 idle minutes."""
    return ops.web_sessions(tables.read_table(spark, folder, "web_events"))


def customer_behavior_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the daily customer-behaviour fact."""
    return tables.stored(ops.customer_behavior_daily(
        tables.read_table(spark, folder, "web_events")), "fact_customer_behavior")


def events_of_records(records: DataFrame) -> DataFrame:
    """Web events from unwrapped API records, each event as the latest request tells it."""
    events = records.where("event_id is not null and event_ts is not null").select(
        "event_id", "request_id", "record_index", "customer_id", F.col("event_ts").alias("event_time"),
        "event_type", F.col("time_on_page").alias("time_on_page_sec"))
    return history.latest_per_key(events, "event_id", ["request_id", "record_index"])


def load_web_analytics(requests: DataFrame, store: str,
                       transport: api.Transport = api.urllib_transport, max_tries: int = 4,
                       pause: float = 1.0) -> DataFrame:
    """Fetch a backlog of API requests into the stored daily customer-behaviour fact.

    ``failed_requests`` beside it lists the requests that got no success
    status, with the last status and the number of tries. Both tables are
    replaced, so sending the backlog again changes nothing.
    """
    answers = stored(api.fetch_with_retries(requests, transport, max_tries, pause), "api-answers")
    failed = answers.where("status is null or status not between 200 and 299").select(
        "request_id", F.col("status").alias("last_status"), "tries", "error")
    sinks.write_table(failed, f"{store}/failed_requests", "replace")
    records, _ = api.unwrap_responses(answers)
    sinks.write_table(ops.customer_behavior_daily(fixed(events_of_records(records))),
                      f"{store}/fact_customer_behavior", "replace")
    return requests.sparkSession.read.parquet(f"{store}/fact_customer_behavior")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VISITS = f"""WITH ev AS (
  SELECT {key_sql('customer_id')} AS customer_key, event_id, event_time,
         lower(event_type) AS event_type, time_on_page_sec
  FROM (SELECT DISTINCT ON (event_id) * FROM web_events)
  WHERE regexp_matches(customer_id, '[0-9]')),
marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY customer_key ORDER BY event_time, event_id)),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY customer_key ORDER BY event_time, event_id
                                ROWS UNBOUNDED PRECEDING) AS visit_no
  FROM marked),
v AS (
  SELECT customer_key, min(event_time) AS visit_start, max(event_time) AS visit_end,
         count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS pages_viewed,
         bool_or(event_type = 'purchase') AS has_purchase,
         bool_or(event_type = 'add_to_cart') AS has_cart
  FROM numbered GROUP BY customer_key, visit_no)
"""

WEB_SESSIONS_SQL = _VISITS + """SELECT customer_key, visit_start, visit_end, events, pages_viewed,
  has_purchase FROM v"""

CUSTOMER_BEHAVIOR_DAILY_SQL = _VISITS + """, daily AS (
  SELECT customer_key, CAST(event_time AS DATE) AS d,
    count(*) FILTER (WHERE event_type = 'page_view') AS pages_viewed,
    CAST(floor(coalesce(sum(time_on_page_sec), 0) / 60) AS BIGINT) AS time_on_site,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_additions,
    count(*) FILTER (WHERE event_type = 'email_open') AS email_opens,
    count(*) FILTER (WHERE event_type = 'email_click') AS email_clicks
  FROM ev GROUP BY 1, 2),
starts AS (
  SELECT customer_key, CAST(visit_start AS DATE) AS d, count(*) AS website_visits,
         count(*) FILTER (WHERE has_cart AND NOT has_purchase) AS cart_abandonments
  FROM v GROUP BY 1, 2)
SELECT customer_key,
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
  CAST(coalesce(website_visits, 0) AS BIGINT) AS website_visits, pages_viewed, time_on_site,
  cart_additions, CAST(coalesce(cart_abandonments, 0) AS BIGINT) AS cart_abandonments,
  email_opens, email_clicks
FROM daily LEFT JOIN starts USING (customer_key, d)"""

WEB_EVENTS_DEDUPLICATED_SQL = """SELECT DISTINCT ON (event_id) * FROM web_events"""
