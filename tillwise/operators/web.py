"""Web analytics: exactly-once events, visits and the daily behaviour fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_key, has_digit, id_to_key, utc_date

#: Idle time that ends a visit; a gap of exactly this long does not.
VISIT_GAP_SECONDS = 30 * 60


def web_events_deduplicated(events: DataFrame) -> DataFrame:
    """One row per event_id (copies are whole-row equal, so any one serves)."""
    return events.dropDuplicates(["event_id"])


def known_customer_events(events: DataFrame) -> DataFrame:
    """Deduplicated events of identified customers, with key and lower-case type."""
    return web_events_deduplicated(events.filter(has_digit("customer_id"))).select(
        id_to_key("customer_id").alias("customer_key"), "event_id", "event_time",
        F.lower("event_type").alias("event_type"), "time_on_page_sec")


def assign_visits(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Tag each event with ``visit_start``, the first event time of its visit.

    A gap of more than ``gap_seconds`` from the customer's previous event
    starts a new visit. The work is split into (customer, UTC day) buckets:
    ordering windows run inside a bucket, and only bucket summaries (one row
    per customer and day) are ordered per customer to carry a visit across
    midnight. So a customer with a third of all events is spread over as
    many tasks as it has active days.
    """
    ev = events.filter(F.col("customer_key").isNotNull()).withColumn(
        "_day", utc_date("event_time"))
    in_bucket = Window.partitionBy("customer_key", "_day").orderBy("event_time", "event_id")
    by_day = Window.partitionBy("customer_key").orderBy("_day")
    micros = F.unix_micros

    buckets = ev.groupBy("customer_key", "_day").agg(F.max("event_time").alias("_last"))
    buckets = buckets.select("customer_key", "_day",
                             F.lag("_last").over(by_day).alias("_prev_bucket_last"))
    with_prev = ev.withColumn("_prev_in", F.lag("event_time").over(in_bucket)) \
        .join(buckets, ["customer_key", "_day"])
    prev = F.coalesce("_prev_in", "_prev_bucket_last")
    is_start = prev.isNull() | ((micros("event_time") - micros(prev)) > gap_seconds * 1_000_000)
    started = with_prev.withColumn("_start", F.when(is_start, F.col("event_time"))) \
        .withColumn("_run_start", F.max("_start").over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    last_starts = started.groupBy("customer_key", "_day").agg(F.max("_start").alias("_ls"))
    carried = last_starts.select(
        "customer_key", "_day",
        F.last("_ls", ignorenulls=True).over(
            by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return started.join(carried, ["customer_key", "_day"]).withColumn(
        "visit_start", F.coalesce("_run_start", "_carry")).drop(
        "_prev_in", "_prev_bucket_last", "_start", "_run_start", "_carry")


def visits(tagged: DataFrame) -> DataFrame:
    """One row per visit from events tagged by :func:`assign_visits`."""
    t = F.col("event_type")
    return tagged.groupBy("customer_key", "visit_start").agg(
        F.max("event_time").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "page_view").alias("pages_viewed"),
        F.max(t == "purchase").alias("has_purchase"),
        F.max(t == "add_to_cart").alias("has_cart"),
    )


def web_sessions(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of known customers: start, end, events, page views, purchase flag.

    Each (customer, UTC day) is first cut into parts of visits by itself, so a
    customer with very many events is spread over as many tasks as active days.
    Only the parts, one row each, are then joined across midnight.
    """
    t = F.lower("event_type")
    known = web_events_deduplicated(events.filter(has_digit("customer_id")).select(
        "event_id", id_to_key("customer_id").alias("customer_key"), "event_time",
        (t == "page_view").alias("_page"), (t == "purchase").alias("_purchase")))
    in_day = Window.partitionBy("customer_key", "_day").orderBy("event_time")
    idle = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(in_day))
    starts = F.when(idle.isNull() | (idle > gap_seconds * 1_000_000), F.col("event_time"))
    parts = (known.where("customer_key IS NOT NULL AND event_time IS NOT NULL")
             .withColumn("_day", utc_date("event_time")).withColumn("_start", starts)
             .withColumn("visit_start", F.max("_start").over(
                 in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("customer_key", "_day", "visit_start").agg(
                 F.max("event_time").alias("visit_end"), F.count(F.lit(1)).alias("events"),
                 F.count_if("_page").alias("pages_viewed"), F.max("_purchase").alias("has_purchase")))
    return joined_visits(parts.select(*VISIT_COLUMNS), gap_seconds)


VISIT_COLUMNS = ["customer_key", "visit_start", "visit_end", "events", "pages_viewed", "has_purchase"]


def joined_visits(parts: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Join parts of visits (:data:`VISIT_COLUMNS`) that lie no more than the gap apart.

    The parts may overlap. The result is what :func:`web_sessions` makes of the
    events behind them.
    """
    ordered = Window.partitionBy("customer_key").orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("visit_start") - F.unix_micros(before) > gap_seconds * 1_000_000
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_visit", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_key", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"), F.sum("pages_viewed").alias("pages_viewed"),
        F.max("has_purchase").alias("has_purchase")).select(*VISIT_COLUMNS)


def customer_behavior_daily(events: DataFrame,
                            gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """The daily customer-behaviour fact: visits, pages, time, cart and email activity.

    Visits count on the UTC day they start; event counts on the event's day.
    """
    known = known_customer_events(events)
    t = F.col("event_type")
    daily = known.groupBy("customer_key", utc_date("event_time").alias("_day")).agg(
        F.count_if(t == "page_view").alias("pages_viewed"),
        F.floor(F.coalesce(F.sum("time_on_page_sec"), F.lit(0)) / 60).cast("bigint")
        .alias("time_on_site"),
        F.count_if(t == "add_to_cart").alias("cart_additions"),
        F.count_if(t == "email_open").alias("email_opens"),
        F.count_if(t == "email_click").alias("email_clicks"),
    )
    v = visits(assign_visits(known, gap_seconds))
    per_start = v.groupBy("customer_key", utc_date("visit_start").alias("_day")).agg(
        F.count(F.lit(1)).alias("website_visits"),
        F.count_if(F.col("has_cart") & ~F.col("has_purchase")).alias("cart_abandonments"))
    joined = daily.join(per_start, ["customer_key", "_day"], "left")
    return joined.select(
        "customer_key", date_key("_day").alias("date_key"),
        F.coalesce("website_visits", F.lit(0)).cast("bigint").alias("website_visits"),
        "pages_viewed", "time_on_site", "cart_additions",
        F.coalesce("cart_abandonments", F.lit(0)).cast("bigint").alias("cart_abandonments"),
        "email_opens", "email_clicks")


def last_event_times(events: DataFrame) -> DataFrame:
    """The latest event_time per customer key (copies do not change a maximum)."""
    return events.filter(has_digit("customer_id")).groupBy(
        id_to_key("customer_id").alias("customer_key")).agg(
        F.max("event_time").alias("last_event_time"))
