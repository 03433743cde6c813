"""Live visits, held-out forecasts and orphan keys."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillwise.functions import utc_date
from tillwise.operators import quality, web
from tillwise.plans import tables
from tillwise.streaming import feeds

from .compare import normalized


@pytest.mark.parametrize("period", ["month", "day"])
def test_every_visit_closes_once_and_nothing_is_lost(spark, data_dir, tmp_path, period):
    events = tables.read_table(spark, f"{data_dir}/sf0.01", "web_events")
    received = utc_date("received_at")
    events = events.where(received >= "2024-01-01") if period == "month" else events.where(
        received.between("2024-03-01", "2024-03-05"))
    batch = F.trunc(received, "month") if period == "month" else received
    starts = sorted(r[0] for r in events.select(batch).distinct().collect())[:5]
    events = events.where(batch.isin(starts))
    paths = [f"{tmp_path}/{name}" for name in ("ck", "visits", "late")]
    for start in starts:
        events.where(batch == start).write.mode("append").parquet(f"{tmp_path}/in")
        feeds.start_live_visits(spark, f"{tmp_path}/in", *paths, period).awaitTermination()
    # A start without new events, as after a stop, adds no batch.
    feeds.start_live_visits(spark, f"{tmp_path}/in", *paths, period).awaitTermination()
    got = feeds.live_visits_result(spark, paths[1])
    lateness = F.unix_micros("received_at") - F.unix_micros("event_time")
    want = web.web_sessions(events.where(lateness <= 7_200_000_000))
    final = got.where((F.col("status") == "closed") | (F.col("batch_start") == starts[-1]))
    assert normalized(final.select(*web.VISIT_COLUMNS).collect()) == normalized(want.collect())
    assert {r[0] for r in got.select("batch_start").distinct().collect()} == set(starts)
    assert spark.read.parquet(paths[2]).count() == events.dropDuplicates(["event_id"]).where(
        lateness > 7_200_000_000).count()


def test_an_open_visit_goes_on_in_the_next_batch(spark, tmp_path):
    at = lambda day, hour, minute: dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)
    rows = [(1, at(1, 23, 0), at(1, 23, 1)), (2, at(1, 20, 0), at(1, 20, 0)),
            (3, at(1, 23, 55), at(2, 0, 5)), (4, at(1, 23, 30), at(2, 0, 10))]
    for day in (1, 2):
        spark.createDataFrame([(k, "CUST-1", t, "page_view", None, None, None, r) for k, t, r in rows
                               if r.day == day], feeds.WEB_EVENTS_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/in")
        feeds.start_live_visits(spark, f"{tmp_path}/in", *[f"{tmp_path}/{x}" for x in "abc"],
                                "day").awaitTermination()
    got = feeds.live_visits_result(spark, f"{tmp_path}/b").orderBy("batch_start", "visit_start")
    assert [(r["batch_start"].day, r["events"], r["status"]) for r in got.collect()] == [
        (1, 1, "closed"), (1, 1, "open"), (2, 3, "closed")]


def test_each_kind_of_orphan_is_found(spark):
    facts = spark.createDataFrame(
        [("L1", 1, 1, 20240101), ("L2", 9, 1, 20240101), ("L2", 9, 1, 20240101),
         ("L3", 1, 9, 20240101), ("L4", None, 1, 19000101), ("L5", 8, 8, 1)],
        "order_line_id string, customer_key bigint, product_key bigint, date_key int")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    days = spark.createDataFrame([(20240101,)], "k int")
    got = quality.foreign_key_orphans(facts, {
        "customer": ("customer_key", keys), "product": ("product_key", keys), "date": ("date_key", days)})
    assert sorted(map(tuple, got.collect())) == [
        ("customer", "L2", 9), ("customer", "L2", 9), ("customer", "L5", 8), ("date", "L4", 19000101),
        ("date", "L5", 1), ("product", "L3", 9), ("product", "L5", 8)]
