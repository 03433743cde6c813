"""Feeds whose files land out of order, and runs that miss a source."""

import pytest
from pyspark.sql import functions as F

from tillwise.operators import star
from tillwise.streaming import feeds


def land(df, time, folder):
    """Write the newest month first, then older ones, as one file each."""
    months = [r[0] for r in df.select(F.date_format(time, "yyyy-MM")).distinct().collect()]
    for month in sorted(months, reverse=True)[:4]:
        df.where(F.date_format(time, "yyyy-MM") == month).coalesce(1).write.mode("append").parquet(
            folder)
    return df.where(F.date_format(time, "yyyy-MM") >= sorted(months, reverse=True)[:4][-1])


def test_sales_lines_survive_files_out_of_order(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet")
    landed = land(lines, "received_at", f"{tmp_path}/in")
    feeds.start_sales_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/facts",
                             f"{tmp_path}/bad").awaitTermination()
    once = landed.dropDuplicates(["order_line_id", "received_at"])
    stored = spark.read.parquet(f"{tmp_path}/facts")
    assert stored.count() == star.sales_lines(once).count() > 0
    assert stored.count() + spark.read.parquet(f"{tmp_path}/bad").count() == once.count()


def test_every_late_event_reaches_the_side_table(spark, data_dir, tmp_path):
    events = spark.read.parquet(f"{data_dir}/sf0.001/web_events.parquet")
    landed = land(events, "received_at", f"{tmp_path}/in").dropDuplicates(["event_id"])
    feeds.start_web_event_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/events",
                                 f"{tmp_path}/late").awaitTermination()
    late = landed.where(F.unix_micros("received_at") - F.unix_micros("event_time") > 7_200_000_000)
    assert spark.read.parquet(f"{tmp_path}/late").count() == late.count() > 0
    assert spark.read.parquet(f"{tmp_path}/events").count() == landed.count() - late.count()


def made_up_feed(spark, folder, schema, **columns):
    """Three files of rows made up for the test, each received over 60 days."""
    for k in range(3):
        rows = spark.range(60 * k, 60 * k + 60).withColumns(columns)
        shaped = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in spark.createDataFrame([], schema).schema]
        rows.select(*shaped).coalesce(1).write.mode("append").parquet(folder)


def test_revenue_batches_write_few_files(spark, tmp_path):
    made_up_feed(spark, f"{tmp_path}/in", feeds.ORDER_LINES_SCHEMA,
                 order_line_id=F.col("id").cast("string"),
                 received_at=F.timestamp_seconds(F.col("id") * 86400))
    feeds.start_daily_revenue(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/totals",
                              f"{tmp_path}/late").awaitTermination()
    for table in ("ck-seen", "totals", "late"):
        assert len(list(tmp_path.glob(f"{table}/**/*.parquet"))) == 3


def test_sales_batches_write_few_files(spark, tmp_path):
    made_up_feed(spark, f"{tmp_path}/in", feeds.ORDER_LINES_SCHEMA,
                 order_line_id=F.col("id").cast("string"),
                 received_at=F.timestamp_seconds(F.col("id") * 86400))
    feeds.start_sales_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/facts",
                             f"{tmp_path}/bad").awaitTermination()
    for table in ("ck-seen", "facts", "bad"):
        assert len(list(tmp_path.glob(f"{table}/**/*.parquet"))) == 3


def test_event_batches_write_few_files(spark, tmp_path):
    made_up_feed(spark, f"{tmp_path}/in", feeds.WEB_EVENTS_SCHEMA, event_id=F.col("id"),
                 event_time=F.timestamp_seconds(F.col("id") * 86400),
                 received_at=F.timestamp_seconds(F.col("id") * 86400))
    feeds.start_web_event_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/events",
                                 f"{tmp_path}/late").awaitTermination()
    for table in ("ck-seen", "events", "late"):
        assert len(list(tmp_path.glob(f"{table}/**/*.parquet"))) == 3
