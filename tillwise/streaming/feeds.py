"""Streaming ingestion of the sales feed and the web event feed.

Every sink is written from ``foreachBatch`` into a folder named after the
micro-batch ID with overwrite semantics. Spark records a batch's input
offsets in the checkpoint before running it, so a batch that runs again
after a stop rewrites exactly its own output: restarts neither lose nor
double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import utc_date
from ..operators import quality, star, web
from ..sources.files import ORDER_LINES_SCHEMA

WEB_EVENTS_SCHEMA = ("event_id bigint, customer_id string, event_time timestamp, "
                     "event_type string, page_url string, time_on_page_sec int, device string, "
                     "received_at timestamp")

def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/stream_batch={batch_id}")


def _first_deliveries(batch: DataFrame, batch_id: int, store: str, key: str) -> DataFrame:
    """The rows of a micro-batch that no earlier one had, each once, persisted.

    Rows equal in ``key`` and received_at are one delivery. The keys of each
    batch are stored with their times, and only times that the new rows span are
    read again. A file may so land at any time, however late, without losing
    rows or counting them twice.

    Micro-batches are planned without adaptive execution. They are dealt over as
    many partitions as their files fill, so a small batch writes few files.
    """
    parts = batch.rdd.getNumPartitions()
    delivery = ["received_at", key]  # times first: they tell rows apart sooner than long IDs
    rows = batch.repartition(parts, *delivery).dropDuplicates(delivery)
    store = store.rstrip("/")
    if batch_id > 0:
        kind = batch.schema[key].dataType.simpleString()
        micros = F.unix_micros("received_at")
        first, last = batch.agg(F.min(micros), F.max(micros)).first()
        seen = (batch.sparkSession.read
                .schema(f"{key} {kind}, received_micros bigint, stream_batch bigint").parquet(store)
                .where((F.col("stream_batch") < batch_id)
                       & F.col("received_micros").between(first, last))
                .select(key, F.timestamp_micros("received_micros").alias("received_at")))
        rows = rows.join(seen.repartition(parts, *delivery), delivery, "left_anti")
    rows = rows.persist()
    _write_batch(rows.select(key, F.unix_micros("received_at").alias("received_micros")),
                 store, batch_id)
    return rows


def read_sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1,
                      schema=ORDER_LINES_SCHEMA) -> DataFrame:
    """Sales lines as delivered, arriving as files in a landing folder."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def start_sales_ingest(spark: SparkSession, landing: str, checkpoint: str, facts: str,
                       quarantine: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream landing files into fact rows (plus received_at) and a quarantine.

    Rows the fact build would leave out go to ``quarantine`` with reasons.
    """
    def each_batch(delivered: DataFrame, batch_id: int) -> None:
        batch = _first_deliveries(delivered, batch_id, f"{checkpoint}-seen", "order_line_id")
        lines = star.sales_lines(batch)
        _write_batch(lines.select(*star.FACT_SALES_COLUMNS, "received_at"), facts, batch_id)
        bad = quality.unusable_sales(batch)
        _write_batch(bad.select("order_line_id", "received_at", "reasons"), quarantine, batch_id)
        batch.unpersist()

    return (read_sales_stream(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


#: A line counts for its day only if received before midnight (UTC) this many
#: days after the order date.
REVENUE_CLOSE_DAYS = 3


def start_daily_revenue(spark: SparkSession, landing: str, checkpoint: str, totals: str,
                        late: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Running lines and revenue per order day; lines after the allowance go to ``late``.

    The aggregate is kept per order day (state bounded by the calendar) and
    each micro-batch writes its own part of the days it changed; their sum is
    the running total.
    """
    close = F.timestamp_seconds(
        F.unix_date(F.date_add("order_date", REVENUE_CLOSE_DAYS)).cast("bigint") * 86400)

    def each_batch(delivered: DataFrame, batch_id: int) -> None:
        fresh = _first_deliveries(delivered, batch_id, f"{checkpoint}-seen", "order_line_id")
        batch = star.sales_lines(fresh).withColumn("_on_time", F.col("received_at") < close)
        _write_batch(batch.filter(~F.col("_on_time")).drop("_on_time"), late, batch_id)
        per_day = batch.filter("_on_time").groupBy("order_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
        _write_batch(per_day.coalesce(1), totals, batch_id)  # one row per day
        fresh.unpersist()

    return (read_sales_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_revenue_result(spark: SparkSession, totals: str) -> DataFrame:
    """Final lines and revenue per order day from the per-batch partial totals."""
    return spark.read.parquet(totals).groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


#: Events received more than this long after they happened are late.
EVENT_LATENESS_SECONDS = 2 * 3600


def start_web_event_ingest(spark: SparkSession, landing: str, checkpoint: str, events: str,
                           late: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream web events: once per event_id, late events to a side table.

    Late events are told apart in each batch, before anything could drop them.
    """
    raw = (spark.readStream.schema(WEB_EVENTS_SCHEMA)
           .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    lateness = F.unix_micros("received_at") - F.unix_micros("event_time")
    tagged = raw.withColumn("_late", lateness > EVENT_LATENESS_SECONDS * 1_000_000)

    def each_batch(delivered: DataFrame, batch_id: int) -> None:
        batch = _first_deliveries(delivered, batch_id, f"{checkpoint}-seen", "event_id")
        _write_batch(batch.filter("_late").drop("_late"), late, batch_id)
        _write_batch(batch.filter(~F.col("_late")).drop("_late"), events, batch_id)
        batch.unpersist()

    return (tagged.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def web_sessions_result(spark: SparkSession, events: str) -> DataFrame:
    """Visits over the events ingested so far (distributed sessionization)."""
    return web.web_sessions(spark.read.parquet(events).drop("stream_batch"))


def start_live_visits(spark: SparkSession, landing: str, checkpoint: str, visits: str, late: str,
                      period: str = "month") -> StreamingQuery:
    """Report customer visits batch by batch, each marked open or closed.

    A batch is all that landed since the last one, and holds the events received
    in one ``period`` (day or month, UTC). Late events go to a side table. Only
    visits that a later event could still join are kept from batch to batch, as
    one row each, so a batch never reads older events again.
    """
    raw = spark.readStream.schema(WEB_EVENTS_SCHEMA).parquet(landing)
    lateness = F.unix_micros("received_at") - F.unix_micros("event_time")
    # An event of the next period may be this old, and join a visit that much older.
    reach = EVENT_LATENESS_SECONDS + web.VISIT_GAP_SECONDS

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        start = batch.agg(F.trunc(F.max(utc_date("received_at")), "month") if period == "month"
                          else F.max(utc_date("received_at"))).first()[0]
        is_late = lateness > EVENT_LATENESS_SECONDS * 1_000_000
        _write_batch(web.web_events_deduplicated(batch.where(is_late)), late, batch_id)
        found = web.web_sessions(batch.where(~is_late))
        if batch_id > 0:
            before = batch.sparkSession.read.schema(LIVE_VISITS_SCHEMA).parquet(
                f"{visits.rstrip('/')}/stream_batch={batch_id - 1}")
            found = web.joined_visits(found.unionByName(
                before.where("status = 'open'").select(*web.VISIT_COLUMNS)))
        end = F.add_months(F.lit(start), 1) if period == "month" else F.date_add(F.lit(start), 1)
        idle = F.unix_date(end).cast("bigint") * 86_400_000_000 - F.unix_micros("visit_end")
        status = F.when(idle > reach * 1_000_000, "closed").otherwise("open")
        _write_batch(found.select(F.lit(start).alias("batch_start"), "*", status.alias("status")),
                     visits, batch_id)
        batch.unpersist()

    return (raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


LIVE_VISITS_SCHEMA = ("batch_start date, customer_key bigint, visit_start timestamp, "
                      "visit_end timestamp, events bigint, pages_viewed bigint, "
                      "has_purchase boolean, status string")


def live_visits_result(spark: SparkSession, visits: str) -> DataFrame:
    """The visits that every batch has reported."""
    return spark.read.schema(LIVE_VISITS_SCHEMA).parquet(visits)


def sales_ingest_result(spark: SparkSession, facts: str) -> DataFrame:
    """The fact rows ingested so far."""
    return spark.read.parquet(facts).drop("stream_batch")
