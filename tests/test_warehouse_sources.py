"""Warehouse runs over mixed, missing and damaged sources, and the declared tables."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tillwise.operators import declared, quality, trends
from tillwise.plans import quality as quality_plans
from tillwise.sources import files
from tillwise.streaming import feeds


def answer(url, headers, timeout):
    """A made-up API: the last part of the URL says what it answers."""
    kind = url.rsplit("/", 1)[1]
    records = [{"event_id": 1, "type": "page_view"}, {"event_id": 2, "page": {"url": "/a"}}]
    return (500, "down") if kind == "down" else (200, json.dumps({"results": records}))


@pytest.fixture
def config(spark, tmp_path):
    """Made-up sources of each type; one has no files."""
    schema = files.ORDER_LINES_SCHEMA
    header = ";".join(schema.names)
    line = "ORD-{0};LINE-{0};CUST-1;PROD-{0};2024-01-0{0};1;2.00;;2.00;\"é;\";"
    (tmp_path / "sales.csv").write_text(
        "\n".join([header, line.format(1), line.format(2), line.format("x")]) + "\n", "utf-16-le")
    (tmp_path / "customers.json").write_text('{"data": [{"customer_id": "CUST-1"}, {"email": "a"}]}')
    requests = spark.createDataFrame([(1, "http://x.example/down"), (2, "http://x.example/up")],
                                     "request_id bigint, url string")
    return {
        "sales": {"type": "CSV", "path": f"{tmp_path}/sales.csv", "schema": schema, "delimiter": ";",
                  "encoding": "UTF-16LE", "table": "fact_sales"},
        "customers": {"type": "Json", "path": f"{tmp_path}/customers.json", "table": "dim_customer",
                      "schema": files.CUSTOMER_FEED_SCHEMA},
        "web": {"type": "api", "requests": requests, "transport": answer, "table": "web_analytics"},
        "archive": {"type": "csv", "path": f"{tmp_path}/none", "schema": schema, "table": "fact_sales"},
        "odd": {"type": "carrier pigeon", "table": "dim_product"},
    }


def test_objects_flatten_and_lists_stay(spark):
    df = spark.sql("""select 1 as id, named_struct('b', named_struct('c.d', 2, 'e', array(
        named_struct('f', 3))), 'g', 4) as a, cast(null as struct<x: int>) as n, 5 as `dot.ted`""")
    flat = files.json_flatten(df)
    assert flat.columns == ["id", "a.b.c.d", "a.b.e", "a.g", "n.x", "dot.ted"]
    assert flat.first()[:2] == (1, 2) and flat.first()[3:] == (4, None, 5)
    assert flat.first()[2][0]["f"] == 3


def test_rows_take_the_declared_form_or_name_their_faults(spark):
    columns = declared.WAREHOUSE_TABLES["dim_product"]
    rows = spark.createDataFrame(
        [(1, "PROD-1", "漢" * 255, "12.345", 1), (2, None, "x" * 256, "dear", 1), (None, "P", "n", None, 1)],
        "product_key int, product_id string, product_name string, unit_cost string, extra int")
    got = declared.as_declared(rows, columns)
    assert got.drop("faults").dtypes == [(c.name, c.kind) for c in columns]
    good, bad, keyless = got.orderBy(F.col("product_key").asc_nulls_last()).collect()
    assert good["faults"] == [] and str(good["unit_cost"]) == "12.35" and good["is_active"] is True
    assert good["brand"] is None and good["created_at"] is not None
    assert [tuple(f) for f in bad["faults"]] == [
        ("product_id", "null"), ("product_name", "too_long"), ("unit_cost", "wrong_type")]
    assert [tuple(f) for f in keyless["faults"]] == [("product_key", "null")]
    nameless = declared.as_declared(rows.drop("product_name"), columns).collect()
    assert all(("product_name", "null") in map(tuple, r["faults"]) for r in nameless)


@pytest.fixture
def overlong(spark, data_dir):
    """Sales lines, some with a made-up customer ID too long for an integer key."""
    lines = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet").dropDuplicates(
        ["order_line_id", "received_at"])
    long = F.when(F.col("order_line_id").endswith("7"), "CUST-" + "9" * 20)
    return lines.withColumn("customer_id", F.coalesce(long, "customer_id"))


def test_lines_with_overlong_ids_are_quarantined(spark, overlong, tmp_path):
    counts = quality_plans.validate_and_load_sales(
        overlong, *[f"{tmp_path}/{x}" for x in ("facts", "bad", "counts")])
    assert counts["read"] == counts["accepted"] + counts["rejected"] == overlong.count()
    stored = spark.read.parquet(f"{tmp_path}/counts").collect()
    assert {r["outcome"]: r["row_count"] for r in stored} == counts
    overlong.write.parquet(f"{tmp_path}/in")
    feeds.start_sales_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/stream",
                             f"{tmp_path}/left").awaitTermination()
    assert overlong.count() == (spark.read.parquet(f"{tmp_path}/stream").count()
                                + spark.read.parquet(f"{tmp_path}/left").count())
    assert quality.unusable_sales(overlong).where(
        F.array_contains("reasons", "bad_key") & (F.length("customer_id") == 25)).count() > 0


def test_an_order_without_amounts_has_no_revenue(spark):
    lines = spark.createDataFrame([("ORD-1", 1, dt.date(2024, 1, 1), None)] * 2,
                                  "order_id string, customer_key bigint, order_date date, "
                                  "total_amount decimal(12,2)")
    events = spark.createDataFrame([], feeds.WEB_EVENTS_SCHEMA)
    row = trends.email_click_attribution(lines, events).first()
    assert (row["revenue"], row["clicks"], row["last_click_time"]) == (0, 0, None)
