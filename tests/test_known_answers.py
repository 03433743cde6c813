"""Profiles, keys, dimensions, API records and reports on small rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators import history, quality, star
from tillwise.plans import tables
from tillwise.plans import rfm as rfm_plans
from tillwise.plans import sales as sales_plans
from tillwise.sources import api, files, sinks


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture
def four(spark):
    """Made-up records: one repeated, one all null."""
    return spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, None, float("nan")),
                                  (None, None, None)], "id int, name string, score double")


def test_completeness_counts_nulls_and_missing_columns(four):
    got = quality.completeness_profile(four, "t", ["id", "email"])
    assert rows(got, "column_name", "missing_column", "null_count", "null_percentage") == [
        ("email", True, None, None), ("id", False, 1, 25.0), ("name", False, 2, 50.0),
        ("score", False, 2, 50.0)]
    assert rows(got.select("total_records", "empty_records").distinct()) == [(4, 1)]
    assert quality.completeness_profile(four.limit(0), "t").first()["null_percentage"] == 0


def test_duplicates_are_copies_beyond_the_first(four):
    whole = quality.duplicate_profile(four, "t")
    assert rows(whole, "subset", "duplicate_count", "duplicate_percentage", "unique_records") == [
        ("*", 1, 25.0, 3)]
    by_name = quality.duplicate_profile(four, "t", ["name"]).first()
    assert (by_name["duplicate_count"], by_name["unique_records"]) == (2, 2)
    assert quality.duplicate_profile(four.limit(0), "t").first()["duplicate_percentage"] == 0


def test_columns_over_their_limits_are_named(spark):
    df = spark.createDataFrame([(None, "x" * 4), ("a", "é" * 3), ("b", None)], "id string, name string")
    got = quality.column_violations(df, "t", "id", [("id", "id", True, 5), ("name", "name", False, 3)])
    assert rows(got) == [("t", None, "id", "null"), ("t", None, "name", "too_long")]


def test_calendar_days_have_their_parts(spark):
    days = {r["date_key"]: r for r in star.dim_date_build(spark).collect()}
    assert len(days) == 731
    day = days[20241230]  # a Monday in the first ISO week of the next year
    assert (day["full_date"], day["day_of_week"], day["day_name"], day["week_of_year"], day["quarter"],
            day["day_of_year"], day["month_name"], day["is_weekend"]) == (
        dt.date(2024, 12, 30), 1, "Monday", 1, 4, 365, "December", False)
    assert days[20240204]["day_of_week"] == 7 and days[20240204]["is_weekend"]


def test_fixed_dimensions(spark):
    assert rows(star.dim_channel_build(spark), "channel_key", "channel_id", "channel_name") == [
        (1, "CHN-001", "Website"), (2, "CHN-002", "Mobile App"), (3, "CHN-003", "Retail Store")]
    assert rows(star.dim_geography_build(spark), "geography_key", "city", "region") == [
        (1, "New York", "Northeast"), (2, "Los Angeles", "West")]


def test_only_absent_columns_get_defaults(spark):
    facts = spark.sql("""select 'O' order_id, 'L' order_line_id, 1L customer_key, 1L product_key,
        20240229 date_key, 1 geography_key, 1L channel_key, 1 quantity, 2.00 unit_price,
        cast(null as decimal(10,2)) discount_amount, cast(null as decimal(10,2)) tax_amount,
        2.00 total_amount, 0.80 profit_margin""")
    row = star.apply_defaults(facts).first()
    assert row["tax_amount"] is None and row["discount_amount"] is None
    assert row["shipping_cost"] == 0 and row["is_returned"] is False and row["created_at"] is not None
    assert star.apply_defaults(facts).select(F.unix_seconds("order_timestamp")).first()[0] == 1709164800


def test_sales_find_the_version_of_their_day(spark):
    day = lambda d: dt.date(2024, 1, d)
    versions = spark.createDataFrame([(1, day(5), day(10)), (1, day(10), dt.date(9999, 12, 31))],
                                     "customer_key bigint, effective_date date, expiry_date date")
    lines = spark.createDataFrame([(str(d), k, day(d)) for k, d in
                                   [(1, 4), (1, 5), (1, 9), (1, 10), (2, 6)]],
                                  "order_line_id string, customer_key bigint, order_date date")
    got = history.version_lookup(lines, versions)
    assert rows(got, "order_line_id", "version_effective_date") == [
        ("10", day(10)), ("4", None), ("5", day(5)), ("6", None), ("9", day(5))]


def test_customers_without_purchases_keep_the_default_segment(spark):
    keys = spark.createDataFrame([(1,), (2,)], "customer_key bigint")
    segments = spark.createDataFrame([(1, "Champions")], "customer_key bigint, customer_segment_rfm string")
    assert rows(history.segment_writeback(keys, segments)) == [(1, "Champions"), (2, "Regular")]


def test_records_come_out_of_any_wrapper(spark):
    """Made-up responses in every shape, one stored twice."""
    bodies = {1: '[{"event_id": 1}, {"event_id": 2}]', 2: '{"data": {"x": 1}, "results": [{"event_id": 3}]}',
              3: '{"data": [{"event_id": 4}], "results": [{"event_id": 5}]}', 4: '{"data": []}',
              5: '{"event_id": 6, "ts": "2024-01-01T00:00:00Z", "page": {"url": "/a"}, "tags": ["t"]}',
              6: "7", 7: '{"data": [', 8: "", 9: None}
    responses = [(k, 200, b) for k, b in bodies.items()] + [(1, 200, bodies[1]), (10, 500, "{}")]
    records, failures = api.unwrap_responses(
        spark.createDataFrame(responses, "request_id bigint, status int, body string"))
    assert rows(records, "request_id", "record_index", "event_id") == [
        (1, 0, 1), (1, 1, 2), (2, 0, 3), (3, 0, 4), (5, 0, 6)]
    lone = records.where("request_id = 5").first()
    assert lone["page_url"] == "/a" and lone["tags"] == ["t"] and lone["scroll_pct"] is None
    assert {r["request_id"]: r["reason"] for r in failures.collect()} == {
        6: "no records: scalar body", 7: "unparseable body", 8: "empty body", 9: "empty body",
        10: "status 500"}


def test_requests_are_sent_as_they_say(spark):
    def echo(url, headers, timeout):
        if "bad" in url:
            raise OSError("no route")
        return 201, f"{url} {headers.get('Authorization')}"

    requests = spark.createDataFrame(
        [(1, "http://x.example/a", {"q": "a b"}, "made-up"), (2, "http://bad.example", None, None)],
        "request_id bigint, url string, params map<string,string>, auth string")
    assert rows(api.api_ingest(requests, echo), "request_id", "status", "body", "error") == [
        (1, 201, "http://x.example/a?q=a+b Bearer made-up", None), (2, None, None, "OSError: no route")]


def test_manifest_lists_what_has_landed(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("12345")
    (tmp_path / "empty.csv").write_text("")
    got = files.source_manifest(spark, str(tmp_path), ["sales.csv", "empty.csv", "none.csv"])
    assert rows(got) == [("empty.csv", False, None), ("none.csv", False, None), ("sales.csv", True, 5)]


def test_dimensions_are_replaced_and_facts_appended(spark, tmp_path):
    built = {"dim_x": spark.range(2), "fact_y": spark.range(3)}
    for _ in range(2):
        assert sinks.load_warehouse(built, str(tmp_path)) == [("dim_x", 2, "replace"), ("fact_y", 3, "append")]
    assert [spark.read.parquet(f"{tmp_path}/{t}").count() for t in built] == [2, 6]


def test_reports_come_in_their_order(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for df, column in ((rfm_plans.rfm_segment_report(spark, folder), "avg_estimated_clv"),
                       (rfm_plans.rfm_campaign_targets(spark, folder), "estimated_clv"),
                       (sales_plans.category_performance(spark, folder), "total_revenue")):
        values = [r[column] for r in df.collect()]
        assert len(values) > 2 and values == sorted(values, reverse=True)
