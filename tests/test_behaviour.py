"""Sessions, history, loading and readers on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators import history, web
from tillwise.session import new_work_folder
from tillwise.sources import files, sinks

T0 = dt.datetime(2024, 1, 1, 23, 40, tzinfo=dt.timezone.utc)


def _events(spark, offsets_min, customer="CUST-7", types=None):
    rows = []
    for i, m in enumerate(offsets_min):
        t = T0 + dt.timedelta(minutes=m)
        kind = (types or {}).get(i, "page_view")
        rows.append((i, customer, t, kind, None, 10, "web", t))
    return spark.createDataFrame(rows, "event_id bigint, customer_id string, event_time timestamp, "
                                       "event_type string, page_url string, "
                                       "time_on_page_sec int, device string, "
                                       "received_at timestamp")


def test_exactly_thirty_minutes_keeps_the_visit_across_midnight(spark):
    ev = _events(spark, [0, 30, 60, 91, 91 + 24 * 60], types={2: "PURCHASE"})
    got = sorted(web.web_sessions(ev).collect())
    assert [(r.events, r.has_purchase) for r in got] == [(3, True), (1, False), (1, False)]
    assert got[0].visit_start.date() == dt.date(2024, 1, 1)
    assert got[0].visit_end.date() == dt.date(2024, 1, 2)


def test_repeated_events_count_once(spark):
    ev = _events(spark, [0, 5])
    got = web.web_sessions(ev.unionByName(ev)).collect()
    assert [r.events for r in got] == [2]


def test_visits_take_one_reading_of_the_events(spark, data_dir, capsys):
    events = spark.read.parquet(f"{data_dir}/sf0.01/web_events.parquet")
    got = web.web_sessions(events)
    tagged = web.visits(web.assign_visits(web.known_customer_events(events)))
    assert sorted(got.collect()) == sorted(tagged.select(*web.VISIT_COLUMNS).collect())
    web.web_sessions(events).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_behavior_counts_visits_on_their_start_day(spark):
    ev = _events(spark, [0, 25, 40], types={1: "add_to_cart"})
    rows = {r.date_key: r for r in web.customer_behavior_daily(ev).collect()}
    assert rows[20240101].website_visits == 1 and rows[20240101].cart_abandonments == 1
    assert rows[20240102].website_visits == 0 and rows[20240102].pages_viewed == 1


def test_scd2_versions_change_to_and_from_null(spark):
    rows = [("CUST-1", "a@x.example", dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc)),
            ("CUST-1", None, dt.datetime(2024, 1, 2, 9, tzinfo=dt.timezone.utc)),
            ("CUST-1", None, dt.datetime(2024, 1, 3, 9, tzinfo=dt.timezone.utc)),
            ("CUST-1", "a@x.example", dt.datetime(2024, 1, 5, 9, tzinfo=dt.timezone.utc))]
    feed = spark.createDataFrame(rows, "customer_id string, email string, extracted_at timestamp")
    feed = feed.select("customer_id", F.lit("Ann").alias("first_name"),
                       F.lit(None).cast("string").alias("last_name"), "email",
                       F.lit(None).cast("string").alias("phone"),
                       F.lit(None).cast("struct<line1:string,line2:string,city:string,"
                                        "state:string,postal_code:string,country:string>")
                       .alias("address"), "extracted_at")
    v = history.scd2_versions(history.daily_customer_records(feed))
    got = sorted((r.effective_date.day, r.expiry_date, r.is_current) for r in v.collect())
    assert got == [(1, dt.date(2024, 1, 2), False), (2, dt.date(2024, 1, 5), False),
                   (5, dt.date(9999, 12, 31), True)]


def test_sink_modes(spark):
    df = spark.range(3)
    path = new_work_folder(spark, "test-sink")
    assert sinks.write_table(df, path, "fail") == 3
    sinks.write_table(df, path, "append")
    with pytest.raises(Exception):
        sinks.write_table(df, path, "fail")
    assert spark.read.parquet(path).count() == 6
    sinks.write_table(df, path, "replace")
    assert spark.read.parquet(path).count() == 3


def test_csv_reader_edge_cases(spark, tmp_path):
    text = ('order_id,order_line_id,customer_id,product_id,order_date,quantity,unit_price,'
            'discount_amount,total_amount,channel_id,received_at\n'
            '"ORD-1","LINE-1","CUST-007","PROD-1","2024-01-01",1,1.50,,1.50,"say ""hi"",\n'
            'there",2024-01-01T00:00:00.000000Z\n'
            'NA,"LINE-2","","PROD-1","2024-01-01",2,2.00,0.00,4.00,"CHN-001",'
            '2024-01-02T00:00:00.000000+00:00\n')
    (tmp_path / "a.csv").write_text(text, encoding="utf-8")
    (tmp_path / "empty.csv").write_text(text.splitlines()[0] + "\n", encoding="utf-8")
    rows = sorted(files.read_csv(spark, str(tmp_path), files.ORDER_LINES_SCHEMA).collect(),
                  key=lambda r: r.order_line_id)
    assert [r.order_id for r in rows] == ["ORD-1", None]
    assert rows[0].channel_id == 'say "hi",\nthere' and rows[0].discount_amount is None
    assert rows[1].customer_id == ""
    with pytest.raises(Exception, match="no_such"):
        files.read_csv(spark, str(tmp_path / "no_such.csv"), files.ORDER_LINES_SCHEMA).count()


def test_json_documents(spark, tmp_path):
    (tmp_path / "one.json").write_text('{"customer_id": "CUST-1", "interests": ["a"]}')
    (tmp_path / "wrapped.json").write_text('{"data": [{"customer_id": "CUST-2"}, '
                                           '{"customer_id": "CUST-3"}]}')
    (tmp_path / "array.json").write_text('[{"customer_id": "CUST-4", "address": {"city": "X"}}]')
    got = files.read_json_documents(spark, str(tmp_path), files.CUSTOMER_FEED_SCHEMA).collect()
    assert sorted(r.customer_id for r in got) == ["CUST-1", "CUST-2", "CUST-3", "CUST-4"]
    (tmp_path / "scalar.json").write_text("42")
    with pytest.raises(Exception, match="scalar.json"):
        files.read_json_documents(spark, str(tmp_path), files.CUSTOMER_FEED_SCHEMA).collect()
