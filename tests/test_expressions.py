"""Column expressions and rules on small hand-made rows, odd ones included."""

import datetime as dt
import decimal
import itertools

from pyspark.sql import functions as F

from tillwise.functions import id_to_key, mean_half_up, parse_customer_date, parse_order_date
from tillwise.operators import quality, rfm


def test_id_to_key(spark):
    rows = [("CUST-000042",), ("cust-42",), ("A-01",), ("B-1",), ("WEB",), (None,), ("",),
            ("X12Y34",), ("9" * 30,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(id_to_key("s")).collect()]
    assert got == [42, 42, 1, 1, None, None, None, 12, None]


def test_parse_order_date(spark):
    rows = ["2024-02-29", "2023-02-30", "2024/03/01", "03/01/2024", " 2024-03-01",
            "2024-03-01T10:11:12.123456", "2024-03-01T10:11:12", "yesterday", "", None,
            "0000-00-00", "2024-3-1", "31/12/2023"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "s string")
           .select(parse_order_date("s")).collect()]
    d = dt.date
    assert got == [d(2024, 2, 29), None, d(2024, 3, 1), d(2024, 3, 1), d(2024, 3, 1),
                   d(2024, 3, 1), d(2024, 3, 1), None, None, None, None, None, None]


def test_parse_customer_date(spark):
    rows = ["1990-05-17", "17/05/1990", "05/17/1990", "bad", None]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "s string")
           .select(parse_customer_date("s")).collect()]
    assert got == [dt.date(1990, 5, 17), dt.date(1990, 5, 17), None, None, None]


def test_mean_half_up_rounds_once(spark):
    # 1.005 exactly must round to 1.01; means of all-null groups stay null
    rows = [(1, "1.00"), (1, "1.01"), (2, "-1.00"), (2, "-1.01"), (3, None)]
    df = spark.createDataFrame(rows, "g int, v string").select(
        "g", F.col("v").cast("decimal(12,2)").alias("v"))
    got = dict(df.groupBy("g").agg(mean_half_up("v", 2)).collect())
    assert got == {1: decimal.Decimal("1.01"), 2: decimal.Decimal("-1.01"), 3: None}


def test_segment_rule_cells(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = dict(df.groupBy(rfm.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
                  .count().collect())
    assert counts == {"Champions": 8, "Loyal Customers": 4, "Potential Loyalists": 16,
                      "New Customers": 8, "Promising": 5, "Need Attention": 9,
                      "About to Sleep": 18, "At Risk": 20, "Lost": 37}


def test_clv_weights_at_boundaries(spark):
    rows = [(30,), (31,), (90,), (91,), (180,), (181,)]
    df = spark.createDataFrame(rows, "r int").select(
        "r", rfm.recency_weighted_clv(F.lit(decimal.Decimal("100.00")), F.col("r")).alias("c"))
    got = {r: float(c) for r, c in df.collect()}
    assert got == {30: 120.0, 31: 100.0, 90: 100.0, 91: 80.0, 180: 80.0, 181: 50.0}


def test_email_rule(spark):
    # made-up addresses for the test
    rows = [("a.b+c@shop.example",), ("A@B.CO",), (" lead@space.example",),
            ("trail@newline.example\n",), ("no-at.example",), (None,), ("x@y.z",),
            ("siân@mail.example",)]
    df = spark.createDataFrame([(f"C{i}", r[0]) for i, r in enumerate(rows)],
                               "customer_id string, email string").withColumn(
        "extracted_at", F.current_timestamp())
    bad = {r.customer_id for r in quality.email_violations(df).collect()}
    assert bad == {"C2", "C3", "C4", "C6", "C7"}


def test_range_rules_keep_order_and_pass_nulls(spark):
    rows = [("L1", 0, "-1.00", "-2.00"), ("L2", None, None, None), ("L3", 1, "0.00", "0.00")]
    df = spark.createDataFrame(rows, "order_line_id string, quantity int, p string, t string") \
        .select("order_line_id", "quantity", F.col("p").cast("decimal(10,2)").alias("unit_price"),
                F.col("t").cast("decimal(12,2)").alias("total_amount"))
    got = quality.range_violations(df, "order_lines", "order_line_id").collect()
    assert [(r.record_id, r.reasons) for r in got] == [
        ("L1", ["quantity_positive", "unit_price_nonnegative", "total_nonnegative"])]
