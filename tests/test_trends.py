"""Laws of the trend jobs: totals that must agree with the plain reports."""

import datetime as dt

from pyspark.sql import functions as F

from tillwise.operators import trends as ops
from tillwise.plans import rfm, sales, trends


def test_every_subset_of_the_cube_adds_up(spark, data_dir):
    folder = f"{data_dir}/odd"
    cube = trends.sales_dashboard_cube(spark, folder).toPandas()
    total = sales.sales_kpis(spark, folder).first()
    dims = ["month", "channel_name", "category", "customer_segment"]
    assert not cube.duplicated(dims).any()
    subsets = cube.groupby([cube[d].isna().rename(d) for d in dims])
    assert len(subsets) == 16
    for _, rows in subsets:
        assert rows["lines"].sum() == total.total_orders
        assert rows["units"].sum() == total.total_items_sold
        assert rows["revenue"].sum() == total.total_revenue


def test_the_cube_counts_buyers_and_orders_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    top = trends.sales_dashboard_cube(spark, folder).where(
        "month is null and channel_name is null and category is null and customer_segment is null")
    facts = sales.fact_sales_build(spark, folder)
    expected = facts.agg(F.count_distinct("order_id"), F.count_distinct("customer_key")).first()
    assert tuple(top.select("orders", "buyers").first()) == tuple(expected)


def test_segment_moves_add_up_to_segment_sizes(spark, data_dir):
    folder, dates = f"{data_dir}/odd", [dt.date(2024, 1, 1), dt.date(2024, 7, 1)]
    moves = trends.rfm_segment_migration(spark, folder, dates).toPandas()
    assert set(moves["snapshot_date"]) == {dates[1]}
    for day, column in zip(dates, ["previous_segment", "segment"]):
        sizes = {r[0]: r[1] for r in rfm.rfm_customer_segments(spark, folder, day)
                 .groupBy("customer_segment_rfm").count().collect()}
        found = moves.groupby(column)["customers"].sum().drop("None", errors="ignore").to_dict()
        assert found == sizes


def test_order_rows_are_not_multiplied_for_the_cube(spark):
    """Made-up lines; each aggregation over subsets must follow a smaller one."""
    lines = spark.sql("SELECT 1L AS product_key, 1L AS customer_key, 1L AS channel_key, 'o' AS order_id, "
                      "DATE'2024-01-05' AS order_date, 2 AS quantity, 3.00BD AS total_amount")
    cube = ops.sales_dashboard_cube(lines, {1: "web"}, spark.sql("SELECT 1L AS product_key, 'a' AS category"),
                                    spark.sql("SELECT 1L AS customer_key, 's' AS customer_segment"))
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[4:8] for r in cube.collect()] == [(1, 1, 1, 2)] * 16


def test_snapshots_share_one_reading_of_the_lines(spark, data_dir, monkeypatch):
    read, whole = [], trends.tables.sales_lines
    monkeypatch.setattr(trends.tables, "sales_lines", lambda *a: read.append(a) or whole(*a))
    days = [dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
    assert trends.rfm_segment_migration(spark, f"{data_dir}/sf0.001", days).count() > 0
    assert len(read) == 1
