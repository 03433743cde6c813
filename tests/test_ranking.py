"""Distributed ranks equal Spark's built-in windows, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators import ranking
from tillwise.operators.topk import top_k_per_group


def _frame(spark, n, distinct, seed, with_nulls=True):
    rnd = random.Random(seed)
    rows = [(k, None if with_nulls and rnd.random() < 0.05 else rnd.randint(0, distinct))
            for k in range(n)]
    return spark.createDataFrame(rows, "customer_key bigint, m int")


@pytest.mark.parametrize("n,distinct,parts", [(1, 3, 3), (4, 2, 2), (5, 1, 4), (7, 3, 3),
                                              (503, 4, 7), (2000, 1500, 5)])
def test_ntile_matches_window(spark, n, distinct, parts):
    df = _frame(spark, n, distinct, n)
    for desc in (False, True):
        order = F.col("m").desc_nulls_last() if desc else F.col("m").asc_nulls_last()
        expected = df.select("customer_key", F.ntile(5).over(
            Window.orderBy(order, "customer_key")).alias("s"))
        got = ranking.ntile_scores(df, "customer_key", "m", 5, desc, "s", parts)
        assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("n,distinct,parts", [(1, 3, 2), (6, 1, 3), (400, 5, 6), (900, 800, 4)])
def test_percent_rank_matches_window(spark, n, distinct, parts):
    df = _frame(spark, n, distinct, n + 1)
    expected = df.select("customer_key", F.percent_rank().over(
        Window.orderBy(F.col("m").asc_nulls_last())).alias("p"))
    got = ranking.percent_ranks(df, "customer_key", "m", "p", parts)
    e = {r[0]: r[1] for r in expected.collect()}
    g = {r[0]: r[1] for r in got.collect()}
    assert e.keys() == g.keys()
    assert all(abs(e[k] - g[k]) < 1e-12 for k in e)


@pytest.mark.parametrize("values", [[5], [1, 2], [3, 1, 2, 10], list(range(17)), [7] * 9])
def test_quantile_cuts_interpolate(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "customer_key bigint, m int")
    cuts = ranking.quantile_cuts(df, "customer_key", "m", [0.2, 0.5, 0.8]).first()["cuts"]
    s = sorted(values)
    for q, got in zip([0.2, 0.5, 0.8], cuts):
        h = 1 + q * (len(s) - 1)
        lo = int(h)
        hi = min(lo + 1, len(s))
        want = s[lo - 1] + (h - lo) * (s[hi - 1] - s[lo - 1])
        assert abs(float(got) - want) < 1e-9


def test_top_k_per_group_matches_window(spark):
    rnd = random.Random(3)
    # one hot group holds most rows
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 5), i, rnd.randint(0, 20))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, item bigint, units int")
    order = [F.col("units").desc(), F.col("item").asc()]
    got = top_k_per_group(df, ["g"], order, 4, salt_col="item", salt_buckets=8)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 4")
    cols = ["g", "rank", "item", "units"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@pytest.mark.parametrize("n,parts", [(1, 2), (4, 3), (9, 2), (700, 6)])
def test_stacked_rankings_match_windows(spark, n, parts):
    rnd = random.Random(n)
    rows = [(k, rnd.randint(0, 5), None if rnd.random() < 0.1 else rnd.randint(0, 3))
            for k in range(n)]
    df = spark.createDataFrame(rows, "customer_key bigint, a int, b int")
    got = ranking.multi_ntile_scores(df, "customer_key", [("a", True, "sa"), ("b", False, "sb")],
                                     5, parts)
    want = df.select(
        "customer_key",
        F.ntile(5).over(Window.orderBy(F.col("a").desc_nulls_last(), "customer_key")).alias("sa"),
        F.ntile(5).over(Window.orderBy(F.col("b").asc_nulls_last(), "customer_key")).alias("sb"))
    assert sorted(got.collect()) == sorted(want.collect())
    pr = ranking.multi_percent_ranks(df, "customer_key", [("a", "pa"), ("b", "pb")], parts)
    want_pr = df.select(
        "customer_key",
        F.percent_rank().over(Window.orderBy(F.col("a").asc_nulls_last())).alias("pa"),
        F.percent_rank().over(Window.orderBy(F.col("b").asc_nulls_last())).alias("pb"))
    g = {r[0]: (r[1], r[2]) for r in pr.collect()}
    w = {r[0]: (r[1], r[2]) for r in want_pr.collect()}
    assert g.keys() == w.keys()
    assert all(abs(g[k][0] - w[k][0]) < 1e-12 and abs(g[k][1] - w[k][1]) < 1e-12 for k in g)
