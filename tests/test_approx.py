"""Approximate queries against brute force, within their stated error bounds."""

from pyspark.sql import functions as F

from tillwise.plans import customers, rfm, sales, tables


def test_daily_buyers_exact_for_small_days(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.order_date: r.buyers for r in sales.daily_active_buyers_approx(spark, folder).collect()}
    exact = tables.sales_lines(spark, folder).groupBy("order_date").agg(
        F.count_distinct("customer_key").alias("n")).collect()
    for r in exact:
        if r.n < 100:
            assert got[r.order_date] == r.n
        else:
            assert abs(got[r.order_date] - r.n) <= 0.05 * r.n


def test_spend_median_approx_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    m = customers.spend_median_approx(spark, folder).first().spend_median
    spends = sorted(r.total_spent for r in customers.customer_purchase_span(spark, folder)
                    .select("total_spent").collect())
    n = len(spends)
    assert m in spends
    ranks = [i + 1 for i, v in enumerate(spends) if v == m]
    assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def test_approx_scores_within_one_of_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.customer_key: r for r in rfm.rfm_quantile_scores(spark, folder).collect()}
    approx = {r.customer_key: r for r in rfm.rfm_scores_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for s in ("r_score", "f_score", "m_score"):
            if e[s] is None:
                assert a[s] is None
            else:
                assert 1 <= a[s] <= 5 and abs(a[s] - e[s]) <= 1
