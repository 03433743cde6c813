"""Orders of every size count towards the pairs of products that are bought together."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillwise.operators import baskets


def test_large_orders_count_like_small_ones(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SMALL_ORDER", 4)
    orders = {f"O{i}": {(i * j * j + j) % 23 for j in range(2 + i % 9)} for i in range(60)}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in [*ps, min(ps)]],
                                  "order_id string, product_key long")
    sizes = Counter(p for ps in orders.values() for p in ps)
    together = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    expected = {(a, b): n for (a, b), n in together.items()
                if n >= 3 and n * len(orders) > sizes[a] * sizes[b]}
    found = baskets.frequently_bought_together(lines, 3)
    assert {(r.product_a, r.product_b): r.orders_together for r in found.collect()} == expected
    assert any(len(ps) > 4 for ps in orders.values()) and expected
    assert baskets.frequently_bought_together(lines.limit(0)).count() == 0


def test_only_the_first_product_mark_of_an_address_counts(spark):
    urls = {"/p/PROD-0007?x=PROD-9": 7, "/p/prod-12": 12, "/PROD-x/PROD-3": None, "/p/": None, "PROD-": None,
            "PROD-99999999999999999999": None}
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert dict(df.select("u", baskets.product_of_page(F.col("u"))).collect()) == urls
