"""What customers put in their baskets: together in one order, or only in a web cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import has_digit, id_to_key, utc_date
from ..session import fixed

#: Products that an order may hold for its pairs to be listed one by one.
SMALL_ORDER = 100


def _pairs(products: Column) -> Column:
    """All pairs (a, b) with a < b of a sorted list of distinct products."""
    return F.flatten(F.transform(products, lambda a, i: F.transform(
        F.slice(products, i + 2, F.size(products)),
        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))


def _common_in_large(large: DataFrame, min_orders: int) -> DataFrame:
    """Pairs that large orders alone hold often enough, whatever the small ones hold.

    Only products that lie in ``min_orders`` large orders can be in one, and
    most of a large order's products don't.
    """
    often = large.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders).select("product_key")
    left = large.join(often, "product_key").select("order_id", F.col("product_key").alias("product_a"))
    right = left.select("order_id", F.col("product_a").alias("product_b"))
    return left.join(right, "order_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders).select("product_a", "product_b")


def frequently_bought_together(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, and more than chance gives.

    Pairs of orders with up to :data:`SMALL_ORDER` products are listed and
    counted. Larger orders would give too many: they are only asked for pairs
    that a small order has too, or that large orders alone hold often enough.
    """
    held = fixed(lines.select("order_id", "product_key").distinct())
    sizes = held.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    total = held.select("order_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    wide = fixed(held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > SMALL_ORDER).select("order_id"))
    often = sizes.where(F.col("orders") >= min_orders).select("product_key")
    small = held.join(wide, "order_id", "left_anti").join(often, "product_key").groupBy(
        "order_id").agg(F.sort_array(F.collect_list("product_key")).alias("products"))
    counted = small.select(F.explode(_pairs(F.col("products"))).alias("p")).groupBy(
        "p.product_a", "p.product_b").agg(F.count(F.lit(1)).alias("n"))
    if not wide.isEmpty():
        large = fixed(held.join(wide, "order_id", "left_semi").join(often, "product_key"))
        counted = fixed(counted)
        asked = counted.select("product_a", "product_b").unionByName(
            _common_in_large(large, min_orders)).distinct()
        with_a = asked.join(large.select("order_id", F.col("product_key").alias("product_a")), "product_a")
        both = with_a.join(large.select("order_id", F.col("product_key").alias("product_b")),
                           ["order_id", "product_b"], "left_semi")
        counted = counted.unionByName(both.groupBy("product_a", "product_b").agg(
            F.count(F.lit(1)).alias("n"))).groupBy("product_a", "product_b").agg(F.sum("n").alias("n"))
    of = lambda side: sizes.select(F.col("product_key").alias(f"product_{side}"),
                                   F.col("orders").alias(f"orders_{side}"))
    pairs = counted.where(F.col("n") >= min_orders).join(of("a"), "product_a").join(
        of("b"), "product_b").crossJoin(F.broadcast(total))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    met, by_chance = exact("n") * exact("total"), exact("orders_a") * exact("orders_b")
    return pairs.where(met > by_chance).select(
        "product_a", "product_b", F.col("n").alias("orders_together"),
        (F.col("n") / F.col("orders_a")).alias("share_of_a"),
        (F.col("n") / F.col("orders_b")).alias("share_of_b"),
        (met.cast("double") / by_chance.cast("double")).alias("lift"))


def product_of_page(page_url: Column | str) -> Column:
    """The product key in a page address: the digits right after its first 'PROD-'."""
    after = F.get(F.split(page_url, "(?i)PROD-", 2), F.lit(1))
    return F.regexp_extract(after, "^([0-9]+)", 1).try_cast("bigint")


def abandoned_cart_reminders(events: DataFrame, lines: DataFrame, customers: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Products that a customer left in the cart and hasn't bought since.

    The last cart event of a customer and product decides. ``customers`` and
    ``products`` have one row per key.
    """
    kind = F.lower("event_type")
    carts = events.where(kind.isin("add_to_cart", "remove_from_cart") & has_digit("customer_id")).select(
        id_to_key("customer_id").alias("customer_key"), product_of_page("page_url").alias("product_key"),
        "event_time", "event_id", kind.alias("kind")).where(
        "customer_key is not null and product_key is not null")
    # Copies of an event are equal, so they can't change which one is the last.
    left = carts.groupBy("customer_key", "product_key").agg(
        F.max(F.struct("event_time", "event_id", "kind")).alias("last")).where(
        "last.kind = 'add_to_cart'").select("customer_key", "product_key",
                                            F.col("last.event_time").alias("added_at"))
    bought = lines.groupBy("customer_key", "product_key").agg(F.max("order_date").alias("bought"))
    open_carts = left.join(bought, ["customer_key", "product_key"], "left").where(
        F.col("bought").isNull() | (F.col("bought") < utc_date("added_at")))
    return open_carts.join(customers.select("customer_key", "email"), "customer_key", "left").join(
        products.select("product_key", "unit_price"), "product_key", "left").select(
        "customer_key", "product_key", "added_at", "email", "unit_price")
