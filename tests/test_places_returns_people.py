"""Returned goods, places of sales and persons behind several customer IDs."""

import datetime as dt
import re
import unicodedata
from decimal import Decimal

from tillwise.operators import geography as places
from tillwise.operators import people
from tillwise.operators import returns as goods
from tillwise.operators.components import smallest_reachable
from tillwise.plans import geography, returns, tables

from .compare import assert_same, normalized


def test_every_parcel_is_posted_or_rejected_and_posting_again_changes_nothing(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/odd", f"{tmp_path}/store"
    lines = tables.latest_sales_lines(spark, folder)
    parcels = tables.read_table(spark, folder, "sales_returns")
    once = normalized(returns.post_returns(lines, parcels, store).collect())
    again = returns.post_returns(lines, parcels.unionByName(parcels), store)
    assert normalized(again.collect()) == once
    distinct = goods.distinct_returns(parcels)
    rejected = spark.read.parquet(f"{store}/rejected_returns")
    posted = distinct.where("return_type in ('return', 'exchange')").join(again, "order_line_id", "semi")
    assert rejected.count() + posted.count() == distinct.count()
    assert rejected.join(posted, "return_id", "semi").isEmpty() and not rejected.isEmpty()


def test_parcels_of_one_line_add_up(spark):
    lines = spark.createDataFrame([("L1", Decimal(50)), ("L2", None)],
                                  "order_line_id string, total_amount decimal(12,2)")
    parcels = spark.createDataFrame(
        [(1, "L1", "Return ", 2, Decimal(20)), (2, "L1", " EXCHANGE", None, None), (3, "L2", "return", 1, Decimal(5)),
         (4, "L9", "return", 1, Decimal(1)), (5, None, "return", 1, Decimal(1)), (6, "L1", None, 1, Decimal(1)),
         (1, "L1", "Return ", 2, Decimal(20))],
        "return_id long, order_line_id string, return_type string, quantity int, refund_amount decimal(12,2)")
    parcels = goods.distinct_returns(parcels)
    got = {r[0]: tuple(r)[2:] for r in goods.with_returns(lines, parcels).select(
        "order_line_id", "total_amount", "is_returned", "is_exchanged", "returned_quantity", "net_amount").collect()}
    assert got == {"L1": (True, True, 2, Decimal(30)), "L2": (True, False, 1, None)}
    assert dict(goods.rejected_returns(lines, parcels).collect()) == {
        4: "unknown order line", 5: "no order line", 6: "unknown return type"}


def test_sales_by_place_match_reference_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        found = geography.sales_geography(spark, folder)
        assert found.count() == found.select("geography_key").distinct().count()
        assert_same(found.drop("geography_key"), folder, geography.SALES_BY_PLACE_SQL)


def test_known_places_keep_their_keys(spark):
    versions = lambda *rows: places.address_places(spark.createDataFrame(
        rows, "city string, state string, country string"))
    first = places.dim_geography(versions(("Ulm", None, "U.S.A."), ("Ulm", None, "usa"), ("ulm", None, "usa")))
    assert {tuple(r)[1:] for r in first.collect()} == {
        ("||", None, None, None), ("ulm||usa", "Ulm", None, "usa")}
    second = places.dim_geography(versions(("Aal", None, None), ("Ulm", None, "usa")), first)
    keys = {r.place_id: r.geography_key for r in second.collect()}
    assert keys == {**{r.place_id: r.geography_key for r in first.collect()}, "aal||": 3}


def test_customers_joined_through_others_are_one_person(spark):
    # Made-up contact data for the test.
    day = dt.datetime(2024, 1, 1)
    rows = [("C-9", "a@x", None, None), ("C-7", " A@X\n", "1", "Li"), ("c-3", "b@x", "1", "LI"),
            ("C-4", None, "1", "Wu"), ("C-5", "", "2", None), ("C-6", "", "2", None), ("none", "a@x", None, None),
            ("C-10", "cafe\u0301@x", None, None), ("C-11", "caf\u00e9@x", None, None), ("C-9", "a@x", None, None)]
    feed = spark.createDataFrame([(*r, day) for r in rows],
                                 "customer_id string, email string, phone string, last_name string, extracted_at timestamp")
    found = {tuple(r) for r in people.customer_identity_merge(feed).collect()}
    assert found == {(9, 3, 3), (7, 3, 3), (3, 3, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (10, 10, 2), (11, 10, 2)}


def test_persons_equal_a_plain_search(spark, data_dir):
    feed = tables.read_table(spark, f"{data_dir}/odd", "customer_feed")
    person = {}
    holder = {}

    def root(key):
        while person[key] != key:
            key = person[key]
        return key

    plain = lambda text: unicodedata.normalize("NFC", (text or "").strip()).lower()
    for row in feed.collect():
        digits = re.search("[0-9]+", row.customer_id or "")
        if not digits:
            continue
        key = int(digits[0])
        person.setdefault(key, key)
        email, phone, name = plain(row.email), plain(row.phone), plain(row.last_name)
        for value in ([email] if email else []) + ([(phone, name)] if phone and name else []):
            low, high = sorted([root(key), root(holder.setdefault(value, key))])
            person[high] = low
    found = people.customer_identity_merge(feed)
    assert dict(found.select("customer_key", "person_key").collect()) == {k: root(k) for k in person}


def test_a_long_chain_and_a_hub_are_one_group_each(spark):
    chain = [((i * 37) % 301, ((i + 1) * 37) % 301) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    links = spark.createDataFrame(chain + hub + hub[:3], "a long, b long")
    found = dict(smallest_reachable(links).collect())
    assert found == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1200)}}
    assert smallest_reachable(links.limit(0)).count() == 0
