"""Fetching a backlog of API requests: encoding, logins, retries and the fact behind them."""

import json

from tillwise.plans import web
from tillwise.sources import api

REQUESTS = ("request_id long, url string, params array<struct<name:string,value:string>>, "
            "headers array<struct<name:string,value:string>>, auth struct<username:string,password:string>")


class Echo:
    """Answers with what it was sent, after as many failures as the address says."""

    def __init__(self):
        self.sent = {}

    def __call__(self, url, headers, timeout):
        self.sent[url] = self.sent.get(url, 0) + 1
        if "down" in url:
            raise OSError("secret " + url)
        if "busy" in url and self.sent[url] < 3:
            return (429, None) if self.sent[url] == 1 else (503, None)
        return (500 if "broken" in url else 404 if "gone" in url else 200), json.dumps([url, headers])


def test_requests_are_encoded_retried_and_sent_once(spark):
    # Made-up credentials for the test.
    rows = [(1, "http://a/x", [("q", "a b&c=é+%"), ("q", None)], [("Accept", "json"), ("Accept", "text")], ("me", None)),
            (2, "http://a/busy?v=1", [("p", "1")], None, None), (3, "http://a/broken", None, None, None),
            (4, "http://a/down", None, None, ("me", "pass")), (5, "http://a/gone", [], [], None)]
    requests = spark.createDataFrame(rows + rows[:2], REQUESTS)
    found = {r.request_id: r for r in api.fetch_with_retries(requests, Echo(), 4, 0).collect()}
    assert {k: (r.status, r.tries) for k, r in found.items()} == {
        1: (200, 1), 2: (200, 3), 3: (500, 4), 4: (None, 4), 5: (404, 1)}
    assert json.loads(found[1].body) == ["http://a/x?q=a+b%26c%3D%C3%A9%2B%25&q=",
                                         {"Accept": "json, text", "Authorization": "Basic bWU6"}]
    assert json.loads(found[2].body)[0] == "http://a/busy?v=1&p=1"
    assert found[4].error == "OSError" and found[4].body is None


def test_a_failed_request_loses_only_its_own_records(spark, tmp_path):
    def answers(url, headers, timeout):
        view = {"customer_id": "CUST-7", "ts": "2024-05-01T10:00:00Z", "type": "page_view"}
        bodies = {"one": [{**view, "event_id": 1, "metrics": {"time_on_page": 60}}, {**view, "event_id": None}],
                  "two": {"data": [{**view, "event_id": 1, "type": "add_to_cart"}, {**view, "event_id": 2, "ts": None}]}}
        return (200, json.dumps(bodies[url])) if url in bodies else (401, "{}")

    requests = spark.createDataFrame([(1, "one"), (2, "two"), (3, "no")], "request_id long, url string").selectExpr(
        "*", "cast(null as array<struct<name:string,value:string>>) params",
        "cast(null as array<struct<name:string,value:string>>) headers",
        "cast(null as struct<username:string,password:string>) auth")
    for _ in range(2):  # sending the backlog again changes nothing
        fact = web.load_web_analytics(requests, f"{tmp_path}/store", answers, pause=0)
        assert [tuple(r) for r in fact.collect()] == [(7, 20240501, 1, 0, 0, 1, 1, 0, 0)]
    failed = spark.read.parquet(f"{tmp_path}/store/failed_requests").collect()
    assert [tuple(r) for r in failed] == [(3, 401, 1, None)]
