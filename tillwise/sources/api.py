"""HTTP API sources: fetching a table of requests and unwrapping responses."""

from __future__ import annotations

import base64
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "request_id bigint, url string, status int, body string, error string"

#: Requests that a task sends, on average; larger tables make more tasks.
TASK_REQUESTS = 100

#: A transport takes (url, headers, timeout seconds) and returns (status, body).
Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """One HTTP GET; HTTP error statuses are returned, not raised."""
    req = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _full_url(url: str, params: dict | None) -> str:
    if not params:
        return url
    sep = "&" if urllib.parse.urlparse(url).query else "?"
    return url + sep + urllib.parse.urlencode(sorted(params.items()))


def api_ingest(requests: DataFrame, transport: Transport = urllib_transport,
               timeout: float = 30.0) -> DataFrame:
    """Fetch each request row into a response row (status, body, error).

    ``requests`` has request_id, url and optional ``headers`` and ``params``
    (maps) and ``auth`` (a bearer token). Requests are spread over tasks and
    sent from the executors in Arrow batches (``mapInPandas``); a failure is
    recorded on its row instead of stopping the job. The transport is
    injectable, so tests need no server.
    """
    cols = set(requests.columns)
    sel = [F.col("request_id").cast("bigint"), F.col("url"),
           F.col("headers") if "headers" in cols else F.lit(None).cast("map<string,string>")
           .alias("headers"),
           F.col("params") if "params" in cols else F.lit(None).cast("map<string,string>")
           .alias("params"),
           F.col("auth") if "auth" in cols else F.lit(None).cast("string").alias("auth")]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                headers = dict(row.headers) if row.headers is not None else {}
                if row.auth:
                    headers["Authorization"] = f"Bearer {row.auth}"
                params = dict(row.params) if row.params is not None else None
                url = _full_url(row.url, params)
                try:
                    status, body = transport(url, headers, timeout)
                    out.append((row.request_id, url, status, body, None))
                except Exception as err:  # recorded per request, the job goes on
                    out.append((row.request_id, url, None, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=["request_id", "url", "status", "body", "error"])

    tasks = max(1, math.ceil(requests.count() / TASK_REQUESTS))
    return requests.select(*sel).repartition(tasks, "request_id").mapInPandas(
        fetch, RESPONSE_SCHEMA)


ANSWER_SCHEMA = "request_id bigint, status int, body string, tries int, error string"


def _is_temporary(status: int | None) -> bool:
    """Whether another try may help: no answer, too many requests, or a server error."""
    return status is None or status == 429 or 500 <= status < 600


def _pairs(entries) -> list[tuple[str, str]]:
    """Name and value of each entry that has a name; a null value is empty text."""
    return [(e["name"], e["value"] or "") for e in json.loads(entries or "[]") if e.get("name")]


def fetch_with_retries(requests: DataFrame, transport: Transport = urllib_transport,
                       max_tries: int = 4, pause: float = 1.0, timeout: float = 30.0) -> DataFrame:
    """Send each request until its answer is final, at most ``max_tries`` times.

    ``requests`` has request_id, url, lists ``params`` and ``headers`` of (name,
    value), and ``auth`` (username, password) for basic authentication; these
    may be null, and names may repeat. Requests queued twice are sent once. The
    pause doubles after each try. The result has neither URLs nor error
    messages, as both can hold credentials. Store it before use: each
    evaluation sends the requests again.
    """
    def text(column: str) -> Column:
        return F.to_json(column, {"ignoreNullFields": "false"}).alias(column)

    def answer(row) -> tuple[int | None, str | None, int, str | None]:
        headers: dict[str, str] = {}
        for name, value in _pairs(row.headers):
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        if row.auth:
            login = json.loads(row.auth)
            plain = f"{login['username'] or ''}:{login['password'] or ''}".encode()
            headers["Authorization"] = "Basic " + base64.b64encode(plain).decode()
        params = urllib.parse.urlencode(_pairs(row.params))
        url = row.url + ("&" if "?" in row.url else "?") + params if params else row.url
        for tries in range(1, max_tries + 1):
            status, body, error = None, None, None
            try:
                status, body = transport(url, headers, timeout)
            except Exception as err:  # kept with its request; the others go on
                error = type(err).__name__
            if not _is_temporary(status) or tries == max_tries:
                return status, body, tries, error
            time.sleep(pause * 2 ** (tries - 1))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = pd.DataFrame([answer(row) for row in batch.itertuples(index=False)],
                                   columns=["status", "body", "tries", "error"])
            answers["status"] = answers["status"].astype("Int32")
            answers.insert(0, "request_id", batch["request_id"].to_numpy())
            yield answers

    once = requests.dropDuplicates(["request_id"]).select(
        "request_id", "url", text("params"), text("headers"), text("auth"))
    tasks = max(1, math.ceil(requests.count() / TASK_REQUESTS))
    return once.repartition(tasks, "request_id").mapInPandas(fetch, ANSWER_SCHEMA)


#: Members that may hold a response's list of records, in priority order.
RECORD_MEMBERS = ["data", "results", "items", "records"]

RECORD_FIELDS = [
    ("event_id", "$.event_id", "bigint"), ("customer_id", "$.customer_id", "string"),
    ("_ts", "$.ts", "string"), ("event_type", "$.type", "string"),
    ("page_url", "$.page.url", "string"), ("page_title", "$.page.title", "string"),
    ("time_on_page", "$.metrics.time_on_page", "int"),
    ("scroll_pct", "$.metrics.scroll_pct", "double"), ("tags", "$.tags", "array<string>"),
]


def _records(v: Column) -> Column:
    """The records of a parsed body as array<variant>, or null when it has none."""
    as_list = F.try_variant_get(v, "$", "array<variant>")
    member = F.coalesce(*[F.try_variant_get(v, f"$.{m}", "array<variant>")
                          for m in RECORD_MEMBERS])
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return F.coalesce(as_list, member, F.when(is_object, F.array(v)))


def unwrap_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored API responses into event records and failures.

    Responses are deduplicated by request_id; only status 200 bodies that
    parse as JSON give records: a root array, else the first list among
    data, results, items and records, else the object itself. Returns
    (records, failures); failures carry request_id and a reason.
    """
    once = responses.dropDuplicates(["request_id"])
    parsed = once.select("request_id", "status", "body",
                         F.try_parse_json("body").alias("_v"))
    recs = parsed.select("*", _records(F.col("_v")).alias("_recs"))
    ok = (F.col("status") == 200) & F.col("_recs").isNotNull()
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status")))
              .when(F.col("body").isNull() | (F.trim("body") == ""), F.lit("empty body"))
              .when(F.col("_v").isNull(), F.lit("unparseable body"))
              .otherwise(F.lit("no records: scalar body")))
    failures = recs.filter(~ok).select("request_id", reason.alias("reason"))
    exploded = recs.filter(ok).select("request_id", F.posexplode("_recs").alias("_i", "_r"))
    fields = [F.try_variant_get("_r", p, t).alias(n) for n, p, t in RECORD_FIELDS]
    flat = exploded.select("request_id", F.col("_i").cast("int").alias("record_index"), *fields)
    records = flat.select(
        "request_id", "record_index", "event_id", "customer_id",
        F.try_to_timestamp("_ts").alias("event_ts"), "event_type", "page_url", "page_title",
        "time_on_page", "scroll_pct", "tags")
    return records, failures


def request_table_from_responses(responses: DataFrame) -> DataFrame:
    """The requests behind stored responses: one per request_id, endpoint as URL."""
    return responses.dropDuplicates(["request_id"]).select(
        "request_id", F.col("endpoint").alias("url"))


def json_body(payload: dict) -> str:
    """A response body as JSON text."""
    return json.dumps(payload, sort_keys=True)
