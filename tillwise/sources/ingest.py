"""Configuration-driven ingestion of several sources with per-source status."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import api, files

log = logging.getLogger(__name__)

STATUS_SCHEMA = ("source_name string, source_type string, status string, total_records bigint, "
                 "empty_records bigint, duplicate_count bigint")


#: How to read each type of source from its settings.
READERS: dict[str, Callable[[SparkSession, dict], DataFrame]] = {
    "parquet": lambda spark, c: spark.read.parquet(c["path"]),
    "csv": lambda spark, c: files.read_csv(spark, c["path"], c["schema"], c.get("delimiter", ","),
                                           c.get("encoding", "utf-8")),
    "json": lambda spark, c: files.read_json_documents(spark, c["path"], c["schema"]),
    "api": lambda spark, c: api.unwrap_responses(api.api_ingest(
        c["requests"], c.get("transport", api.urllib_transport)))[0],
    "database": lambda spark, c: spark.read.format("jdbc").options(**c["options"]).load(),
}


def read_source(spark: SparkSession, source: dict) -> DataFrame:
    """Read a source by its ``type``, ignoring case.

    csv and json need a ``path`` and a declared ``schema``; csv also takes a
    ``delimiter`` and an ``encoding``. An api has a DataFrame of ``requests`` and
    gives the records of their responses; those that fail give none. A missing
    setting or an unknown type raises an error.
    """
    return READERS[source["type"].lower()](spark, source)


def profile_counts(df: DataFrame) -> DataFrame:
    """Rows, all-null rows and whole-row repeats (nulls equal), in one aggregate."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & c.isNull()
    return df.groupBy().agg(F.count(F.lit(1)).alias("total_records"),
                            F.count_if(all_null).alias("empty_records"),
                            F.count_distinct(F.struct(*cols)).alias("_distinct"))


def multi_source_ingest(spark: SparkSession, config: dict[str, dict]) -> tuple[
        dict[str, DataFrame], DataFrame]:
    """Read and profile every configured source; failures are recorded, not raised.

    ``config`` maps a source name to {"type": ..., "path": ...}; types match
    without regard to case. Returns the frames read and a status table with
    one row per source ('ok', 'failed' or 'unknown_type').
    """
    frames: dict[str, DataFrame] = {}
    rows = []
    for name, conf in config.items():
        kind = str(conf.get("type", ""))
        if kind.lower() not in READERS:
            log.warning("source %s has unsupported type %r; skipped", name, kind)
            rows.append((name, kind, "unknown_type", None, None, None))
            continue
        try:
            df = read_source(spark, conf)
            p = profile_counts(df).first()
        except Exception as err:  # a failing source is recorded and skipped
            log.warning("source %s could not be read: %s", name, err)
            rows.append((name, kind, "failed", None, None, None))
            continue
        frames[name] = df
        rows.append((name, kind, "ok", p["total_records"], p["empty_records"],
                     p["total_records"] - p["_distinct"]))
    return frames, spark.createDataFrame(rows, STATUS_SCHEMA)
