"""Dimension history: SCD type 2 versions, version lookup, keys and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import date_key, has_digit, id_to_key, utc_date
from . import ranking
from .star import OPEN_END

#: Customer attributes whose change opens a new version.
TRACKED = ["first_name", "last_name", "email", "phone", "address_line1", "address_line2",
           "city", "state", "postal_code", "country"]


def daily_customer_records(customer_feed: DataFrame) -> DataFrame:
    """Per customer key and UTC day of extraction, the record that counts.

    The latest extraction of the day wins; between differing records at the
    same instant the smallest email wins, nulls last. A partial aggregate, so
    a customer extracted very often is combined map-side.
    """
    a = F.col("address")
    usable = customer_feed.filter(has_digit("customer_id")).select(
        id_to_key("customer_id").alias("customer_key"), utc_date("extracted_at").alias("day"),
        "extracted_at", "first_name", "last_name", "email", "phone",
        a["line1"].alias("address_line1"), a["line2"].alias("address_line2"),
        a["city"].alias("city"), a["state"].alias("state"),
        a["postal_code"].alias("postal_code"), a["country"].alias("country"))
    rank = F.struct((-F.unix_micros("extracted_at")).alias("_t"),
                    F.col("email").isNull().alias("_n"), F.col("email").alias("_e"),
                    *[F.col(c) for c in TRACKED])
    picked = usable.groupBy("customer_key", "day").agg(F.min(rank).alias("_r"))
    return picked.select("customer_key", "day", *[F.col("_r")[c].alias(c) for c in TRACKED])


def _same(cols: list[str], prefix: str) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).eqNullSafe(F.col(prefix + c))
    return out


def scd2_versions(daily: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Versions valid over [effective_date, expiry_date) from daily records.

    A customer's first record opens a version; a later record whose tracked
    values differ (null equal to null) closes it and opens another. The
    ordering window runs per customer over at most one record per day, so
    its size is bounded by the number of extraction days, not by the data.
    """
    cols = tracked or TRACKED
    w = Window.partitionBy("customer_key").orderBy("day")
    prev = daily.select("*", *[F.lag(c).over(w).alias("_p_" + c) for c in cols],
                        F.row_number().over(w).alias("_rn"))
    starts = prev.filter((F.col("_rn") == 1) | ~_same(cols, "_p_"))
    nxt = F.lead("day").over(w)
    return starts.select(
        "customer_key", F.col("day").alias("effective_date"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("expiry_date"),
        nxt.isNull().alias("is_current"), *cols)


def with_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Add version_effective_date: that of the customer version valid on ``order_date``.

    An equi-join on customer_key with a range condition; versions never
    overlap, so each sale matches at most one. Adaptive execution splits a
    very large customer's partition (skew join) since the version side holds
    only a few rows per key.
    """
    v = versions.select(F.col("customer_key").alias("_ck"),
                        F.col("effective_date").alias("version_effective_date"),
                        F.col("expiry_date").alias("_exp"))
    cond = ((F.col("customer_key") == F.col("_ck"))
            & (F.col("order_date") >= F.col("version_effective_date"))
            & (F.col("order_date") < F.col("_exp")))
    return lines.join(v, cond, "left").drop("_ck", "_exp")


def version_lookup(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with the effective date of the customer version valid on its day."""
    return with_version(lines, versions).select("order_line_id", "customer_key", "order_date",
                                                "version_effective_date")


def fiscal_holiday_calendar(spark: SparkSession, holidays: DataFrame,
                            start: dt.date = dt.date(2023, 1, 1),
                            end: dt.date = dt.date(2025, 12, 31), start_month: int = 2,
                            region: str = "ALL") -> DataFrame:
    """Days with fiscal year (named for the year it ends), fiscal quarter and holidays.

    Holidays are reduced to one row per date before the join, so the joined
    side is bounded by the calendar's length and is broadcast.
    """
    days = (end - start).days + 1
    cal = spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    m = F.month("d")
    fy = F.year("d") + (F.lit(1) if start_month > 1 else F.lit(0)) * (m >= start_month).cast("int")
    fq = F.floor(F.pmod(m - start_month, F.lit(12)) / 3) + 1
    hol = holidays.filter(F.col("region") == region).groupBy(
        F.col("holiday_date").alias("d")).agg(F.min("holiday_name").alias("holiday_name"))
    return cal.join(F.broadcast(hol), "d", "left").select(
        date_key("d").alias("date_key"), F.col("d").alias("full_date"),
        fy.cast("int").alias("fiscal_year"), fq.cast("int").alias("fiscal_quarter"),
        F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name")


def segment_writeback(customer_keys: DataFrame, segments: DataFrame,
                      default: str = "Regular") -> DataFrame:
    """Each customer's purchase-based segment, or ``default`` without purchases."""
    return customer_keys.join(segments.select("customer_key", "customer_segment_rfm"),
                              "customer_key", "left").select(
        "customer_key",
        F.coalesce("customer_segment_rfm", F.lit(default)).alias("customer_segment"))


def surrogate_keys(existing_ids: DataFrame, all_ids: DataFrame, id_col: str,
                   key_col: str) -> DataFrame:
    """Keys 1..k for existing natural keys and k+1.. for new ones, both in id order.

    Positions come from the distributed global numbering, so no task or the
    driver holds every ID; k is a one-row count joined by broadcast.
    """
    old = existing_ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    new = all_ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct() \
        .join(old, id_col, "left_anti")
    old_pos = ranking.with_positions(old, [F.col(id_col).asc()])
    new_pos = ranking.with_positions(new, [F.col(id_col).asc()])
    k = old.groupBy().agg(F.count(F.lit(1)).alias("_k"))
    keyed_old = old_pos.select(id_col, F.col("_pos").alias(key_col), F.lit(False).alias("is_new"))
    keyed_new = new_pos.crossJoin(F.broadcast(k)).select(
        id_col, (F.col("_k") + F.col("_pos")).alias(key_col), F.lit(True).alias("is_new"))
    return keyed_old.unionByName(keyed_new)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (a partial aggregate)."""
    rest = [c for c in df.columns if c != key and c not in order]
    picked = df.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col("_r")[c].alias(c)
                           for c in df.columns])


def bulk_apply(target: DataFrame, changes: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert keyed changes: the latest change per key replaces or adds a row.

    Changes are reduced to one per key first (a partial aggregate), then the
    target rows without a change are kept by a left anti join.
    """
    latest = latest_per_key(changes.filter(F.col(key).isNotNull()), key, order)
    kept = target.filter(F.col(key).isNotNull()).join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*target.columns))
