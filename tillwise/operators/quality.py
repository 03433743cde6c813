"""Data-quality profiles and rule checks, each a distributed aggregate or filter."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import has_digit, id_to_key, parse_customer_date, parse_order_date
from ..session import fixed

PROFILE_SCHEMA = ("table_name string, column_name string, missing_column boolean, "
                  "null_count bigint, null_percentage double, total_records bigint, "
                  "empty_records bigint")


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    kind = df.schema[name].dataType
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def completeness_profile(df: DataFrame, table_name: str,
                         required: list[str] | None = None) -> DataFrame:
    """Null count and share per column, total and all-empty rows, missing columns.

    One aggregate pass over the table (map-side combined), then an unpivot of
    the single result row. A struct counts as one column; NaN counts as null.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_total"),
            F.count_if(F.lit(True) if not cols else
                       _all(*[_is_missing(df, c) for c in cols])).alias("_empty")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    one = df.groupBy().agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("missing_column"),
                        F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
    entries += [F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("missing_column"),
                         F.lit(None).cast("bigint").alias("null_count"))
                for c in (required or []) if c not in cols]
    rows = one.select("_total", "_empty", F.explode(F.array(*entries)).alias("_e"))
    pct = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(
        F.col("_e.null_count") * 100.0 / F.col("_total"))
    return rows.select(
        F.lit(table_name).alias("table_name"), F.col("_e.column_name").alias("column_name"),
        F.col("_e.missing_column").alias("missing_column"),
        F.col("_e.null_count").alias("null_count"),
        F.when(F.col("_e.missing_column"), F.lit(None)).otherwise(pct).alias("null_percentage"),
        F.col("_total").alias("total_records"), F.col("_empty").alias("empty_records"))


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def duplicate_profile(df: DataFrame, table_name: str, subset: list[str] | None = None,
                      subset_name: str | None = None) -> DataFrame:
    """Rows beyond the first in groups of equal values (nulls equal), removing nothing.

    The distinct count is an exact two-phase aggregate over a struct of the
    compared columns, so a row holding nulls still forms its own group.
    """
    cols = subset or df.columns
    key = F.struct(*[F.col(f"`{c}`") for c in cols])
    one = df.groupBy().agg(F.count(F.lit(1)).alias("_rows"),
                           F.count_distinct(key).alias("unique_records"))
    dup = F.col("_rows") - F.col("unique_records")
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.lit(subset_name or ("*" if subset is None else ",".join(cols))).alias("subset"),
        dup.alias("duplicate_count"),
        F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(dup * 100.0 / F.col("_rows"))
        .alias("duplicate_percentage"),
        "unique_records")


#: Checked text columns: (table, column, expected type, converter).
TYPE_CHECKS = [
    ("order_lines", "order_date", "date", parse_order_date),
    ("customer_feed", "date_of_birth", "date", parse_customer_date),
    ("customer_feed", "registration_date", "date", parse_customer_date),
    ("order_lines", "order_id", "key", has_digit),
    ("order_lines", "customer_id", "key", has_digit),
    ("order_lines", "product_id", "key", has_digit),
    ("order_lines", "channel_id", "key", has_digit),
]


def type_conformance(tables: dict[str, DataFrame],
                     checks: list[tuple] | None = None) -> DataFrame:
    """Non-null values checked and failing to convert, per checked column.

    All checks on one table share a single aggregate pass.
    """
    out = None
    by_table: dict[str, list[tuple]] = {}
    for t, c, kind, conv in checks or TYPE_CHECKS:
        by_table.setdefault(t, []).append((c, kind, conv))
    for t, items in by_table.items():
        df = tables[t]
        aggs = []
        for i, (c, kind, conv) in enumerate(items):
            converted = conv(F.col(c))
            ok = converted if kind == "key" else converted.isNotNull()
            aggs += [F.count(c).alias(f"_c{i}"),
                     F.count_if(F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False)))
                     .alias(f"_f{i}")]
        one = df.groupBy().agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("expected_type"),
                            F.col(f"_c{i}").alias("checked_values"),
                            F.col(f"_f{i}").alias("failed_values"))
                   for i, (c, kind, _) in enumerate(items)]
        res = one.select(F.lit(t).alias("table_name"), F.inline(F.array(*entries)))
        out = res if out is None else out.unionByName(res)
    return out


DUPLICATE_THRESHOLD = 0.05
NULL_THRESHOLD = 0.10


def quality_warnings(df: DataFrame, source_name: str,
                     duplicate_threshold: float = DUPLICATE_THRESHOLD,
                     null_threshold: float = NULL_THRESHOLD) -> DataFrame:
    """Warnings of one source: empty, too many repeated rows, too many nulls.

    A single aggregate over the source counts its rows, distinct rows and the
    nulls of each column; all warnings follow from that one row.
    """
    columns, rows = df.columns, F.col("_rows")
    one = df.groupBy().agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in columns])).alias("_distinct"),
        *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(columns)])

    def warning(rule: str, column: str | None, count: Column | None, limit: float | None) -> Column:
        share = F.lit(None) if count is None else F.try_divide(count, rows)
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name"),
                        share.cast("double").alias("observed"),
                        F.lit(limit).cast("double").alias("threshold"))

    checks = F.array(warning("duplicates", None, rows - F.col("_distinct"), duplicate_threshold),
                     *[warning("nulls", c, F.col(f"_n{i}"), null_threshold)
                       for i, c in enumerate(columns)])
    found = F.when(rows == 0, F.array(warning("empty", None, None, None))).otherwise(
        F.filter(checks, lambda w: w["observed"] > w["threshold"]))
    return one.select(F.lit(source_name).alias("source_name"), F.explode(found).alias("_w")).select(
        "source_name", "_w.*")


#: Value-range rules per table, in reporting order: (rule name, column,
#: comparison, bound); a row passes a rule when ``column comparison bound``.
RANGE_RULES = {
    "order_lines": [("quantity_positive", "quantity", ">", 0),
                    ("unit_price_nonnegative", "unit_price", ">=", 0),
                    ("total_nonnegative", "total_amount", ">=", 0)],
    "product_catalog": [("price_nonnegative", "unit_price", ">=", 0),
                        ("cost_nonnegative", "unit_cost", ">=", 0)],
}


def _rule(column: str, op: str, bound) -> Column:
    c = F.col(column)
    return {">": c > bound, ">=": c >= bound, "<": c < bound, "<=": c <= bound}[op]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row breaks, in rule order; a null check passes."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]))


def range_violations(df: DataFrame, table_name: str, record_id: str) -> DataFrame:
    """Rows breaking at least one value-range rule, with the broken rules."""
    tagged = df.select(F.col(record_id).alias("record_id"),
                       broken_rules([(name, _rule(c, op, b))
                                     for name, c, op, b in RANGE_RULES[table_name]])
                       .alias("reasons"))
    return tagged.filter(F.size("reasons") > 0).select(
        F.lit(table_name).alias("table_name"), "record_id", "reasons")


#: A well-formed address as a whole string, ignoring case.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def email_violations(customer_feed: DataFrame) -> DataFrame:
    """Customer records whose non-null email is not a well-formed address."""
    return customer_feed.filter(F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_PATTERN)) \
        .select("customer_id", "extracted_at", "email")


#: Column limits: (column as reported, expression, not-null required, max length).
CUSTOMER_LIMITS = [
    ("customer_id", "customer_id", True, 50), ("first_name", "first_name", False, 100),
    ("last_name", "last_name", False, 100), ("email", "email", False, 255),
    ("phone", "phone", False, 20), ("gender", "gender", False, 10),
    ("address.line1", "address.line1", False, 255), ("address.line2", "address.line2", False, 255),
    ("address.city", "address.city", False, 100), ("address.state", "address.state", False, 50),
    ("address.postal_code", "address.postal_code", False, 20),
    ("address.country", "address.country", False, 50),
]
PRODUCT_LIMITS = [
    ("product_id", "product_id", True, 50), ("product_name", "product_name", True, 255),
    ("brand", "brand", False, 100), ("category", "category", False, 100),
    ("subcategory", "subcategory", False, 100), ("supplier", "supplier", False, 100),
    ("color", "color", False, 50), ("size", "size", False, 50),
]


def column_violations(df: DataFrame, table_name: str, record_id: str,
                      limits: list[tuple]) -> DataFrame:
    """One row per input row and broken column: 'null' or 'too_long'."""
    found = []
    for name, expr, required, max_len in limits:
        c = F.col(expr)
        v = F.when(c.isNull(), F.lit("null") if required else F.lit(None)) \
            .when(F.length(c) > max_len, F.lit("too_long"))
        found.append(F.when(v.isNotNull(), F.struct(F.lit(name).alias("column_name"),
                                                     v.alias("violation"))))
    tagged = df.select(F.col(record_id).alias("record_id"),
                       F.array_compact(F.array(*found)).alias("_v"))
    return tagged.filter(F.size("_v") > 0).select(
        F.lit(table_name).alias("table_name"), "record_id", F.inline("_v"))


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null natural-key values occurring more than once."""
    return df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")) \
        .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1) \
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")


DEFAULT_FRESHNESS_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def utc_instant(moment: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def freshness(df: DataFrame, source_name: str, time_col: str,
              as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF, max_age_hours: float = 24) -> DataFrame:
    """Newest record at or before ``as_of``, its age in hours and a staleness flag."""
    at = utc_instant(as_of)
    one = df.filter(F.col(time_col) <= at).groupBy().agg(F.max(time_col).alias("newest"))
    age = (F.unix_micros(at) - F.unix_micros("newest")) / 3_600_000_000
    return one.select(F.lit(source_name).alias("source_name"), "newest",
                      age.cast("double").alias("age_hours"),
                      (F.col("newest").isNull() | (age > max_age_hours)).alias("is_stale"))


#: Sales checks in reporting order: (reason, failing condition).
def sales_reasons() -> list[tuple[str, Column]]:
    ids = [F.col(c) for c in ("order_id", "customer_id", "product_id")]
    missing = ids[0].isNull() | ids[1].isNull() | ids[2].isNull()
    bad_key = ids[0].isNotNull() & ~has_digit(ids[0])
    for c in ids[1:]:  # these become integer keys, so one with too many digits fails too
        bad_key = bad_key | (c.isNotNull() & id_to_key(c).isNull())
    return [
        ("missing_key", missing),
        ("bad_key", bad_key),
        ("bad_date", parse_order_date("order_date").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_price", F.col("unit_price") < 0),
        ("bad_total", F.col("total_amount") < 0),
    ]


def tag_sales_reasons(order_lines: DataFrame) -> DataFrame:
    """Sales lines with ``reasons``, every failed check in order (empty when valid)."""
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name))
                                        for name, bad in sales_reasons()]))
    return order_lines.withColumn("reasons", reasons)


def unusable_sales(order_lines: DataFrame) -> DataFrame:
    """The sales lines that can't become facts, with the reasons that concern them."""
    fatal = F.array(*[F.lit(r) for r in ("missing_key", "bad_key", "bad_date")])
    return tag_sales_reasons(order_lines).where(F.arrays_overlap("reasons", fatal))


def key_collisions(ids_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Integer keys reached by two or more distinct ID texts, per kind of ID.

    ``ids_by_kind`` maps a kind to a one-column frame of raw IDs. Distinct
    texts are found first (a two-phase aggregate), so only distinct IDs reach
    the per-key grouping.
    """
    out = None
    for kind, ids in ids_by_kind.items():
        c = F.col(ids.columns[0])
        distinct = ids.select(c.alias("id")).filter(has_digit("id")).distinct()
        grouped = distinct.groupBy(id_to_key("id").alias("key_value")).agg(
            F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        res = grouped.filter(F.col("id_count") >= 2).select(
            F.lit(kind).alias("kind"), "key_value", "id_count", "ids")
        out = res if out is None else out.unionByName(res)
    return out


def foreign_key_orphans(facts: DataFrame, dims: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Fact rows whose non-null key has no dimension row, per relationship.

    ``dims`` maps a relationship name to (fact key column, frame of valid keys
    in its first column). The facts are first reduced to their distinct keys, and
    only the few keys that no dimension has are joined to the facts again.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(rel).alias("relationship"),
                                        F.col(fk).cast("bigint").alias("key_value"))
                               for rel, (fk, _) in dims.items()])).alias("k")
    used = facts.select(keys).select("k.*").where("key_value is not null").distinct()
    valid = reduce(DataFrame.unionByName, [
        frame.select(F.lit(rel).alias("relationship"),
                     F.col(frame.columns[0]).cast("bigint").alias("key_value"))
        for rel, (_, frame) in dims.items()])
    on = ["relationship", "key_value"]
    missing = fixed(used.join(valid, on, "left_anti"))
    return facts.select("order_line_id", keys).select("order_line_id", "k.*").join(missing, on).select(
        "relationship", "order_line_id", "key_value")
