"""Erasing customers from a stored warehouse on their request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fixed
from ..sources import sinks

#: Customers that share one part of a stored table, by their keys.
PART_CUSTOMERS = 1_000_000

#: What happens to a customer's rows: deleted, or kept without the customer's key.
ERASED_TABLES = {"dim_customer": "delete", "fact_customer_behavior": "delete",
                 "fact_sales": "anonymise"}

REPORT_SCHEMA = ("table_name string, rows_before bigint, rows_deleted bigint, "
                 "rows_anonymised bigint, rows_after bigint")


def _part(key: Column) -> Column:
    return F.coalesce(F.floor(key / PART_CUSTOMERS), F.lit(-1)).cast("bigint")


def store_by_customer(df: DataFrame, path: str) -> None:
    """Store a table with a ``customer_key`` in parts that can be replaced one by one."""
    sinks.write_batch(df.withColumn("part", _part(F.col("customer_key"))).hint("rebalance", "part"),
                      path, "part")


def _erase(path: str, action: str, requests: DataFrame) -> tuple[int, int, int]:
    """Replace the parts of a table that hold requested customers; rows before, erased, after."""
    spark = requests.sparkSession
    rows = spark.read.parquet(path)
    before = rows.count()
    found = fixed(rows.join(requests, "customer_key", "left_semi").groupBy("part").agg(
        F.count(F.lit(1)).alias("n")))
    erased = found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if not erased:
        return before, 0, before
    touched = rows.join(F.broadcast(found.select("part")), "part", "left_semi")
    if action == "delete":
        left = touched.join(requests, "customer_key", "left_anti")
        # A part without any row left isn't replaced by the write below. There is
        # one part for a million customers, so this list is short.
        sizes = touched.groupBy("part").count().join(found, "part")
        empty = [r.part for r in sizes.where("count = n").select("part").collect()]
    else:
        marked = requests.select(F.col("customer_key").alias("_requested"))
        left = touched.join(marked, F.col("customer_key") == F.col("_requested"), "left").withColumn(
            "customer_key", F.when(F.col("_requested").isNull(), F.col("customer_key"))).drop("_requested")
        empty = []
    sinks.write_batch(left.select(*rows.columns).hint("rebalance", "part"), path, "part")
    for part in empty:
        nothing = spark.createDataFrame([], rows.drop("part").schema)
        sinks.write_table(nothing, f"{path}/part={part}", "replace")
    return before, erased, spark.read.schema(rows.schema).parquet(path).count()


def erase_customers(requests: DataFrame, store: str,
                    tables: dict[str, str] | None = None) -> DataFrame:
    """Erase the customers of ``requests`` (customer_key) from the tables of a store.

    The tables were written by :func:`store_by_customer`. Sales stay, without
    their customer, so no sales figure changes. Parts that hold a requested
    customer are written anew and swapped in whole, which removes their old
    files; the others aren't touched. A run that stops is simply repeated. The
    table ``erasures`` of the store records when how many rows went, but not
    whose. Returns the row counts of each table.
    """
    spark = requests.sparkSession
    wanted = fixed(requests.select("customer_key").where("customer_key is not null").distinct())
    report = []
    for name, action in (tables or ERASED_TABLES).items():
        before, erased, after = _erase(f"{store}/{name}", action, wanted)
        deleted = erased if action == "delete" else 0
        report.append((name, before, deleted, erased - deleted, after))
    result = spark.createDataFrame(report, REPORT_SCHEMA)
    if any(deleted or anonymised for _, _, deleted, anonymised, _ in report):
        sinks.write_table(result.withColumn("erased_at", F.current_timestamp()).coalesce(1),
                          f"{store}/erasures")
    return result
