"""Customer IDs that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import id_to_key
from ..functions.text import contact_text
from .components import smallest_reachable


def customer_identity_merge(customer_feed: DataFrame) -> DataFrame:
    """Each customer with the person it belongs to, across all its records.

    Customers are one person when they share an email, or both phone and last
    name, or are joined through others that do. All customers that share a
    value are tied to the smallest of them, so a value shared by very many
    gives one link each, not one per pair.
    """
    records = customer_feed.select(id_to_key("customer_id").alias("customer_key"), "email", "phone",
                                   "last_name").where("customer_key is not null").distinct()
    clean = records.select("customer_key", *[contact_text(c).alias(c)
                                             for c in ["email", "phone", "last_name"]])
    by_phone = F.when(F.col("phone").isNotNull() & F.col("last_name").isNotNull(),
                      F.struct(F.col("phone").alias("value"), F.col("last_name").alias("name")))
    by_email = F.when(F.col("email").isNotNull(),
                      F.struct(F.col("email").alias("value"), F.lit(None).cast("string").alias("name")))
    shared = clean.select("customer_key", F.explode(F.array(by_email, by_phone)).alias("v")).where(
        "v is not null").select("customer_key", "v.value", F.coalesce("v.name", F.lit("")).alias("name")
                                ).distinct()
    first = shared.groupBy("value", "name").agg(
        F.min("customer_key").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = shared.join(first, ["value", "name"]).select(F.col("customer_key").alias("a"), "b")
    merged = smallest_reachable(links)
    sizes = merged.groupBy("root").agg(F.count(F.lit(1)).alias("customer_count"))
    people = merged.join(sizes, "root")
    return records.select("customer_key").distinct().join(
        people, F.col("customer_key") == F.col("node"), "left").select(
        "customer_key", F.coalesce("root", "customer_key").alias("person_key"),
        F.coalesce("customer_count", F.lit(1)).cast("bigint").alias("customer_count"))
