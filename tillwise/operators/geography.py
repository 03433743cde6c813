"""The places where customers lived when they bought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import letters_and_digits
from ..session import fixed
from . import ranking

PLACE = ["city", "state", "country"]
#: The place_id of a place of which nothing is known.
NOWHERE = "||"


def _shown_names(versions: DataFrame, column: str) -> DataFrame:
    """Each spelling of a name with its comparison form and the spelling to show."""
    spellings = fixed(versions.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")).withColumn("name", letters_and_digits(column)))
    best = spellings.where("name is not null").groupBy("name").agg(
        F.min(F.struct((-F.col("n")).alias("n"), column))[column].alias("shown"))
    return spellings.join(best, "name").select(
        column, F.col("name").alias(f"{column}_name"), F.col("shown").alias(f"{column}_shown"))


def address_places(versions: DataFrame) -> DataFrame:
    """Each way that a place is written in ``versions``, with its names to show and ``place_id``.

    The ID joins the comparison forms of city, state and country.
    """
    written = versions.select(*PLACE).distinct()
    named = reduce(lambda df, c: df.join(_shown_names(versions, c), c, "left"), PLACE, written)
    place_id = F.concat_ws("|", *[F.coalesce(f"{c}_name", F.lit("")) for c in PLACE])
    return named.select(*PLACE, *[f"{c}_shown" for c in PLACE], place_id.alias("place_id"))


def dim_geography(places: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per place, and one for :data:`NOWHERE`, where customers without a version live.

    Places of ``existing`` keep their keys, and new ones come after them.
    """
    nowhere = places.sparkSession.createDataFrame(
        [(NOWHERE, None, None, None)], "place_id string, city string, state string, country string")
    rows = places.select("place_id", *[F.col(f"{c}_shown").alias(c) for c in PLACE]).unionByName(
        nowhere).distinct()
    if existing is None:
        return ranking.with_positions(rows, [F.col("place_id")]).select(
            F.col("_pos").alias("geography_key"), "place_id", *PLACE)
    old = existing.select("place_id", "geography_key")
    last = old.agg(F.coalesce(F.max("geography_key"), F.lit(0)).alias("last"))
    new = ranking.with_positions(rows.join(old, "place_id", "left_anti"), [F.col("place_id")])
    added = new.crossJoin(F.broadcast(last)).select(
        (F.col("last") + F.col("_pos")).alias("geography_key"), "place_id", *PLACE)
    gone = existing.join(rows.select("place_id"), "place_id", "left_anti")
    kept = rows.join(old, "place_id").select("geography_key", "place_id", *PLACE)
    return kept.unionByName(added).unionByName(gone.select(*kept.columns))


def with_geography(lines: DataFrame, versions: DataFrame, places: DataFrame,
                   geography: DataFrame) -> DataFrame:
    """Sales lines with the key of the place where the customer lived on the order date.

    Sales before a customer's first version count for that version's place.
    """
    written = places.join(geography.select("place_id", "geography_key"), "place_id")
    same = reduce(lambda a, b: a & b, [versions[c].eqNullSafe(written[c]) for c in PLACE])
    first = F.min("effective_date").over(Window.partitionBy("customer_key"))
    located = versions.withColumn("_first", first).join(written, same).select(
        F.col("customer_key").alias("_customer"), F.col("geography_key").alias("_place"),
        F.when(F.col("effective_date") > F.col("_first"), F.col("effective_date")).alias("_from"),
        F.col("expiry_date").alias("_until"))
    valid = ((F.col("customer_key") == F.col("_customer"))
             & (F.col("_from").isNull() | (F.col("order_date") >= F.col("_from")))
             & (F.col("order_date") < F.col("_until")))
    nowhere = geography.where(F.col("place_id") == NOWHERE).select(F.col("geography_key").alias("_nowhere"))
    return lines.join(located, valid, "left").crossJoin(F.broadcast(nowhere)).withColumn(
        "geography_key", F.coalesce("_place", "_nowhere")).select(*lines.columns)


def sales_by_place(facts: DataFrame, geography: DataFrame, places: DataFrame) -> DataFrame:
    """Customers, lines and revenue of each place that a line or a customer version has."""
    per_customer = facts.groupBy("geography_key", "customer_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
    sold = per_customer.groupBy("geography_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"))
    lived_in = places.select("place_id", F.lit(True).alias("lived_in")).distinct()
    return geography.join(sold, "geography_key", "left").join(lived_in, "place_id", "left").where(
        "lived_in or lines > 0").select(
        "geography_key", *PLACE, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["customers", "lines"]],
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
