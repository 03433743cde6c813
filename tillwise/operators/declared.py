"""The warehouse's declared tables: column types, defaults and limits as data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .star import OPEN_END


class Declared(NamedTuple):
    """One column of a table.

    ``limit`` is the greatest length of a text. ``default`` fills the column
    where the rows lack it: a value, a date of today or now, or unique numbers.
    """

    name: str
    kind: str
    required: bool = False
    limit: int | None = None
    default: object = None


TODAY, NOW, SERIAL = "today", "now", "serial"


def _texts(limits: dict[str, int], required: tuple[str, ...] = ()) -> list[Declared]:
    return [Declared(n, "string", n in required, size) for n, size in limits.items()]


def _each(kind: str, *names: str, default: object = None) -> list[Declared]:
    return [Declared(n, kind, default=default) for n in names]


_CREATED = Declared("created_at", "timestamp", default=NOW)
_UPDATED = Declared("updated_at", "timestamp", default=NOW)
_ACTIVE = Declared("is_active", "boolean", default=True)

#: Each table's columns in order.
WAREHOUSE_TABLES: dict[str, list[Declared]] = {
    "dim_customer": [
        Declared("customer_key", "bigint", True),
        *_texts({"customer_id": 50, "first_name": 100, "last_name": 100, "email": 255, "phone": 20},
                required=("customer_id",)),
        Declared("date_of_birth", "date"),
        *_texts({"gender": 10, "address_line1": 255, "address_line2": 255, "city": 100, "state": 50,
                 "postal_code": 20, "country": 50, "customer_segment": 50}),
        Declared("registration_date", "date"), _ACTIVE,
        Declared("effective_date", "date", True, default=TODAY),
        Declared("expiry_date", "date", default=OPEN_END),
        Declared("is_current", "boolean", default=True), _CREATED, _UPDATED],
    "dim_product": [
        Declared("product_key", "bigint", True),
        *_texts({"product_id": 50, "product_name": 255, "brand": 100, "category": 100,
                 "subcategory": 100}, required=("product_id", "product_name")),
        *_each("decimal(10,2)", "unit_cost", "unit_price"),
        *_texts({"supplier": 100, "color": 50, "size": 50}),
        Declared("weight", "decimal(8,2)"), _ACTIVE, _CREATED, _UPDATED],
    "dim_date": [
        Declared("date_key", "int", True), Declared("full_date", "date", True),
        Declared("day_of_week", "int"), *_texts({"day_name": 20}),
        *_each("int", "day_of_month", "day_of_year", "week_of_year", "month_number"),
        *_texts({"month_name": 20}), *_each("int", "quarter", "year"),
        *_each("boolean", "is_weekend", "is_holiday"), *_each("int", "fiscal_year", "fiscal_quarter")],
    "dim_geography": [
        Declared("geography_key", "bigint", True),
        *_texts({"city": 100, "state": 50, "country": 50, "region": 50, "continent": 50,
                 "timezone": 50})],
    "dim_channel": [
        Declared("channel_key", "bigint", True),
        *_texts({"channel_id": 50, "channel_name": 100, "channel_type": 50},
                required=("channel_id", "channel_name")),
        Declared("channel_description", "string")],
    "fact_sales": [
        Declared("sales_key", "bigint", True, default=SERIAL),
        *_texts({"order_id": 50, "order_line_id": 50}, required=("order_id", "order_line_id")),
        *_each("bigint", "customer_key", "product_key"), Declared("date_key", "int"),
        *_each("bigint", "geography_key", "channel_key"),
        Declared("quantity", "int", True), Declared("unit_price", "decimal(10,2)", True),
        *_each("decimal(10,2)", "discount_amount", "tax_amount", "shipping_cost", default=0),
        Declared("total_amount", "decimal(12,2)", True), Declared("profit_margin", "decimal(10,2)"),
        *_each("boolean", "is_returned", "is_exchanged", default=False),
        Declared("order_timestamp", "timestamp", True), _CREATED],
    "fact_customer_behavior": [
        Declared("behavior_key", "bigint", True, default=SERIAL),
        Declared("customer_key", "bigint"), Declared("date_key", "int"),
        *_each("int", "website_visits", "pages_viewed", "time_on_site", "cart_additions",
               "cart_abandonments", "email_opens", "email_clicks", default=0), _CREATED],
}


def _default(column: Declared) -> Column:
    made = {TODAY: F.current_date, NOW: F.current_timestamp, SERIAL: F.monotonically_increasing_id}
    value = column.default
    return made[value]() if isinstance(value, str) and value in made else F.lit(value)


def as_declared(rows: DataFrame, columns: list[Declared]) -> DataFrame:
    """Give rows the declared columns and types, plus ``faults``.

    Columns that aren't declared are dropped. A column that the rows lack gets
    its default, else null; an explicit null stays. ``faults`` lists (column,
    reason) for a missing value that is required ("null"), a text over its limit
    in characters ("too_long"), and a value that doesn't fit its type
    ("wrong_type"); it is empty for a row that may be stored.
    """
    values, faults = [], []
    for c in columns:
        given = F.col(f"`{c.name}`") if c.name in rows.columns else _default(c)
        value = given.try_cast(c.kind)
        values.append(value.alias(c.name))
        reason = F.when(given.isNotNull() & value.isNull(), "wrong_type")
        if c.required:
            reason = reason.when(value.isNull(), "null")
        if c.limit:
            reason = reason.when(F.length(value) > c.limit, "too_long")
        if c.name in rows.columns:
            faults.append(F.when(reason.isNotNull(), F.struct(
                F.lit(c.name).alias("column_name"), reason.alias("reason"))))
        elif c.required and c.default is None:
            faults.append(F.struct(F.lit(c.name).alias("column_name"), F.lit("null").alias("reason")))
    return rows.select(*values, F.array_compact(F.array(*faults)).alias("faults"))


def filled_columns(stored: DataFrame, table_name: str) -> DataFrame:
    """One row for each column of a stored table: place, type, rows and values that aren't null."""
    counts = stored.agg(F.count(F.lit(1)).alias("stored_rows"),
                        *[F.count(f"`{c}`").alias(f"_{i}") for i, c in enumerate(stored.columns)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("stored_rows"), F.col(f"_{i}").alias("filled_rows"))
               for i, f in enumerate(stored.schema.fields)]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))
