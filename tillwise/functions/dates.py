"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates arrive as yyyy-MM-dd, yyyy/MM/dd, MM/dd/yyyy or with a time of
# day (yyyy-MM-ddTHH:mm:ss, optionally with a fraction of a second).
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_order_date(col: Column | str) -> Column:
    """Trimmed order-date text as a date; impossible days and junk give null."""
    t = F.trim(_c(col))
    with_time = F.when(
        t.rlike(_ISO_DATETIME),
        F.to_date(F.try_to_timestamp(F.substring(t, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))))
    return F.coalesce(
        F.try_to_date(t, "yyyy-MM-dd"),
        F.try_to_date(t, "yyyy/MM/dd"),
        F.try_to_date(t, "MM/dd/yyyy"),
        with_time,
    )


def parse_customer_date(col: Column | str) -> Column:
    """Trimmed birth or registration date text: yyyy-MM-dd or dd/MM/yyyy."""
    t = F.trim(_c(col))
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "dd/MM/yyyy"))


def date_key(col: Column | str) -> Column:
    """The integer yyyymmdd of a date."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(col: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / micros_per_day).cast("int"))


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, as named columns.

    Weekday counts Monday as 1; week_of_year is the ISO week.
    """
    d = _c(col)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_week": (F.weekday(d) + 1).cast("int"),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": F.weekday(d) >= 5,
    }
