"""Exact decimal arithmetic for money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(col: Column | str, scale: int, precision: int = 16,
                 input_scale: int = 2) -> Column:
    """Aggregate: the mean of non-null values rounded half-up to ``scale`` places.

    ``avg`` on decimals keeps only six places, and rounding that again can
    round twice. Here the exact sum (narrowed to 25 digits so that Spark's
    decimal division keeps ``input_scale`` + 13 places) is divided by the
    count and rounded once. Null when every value is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast(f"decimal(25,{input_scale})")).cast(f"decimal(25,{input_scale})")
    exact = F.try_divide(total, F.count(c).cast("decimal(12,0)"))
    return F.round(exact, scale).cast(f"decimal({precision},{scale})")
