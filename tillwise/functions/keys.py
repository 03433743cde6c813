"""Natural IDs such as ``CUST-000042`` reduced to integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "([0-9]+)"


def has_digit(col: Column | str) -> Column:
    """True when the text holds at least one ASCII digit; null for null text."""
    return F.col(col).rlike("[0-9]") if isinstance(col, str) else col.rlike("[0-9]")


def id_to_key(col: Column | str) -> Column:
    """The first run of digits as a bigint: ``CUST-42`` and ``cust-000042`` give 42.

    Text without digits, null text, or a run too long for a bigint gives null,
    so one bad ID never aborts a job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, _DIGITS, 1).try_cast("bigint")
