"""Comparing names and contact data that people type in many ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def stripped(col: Column | str) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def contact_text(col: Column | str) -> Column:
    """Text to compare contact data by: stripped, composed, lower case; null when empty."""
    return F.nullif(F.lower(composed(stripped(col))), F.lit(""))


def letters_and_digits(col: Column | str) -> Column:
    """Text to compare names by: 'U.S.A.' and 'usa' are equal; null without any letter or digit."""
    return F.nullif(F.lower(F.regexp_replace(composed(col), r"[^\p{L}\p{Nd}]", "")), F.lit(""))
