"""Top-k rows per group without gathering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Rows are first ranked within (group, salt) sub-groups, where the salt is a
    hash of ``salt_col``, and only each sub-group's first ``k`` rows go on to
    the final ranking. A group holding a third of all rows is thus spread
    over ``salt_buckets`` tasks and the final step sees at most
    ``k * salt_buckets`` rows per group. ``order`` must be a total order.
    """
    salt_src = F.col(salt_col) if salt_col else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (pre.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k).drop("_salt", "_r"))
