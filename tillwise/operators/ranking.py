"""Exact global ranks without a single-partition window.

``Window.orderBy`` with no partition sends every row to one task. Here the
rows are range-partitioned on the sort order, numbered inside each partition
and shifted by the row counts of the partitions before them. Only the
per-partition counts (one row per partition) are broadcast, so nothing that
grows with the data passes through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fixed

_PID = "_rk_pid"
_MID = "_rk_mid"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "_pos",
                   total_col: str = "_total", num_partitions: int | None = None,
                   part_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count.

    With ``part_col``, the number of the row's sorted partition is added too.

    ``order`` must be a total order: end it with a unique column so that the
    numbering is deterministic. The range-partitioned, numbered frame is
    checkpointed to the shared checkpoint folder, because range bounds are
    sampled and must not change between the counting and the numbering.
    """
    parts = _partitions(df, num_partitions)
    numbered = fixed(df.repartitionByRange(parts, *order)
                     .sortWithinPartitions(*order)
                     .withColumn(_PID, F.spark_partition_id())
                     .withColumn(_MID, F.monotonically_increasing_id()))
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias(total_col))
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (numbered.join(F.broadcast(offsets), _PID)
            .withColumn(pos_col, F.col("_off") + within + 1)
            .withColumns({part_col: F.col(_PID)} if part_col else {})
            .drop(_PID, _MID, "_off"))


def with_first_positions(ranked: DataFrame, value: list[str], pos: str, out: str,
                         part: str = "_part") -> DataFrame:
    """Add the first position that holds a row's value, for rows numbered in order of ``value``.

    Equal values lie side by side, so a value's first position is found inside
    its sorted partition. Only the value that a partition begins with may
    have begun before it; where it did is carried over from the ends of
    the partitions, two rows of each. Thus a value that very many rows share
    never gathers in one task.
    """
    begins = F.min(pos).over(Window.partitionBy(part, *value))
    local = ranked.withColumn(out, begins)
    held = F.struct(*value)
    ends = local.groupBy(part).agg(
        F.min_by(held, pos).alias("_head"), F.min(out).alias("_head_at"),
        F.max_by(held, pos).alias("_tail"), F.max(out).alias("_tail_at"))
    edges = ends.select(part, F.explode(F.array(
        F.struct(F.col("_head").alias("v"), F.col("_head_at").alias("at"), F.lit(True).alias("head")),
        F.struct(F.col("_tail").alias("v"), F.col("_tail_at").alias("at"), F.lit(False).alias("head"))
    )).alias("_e")).select(part, "_e.*")
    carried = edges.withColumn("_first", F.min("at").over(Window.partitionBy("v"))).where("head").select(
        part, F.col("v").alias("_head"), "_first")  # one row per partition
    return local.join(F.broadcast(carried), part).withColumn(
        out, F.when(held.eqNullSafe(F.col("_head")), F.col("_first")).otherwise(F.col(out))).drop(
        "_head", "_first", part)


def ntile_of(pos: Column, total: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based position and the row count.

    The first ``total mod buckets`` buckets hold one row more than the others,
    as with the SQL window function.
    """
    q = F.floor(total / buckets)
    m = total - q * buckets
    big = m * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1) \
        .otherwise(m + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def ntile_scores(df: DataFrame, key: str, measure: str, buckets: int, descending: bool,
                 out: str, num_partitions: int | None = None) -> DataFrame:
    """Equal-count buckets of ``measure`` (ties broken by ``key``, nulls last).

    Returns ``key`` and ``out``; bucket 1 holds the first rows of the order.
    """
    m = F.col(measure)
    order = [m.desc_nulls_last() if descending else m.asc_nulls_last(), F.col(key).asc()]
    ranked = with_positions(df.select(key, measure), order, num_partitions=num_partitions)
    return ranked.select(key, ntile_of(F.col("_pos"), F.col("_total"), buckets).alias(out))


def percent_ranks(df: DataFrame, key: str, measure: str, out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """``(rank - 1) / (N - 1)`` of ``measure`` ascending, nulls last; 0 for one row.

    The rank of a value is the first position holding it.
    """
    m = F.col(measure)
    ranked = with_positions(df.select(key, measure), [m.asc_nulls_last(), F.col(key).asc()],
                            num_partitions=num_partitions, part_col="_part")
    joined = with_first_positions(ranked, [measure], "_pos", "_rank")
    pct = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_total") - 1).cast("double"))
    return joined.select(key, pct.alias(out))


def quantile_cuts(df: DataFrame, key: str, measure: str, quantiles: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of the non-null ``measure`` values.

    Quantile q of n sorted values lies at position h = 1 + q(n - 1); the cut
    point is v[floor(h)] + frac(h) * (v[floor(h) + 1] - v[floor(h)]). The
    arithmetic is decimal, so cut points are exact. Only the rows at the
    needed positions leave the numbered frame; the result is one row with an
    array ``cuts`` (null entries when there are no values).
    """
    m = F.col(measure)
    nonnull = df.select(key, measure).filter(m.isNotNull())
    ranked = with_positions(nonnull, [m.asc(), F.col(key).asc()])
    hs = [F.lit(1) + F.lit(str(q)).cast("decimal(6,4)") * (F.col("_total") - 1)
          for q in quantiles]
    near = F.lit(False)
    for h in hs:
        lo = F.floor(h)
        near = near | (F.col("_pos") == lo) | (F.col("_pos") == lo + 1)
    picked = ranked.filter(near).groupBy().agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_pos"), m))).alias("_at"),
        F.max("_total").alias("_total"))
    cuts = []
    for q in quantiles:
        h = F.lit(1) + F.lit(str(q)).cast("decimal(6,4)") * (F.col("_total") - 1)
        lo = F.floor(h)
        frac = h - lo
        v_lo = F.try_element_at(F.col("_at"), lo.cast("bigint"))
        v_hi = F.coalesce(F.try_element_at(F.col("_at"), (lo + 1).cast("bigint")), v_lo)
        cuts.append(v_lo + frac * (v_hi - v_lo))
    return picked.select(F.array(*cuts).alias("cuts"))


def count_below(value: Column, cuts: Column) -> Column:
    """How many cut points lie strictly below ``value``; null for a null value."""
    return F.when(value.isNotNull(), F.size(F.filter(cuts, lambda c: c < value)))


def _stacked(df: DataFrame, key: str, measures: list[tuple[str, bool]]) -> DataFrame:
    """One row per (measure, row): the measure index, a null flag and a sort value.

    Every measure is cast to an exact decimal (negated when descending), so
    all measures share one sortable column and one numbering.
    """
    parts = []
    for i, (m, descending) in enumerate(measures):
        v = F.col(m).cast("decimal(38,6)")
        parts.append(df.select(F.lit(i).alias("_m"), F.col(m).isNull().alias("_null"),
                               (-v if descending else v).alias("_v"), F.col(key)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multi_ntile_scores(df: DataFrame, key: str, measures: list[tuple[str, bool, str]],
                       buckets: int, num_partitions: int | None = None) -> DataFrame:
    """:func:`ntile_scores` for several measures of the same rows in one numbering.

    The measures are stacked and numbered together (one range shuffle, one
    checkpoint); each measure's positions start after the N rows of the
    measures before it. ``measures`` holds (column, descending, output).
    """
    stacked = _stacked(df, key, [(m, d) for m, d, _ in measures])
    order = [F.col("_m").asc(), F.col("_null").asc(), F.col("_v").asc(), F.col(key).asc()]
    ranked = with_positions(stacked, order, num_partitions=num_partitions)
    n = (F.col("_total") / len(measures)).cast("bigint")
    pos = F.col("_pos") - F.col("_m") * n
    scored = ranked.select(key, "_m", ntile_of(pos, n, buckets).alias("_s"))
    return scored.groupBy(key).agg(*[F.max(F.when(F.col("_m") == i, F.col("_s"))).alias(out)
                                     for i, (_, _, out) in enumerate(measures)])


def multi_percent_ranks(df: DataFrame, key: str, measures: list[tuple[str, str]],
                        num_partitions: int | None = None) -> DataFrame:
    """:func:`percent_ranks` (ascending, nulls last) for several measures at once."""
    stacked = _stacked(df, key, [(m, False) for m, _ in measures])
    order = [F.col("_m").asc(), F.col("_null").asc(), F.col("_v").asc(), F.col(key).asc()]
    ranked = with_positions(stacked, order, num_partitions=num_partitions, part_col="_part")
    n = (F.col("_total") / len(measures)).cast("bigint")
    joined = with_first_positions(ranked, ["_m", "_null", "_v"], "_pos", "_first_pos").withColumns(
        {"_rank": F.col("_first_pos") - F.col("_m") * n, "_n": n})
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_n") - 1).cast("double"))
    scored = joined.select(key, "_m", pct.alias("_pct"))
    return scored.groupBy(key).agg(*[F.max(F.when(F.col("_m") == i, F.col("_pct"))).alias(out)
                                     for i, (_, out) in enumerate(measures)])
