"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys whose facts are broadcast; the bound holds for any amount of data.
HEAVY_KEYS = 1000


def attach(rows: DataFrame, facts: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``facts`` for each ``key``.

    ``weight`` says how many rows a key has. The :data:`HEAVY_KEYS` heaviest
    keys are joined by broadcast, where their rows lie; the others, each with
    under a thousandth of all rows, by a shuffle. Both inputs are read twice
    and should be stored or cheap.
    """
    heavy = F.broadcast(facts.orderBy(F.col(weight).desc(), F.col(key)).limit(HEAVY_KEYS))
    light = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(heavy, key).unionByName(light.join(facts, key))


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(1 << 26))


def _bitmap(keys: DataFrame, key: str) -> DataFrame:
    """A bit for each hash of a key: _bucket and _bits, 8 MB at most."""
    slot = _slot(key)
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))


def _is_set(slot: Column) -> Column:
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("bigint"), (at % 8).cast("int")) == 1


def split_by(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a ``key`` among ``keys``, and those that surely have none.

    Told apart where they lie; a null key is taken for any other value.
    """
    slot = _slot(key)
    marked = rows.join(F.broadcast(_bitmap(keys, key)),
                       F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
    near = F.coalesce(_is_set(slot), F.lit(False))
    return marked.where(near).select(*rows.columns), marked.where(~near).select(*rows.columns)


def only_with(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among ``keys``, moving few of the others.

    A bitmap of the keys' hashes, 8 MB at most, is broadcast and drops most
    other rows where they lie. An exact join of what is left follows.
    """
    slot = _slot(key)
    near = rows.join(F.broadcast(_bitmap(keys, key)),
                     F.bitmap_bucket_number(slot) == F.col("_bucket")).where(_is_set(slot))
    # A semi join would be planned before the bitmap and move every row.
    return near.select(*rows.columns).join(keys.select(key).distinct(), key)
