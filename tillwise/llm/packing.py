"""Packing documents into fixed-length sequences with a grouping genetic algorithm."""

from __future__ import annotations

import math
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fixed, stored
from .encoding import encoder, portions, tokenizer_file

SEQUENCE_TOKENS = 2048
#: Pieces that one population packs; larger corpora make more populations.
GROUP_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
POPULATION = 6
GENERATIONS = 12


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, limit: int) -> DataFrame:
    """Encode every whole text plus ``end_id`` and cut what exceeds ``limit`` ids.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and ids, which are
    little-endian unsigned 32-bit numbers. All pieces of a cut document hold
    ``limit`` ids but the first, which takes the rest. A null text counts as
    empty, so it has one piece with the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch, texts in portions(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % limit or limit, n, limit), n] if n > limit else [0, n]
                rows += [(doc_id, k, s, e - s, zlib.crc32(part := ids[4 * s:4 * e]), part)
                         for k, (s, e) in enumerate(zip(cuts, cuts[1:]))]
            doc, piece, start, length, crc, parts = zip(*rows)
            yield pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")


class Packing:
    """Bins of items; the chromosome of the genetic algorithm is its list of bins."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]]):
        self.lengths, self.capacity, self.bins = lengths, capacity, bins
        self.fills = [sum(lengths[i] for i in b) for b in bins]

    def quality(self) -> tuple[int, float]:
        """Fewer bins first; of equally many, fuller ones beside emptier ones."""
        return -len(self.bins), sum(f * f for f in self.fills)

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, where it leaves the least room."""
        room = sorted((self.capacity - f, k) for k, f in enumerate(self.fills)
                      if f < self.capacity)
        for i in sorted(items, key=lambda i: -self.lengths[i]):
            n = self.lengths[i]
            at = bisect_left(room, (n, -1))
            if at < len(room):
                left, k = room.pop(at)
                self.bins[k].append(i)
                self.fills[k] += n
            else:
                left, k = self.capacity, len(self.bins)
                self.bins.append([i])
                self.fills.append(n)
            if left > n:
                insort(room, (left - n, k))


def crossover(giver: Packing, taker: Packing, rng: random.Random) -> Packing:
    """Inject well-filled bins of one parent into the other.

    Bins of the taker that hold an injected item are dissolved, with a few of
    its emptiest ones, and their other items return by best fit.
    """
    ranked = sorted(range(len(giver.bins)), key=lambda k: -giver.fills[k])
    pool = ranked[:max(1, len(ranked) // 2)]
    chosen = [giver.bins[k] for k in rng.sample(pool, max(1, len(pool) // 4))]
    taken = {i for b in chosen for i in b}
    emptiest = {k for k in sorted(range(len(taker.bins)), key=lambda k: taker.fills[k])[:3]}
    kept, loose = [list(b) for b in chosen], []
    for k, b in enumerate(taker.bins):
        if k in emptiest or not taken.isdisjoint(b):
            loose += [i for i in b if i not in taken]
        else:
            kept.append(list(b))
    child = Packing(giver.lengths, giver.capacity, kept)
    child.best_fit(loose)
    return child


def evolve(lengths: list[int], capacity: int, seed: int, elite: list[int] | None = None,
           population: int = POPULATION, generations: int = GENERATIONS) -> list[int]:
    """One island's epoch: the bin number of each item in its best packing.

    It stops as soon as a packing has as few bins as the total length allows.
    ``elite`` is a packing that arrives from another island.
    """
    fewest, rng = -(-sum(lengths) // capacity), random.Random(seed)
    people = []
    if elite is not None:
        bins: list[list[int]] = [[] for _ in range(max(elite) + 1)]
        for i, k in enumerate(elite):
            bins[k].append(i)
        people.append(Packing(lengths, capacity, bins))
    while len(people) < population and (not people or len(people[0].bins) > fewest):
        start = Packing(lengths, capacity, [])
        items = list(range(len(lengths)))
        if people:  # all but the first begin with some random items together
            rng.shuffle(items)
            start.best_fit(items[:len(items) // 3])
            items = items[len(items) // 3:]
        start.best_fit(items)
        people.append(start)
        people.sort(key=Packing.quality, reverse=True)
    for _ in range(generations):
        if len(people[0].bins) <= fewest:
            break
        giver, taker = rng.sample(people, 2)
        people[-1] = crossover(giver, taker, rng)
        people.sort(key=Packing.quality, reverse=True)
    bin_of = [0] * len(lengths)
    for k, b in enumerate(people[0].bins):
        for i in b:
            bin_of[i] = k
    return bin_of


def _epoch(capacity: int, epoch: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            elites = [None if x is None else [int(v) for v in x] for x in frame["elite"]]
            frame["elite"] = [
                evolve([int(n) for n in lengths], capacity, hash((group, island, epoch)), elite)
                for group, island, lengths, elite in zip(frame["group"], frame["island"],
                                                         frame["lengths"], elites)]
            yield frame
    return run


def _packed(pieces: DataFrame, capacity: int, level: int) -> tuple[DataFrame, int]:
    """Pack stored pieces in groups; add group, bin and the bin's fill."""
    spark = pieces.sparkSession
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    key = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32", F.lit(level)), F.lit(groups))
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    grouped = fixed(pieces.groupBy(key.alias("group"))
                    .agg(F.sort_array(F.collect_list(item), asc=False).alias("items")))
    islands = grouped.select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("items.length").alias("lengths"), F.lit(None).cast("array<int>").alias("elite"))
    schema = "group bigint, island int, lengths array<bigint>, elite array<int>"
    tasks = max(groups * ISLANDS // 4, spark.sparkContext.defaultParallelism)
    ring = Window.partitionBy("group").orderBy("island")
    for epoch in range(EPOCHS):
        if epoch:  # each island gets the elite of the one before it, the first that of the last
            last = F.last("elite").over(ring.rowsBetween(Window.unboundedPreceding,
                                                         Window.unboundedFollowing))
            islands = islands.withColumn("elite", F.coalesce(F.lag("elite").over(ring), last))
        islands = islands.repartition(tasks, "group", "island").mapInPandas(
            _epoch(capacity, epoch), schema)
    best = islands.groupBy("group").agg(
        F.min_by("elite", F.struct(F.array_max("elite"), "island")).alias("elite"))
    rows = grouped.join(best, "group").select(
        "group", F.explode(F.arrays_zip("items", F.col("elite").alias("bin"))).alias("x"))
    fill = F.sum("length").over(Window.partitionBy("group", "bin"))
    return fixed(rows.select("group", "x.items.*", "x.bin").withColumn("fill", fill)), groups


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces no longer than ``capacity``.

    Pieces are dealt at random into groups of about :data:`GROUP_PIECES`. In
    each group, islands evolve packings apart and pass their best one on
    between epochs. The emptiest sequence of each group is opened again and
    their pieces are packed together, until one group is left, so the corpus
    ends with about one sequence that isn't full for want of pieces. Pieces of
    one sequence lie without gaps in order of doc_id and piece.
    """
    left, done, level = fixed(pieces), [], 0
    while True:
        packed, groups = _packed(left, capacity, level)
        packed = packed.withColumn(
            "sequence_id", F.lit(level << 58) + F.shiftleft(F.col("group"), 24) + F.col("bin"))
        if groups == 1:
            done.append(packed)
            break
        least = F.min(F.struct("fill", "bin")).over(Window.partitionBy("group"))["bin"]
        packed = fixed(packed.withColumn("reopen", F.col("bin") == least))
        done.append(packed.where("not reopen"))
        left = packed.where("reopen").select(*pieces.columns)
        level += 1
    out = reduce(DataFrame.unionByName, [d.select(*pieces.columns, "sequence_id") for d in done])
    before = (Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return out.select(*pieces.columns, "sequence_id",
                      F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where all documents of a folder lie in sequences of at most 2048 tokens.

    Each piece stands for its ids with their checksum; :func:`pack_documents`
    returns the ids themselves.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, tokenizer or tokenizer_file(), 0, SEQUENCE_TOKENS)
    return pack(pieces.drop("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack documents; see :func:`token_pieces` and :func:`pack`.

    The pieces are stored once with their ids. Only their lengths and keys are
    packed; the ids join the result, so each row holds the tokens that fill its
    sequence from ``offset`` on.
    """
    pieces = stored(token_pieces(docs, tokenizer or tokenizer_file(), end_id, capacity), "pieces")
    keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # Rows that are equal in all keys hold the same ids, so one of them serves all.
    ids = pieces.dropDuplicates(keys).select(*[F.col(k).alias(f"_{k}") for k in keys], "ids")
    placed = pack(pieces.select(*keys), capacity)
    same = [placed[k].eqNullSafe(ids[f"_{k}"]) for k in keys]
    return placed.join(ids, same).select(*placed.columns, "ids")
