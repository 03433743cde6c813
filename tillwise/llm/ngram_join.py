"""Join of documents whose word-shingle sets have a Jaccard similarity of 0.75.

A document's set holds its distinct 5-word shingles. Minhash bands bring
documents that may be similar to one neighbourhood. There, shingles are hashed
into groups, and the counts per group are a point in an R-tree: two sets share
at most the sum of the smaller counts, which rules out most pairs without
looking at their shingles. What is left is verified on the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fixed
from .components import components
from .encoding import portions, slices
from .joins import attach
from .words import Words, mix

SHINGLE = 5
#: Similarity as a fraction: PART * (size of the intersection) >= SHARE * (size of the union).
SHARE, PART = 75, 100
#: A pair at the limit meets in a band with probability 1 - (1 - 0.75^5)^34 > 0.9999.
BANDS, BAND_ROWS = 34, 5
GROUPS = 16
LEAF = 16
#: Documents that a task compares at once; larger neighbourhoods go pair by pair of blocks.
BLOCK = 1500
CELL_DOCS = 1500

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than five words has its whole word sequence as its one
    shingle; one without words has an empty set.
    """
    words = Words([t.encode().lower() for t in texts])  # bytes.lower changes A-Z only
    grams, whole = words.grams(SHINGLE)
    grams = np.where(whole, grams, 0)
    cuts = words.first_words()
    sets = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(grams[a:b - SHINGLE + 1]))
        elif b > a:
            total = np.full(1, b - a, np.uint64)
            for h in words.hashes[a:b]:
                total = mix(total) + h
            sets.append(mix(total))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the set's minhashes."""
    low = np.array([(shingles * s).min() for s in _SEEDS]).reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        total = mix(total + low[:, k])
    return total.astype(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in portions(batches):
        sets = shingle_sets(texts)
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_digest(s) for s in sets], pa.binary()),
             pa.array([_band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"])


def _digest(shingles: np.ndarray) -> bytes | None:
    """A 128-bit hash of a set; equal sets form one class."""
    if not len(shingles):
        return None
    parts = [mix(shingles + np.uint64(s)).sum(dtype=np.uint64) for s in (1, 2)]
    return np.array(parts, "<u8").tobytes()


class CountTree:
    """A packed R-tree over group counts, with one level of boxes above the points."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        order = np.argsort(sizes, kind="stable")
        # Sort by size first and then, inside slabs of equal count, by the widest group.
        slab = max(LEAF, int(math.sqrt(len(sizes) * LEAF)))
        wide = int(counts.var(axis=0).argmax())
        self.order = np.concatenate([part[np.argsort(counts[part, wide], kind="stable")]
                                     for part in np.split(order, range(slab, len(order), slab))])
        self.counts, self.sizes = counts, sizes
        starts = np.arange(0, len(order), LEAF)
        self.high = np.maximum.reduceat(counts[self.order], starts)
        self.small = np.minimum.reduceat(sizes[self.order], starts)

    def near(self, k: int) -> np.ndarray:
        """Points whose overlap bound with point ``k`` allows the similarity."""
        point, size = self.counts[k], self.sizes[k]
        bound = np.minimum(self.high, point).sum(axis=1)
        boxes = np.flatnonzero((PART + SHARE) * bound >= SHARE * (size + self.small))
        at = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = self.order[at[at < len(self.order)]]
        bound = np.minimum(self.counts[at], point).sum(axis=1)
        return at[(PART + SHARE) * bound >= SHARE * (size + self.sizes[at])]


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest position that links reach from each set.

    Pairs that links already join through others aren't verified again.
    """
    part = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    counts = np.stack([np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=GROUPS)
                       for s in sets])
    tree = CountTree(counts, sizes)
    for k in range(len(sets)):
        near = tree.near(k)
        near = near[near < k]
        while len(near := near[part[near] != part[k]]):
            j, near = near[0], near[1:]
            both = len(np.intersect1d(sets[k], sets[j], assume_unique=True))
            if PART * both >= SHARE * (sizes[k] + sizes[j] - both):
                a, b = sorted((part[k], part[j]))
                part[part == b] = a
    return part


def _neighbourhoods(frame: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, at in frame.groupby(["hood", "low", "high"], sort=False).indices.items():
        if len(at) > 1:
            some = frame.iloc[at].sort_values("doc_id")
            texts = some["text"].tolist()
            sets = [s for a, b in slices(texts) for s in shingle_sets(texts[a:b])]
            ids, part = some["doc_id"].to_numpy(), linked(sets)
            own = part != np.arange(len(part))
            out.append(pd.DataFrame({"a": ids[own], "b": ids[part[own]]}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that links of a Jaccard similarity of 0.75 or more join.

    Documents with equal sets are one class and enter the comparison once.
    Returns doc_id, n_shingles (size of the set) and component_id (smallest
    doc_id that links reach). Null texts and texts without words have an empty
    set and are linked with nothing, as are documents without a doc_id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text)
    rows = fixed(texts.mapInArrow(
        _described, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"))
    sound = "digest is not null and doc_id is not null"
    classes = fixed(rows.where(sound).groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.min_by("bands", "doc_id").alias("bands")))
    parts = components(_links(texts, classes))
    facts = fixed(classes.select("digest", "copies", "node").join(parts, "node", "left").select(
        "digest", "copies", F.coalesce("component_id", "node").alias("component_id")))
    known = attach(rows.where(sound).select("doc_id", "n_shingles", "digest"), facts, "digest",
                   "copies")
    alone = rows.where(f"not ({sound})").select("doc_id", "n_shingles",
                                                F.col("doc_id").alias("component_id"))
    return known.select("doc_id", "n_shingles", "component_id").unionByName(alone)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def _links(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Verified links between classes, enough of them to join what is linked."""
    spark = texts.sparkSession
    bands = classes.select("node", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = bands.join(lowest.where("first < last").select("band", "first"), "band")
    hoods = components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    sizes = hoods.groupBy("component_id").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # With several blocks, each pair of blocks is a task; with one, the block itself is.
    dealt = (hoods.join(sizes, "component_id").withColumn("block", block)
             .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                                            .otherwise(F.array_remove(others, F.col("block")))))
             .select(F.col("node").alias("doc_id"), F.col("component_id").alias("hood"),
                     F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    dealt = fixed(dealt)
    cells = math.ceil(dealt.count() / CELL_DOCS) + spark.sparkContext.defaultParallelism
    cell = F.pmod(F.xxhash64("hood", "low", "high"), F.lit(cells)).alias("cell")
    return texts.join(dealt, "doc_id").groupBy(cell).applyInPandas(
        _neighbourhoods, "a bigint, b bigint")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies among the documents of a folder."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
