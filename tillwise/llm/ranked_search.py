"""Ranked lexical search: the documents that share the most telling terms with each item.

The terms of the items are dealt to owners, each of which holds the postings
of its own terms. Bundles of items pass from owner to owner with the scores
that their documents have so far, and each owner adds what its terms give.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.topk import top_k_per_group
from ..session import stored
from .encoding import portions

#: Items that travel in one bundle; more items take more passes over the documents.
BUNDLE_ITEMS = 500
#: Stages that a bundle passes through.
OWNERS = 3
#: Bytes of text whose documents have their scores in one task at a time.
BLOCK_BYTES = 4_000_000
#: The share in percent by which a document's length counts.
LENGTH_SHARE = 75

# Letters, digits and every byte of a character beyond ASCII stay; A-Z become a-z.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())

INDEX = ("block bigint, owner int, doc_id array<bigint>, n_terms array<bigint>, "
         "doc array<bigint>, term array<bigint>, times array<bigint>")
BUNDLE = ("block bigint, doc_id array<bigint>, n_terms array<bigint>, item array<bigint>, "
          "doc array<bigint>, score array<bigint>")


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, A-Z lowered."""
    return text.encode().translate(_TERM_BYTES).split()


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Index the numbered terms of all documents, in blocks of documents.

    A block has one row without an owner, which lists its documents and how
    many terms each has, and one for each owner with the places, terms and
    counts of the postings that it owns. Documents without terms are left out.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch, texts in portions(batches, BLOCK_BYTES):
            n_terms, found = [], []
            for text in texts:
                words = terms(text)
                n_terms.append(len(words))
                found.append([numbers[w] for w in words if w in numbers])
            doc = np.repeat(np.arange(len(texts)), [len(f) for f in found])
            term = np.fromiter(chain.from_iterable(found), np.int64, len(doc))
            key, times = np.unique(term * len(texts) + doc, return_counts=True)
            term, doc = np.divmod(key, len(texts))
            none = np.zeros(0, np.int64)
            rows = [(block, None, batch.column("doc_id").to_numpy(), n_terms, none, none, none)]
            for owner in range(OWNERS):
                own = term % OWNERS == owner
                rows.append((block, owner, none, none, doc[own], term[own], times[own]))
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 5))],
                ["block", "owner", "doc_id", "n_terms", "doc", "term", "times"])
            block += 1

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(indexed, INDEX)


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _stage(weights: dict[int, int], holders: dict[int, tuple[np.ndarray, np.ndarray]],
           n_items: int, n_docs: int, n_all: int):
    """One owner's step: add its terms' scores to a bundle that arrives at a block."""
    def add(bundle: pa.Table, own: pa.Table) -> pa.Table:
        n_terms = _flat(bundle, "n_terms")
        length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_all
                           for n in n_terms.tolist()], np.int64)
        scores = np.zeros((n_items, len(n_terms)), np.int64)
        scores[_flat(bundle, "item"), _flat(bundle, "doc")] = _flat(bundle, "score")
        doc, term, times = (_flat(own, c) for c in ("doc", "term", "times"))
        share = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
        starts = np.flatnonzero(np.diff(term, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(term)]):
            items, repeats = holders[number := int(term[a])]
            scores[np.ix_(items, doc[a:b])] += np.outer(repeats, weights[number] * share[a:b])
        item, doc = np.nonzero(scores)
        return pa.table({
            "block": bundle.column("block"), "doc_id": bundle.column("doc_id"),
            "n_terms": bundle.column("n_terms"),
            **{name: pa.array([x], pa.list_(pa.int64()))
               for name, x in (("item", item), ("doc", doc), ("score", scores[item, doc]))}})
    return add


def _best(k: int):
    """The ``k`` best documents of each item in a block; no other can be among the best of all."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                item, score = _flat(row, "item"), _flat(row, "score")
                doc_id = _flat(row, "doc_id")[_flat(row, "doc")]
                order = np.lexsort((doc_id, -score, item))
                item = item[order]
                kept = np.arange(len(item)) - np.searchsorted(item, item) < k
                yield pa.record_batch([item[kept], doc_id[order][kept], score[order][kept]],
                                      ["item", "doc_id", "score"])
    return select


def _search_bundle(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """The best documents (item, doc_id, score, rank) for each text of one bundle."""
    counts = [Counter(terms(t or "")) for t in texts]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    index = stored(postings(docs, numbers), "postings")
    n_docs, n_all = index.where("owner is null").select(F.explode("n_terms").alias("n")).where(
        "n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each term of the bundle.
    found = index.select(F.explode("term").alias("term")).groupBy("term").count().collect()
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in found}
    holding: dict[int, list[tuple[int, int]]] = {}
    for item, count in enumerate(counts):
        for term, repeats in count.items():
            holding.setdefault(numbers[term], []).append((item, repeats))
    holders = {t: tuple(np.array(x) for x in zip(*held)) for t, held in holding.items()}

    none = F.array().cast("array<bigint>")
    bundles = index.where("owner is null").select(
        "block", "doc_id", "n_terms", none.alias("item"), none.alias("doc"), none.alias("score"))
    step = _stage(weights, holders, len(texts), n_docs, n_all)
    for owner in range(OWNERS):
        own = index.where(F.col("owner") == owner).select("block", "doc", "term", "times")
        bundles = bundles.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(step, BUNDLE)
    best = bundles.select("doc_id", "item", "doc", "score").mapInArrow(
        _best(k), "item bigint, doc_id bigint, score bigint")
    return top_k_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], k,
                           salt_col="doc_id")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return item_id, rank, doc_id and score of the ``k`` best documents of each item.

    All documents are searched. A term weighs more the fewer documents have
    it, and a document gains less from each further occurrence and from being
    long (the BM25 formula in whole numbers). Only scores above 0 count, and
    equal ones go by doc_id. A null or empty text has no terms, so such an item
    finds nothing. Every row of ``items`` is an item of its own, whatever its
    item_id. Documents without a doc_id take no part.
    """
    spark, found = docs.sparkSession, []
    rows = items.select("item_id", "text").toLocalIterator()
    while bundle := list(islice(rows, BUNDLE_ITEMS)):
        ids = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(bundle)],
                                    f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_search_bundle(docs, [r["text"] for r in bundle], k).join(
            F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"),
                            F.lit(0).cast("bigint").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of a folder that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"),
                  spark.read.parquet(f"{folder}/benchmark.parquet"))
