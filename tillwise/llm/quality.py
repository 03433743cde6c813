"""Quality by perplexity under an interpolated Kneser-Ney model of trusted text.

The model's longest grams are whole words: it predicts a word and the byte that
ends it from the two bytes before it. What a word's discounted count leaves
goes to the word's spelling, each byte predicted from the two before it. The
byte counts have a fixed bound (256^3) and are broadcast. The word counts grow
with the corpus. They stay in shards, and the words of the documents are
joined with them there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fixed, stored
from .bundles import pack, unpack
from .encoding import portions
from .joins import only_with
from .words import Words, mix

#: Share of a language's trusted documents that the threshold lets pass.
KEEP = 0.99
#: One in so many trusted documents sets thresholds and isn't trained on.
HELD_OUT = 5
#: Bytes of text whose words are looked up together.
PORTION = 8_000_000

_MODEL, _LOOKUP, _SPELT = 0, 1, 2
_SHARD_SCHEMA = ("cell bigint, kind int, pack binary, doc_id bigint, lang string, bits double, "
                 "size bigint")


def _framed(texts: list[str]) -> list[bytes]:
    """Texts with a line feed in front; :class:`Words` adds one behind each."""
    return [b"\n" + t.encode() for t in texts]


def _word_grams(words: Words) -> np.ndarray:
    """Each word as a number: 40 bits of the hash of the word and the byte that
    ends it, then the two bytes before it."""
    raw = np.frombuffer(words.data, np.uint8).astype(np.int64)
    before = np.where(words.starts > 1, raw[words.starts - 2], 10)  # a line feed opens all
    closed = mix(words.hashes * np.uint64(257) + raw[words.ends].astype(np.uint64))
    return ((closed >> np.uint64(24)).astype(np.int64) << 16) | (before << 8) | raw[
        words.starts - 1]


def _trigrams(data: bytes) -> np.ndarray:
    """Each byte and the two before it as one number, from the second byte on."""
    raw = np.frombuffer(b"\n" + data, np.uint8).astype(np.int32)
    return (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte trigrams, summed before they are shuffled.

    A word's gram isn't negative; trigram t stands as -1 - t.
    """
    bytes_seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _, texts in portions(batches, PORTION):
        words = Words(_framed(texts))
        grams = np.delete(_trigrams(words.data), words.text_starts[1:-1] - 1)
        more, n = np.unique(grams, return_counts=True)
        gram, at = np.unique(np.concatenate([bytes_seen[0], more]), return_inverse=True)
        bytes_seen = gram, np.bincount(at, np.concatenate([bytes_seen[1], n])).astype(np.int64)
        gram, n = np.unique(_word_grams(words), return_counts=True)
        yield pa.record_batch([pa.array(gram), pa.array(n.astype(np.int64))], ["gram", "n"])
    yield pa.record_batch([pa.array(-1 - bytes_seen[0]), pa.array(bytes_seen[1])], ["gram", "n"])


def count_grams(trusted: DataFrame) -> DataFrame:
    """How often each word and each byte trigram occurs in all trusted text."""
    return stored(trusted.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _counted, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "grams")


def _smoothed(counts: DataFrame, context: Column) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney: discounted share of each gram and its context's rest.

    ``counts`` has gram and n. Grams seen once, twice and more often lose
    discounts that follow from how many grams were seen one to four times.
    What a context loses goes to the next lower order (``rest``). Returns the
    grams and the contexts, of which there are at most 256^2.
    """
    seen = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in range(1, 5)])
    n = [float(x) for x in seen.first()]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    # At least 0.1, so that no context denies what it hasn't seen.
    cut = [min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else 0.5 * k
           for k in (1, 2, 3)]
    discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    kept = counts.withColumn("context", context).withColumn("cut", F.least(discount, "n"))
    contexts = fixed(kept.groupBy("context").agg(F.sum("n").alias("total"),
                                                 F.sum("cut").alias("lost"))
                     .select("context", "total", (F.col("lost") / F.col("total")).alias("rest")))
    return kept.join(F.broadcast(contexts), "context").withColumn(
        "share", (F.col("n") - F.col("cut")) / F.col("total")), contexts


def train_bytes(counts: DataFrame) -> np.ndarray:
    """Log2 probability of each byte after two others, for all 256^3 trigrams.

    The lower orders use continuation counts: in how many contexts a gram was
    seen. Only the discounted shares, one row for each trigram at most, reach
    the driver.
    """
    three = fixed(counts.where("gram < 0").select((-1 - F.col("gram")).alias("gram"), "n"))
    two = fixed(three.groupBy((F.col("gram") % 65536).alias("gram")).agg(
        F.count(F.lit(1)).alias("n")))
    one = two.groupBy((F.col("gram") % 256).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    chance = np.full(256, 1 / 256)
    for order, counts in enumerate((one, two, three), 1):
        grams, _ = _smoothed(counts, F.expr("gram div 256") if order > 1 else F.lit(0))
        rows = grams.select("gram", "context", "share", "rest").toPandas()
        share = np.zeros(256 ** order, np.float32)
        rest = np.ones(256 ** (order - 1), np.float32)  # an unseen context leaves all
        share[rows["gram"]] = rows["share"]
        rest[rows["context"]] = rows["rest"]
        lower = np.tile(chance.reshape(-1, 256), (256 if order > 1 else 1, 1))
        chance = (share.reshape(-1, 256) + rest[:, None] * lower).astype(np.float32).ravel()
    return np.log2(chance, out=chance).astype(np.float16)


def train_words(counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The discounted share of each word after the two bytes before it.

    Also returns the log2 of what each of the 256^2 contexts leaves to spelling.
    """
    grams, contexts = _smoothed(counts.where("gram >= 0"), F.col("gram") % 65536)
    left = np.zeros(65536)
    rows = contexts.toPandas()
    left[rows["context"].to_numpy(np.int64)] = np.log2(rows["rest"].to_numpy(np.float64))
    return grams.select("gram", F.col("share").cast("float").alias("share")), left


def _shards(grams: int) -> int:
    """Shards for a table of grams: more tasks as it grows, and none over 20 million grams.

    A document meets each shard once, so their number grows with the square
    root while shards fit into memory.
    """
    return max(1, math.ceil(math.sqrt(grams / 50_000)), math.ceil(grams / 20_000_000))


def _sharded_model(cells: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, share = batch.column("gram").to_numpy(), batch.column("share").to_numpy()
            cell = (gram >> 16) % cells
            for c in np.unique(cell).tolist():
                mine = np.flatnonzero(cell == c)
                mine = mine[np.argsort(gram[mine])]
                yield _shard_rows(c, _MODEL, pack(np.diff(gram[mine], prepend=0),
                                                  share[mine].view(np.int32)))
    return cut


def _shard_rows(cell: int, kind: int, data: bytes) -> pa.RecordBatch:
    nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.float64(), pa.int64())]
    return pa.record_batch([pa.array([cell], pa.int64()), pa.array([kind], pa.int32()),
                            pa.array([data], pa.binary()), *nothing],
                           ["cell", "kind", "pack", "doc_id", "lang", "bits", "size"])


def _lookups(shared, left: np.ndarray, cells: int):
    """Spell every text, and ask each shard for the shares of its words."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, PORTION):
            words, count = Words(_framed(texts)), len(texts)
            grams, starts = _word_grams(words), words.text_starts
            sums = np.concatenate([[0.0], np.cumsum(shared.value[_trigrams(words.data)],
                                                    dtype=np.float64)])
            unseen = left[grams & 65535]
            bits = sums[starts[1:] - 1] - sums[starts[:-1]] + np.bincount(words.text, unseen, count)
            sizes = np.diff(starts) - 1  # with the line feed that ends a text
            empty = np.array([not t for t in texts])
            yield pa.record_batch(
                [pa.array(np.arange(count) % cells), pa.array(np.full(count, _SPELT, np.int32)),
                 pa.nulls(count, pa.binary()), batch.column("doc_id"), batch.column("lang"),
                 pa.array(np.where(empty, 0.0, bits)), pa.array(np.where(empty, 0, sizes))],
                ["cell", "kind", "pack", "doc_id", "lang", "bits", "size"])
            # Bits to spell a word that the model doesn't know, in 256ths.
            spelling = np.rint(256 * (sums[words.ends] - sums[words.starts - 1] + unseen))
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            known = np.array(batch.column("doc_id").is_valid())
            cell = (grams >> 16) % cells
            for c in np.unique(cell).tolist():
                mine = np.flatnonzero(cell == c)
                mine = mine[np.argsort(grams[mine], kind="stable")]  # texts stay in order
                gram, first, n = np.unique(grams[mine], return_index=True, return_counts=True)
                text = words.text[mine]
                step = np.diff(text, prepend=0)
                step[first] = text[first]
                yield _shard_rows(c, _LOOKUP, pack(
                    np.diff(gram, prepend=0), n, -spelling[mine[first]], step,
                    np.diff(ids, prepend=0), known))
    return ask


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lookups with their shard; its grams come first, then one lookup at a time."""
    names = ["doc_id", "lang", "bits", "size"]
    shard, parts, grams, shares = None, [], np.zeros(0, np.int64), np.zeros(0, np.float32)
    for batch in batches:
        kinds = batch.column("kind").to_numpy()
        yield batch.take(pa.array(np.flatnonzero(kinds == _SPELT))).select(names)
        for at in np.flatnonzero(kinds != _SPELT).tolist():
            columns = unpack(batch.column("pack")[at].as_py())
            if batch.column("cell")[at].as_py() != shard:
                shard, parts = batch.column("cell")[at].as_py(), []
                grams, shares = np.zeros(0, np.int64), np.zeros(0, np.float32)
            if kinds[at] == _MODEL:
                parts.append((np.cumsum(columns[0]), columns[1].astype(np.int32).view(np.float32)))
                continue
            if parts:
                grams, shares = (np.concatenate(c) for c in zip(*parts))
                order, parts = np.argsort(grams), []
                grams, shares = grams[order], shares[order]
            if not len(grams):
                continue
            gram, n, spelling, step, ids, known = columns
            gram, ids = np.cumsum(gram), np.cumsum(ids)
            place = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            share = np.where(grams[place] == gram, shares[place], 0).astype(np.float64)
            gain = np.zeros(len(gram))  # bits that knowing a word saves over spelling it
            seen, spelt = share > 0, -spelling / 256
            gain[seen] = np.log2(share[seen] + 2.0 ** spelt[seen]) - spelt[seen]
            total = np.cumsum(step)
            first = np.cumsum(n) - n
            text = total - np.repeat(total[first] - step[first], n)
            bits = np.bincount(text, np.repeat(gain, n), len(ids))
            some = np.flatnonzero(bits)
            yield pa.record_batch(
                [pa.array(ids[some], mask=known[some] == 0), pa.nulls(len(some), pa.string()),
                 pa.array(bits[some]), pa.array(np.zeros(len(some), np.int64))], names)


def perplexities(docs: DataFrame, model: np.ndarray, words: DataFrame,
                 left: np.ndarray) -> DataFrame:
    """Perplexity per byte of each whole text; null for an empty one.

    Rows that share a doc_id, null included, are scored as one document.
    """
    cells = _shards(words.count())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    asked = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"),
                        F.col("text").cast("string")).mapInArrow(
        _lookups(shared, left, cells), _SHARD_SCHEMA)
    answers = words.mapInArrow(_sharded_model(cells), _SHARD_SCHEMA).unionByName(asked) \
        .repartitionById(cells, F.col("cell").cast("int")).sortWithinPartitions("cell", "kind") \
        .mapInArrow(_answered, "doc_id bigint, lang string, bits double, size bigint")
    mean = F.try_divide(F.sum("bits"), F.sum("size"))
    return answers.groupBy("doc_id").agg(F.min("lang").alias("lang"),
                                         F.pow(F.lit(2.0), -mean).alias("perplexity"))


def classify(docs: DataFrame, trusted_ids: DataFrame, keep: float = KEEP) -> DataFrame:
    """Keep documents that read like the trusted ones of their language.

    ``trusted_ids`` holds the doc_ids of trusted documents. One in
    :data:`HELD_OUT` of them isn't trained on. A language's threshold is the
    ``keep`` quantile of the perplexity of those; a language without any takes
    the quantile over all. Returns doc_id, lang, perplexity, threshold and
    kept, one row for each doc_id. An empty or null text isn't kept. Without
    such trusted text there is no threshold, and all other documents are kept.
    """
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    counts = count_grams(only_with(docs.select("doc_id", "text"), ids.where(~held_out), "doc_id"))
    scores = fixed(perplexities(docs, train_bytes(counts), *train_words(counts)))
    judges = scores.join(ids.where(held_out), "doc_id", "left_semi")
    quantile = F.percentile_approx("perplexity", keep, 10_000)
    by_language = judges.groupBy("lang").agg(quantile.alias("own"))
    overall = judges.agg(quantile.alias("all"))
    near = scores.join(by_language, scores["lang"].eqNullSafe(by_language["lang"]), "left").drop(
        by_language["lang"]).crossJoin(F.broadcast(overall))  # one row
    limit = F.coalesce("own", "all")
    return near.select("doc_id", "lang", "perplexity", limit.alias("threshold"),
                       (F.col("perplexity").isNotNull()
                        & F.coalesce(F.col("perplexity") <= limit, F.lit(True))).alias("kept"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classify a folder's documents, trusting those labelled as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return classify(docs, labels.where("quality = 1"))
