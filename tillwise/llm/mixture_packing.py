"""Packing documents into sequences that all hold the same mixture of sources.

The documents of each source form a queue of tokens. Every window earns each
queue credit in proportion to its target share, and the queues take turns in
spending it (deficit round-robin). What a queue has not spent, or has
overspent to finish a document, is carried to the next window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import fixed, stored
from .encoding import portions, tokenizer_file

WORD_BPE_FILE = "word_bpe_49k.json"
WINDOW_TOKENS = 4096
#: Tokens that one task packs.
SEGMENT_TOKENS = 256 * WINDOW_TOKENS
#: A document is not cut into fewer tokens than this, except where a sequence ends.
LEAST_PIECE = 128
#: Entries a worker remembers before it starts afresh (about 200 MB).
MAX_WORDS = 1_000_000
#: Unknown words that are encoded as one string.
WORDS_AT_ONCE = 200
#: Rows that say how full a queue was in each task, up to which they are broadcast.
MAX_STARTS = 200_000
#: Sources with less than one part in this many of all text share a queue.
MAX_QUEUES = 1000

_encoders: dict[str, "SpacedEncoder"] = {}


class SpacedEncoder:
    """Encodes texts for a tokenizer that drops white space, remembering words.

    The tokenizer ignores case and marks the last token of every run of letters.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.closes[i] = token.endswith("</w>")
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        """Encode new words; plain ones many at a time, and without their last sign."""
        stems = {}
        for w in words:
            stem = w[:-1] if w[-1] in ".," else w
            if stem.isalpha():
                stems[w] = stem.lower() if stem.isascii() else stem
        plain = list(set(stems.values()).difference(self.known))
        others = [".", ",", *[w for w in words if w not in stems]]
        runs = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        for run, e in zip(runs, self.tokenizer.encode_batch_fast(
                [" ".join(run) for run in runs], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            cuts = (4 * np.append(0, np.flatnonzero(self.closes[ids]) + 1)).tolist()
            if len(cuts) != len(run) + 1:  # letters to Python that aren't to the tokenizer
                others += run
                continue
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(run, cuts, cuts[1:]))
        for word, e in zip(others, self.tokenizer.encode_batch_fast(
                others, add_special_tokens=False)):
            self.known[word] = np.array(e.ids, "<u4").tobytes()
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > MAX_WORDS:
            self.known = {"": b""}
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        known = self.known
        return [b"".join([known[w] for w in ws]) for ws in words]


def queued_tokens(docs: DataFrame, tokenizer: str, end_id: int, by: str,
                  queues: dict[str | None, int]) -> DataFrame:
    """Encode every whole text and put it in the queue of its source.

    Returns part (the task), doc_id, queue, place (tokens of the same task that
    are before it in the queue) and ids, which end with ``end_id``. Sources
    that ``queues`` doesn't name go to queue 0.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = SpacedEncoder(tokenizer)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        filled: dict[int, int] = {}
        for batch, texts in portions(batches):
            ids = [x + end for x in _encoders[tokenizer].encode(texts)]
            queue = [queues.get(s, 0) for s in batch.column("source").to_pylist()]
            place = []
            for q, x in zip(queue, ids):
                place.append(filled.get(q, 0))
                filled[q] = place[-1] + len(x) // 4
            yield pa.record_batch(
                [pa.array([part] * len(ids), pa.int32()), batch.column("doc_id"),
                 pa.array(queue, pa.int32()), pa.array(place, pa.int64()),
                 pa.array(ids, pa.binary())], ["part", "doc_id", "queue", "place", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                       F.col(by).cast("string").alias("source")).mapInArrow(
        encoded, "part int, doc_id bigint, queue int, place bigint, ids binary")


def phases(totals: list[int], weights: list[int]) -> list[list[tuple[int, int]]]:
    """How far each queue is emptied while the same queues have tokens.

    A phase lists (tokens before it, tokens in it) for each queue. They give
    tokens in proportion to their weights until one is empty; the others then
    share its part. Queues without weight come last.
    """
    done, out = [0] * len(totals), []
    while done != totals:
        left = [t - d for t, d in zip(totals, done)]
        weight = [w if n else 0 for w, n in zip(weights, left)]
        weight = weight if any(weight) else left
        first = min((q for q, w in enumerate(weight) if w), key=lambda q: left[q] / weight[q])
        takes = [min(n, left[first] * w // weight[first]) for n, w in zip(left, weight)]
        out.append(list(zip(done, takes)))
        done = [d + t for d, t in zip(done, takes)]
    return out


def _power_of_two(n: int) -> int:
    """The greatest power of two up to ``n``."""
    return 1 << n.bit_length() - 1


def sequence_at(place: int, total: int, window: int) -> tuple[int, int, int]:
    """Number, first and last place of the sequence that holds a token of the corpus.

    What is left after the last full window makes sequences whose lengths are
    powers of two, so that none needs padding.
    """
    number = place // window
    begin, size = number * window, window
    if begin + window > total:
        size = _power_of_two(total - begin)
        while place >= begin + size:
            number, begin = number + 1, begin + size
            size = _power_of_two(total - begin)
    return number, begin, begin + size


class Segment:
    """The part of a phase that one task packs: which tokens of each queue it takes."""

    def __init__(self, phase: list[tuple[int, int]], first: int, number: int, tokens: int):
        self.takes = [take for _, take in phase]
        self.total = sum(self.takes)
        goal = min(number * tokens, self.total)
        #: Tokens that each queue has given to the phase before this segment.
        self.given = [goal * take // self.total for take in self.takes]
        self.place = first + sum(self.given)


def deal(queues: dict[int, list[int]], segment: Segment, total: int,
         window: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Fill a segment's windows by deficit round-robin.

    ``queues`` holds the lengths of each queue's documents, in order. Yields
    (queue, document, start, length, sequence, offset) for every piece.
    """
    place, stop = segment.place, segment.place + sum(map(sum, queues.values()))
    share = {q: segment.takes[q] / segment.total for q in queues}
    # What the segments before this one owe each queue.
    deficit = {q: sum(segment.given) * share[q] - segment.given[q] for q in queues}
    head = {q: [0, 0] for q in queues}  # the document that is next, and what is gone of it
    turn = sorted(queues)
    while place < stop:
        number, begin, end = sequence_at(place, total, window)
        end = min(end, stop)
        for q in turn:
            deficit[q] += (end - place) * share[q]
        while place < end:
            turn = [q for q in turn if head[q][0] < len(queues[q])]
            # A queue with little credit waits, unless all have little.
            least = min(LEAST_PIECE, max(deficit[q] for q in turn))
            for q in list(turn):
                while deficit[q] >= least and place < end and head[q][0] < len(queues[q]):
                    doc, gone = head[q]
                    left = queues[q][doc] - gone
                    n = max(int(deficit[q]), LEAST_PIECE)
                    n = min(left if left < n + LEAST_PIECE else n, end - place)
                    yield q, doc, gone, n, number, place - begin
                    place += n
                    deficit[q] -= n
                    head[q] = [doc, gone + n] if n < left else [doc + 1, 0]
                if place == end:
                    break
                turn.append(turn.pop(0))  # the next window begins with the queue after it


def _to_segments(plan: list[list[tuple[int, int]]], tokens: int):
    """Cut each document where the segments that hold its tokens end."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [sum(take for _, take in phase) for phase in plan]
        for batch in batches:
            rows = []
            for doc_id, q, place, ids in zip(*[batch.column(c).to_pylist() for c in (
                    "doc_id", "queue", "place", "ids")]):
                n, at = len(ids) // 4, 0
                while at < n:
                    p = next(p for p, phase in enumerate(plan)
                             if place + at < phase[q][0] + phase[q][1])
                    before, take = plan[p][q]
                    # The last segment that begins at or before this token of the queue.
                    number = ((place + at - before + 1) * totals[p] - 1) // (tokens * take)
                    end = min((number + 1) * tokens, totals[p]) * take // totals[p]
                    end = min(n, before + end - place)
                    rows.append((p, number, q, place + at, doc_id, at, n, ids[4 * at:4 * end]))
                    at = end
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                pa.int64(), pa.binary()))], ["phase", "segment", "queue", "place", "doc_id",
                                             "start", "doc_tokens", "ids"])
    return cut


def _pack_segment(plan: list[list[tuple[int, int]]], tokens: int, window: int):
    firsts = np.cumsum([0, *[sum(take for _, take in phase) for phase in plan]]).tolist()

    def packed(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        phase, number = (k.as_py() for k in key)
        rows = rows.sort_by([("queue", "ascending"), ("place", "ascending")])
        queue, doc_id, start, doc_tokens, ids = (rows.column(c).to_pylist() for c in (
            "queue", "doc_id", "start", "doc_tokens", "ids"))
        lengths: dict[int, list[int]] = {}
        first_row: dict[int, int] = {}
        for i, q in enumerate(queue):
            first_row.setdefault(q, i)
            lengths.setdefault(q, []).append(len(ids[i]) // 4)
        out = []
        for q, doc, gone, n, sequence, offset in deal(
                lengths, Segment(plan[phase], firsts[phase], number, tokens), firsts[-1], window):
            i = first_row[q] + doc
            out.append((doc_id[i], start[i] + gone, n, doc_tokens[i], sequence, offset,
                        ids[i][4 * gone:4 * (gone + n)]))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), [pa.int64()] * 6 + [pa.binary()])],
                        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return packed


def pack_mixture(docs: DataFrame, targets: dict[str, float] | None = None, by: str = "source",
                 tokenizer: str | None = None, end_id: int = 2,
                 window: int = WINDOW_TOKENS, segment: int = SEGMENT_TOKENS) -> DataFrame:
    """Pack all documents into windows that each hold the target mixture.

    ``targets`` gives the share of tokens that a source should have; the
    sources it doesn't name share the rest. Without it, every window has the
    mixture of the whole corpus. When a source runs out, the others keep their
    proportions. Every whole text is encoded and ends with ``end_id``; a null
    one counts as empty, and a null source as a source. Every row is packed,
    repeated ones and those without a doc_id too. A task packs about ``segment``
    tokens.

    Returns a row for each piece: doc_id, start (tokens of the document before
    it), length, doc_tokens, sequence_id, offset and ids (little-endian
    unsigned 32-bit numbers). Only the last window can be short; it is split
    into sequences whose lengths are powers of two.
    """
    if targets:
        queues: dict[str | None, int] = {s: n for n, s in enumerate(targets, 1)}
    else:
        size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1
        sizes = docs.groupBy(F.col(by).cast("string").alias("source")).agg(F.sum(size).alias("size"))
        least = (docs.agg(F.sum(size)).first()[0] or 0) / MAX_QUEUES
        queues = {r["source"]: n for n, r in enumerate(
            sizes.where(F.col("size") >= least).orderBy("source").collect(), 1)}
    tokens = stored(queued_tokens(docs, tokenizer or tokenizer_file(name=WORD_BPE_FILE), end_id,
                                  by, queues), "tokens")
    parts = fixed(tokens.groupBy("part", "queue").agg(
        (F.sum(F.octet_length("ids").cast("bigint")) / 4).cast("bigint").alias("n")))
    totals = [0] * (len(queues) + 1)
    for q, n in parts.groupBy("queue").agg(F.sum("n")).collect():  # a row for each queue
        totals[q] = n
    weights = totals
    if targets:
        weights = [round(1e9 * w) for w in (max(0.0, 1 - sum(targets.values())), *targets.values())]
    plan = phases(totals, weights)
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "queue", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    if parts.count() <= MAX_STARTS:  # otherwise the tokens are shuffled to meet them
        starts = F.broadcast(starts)
    placed = tokens.join(starts, ["part", "queue"]).withColumn("place", F.col("place") + F.col("n"))
    cut = placed.select("doc_id", "queue", "place", "ids").mapInArrow(
        _to_segments(plan, segment), "phase int, segment bigint, queue int, place bigint, doc_id bigint, "
                            "start bigint, doc_tokens bigint, ids binary")
    return cut.groupBy("phase", "segment").applyInArrow(
        _pack_segment(plan, segment, window), "doc_id bigint, start bigint, length bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def mixed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents of a folder lie in sequences of at most 4096 tokens.

    Each piece stands for its ids with their checksum; :func:`pack_mixture`
    returns the ids themselves.
    """
    return pack_mixture(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
