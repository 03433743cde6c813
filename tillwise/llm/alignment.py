"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so aligning them is a merge of two
sorted lists of token ends. The merge is cut into pieces of equal work where
its path crosses evenly spaced diagonals. How often two tokens meet across the
corpus is counted afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..session import fixed, stored
from .encoding import MAX_WORDS, portions, tokenizer_file
from .pieces import PIECE_FILE, SPACE

#: Token ends that one piece of a merge takes.
PIECE_WORK = 1 << 16
#: The most frequent token pairs, whose counts are broadcast (12 MB of numbers).
COMMON_PAIRS = 500_000

#: Unknown words that are encoded as one string.
WORDS_AT_ONCE = 200

# Neither tokenizer has a token that runs over such a place.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")

_pairs: dict[tuple[str, str], "TokenizerPair"] = {}


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B) for the same texts.

    Both encode a text with one space before it. Strings of special tokens are
    ordinary text. Words are encoded once and remembered.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        self.size_a = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, i in self.a.get_vocab().items():  # one character stands for each byte
            self.size_a[i] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i)
                        else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.size_b = np.array([len(p) for p in self.bytes_b])
        self.lone_space = self.b.piece_to_id(SPACE)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    @staticmethod
    def _keys(text: str) -> list[str]:
        """Cut a space and the text into chunks that encode alone as they do together.

        A key is a word after one space, a chunk that begins with a line feed,
        or, in texts with other white space, a zero character and the chunk.
        """
        words = text.split()
        if (words and len(text) - sum(map(len, words)) == len(words) - 1
                and not text[0].isspace() and not text[-1].isspace() and "\0" not in text):
            return text.replace("\n", " \n").split(" ")
        return ["\0" + c for c in _CUT.split(" " + text)]

    def _learn(self, keys: list[str]) -> None:
        chunks = [k[1:] if k[0] == "\0" else k if k[0] == "\n" else " " + k for k in keys]
        # The model puts a space first; a chunk that has none drops it again.
        ids_b = self.b.encode([c[c[0] == " ":] for c in chunks], num_threads=1)
        for n, chunk in enumerate(chunks):
            if chunk == " ":
                ids_b[n] = [self.lone_space]
            elif chunk[0] != " " and ids_b[n][:1] == [self.lone_space]:
                del ids_b[n][0]
        # Chunks that don't end in white space encode together as they do alone.
        runs, together = [], []
        for n, chunk in enumerate(chunks):
            if not together or len(together) == WORDS_AT_ONCE or chunks[n - 1][-1].isspace():
                runs.append(together := [])
            together.append(chunk)
        ids_a = np.fromiter(chain.from_iterable(e.ids for e in self.a.encode_batch_fast(
            ["".join(run) for run in runs], add_special_tokens=False)), "<u4")
        data = [c.encode() for c in chunks]
        ends, reached = np.cumsum([len(d) for d in data]), np.cumsum(self.size_a[ids_a])
        cuts = (4 * np.append(0, np.searchsorted(reached, ends) + 1)).tolist()
        all_a = ids_a.tobytes()
        for n, (key, b) in enumerate(zip(keys, ids_b)):
            same = b"".join([self.bytes_b[i] for i in b]) == data[n]
            self.known[key] = (all_a[cuts[n]:cuts[n + 1]], array("I", b).tobytes()) if same else None

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The A ids and B ids of each text, as little-endian unsigned 32-bit numbers.

        Both are empty where the text is, or where a tokenizer changes it.
        """
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        keyed = [self._keys(t) if t else [] for t in texts]
        new = set().union(*keyed).difference(self.known)
        if new:
            self._learn(list(new))
        known, out_a, out_b = self.known, [], []
        for keys in keyed:
            ids = [known[k] for k in keys]
            whole = None not in ids
            out_a.append(b"".join([x[0] for x in ids]) if whole else b"")
            out_b.append(b"".join([x[1] for x in ids]) if whole else b"")
        return out_a, out_b


def merge_path(ends_a: np.ndarray, ends_b: np.ndarray, work: int = PIECE_WORK) -> np.ndarray:
    """Where the merge of two sorted lists crosses every ``work``-th diagonal.

    Returns rows (elements of A, elements of B) taken by then, from (0, 0) to
    all. Of equal elements, that of A comes first. Each crossing is found by a
    binary search of its own, so the pieces between them are independent.
    """
    n_a, n_b = len(ends_a), len(ends_b)
    diagonal = np.append(np.arange(0, n_a + n_b, work), n_a + n_b)
    low, high = np.maximum(diagonal - n_b, 0), np.minimum(diagonal, n_a)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = diagonal - middle - 1
        first = open_.copy()  # whether the middle element of A is taken before the diagonal
        first[open_] = ends_a[middle[open_]] <= ends_b[other[open_]]
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return np.stack([low, diagonal - low], 1)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray,
             work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two token sequences over the same bytes by their token ends.

    Returns the A and B positions of every overlapping pair, in order, and the
    positions of the last A and last B token of every group, a group being
    what lies between ends that both have.
    """
    out: list[list[np.ndarray]] = [[], [], [], []]
    path = merge_path(ends_a, ends_b, work)
    for (a0, b0), (a1, b1) in zip(path[:-1].tolist(), path[1:].tolist()):
        a, b = ends_a[a0:a1], ends_b[b0:b1]
        b_at = np.searchsorted(b, a)  # the B token that covers the last byte of each A token
        a_at = np.searchsorted(a, b)
        # An end of B that A has too closes the same overlap, so it emits none of its own.
        tied = np.zeros(len(b), bool)
        inside = a_at < len(a)
        tied[inside] = a[a_at[inside]] == b[inside]
        last_a = a0 + a_at
        if len(b) and a0 and ends_a[a0 - 1] == b[0]:  # the piece before ended between the two
            tied[0], last_a[0] = True, a0 - 1
        order = np.argsort(np.concatenate([np.arange(len(a)) + b_at,
                                           np.flatnonzero(~tied) + a_at[~tied]]), kind="stable")
        out[0].append(np.concatenate([np.arange(a0, a1), a0 + a_at[~tied]])[order])
        out[1].append(np.concatenate([b0 + b_at, b0 + np.flatnonzero(~tied)])[order])
        out[2].append(last_a[tied])
        out[3].append(b0 + np.flatnonzero(tied))
    return tuple(np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in out)


def _written(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Every id as decimal text with what follows it, group by group, A before B."""
    out = np.zeros(len(a) + len(b), f"S{len(str(max(a.max(), b.max()))) + 1}")
    for ids, last, marks, shift in ((a, last_a, (b",", b"|"), np.append(0, last_b + 1)),
                                    (b, last_b, (b",", b";"), last_a + 1)):
        closes = np.zeros(len(ids), np.int64)
        closes[last] = 1
        group = np.cumsum(closes) - closes
        distinct, place = np.unique(2 * ids.astype(np.int64) + closes, return_inverse=True)
        texts = np.array([b"%d%b" % (x >> 1, marks[x & 1]) for x in distinct.tolist()])
        out[np.arange(len(ids)) + shift[group]] = texts[place]
    return out


def align_tokens(docs: DataFrame, path_a: str | None = None,
                 path_b: str | None = None) -> DataFrame:
    """Align the tokens of every whole text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    pairs), groups (``a1,a2|b1;a3|b2,b3``: A and B ids between common ends),
    pairs (the distinct pairs of ids that overlap, as A id * 2^32 + B id) and
    times (how often each does). A null or empty text has no tokens, nor has
    one whose tokens don't join to a space and the text; its numbers are 0
    and groups is "". Rows without a doc_id are aligned like any other.
    """
    path_a, path_b = path_a or tokenizer_file(), path_b or tokenizer_file(name=PIECE_FILE)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path_a, path_b) not in _pairs:
            _pairs[path_a, path_b] = TokenizerPair(path_a, path_b)
        tokenizers = _pairs[path_a, path_b]
        for batch, texts in portions(batches):
            ids_a, ids_b = tokenizers.encode(texts)
            start_a, start_b = (np.cumsum([0, *map(len, x)]) // 4 for x in (ids_a, ids_b))
            a, b = (np.frombuffer(b"".join(x), "<u4") for x in (ids_a, ids_b))
            link_a, link_b, last_a, last_b = overlaps(
                np.cumsum(tokenizers.size_a[a]), np.cumsum(tokenizers.size_b[b]))
            n_links = np.diff(np.searchsorted(link_a, start_a))
            n_groups = np.diff(np.searchsorted(last_a, start_a))
            written = _written(a, b, last_a, last_b) if len(a) else np.zeros(0, "S1")
            cuts = (start_a + start_b).tolist()
            groups = [written[x:y].tobytes().replace(b"\0", b"")[:-1].decode()
                      for x, y in zip(cuts, cuts[1:])]
            # Count each pair once for a document: sort pairs inside documents.
            row = np.repeat(np.arange(len(texts)), n_links)
            pair = a[link_a].astype(np.int64) << 32 | b[link_b]
            order = np.lexsort((pair, row))
            row, pair = row[order], pair[order]
            new = np.flatnonzero(np.concatenate(
                [[True], (np.diff(row) != 0) | (np.diff(pair) != 0)])[:len(pair)])
            offsets = np.searchsorted(row[new], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), *[pa.array(x) for x in (
                    np.diff(start_a), np.diff(start_b), n_groups, n_links)], pa.array(groups),
                 pa.ListArray.from_arrays(offsets, pair[new]),
                 pa.ListArray.from_arrays(offsets, np.diff(np.append(new, len(pair))))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        aligned, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                 "groups string, pairs array<bigint>, times array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair: pair, n_docs, and best.

    ``best`` says whether no other pair of the same A id is in more documents.
    """
    counts = fixed(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                   .agg(F.count(F.lit(1)).alias("n_docs")))
    a = F.shiftright("pair", 32)
    # One row for each A id, so the vocabulary bounds what is broadcast.
    most = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("most"))
    return fixed(counts.join(F.broadcast(most), a == F.col("a")).select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Replace pairs and times by n_best and count_sum.

    Over all overlapping pairs of tokens of a document, n_best counts those
    whose ids meet in more documents than the A id and any other B id do (or
    in as many), and count_sum adds up the documents of each.
    """
    # Stored with its row numbers, which hold for both readings.
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment")
    counts = pair_counts(rows)
    common = F.broadcast(counts.orderBy(F.desc("n_docs"), "pair").limit(COMMON_PAIRS))
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    # Most pairs of a document are common ones and are counted where they lie.
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts, "pair")
    found = links.join(common, "pair").unionByName(rare).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return rows.drop("pairs", "times").join(found, "_row", "left").drop("_row").fillna(
        0, ["n_best", "count_sum"])


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens align in each document of a folder."""
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
