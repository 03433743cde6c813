"""SentencePiece encoding and decoding by a single Viterbi pass over an automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .encoding import portions, tokenizer_file

PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Chunks a worker remembers before it starts afresh.
MAX_CHUNKS = 400_000

_models: dict[str, "PieceModel"] = {}


class PieceModel:
    """Cuts text into the pieces of a model file with the highest total score.

    An Aho-Corasick automaton reads the text once. At each character its
    output links name every piece that ends there, and each of them relaxes
    the best score of that position. A character that no piece covers scores
    10 below the worst piece and is written as its UTF-8 bytes if the model
    has byte pieces, otherwise as the unknown id. This is the segmentation of
    unigram models. For a model trained by merges the result is the best-scored
    cut into its pieces, which decodes to the same text but need not be the
    cut that replaying the merges gives.
    """

    def __init__(self, path: str):
        self.processor = model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.unknown = model.unk_id()
        self.automaton = ahocorasick.Automaton()
        self.bytes_of, self.byte_ids = [b""] * n, [self.unknown] * 256
        splits, worst = True, 0.0
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes_of[i], self.byte_ids[value] = bytes([value]), i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                score = model.get_score(i)
                self.automaton.add_word(piece, (i, len(piece), score))
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                worst = min(worst, score)
                splits &= not re.search(f"[^{SPACE}]{SPACE}", piece)
        self.automaton.make_automaton()
        self.unknown_score = worst - 10
        # No piece runs into the next word, so words are cut on their own.
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if splits else "(?s).+")
        self.known: dict[str, bytes] = {}
        self.prefix = model.normalize("a").startswith(SPACE)

    def best_cut(self, chunk: str) -> list[int]:
        """The ids of one chunk of normalised text."""
        best, back = [0.0], [(0, -1)]
        for end, (i, length, score) in self.automaton.iter(chunk):
            while len(best) < end + 2:
                best.append(best[-1] + self.unknown_score)
                back.append((1, -1))
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, (length, i)
        back += [(1, -1)] * (len(chunk) + 1 - len(back))
        ids, at = [], len(chunk)
        while at:
            length, i = back[at]
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
            at -= length
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each whole text."""
        if len(self.known) > MAX_CHUNKS:
            self.known.clear()
        out, known = [], self.known
        for text in texts:
            chunks = self.chunks.findall(self.processor.normalize(text)) if text else []
            for c in set(chunks).difference(known):
                known[c] = np.array(self.best_cut(c), "<i4").tobytes()
            out.append(np.frombuffer(b"".join([known[c] for c in chunks]), "<i4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts first."""
        data = b"".join([self.bytes_of[i] for i in ids.tolist()])
        return data[self.prefix and data[:1] == b" ":].decode("utf-8", "replace")


def piece_model(path: str) -> PieceModel:
    """The worker process's model of a file, loaded once."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text: doc_id, ids, n_pieces and exact.

    ``exact`` says whether the ids decode to the text itself. It is false only
    where the model's own normalisation changes a text, as with a literal
    U+2581. A null or empty text has no ids.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch, texts in portions(batches):
            ids = model.encode(texts)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                 pa.array(np.diff(ends)), pa.array([model.decode(x) == t
                                                    for x, t in zip(ids, texts)])],
                ["doc_id", "ids", "n_pieces", "exact"])

    text = F.col("text").cast("string").alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        encoded, "doc_id bigint, ids array<int>, n_pieces int, exact boolean")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """Turn doc_id and ids back into doc_id and text; null ids give an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            texts = [model.decode(np.array(x or [], np.int64))
                     for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())],
                                  ["doc_id", "text"])
    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(
        decoded, "doc_id bigint, text string")


def piece_encoded_corpus(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The piece ids of every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_pieces(docs, path or tokenizer_file(name=PIECE_FILE))
