"""Removal of word passages that an earlier document already has.

Every run of 13 words is a window. Consecutive windows whose smallest word
pair is the same travel as one string to the bucket of that pair, where all
windows with equal words meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bundles import by_cell, unbundle, versioned, with_ranges
from .encoding import portions
from .words import Words, smallest

WINDOW = 13
PAIR = 2
#: Documents that one bucket's strings come from, on average.
CELL_DOCS = 1000


def _travelling(batches: Iterator[pa.RecordBatch]) -> Iterator[
        tuple[np.ndarray, np.ndarray, list[bytes | None]]]:
    """Runs of windows that share their smallest word pair: that pair, numbers and strings.

    When documents that lie together hold the same string, only the smallest
    doc_id sends it; the others are marked as repeated on the spot (a null
    string). So a passage that many documents share does not flood its bucket.
    """
    for batch, texts in portions(batches, 1_000_000):
        words = Words([t.encode() for t in texts])
        if len(words.starts) < WINDOW:
            continue
        pairs, _ = words.grams(PAIR)
        key = smallest(pairs, WINDOW - PAIR + 1).astype(np.int64)
        whole = np.flatnonzero(words.text[:len(key)] == words.text[WINDOW - 1:])
        if not len(whole):
            continue
        key, text = key[whole], words.text[whole]
        new = np.flatnonzero(np.concatenate(
            [[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])]))
        last = np.concatenate([new[1:], [len(key)]]) - 1
        begin, end = words.starts[whole[new]], words.ends[whole[last] + WINDOW - 1]
        row, key = text[new], key[new]
        doc_id, version = (batch.column(c).to_numpy()[row] for c in ("doc_id", "version"))
        strings: list[bytes | None] = [words.data[x:y]
                                       for x, y in zip(begin.tolist(), end.tolist())]
        docs, seen = doc_id.tolist(), {}
        for string, doc in zip(strings, docs):
            if seen.setdefault(string, doc) > doc:
                seen[string] = doc
        for k, (string, doc) in enumerate(zip(strings, docs)):
            if seen[string] < doc:
                strings[k], key[k] = None, doc
        yield key, np.stack([
            doc_id, version, whole[new] - words.first_words()[row], last - new + 1]), strings


def _repeated(frame: pd.DataFrame) -> pd.DataFrame:
    """Ranges of words whose windows also start in a smaller doc_id of the bucket."""
    numbers, strings = zip(*map(unbundle, frame["bundle"]))
    frame = pd.DataFrame(np.hstack(numbers).T, columns=["doc_id", "version", "word", "windows"])
    frame["string"] = [s for part in strings for s in part]
    known = frame["string"].isna()
    done, frame = frame[known], frame[~known]
    out = [pd.DataFrame({"doc_id": done["doc_id"], "version": done["version"],
                         "begin": done["word"], "end": done["word"] + done["windows"] + WINDOW - 1})]
    if len(frame):
        words = Words(frame["string"].tolist())
        grams, whole = words.grams(WINDOW)
        at = np.flatnonzero(whole)
        docs = frame["doc_id"].to_numpy()[words.text[at]]
        order = np.lexsort((docs, grams[at]))
        at, docs, grams = at[order], docs[order], grams[at[order]]
        new = np.concatenate([[True], grams[1:] != grams[:-1]])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        hit = docs > docs[first]
        at, first = at[hit], at[first[hit]]
        for k in range(WINDOW):  # equal word by word, not only in the hash of all
            same = words.hashes[at + k] == words.hashes[first + k]
            at, first = at[same], first[same]
        at.sort()
        row = words.text[at]
        new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row) != 0)])[:len(at)]
        new = np.flatnonzero(new)
        last = np.concatenate([new[1:], [len(at)]])[:len(new)] - 1
        rows = row[new]
        offset = frame["word"].to_numpy()[rows] - words.first_words()[rows]
        out.append(pd.DataFrame({
            "doc_id": frame["doc_id"].to_numpy()[rows], "version": frame["version"].to_numpy()[rows],
            "begin": at[new] + offset, "end": at[last] + offset + WINDOW}))
    return pd.concat(out)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word ranges to remove: doc_id, version (the text's hash), begin and end.

    A range covers windows whose words also start in a document with a smaller
    doc_id. Documents without a doc_id take no part.
    """
    cells = math.ceil(docs.count() / CELL_DOCS) + docs.sparkSession.sparkContext.defaultParallelism
    travelling = versioned(docs).where("doc_id is not null").mapInArrow(
        lambda batches: by_cell(_travelling(batches), cells), "cell bigint, bundle binary")
    return travelling.groupBy("cell").applyInPandas(
        _repeated, "doc_id bigint, version bigint, begin bigint, end bigint")


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for text, bounds in zip(texts, ranges):
        words = text.encode().split()
        kept = words
        if bounds is not None:
            gone = np.zeros(len(words), bool)
            for begin, end in np.reshape(bounds, (-1, 2)):
                gone[begin:end] = True
            kept = [w for w, g in zip(words, gone.tolist()) if not g]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])


def cut_repeated_passages(docs: DataFrame, column: str = "kept") -> DataFrame:
    """Add ``column``: each document without the words that repeated windows cover.

    It holds n_words, n_removed and text (the kept words joined by one
    space). All windows are judged on the input. A null text has no words; a
    document without a doc_id keeps all of its words. Other columns pass
    unchanged; one of that name is replaced.
    """
    cut = F.pandas_udf(_cut, "n_words bigint, n_removed bigint, text string")
    return with_ranges(docs, repeated_passages(docs), cut, column)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages removed; n_chars follows the new text."""
    name = "_cut" + "_" * max(map(len, docs.columns))  # a name that no column has
    cut = cut_repeated_passages(docs, name)
    text = F.when(F.col(f"{name}.n_removed") > 0, F.col(f"{name}.text")).otherwise(F.col("text"))
    changed = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(*docs.columns)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of each document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))
