"""Removal of 200-byte strings that also start elsewhere, by suffix arrays.

Consecutive windows of 200 bytes whose smallest 32-byte run is at the same
place travel as one string to the cell of that run. There a suffix array over
the strings that share the run brings equal windows next to each other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bundles import by_cell, unbundle, versioned, with_ranges
from .encoding import portions
from .suffix_array import suffix_array
from .words import mix, smallest

WINDOW = 200
RUN = 32
#: Documents that one cell's strings come from, on average.
CELL_DOCS = 1000
#: Bits of a window's smallest value that hold its place; no text is longer.
_PLACE = 31


def _run_hashes(data: bytes) -> np.ndarray:
    """The hash of the 32 bytes from each position on."""
    h, reach = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while reach < RUN:
        h = mix(h[:-reach]) * np.uint64(0x9E3779B97F4A7C15) + h[reach:]
        reach *= 2
    return mix(h)


def _travelling(batches: Iterator[pa.RecordBatch]) -> Iterator[
        tuple[np.ndarray, np.ndarray, list[bytes | None]]]:
    for batch, texts in portions(batches):
        parts = [t.encode() for t in texts]
        data, sizes = b"".join(parts), np.array([len(p) for p in parts])
        if len(data) < WINDOW:
            continue
        starts = np.cumsum(sizes) - sizes
        hashes = _run_hashes(data)
        place = np.arange(len(hashes), dtype=np.uint64)
        low = smallest((hashes >> np.uint64(_PLACE) << np.uint64(_PLACE)) | place,
                       WINDOW - RUN + 1)
        text = np.repeat(np.arange(len(parts)), sizes)
        whole = np.flatnonzero(text[:len(low)] == text[WINDOW - 1:])
        if not len(whole):
            continue
        low, text = low[whole], text[whole]
        new = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1])
                                             | (text[1:] != text[:-1])]))
        last = np.concatenate([new[1:], [len(low)]]) - 1
        begin, end, row = whole[new], whole[last] + WINDOW, text[new]
        at = (low[new] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
        doc_id, version = (batch.column(c).to_numpy()[row] for c in ("doc_id", "version"))
        yield (hashes[at], np.stack([doc_id, version, begin - starts[row], at - begin,
                                     hashes[at].astype(np.int64)]),
               [data[a:b] for a, b in zip(begin.tolist(), end.tolist())])


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from their start on."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _longest_common(parts: list[bytes]) -> list[int]:
    """The longest start that each string shares with any other one."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    longest = [0] * len(parts)
    for i, j in zip(order, order[1:]):  # in sorted order, a neighbour shares most
        n = _common(parts[i], parts[j])
        longest[i], longest[j] = max(longest[i], n), max(longest[j], n)
    return longest


def _shared_parts(strings: list[tuple[bytes, int]]) -> list[tuple[int, int]]:
    """Where windows of each string can be that another string has too.

    Equal windows hold the run at the same place, so they lie within what two
    strings share to its left and to its right.
    """
    right = _longest_common([s[at:] for s, at in strings])
    left = _longest_common([s[:at][::-1] for s, at in strings])
    return [(at - before, at + after) for (_, at), before, after in zip(strings, left, right)]


def repeated_starts(strings: list[bytes]) -> list[set[int]]:
    """For each string, where windows start that occur more than once in all."""
    text: list[int] = []
    for k, s in enumerate(strings):  # a symbol of its own ends each string
        text += [b + len(strings) for b in s]
        text.append(k)
    sizes = np.array([len(s) + 1 for s in strings])
    firsts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(strings)), sizes)
    order = np.array(suffix_array(text))
    own, at = owner[order], order - firsts[owner[order]]
    long = at + WINDOW < sizes[own]
    found: list[set[int]] = [set() for _ in strings]
    before, held = b"", (0, 0)
    for k, i in zip(own[long].tolist(), at[long].tolist()):
        window = strings[k][i:i + WINDOW]
        if window == before:
            found[k].add(i)
            found[held[0]].add(held[1])
        before, held = window, (k, i)
    return found


def _repeated(frame: pd.DataFrame) -> pd.DataFrame:
    numbers, strings = zip(*map(unbundle, frame["bundle"]))
    doc_id, version, begin, place, key = np.hstack(numbers).tolist()
    strings = [s for part in strings for s in part]
    groups, out = defaultdict(list), []
    for k, run in enumerate(key):
        groups[run].append(k)
    for group in groups.values():
        if len(group) == 1:
            continue  # its run is nowhere else, so none of its windows is
        copies = defaultdict(list)
        for k in group:
            copies[strings[k], place[k]].append(k)
        distinct = list(copies)
        parts = _shared_parts(distinct)
        same = defaultdict(list)  # parts whose surroundings alone differ
        for d, (a, b) in enumerate(parts):
            if b - a >= WINDOW:
                same[distinct[d][0][a:b]].append(d)
        starts = {}
        for members, found in zip(same.values(), repeated_starts(list(same)) if same else []):
            for d in members:
                a, b = parts[d]
                starts[d] = range(a, b - WINDOW + 1) if len(members) > 1 else sorted(
                    a + i for i in found)
        for d, string in enumerate(distinct):
            n = len(string[0]) - WINDOW + 1
            hits = range(n) if len(copies[string]) > 1 else starts.get(d, ())
            first = None
            for i, hit in enumerate(hits):
                first = hit if first is None else first
                if i + 1 == len(hits) or hits[i + 1] != hit + 1:
                    out += [(doc_id[k], version[k], begin[k] + first, begin[k] + hit + WINDOW)
                            for k in copies[string]]
                    first = None
    return pd.DataFrame(out, columns=["doc_id", "version", "begin", "end"], dtype="int64")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, version, begin, end) covered by repeated windows."""
    cells = math.ceil(docs.count() / CELL_DOCS) + docs.sparkSession.sparkContext.defaultParallelism
    travelling = versioned(docs).where("doc_id is not null").mapInArrow(
        lambda batches: by_cell(_travelling(batches), cells), "cell bigint, bundle binary")
    return travelling.groupBy("cell").applyInPandas(
        _repeated, "doc_id bigint, version bigint, begin bigint, end bigint")


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for text, bounds in zip(texts, ranges):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for begin, end in np.reshape([] if bounds is None else bounds, (-1, 2)).astype(int):
            gone[begin:end] = True
        spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append((len(data), len(data) - len(kept), spans, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "bytes"])


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """Add ``kept``: each text without the bytes that repeated windows cover.

    ``kept`` holds n_bytes, n_removed, n_spans (maximal removed runs) and bytes
    (the rest; a cut may fall inside a character). A window counts as repeated
    if it also starts anywhere else, in the same document too; all are judged
    on the input. A null text is empty; a document without a doc_id takes no
    part. Other columns pass unchanged; one that is called kept is replaced.
    """
    cut = F.pandas_udf(_cut, "n_bytes bigint, n_removed bigint, n_spans bigint, bytes binary")
    return with_ranges(docs, repeated_strings(docs), cut, "kept")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of each document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return cut_repeated_strings(docs).select(
        "doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans",
        F.sha2("kept.bytes", 256).alias("kept_sha256"))
