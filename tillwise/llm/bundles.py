"""Strings on their way to the task that compares them, and ranges on their way back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fixed
from .joins import split_by
from .words import mix

#: Strings that a task gathers before it sends them.
GATHERED_BYTES = 32_000_000


def bundle(numbers: np.ndarray, strings: list[bytes | None]) -> bytes:
    """Compress rows of numbers (one column each) and a string for each column."""
    sizes = np.array([-1 if s is None else len(s) for s in strings], np.int64)
    head = np.concatenate([numbers.shape, numbers.ravel(), sizes]).astype("<i8")
    return zstandard.ZstdCompressor(1).compress(
        head.tobytes() + b"".join([s for s in strings if s is not None]))


def unbundle(data: bytes) -> tuple[np.ndarray, list[bytes | None]]:
    """What :func:`bundle` was given."""
    data = zstandard.ZstdDecompressor().decompress(data)
    k, n = np.frombuffer(data, "<i8", 2).tolist()
    head = np.frombuffer(data, "<i8", (k + 1) * n, 16).reshape(k + 1, n)
    ends = 16 + 8 * (k + 1) * n + np.cumsum(np.maximum(head[k], 0))
    return head[:k], [None if size < 0 else data[end - size:end]
                      for size, end in zip(head[k].tolist(), ends.tolist())]


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns byte place by byte place, so small numbers cost little."""
    planes = [np.asarray(c).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
              for c in columns]
    sizes = np.array([len(columns), *map(len, columns)], "<i8").tobytes()
    return zstandard.ZstdCompressor(1).compress(sizes + b"".join(planes))


def unpack(data: bytes) -> list[np.ndarray]:
    """The columns that :func:`pack` was given."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    count = int(data[:8].view("<i8")[0])
    at, columns = 8 * (count + 1), []
    for size in data[8:at].view("<i8").tolist():
        planes = data[at:at + 8 * size].reshape(8, size)
        columns.append(np.ascontiguousarray(planes.T).view("<i8").ravel())
        at += 8 * size
    return columns


def by_cell(parts: Iterable[tuple[np.ndarray, np.ndarray, list[bytes | None]]],
            cells: int) -> Iterator[pa.RecordBatch]:
    """Bundles (columns cell, bundle) of the strings whose keys fall into each cell.

    ``parts`` gives keys, numbers and strings. Many parts are gathered first, so
    that bundles stay large enough to compress well when there are many cells.
    """
    held: list[tuple[np.ndarray, np.ndarray, list[bytes | None]]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += sum(len(s) for s in part[2] if s is not None)
        if size >= GATHERED_BYTES:
            yield _bundles(held, cells)
            held, size = [], 0
    if held:
        yield _bundles(held, cells)


def _bundles(held: list[tuple[np.ndarray, np.ndarray, list[bytes | None]]],
             cells: int) -> pa.RecordBatch:
    key, numbers = np.concatenate([h[0] for h in held]), np.hstack([h[1] for h in held])
    strings = [s for h in held for s in h[2]]
    cell = (mix(key.astype(np.uint64)) % np.uint64(cells)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(cell[order])) + 1)
    return pa.record_batch(
        [pa.array([cell[g[0]] for g in groups], pa.int64()),
         pa.array([bundle(numbers[:, g], [strings[k] for k in g]) for g in groups], pa.binary())],
        ["cell", "bundle"])


def versioned(docs: DataFrame) -> DataFrame:
    """doc_id, text ("" for null) and version, the text's hash."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"),
                       F.xxhash64(text).alias("version"))


def with_ranges(docs: DataFrame, found: DataFrame, apply, replaced: str) -> DataFrame:
    """Add ``replaced``: what ``apply`` makes of each text and its ranges.

    ``found`` has doc_id, version, begin and end. The ranges of a text arrive
    as one flat array, null if there are none. Other columns pass unchanged. Only
    texts of a doc_id with ranges are moved.
    """
    ranges = fixed(found.groupBy("doc_id", "version").agg(
        F.flatten(F.collect_list(F.array("begin", "end"))).alias("ranges"))
        .withColumnsRenamed({"doc_id": "_doc", "version": "_version"}))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != replaced]).alias("doc"),
                       F.col("doc_id").cast("bigint").alias("_doc"), text.alias("_text"),
                       F.xxhash64(text).alias("_version"))
    near, apart = split_by(rows, ranges, "_doc")
    none = F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges")
    return near.join(ranges, ["_doc", "_version"], "left").select(
        "doc.*", apply("_text", "ranges").alias(replaced)).unionByName(
        apart.select("*", none).select("doc.*", apply("_text", "ranges").alias(replaced)))
