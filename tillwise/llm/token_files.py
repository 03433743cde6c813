"""Token ids in bit-packed binary files.

A shard file holds blocks of ``BLOCK_IDS`` ids, each id in the fewest bits
that hold the vocabulary, lowest bit first. All blocks but the last have the
same size, so block k starts at k * (bytes of a block + 1) and any range of ids
is read without touching the rest. One line feed follows each block. A footer
closes the file: the doc_ids and id counts of its documents (little-endian
signed 64-bit), then six unsigned 64-bit numbers: ids, documents, bits per id,
ids per block, how many doc_ids are null (the first ones), and a format mark.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fixed, new_work_folder
from .encoding import encoder, portions, tokenizer_file

BLOCK_IDS = 65_536
#: Text that one file holds, on average; a task has the ids of a file in memory.
SHARD_BYTES = 256_000_000
MARK = 0x314B5442  # "BTK1"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids at ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                         bitorder="little")
    return np.packbits(each[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(data, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    each = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[:count * bits]
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = each.reshape(count, bits)
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class Shard:
    """Random access to the ids of one shard file held in a buffer."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        self.n_ids, n_docs, self.bits, self.block_ids, nulls, mark = (
            int(x) for x in np.frombuffer(self.data[-49:-1], "<u8"))
        if mark != MARK:
            raise ValueError("not a token shard file")
        index = np.frombuffer(self.data[-49 - 16 * n_docs:-49], "<i8")
        self.doc_ids = [int(x) for x in index[:n_docs]]
        self.counts = index[n_docs:]
        self.doc_ids[:nulls] = [None] * nulls

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``; only their blocks are unpacked."""
        size = self.block_ids * self.bits // 8 + 1
        parts = [np.zeros(0, "<u4")]
        for k in range(start // self.block_ids, -(-(start + count) // self.block_ids)):
            first = k * self.block_ids
            n = min(self.block_ids, self.n_ids - first)
            block = unpack(self.data[k * size:k * size + -(-n * self.bits // 8)], n, self.bits)
            parts.append(block[max(0, start - first):start + count - first])
        return np.concatenate(parts)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, position in the shard, ids) of each document in file order."""
        start, held, held_from = 0, np.zeros(0, "<u4"), 0
        for doc_id, n in zip(self.doc_ids, self.counts.tolist()):
            if start + n > held_from + len(held):
                held, held_from = self.ids(start, max(n, 16 * self.block_ids)), start
            yield doc_id, start, held[start - held_from:start - held_from + n]
            start += n


def _writer(path: str, end_id: int, bits: int) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        doc_ids, counts, waiting, n_waiting, total = [], [], [], 0, 0
        end = np.array([end_id], "<u4").tobytes()
        for batch, texts in portions(batches):
            doc_ids += batch.column("doc_id").to_pylist()
            for ids in encode(texts):
                counts.append(len(ids) // 4 + 1)
                waiting += [ids, end]
                n_waiting += counts[-1]
            if n_waiting >= BLOCK_IDS:
                ids = np.frombuffer(b"".join(waiting), "<u4")
                whole = n_waiting // BLOCK_IDS * BLOCK_IDS
                yield _rows([pack(ids[i:i + BLOCK_IDS], bits) for i in range(0, whole, BLOCK_IDS)])
                waiting, n_waiting, total = [ids[whole:].tobytes()], n_waiting - whole, total + whole
        if doc_ids:
            if n_waiting:
                yield _rows([pack(np.frombuffer(b"".join(waiting), "<u4"), bits)])
            numbers = np.array([total + n_waiting, len(doc_ids), bits, BLOCK_IDS,
                                doc_ids.count(None), MARK], "<u8")
            yield _rows([np.array([x or 0 for x in doc_ids] + counts, "<i8").tobytes()
                         + numbers.tobytes()])
    return blocks


def _rows(payloads: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(payloads, pa.binary())], ["payload"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      shards: int | None = None) -> None:
    """Encode every whole text and write its ids to shard files in doc_id order.

    Each document ends with ``end_id``; a null text has only that. Documents
    are range-partitioned by doc_id and each task writes one file through
    Spark's own committed writer, so a task that runs twice leaves one file and
    any storage that Spark reaches will do. Rows with equal doc_ids lie next to
    each other, and null ones first. There is a file for each shuffle partition
    of the session, or more where one would get over :data:`SHARD_BYTES` of text.
    """
    spark = docs.sparkSession
    bits = max(end_id, encoder(tokenizer).vocabulary - 1).bit_length()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    if not shards:
        size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    (docs.select("doc_id", text).repartitionByRange(shards, "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(_writer(tokenizer, end_id, bits), "payload binary")
     .select(F.col("payload").cast("string").alias("value")).write.text(folder))


def _reader(of_document: Callable[[np.ndarray], object], kind: pa.DataType) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("content")):
                rows = [(i, at, len(ids), of_document(ids))
                        for i, at, ids in Shard(data.as_buffer()).documents()]
                for k in range(0, len(rows), 10_000):
                    i, at, n, value = zip(*rows[k:k + 10_000])
                    yield pa.record_batch(
                        [pa.array([path.as_py()] * len(i)), pa.array(i, pa.int64()),
                         pa.array(at, pa.int64()), pa.array(n, pa.int64()), pa.array(value, kind)],
                        ["shard", "doc_id", "position", "n_tokens", "value"])
    return read


def _documents(spark: SparkSession, folder: str, of_document: Callable, kind: pa.DataType,
               sql_type: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return files.select("path", "content").mapInArrow(
        _reader(of_document, kind),
        f"shard string, doc_id bigint, position bigint, n_tokens bigint, value {sql_type}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: shard, doc_id, position in it, n_tokens and ids."""
    return _documents(spark, folder, lambda ids: ids.astype(np.int32), pa.list_(pa.int32()),
                      "array<int>").withColumnRenamed("value", "ids")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold of each document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, over all shards. Only
    one row for each shard is ordered in a single task and broadcast.
    """
    docs = fixed(_documents(spark, folder, lambda ids: zlib.crc32(ids.tobytes()), pa.int64(),
                            "bigint").withColumnRenamed("value", "ids_crc32"))
    shards = docs.groupBy("shard").agg(F.min("doc_id").alias("first"),
                                       F.max("doc_id").alias("last"),
                                       F.sum("n_tokens").alias("n"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(),
                            "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32",
        "shard")


def tokenized_corpus(spark: SparkSession, folder: str, tokenizer: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """Write the documents of a folder as token files and report what they hold."""
    out = new_work_folder(spark, "tokens")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, out, tokenizer or tokenizer_file(), end_id)
    return token_file_digests(spark, out)
