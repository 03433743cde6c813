"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fixed, stored
from .joins import attach

#: Buckets of a new index; choose more for an index that will grow large.
BUCKETS = 64


def digests(docs: DataFrame) -> DataFrame:
    """The SHA-256 of every whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def add_to_index(docs: DataFrame, index: str, buckets: int = BUCKETS) -> DataFrame:
    """Deduplicate ``docs`` among themselves and against the table ``index``.

    The index holds one row for each distinct text seen so far: its digest,
    the document that stands for it and how many copies came with it. It is
    bucketed and sorted by digest, so the join that finds new texts reads it
    without a shuffle. New texts are appended; a text that is already there
    keeps its first document. A rerun after a failure finds what was written
    and adds nothing twice. The index is created when it does not exist.

    Returns one row per document: doc_id, keep_id (of equal texts in one call
    the largest doc_id; null only if all of them are null), group_size (copies
    in the call that brought the text in), kept and text_sha256.
    """
    spark = docs.sparkSession
    rows = fixed(digests(docs))
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                        F.count(F.lit(1)).alias("group_size"))
    if spark.catalog.tableExists(index):
        groups = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (groups.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    found = attach(rows, spark.table(index), "digest", "group_size")
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def one_of_each_text(docs: DataFrame) -> DataFrame:
    """Keep exactly one row of each distinct text, one with the largest doc_id.

    The texts go into a new digest index (:func:`add_to_index`), which says which
    rows stand for them. Rows that repeat a doc_id and text count as copies, and
    different texts under one doc_id both stay.
    """
    row = "_row" + "_" * max(map(len, docs.columns))  # a name that no column has
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    # Numbered, so that a doc_id that repeats still names one row; a null is the smallest.
    named = rows.select(F.struct("doc_id", row).alias("doc_id"), "text")
    kept = add_to_index(named, new_index()).where("kept").select(F.col("doc_id")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def new_index() -> str:
    """A table name that no other run uses."""
    return f"text_digests_{uuid.uuid4().hex}"


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a folder are exact copies, by way of a new index."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return add_to_index(docs, new_index())
