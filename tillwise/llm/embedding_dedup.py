"""Near-duplicate vectors by random-hyperplane hashing in several tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fixed
from .components import components
from .joins import attach

#: Chance that a pair exactly at the threshold meets in at least one table.
RECALL = 0.999
#: Vectors of one bucket that a task compares at once; larger buckets are cut.
BLOCK = 2000
#: Rows that one task gets, on average.
CELL_ROWS = 20_000


def plan_tables(n: int, threshold: float) -> tuple[int, int]:
    """Signature bits and tables for ``n`` vectors.

    More vectors take longer signatures, which keeps buckets small, and as
    many tables as :data:`RECALL` then needs.
    """
    bits = max(6, math.ceil(math.log2(max(n, 2) / 32)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - same)))


def _signatures(bits: int, tables: int):
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for frame in frames:
            for dim, part in frame.groupby(frame["embedding"].str.len()):
                vectors = np.stack(part["embedding"].to_numpy()).astype(np.float32)
                planes = np.random.default_rng(dim).standard_normal((dim, tables * bits))
                above = (vectors.astype(np.float64) @ planes > 0).reshape(-1, tables, bits)
                out = part[["label", "representative", "copies"]].copy()
                # Vectors of unlike size never share a bucket.
                out["signatures"] = list((above @ weights) + (int(dim) << 40))
                out["vector"] = [v.tobytes() for v in vectors]
                yield out
    return sign


def _forest(near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(rows, columns, root row) of each connected part of a link matrix."""
    rows_left = near.any(axis=1)
    while rows_left.any():
        root = int(rows_left.argmax())
        rows, cols = np.zeros(len(near), bool), np.zeros(near.shape[1], bool)
        fresh = rows.copy()
        fresh[root] = True
        while fresh.any():
            rows |= fresh
            cols |= near[fresh].any(axis=0)
            fresh = near[:, cols].any(axis=1) & ~rows
        rows_left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(cols), root


def _compare(threshold: float):
    """Verify the pairs of each bucket; count links, keep a forest of them."""
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, copies = frame["representative"].to_numpy(), frame["copies"].to_numpy()
        blocks, table = frame["block"].to_numpy(), frame["table"].to_numpy()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        keys = ["label", "table", "signature", "low", "high"]
        for (_, _, _, low, high), at in frame.groupby(keys, sort=False).indices.items():
            if len(at) < 2:
                continue
            a, b = at[blocks[at] == low], at[blocks[at] == high]
            if not len(a) or not len(b):
                continue
            x, y = (np.frombuffer(b"".join(frame["vector"].iloc[k]), np.float32)
                    .reshape(len(k), -1).astype(np.float64) for k in (a, b))
            x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
            near = x @ y.T >= threshold
            if low == high:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            s, u = np.stack(frame["signatures"].iloc[a]), np.stack(frame["signatures"].iloc[b])
            for t in range(table[at[0]]):  # the first table where a pair meets counts it
                near &= s[:, t, None] != u[None, :, t]
            out.append((ids[a], near @ copies[b], ids[a]))
            if low != high:
                out.append((ids[b], copies[a] @ near, ids[b]))
            for rows, cols, root in _forest(near):
                nodes = np.concatenate([ids[a[rows]], ids[b[cols]]])
                out.append((nodes, np.zeros(len(nodes), np.int64),
                            np.full(len(nodes), ids[a[root]])))
        if not out:
            return pd.DataFrame({"node": [], "n": [], "root": []}).astype("int64")
        node, n, root = (np.concatenate(x) for x in zip(*out))
        rows = pd.DataFrame({"node": node, "n": n, "root": root})
        return rows[(rows["n"] > 0) | (rows["root"] != rows["node"])]
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` has vec_id, embedding and label. Vectors without a label, null
    or empty ones, zero ones and those with a null or non-finite component
    link with nothing. Equal vectors become one representative with a count,
    so copies never meet as pairs. Representatives are hashed into several
    tables; pairs that share a bucket are verified in double precision, and a
    pair is counted in the first table it shares. Buckets above
    :data:`BLOCK` vectors are compared block by block in separate tasks.

    Returns per vector vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links reach) and kept (whether the
    vector is that one).
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(math.inf)))
    sound = (F.col("label").isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~bad
             & F.exists(x, lambda v: v != 0))
    content = F.concat_ws("|", F.col("label").cast("string"), x.cast("string"))
    rows = fixed(vectors.select(
        "vec_id", "label", x.cast("array<float>").alias("embedding"),
        F.when(F.coalesce(sound, F.lit(False)), F.unhex(F.sha2(content, 256))).alias("digest")))
    groups = fixed(rows.where("digest is not null and vec_id is not null").groupBy("digest").agg(
        F.min("vec_id").alias("representative"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    links = fixed(_links(groups, threshold))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    parts = components(links.select(F.col("node").alias("a"),
                                                       F.col("root").alias("b")))
    facts = fixed(groups.select("digest", "copies", F.col("representative").alias("node"))
                  .join(counts, "node", "left").join(parts, "node", "left")
                  .select("digest", "copies",
                          (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component_id", "node").alias("component_id")))
    linked = attach(rows.where("digest is not null and vec_id is not null")
                    .select("vec_id", "digest"), facts, "digest", "copies")
    alone = rows.where("digest is null or vec_id is null").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(groups: DataFrame, threshold: float) -> DataFrame:
    """Links counted per node and bucket (n), and links to the root of its connected part."""
    n = groups.count()
    bits, tables = plan_tables(n, threshold)
    signed = groups.select("label", "representative", "copies", "embedding").mapInPandas(
        _signatures(bits, tables),
        f"label {groups.schema['label'].dataType.simpleString()}, representative bigint, "
        "copies bigint, signatures array<bigint>, vector binary")
    hashed = fixed(signed).select(
        "*", F.posexplode("signatures").alias("table", "signature"))
    bucket = ["label", "table", "signature"]
    large = hashed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (hashed.join(large, bucket)
             .withColumn("block", F.pmod(F.xxhash64("representative"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other")))
    cells = math.ceil(n * tables / CELL_ROWS) + groups.sparkSession.sparkContext.defaultParallelism
    cell = F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(cells))
    return dealt.drop("size", "other").groupBy(cell.alias("cell")).applyInPandas(
        _compare(threshold), "node bigint, n bigint, root bigint")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of a folder's embeddings at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
