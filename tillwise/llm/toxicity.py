"""Toxicity scores learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import portions

#: Bounds of the training sample; larger corpora are sampled down to them.
MAX_TOXIC, MAX_UNLABELLED = 1500, 3000
BUCKETS = 1 << 20
GRAM = 5
THRESHOLD = 0.7
#: A run this much likelier in toxic text (natural log) counts as a sign of it.
SIGN = 0.7


def held_out(doc_id: Column) -> Column:
    """The third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def grams(texts: list[str]) -> list[np.ndarray]:
    """Hash every run of five lower-case UTF-8 bytes of each text to a bucket.

    Spaces stand before and after each text, so word starts show. No run
    reaches into the next text.
    """
    parts = [f"  {t.lower()}   ".encode() for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    value = data[GRAM - 1:].copy()
    for k in range(GRAM - 1):
        value |= data[k:len(data) - GRAM + 1 + k] << np.uint64(8 * (k + 1))
    value *= np.uint64(0x9E3779B97F4A7C15)
    buckets = (value >> np.uint64(44)).astype(np.int64)
    return [buckets[end - len(p):end - GRAM + 1] for p, end in zip(parts, ends.tolist())]


def risk_step(w: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray,
              prior: float) -> np.ndarray:
    """The gradient of the non-negative risk at the weights ``w``.

    Where the clean part of the risk is below zero, it is that part's gradient
    backwards, which raises it again.
    """
    sx, sy = 1 / (1 + np.exp(-toxic @ w)), 1 / (1 + np.exp(-unlabelled @ w))
    clean = -np.log(1 - sy + 1e-12).mean() + prior * np.log(1 - sx + 1e-12).mean()
    step = (sy[:, None] * unlabelled).mean(axis=0) - prior * (sx[:, None] * toxic).mean(axis=0)
    if clean < 0:
        return -step
    return step - prior * ((1 - sx)[:, None] * toxic).mean(axis=0)


class ToxicityModel:
    """Two small numpy classifiers: weights of byte runs, and a logistic score.

    The weight of a run compares how often toxic and unlabelled documents hold
    it. The score takes a document's strongest runs. Its loss is the
    non-negative positive-unlabelled risk: unlabelled text counts as clean,
    less the share ``prior`` of it that is toxic, and that difference is kept
    from falling below zero, which is where overfitting would begin.
    """

    def __init__(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float):
        p, u = ([x[k::2] for k in (0, 1)] for x in (toxic, unlabelled))
        # Each half is scored with the weights of the other, as new text is.
        features = [np.concatenate([self._features(docs[k], self._weights(p[1 - k], u[1 - k]))
                                    for k in (0, 1)]) for docs in (p, u)]
        self.run_weights = self._weights(toxic, unlabelled)
        seen = features[1] if len(features[1]) else np.zeros((1, 4))
        self.centre, self.scale = seen.mean(axis=0), seen.std(axis=0) + 1e-3
        self.weights = self._fit(*((f - self.centre) / self.scale for f in features), prior)

    @staticmethod
    def _weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray],
                 pseudo: float = 2.0) -> np.ndarray:
        counts = [np.bincount(np.concatenate([np.zeros(0, "<i4"), *map(np.unique, docs)]),
                              minlength=BUCKETS)
                  for docs in (toxic, unlabelled)]
        ratio = max(1, len(unlabelled)) / max(1, len(toxic))
        return np.log((counts[0] + pseudo) * ratio / (counts[1] + pseudo * ratio)).astype("f4")

    @staticmethod
    def _features(docs: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """The strongest run, the signs' sum, the same for the length, and the length."""
        rows = []
        for d in docs:
            w = weights[d]
            signs = np.maximum(w - SIGN, 0).sum(dtype=np.float64)
            rows.append((w.max(initial=0), np.log1p(signs), signs / np.sqrt(len(d) + 50),
                         np.log1p(len(d))))
        return np.array(rows, np.float64).reshape(-1, 4)

    @staticmethod
    def _fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000,
             rate: float = 0.5) -> np.ndarray:
        x, y = (np.hstack([f, np.ones((len(f), 1))]) for f in (toxic, unlabelled))
        w = np.zeros(x.shape[1])
        if not len(x) or not len(y):
            w[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
            return w
        for _ in range(steps):
            w -= rate * (risk_step(w, x, y, prior) + 1e-4 * w)
        return w

    def scores(self, texts: list[str]) -> np.ndarray:
        """The chance, 0 to 1, that each whole text is toxic."""
        x = (self._features(grams(texts), self.run_weights) - self.centre) / self.scale
        # Column by column, and one exponential at a time: a matrix product or an
        # exponential of many values may round by their number.
        total = sum((c * w for c, w in zip(x.T, self.weights)), self.weights[-1])
        return 1 / (1 + np.array([np.exp(-t) for t in total], np.float64))


def _sampled(docs: DataFrame, ids: DataFrame, most: int) -> list[np.ndarray]:
    """The hashed runs of at most ``most`` documents, chosen by hash."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"runs": [grams([t])[0].astype("<i4").tobytes()
                                         for t in frame["text"]]})

    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.join(F.broadcast(chosen), "doc_id").select(text).mapInPandas(hashed, "runs binary")
    return [np.frombuffer(r, "<i4") for r in rows.toPandas()["runs"]]


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Learn from toxic documents and unlabelled text outside the held-out third.

    At most :data:`MAX_TOXIC` toxic and :data:`MAX_UNLABELLED` other documents
    are sent to the driver, as hashed runs. ``prior`` is the share of toxic
    documents; by default their share among the labels that may be learned.
    """
    open_labels = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    if prior is None:
        share = open_labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
        prior = min(0.5, max(0.001, share or 0.0))
    toxic = _sampled(docs, open_labels.where("toxic = 1").select("doc_id"), MAX_TOXIC)
    rest = docs.where(~held_out(F.col("doc_id"))).select("doc_id")
    return ToxicityModel(toxic, _sampled(docs, rest, MAX_UNLABELLED), prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance that the whole text is toxic; null text is empty.

    Other columns pass unchanged; one that is called score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB at any corpus size
    rest = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches):
            found = pa.array(shared.value.scores(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found],
                                             names=[*batch.schema.names, "score"])

    schema = docs.select(*rest, F.lit(0.0).alias("score")).schema
    return docs.select(*rest).mapInArrow(scored, schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below :data:`THRESHOLD`."""
    return score(docs, fit(docs, labels)).where(F.col("score") < THRESHOLD).drop("score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder, learning from the folder's labels.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    narrow = score(docs, model).select("doc_id", "score")
    return narrow.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
