"""Text quality by nearest-neighbour voting in a latent space.

Each text becomes the counts of its byte trigrams in hashed bins; a truncated singular value
decomposition of a bounded, labelled sample turns them into short vectors. The labelled vectors are
broadcast, every document is compared with all of them by exact cosine products in blocks, and the
most similar ones vote with their similarity as weight."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers
from tessera.llm.holdout import is_held_out
from tessera.llm.textwords import text_buffer, word_hashes
from tessera.sources.tables import read_table

BINS = 2048
_K = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_PIECE = 1 << 20


def _bin_counts(data: np.ndarray) -> np.ndarray:
    """Counts of byte trigrams by hashed bin, over the whole text in bounded pieces."""
    counts = np.zeros(BINS, np.int64)
    for i in range(0, max(len(data) - 2, 0), _PIECE):
        b = data[i:i + _PIECE + 2].astype(np.uint32)
        h = b[:-2] * _K[0] + b[1:-1] * _K[1] + b[2:] * _K[2]
        counts += np.bincount((h ^ (h >> np.uint32(15))) * _K[0] >> np.uint32(21), minlength=BINS)
    return counts


def text_features(column: pa.Array) -> np.ndarray:
    """Log-scaled trigram counts of unit length, and the share of words that repeat the word before
    them, which trigrams cannot show. Texts under three bytes have none."""
    data, offsets = text_buffer(column)
    rows = np.zeros((len(column), BINS + 1), np.float32)
    for i in range(len(column)):
        rows[i, :BINS] = np.log1p(_bin_counts(data[offsets[i]:offsets[i + 1]]))
    rows = _unit(rows)
    words, starts = word_hashes(column)
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
    first, last = starts[:-1], np.maximum(starts[1:] - 1, starts[:-1])
    rows[:, BINS] = (again[last] - again[first]) / np.maximum(last - first, 1)
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourModel(NamedTuple):
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, features: np.ndarray) -> np.ndarray:
        return _unit((features - self.mean) @ self.axes)

    def score(self, features: np.ndarray, block: int = 512) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine."""
        out = np.zeros(len(features))
        k = min(self.neighbours, len(self.labels))
        for i in range(0, len(features), block):
            cosines = self.project(features[i:i + block]) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** 4
            out[i:i + block] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000,
                   dimensions: int = 48, neighbours: int = 15, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> NeighbourModel | None:
    """A model from at most ``texts_per_label`` texts of either label, chosen by a hash of their id.

    None if no document has a label."""
    prepare_workers(docs.sparkSession)
    rows = labels.where(F.col(id_col).isNotNull())
    chosen = None
    for label in (0, 1):
        part = (rows.where(F.col(label_col) == label).select(id_col, F.col(label_col).alias("label"))
                .orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(texts_per_label))
        chosen = part if chosen is None else chosen.union(part)

    def run(batches):
        for batch in batches:
            features = text_features(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([x.tobytes() for x in features], pa.binary())],
                ["label", "features"])

    found = (docs.select(id_col, F.col(text_col).alias("text"))
             .join(F.broadcast(chosen.withColumn("label", F.col("label").cast("int"))), id_col)
             .select("text", "label").where("length(text) > 2")
             .mapInArrow(run, "label int, features binary").toPandas())
    if not len(found):
        return None
    features = np.stack([np.frombuffer(x, np.float16) for x in found["features"]]).astype(np.float32)
    mean = features.mean(0)
    _, axes = np.linalg.eigh((features - mean).T @ (features - mean))
    model = NeighbourModel(mean, np.ascontiguousarray(axes[:, :-dimensions - 1:-1]), features,
                           found["label"].to_numpy(np.float32), neighbours)
    return model._replace(vectors=model.project(features))


def vote_quality(docs: DataFrame, model: NeighbourModel | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 for every row, higher where label 1 is likelier.

    Null texts and texts under three bytes score 0, for they hold nothing of value; without a model
    all others score 0.5."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(None if model is None else tuple(model))

    def run(batches):
        model = None if shared.value is None else NeighbourModel(*shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                features = text_features(part.column("text"))
                scores = (model.score(features) if model else np.full(len(features), 0.5))
                scores[~features.any(axis=1)] = 0.0
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())],
                                                 ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out;
    ``predicted`` is 1 from a score of 0.3."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_neighbours(docs, labels.where(~is_held_out("doc_id")))
    return vote_quality(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
