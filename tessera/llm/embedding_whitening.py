"""Whitening of embeddings: centred, turned to their principal components and scaled to variance 1.

Every task keeps an eigendecomposition of its rows and updates it by outer products. The tasks' spectra are
then merged in groups until one is left. Two more passes over the rows refine its vectors by the
Rayleigh-Ritz method and measure what is left of the error."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers
from tessera.llm.spectra import Spectrum
from tessera.llm.stored import stored
from tessera.sources.tables import read_table

MERGED_AT_ONCE = 16
SPECTRUM = "part long, n long, sums array<long>, values array<double>, vectors array<double>"
STEPS, OFFSET = 1024, 100_000


class Components(NamedTuple):
    """Of ``n`` fitted rows with the exact ``sums``: unit ``vectors`` (columns) by falling ``variances``,
    the ``total`` variance, and the largest ``error`` in the covariance of whitened rows."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total: float
    error: float


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and holds only finite numbers."""
    finite = F.forall(column, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def grid(batch: pa.RecordBatch, column: str, dims: int) -> np.ndarray:
    """The vectors as whole numbers: ``floor(1024 c) + 100000`` for each entry ``c``."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(-1, dims) + OFFSET


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"part": [part], "n": [s.n], "sums": [s.sums], "values": [s.values], "vectors": [s.vectors.ravel()]},
        schema=pa.schema([("part", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                          ("values", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))]))


def _spectra(batch: pa.RecordBatch | pa.Table) -> Iterator[Spectrum]:
    for r in batch.to_pylist():
        d = len(r["sums"])
        yield Spectrum(r["n"], np.array(r["sums"], np.int64), np.array(r["values"]),
                       np.array(r["vectors"]).reshape(d, d))


def fit_spectrum(rows: DataFrame, column: str, dims: int) -> Spectrum:
    """The spectrum of all rows. Only one small state per task is shuffled, and one reaches the driver."""
    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        state = Spectrum.empty(dims)
        for batch in batches:
            state.add_rows(grid(batch, column, dims))
        if state.n:
            yield _row(TaskContext.get().partitionId(), state)

    def merge(group: pa.Table) -> pa.Table:
        state, part = Spectrum.empty(dims), group.column("part")[0].as_py()
        for other in _spectra(group):
            state.merge(other)
        return pa.Table.from_batches([_row(part // MERGED_AT_ONCE, state)])

    parts = stored(rows.select(column).mapInArrow(fit, SPECTRUM), "spectra")
    while parts.count() > 1:
        merged = parts.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(merge, SPECTRUM)
        parts = stored(merged, "spectra")
    return next(_spectra(parts.toArrow()), Spectrum.empty(dims))


def _gram(rows: DataFrame, column: str, dims: int, project: Callable[[np.ndarray], np.ndarray],
          width: int) -> np.ndarray:
    """The sum of ``y' y`` over all rows, for the projection ``y`` of each."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = project(grid(batch, column, dims))
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"entry": np.arange(width * width), "total": total.ravel()})

    sums = (rows.select(column).mapInArrow(add_up, "entry long, total double")
            .groupBy("entry").agg(F.sum("total").alias("total")).toArrow())
    gram = np.zeros(width * width)
    gram[sums.column("entry").to_numpy()] = sums.column("total").to_numpy()
    return gram.reshape(width, width)


def fit_components(rows: DataFrame, column: str = "embedding", most: int = 8) -> Components | None:
    """The first ``most`` principal components of usable ``rows``; None if there are none. Vectors must
    all have one length, else this raises. Components without variance are left out."""
    lengths = [r[0] for r in rows.select(F.size(column)).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths, such as {sorted(lengths)}")
    if not lengths:
        return None
    prepare_workers(rows.sparkSession)
    dims = lengths[0]
    s = fit_spectrum(rows, column, dims)
    mean, basis = s.sums / s.n, s.vectors
    gram = _gram(rows, column, dims, lambda x: (x - mean) @ basis, dims) / s.n
    variances, turned = np.linalg.eigh((gram + gram.T) / 2)
    total = float(variances.sum())
    first = np.argsort(-variances, kind="stable")[:most]
    first = first[variances[first] > 1e-12 * total]
    vectors = basis @ turned[:, first]
    vectors /= np.linalg.norm(vectors, axis=0)
    vectors *= np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(first))] < 0, -1, 1)
    found = Components(s.n, s.sums, variances[first], vectors, total, 0.0)
    if not len(first):
        return found
    scaled = vectors / np.sqrt(found.variances)
    white = _gram(rows, column, dims, lambda x: (x - mean) @ scaled, len(first)) / s.n
    return found._replace(error=float(np.abs(white - np.eye(len(first))).max()))


def whiten(vectors: DataFrame, column: str = "embedding", id_col: str = "vec_id", most: int = 8) -> DataFrame:
    """One row for each usable vector and component.

    ``id_col``; ``component`` from 1, by falling variance; ``n``, the number of vectors; ``deviation``, the
    exact sum of ``(n x - sums)^2`` over the dimensions (null beyond 63 bits); ``whitened``; ``explained``,
    the component's share of all variance; and ``identity_error``, how far the covariance of all whitened
    rows is from the identity at most. Vectors that are null, empty or hold null or infinite entries have
    no rows; repeated rows count each time. Where vectors vary in fewer directions than ``most``, there are
    fewer components, and none for equal vectors. Equal variances leave the choice of vectors open."""
    rows = usable(vectors.select(id_col, column), column)
    kind = vectors.schema[id_col].dataType.simpleString()
    result = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    found = fit_components(rows, column, most)
    if found is None or not len(found.variances):
        return vectors.sparkSession.createDataFrame([], result)
    n, sums, dims, k = found.n, found.sums, len(found.sums), len(found.variances)
    scaled, shares = found.vectors / np.sqrt(found.variances), found.variances / found.total

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid(batch, column, dims)
            off = n * x - sums
            exact = (off * off).sum(1)
            fits = (off.astype(float) ** 2).sum(1) < 2.0 ** 63
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).take(pa.array(each)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                 pa.array(np.full(len(each), n)), pa.array(exact[each], mask=~fits[each]),
                 pa.array(((x - sums / n) @ scaled).ravel()), pa.array(np.tile(shares, len(x))),
                 pa.array(np.full(len(each), found.error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, result)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector in the ``embeddings`` table."""
    return whiten(read_table(spark, data_dir, "embeddings"))
