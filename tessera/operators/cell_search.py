"""Exact nearest neighbours by cosine, leaving out whole cells of vectors that are too far away.

K-means on a bounded sample gives a bounded number of pivots, and every vector belongs to the cell of its nearest one.
Vectors are stored in tiles of bounded size, cell after cell. A query first searches vectors beside it in its tile.
Its k-th best score there, its angles to the pivots and the cells' widths then tell which cells can hold anything as
good; only those are searched. Nothing is approximate: a cell is left out only if the triangle inequality for angles
rules out all of its vectors.

Tiles meet in pairs that tasks read from storage. No vector is copied for the cells it looks into, so the disk that a
search takes grows with the number of vectors."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group
from tessera.session import checkpoint_dir, ship_package

MOST_PIVOTS = 1024
SAMPLE_PER_PIVOT = 30
ROWS = 4096                      # most items and most queries that are multiplied at once
TILE = 16384                     # vectors in a tile, roughly
TILES_PER_FILE = 4
DIGITS = 10 ** 9                 # scores have nine decimals
MARGIN = 1e-7                    # for the rounding of angles
FOUND = "query_id long, neighbour_id long, score double"
TILES = ("tile long, ids binary, cells binary, vectors binary, bounds binary, wanted array<long>, visits long")


class Neighbours(NamedTuple):
    """``rows``: ``query_id``, ``rank`` from 1, ``neighbour_id`` and ``score``. ``searched`` is the share of all
    (query, cell) pairs that had to be looked into."""

    rows: DataFrame
    searched: float


def usable_vectors(rows: DataFrame, id_col: str, column: str, width: int) -> DataFrame:
    """``id`` and ``vector`` of the rows with ``width`` finite numbers that are not all zero."""
    number = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return rows.where((F.size(column) == width) & F.forall(column, number)
                      & F.exists(column, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))


def _vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The unit vectors of a batch. Dividing by the largest entry first keeps tiny and huge ones exact."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    v = flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
    v = v / np.abs(v).max(axis=1, keepdims=True, initial=0)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def spread_pivots(sample: np.ndarray, pivots: int, rounds: int = 12) -> np.ndarray:
    """Unit vectors in the middle of the sample's clusters, by k-means on the sphere."""
    centres = sample[:pivots].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def _angles(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(v @ pivots.T, -1, 1))


class Tile(NamedTuple):
    """Unit vectors in the order of their cells and ids, and the score that each one's k-th neighbour has at least."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray


def _slack(width: int) -> float:
    """How far the product of two unit vectors may be off in single precision."""
    return (width + 4) * 2.0 ** -23


def _bounds(v: np.ndarray, k: int) -> np.ndarray:
    """A score that at least k others reach, for every vector, from those beside it."""
    found, rough = np.full(len(v), -2.0), v.astype(np.float32)
    for i in range(0, len(v), ROWS):
        first = max(0, min(i, len(v) - ROWS))                       # the last part is filled up from the one before
        beside = rough[first:i + ROWS]
        for j in range(i, min(i + ROWS, len(v)) if len(beside) > k else i, 512):
            score = rough[j:min(j + 512, i + ROWS)] @ beside.T
            found[j:j + len(score)] = np.partition(score, -k - 1, axis=1)[:, -k - 1] - _slack(v.shape[1])
    return found


def _within(v: np.ndarray, bounds: np.ndarray, centres: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Whether a cell may hold a vector that reaches a query's bound, for every query and cell."""
    return _angles(v, centres) - width <= np.arccos(np.clip(bounds, -1, 1))[:, None] + MARGIN


def _all_ranked(ids: np.ndarray, v: np.ndarray, item_ids: np.ndarray, items: np.ndarray,
                k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The k best items for every query, from all scores; ``item_ids`` rise. Score and place by id are packed into
    one whole number, so that a partial sort settles ties too."""
    for i in range(0, len(ids), 512):
        own = ids[i:i + 512]
        packed = np.rint(v[i:i + 512] @ items.T * DIGITS).astype(np.int64) * ROWS - np.arange(len(items))
        packed[own[:, None] == item_ids[None, :]] = np.iinfo(np.int64).min
        if len(items) > k:
            packed = np.partition(packed, -k, axis=1)[:, -k:]
        query, packed = np.repeat(own, packed.shape[1]), packed.ravel()
        query, packed = query[packed > np.iinfo(np.int64).min], packed[packed > np.iinfo(np.int64).min]
        score = -(-packed // ROWS)
        yield query, item_ids[score * ROWS - packed], score / DIGITS


def best_in_tile(asking: Tile, tile: Tile, k: int, centres: np.ndarray, width: np.ndarray) -> pa.Table:
    """The k best items of a tile for every query that they may concern; equal scores go to the smaller id."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    cells, starts = np.unique(tile.cells, return_index=True)
    within = _within(asking.vectors, asking.bounds, centres[cells], width[cells])
    rough, rough_items = asking.vectors.astype(np.float32), tile.vectors.astype(np.float32)
    least = (asking.bounds - _slack(rough.shape[1])).astype(np.float32)
    parts = [(c, a, min(a + ROWS, end)) for c, (start, end) in enumerate(zip(starts, [*starts[1:], len(tile.ids)]))
             for a in range(start, end, ROWS)]
    for c, a, b in parts:
        concerned = np.flatnonzero(within[:, c])
        for i in range(0, len(concerned), ROWS):
            rows = concerned[i:i + ROWS]
            row, item = np.divmod(np.flatnonzero(rough[rows] @ rough_items[a:b].T >= least[rows, None]), b - a)
            if len(row) > 32 * len(rows):                           # many equal or nearly equal vectors
                out += _all_ranked(asking.ids[rows], asking.vectors[rows], tile.ids[a:b], tile.vectors[a:b], k)
                continue
            row, item = rows[row], item + a
            row, item = (x[asking.ids[row] != tile.ids[item]] for x in (row, item))
            score = np.rint(np.einsum("ij,ij->i", asking.vectors[row], tile.vectors[item]) * DIGITS) / DIGITS
            out.append((asking.ids[row], tile.ids[item], score))
    query, item, score = map(np.concatenate, zip(*out))
    order = np.lexsort((item, -score, query))
    query, item, score = query[order], item[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table({"query_id": query[best], "neighbour_id": item[best], "score": score[best]})


def exact_neighbours(vectors: DataFrame, k: int = 5, pivots: int | None = None) -> Neighbours:
    """The k nearest others of every vector by cosine, rounded to nine decimals, ties by id.

    ``vectors`` holds ``id`` (long, unique) and ``vector`` as from ``usable_vectors``. The number of ``pivots``
    grows with the root of the number of vectors up to ``MOST_PIVOTS``; they are
    fitted on ``SAMPLE_PER_PIVOT`` vectors each, and only these and two numbers for each cell reach the driver. With fewer than k other vectors, all of them are returned."""
    spark = vectors.sparkSession
    ship_package(spark)
    folder = f"{checkpoint_dir(spark)}/cells-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str, per_file: int = 0) -> DataFrame:
        df.write.option("maxRecordsPerFile", per_file).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    n = vectors.count()
    pivots = pivots or min(MOST_PIVOTS, math.ceil(4 * math.sqrt(n)))
    if not n:
        return Neighbours(spark.createDataFrame([], "query_id long, rank int, neighbour_id long, score double"), 0.0)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_PIVOT * pivots).toArrow()
    centres = spread_pivots(_vectors(sample), pivots)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_vectors(batch), centres)
            cell = angles.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cell), angles[np.arange(len(cell)), cell]],
                names=["id", "vector", "cell", "away"])

    placed = stored(vectors.mapInArrow(place, "id long, vector array<double>, cell long, away double"), "placed")
    width, size = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for r in placed.groupBy("cell").agg(F.max("away").alias("away"), F.count(F.lit(1)).alias("n")).collect():
        width[r["cell"]], size[r["cell"]] = r["away"], r["n"]
    start = np.cumsum(size) - size
    first, last = start // TILE, (start + size - 1) // TILE         # a crowded cell is spread over several tiles
    cells = spark.createDataFrame([(c, int(start[c]), int(size[c])) for c in np.flatnonzero(size).tolist()],
                                  "cell long, start long, size long")
    tile = F.floor((F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))) / TILE)

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        """A tile as one row, with the numbers of all tiles that its vectors have to look into."""
        rows = rows.sort_by([("cell", "ascending"), ("id", "ascending")])
        v, wanted, visits = _vectors(rows), np.zeros(last.max() + 2, np.int64), 0
        bounds = _bounds(v, k)
        for i in range(0, len(v), ROWS):
            looked = _within(v[i:i + ROWS], bounds[i:i + ROWS], centres, width)
            visits += int(looked.sum())
            np.add.at(wanted, first[looked.any(0)], 1)
            np.add.at(wanted, last[looked.any(0)] + 1, -1)
        data = [x.tobytes() for x in (rows["id"].to_numpy(), rows["cell"].to_numpy(), v, bounds)]
        return pa.table([[x] for x in (key[0].as_py(), *data, np.flatnonzero(np.cumsum(wanted)).tolist(), visits)],
                        names=["tile", "ids", "cells", "vectors", "bounds", "wanted", "visits"])

    tiles = stored(placed.join(F.broadcast(cells), "cell").select("id", "vector", "cell", tile.alias("tile"))
                   .groupBy("tile").applyInArrow(pack, TILES), "tiles", TILES_PER_FILE)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(row: dict, side: str) -> Tile:
            ids, cells, v, bounds = (np.frombuffer(row[side + c], kind) for c, kind in (
                ("ids", np.int64), ("cells", np.int64), ("vectors", np.float64), ("bounds", np.float64)))
            return Tile(ids, cells, v.reshape(len(ids), -1), bounds)

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield from best_in_tile(read(row, "own_"), read(row, "other_"), k, centres, width).to_batches()

    data = ["ids", "cells", "vectors", "bounds"]
    own = tiles.select("wanted", *[F.col(c).alias(f"own_{c}") for c in data])
    other = tiles.select("tile", *[F.col(c).alias(f"other_{c}") for c in data])
    found = own.join(other, F.array_contains("wanted", F.col("tile"))).drop("wanted", "tile").mapInArrow(search, FOUND)
    rows = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("neighbour_id")], k)
    return Neighbours(rows.select("query_id", "rank", "neighbour_id", "score"),
                      tiles.agg(F.sum("visits")).first()[0] / (n * len(centres)))
