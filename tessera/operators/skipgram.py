"""Skip-gram vectors of items, learned from the sequences they occur in.

Sequences are dealt into parts of bounded size. In every pass each part is trained in a task of its own, all
from the same vectors, and an item's vectors are then averaged over the parts that have it. Vectors pass from
task to task only; the driver learns no more than the number of entries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir, ship_package

# Entries of sequences that one task trains on; it holds the vectors of their items.
ENTRIES_PER_PART = 1_000_000
# Entries whose gradients are worked out together.
STEP = 512
# Items that stand for all others in a step, and how many of them each real neighbour weighs against.
NOISE, NEGATIVES = 64, 5
RATE = 0.1
PART_SCHEMA = "item string, part int, n long, vector array<float>"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _move(vectors: np.ndarray, moved: np.ndarray, rows: np.ndarray, gradients: np.ndarray) -> None:
    """Moves each row by the sum of its gradients, in smaller steps the more it has ``moved`` before."""
    order = np.argsort(rows, kind="stable")
    own, first = np.unique(rows[order], return_index=True)
    total = np.add.reduceat(gradients[order], first)
    moved[own] += (total * total).mean(1)
    vectors[own] += RATE * total / np.sqrt(moved[own] + 1e-8)[:, None]


def train(items: np.ndarray, sequence: np.ndarray, counts: np.ndarray, state: np.ndarray, window: int,
          rng: np.random.Generator) -> None:
    """One pass over the entries ``items`` (row numbers of ``state``) of the sequences numbered ``sequence``.

    A row of ``state`` holds an item's vector, its vector as a neighbour, and how far each has moved. Pairs at
    most a random part of ``window`` apart are drawn together, against items drawn by their ``counts``."""
    width = state.shape[1] // 2 - 1
    vectors, contexts, moved = state[:, :width], state[:, width:-2], state[:, -2:]
    share = np.cumsum(counts ** 0.75)
    reach = rng.integers(1, window + 1, len(items))
    for start in range(0, len(items), STEP):
        lead = min(start, window)            # entries of the last step that new ones may be paired with
        here = slice(start - lead, start + STEP)
        rows, of, far = items[here], sequence[here], reach[here]
        own, near = vectors[rows], contexts[rows]
        to_own, to_near, pairs = np.zeros_like(own), np.zeros_like(near), np.zeros(len(rows), own.dtype)
        for gap in range(1, min(window, len(rows) - 1) + 1):
            left, right = slice(None, -gap), slice(gap, None)
            together = (of[left] == of[right]) & (np.arange(gap, len(rows)) >= lead)
            for a, b in ((left, right), (right, left)):
                used = together & (far[a] >= gap)
                pull = (used * _sigmoid(-np.einsum("ij,ij->i", own[a], near[b])))[:, None]
                to_own[a] += pull * near[b]
                to_near[b] += pull * own[a]
                pairs[a] += used
        noise = np.searchsorted(share, rng.random(NOISE) * share[-1], side="right")
        other = contexts[noise]
        push = _sigmoid(own @ other.T) * (pairs * (NEGATIVES / NOISE))[:, None]
        _move(vectors, moved[:, 0], rows, to_own - push @ other)
        _move(contexts, moved[:, 1], np.concatenate([rows, noise]), np.concatenate([to_near, -push.T @ own]))


def _trainer(window: int, seed: int):
    def run(sequences: pa.Table, items: pa.Table) -> pa.Table:
        # sorted, for rows arrive in any order and a rerun must give the same vectors
        lists = sequences.sort_by("key").column("items").combine_chunks()
        items = items.sort_by("item").combine_chunks()
        names, part = items.column("item"), items.column("part")
        state = items.column("vector").combine_chunks().flatten().to_numpy().reshape(len(items), -1).copy()
        if len(items) and len(lists):
            found = pc.index_in(lists.flatten(), value_set=names)
            kept = found.is_valid().to_numpy(zero_copy_only=False)
            train(found.drop_null().to_numpy(), pc.list_parent_indices(lists).to_numpy()[kept],
                  items.column("n").to_numpy(), state, window, np.random.default_rng([seed, part[0].as_py()]))
        ends = np.arange(len(items) + 1, dtype=np.int32) * state.shape[1]
        trained = pa.table({"item": names, "part": part, "n": items.column("n"),
                            "vector": pa.ListArray.from_arrays(ends, state.ravel())})
        return pa.Table.from_batches(trained.to_batches(max_chunksize=10_000), trained.schema)
    return run


def _average(found: str) -> F.Column:
    """The mean of an item's vectors, each weighing as much as the item occurs in its part."""
    total = F.aggregate(found, F.lit(0).cast("long"), lambda n, x: n + x["n"])
    first = F.transform(F.get(found, 0)["vector"], lambda x: F.lit(0.0))
    added = F.aggregate(found, first, lambda acc, x: F.zip_with(acc, x["vector"], lambda a, b: a + b * x["n"]))
    mean = F.transform(added, lambda x: (x / total).cast("float"))
    return F.when(F.size(found) == 1, F.get(found, 0)["vector"]).otherwise(mean)


def skipgram(sequences: DataFrame, col: str, width: int = 48, window: int = 5, min_count: int = 2,
             passes: int = 5, seed: int = 42, entries_per_part: int = ENTRIES_PER_PART) -> DataFrame:
    """Vectors (``item``, ``vector``) of all items that occur ``min_count`` times or more in the lists ``col``.

    Trained once, when called, and kept in the checkpoint folder. The same rows and seed give the same vectors."""
    spark = sequences.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    lists = sequences.select(F.xxhash64(*sequences.columns).alias("key"),
                             F.filter(col, lambda x: x.isNotNull()).alias("items")).where(F.size("items") > 0)
    entries = lists.agg(F.sum(F.size("items"))).first()[0] or 0
    parts = -(-entries // entries_per_part) or 1
    lists = lists.withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))

    counts = (lists.select("part", F.explode("items").alias("item")).groupBy("item", "part")
              .agg(F.count(F.lit(1)).alias("n")))
    start = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: (
        (F.pmod(F.xxhash64(F.lit(seed), "item", i), F.lit(1 << 24)) / (1 << 24) - 0.5) / width).cast("float"))
    rest = F.array_repeat(F.lit(0.0).cast("float"), width + 2)
    vectors = (counts.groupBy("item").agg(F.collect_list(F.struct("part", "n")).alias("found"), F.sum("n").alias("all"))
               .where(F.col("all") >= min_count).select("item", "found", F.concat(start, rest).alias("vector")))
    for i in range(passes):
        trained = (lists.groupBy("part").cogroup(vectors.select("item", F.inline("found"), "vector").groupBy("part"))
                   .applyInArrow(_trainer(window, seed + i), PART_SCHEMA))
        vectors = (trained.groupBy("item")
                   .agg(F.array_sort(F.collect_list(F.struct("part", "n", "vector"))).alias("found"))
                   .select("item", F.transform("found", lambda x: F.struct(x["part"], x["n"])).alias("found"),
                           _average("found").alias("vector")))
    return vectors.select("item", F.slice("vector", 1, width).cast("array<double>").alias("vector")).checkpoint()
