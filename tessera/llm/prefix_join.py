"""Near-duplicate documents by a grouped prefix join on word shingles, as components of links.

Two documents link when the Jaccard similarity of their shingle sets is at least ``percent``. Under
one order of all shingles, linked documents share some of their first few (the prefix). So:

1. Copies with equal sets become one. Documents with the same prefix and size form a group.
2. Shingles that many documents share come last in the order, so few groups meet in a prefix.
3. Groups that meet in shingles of few groups are paired, and pairs are dropped whose sizes or number
   of common prefix shingles rule out a link. A shingle of many groups ties them to the smallest of
   them instead, a star in place of all pairs. Both ends of any link lie in a pair or around a centre.
4. The candidates' texts are brought together and their sets compared exactly, all against all but
   as one matrix product inside a task. A crowded centre is split into blocks that meet in pairs, so
   that a task never holds more than a fixed number of shingles. Only a star of links leaves a task.
5. Stars that touch are merged until each document has the smallest id that links lead to.

Postings of frequent shingles are never shuffled: their centres are few and joined by broadcast."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers, small_batches
from tessera.llm.textwords import Grams, word_grams, word_hashes
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table

WIDTH = 5
PERCENT = 80
FREQUENT = 1 << 19
COUNTED = 3_000_000
FEW_GROUPS = 16
BROADCAST_ROWS = 1_000_000
BLOCK = 2_000_000
LEAST_WEIGHT = 1000


def shingle_sets(texts: pa.Array) -> Grams:
    """The distinct shingles of each text, sorted by hash."""
    grams = word_grams(word_hashes(texts), WIDTH, short_whole=True)
    sets = [np.unique(grams.hashes[a:b]) for a, b in zip(grams.starts, grams.starts[1:])]
    return Grams(np.concatenate([np.zeros(0, np.uint64), *sets]),
                 np.cumsum([0, *map(len, sets)], dtype=np.int64))


def frequent_shingles(texts: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """Shingles of many documents, at most ``most``, the most frequent ones. Tasks report what
    repeats within about ``COUNTED`` shingles, summed over all. The choice only affects speed."""
    def repeats(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate([np.zeros(0, np.uint64), *held])
        held.clear()
        found.sort()
        again, n = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(again.view(np.int64)), pa.array(n + 1)],
                                          ["shingle", "n"])

    def run(batches):
        held, size = [], 0
        for batch in small_batches(batches):
            held.append(shingle_sets(batch.column("text")).hashes)
            size += len(held[-1])
            if size >= COUNTED:
                yield repeats(held)
                held, size = [], 0
        yield repeats(held)

    top = (texts.select("text").mapInArrow(run, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 6")
           .orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas())
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _prefixes(texts: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """For each document the size and digest of its set, the group of its size and prefix, and the
    prefix itself: rare shingles by hash, frequent ones by their place in ``frequent``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        common = shared.value
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column("text"))
            place = np.searchsorted(common, sets.hashes)
            is_common = (common[np.minimum(place, len(common) - 1)] == sets.hashes
                         if len(common) else np.zeros(len(place), bool))
            sizes, digests, groups, rare, often = np.diff(sets.starts), [], [], [], []
            for a, b in zip(sets.starts, sets.starts[1:]):
                own, late, n = sets.hashes[a:b], is_common[a:b], int(b - a)
                length = n - -(-percent * n // 100) + 1 if n else 0
                first = own[~late][:length]
                last = place[a:b][late][:length - len(first)]
                rare.append(first.view(np.int64))
                often.append(last.astype(np.int32))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                key = first.tobytes() + b"|" + last.tobytes() + b"|%d" % n
                groups.append(int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little",
                                             signed=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.array(groups, pa.int64()), _lists(rare, np.int64), _lists(often, np.int32)],
                ["id", "n", "digest", "grp", "rare", "often"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n long, digest binary, grp long, rare array<long>, "
                                 "often array<int>")


def _lists(rows: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, kind)])))


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(centre, grp)``: groups that may link, and groups tied to a centre they all share a
    frequent shingle with."""
    by_shingle = Window.partitionBy("shingle")
    rare = (rows.select(F.explode("rare").alias("shingle"), "grp", "n")
            .withColumns({"posted": F.count("*").over(by_shingle),
                          "centre": F.min("grp").over(by_shingle),
                          "last": F.max("grp").over(by_shingle)})
            .where("centre != last").drop("last").distinct().checkpoint())
    few = rare.where(F.col("posted") <= FEW_GROUPS)
    a, b = (few.select("shingle", F.col("grp").alias(g), F.col("n").alias(n))
            for g, n in (("centre", "n1"), ("grp", "n2")))
    need = lambda n: F.ceil(percent * n / 100)
    overlap = F.ceil(percent * (F.col("n1") + F.col("n2")) / (100 + percent))
    # Beyond the prefixes, linked sets can share no more than what the larger of them has left.
    pairs = (a.join(b, "shingle").where("centre < grp").groupBy("centre", "grp", "n1", "n2")
             .agg(F.count("*").alias("common"))
             .where((100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2"))
                    & (F.col("common") + F.greatest(need(F.col("n1")), need(F.col("n2"))) - 1 >= overlap)))
    often = rows.select(F.explode("often").alias("shingle"), "grp")
    centres = often.groupBy("shingle").agg(F.min("grp").alias("centre"))  # at most FREQUENT rows
    return (pairs.select("centre", "grp")
            .union(rare.where(F.col("posted") > FEW_GROUPS).select("centre", "grp"))
            .union(often.join(F.broadcast(centres), "shingle").select("centre", "grp"))
            .where("centre != grp").distinct())


def _linked(ids: list, texts: pa.Array, percent: int) -> list[tuple]:
    """Each text of a block that links to others, with the smallest id it reaches in the block."""
    sets, m = shingle_sets(texts), len(ids)
    sizes = np.diff(sets.starts)
    _, column, seen = np.unique(sets.hashes, return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(m), sizes), seen[column] > 1
    column = np.cumsum(seen > 1)[column[shared]] - 1
    owner, order = owner[shared], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((m, m), np.float32), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((m, width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    links = (100 * common >= percent * union) & (sizes[:, None] > 0)
    order = np.array(sorted(range(m), key=ids.__getitem__))
    links, label = links[np.ix_(order, order)], np.arange(m)
    while True:
        lower = np.where(links, label[None, :], m).min(1)
        lower = np.minimum(lower, label)
        if (lower == label).all():
            break
        label = lower[lower]
    return [(ids[order[i]], ids[order[label[i]]]) for i in range(m) if label[i] != i]


def _verified(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``(id, root)`` among the members of each centre. ``members``: centre, id, n."""
    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    crowds = members.groupBy("centre").agg(F.count("*").alias("m"), F.sum(weight).alias("w")).where(
        "m > 1").select("centre", F.ceil(F.col("w") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = (members.join(crowds, "centre").withColumn("own", own)
             .select("centre", "id", "own", F.explode(others).alias("other"))
             .select("id", "centre", F.least("own", "other").alias("a"),
                     F.greatest("own", "other").alias("b")).checkpoint())
    if tasks.count() <= BROADCAST_ROWS:  # else the texts are shuffled to their tasks' ids
        tasks = F.broadcast(tasks)
    kind = texts.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        column = table.column("text").combine_chunks()
        found = _linked(table.column("id").to_pylist(), column, percent)
        ids = table.schema.field("id").type
        return pa.table({"id": pa.array([a for a, _ in found], ids),
                         "root": pa.array([b for _, b in found], ids)})

    return (texts.join(tasks, "id").groupBy("centre", "a", "b")
            .applyInArrow(compare, f"id {kind}, root {kind}"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, root)``: for every id with links the smallest one that they lead to.

    ``links`` has ``id`` and a smaller ``root``. Each pass ties the neighbours of an id to the
    smallest of them, which keeps components whole and ends with one star for each; the rows of a
    pass are written to the shared checkpoint folder."""
    links = links.distinct().checkpoint()
    while True:
        doubled = links.groupBy("id").count().where("count > 1").isEmpty()
        chained = links.join(links.select(F.col("root").alias("id")), "id", "left_semi").isEmpty()
        if doubled and chained:
            return links
        for larger_only in (True, False):
            near = links.select(F.col("id").alias("u"), F.col("root").alias("v"))
            if larger_only:
                near = near.union(near.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
            tied = near.join(least, "u")
            tied = (tied.where("v > u") if larger_only else tied).select("v", "m").union(
                least.select("u", "m"))
            links = tied.where("v != m").distinct().toDF("id", "root")
        links = links.checkpoint()


def link_documents(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` (the smallest id reachable by links) for every row.

    Words are split at white space, with A-Z in lower case. A text of fewer than five words has one
    shingle; a null or empty one has none and is linked with nothing. Ids must identify texts; a row
    repeated with its id gets the same result twice."""
    spark = docs.sparkSession
    prepare_workers(spark)
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = _prefixes(texts, frequent_shingles(texts), percent).checkpoint()
    sets = (rows.where("n > 0").groupBy("digest", "grp", "n").agg(F.min("id").alias("first")))
    stars = _candidates(rows, percent).checkpoint()
    around = stars.union(sets.select("grp", "grp")).union(stars.select("centre", "centre")).distinct()
    members = around.join(sets, "grp").select("centre", F.col("first").alias("id"), "n")
    roots = smallest_reachable(_verified(texts, members, percent))
    classes = sets.join(roots, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("root", "first").alias("component_id"))
    return rows.join(classes, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def keep_first(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component, with all their columns."""
    others = link_documents(docs, percent, id_col, text_col).where(
        F.col("component_id") != F.col(id_col)).select(id_col).checkpoint()
    if others.count() <= BROADCAST_ROWS:  # else the texts are shuffled by id
        others = F.broadcast(others)
    return docs.join(others, id_col, "left_anti")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates of every document."""
    return link_documents(read_table(spark, data_dir, "documents"))
