"""Benchmark decontamination: which documents hold most of a short test item?

An item's shingles (runs of five words, in lower case) are sketched by the smallest of their hashes. Items are
partitioned by size, and every size class has a sketch long enough that a document with the wanted
share of an item's shingles must hold at least one hash of its sketch. Documents of any length are
therefore probed with all their shingles against the small sketches, without windows and without
misses, and the few candidates are verified by counting the item's shingles in the document.

The items are the query set: they are broadcast in blocks of bounded size, and each block meets
all documents in a scan without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.batches import prepare_workers, small_batches
from tessera.llm.textwords import Grams, word_grams, word_hashes
from tessera.sources.tables import read_table

WIDTH = 5
SHARE = 0.8
_FILTER = 20


class ItemSketches(NamedTuple):
    """Items whose shingles have ``width`` words, with their sketches sorted by hash."""
    width: int
    ids: list
    shingles: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    hit: np.ndarray


def sketch_length(size: int, share: float) -> int:
    """Hashes needed for any item in the size class (a power of two) of ``size`` shingles."""
    largest = (1 << size.bit_length()) - 1
    return int((1 - share) * largest + 1e-9) + 1


def sketch_items(ids: list, texts: list[str], share: float) -> list[ItemSketches]:
    """Sketches by shingle width. An item of fewer than five words is one shingle of all its words;
    items without words match nothing and are left out."""
    words = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())))
    counts, out = np.diff(words.starts), []
    for width in sorted({min(WIDTH, int(n)) for n in counts if n}):
        grams, own, kept, hashes, owners = word_grams(words, width), [], [], [], []
        for i in np.flatnonzero(np.minimum(counts, WIDTH) == width):
            shingles = np.unique(grams.hashes[grams.starts[i]:grams.starts[i + 1]])
            sketch = shingles[:sketch_length(len(shingles), share)]
            hashes.append(sketch)
            owners.append(np.full(len(sketch), len(own)))
            own.append(ids[i])
            kept.append(shingles)
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order, hit = np.argsort(hashes, kind="stable"), np.zeros(1 << _FILTER, bool)
        hit[hashes >> np.uint64(64 - _FILTER)] = True
        out.append(ItemSketches(width, own, kept, hashes[order], owners[order], hit))
    return out


def find_items(texts: pa.Array, sketches: list[ItemSketches],
               share: float) -> Iterator[tuple[int, object, float]]:
    """Position of a text, id of an item and the share of its shingles found there."""
    words = word_hashes(pc.utf8_lower(texts))
    for s in sketches:
        grams: Grams = word_grams(words, s.width)
        at = np.flatnonzero(s.hit[grams.hashes >> np.uint64(64 - _FILTER)])
        first = np.searchsorted(s.hashes, grams.hashes[at], "left")
        count = np.searchsorted(s.hashes, grams.hashes[at], "right") - first
        row = np.searchsorted(grams.starts, at, "right") - 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs = np.unique(np.stack([np.repeat(row, count),
                                    s.owners[np.repeat(first, count) + nth]], 1), axis=0)
        last, own = -1, None
        for i, item in pairs.tolist():
            if i != last:
                last, own = i, np.unique(grams.hashes[grams.starts[i]:grams.starts[i + 1]])
            wanted = s.shingles[item]
            spot = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            found = int((own[spot] == wanted).sum())
            if found >= share * len(wanted) - 1e-9:
                yield i, s.ids[item], found / len(wanted)


def item_blocks(items: DataFrame, share: float, id_col: str, text_col: str,
                block_bytes: int) -> Iterator[Broadcast]:
    """Sketches of all items, broadcast in blocks of about ``block_bytes`` of text."""
    spark = items.sparkSession
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "text is not null")
    total = rows.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id").collect()
        sketches = sketch_items([r["id"] for r in own], [r["text"] for r in own], share)
        yield spark.sparkContext.broadcast(sketches)


def find_leaks(docs: DataFrame, items: DataFrame, share: float = SHARE, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               block_bytes: int = 16 << 20) -> DataFrame:
    """One row for each document and item of which it holds at least ``share`` of the shingles, with
    that share as ``containment``.

    Null and empty texts hold nothing, null and empty items are in nothing; repeated documents and
    items are reported each by itself. Without items the result is empty."""
    prepare_workers(docs.sparkSession)
    kinds = [docs.schema[id_col].dataType, items.schema[item_id_col].dataType]
    item_type, out = to_arrow_type(kinds[1]), None
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kinds[0].simpleString()}, item {kinds[1].simpleString()}, containment double"
    for block in item_blocks(items, share, item_id_col, item_text_col, block_bytes):
        def run(batches, block=block):
            for batch in small_batches(batches):
                found = list(find_items(batch.column("text"), block.value, share))
                rows, item, part = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())),
                     pa.array(item, item_type), pa.array(part, pa.float64())],
                    ["id", "item", "containment"])

        hits = texts.mapInArrow(run, schema)
        out = hits if out is None else out.unionByName(hits)
    return out.withColumnsRenamed({"id": id_col, "item": item_id_col})


def remove_leaks(docs: DataFrame, items: DataFrame, share: float = SHARE, text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 block_bytes: int = 16 << 20) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no item. Rows are dropped where they are read."""
    prepare_workers(docs.sparkSession)
    for block in item_blocks(items, share, item_id_col, item_text_col, block_bytes):
        def run(batches, block=block):
            for batch in small_batches(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[i for i, _, _ in find_items(batch.column(text_col), block.value, share)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark"))
