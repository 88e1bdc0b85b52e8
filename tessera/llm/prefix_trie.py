"""The trie of common conversation beginnings, with totals over every subtree.

A node is a distinct sequence of first turns; training on a packed trie reads each of them once instead of
once per conversation. Nodes are known by hashes of their turns, so no text is shuffled. Totals go up by
time-forward processing: a task holds the paths of some neighbouring conversations, sorted by falling depth,
and every node leaves its totals for its parent in a priority queue. What different tasks found for the
nodes that they share, mostly those near the root, is added up last."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers
from tessera.llm.spilling_queue import SpillingQueue
from tessera.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]++"
CROWDED = 1_000_000        # children from which a node is sent to them, instead of meeting them by a shuffle
NAMES = ["a", "b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The node of every conversation at every depth, from the root (depth 0) down.

    ``a`` and ``b`` name the node and ``above_a`` and ``above_b`` its parent; ``words`` counts its last text,
    ``first`` is common to conversations with the same first turn, and ``last`` marks where the conversation
    ``conv`` ends. See ``build_trie`` for the input."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn",
        F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # A sequence is named by the hashes of its turns, each taken together with its place.
    paths = (rows.withColumn("depth", F.row_number().over(order).cast("long"))
             .withColumn("own_a", F.xxhash64("depth", "x")).withColumn("own_b", F.xxhash64("depth", "y"))
             .select("conv", "turn", "x", "y", "depth", "own_a", "own_b", "words",
                     F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"),
                     F.first("own_a").over(so_far).alias("first"),
                     F.lead("depth").over(order).isNull().alias("last"))
             .select("conv", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("above_a"),
                     F.col("b").bitwiseXOR(F.col("own_b")).alias("above_b"), "words", "first", "last"))
    ids = rows.select("conv", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"),
                                                                          F.lit(True)))
    zeros = [F.lit(0).cast("long").alias(c) for c in paths.columns[1:-1]]
    return paths.union(ids.groupBy("conv").agg(F.min("last").alias("last")).select("conv", *zeros, "last"))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node with the smallest conversation that starts with it, ``conv``, and their number."""
    return paths.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.min("last").alias("leaf"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b"))


def pass_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up every node's subtree, as far as it is among these rows: steps of whole conversations, by
    falling depth and node. A node may come several times, but only one row in all tasks has its own values
    (``own`` is 1); the others lead up to the root."""
    queue = SpillingQueue()
    names = ["down", *NAMES, "above_a", "above_b", "own", "leaf", "saved"]
    rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in names)))

    def totals(key: tuple, leaves: int = 0, saved: int = 0) -> tuple:
        children = 0
        for *_, child, n, s in queue.pop_all(key):
            children, leaves, saved = children + child, leaves + n, saved + s
        return key[1], key[2], children, leaves, saved

    def found() -> Iterator[tuple]:
        for key, same in groupby(rows, lambda r: r[:3]):
            own = leaves = saved = 0
            for *_, above_a, above_b, o, leaf, s in same:
                own, leaves, saved = own + o, leaves + leaf, saved + s
            node = totals(key, leaves, saved)
            queue.push((key[0] + 1, above_a, above_b, own, *node[3:]))
            yield node
        yield totals((0, 0, 0))

    yield from _batches(found(), pa.schema([(c, pa.int64()) for c in NAMES + TOTALS]))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)],
                                         schema=schema)


def subtree_totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children``, ``n_leaves`` and ``saved_tokens``.

    Conversations are dealt to tasks by first turn and id, so a very common first turn is spread out. Each
    node's own values go with the path of its smallest conversation, so they enter once."""
    own = nodes.select("conv", "depth", F.lit(1).alias("own"), F.col("leaf").cast("int").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    steps = (paths.where("depth > 0").join(own, ["conv", "depth"], "left")
             .select("first", "conv", (-F.col("depth")).alias("down"), *NAMES, "above_a", "above_b",
                     *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("own", "leaf", "saved")])
             .repartitionByRange("first", "conv").sortWithinPartitions("down", *NAMES))
    parts = steps.mapInArrow(pass_up, ", ".join(f"{c} long" for c in NAMES + TOTALS))
    # Nodes and what the tasks found for them are added up in one aggregation, without a join.
    about = [c for c in nodes.columns if c not in NAMES]
    alone = (F.col("leaf") & (F.col("depth") == 0)).cast("long")     # no conversation has a turn
    rows = nodes.withColumns({"n_children": F.lit(0), "n_leaves": alone, "saved_tokens": F.lit(0)})
    return (rows.unionByName(parts, allowMissingColumns=True).groupBy(*NAMES)
            .agg(*[F.max(c).alias(c) for c in about], *[F.sum(c).alias(c) for c in TOTALS])
            .where("conv is not null"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``. Parents of very many nodes, at most one in ``CROWDED`` nodes, are broadcast;
    all others meet their children by a shuffle."""
    known = lambda df, *names: df.select("a", "b", "conv").toDF(*names)
    crowded = known(nodes.where(F.col("n_children") >= CROWDED), "above_a", "above_b", "crowded")
    rows = nodes.join(F.broadcast(crowded), ["above_a", "above_b"], "left")
    # A node whose parent is known looks up itself, which spreads these rows.
    key = lambda own, above: F.when(F.col("crowded").isNull(), F.col(above)).otherwise(F.col(own))
    rows = (rows.withColumn("key_a", key("a", "above_a")).withColumn("key_b", key("b", "above_b"))
            .join(known(nodes, "key_a", "key_b", "met"), ["key_a", "key_b"], "left"))
    return rows.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("crowded", "met")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one (``depth`` 0) included.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id``, which have no turns. Turns are taken by number, null first, equal numbers by a hash of their
    content; repeated rows are turns of their own; null roles and texts are empty; rows without a
    ``conv_id`` are left out. No conversations give no rows.

    ``conv_id`` is the smallest conversation that starts so and, with ``depth``, the key; ``parent_conv_id``
    that of the parent. ``n_convs`` counts these conversations, ``n_children`` the longer beginnings by one
    turn, ``n_leaves`` the nodes below (or this one) that nothing follows. ``saved_tokens`` are the words that
    packing saves in the subtree: those of each last text, for all conversations but one. ``ends_sha256`` is
    the hash of the ids of conversations that end here, ascending and joined by commas."""
    prepare_workers(turns.sparkSession)
    paths = stored(conversation_paths(turns, conversations), "trie-paths")
    nodes = stored(trie_nodes(paths), "trie-nodes")
    nodes = with_parents(stored(subtree_totals(paths, nodes), "trie-totals"))
    return nodes.join(end_digests(paths), NAMES, "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", *TOTALS,
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def end_digests(paths: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node. A hash reads its ids in order, so those of one
    node stream through one task, which holds one of them at a time."""
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))

        def found() -> Iterator[tuple]:
            for node, same in groupby(rows, lambda r: r[:2]):
                digest, comma = hashlib.sha256(), ""
                for *_, conv in same:
                    digest.update(f"{comma}{conv}".encode())
                    comma = ","
                yield *node, digest.hexdigest()

        yield from _batches(found(), pa.schema([("a", pa.int64()), ("b", pa.int64()), ("digest", pa.string())]))

    return (paths.where("last").select(*NAMES, "conv").repartition(*NAMES).sortWithinPartitions(*NAMES, "conv")
            .mapInArrow(digests, "a long, b long, digest string"))
