"""Mixing sources by weights that change in the course of training.

Every source has a schedule: its weight at some moments of training, from 0 (start) to 1 (end), with
straight lines between them. The area below a schedule is the source's share of all words. A document is
placed where that area reaches the words that come before it in its source, so the mix at any moment
follows the weights of that moment. Only Spark's own functions are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.sources.tables import read_table

Schedule = Sequence[tuple[float, float]]        # (moment, weight), from moment 0 to moment 1

WORD = r"[^\x20\x09-\x0D]++"
DOCS_PER_BLOCK = 10_000
# Sources in the order of their names take these in turn. Their areas are 5, 2 and 1: the first kind
# fades out, the second stays and the third grows.
SCHEDULES: Sequence[Schedule] = (((0, 7.5), (1, 2.5)), ((0, 2), (1, 2)), ((0, 0.5), (1, 1.5)))


def document_sizes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id``, ``source`` and ``size`` (words) of every document; null text has none."""
    return docs.select(F.col(id_col).alias("id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def integrated(schedule: Schedule) -> Column:
    """``weight``, the area below the schedule, and its straight ``pieces``: where each begins, its weight
    there, its slope and the area before it."""
    if len(schedule) < 2 or schedule[0][0] != 0 or schedule[-1][0] != 1 or any(
            a[0] >= b[0] for a, b in zip(schedule, schedule[1:])) or min(w for _, w in schedule) < 0:
        raise ValueError(f"a schedule runs from moment 0 to 1 with weights of at least 0: {schedule}")
    pieces, area = [], 0.0
    for (t, w), (t2, w2) in zip(schedule, schedule[1:]):
        numbers = {"begin": t, "weight": w, "slope": (w2 - w) / (t2 - t), "area": area}
        pieces.append(F.struct(*[F.lit(float(x)).alias(name) for name, x in numbers.items()]))
        area += (w + w2) / 2 * (t2 - t)
    return F.struct(F.lit(float(area)).alias("weight"), F.array(*pieces).alias("pieces"))


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """One row per source in the order of names, null last: ``number`` from 0, ``docs``, ``source_size``."""
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    return sources.withColumn("number", F.row_number().over(order) - 1)


def with_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Adds ``target``, the words that the mix takes of each source.

    All targets add up to ``share`` times all words and follow the weights, but none is above
    ``most_repeats`` times its source's size; what is cut off there goes to the others by weight.
    With sources sorted by how early they fill up, the common level of words per weight is the largest
    of those found by taking the sources before each one as full."""
    most = F.col("source_size") * F.lit(float(most_repeats))
    rows = (sources.withColumn("most", most)
            .withColumn("full_at", F.coalesce(F.try_divide("most", "weight"), F.lit(float("inf")))))
    by_level = Window.orderBy("full_at", "number")
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    rows = rows.withColumn("level", F.try_divide(everything - before, left))
    level = F.max("level").over(Window.partitionBy())
    return (rows.withColumn("target", F.coalesce(F.least("most", level * F.col("weight")), F.lit(0.0)))
            .drop("most", "full_at", "level"))


def moment(words: Column) -> Column:
    """When a source's schedule has asked for ``words`` words: the inverse of the area below it."""
    asked = words / F.col("target") * F.col("weight")

    def reached(piece: Column) -> Column:
        rest, w = F.greatest(asked - piece["area"], F.lit(0.0)), piece["weight"]
        root = F.sqrt(F.greatest(w * w + 2 * piece["slope"] * rest, F.lit(0.0)))
        return piece["begin"] + F.coalesce(F.try_divide(2 * rest, w + root), F.lit(0.0))

    begun = F.filter("pieces", lambda piece: piece["area"] <= asked)
    return F.least(F.array_max(F.transform(F.slice(begun, -1, 1), reached)), F.lit(1.0))


def _words_before(sizes: DataFrame, seed: int) -> DataFrame:
    """Adds ``before``: the words of the same source in documents that come earlier in a fixed random
    order. Each source is cut into blocks of about ``DOCS_PER_BLOCK`` documents, whose sums are added up
    first, so no source is gathered in one place."""
    blocks = F.ceil(F.col("docs") / DOCS_PER_BLOCK)
    share = F.col("draw") / F.lit(2.0 ** 64) + 0.5
    rows = (sizes.withColumn("draw", F.xxhash64(F.lit(seed), "id"))
            .withColumn("block", F.least(F.floor(share * blocks), blocks - 1)))
    earlier = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("number", "block").agg(F.sum("size").alias("words"))
              .select("number", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    inside = (Window.partitionBy("number", "block").orderBy("draw", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["number", "block"])
            .withColumn("before", F.col("start") + F.col("inside")))


def mix_documents(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, share: float = 1.5,
                  most_repeats: float = 2.0, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """One row per document, in the order in which training first meets them.

    ``id_col``, ``source``, ``size``, ``source_size``, the source's ``target``, the words ``taken`` of the
    document and ``uses``: for every time that the mix takes it, the moment (0 to 1) and its words. Sources
    in the order of their names, null last, take the ``schedules`` in turn. A source is gone through again
    once it is used up; where its target ends inside a document, the last use takes only the words up to
    there, so the words taken of a source are its target, rounded.

    Documents that the mix does not take, such as those without words, come last and have no uses. Equal
    moments are ordered by id. The order within a source depends on ids and ``seed`` alone, so reruns
    agree; repeated rows count each time. No documents give no rows."""
    sizes = stored(document_sizes(docs, id_col), "mix-sizes")
    cycle = F.array(*[integrated(s) for s in schedules])
    sources = numbered_sources(sizes).withColumn("turn", F.get(cycle, F.col("number") % len(schedules)))
    sources = sources.select("*", "turn.*").drop("turn")
    sources = stored(with_targets(sources, share, most_repeats), "mix-sources")
    named = sources.withColumnRenamed("source", "name")
    rows = _words_before(sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"), seed)
    passes = max(int(-(-most_repeats // 1)), 1)
    words = F.round("target").cast("long")
    uses = []
    for i in range(passes):
        start = F.col("before") + F.col("source_size") * i
        taken = F.least(F.col("size"), words - start)
        uses.append(F.when(taken > 0, F.struct(moment(start).alias("moment"), taken.alias("words"))))
    rows = rows.withColumn("uses", F.array_compact(F.array(*uses)))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda n, use: n + use["words"])
    return (rows.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                        taken.alias("taken"), "uses")
            .orderBy(F.asc_nulls_last(F.get("uses", F.lit(0))["moment"]), id_col))


def training_order(mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix as training reads it: ``moment``, document and ``words``, one row for every use."""
    return (mix.select(id_col, F.inline("uses")).select("moment", id_col, "words")
            .orderBy("moment", id_col))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when the mix takes each document of the ``documents`` table."""
    return mix_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "uses")
