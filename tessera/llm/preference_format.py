"""Preference formatting: a prompt and two masked completions from a chosen and a rejected
conversation.

The turns that both conversations begin with are the prompt and are rendered once. What follows in
either is its completion, where only the assistant's words count towards the loss.

The result has one row for each rendered turn, so a conversation may be of any length: the common
beginning is found from sums over turns, and no conversation is gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER, FOOTER = "<|im_start|>{role}\n", "<|im_end|>\n"
LAST = (1 << 62)


def _turns(rows: DataFrame, key: str) -> DataFrame:
    """Turns under fixed names. A turn without a number comes last; a null role is ``user`` and a null
    text is empty."""
    return rows.select(F.col(key).alias("pair"),
                       F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
                       F.coalesce("role", F.lit("user")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))


def first_difference(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """For each pair the first turn at which the conversations differ (column ``parts``).

    A turn's rows are compared as a set with counts, whatever their order. Pairs without a difference
    have no row."""
    sides = chosen.withColumn("side", F.lit(1)).union(rejected.withColumn("side", F.lit(-1)))
    # Equal rows on both sides cancel out, so only differing rows leave a count.
    return (sides.groupBy("pair", "turn", F.xxhash64("role", "text").alias("row"))
            .agg(F.sum("side").alias("n")).where("n != 0")
            .groupBy("pair").agg(F.min("turn").alias("parts")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Rendered turns of every pair.

    Both inputs hold ``key``, ``turn``, ``role`` and ``text``. The result has ``key``; ``part``:
    ``prompt``, ``chosen`` or ``rejected``; ``turn``, in whose order a part's rows are joined (equal
    turns by role and text); ``rendered``; and the stretch of it that is trained on, from
    ``loss_start`` to ``loss_end`` in characters, equal where nothing is. Equal conversations are all
    prompt; a key on one side only has no prompt and one completion."""
    chosen, rejected = _turns(chosen, key), _turns(rejected, key)
    parts = first_difference(chosen, rejected)
    common = F.col("parts").isNull() | (F.col("turn") < F.col("parts"))
    first = chosen.join(parts, "pair", "left").withColumn(
        "part", F.when(common, "prompt").otherwise("chosen"))
    second = (rejected.join(parts, "pair").where(~common).withColumn("part", F.lit("rejected")))
    header = F.concat(F.lit(HEADER.partition("{role}")[0]), "role", F.lit(HEADER.partition("{role}")[2]))
    trained = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    start = F.length(header)
    return first.unionByName(second).select(
        F.col("pair").alias(key), "part", F.when(F.col("turn") < LAST, F.col("turn")).alias("turn"),
        "role", F.concat(header, "text", F.lit(FOOTER)).alias("rendered"),
        F.when(trained, start).otherwise(0).alias("loss_start"),
        F.when(trained, start + F.length("text") + len(FOOTER) - 1).otherwise(0).alias("loss_end"))
