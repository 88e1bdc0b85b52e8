"""Lookups, ranking, top-k and sampling over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left lookup: every fact row kept once per matching dimension row (nulls where none match);
    the dimension key column is dropped. Spark broadcasts the dimension if its bytes are within
    ``spark.sql.autoBroadcastJoinThreshold``, else both sides are shuffled by key."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left").drop(dim[dim_key])


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
              limit: int | None = None) -> DataFrame:
    """Rows sorted by ``order`` with a unique 1-based rank; the first ``limit`` only when given.

    With a limit the plan is a top-k (``TakeOrderedAndProject``) followed by numbering of at
    most ``limit`` rows, so no full sort and no single-partition window over all rows.
    """
    ordered = df.orderBy(*order)
    if limit is not None:
        ordered = ordered.limit(limit)
        w = Window.orderBy(*order)
        return ordered.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)
    # Unbounded ranking: a global sort (range-partitioned), then per-partition offsets.
    ranked = with_global_rank(ordered, rank_col)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def with_global_rank(sorted_df: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1..n without moving them to one task.

    ``monotonically_increasing_id`` holds the partition index in its upper bits and the row's
    position within the partition in its lower 33 bits; adding the running count of the earlier
    partitions (one small row per partition, broadcast) gives the global position. No extra
    exchange of the rows is needed.

    The tagged rows are checkpointed first. Counted from a sort of their own, they could be cut
    into other partitions than the rows that take the counts."""
    cols = sorted_df.columns
    checkpoint_dir(sorted_df.sparkSession)
    tagged = (sorted_df.withColumn("_pid", F.spark_partition_id().cast("long"))
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select((F.col("_off") + position + 1).cast("long").alias(rank_col), *cols))


def top_k(df: DataFrame, by: Column | str, k: int, tie_break: Sequence[Column] = ()) -> DataFrame:
    """The ``k`` largest rows by ``by`` (ties by ``tie_break``), planned as a top-k."""
    by = F.col(by) if isinstance(by, str) else by
    return df.orderBy(by.desc_nulls_last(), *tie_break).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group in ``order``, numbered 1..k. Spark plans the filter on
    ``row_number`` as a group limit, so each task keeps only k rows per group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def with_global_max(df: DataFrame, c: str, alias: str) -> DataFrame:
    """Every row tagged with the maximum of ``c`` over the whole input: an uncorrelated scalar
    subquery, computed once and inlined as a literal into the scan of ``df``."""
    return df.sparkSession.sql(
        f"SELECT *, (SELECT max(`{c}`) FROM {{t}}) AS `{alias}` FROM {{t}}", t=df)


def value_counts(df: DataFrame, c: str, k: int | None = None) -> DataFrame:
    """Rows per value of ``c`` (null is a value of its own), most frequent first; the ``k``
    most frequent only when given (ties by value, nulls last)."""
    counts = df.groupBy(c).agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.desc("count"), F.asc_nulls_last(c))
    return ordered.limit(k) if k is not None else ordered
