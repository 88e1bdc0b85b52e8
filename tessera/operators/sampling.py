"""Exact-size uniform sampling, distributed (no row passes through one task beyond the rows
being returned)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_n(df: DataFrame, n: int, seed: int = 42, total: int | None = None) -> DataFrame:
    """Exactly ``min(n, count)`` rows of ``df`` drawn uniformly without replacement.

    Every row gets an independent uniform key from ``rand(seed)`` (repeatable for the same input
    partitioning). Rows under a threshold a few standard deviations above ``n / count`` are kept
    and checkpointed to the session's shared checkpoint folder; the count and the removal of the
    small excess over ``n`` (the largest keys, dropped with an anti join) then work on
    that checkpoint. The input is scanned twice (once when ``total`` is given by the caller).
    Repeated input rows are distinct rows: each carries its own key and id.
    """
    from tessera.session import checkpoint_dir
    if total is None:
        total = df.count()
    if total <= n:
        return df
    checkpoint_dir(df.sparkSession)            # make sure a shared checkpoint folder is set
    keyed = (df.withColumn("_u", F.rand(seed))
             .withColumn("_rid", F.monotonically_increasing_id()))
    p = n / total
    threshold = min(1.0, p + 6.0 * math.sqrt(p * (1.0 - p) / total) + 1.0 / total)
    while True:
        candidates = keyed.where(F.col("_u") < threshold).checkpoint(eager=True)
        found = candidates.count()
        if found >= n or threshold >= 1.0:
            break
        threshold = min(1.0, threshold * 2.0)
    excess = found - n
    if excess > 0:
        drop = (candidates.orderBy(F.desc("_u"), F.desc("_rid")).limit(excess)
                .select("_rid"))
        candidates = candidates.join(drop, "_rid", "left_anti")
    return candidates.drop("_u", "_rid")
