"""What changed between the versions of a published table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.publish import Catalog


def version_changes(catalog: Catalog, table: str, key: Sequence[str], since: int | None = None) -> DataFrame:
    """One row for every key whose record differs between a version and the one before it.

    ``to_seq`` names the later version and ``change`` is ``added``, ``removed`` or ``changed``; ``old`` and
    ``new`` hold the other columns of the record, null where the version has none. ``key`` must be unique in
    every version; null keys are compared like others. With ``since``, versions before that one are left out.

    Each version's rows are sent once as what it brings and once as what the next one replaces, so all versions
    are compared in a single aggregation, without joining any of them."""
    seqs = [r["seq"] for r in catalog.log().where((F.col("table_name") == table) & (F.col("mode") != "LABEL"))
            .select("seq").distinct().orderBy("seq").collect() if since is None or r["seq"] >= since]
    sides = []
    for seq, following in zip(seqs, [*seqs[1:], None]):
        rows = catalog.read_as_of(table, seq)
        record = F.struct(*[c for c in rows.columns if c not in key])
        nothing = F.lit(None).cast(rows.select(record.alias("r")).schema["r"].dataType)
        if seq != seqs[0]:
            sides.append(rows.select(F.lit(seq).cast("long").alias("to_seq"), *key, nothing.alias("old"),
                                     record.alias("new")))
        if following is not None:
            sides.append(rows.select(F.lit(following).cast("long").alias("to_seq"), *key, record.alias("old"),
                                     nothing.alias("new")))
    if not sides:
        raise LookupError(f"{table} has fewer than two versions to compare")
    pairs = (reduce(DataFrame.unionByName, sides).groupBy("to_seq", *key)
             .agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select("to_seq", *key, change.alias("change"),
                                                                     "old", "new")
