"""Storing tables as Parquet under a root folder, replacing the previous version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import store_root


def resolve_root(spark: SparkSession, root: str | None) -> str:
    return (root or store_root(spark)).rstrip("/")


def switch_folder(spark: SparkSession, written: str, path: str) -> None:
    """Put the complete folder ``written`` in the place of ``path``. What was there moves to
    ``.superseded`` beside it and is kept; if the switch fails, it moves back."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    new, target = make(written), make(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    old = None
    if fs.exists(target):
        fs.mkdirs(make(target.getParent(), ".superseded"))
        old = make(target.getParent(), f".superseded/{target.getName()}-{uuid.uuid4().hex}")
        if not fs.rename(target, old):
            raise OSError(f"{path} could not be moved aside")
    if not fs.rename(new, target):
        if old is not None:
            fs.rename(old, target)
        raise OSError(f"{written} could not take the place of {path}")


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, which takes its place once it is complete:
    a failed write leaves what readers see as it was."""
    path = path.rstrip("/")
    last = path.rpartition("/")[2]
    write(written := f"{path[:len(path) - len(last)]}.{last}-{uuid.uuid4().hex}")
    switch_folder(spark, written, path)


def store_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (),
                max_records_per_file: int | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``root/name`` replacing what was there (``mode='append'`` adds to it), and
    return the stored table.

    A replacing write goes to a new folder that takes the table's place once it is complete, so a
    failed write leaves the old table as it was. The write is one Spark job; a failed task is retried
    by Spark, and the commit protocol makes only completed files visible. No repartition is forced: each task writes its own files, so
    the write is as parallel as the input.
    """
    path = f"{root}/{name}"
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if mode == "append":
        writer.parquet(path)
    else:
        replace_folder(df.sparkSession, path, writer.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def upsert_records(catalog, table: str, updates: DataFrame, key: list[str],
                   order_by: Sequence[Column] = ()) -> DataFrame:
    """New version of ``table`` in ``catalog``: its records whose key is not in ``updates``, plus
    ``updates`` (one record per key; the update wins). Of several updates to a key the first in
    ``order_by`` counts, such as ``[F.desc("changed_at")]``; without it they should be equal, for any
    of them may be kept. Creates the table when missing. The new
    version is written, then published, so readers switch only once it is complete. Keys are
    compared null-safely."""
    from tessera.operators.publish import Catalog
    assert isinstance(catalog, Catalog)
    if order_by:
        place = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
        fresh = updates.withColumn("_place", place).where("_place = 1").drop("_place")
    else:
        fresh = updates.dropDuplicates(key)
    try:
        current = catalog.read(table).dropDuplicates(key)
    except LookupError:
        current = None
    if current is None:
        merged = fresh
    else:
        cond = None
        for k in key:
            c = current[k].eqNullSafe(fresh[k])
            cond = c if cond is None else cond & c
        kept = current.join(fresh.select(*key), cond, "left_anti")
        merged = kept.select(*fresh.columns).unionByName(fresh)
    catalog.write_audit_publish(merged, table, message=f"upsert by {', '.join(key)}")
    return catalog.read(table)
