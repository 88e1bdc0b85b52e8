"""Near-real-time ingest in which every landed file is checked before readers see it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import parse_utc_text, utc_date
from tessera.operators.publish import Catalog
from tessera.operators.quality import Check
from tessera.sources.imports import SchemaMismatchError
from tessera.streaming.shop_stream import DEFAULT_TRIGGER, FILE, checked_batch, read_events

TABLE = "events"
REPORT = ("file string, event_date date, row_count bigint, observed map<string,bigint>, error string, "
          "published boolean, batch_id bigint")


def _publish_id(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def audited_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                   checks: Sequence[Check], trigger: dict | None = None) -> StreamingQuery:
    """Loads landed shop-event files one by one into the table ``events`` of the catalog at ``root``.

    A file is first written where no reader looks, under the id of its batch, and then checked. If all
    ``checks`` pass, one log entry makes its rows visible together. If one fails, or the file's columns are
    not the declared ones, its rows stay hidden (``held_back`` reads them) and the next file is
    handled as usual. A replayed batch takes the place of its first attempt. ``ingest_report`` tells what
    became of every file."""
    def load(batch: DataFrame, batch_id: int) -> None:
        session, error = batch.sparkSession, None
        file = batch.select(FILE).first()
        if file is None:            # a file without rows
            return
        try:
            events = checked_batch(batch)
        except SchemaMismatchError as e:
            events, error = batch.drop(FILE), str(e)
        catalog = Catalog(session, root)
        written = catalog.write_candidate(events, TABLE, _publish_id(batch_id))
        found = written.agg(
            F.min(utc_date(parse_utc_text("event_time"))).alias("event_date"), F.count(F.lit(1)).alias("n"),
            *[c.observed.cast("long").alias(f"c{i}") for i, c in enumerate(checks)]).first()
        observed = {f"{c.name} {c.column}": found[f"c{i}"] for i, c in enumerate(checks)}
        good = error is None and not any(observed.values())
        if good:
            catalog.commit([TABLE], _publish_id(batch_id), "APPEND", message=f"load {file[0]}")
        row = (file[0], found["event_date"], found["n"], observed, error, good, batch_id)
        (session.createDataFrame([row], REPORT).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/report"))

    return (read_events(spark, landing, max_files=1).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(load).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded file, in order: its path and earliest UTC date, ``row_count``, what each check
    observed, whether it was ``published``, and ``visible_rows``, the rows that readers see after it."""
    seen = F.sum(F.when(F.col("published"), F.col("row_count")).otherwise(0)).over(Window.orderBy("batch_id"))
    return spark.read.schema(REPORT).parquet(f"{root}/report").withColumn("visible_rows", seen)


def visible_events(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).read(TABLE)


def held_back(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The rows of one batch as it was written, published or not."""
    return Catalog(spark, root).read_version(TABLE, _publish_id(batch_id))
