"""Shop-event streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.columns import parse_utc_text, utc_date, utc_hour
from tessera.operators.quality import Check, gate, run_checks
from tessera.plans.shop import (RAW_SCHEMA, ecommerce_clean, hourly_brand,
                                purchase_session_counts)
from tessera.sources.imports import SchemaMismatchError, file_schemas
from tessera.sources.stores import replace_folder

DEFAULT_TRIGGER = {"availableNow": True}
FILE = "_landed_file"


def read_events(spark: SparkSession, landing: str, schema: str = RAW_SCHEMA,
                max_files: int | None = None) -> DataFrame:
    """Shop events landing as Parquet files anywhere under ``landing``, read with the declared
    schema (never inferred), and the path of each event's file as ``FILE``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing).select("*", F.col("_metadata.file_path").alias(FILE))


def require_columns(files: DataFrame, schema: StructType) -> None:
    """Raises unless every Parquet file in ``files`` (column ``path``) has just the declared columns.

    A file without a declared column reads as nulls there, and further columns are passed over, so
    only the files themselves tell."""
    name_and_type = lambda c: F.concat_ws(" ", c["name"], c["type"])
    want = ",".join(sorted(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    found = F.array_join(F.array_sort(F.transform("columns", name_and_type)), ",")
    differ = [r[0] for r in file_schemas(files.sparkSession, files)
              .where(~found.eqNullSafe(F.lit(want))).select("path").limit(20).collect()]
    if differ:
        raise SchemaMismatchError(f"columns differ from the declared ones in {differ}")


def checked_batch(batch: DataFrame, checks: Sequence[Check] = ()) -> DataFrame:
    """The events of a micro-batch, once its files and rows are found to be in order. A file whose
    columns differ from the declared ones and a failed check both raise."""
    events = batch.drop(FILE)
    require_columns(batch.select(F.col(FILE).alias("path")).distinct(), events.schema)
    if checks:
        gate(run_checks(events, checks))
    return events


def _run(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _write_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace the partitions that ``df`` has rows for. Each appears once it is complete."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def _append_batches(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    step: Callable[[DataFrame], DataFrame], checks: Sequence[Check],
                    trigger: dict | None, max_files: int | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = step(checked_batch(batch, checks)).withColumn("batch_id", F.lit(batch_id))
        _write_partitions(rows, table, "batch_id")

    return _run(read_events(spark, landing, max_files=max_files).writeStream
                .option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def ingest_events(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  trigger: dict | None = None, checks: Sequence[Check] = (),
                  max_files: int | None = None) -> StreamingQuery:
    """Append each newly landed file's rows to the raw events table exactly once.

    Every micro-batch is a partition of ``table`` that appears once it is completely written; a
    replayed batch replaces its own partition. A file whose columns do not match the declared schema
    fails its batch, as does a failed one of ``checks``; the batch then adds nothing and the stream
    stops. Once the file is corrected in its place, a restart loads it. ``max_files`` bounds the files of
    a batch. Read the table with ``read_metric_table``."""
    return _append_batches(spark, landing, table, checkpoint, lambda df: df, checks, trigger,
                           max_files)


def clean_events_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        trigger: dict | None = None, checks: Sequence[Check] = ()
                        ) -> StreamingQuery:
    """The hour-bucketing clean step applied to events as they land, stored and checked as by
    ``ingest_events``."""
    return _append_batches(spark, landing, table, checkpoint, ecommerce_clean, checks, trigger)


def session_measures(events: DataFrame) -> DataFrame:
    """Measures per hour, brand and session. They add up over batches, and distinct sessions become
    rows to count, so that no hour's sessions are ever gathered in one place."""
    purchase = F.col("event_type") == F.lit("purchase")
    return (events.withColumn("event_hour", utc_hour(parse_utc_text("event_time")))
            .groupBy("event_hour", "brand", "user_session")
            .agg(F.count_if(F.col("event_type") == F.lit("view")).alias("views"),
                 F.count("user_session").alias("events"), F.count_if(purchase).alias("products"),
                 F.sum(F.when(purchase, F.col("price").cast("decimal(28,10)"))).alias("revenue")))


def hourly_measures(sessions: DataFrame) -> DataFrame:
    """Hour-by-brand measures, without ``orders``, from stored session measures of any batches."""
    added = (sessions.groupBy("event_hour", "brand", "user_session")
             .agg(*[F.sum(c).alias(c) for c in ("views", "events", "products", "revenue")]))
    return (added.groupBy("event_hour", "brand")
            .agg(F.sum("views").alias("views"), F.count("user_session").alias("unique_sessions"),
                 F.sum("events").alias("total_sessions"),
                 F.sum("products").alias("purchased_products"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue")))


def hourly_metrics_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keeps ``table`` equal to the current hour-by-brand measures (read it with
    ``read_metric_table``). Each batch stores its session measures beside the table and then rewrites
    only the dates it has events of. No event is ever too late, so no session is forgotten;
    ``bounded_hourly_metrics_stream`` forgets them."""
    parts = f"{table.rstrip('/')}_sessions"

    def write(batch: DataFrame, batch_id: int) -> None:
        own = _dates(session_measures(checked_batch(batch))).withColumn("batch_id", F.lit(batch_id))
        _write_partitions(_by_date(own), parts, "event_date", "batch_id")
        if (stored := _stored(batch.sparkSession, parts)) is not None:
            touched = _of_touched_dates(stored, batch_id)
            _write_partitions(_by_date(_dates(hourly_measures(touched))), table, "event_date")

    return _run(read_events(spark, landing).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(write), trigger)


MEASURES = ["views", "unique_sessions", "total_sessions", "purchased_products", "revenue"]


def bounded_hourly_metrics_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                  lateness: str = "24 hours", trigger: dict | None = None,
                                  max_files: int | None = None) -> StreamingQuery:
    """Hour-by-brand measures whose working state stays bounded. Read them with
    ``read_bounded_metrics``.

    Only distinct sessions need a memory. It lies in Spark's state store, which drops an hour's sessions
    once an earlier batch has an event ``lateness`` or more after the end of that hour; a session that
    comes later still is not counted as a new one. All other measures are sums and take in every event.
    Each batch adds one row per hour and brand to ``table``, so nothing stored ever shrinks, and a
    replayed batch replaces its own rows."""
    source = read_events(spark, landing, max_files=max_files)
    declared = StructType([f for f in source.schema if f.name != FILE])
    hour = utc_hour(parse_utc_text("event_time"))
    events = source.withColumn("event_hour", hour)
    purchase = F.col("event_type") == F.lit("purchase")
    zero = F.lit(0).cast("long")
    counted = events.select(
        FILE, "event_hour", "brand", F.when(F.col("event_type") == F.lit("view"), 1).otherwise(zero).alias("views"),
        zero.alias("unique_sessions"), F.col("user_session").isNotNull().cast("long").alias("total_sessions"),
        F.when(purchase, 1).otherwise(zero).alias("purchased_products"),
        F.when(purchase, F.col("price")).otherwise(0).cast("decimal(28,10)").alias("revenue"))
    sessions = (events.where("user_session is not null")
                .withColumn("hour_end", F.col("event_hour") + F.expr("INTERVAL 1 HOUR"))
                .withWatermark("hour_end", lateness)
                .dropDuplicates(["hour_end", "brand", "user_session"])
                .select("event_hour", "brand", F.lit(1).cast("long").alias("unique_sessions")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Stored before anything else, for the state of a batch should be worked out only once.
        sums = (batch.groupBy(FILE, "event_hour", "brand").agg(*[F.sum(c).alias(c) for c in MEASURES])
                .persist())
        try:
            require_columns(sums.where(F.col(FILE).isNotNull()).select(F.col(FILE).alias("path")).distinct(),
                            declared)
            added = sums.groupBy("event_hour", "brand").agg(*[F.sum(c).alias(c) for c in MEASURES])
            _write_partitions(added.withColumn("batch_id", F.lit(batch_id)), table, "batch_id")
        finally:
            sums.unpersist()

    rows = counted.unionByName(sessions, allowMissingColumns=True)
    return _run(rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .foreachBatch(write), trigger)


def read_bounded_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The measures that ``bounded_hourly_metrics_stream`` has added up so far."""
    return (spark.read.parquet(table).groupBy("event_hour", "brand")
            .agg(*[F.sum(c).alias(c) for c in MEASURES]).withColumn("revenue", F.col("revenue").cast("double")))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first row."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _by_date(df: DataFrame) -> DataFrame:
    """Rows gathered by date for writing: few files for a small date, several tasks for a large one."""
    return df.hint("rebalance", F.col("event_date"))


def _of_touched_dates(stored: DataFrame, batch_id: int) -> DataFrame:
    """The stored rows of all dates for which batch ``batch_id`` brought rows."""
    dates = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("event_date")
             .distinct().collect()]
    touched = F.col("event_date").isin([d for d in dates if d is not None])
    return stored.where(touched | F.col("event_date").isNull() if None in dates else touched)


# --- metric tables kept equal to a full recomputation ------------------------------------------

def _dates(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_hour"))


def refresh_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of the dashboard refresh.

    1. The batch's clean events are written as partitions (event_date, batch_id) of the clean
       table with dynamic overwrite, so a replay of the batch replaces rather than appends. Rows
       are first gathered by date, so that a date has few files; Spark splits large dates.
    2. Dates touched by the batch are recomputed from the clean table (partition-pruned) for the
       purchase-session and hourly tables, again by dynamic partition overwrite: orders only
       relate events within one hour, so other dates cannot change.
    3. The brand order metrics span all time. Each batch stores its per-brand partial sums and
       the (brand, session) pairs of its purchases not seen in earlier batches; the metrics are
       sums over those two small tables, so no stored event is read again.
    """
    spark = batch.sparkSession
    clean = _dates(ecommerce_clean(batch)).withColumn("batch_id", F.lit(batch_id))
    _write_partitions(_by_date(clean), f"{root}/ecommerce_clean", "event_date", "batch_id")
    history = _stored(spark, f"{root}/ecommerce_clean")
    if history is None:
        return
    affected = _of_touched_dates(history, batch_id).drop("batch_id", "event_date")
    _write_partitions(_by_date(_dates(hourly_brand(affected))), f"{root}/ecommerce_metrics_base",
                      "event_date")
    _write_partitions(_by_date(_dates(purchase_session_counts(affected))),
                      f"{root}/purchase_sessions", "event_date")
    update_brand_metrics(history.where((F.col("batch_id") == batch_id)
                                       & (F.col("event_type") == "purchase")), batch_id, root)


def update_brand_metrics(purchases: DataFrame, batch_id: int, root: str) -> None:
    """Brand order metrics kept exact from per-batch partials: product counts and exact
    decimal revenue add up across batches, and each buying (brand, session) pair is stored once,
    in the first batch that saw it (a replayed batch ignores only its own earlier pairs)."""
    spark = purchases.sparkSession
    partial = (purchases.groupBy("brand")
               .agg(F.count("product_id").alias("products"),
                    F.sum(F.col("price").cast("decimal(28,10)")).alias("revenue"))
               .withColumn("batch_id", F.lit(batch_id)))
    _write_partitions(partial, f"{root}/brand_partials", "batch_id")
    pairs = (purchases.where(F.col("user_session").isNotNull())
             .select("brand", "user_session").distinct())
    stored = _stored(spark, f"{root}/brand_sessions")
    if stored is not None:
        seen = stored.where(F.col("batch_id") != batch_id).select("brand", "user_session")
        cond = pairs["brand"].eqNullSafe(seen["brand"]) & (
            pairs["user_session"] == seen["user_session"])
        pairs = pairs.join(seen, cond, "left_anti")
    _write_partitions(pairs.withColumn("batch_id", F.lit(batch_id)), f"{root}/brand_sessions",
                      "batch_id")
    stored = _stored(spark, f"{root}/brand_partials")
    if stored is None:                         # no purchase so far
        return
    totals = stored.groupBy("brand").agg(F.sum("products").alias("products"),
                                         F.sum("revenue").alias("revenue"))
    pairs = _stored(spark, f"{root}/brand_sessions")
    if pairs is None:                          # no buying session with a session id so far
        pairs = spark.createDataFrame([], "brand string")
    sessions = pairs.groupBy("brand").agg(F.count(F.lit(1)).alias("sessions"))
    metrics = (totals.join(sessions, totals["brand"].eqNullSafe(sessions["brand"]), "left")
               .select(totals["brand"],
                       F.try_divide(F.col("products").cast("double"),
                                    F.coalesce(F.col("sessions"), F.lit(0)).cast("double"))
                       .alias("products_per_user_session"),
                       F.round(F.col("revenue"), 2).cast("double").alias("revenue")))
    replace_folder(spark, f"{root}/metrics_orders", metrics.write.parquet)


def dashboard_refresh_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keeps ``root``'s clean events and three metric tables equal to their batch results over
    every event received so far, late events included."""
    writer = (read_events(spark, landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: refresh_batch(checked_batch(df), bid, root)))
    return _run(writer, trigger)


def read_metric_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table kept by one of these streams, without the columns it is partitioned by."""
    return spark.read.parquet(f"{root}/{name}").drop("event_date", "batch_id")
