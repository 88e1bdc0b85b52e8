"""The products viewed by most sessions lately, for every hour, kept current while events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import utc_date
from tessera.operators.relational import top_k_per_group
from tessera.plans.shop import ecommerce_clean
from tessera.streaming.shop_stream import DEFAULT_TRIGGER, checked_batch, read_events

HOURS = 24
TOP = 10


def session_views(events: DataFrame) -> DataFrame:
    """Once for each hour, product and session with a view: ``hour`` (counted from 1970 in UTC), ``product_id``,
    ``user_session``. Events without a readable time, a product or a session are left out."""
    hour = (F.unix_seconds("event_hour") / 3600).cast("long")
    return (ecommerce_clean(events).where("event_type = 'view'")
            .select(hour.alias("hour"), "product_id", "user_session").dropna().distinct())


def trending_products(views: DataFrame, hours: int = HOURS, top: int = TOP) -> DataFrame:
    """The ``top`` products with most viewing sessions in the ``hours`` before each full hour ``window_end``;
    ties go to the smaller id. Windows without views have no row.

    A view counts until it is too old or its session views the product again. So a session adds one when it
    comes and takes one when it goes, and viewers are running sums of these few changes for each product: no
    view is copied into the windows that hold it."""
    same = Window.partitionBy("product_id", "user_session").orderBy("hour")
    last = F.least(F.col("hour") + hours, F.lead("hour").over(same))
    change = lambda hour, by: F.struct(hour.alias("hour"), F.lit(by).alias("by"))
    changes = (views.select("product_id", F.col("hour") + 1, last + 1).toDF("product_id", "first", "after")
               .select("product_id", F.inline(F.array(change(F.col("first"), 1), change(F.col("after"), -1))))
               .groupBy("product_id", "hour").agg(F.sum("by").alias("by")))
    product = Window.partitionBy("product_id").orderBy("hour")
    counts = (changes.select("product_id", "hour", F.sum("by").over(product).alias("viewers"),
                             F.lead("hour").over(product).alias("until")).where("viewers > 0")
              .select(F.explode(F.sequence("hour", F.col("until") - 1)).alias("hour"), "product_id", "viewers"))
    ranked = top_k_per_group(counts, ["hour"], [F.desc("viewers"), F.asc("product_id")], top)
    return ranked.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_end"), "rank", "product_id",
                         "viewers")


def _write(rows: DataFrame, path: str, *by: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def refresh_trending(batch: DataFrame, batch_id: int, root: str) -> None:
    """Brings the events of a micro-batch into ``root``'s lists.

    Views are stored by date and batch. A view counts in windows that end up to a day later, so the lists of its
    date and of the next one are made again from the views of these dates and the one before. Repeating a batch
    replaces its own views and changes nothing."""
    spark = batch.sparkSession
    date = utc_date(F.timestamp_seconds(F.col("hour") * 3600))
    views = session_views(batch).withColumn("view_date", date).withColumn("batch_id", F.lit(batch_id))
    views = views.persist()
    try:
        dates = [r[0] for r in views.select("view_date").distinct().collect()]
        if not dates:
            return
        _write(views.hint("rebalance", F.col("view_date")), f"{root}/views", "view_date", "batch_id")
    finally:
        views.unpersist()
    touched = (spark.createDataFrame([(d,) for d in dates], "day date")
               .select(F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct())
    touched = [r[0] for r in touched.collect()]
    stored = spark.read.parquet(f"{root}/views")
    near = stored.where(F.col("view_date").isin(touched) | F.date_add("view_date", 1).isin(touched))
    lists = (trending_products(near.select("hour", "product_id", "user_session").distinct())
             .withColumn("list_date", utc_date(F.col("window_end") - F.expr("INTERVAL 1 HOUR")))
             .where(F.col("list_date").isin(touched)))
    _write(lists.repartition("list_date"), f"{root}/lists", "list_date")


def trending_products_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                             trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keeps the lists under ``root`` equal to those of all events received so far, late ones included."""
    writer = (read_events(spark, landing, max_files=max_files).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda events, batch_id: refresh_trending(checked_batch(events), batch_id, root)))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_trending(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/lists").drop("list_date")


TRENDING_PRODUCTS_SQL = """
WITH v AS (SELECT product_id, user_session, date_trunc('hour', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) AS h
           FROM shop_events WHERE event_type = 'view' AND user_session IS NOT NULL),
c AS (SELECT h + to_hours(CAST(i AS INTEGER)) AS e, product_id, count(DISTINCT user_session) AS viewers
      FROM v, range(1, 25) r(i) WHERE h IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY viewers DESC, product_id) AS rank FROM c)
SELECT e AT TIME ZONE 'UTC' AS window_end, rank, product_id, viewers FROM n WHERE rank <= 10
"""
