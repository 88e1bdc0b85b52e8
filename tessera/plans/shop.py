"""Shop clickstream jobs: hour-bucketed events, purchase sessions, brand and hourly metrics,
dashboard KPIs, samples and exports.

``hourly_brand_metrics`` is the base table of the dashboards; the daily and hourly KPIs are sums
over it. Counting a buying session under every brand it touched in the hour is the metric's
definition, so dashboard sums count such a session more than once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (closed_range, decimal_sum, parse_utc_text, utc, utc_date,
                                       utc_hour)
from tessera.operators.sampling import sample_n
from tessera.sources.exports import export_jsonl
from tessera.sources.stores import resolve_root, store_table
from tessera.sources.tables import read_table

RAW_SCHEMA = ("event_time string, event_type string, product_id bigint, category_id bigint, "
              "category_code string, brand string, price double, user_id bigint, "
              "user_session string")
CLEAN_COLUMNS = ["event_hour", "event_type", "product_id", "brand", "price", "user_id",
                 "user_session"]


def _purchase() -> Column:
    return F.col("event_type") == F.lit("purchase")


def ecommerce_clean(events: DataFrame) -> DataFrame:
    """One row per event: ``event_hour`` = UTC hour of ``event_time`` (null when the text does
    not parse) and the columns the metrics need. Drops no row."""
    return events.select(utc_hour(parse_utc_text("event_time")).alias("event_hour"),
                         *CLEAN_COLUMNS[1:])


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ecommerce_clean(read_table(spark, data_dir, "shop_events"))


def shop_events_clean(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the clean events as ``ecommerce_clean`` and returns them."""
    return store_table(clean_events(spark, data_dir), resolve_root(spark, store), "ecommerce_clean")


# --- metrics ------------------------------------------------------------------------------------

def purchase_session_counts(clean: DataFrame) -> DataFrame:
    """Purchase events per (session, hour); a null session is its own group."""
    return (clean.where(_purchase())
            .groupBy(F.col("user_session").alias("purchase_session"), "event_hour")
            .agg(F.count(F.lit(1)).alias("session_count"))
            .orderBy("event_hour"))


def brand_metrics(clean: DataFrame) -> DataFrame:
    """Per brand over purchases: non-null products per distinct non-null session (null when no
    session), and revenue as an exact decimal sum rounded to cents; highest revenue first."""
    purchases = clean.where(_purchase())
    return (purchases.groupBy("brand")
            .agg(F.try_divide(F.count("product_id").cast("double"),
                              F.count_distinct("user_session").cast("double"))
                 .alias("products_per_user_session"),
                 decimal_sum("price").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue")))


def hourly_brand(clean: DataFrame) -> DataFrame:
    """Hour-by-brand measures: views, unique and total sessions, orders, purchased products and
    revenue (0 when nothing was bought).

    Two aggregation levels instead of a join of the events with their own purchase sessions:
    1. per (hour, session, brand), with map-side partial aggregation;
    2. a window over (hour, session) of those small rows marks sessions that bought anything in
       the hour under any brand; then per (hour, brand).
    Raw events are shuffled once, already reduced; a heavy session or brand is collapsed by the
    partial aggregates before any exchange.
    """
    is_purchase = _purchase()
    per_session = (clean.groupBy("event_hour", "user_session", "brand")
                   .agg(F.count_if(F.col("event_type") == F.lit("view")).alias("views"),
                        F.count(F.lit(1)).alias("rows"),
                        F.count_if(is_purchase).alias("purchases"),
                        F.sum(F.when(is_purchase, F.col("price").cast("decimal(28,10)")))
                        .alias("revenue")))
    bought = F.max(F.col("purchases") > 0).over(
        Window.partitionBy("event_hour", "user_session"))
    flagged = per_session.withColumn(
        "bought", F.when(F.col("user_session").isNotNull(), bought).otherwise(F.lit(False)))
    with_session = F.col("user_session").isNotNull()
    return (flagged.groupBy("event_hour", "brand")
            .agg(F.sum("views").cast("long").alias("views"),
                 F.count_if(with_session).cast("long").alias("unique_sessions"),
                 F.sum(F.when(with_session, F.col("rows")).otherwise(0)).cast("long")
                 .alias("total_sessions"),
                 F.count_if(with_session & F.col("bought")).cast("long").alias("orders"),
                 F.sum("purchases").cast("long").alias("purchased_products"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue")))


def purchase_sessions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores purchase counts per session and hour as ``purchase_sessions``."""
    result = purchase_session_counts(clean_events(spark, data_dir))
    return store_table(result, resolve_root(spark, store), "purchase_sessions").orderBy("event_hour")


def brand_order_metrics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the per-brand order metrics as ``metrics_orders``."""
    result = brand_metrics(clean_events(spark, data_dir))
    return store_table(result, resolve_root(spark, store), "metrics_orders").orderBy(
        F.desc_nulls_last("revenue"))


def hourly_brand_metrics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the hour-by-brand base table as ``ecommerce_metrics_base``."""
    result = hourly_brand(clean_events(spark, data_dir))
    return store_table(result, resolve_root(spark, store), "ecommerce_metrics_base")


# --- dashboard KPIs -----------------------------------------------------------------------------

def _percent_2dp(num: Column, den: Column) -> Column:
    """100 * num / den rounded half away from zero to 2 places, exactly, for counts >= 0;
    null when den is 0."""
    n = num.cast("decimal(38,0)") * F.lit(10000)
    d = den.cast("decimal(38,0)")
    q = F.floor((n * 2 + d) / (d * 2))
    return F.when(den != 0, (q / F.lit(100)).cast("double"))


def daily_kpis(base: DataFrame) -> DataFrame:
    """Per UTC date: revenue, orders, visitors (sums of per-brand session counts) and conversion
    rate in percent; latest day first."""
    return (base.groupBy(utc_date("event_hour").alias("date"))
            .agg(F.sum(F.col("revenue").cast("decimal(28,10)")).cast("double")
                 .alias("total_revenue"),
                 F.sum("orders").cast("long").alias("total_orders"),
                 F.sum("unique_sessions").cast("long").alias("unique_visitors"))
            .withColumn("conversion_rate", _percent_2dp(F.col("total_orders"),
                                                        F.col("unique_visitors")))
            .orderBy(F.desc("date")))


def hourly_kpis(base: DataFrame) -> DataFrame:
    """Per hour over all brands, with click-through rate = orders / unique sessions."""
    return (base.groupBy("event_hour")
            .agg(F.sum("views").cast("long").alias("views"),
                 F.sum("purchased_products").cast("long").alias("purchased_products"),
                 F.sum(F.col("revenue").cast("decimal(28,10)")).cast("double").alias("revenue"),
                 F.sum("unique_sessions").cast("long").alias("unique_sessions"),
                 F.sum("total_sessions").cast("long").alias("total_sessions"),
                 F.sum("orders").cast("long").alias("orders"))
            .withColumn("click_through_rate",
                        F.try_divide(F.col("orders").cast("double"),
                                     F.col("unique_sessions").cast("double")))
            .orderBy(F.desc("event_hour")))


def period_deltas(hourly: DataFrame) -> DataFrame:
    """Hour-over-hour percent change against the next earlier hour present.

    The window has no partition key, but its input is one row per hour (already aggregated),
    so a single task holds at most a few hundred thousand rows even over decades."""
    w = Window.orderBy("event_hour")

    def delta(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(prev != 0, F.lit(100.0) * (F.col(c) - prev) / prev).cast("double")
    return hourly.select("event_hour",
                         delta("revenue").alias("revenue_delta"),
                         delta("total_sessions").alias("total_sessions_delta"),
                         delta("orders").alias("orders_delta"),
                         delta("click_through_rate").alias("click_through_rate_delta"))


def daily_shop_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_kpis(hourly_brand(clean_events(spark, data_dir)))


def hourly_shop_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_kpis(hourly_brand(clean_events(spark, data_dir)))


def hourly_kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_deltas(hourly_kpis(hourly_brand(clean_events(spark, data_dir))))


# --- samples, summaries and exports -------------------------------------------------------------

def window_sample(clean: DataFrame, lo=utc(2024, 1, 19), hi=utc(2024, 1, 21),
                  n: int = 2_000_000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows in window)`` clean events with ``lo <= event_hour <= hi``, drawn
    uniformly without replacement, each tagged with the latest ``event_hour`` of the whole
    input (``max_hour``). One aggregation pass gives both the latest hour and the window's row
    count; the sample then needs one more pass."""
    in_range = closed_range("event_hour", lo, hi)
    stats = clean.agg(F.max("event_hour").alias("mx"), F.count_if(in_range).alias("n")).first()
    in_window = (clean.where(in_range).drop("event_hour")
                 .withColumn("max_hour", F.lit(stats["mx"]).cast("timestamp")))
    return sample_n(in_window, n, seed, total=stats["n"])


def event_window_sample(spark: SparkSession, data_dir: str, n: int = 2_000_000,
                        seed: int = 42) -> DataFrame:
    return window_sample(clean_events(spark, data_dir), n=n, seed=seed)


def category_totals(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Per category over complete purchase rows (no null in any column): exact price total to
    cents and count, stamped with the run time."""
    stamp = now or datetime.now(timezone.utc)
    complete = events.na.drop("any").where(_purchase())
    return (complete.groupBy("category_code")
            .agg(decimal_sum("price").alias("total_price"),
                 F.count(F.lit(1)).alias("purchases"))
            .withColumn("created_at", F.lit(stamp).cast("timestamp")))


def category_summary(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return category_totals(read_table(spark, data_dir, "shop_events"), now)


def shop_kpis_jsonl_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return export_jsonl(daily_shop_kpis(spark, data_dir),
                        f"{resolve_root(spark, store)}/exports/daily_shop_kpis_jsonl")


# --- SQL statements of the same results, for cross-checking with another engine ----------------

CLEAN_SQL = """
SELECT to_timestamp(floor(epoch(timezone('UTC', try_strptime(event_time,
         '%Y-%m-%d %H:%M:%S UTC'))) / 3600) * 3600) AS event_hour,
       event_type, product_id, brand, price, user_id, user_session
FROM shop_events
"""

PURCHASE_SESSIONS_SQL = """
SELECT user_session AS purchase_session, event_hour, count(*) AS session_count
FROM (""" + CLEAN_SQL + """) c WHERE event_type = 'purchase'
GROUP BY user_session, event_hour ORDER BY event_hour
"""

BRAND_ORDER_METRICS_SQL = """
SELECT brand,
       CASE WHEN count(DISTINCT user_session) = 0 THEN NULL
            ELSE count(product_id)::DOUBLE / count(DISTINCT user_session) END
         AS products_per_user_session,
       round(sum(price::DECIMAL(28,10)), 2)::DOUBLE AS revenue
FROM (""" + CLEAN_SQL + """) c WHERE event_type = 'purchase'
GROUP BY brand ORDER BY revenue DESC
"""

HOURLY_BRAND_METRICS_SQL = """
WITH c AS (""" + CLEAN_SQL + """),
ps AS (SELECT DISTINCT user_session, event_hour FROM c
       WHERE event_type = 'purchase' AND user_session IS NOT NULL)
SELECT c.event_hour, c.brand,
       count(*) FILTER (WHERE c.event_type = 'view') AS views,
       count(DISTINCT c.user_session) AS unique_sessions,
       count(c.user_session) AS total_sessions,
       count(DISTINCT ps.user_session) AS orders,
       count(*) FILTER (WHERE c.event_type = 'purchase') AS purchased_products,
       coalesce(sum(c.price) FILTER (WHERE c.event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM c LEFT JOIN ps ON c.user_session = ps.user_session AND c.event_hour = ps.event_hour
GROUP BY c.event_hour, c.brand
"""

DAILY_SHOP_KPIS_SQL = """
SELECT CAST(timezone('UTC', event_hour) AS DATE) AS date, sum(revenue) AS total_revenue,
       sum(orders)::BIGINT AS total_orders, sum(unique_sessions)::BIGINT AS unique_visitors,
       CASE WHEN sum(unique_sessions) = 0 THEN NULL
            ELSE floor((sum(orders) * 20000 + sum(unique_sessions))
                       / (2 * sum(unique_sessions))) / 100.0 END AS conversion_rate
FROM (""" + HOURLY_BRAND_METRICS_SQL + """) b
GROUP BY 1 ORDER BY 1 DESC
"""

HOURLY_SHOP_KPIS_SQL = """
SELECT event_hour, sum(views)::BIGINT AS views,
       sum(purchased_products)::BIGINT AS purchased_products, sum(revenue) AS revenue,
       sum(unique_sessions)::BIGINT AS unique_sessions,
       sum(total_sessions)::BIGINT AS total_sessions, sum(orders)::BIGINT AS orders,
       CASE WHEN sum(unique_sessions) = 0 THEN NULL
            ELSE sum(orders)::DOUBLE / sum(unique_sessions) END AS click_through_rate
FROM (""" + HOURLY_BRAND_METRICS_SQL + """) b
GROUP BY event_hour ORDER BY event_hour DESC
"""

HOURLY_KPI_DELTAS_SQL = """
WITH h AS (""" + HOURLY_SHOP_KPIS_SQL + """),
l AS (SELECT event_hour, revenue, total_sessions, orders, click_through_rate,
             lag(revenue) OVER w AS p_rev, lag(total_sessions) OVER w AS p_ses,
             lag(orders) OVER w AS p_ord, lag(click_through_rate) OVER w AS p_ctr
      FROM h WINDOW w AS (ORDER BY event_hour))
SELECT event_hour,
       CASE WHEN p_rev <> 0 THEN 100.0 * (revenue - p_rev) / p_rev END AS revenue_delta,
       CASE WHEN p_ses <> 0 THEN 100.0 * (total_sessions - p_ses) / p_ses END
         AS total_sessions_delta,
       CASE WHEN p_ord <> 0 THEN 100.0 * (orders - p_ord) / p_ord END AS orders_delta,
       CASE WHEN p_ctr <> 0 THEN 100.0 * (click_through_rate - p_ctr) / p_ctr END
         AS click_through_rate_delta
FROM l
"""

HOURLY_BRAND_METRICS_STREAM_SQL = """
SELECT event_hour, brand, views, unique_sessions, total_sessions, purchased_products, revenue
FROM (""" + HOURLY_BRAND_METRICS_SQL + """) h
"""
