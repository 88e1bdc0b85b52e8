"""What shop sessions lead to: carts left behind, views that come before purchases, and the current price of
every product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import is_number, parse_utc_text
from tessera.sources.keyed_parts import read_parts, update_parts
from tessera.sources.tables import read_table

CART_STEPS = ["cart", "remove_from_cart", "purchase"]       # in this order at equal times


def carts_left(events: DataFrame) -> DataFrame:
    """Products that a session put in the cart and neither removed nor bought afterwards, with the time and
    price of the last such step (the highest price of several at that time).

    The last step is a maximum over (time, step, price), so each session's rows are reduced before they are
    shuffled, and repeated or late rows change nothing."""
    step = F.array_position(F.array(*map(F.lit, CART_STEPS)), F.col("event_type"))
    return (events.select("user_session", "product_id", parse_utc_text("event_time").alias("time"),
                          step.alias("step"), "price")
            .where("step > 0 AND user_session IS NOT NULL AND time IS NOT NULL")
            .groupBy("user_session", "product_id").agg(F.max(F.struct("time", "step", "price")).alias("last"))
            .where("last.step = 1")
            .select("user_session", "product_id", F.col("last.time").alias("carted_at"), "last.price"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts_left(read_table(spark, data_dir, "shop_events"))


def credit_views(events: DataFrame) -> DataFrame:
    """Purchases and their revenue by the brand bought and the brand that the session viewed last before.

    A view at the time of the purchase counts; of several views at one time the smallest product id does,
    then the brand that sorts first. Purchases without a session, a time or an earlier view have
    ``has_view`` false."""
    timed = events.select("event_type", "user_session", "product_id", "brand", "price",
                          parse_utc_text("event_time").alias("time"))
    known = F.col("user_session").isNotNull() & F.col("time").isNotNull()
    first = F.struct("product_id", F.col("brand").isNull().alias("unnamed"), "brand")
    views = (timed.where(known & (F.col("event_type") == "view"))
             .groupBy("user_session", "time").agg(F.min(first).alias("view")))
    purchases = timed.where("event_type = 'purchase'").select("user_session", "time", "brand", "price")
    before = (Window.partitionBy("user_session").orderBy("time", F.col("view").isNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    found = (views.withColumn("bought", F.lit(False))
             .unionByName(purchases.where(known).withColumn("bought", F.lit(True)), allowMissingColumns=True)
             .withColumn("seen", F.last("view", ignorenulls=True).over(before)).where("bought"))
    found = found.select(F.col("seen").isNotNull().alias("has_view"), F.col("seen.brand").alias("viewed_brand"),
                         F.col("brand").alias("bought_brand"), "price")
    alone = purchases.where(~known).select(F.lit(False).alias("has_view"), F.lit(None).cast("string").alias(
        "viewed_brand"), F.col("brand").alias("bought_brand"), "price")
    return (found.unionByName(alone).groupBy("has_view", "viewed_brand", "bought_brand")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(F.col("price").cast("decimal(28,10)")).cast("double").alias("revenue")))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_views(read_table(spark, data_dir, "shop_events"))


def newest_prices(prices: DataFrame) -> DataFrame:
    """Per product its latest price; the highest one if several share that time."""
    return (prices.groupBy("product_id").agg(F.max(F.struct("price_time", "price")).alias("last"))
            .select("product_id", "last.price", "last.price_time"))


def update_prices(events: DataFrame, path: str, parts: int = 64) -> None:
    """Brings a batch of shop events into the price table at ``path`` (read it with ``read_parts``).

    The newest event of a product wins, whatever order batches arrive in, so late and repeated batches do no
    harm. Events without a time or a price are passed over."""
    batch = newest_prices(events.select("product_id", "price", parse_utc_text("event_time").alias("price_time"))
                          .where(F.col("price_time").isNotNull() & is_number("price")))
    update_parts(batch, path, ["product_id"], lambda stored, new: new if stored is None else
                 newest_prices(stored.unionByName(new)), parts)


def current_prices(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path)


_TIMED = """e AS (SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AT TIME ZONE 'UTC' AS t
                  FROM shop_events)"""
ABANDONED_CARTS_SQL = f"""
WITH {_TIMED},
s AS (SELECT *, list_position(['cart', 'remove_from_cart', 'purchase'], event_type) AS step,
             row_number() OVER (PARTITION BY user_session, product_id ORDER BY t DESC, step DESC, price DESC) AS n
      FROM e WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')
               AND user_session IS NOT NULL AND t IS NOT NULL)
SELECT user_session, product_id, t AS carted_at, price FROM s WHERE n = 1 AND step = 1
"""
LATEST_PRODUCT_PRICES_SQL = f"""
WITH {_TIMED},
s AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY t DESC, price DESC) AS n
      FROM e WHERE t IS NOT NULL AND NOT isnan(price))
SELECT product_id, price, t AS price_time FROM s WHERE n = 1
"""
PURCHASE_ATTRIBUTION_SQL = f"""
WITH {_TIMED},
v AS (SELECT *, row_number() OVER (PARTITION BY user_session, t ORDER BY product_id, brand NULLS LAST) AS n
      FROM e WHERE event_type = 'view' AND user_session IS NOT NULL AND t IS NOT NULL),
p AS (SELECT * FROM e WHERE event_type = 'purchase')
SELECT v.t IS NOT NULL AS has_view, v.brand AS viewed_brand, p.brand AS bought_brand, count(*) AS purchases,
       sum(p.price) AS revenue
FROM p ASOF LEFT JOIN (SELECT * FROM v WHERE n = 1) v ON p.user_session = v.user_session AND p.t >= v.t
GROUP BY ALL
"""
