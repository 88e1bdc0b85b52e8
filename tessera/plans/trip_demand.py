"""How many trips run at once, and how many will begin: fleet peaks and demand by zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import MICROS_PER_HOUR, time_range, utc, utc_date
from tessera.sources.tables import read_table

HOURS_PER_WEEK = 168


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Per operator and UTC date the most trips under way at one moment, and the first such moment.

    A trip runs from its pickup to just before its dropoff. It is cut at full hours, so every operator's
    hour is counted by itself: no task holds an operator's whole history."""
    start, end = F.unix_micros("pickup_datetime"), F.unix_micros("dropoff_datetime")
    hour_of = lambda micros: F.floor(micros / F.lit(MICROS_PER_HOUR))
    cut = (trips.select("hvfhs_license_num", start.alias("start"), end.alias("end")).where("end > start")
           .withColumn("hour", F.explode(F.sequence(hour_of(F.col("start")), hour_of(F.col("end") - 1)))))
    begins = F.greatest("start", F.col("hour") * MICROS_PER_HOUR)
    steps = F.array(F.struct(begins.alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    hour = Window.partitionBy("hvfhs_license_num", "hour")
    running = hour.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    changes = (cut.select("hvfhs_license_num", "hour", F.inline(steps))
               .where(F.col("at") < (F.col("hour") + 1) * MICROS_PER_HOUR)
               .groupBy("hvfhs_license_num", "hour", "at").agg(F.sum("step").alias("step"))
               .withColumn("trips", F.sum("step").over(running)))
    peak = F.max(F.struct("trips", (-F.col("at")).alias("early")))
    at = F.timestamp_micros(-F.col("peak.early"))
    return (changes.withColumn("date", utc_date(F.timestamp_micros("at")))
            .groupBy("hvfhs_license_num", "date").agg(peak.alias("peak")).where("peak.trips > 0")
            .select("hvfhs_license_num", "date", F.col("peak.trips").alias("peak_trips"), at.alias("peak_at")))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_peaks(read_table(spark, data_dir, "fhv_trips"))


def forecast_demand(trips: DataFrame, zones: DataFrame, week: datetime = utc(2023, 3, 25), weeks: int = 4
                    ) -> DataFrame:
    """Pickups of every zone and hour in the week from ``week`` on: their mean in the same hour of the
    ``weeks`` weeks before as ``forecast``, and what happened as ``actual``.

    Only trips of these weeks are read, and counted once: an hour's place in the week tells what it is
    compared with."""
    start, hour = F.unix_micros(F.lit(week)), F.unix_micros("pickup_datetime")
    length = HOURS_PER_WEEK * MICROS_PER_HOUR
    begin, end = F.timestamp_micros(start - weeks * length), F.timestamp_micros(start + length)
    since = hour - start
    counts = (trips.where(time_range("pickup_datetime", begin, end))
              .groupBy(F.col("PULocationID").alias("LocationID"),
                       F.floor(F.pmod(since, F.lit(length)) / F.lit(MICROS_PER_HOUR)).alias("place"))
              .agg(F.count_if(since < 0).alias("before"), F.count_if(since >= 0).alias("actual")))
    grid = zones.select("LocationID").distinct().withColumn(
        "place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS_PER_WEEK - 1).cast("long"))))
    count = lambda c: F.coalesce(c, F.lit(0))
    return grid.join(counts, ["LocationID", "place"], "left").select(
        "LocationID", F.timestamp_micros(start + F.col("place") * MICROS_PER_HOUR).alias("hour"),
        (count("before") / weeks).alias("forecast"), count("actual").alias("actual"))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_demand(read_table(spark, data_dir, "fhv_trips"), read_table(spark, data_dir, "taxi_zones"))


PEAK_TRIPS_SQL = """
WITH t AS (SELECT hvfhs_license_num AS l, pickup_datetime AS s, dropoff_datetime AS e
           FROM fhv_trips WHERE dropoff_datetime > pickup_datetime),
d AS (SELECT l, CAST(timezone('UTC', s) AS DATE) + CAST(unnest(range(0, date_diff('day',
             CAST(timezone('UTC', s) AS DATE), CAST(timezone('UTC', e - INTERVAL 1 MICROSECOND) AS DATE)) + 1))
             AS INTEGER) AS date, s, e FROM t),
c AS (SELECT l, date, greatest(s, timezone('UTC', CAST(date AS TIMESTAMP))) AS moment, 1 AS step FROM d
      UNION ALL SELECT l, date, e, -1 FROM d WHERE e < timezone('UTC', CAST(date + 1 AS TIMESTAMP))),
m AS (SELECT l, date, moment, sum(step) AS step FROM c GROUP BY ALL),
r AS (SELECT l, date, moment, sum(step) OVER (PARTITION BY l, date ORDER BY moment) AS n FROM m),
k AS (SELECT *, row_number() OVER (PARTITION BY l, date ORDER BY n DESC, moment) AS place FROM r)
SELECT l AS hvfhs_license_num, date, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at FROM k WHERE place = 1
"""
ZONE_DEMAND_SQL = """
WITH z AS (SELECT DISTINCT LocationID FROM taxi_zones),
g AS (SELECT LocationID, TIMESTAMPTZ '2023-03-25 00:00:00+00' + to_hours(CAST(h AS INTEGER)) AS hour
      FROM z, range(168) r(h)),
c AS (SELECT PULocationID AS LocationID, date_trunc('hour', pickup_datetime) AS hour, count(*) AS n
      FROM fhv_trips GROUP BY ALL)
SELECT g.LocationID, g.hour,
       coalesce(sum(n) FILTER (WHERE c.hour < g.hour), 0) / 4.0 AS forecast,
       CAST(coalesce(sum(n) FILTER (WHERE c.hour = g.hour), 0) AS BIGINT) AS actual
FROM g LEFT JOIN c ON c.LocationID = g.LocationID AND c.hour IN (g.hour, g.hour - to_hours(168),
     g.hour - to_hours(336), g.hour - to_hours(504), g.hour - to_hours(672))
GROUP BY ALL
"""
