"""Ride-hail trip jobs: zone lookups, pickup rankings, waiting times, quality reports, stored
and exported trip tables.

Times in the filters are UTC instants; "January 2023 local time" means UTC-5 midnights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (closed_range, greater, minutes_between, time_range, utc,
                                       utc_date)
from tessera.operators.quality import (Check, all_unique, flagged, gate, no_nulls, run_checks,
                                       with_orphan_flag)
from tessera.operators.relational import lookup
from tessera.sources.exports import export_parquet
from tessera.sources.stores import resolve_root, store_table
from tessera.sources.tables import read_table

TRIP_COLUMNS = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                "trip_miles", "trip_time", "base_passenger_fare", "tolls", "sales_tax", "tips"]
ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones").select(*ZONE_COLUMNS)


# --- normalized trips with zones --------------------------------------------------------------

def normalized_taxi_trips(trips: DataFrame, zones: DataFrame,
                          start=utc(2022, 12, 15, 5), end=utc(2023, 1, 1, 5)) -> DataFrame:
    """Trips picked up in ``[start, end)`` with ``0 < trip_miles < 200`` (NaN fails), each with its
    pickup zone (left lookup, one row per zone listing) and ``log_trip_miles``."""
    kept = (trips.where(time_range("pickup_datetime", start, end)
                        & greater("trip_miles", 0.0) & (F.col("trip_miles") < 200.0))
            .select(*TRIP_COLUMNS))
    joined = lookup(kept, zones, "PULocationID", "LocationID")
    return joined.select(*TRIP_COLUMNS, "Borough", "Zone", "service_zone",
                         F.log10("trip_miles").alias("log_trip_miles"))


def trips_zones_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-December 2022 trips with zones and log10 distance."""
    return normalized_taxi_trips(read_table(spark, data_dir, "fhv_trips"),
                                 zones_table(spark, data_dir))


def clean_taxi_trips(df: DataFrame) -> DataFrame:
    """Trips longer than a mile that were tipped (NaN fails both tests)."""
    return df.where(greater("trip_miles", 1.0) & greater("tips", 0.0))


def filtered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_taxi_trips(trips_zones_normalized(spark, data_dir))


# --- pickup rankings ----------------------------------------------------------------------------

def top_pickup_locations(trips: DataFrame, zones: DataFrame, start=utc(2023, 1, 1, 5),
                         end=utc(2023, 2, 2, 5)) -> DataFrame:
    """Trips per (PULocationID, Borough, Zone) in ``[start, end)``, groups with a null Borough or
    Zone dropped, by count descending.

    Counting per location id first and attaching zones afterwards is exact (a zone listed twice
    with the same text is summed back together) and shrinks the data to one row per id before
    any exchange, so a hot pickup zone cannot skew a task.
    """
    per_id = (trips.where(time_range("pickup_datetime", start, end))
              .groupBy("PULocationID").agg(F.count("pickup_datetime").alias("n")))
    with_zone = lookup(per_id, zones, "PULocationID", "LocationID")
    return (with_zone.where(F.col("Borough").isNotNull() & F.col("Zone").isNotNull())
            .groupBy("PULocationID", "Borough", "Zone")
            .agg(F.sum("n").cast("long").alias("number_of_trips"))
            .orderBy(F.desc("number_of_trips")))


def top_pickup_zones(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the January 2023 pickup ranking as ``top_pickup_locations`` and returns it."""
    result = top_pickup_locations(read_table(spark, data_dir, "fhv_trips"),
                                  zones_table(spark, data_dir))
    stored = store_table(result, resolve_root(spark, store), "top_pickup_locations")
    return stored.orderBy(F.desc("number_of_trips"))


TOP_PICKUP_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY number_of_trips DESC, PULocationID,
                                        Borough, Zone) AS INT) AS rank,
       PULocationID, Borough, Zone, number_of_trips
FROM {top}
ORDER BY number_of_trips DESC, PULocationID, Borough, Zone
LIMIT {n}
"""


def top_pickup_zones_chart(spark: SparkSession, data_dir: str, store: str | None = None,
                           n: int = 50) -> DataFrame:
    """Interactive read of the stored pickup ranking: the ``n`` busiest zones, ranked."""
    stored = top_pickup_zones(spark, data_dir, store)
    return spark.sql(TOP_PICKUP_CHART_SQL.replace("{n}", str(int(n))), top=stored)


def trip_count(trips: DataFrame, lo, hi) -> DataFrame:
    """Trips per pickup location id with ``lo <= pickup <= hi``, largest first."""
    return (trips.where(closed_range("pickup_datetime", lo, hi))
            .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.desc("trip_count")))


def trip_count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_count(read_table(spark, data_dir, "fhv_trips"),
                      utc(2022, 12, 1), utc(2023, 1, 1))


# --- waiting times ------------------------------------------------------------------------------

def december_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips").where(
        time_range("pickup_datetime", utc(2022, 12, 1, 5), utc(2023, 1, 1, 5)))


def zone_avg_waiting(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean minutes from request to arrival per (Borough, Zone), null keys kept, descending.

    Waits are whole minutes, so per-id sums and counts are exact; they are combined after the
    zone lookup (one small row per id), which keeps hot ids from skewing any exchange."""
    waits = trips.select("PULocationID", minutes_between("request_datetime",
                                                         "on_scene_datetime").alias("w"))
    per_id = waits.groupBy("PULocationID").agg(F.sum("w").alias("s"), F.count("w").alias("c"))
    with_zone = lookup(per_id, zones, "PULocationID", "LocationID")
    return (with_zone.groupBy("Borough", "Zone")
            .agg((F.sum("s") / F.sum("c")).cast("double").alias("avg_waiting_time"))
            .orderBy(F.desc("avg_waiting_time")))


def zone_avg_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_avg_waiting(december_trips(spark, data_dir), zones_table(spark, data_dir))


def zone_waiting_times_checked(spark: SparkSession, data_dir: str, store: str | None = None,
                               on_fail: str = "raise") -> DataFrame:
    """Whole waiting-time job: a no-null check on ``on_scene_datetime``, over the trips after the zone
    lookup, gates storing the zone
    averages as ``zone_avg_waiting_times``. A failed check raises (``on_fail='raise'``) before
    anything is stored; with ``'warn'`` the report is returned and nothing is stored."""
    trips = december_trips(spark, data_dir)
    zones = zones_table(spark, data_dir)
    missing = trips.groupBy("PULocationID").agg(
        F.count_if(F.col("on_scene_datetime").isNull()).alias("missing"))
    report = gate(run_checks(lookup(missing, zones, "PULocationID", "LocationID"), [
        Check("no_nulls", "on_scene_datetime", F.coalesce(F.sum("missing"), F.lit(0)))]), on_fail)
    if all(r["passed"] for r in report.collect()):
        store_table(zone_avg_waiting(trips, zones),
                    resolve_root(spark, store), "zone_avg_waiting_times")
    return report


def zone_waiting_times_report(spark: SparkSession, data_dir: str,
                              store: str | None = None) -> DataFrame:
    """The checked waiting-time job in warning mode: returns the check report, stores the
    averages only when the check passed."""
    return zone_waiting_times_checked(spark, data_dir, store, on_fail="warn")


# --- quality report -----------------------------------------------------------------------------

def trip_quality(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Four checks, one aggregation pass per table: null arrivals, duplicate zone ids, and
    pickup / drop-off ids with no zone row (rows counted, repeats included)."""
    flagged_trips = with_orphan_flag(
        with_orphan_flag(trips.select("on_scene_datetime", "PULocationID", "DOLocationID"),
                         "PULocationID", zones, "LocationID", "_pu_orphan"),
        "DOLocationID", zones, "LocationID", "_do_orphan")
    trip_report = run_checks(flagged_trips, [
        no_nulls("on_scene_datetime"),
        flagged("orphans", "PULocationID", "_pu_orphan"),
        flagged("orphans", "DOLocationID", "_do_orphan")])
    zone_report = run_checks(zones, [all_unique("LocationID")])
    return trip_report.unionByName(zone_report)


def trip_quality_report(spark: SparkSession, data_dir: str, on_fail: str = "warn",
                        store: str | None = None) -> DataFrame:
    """The quality report over the whole trips and zones tables, stored as ``trip_quality_report``;
    ``on_fail='raise'`` then fails the job when any check fails."""
    report = trip_quality(read_table(spark, data_dir, "fhv_trips"), zones_table(spark, data_dir))
    return gate(store_table(report, resolve_root(spark, store), "trip_quality_report"), on_fail)


# --- stored and exported trips ------------------------------------------------------------------

def trips_partitioned_write(spark: SparkSession, data_dir: str, store: str | None = None,
                            max_records_per_file: int = 5_000_000) -> DataFrame:
    """All trips stored partitioned by UTC pickup date (``pickup_date``), replacing the table.

    No shuffle: every task writes the dates present in its split (the input is roughly in pickup
    order, so few), and date-filtered reads of the result prune to their folders."""
    trips = read_table(spark, data_dir, "fhv_trips")
    with_date = trips.withColumn("pickup_date", utc_date("pickup_datetime"))
    root = resolve_root(spark, store)
    store_table(with_date, root, "trips_by_pickup_date", partition_by=["pickup_date"],
                max_records_per_file=max_records_per_file)
    return spark.read.schema(with_date.schema).parquet(f"{root}/trips_by_pickup_date")


def trips_parquet_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return export_parquet(trips_zones_normalized(spark, data_dir),
                          f"{resolve_root(spark, store)}/exports/trips_zones_normalized")


# --- SQL statements of the same results, for cross-checking with another engine ----------------

TOP_PICKUP_ZONES_SQL = """
SELECT t.PULocationID, z.Borough, z.Zone, count(t.pickup_datetime) AS number_of_trips
FROM fhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= TIMESTAMPTZ '2023-01-01 05:00:00+00'
  AND t.pickup_datetime < TIMESTAMPTZ '2023-02-02 05:00:00+00'
  AND z.Borough IS NOT NULL AND z.Zone IS NOT NULL
GROUP BY t.PULocationID, z.Borough, z.Zone
ORDER BY number_of_trips DESC
"""

TOP_PICKUP_ZONES_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY number_of_trips DESC, PULocationID, Borough, Zone) AS INT)
         AS rank, PULocationID, Borough, Zone, number_of_trips
FROM (""" + TOP_PICKUP_ZONES_SQL + """) q
ORDER BY rank LIMIT 50
"""

TRIPS_ZONES_NORMALIZED_SQL = """
SELECT t.pickup_datetime, t.dropoff_datetime, t.PULocationID, t.DOLocationID, t.trip_miles,
       t.trip_time, t.base_passenger_fare, t.tolls, t.sales_tax, t.tips,
       z.Borough, z.Zone, z.service_zone, log10(t.trip_miles) AS log_trip_miles
FROM fhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= TIMESTAMPTZ '2022-12-15 05:00:00+00'
  AND t.pickup_datetime < TIMESTAMPTZ '2023-01-01 05:00:00+00'
  AND t.trip_miles > 0 AND t.trip_miles < 200 AND t.trip_miles::VARCHAR NOT ILIKE '%nan%'
"""

FILTERED_TRIPS_SQL = """
SELECT * FROM (""" + TRIPS_ZONES_NORMALIZED_SQL + """) n
WHERE trip_miles > 1.0 AND trip_miles::VARCHAR NOT ILIKE '%nan%' AND tips > 0.0 AND tips::VARCHAR NOT ILIKE '%nan%'
"""

TRIP_COUNT_BY_LOCATION_SQL = """
SELECT PULocationID, count(*) AS trip_count
FROM fhv_trips
WHERE pickup_datetime BETWEEN TIMESTAMPTZ '2022-12-01 00:00:00+00'
                          AND TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY PULocationID
ORDER BY trip_count DESC
"""

ZONE_AVG_WAITING_TIMES_SQL = """
SELECT z.Borough, z.Zone,
       avg(floor(epoch_us(t.on_scene_datetime) / 60000000.0)
           - floor(epoch_us(t.request_datetime) / 60000000.0)) AS avg_waiting_time
FROM fhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= TIMESTAMPTZ '2022-12-01 05:00:00+00'
  AND t.pickup_datetime < TIMESTAMPTZ '2023-01-01 05:00:00+00'
GROUP BY z.Borough, z.Zone
ORDER BY avg_waiting_time DESC
"""

ZONE_WAITING_CHECK_SQL = """
SELECT 'no_nulls' AS check_name, 'on_scene_datetime' AS column_name,
       count(*) FILTER (WHERE on_scene_datetime IS NULL) AS observed,
       count(*) FILTER (WHERE on_scene_datetime IS NULL) = 0 AS passed
FROM fhv_trips LEFT JOIN taxi_zones ON PULocationID = LocationID
WHERE pickup_datetime >= TIMESTAMPTZ '2022-12-01 05:00:00+00'
  AND pickup_datetime < TIMESTAMPTZ '2023-01-01 05:00:00+00'
"""

TRIP_QUALITY_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL),
t AS (
  SELECT count(*) FILTER (WHERE on_scene_datetime IS NULL) AS nulls,
         count(*) FILTER (WHERE PULocationID NOT IN (SELECT LocationID FROM ids)
                          OR PULocationID IS NULL) AS pu,
         count(*) FILTER (WHERE DOLocationID NOT IN (SELECT LocationID FROM ids)
                          OR DOLocationID IS NULL) AS dol
  FROM fhv_trips),
z AS (SELECT count(LocationID) - count(DISTINCT LocationID) AS dups FROM taxi_zones)
SELECT 'no_nulls' AS check_name, 'on_scene_datetime' AS column_name, nulls AS observed,
       nulls = 0 AS passed FROM t
UNION ALL SELECT 'orphans', 'PULocationID', pu, pu = 0 FROM t
UNION ALL SELECT 'orphans', 'DOLocationID', dol, dol = 0 FROM t
UNION ALL SELECT 'unique', 'LocationID', dups, dups = 0 FROM z
"""

TRIPS_PARTITIONED_WRITE_SQL = """
SELECT *, CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date FROM fhv_trips
"""
