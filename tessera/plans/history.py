"""Versioned-table jobs: publish runs, read older versions, label, survive a failed run, revert,
and read the audit trail. Each job builds its history in a fresh catalog folder under the store
root, so it can be rerun."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.publish import Catalog, PublishError
from tessera.operators.quality import Check, run_checks
from tessera.operators.version_changes import version_changes
from tessera.plans import trips as trip_jobs
from tessera.sources.stores import resolve_root, store_table
from tessera.sources.tables import read_table


def fresh_catalog(spark: SparkSession, store: str | None, name: str) -> Catalog:
    return Catalog(spark, f"{resolve_root(spark, store)}/catalogs/{name}-{uuid.uuid4().hex[:8]}")


def fail_when(column: str, predicate) -> callable:
    """Audit failing when any row satisfies ``predicate`` (a Column)."""
    return lambda df: run_checks(df, [Check("must_not", column, F.count_if(predicate))])


# --- two-run walk-through ----------------------------------------------------------------------

def run_table(zones: DataFrame, run_id: int) -> DataFrame:
    """The one-row table a run publishes: its id and a nanosecond clock reading (the input is
    read, its values unused)."""
    return zones.agg(F.lit(run_id).cast("long").alias("run_id"),
                     F.lit(time.time_ns()).cast("long").alias("time_ns"))


def publish_run(catalog: Catalog, zones: DataFrame, run_id: int) -> str:
    """Two-step run: step one writes the table, step two fails for run ids above 4."""
    return catalog.write_audit_publish(
        run_table(zones, run_id), "run_table", publish_id=f"run-{run_id}",
        audits=[fail_when("run_id", F.col("run_id") > 4)], message=f"run {run_id}")


def publish_time_travel_scenario(spark: SparkSession, data_dir: str,
                                 store: str | None = None) -> DataFrame:
    catalog = fresh_catalog(spark, store, "time_travel")
    zones = read_table(spark, data_dir, "taxi_zones")
    reads: list[tuple[str, int]] = []

    def latest(name: str) -> None:
        reads.append((name, catalog.read("run_table").first()["run_id"]))

    publish_run(catalog, zones, 1)
    first_seq = catalog.latest_seq("run_table")
    publish_run(catalog, zones, 2)
    latest("latest_after_run_2")
    reads.append(("as_of_first_publish",
                  catalog.read_as_of("run_table", first_seq).first()["run_id"]))
    catalog.label("run_table", "compliant", first_seq)
    reads.append(("by_label", catalog.read_labelled("run_table", "compliant").first()["run_id"]))
    try:
        publish_run(catalog, zones, 5)
    except PublishError:
        pass
    latest("latest_after_failed_run")
    catalog.revert("run_table", label="compliant")
    latest("latest_after_revert")
    return spark.createDataFrame(reads, "read_name string, run_id bigint")


# --- all-or-nothing publish of two tables ------------------------------------------------------

def publish_all_or_nothing(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    catalog = fresh_catalog(spark, store, "all_or_nothing")
    fhv = read_table(spark, data_dir, "fhv_trips")
    zones = trip_jobs.zones_table(spark, data_dir)

    def outputs():
        return {"trip_count_by_location": trip_jobs.trip_count(
                    fhv, trip_jobs.utc(2022, 12, 1), trip_jobs.utc(2023, 1, 1)),
                "top_pickup_zones": trip_jobs.top_pickup_locations(fhv, zones)}

    catalog.publish_all(outputs(), publish_id="r1")
    try:
        catalog.publish_all(outputs(), publish_id="r2",
                            audits={"top_pickup_zones": [fail_when("number_of_trips",
                                                                   F.lit(True))]})
    except PublishError:
        pass
    rows = []
    for table in ("trip_count_by_location", "top_pickup_zones"):
        ids = catalog.visible_ids(table)
        rows.append((table, ids[-1], catalog.read(table).count()))
    return spark.createDataFrame(rows, "table_name string, visible_run string, row_count bigint")


# --- monthly pickups history -------------------------------------------------------------------

def build_monthly_history(spark: SparkSession, data_dir: str, store: str | None = None) -> Catalog:
    """monthly_pickups: one REPLACE per pickup month in the trips, a LABEL 'baseline' naming seq 2,
    then a run whose audit fails and logs nothing."""
    catalog = fresh_catalog(spark, store, "monthly_pickups")
    fhv = read_table(spark, data_dir, "fhv_trips")
    utc_month = fhv.select("PULocationID", trip_jobs.utc_date("pickup_datetime").alias("d"))
    counts = (utc_month.groupBy(F.year("d").alias("year"), F.month("d").alias("month"),
                                "PULocationID")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    # one aggregation for all months, written once so each publish reads a small table
    staged = store_table(counts, catalog.root, "staging/monthly_counts")
    months = staged.where("month IS NOT NULL").select("year", "month").distinct().orderBy("year", "month")
    for y, m in months.collect():
        month_rows = staged.where((F.col("year") == y) & (F.col("month") == m)).select(
            "PULocationID", "trip_count")
        catalog.write_audit_publish(month_rows, "monthly_pickups", publish_id=f"m{y}{m:02d}",
                                    message=f"pickups {y}-{m:02d}")
    catalog.label("monthly_pickups", "baseline", 2)
    try:
        bad = staged.select("PULocationID", "trip_count")
        catalog.write_audit_publish(bad, "monthly_pickups", publish_id="failed-run",
                                    audits=[fail_when("trip_count", F.lit(True))],
                                    message="run with a failing audit")
    except PublishError:
        pass
    return catalog


def read_as_of(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """monthly_pickups as of seq 3 (the February 2023 counts)."""
    return build_monthly_history(spark, data_dir, store).read_as_of("monthly_pickups", 3)


def read_labelled(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """monthly_pickups by label 'baseline' (the January 2023 counts)."""
    return build_monthly_history(spark, data_dir, store).read_labelled("monthly_pickups",
                                                                        "baseline")


def revert_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Revert monthly_pickups to label 'baseline' (a new REPLACE) and read the latest."""
    catalog = build_monthly_history(spark, data_dir, store)
    catalog.revert("monthly_pickups", label="baseline")
    return catalog.read("monthly_pickups")


def publish_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The audit trail of monthly_pickups after the revert, newest first."""
    catalog = build_monthly_history(spark, data_dir, store)
    catalog.revert("monthly_pickups", label="baseline")
    return catalog.history("monthly_pickups")


def publish_version_changes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Zones whose pickups differ from one month's version of monthly_pickups to the next."""
    catalog = build_monthly_history(spark, data_dir, store)
    return version_changes(catalog, "monthly_pickups", ["PULocationID"]).select(
        "to_seq", "PULocationID", "change", F.col("old.trip_count").alias("old_count"),
        F.col("new.trip_count").alias("new_count"))


def resumed_backfill(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Pickups by month and zone, published by one run in two parts: the earliest month replaces what an
    older run left, the others are appended. The run is restarted and publishes its second part again."""
    catalog = fresh_catalog(spark, store, "pickup_counts")
    month = F.trunc(trip_jobs.utc_date("pickup_datetime"), "month")
    counts = store_table(read_table(spark, data_dir, "fhv_trips").groupBy(month.alias("month"), "PULocationID")
                         .agg(F.count(F.lit(1)).alias("trip_count")), catalog.root, "staging/pickup_counts")
    earliest = F.col("month") == F.lit(counts.agg(F.min("month")).first()[0])
    publish = lambda rows, run, mode: catalog.write_audit_publish(rows, "pickup_counts", run, mode=mode)
    publish(counts.where(earliest).withColumn("trip_count", F.lit(0).cast("long")), "old", "REPLACE")
    publish(counts.where(earliest), "backfill", "REPLACE")
    publish(counts.where(~earliest), "backfill", "APPEND")
    publish(counts.where(~earliest), "backfill", "APPEND")
    return catalog.read("pickup_counts")


RESUMED_BACKFILL_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS month, PULocationID,
       count(*) AS trip_count
FROM fhv_trips GROUP BY ALL
"""
PUBLISH_VERSION_CHANGES_SQL = f"""
WITH c AS ({RESUMED_BACKFILL_SQL}),
v AS (SELECT dense_rank() OVER (ORDER BY month) AS seq, PULocationID, trip_count FROM c),
p AS (SELECT coalesce(n.seq, o.seq + 1) AS to_seq, coalesce(n.PULocationID, o.PULocationID) AS PULocationID,
             o.trip_count AS old_count, n.trip_count AS new_count
      FROM v o FULL JOIN v n ON n.seq = o.seq + 1 AND n.PULocationID = o.PULocationID)
SELECT to_seq, PULocationID, CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed'
                                  ELSE 'changed' END AS change, old_count, new_count
FROM p WHERE to_seq BETWEEN 2 AND (SELECT max(seq) FROM v) AND old_count IS DISTINCT FROM new_count
"""
MONTH_COUNTS_SQL = """
SELECT PULocationID, count(*) AS trip_count FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '{lo}' AND pickup_datetime < TIMESTAMPTZ '{hi}'
GROUP BY PULocationID
"""

READ_AS_OF_SQL = MONTH_COUNTS_SQL.format(lo="2023-02-01 00:00:00+00", hi="2023-03-01 00:00:00+00")
READ_LABELLED_SQL = MONTH_COUNTS_SQL.format(lo="2023-01-01 00:00:00+00",
                                            hi="2023-02-01 00:00:00+00")
REVERT_TABLE_SQL = READ_LABELLED_SQL

PUBLISH_TIME_TRAVEL_SQL = """
SELECT * FROM (VALUES ('latest_after_run_2', 2::BIGINT), ('as_of_first_publish', 1),
  ('by_label', 1), ('latest_after_failed_run', 2), ('latest_after_revert', 1)) v(read_name, run_id)
"""

PUBLISH_ALL_OR_NOTHING_SQL = """
SELECT 'trip_count_by_location' AS table_name, 'r1' AS visible_run, count(*) AS row_count
FROM (""" + trip_jobs.TRIP_COUNT_BY_LOCATION_SQL + """) a
UNION ALL
SELECT 'top_pickup_zones', 'r1', count(*) FROM (""" + trip_jobs.TOP_PICKUP_ZONES_SQL + """) b
"""
