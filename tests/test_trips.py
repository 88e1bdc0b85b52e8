import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import minutes_between, utc
from tessera.operators.quality import DataQualityError
from tessera.plans import trips
from tests.sqlcheck import assert_same

CASES = [
    (trips.top_pickup_zones, trips.TOP_PICKUP_ZONES_SQL),
    (trips.top_pickup_zones_chart, trips.TOP_PICKUP_ZONES_CHART_SQL),
    (trips.trips_zones_normalized, trips.TRIPS_ZONES_NORMALIZED_SQL),
    (trips.filtered_trips, trips.FILTERED_TRIPS_SQL),
    (trips.trip_count_by_location, trips.TRIP_COUNT_BY_LOCATION_SQL),
    (trips.zone_avg_waiting_times, trips.ZONE_AVG_WAITING_TIMES_SQL),
    (trips.zone_waiting_times_report, trips.ZONE_WAITING_CHECK_SQL),
    (trips.trip_quality_report, trips.TRIP_QUALITY_REPORT_SQL),
    (trips.trips_partitioned_write, trips.TRIPS_PARTITIONED_WRITE_SQL),
    (trips.trips_parquet_export, trips.TRIPS_ZONES_NORMALIZED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_jobs_match_sql(spark, request, which, job, sql, scratch):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir, store=scratch) if "store" in job.__code__.co_varnames
                else job(spark, data_dir), data_dir, sql)


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(utc(2022, 12, 1, 10, 0, 59), utc(2022, 12, 1, 10, 1, 0)),
         (utc(2022, 12, 1, 10, 5, 0), utc(2022, 12, 1, 10, 3, 30)),
         (utc(2022, 12, 1, 10, 0, 0), None)], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [1, -2, None]


def test_waiting_check_gates_store(spark, sf001, scratch):
    with pytest.raises(DataQualityError, match="on_scene_datetime"):
        trips.zone_waiting_times_checked(spark, sf001, store=scratch, on_fail="raise")
    # nothing stored after the failure
    import os
    assert not os.path.exists(f"{scratch}/zone_avg_waiting_times")


def test_quality_report_raises(spark, sf001):
    with pytest.raises(DataQualityError):
        trips.trip_quality_report(spark, sf001, on_fail="raise")


def test_normalized_filter_pushed_to_scan(spark, sf001):
    plan = trips.trips_zones_normalized(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "pickup_datetime" in plan
    assert "BroadcastHashJoin" in plan


def test_partitioned_write_is_idempotent(spark, sf001, scratch):
    first = trips.trips_partitioned_write(spark, sf001, store=scratch).count()
    again = trips.trips_partitioned_write(spark, sf001, store=scratch)
    assert again.count() == first == spark.read.parquet(f"{sf001}/fhv_trips.parquet").count()
    bad = again.where(F.col("pickup_date") != F.to_date(F.col("pickup_datetime"))).count()
    assert bad == 0


def test_partitioned_table_prunes_by_date(spark, sf001, scratch):
    from datetime import date
    table = trips.trips_partitioned_write(spark, sf001, store=scratch)
    one_day = table.where(F.col("pickup_date") == F.lit(date(2022, 12, 15)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    expected = spark.read.parquet(f"{sf001}/fhv_trips.parquet").where(
        (F.col("pickup_datetime") >= F.lit(utc(2022, 12, 15))) &
        (F.col("pickup_datetime") < F.lit(utc(2022, 12, 16)))).count()
    assert one_day.count() == expected


@pytest.mark.parametrize("job", [trips.trips_zones_normalized, trips.zone_avg_waiting_times,
                                 trips.trip_count_by_location], ids=lambda f: f.__name__)
def test_trip_jobs_have_no_python_stage(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(n in plan for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))
