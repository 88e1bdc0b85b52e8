from datetime import datetime, timezone

import numpy as np
import pytest

from tessera.plans import tip_backtest, trip_demand
from tests.sqlcheck import assert_same

KIND = "hvfhs_license_num string, pickup_datetime timestamp, dropoff_datetime timestamp"


@pytest.mark.parametrize("job, sql", [
    (trip_demand.peak_trips_under_way, trip_demand.PEAK_TRIPS_SQL),
    (trip_demand.zone_demand_forecast, trip_demand.ZONE_DEMAND_SQL),
], ids=["peaks", "demand"])
def test_demand_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_peaks_over_midnight_and_full_hours(spark):
    at = lambda day, hour, minute=0: datetime(2023, 1, day, hour, minute, tzinfo=timezone.utc)
    trips = [("a", at(1, 23, 50), at(2, 0, 10)), ("a", at(1, 22), at(2, 0)), ("a", at(2, 0, 10), at(2, 2)),
             ("a", at(2, 5), at(2, 5)), ("b", at(3, 9), at(5, 1)), ("b", at(4, 9), at(4, 9, 1))]
    found = {(r[0], r[1].day, r[2], r[3].astimezone(timezone.utc).strftime("%H:%M"))
             for r in trip_demand.daily_peaks(spark.createDataFrame(trips, KIND)).collect()}
    assert found == {("a", 1, 2, "23:50"), ("a", 2, 1, "00:00"), ("b", 3, 1, "09:00"), ("b", 4, 2, "09:00"),
                     ("b", 5, 1, "00:00")}


def test_backtest_equals_a_separate_fit_for_each_month(spark, odd):
    trips = spark.read.parquet(f"{odd}/fhv_trips.parquet")
    found = {r.test_month.strftime("%Y-%m"): r for r in tip_backtest.backtest(trips).collect()}
    t = trips.toPandas().query("trip_miles > 1 and tips > 0 and base_passenger_fare > 1")
    t = t[np.isfinite(t[["trip_miles", "tips", "base_passenger_fare"]]).all(axis=1)]
    month = t.pickup_datetime.dt.strftime("%Y-%m")
    x = np.column_stack([np.ones(len(t)), np.log10(t.trip_miles), t.base_passenger_fare, t.trip_time])
    assert sorted(found) == sorted(set(month))[1:]
    for m, r in found.items():
        old, own = (month < m).to_numpy(), (month == m).to_numpy()
        y = t.tips.to_numpy()
        errors = y[own] - x[own] @ np.linalg.lstsq(x[old], y[old], rcond=None)[0]
        assert (r.train_rows, r.test_rows) == (old.sum(), own.sum())
        assert r.rmse == pytest.approx(np.sqrt((errors ** 2).mean()), rel=1e-6)
        assert r.r2 == pytest.approx(1 - (errors ** 2).sum() / ((y[own] - y[own].mean()) ** 2).sum(), rel=1e-6)


def test_backtest_without_enough_trips_to_fit(spark):
    at = lambda month: datetime(2023, month, 5, tzinfo=timezone.utc)
    rows = [(at(m), 10.0, 20.0, 600, tip) for m, tip in ((1, 2.0), (1, 3.0), (2, 2.0), (2, 4.0))]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp, trip_miles double, base_passenger_fare double, "
                                        "trip_time bigint, tips double")
    row, = tip_backtest.backtest(trips).collect()
    assert (row.train_rows, row.test_rows, row.r2, row.rmse) == (2, 2, None, None)
    assert tip_backtest.backtest(trips.where("tips > 9")).count() == 0
