"""Month-by-month test of the tip regression: train on all earlier months, score on the next."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import greater, is_number, utc_date
from tessera.sources.tables import read_table

# Typical values of log10 miles, fare, seconds and tip. Sums of squares are taken around them, which
# keeps their digits; the results do not depend on them.
CENTRES = {"x1": 0.6, "x2": 20.0, "x3": 1100.0, "y": 4.0}
RESULT = "test_month date, train_rows bigint, test_rows bigint, r2 double, rmse double"


def monthly_sums(trips: DataFrame) -> DataFrame:
    """Per UTC month the sums that least squares needs: one pass over the trips, one small row a month."""
    finite = lambda c: is_number(c) & (F.abs(c) < float("inf"))
    kept = trips.where(greater("trip_miles", 1.0) & greater("tips", 0.0) & greater("base_passenger_fare", 1.0)
                       & finite("trip_miles") & finite("tips") & finite("base_passenger_fare")
                       & F.col("trip_time").isNotNull() & F.col("pickup_datetime").isNotNull())
    values = {"x1": F.log10("trip_miles"), "x2": F.col("base_passenger_fare"), "x3": F.col("trip_time"),
              "y": F.col("tips")}
    rows = kept.select(F.trunc(utc_date("pickup_datetime"), "month").alias("month"), F.lit(1.0).alias("one"),
                       *[(v.cast("double") - CENTRES[c]).alias(c) for c, v in values.items()])
    columns = ["one", *values]
    return rows.groupBy("month").agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in combinations_with_replacement(columns, 2)],
        (F.max("y") == F.min("y")).alias("level"))


def _matrix(row) -> np.ndarray:
    names = ["one", *CENTRES]
    m = np.zeros((5, 5))
    for (i, a), (j, b) in combinations_with_replacement(enumerate(names), 2):
        m[i, j] = m[j, i] = row[f"{a}_{b}"]
    return m


def score(train: np.ndarray, test: np.ndarray, level: bool) -> tuple[float | None, float | None]:
    """R squared and root mean squared error of the model of one sum matrix on the rows of another. Both are
    None if the first does not determine the coefficients, and the former if all tips are equal."""
    scale = np.sqrt(np.diag(train)[:4])
    if not (scale > 0).all():
        return None, None
    scaled = train[:4, :4] / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < 1e-12:
        return None, None
    weights = np.append(np.linalg.solve(scaled, train[:4, 4] / scale) / scale, -1.0)
    squares, n = max(weights @ test @ weights, 0.0), test[0, 0]
    spread = test[4, 4] - test[0, 4] ** 2 / n
    return None if level else float(1 - squares / spread), float(np.sqrt(squares / n))


def backtest(trips: DataFrame) -> DataFrame:
    """One row for every month but the first: the model of all earlier months, scored on the month's trips.

    The sums of earlier months add up to those of their joint training set, so no trip is read again for
    another model. Only the monthly sums reach the driver."""
    rows, earlier = [], np.zeros((5, 5))
    for month in monthly_sums(trips).orderBy("month").collect():
        own = _matrix(month)
        if earlier[0, 0]:
            rows.append((month["month"], round(earlier[0, 0]), round(own[0, 0]),
                         *score(earlier, own, month["level"])))
        earlier = earlier + own
    return trips.sparkSession.createDataFrame(rows, RESULT)


def tip_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(read_table(spark, data_dir, "fhv_trips"))
