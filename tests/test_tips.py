import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.stats import exact_quantiles, gaussian_kde, histogram
from tessera.plans import tips
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("job,sql", [
    (tips.tip_training_dataset, tips.TIP_TRAINING_DATASET_SQL),
    (tips.trip_feature_correlations, tips.TRIP_FEATURE_CORRELATIONS_SQL),
    (tips.tip_target_correlations, tips.TIP_TARGET_CORRELATIONS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tip_tables_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_model_is_least_squares(spark, odd, scratch):
    out = tips.tip_model_training(spark, odd, store=scratch).first()
    rows = spark.read.parquet(f"{scratch}/tip_model/split_rows").collect()
    train = np.array([[1.0, r.log_trip_miles, r.base_passenger_fare, r.trip_time, r.tips]
                      for r in rows if r.split == 0])
    beta, *_ = np.linalg.lstsq(train[:, :4], train[:, 4], rcond=None)
    got = [out.intercept, out.coef_log_trip_miles, out.coef_base_passenger_fare, out.coef_trip_time]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-8)
    assert out.n_train + out.n_validation + out.n_test == len(rows)
    test = np.array([[1.0, r.log_trip_miles, r.base_passenger_fare, r.trip_time, r.tips]
                     for r in rows if r.split == 2])
    pred = test[:, :4] @ beta
    r2 = 1 - ((test[:, 4] - pred) ** 2).sum() / ((test[:, 4] - test[:, 4].mean()) ** 2).sum()
    assert math.isclose(out.r2_test, r2, rel_tol=1e-6)
    predictions = tips.predict_tips(spark, scratch)
    assert predictions.count() == out.n_test
    assert predictions.columns == ["log_trip_miles", "base_passenger_fare", "trip_time", "tips",
                                   "predictions"]


def test_split_is_repeatable_and_balanced(spark):
    df = spark.range(0, 200_000).select(F.col("id").cast("double").alias("x"))
    a = tips.split_rows(df, 42).groupBy("split").count().collect()
    shares = {r.split: r["count"] / 200_000 for r in a}
    assert abs(shares[0] - 0.8) < 0.01 and abs(shares[1] - 0.1) < 0.01
    b = tips.split_rows(df.repartition(7), 42)
    joined = tips.split_rows(df, 42).join(b.withColumnRenamed("split", "s2"), "x")
    assert joined.where("split <> s2").count() == 0


def test_histogram_and_density_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1, 3000), [8.0, -5.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "r double")
    assert np.allclose(exact_quantiles(df, "r", [0.25, 0.5, 0.75]),
                       np.percentile(values, [25, 50, 75]))
    counts, edges = np.histogram(values, bins="auto")
    got = histogram(df, "r").collect()
    assert [g["count"] for g in got] == counts.tolist()
    assert np.allclose([g.lower for g in got], edges[:-1])
    dens = gaussian_kde(df, "r").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    xs = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    expect = np.exp(-0.5 * ((xs[:, None] - values[None, :]) / h) ** 2).mean(1) / (
        h * math.sqrt(2 * math.pi))
    assert np.allclose([d.density for d in dens], expect)
    assert abs(np.trapezoid([d.density for d in dens], xs) - 1) < 0.01


def test_global_rank_is_dense_and_ordered(spark):
    from tessera.operators.relational import rank_rows
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(6)
    got = rank_rows(df, [F.desc("v")]).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 5001))
    assert all(r.v == 5000 - r["rank"] for r in got)


def test_split_does_not_depend_on_partitioning(spark, sf001):
    from tessera.plans.tips import split_rows, training_dataset
    from tessera.sources.tables import read_table
    trips = read_table(spark, sf001, "fhv_trips")
    one, many = (sorted((r.pickup_datetime, r.tips, r.split) for r in split_rows(
        training_dataset(trips.repartition(n))).select("pickup_datetime", "tips", "split").collect())
        for n in (1, 13))
    assert one == many
