"""Tip regression jobs: training features, an 80/10/10 split, least-squares fit with R-squared,
saved-model predictions, residual tables and correlation tables for exploration."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import greater, is_number, time_range, utc
from tessera.operators.relational import rank_rows
from tessera.operators.stats import correlations, gaussian_kde, histogram, standardize
from tessera.plans.trips import TRIP_COLUMNS
from tessera.sources.stores import resolve_root, store_table
from tessera.sources.tables import read_table

FEATURES = ["log_trip_miles", "base_passenger_fare", "trip_time"]
TARGET = "tips"
NUMERIC_TRIP_COLUMNS = ["PULocationID", "DOLocationID", "trip_miles", "trip_time",
                        "base_passenger_fare", "tolls", "sales_tax", "tips"]
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)


def training_dataset(trips: DataFrame, start=utc(2023, 1, 1, 5), end=utc(2023, 3, 31, 5)) -> DataFrame:
    """Trips in ``[start, end)`` longer than a mile, tipped, with a fare above 1 and no missing
    value in the trip columns; ``log_trip_miles`` added and the three features standardized with
    the population deviation."""
    kept = trips.where(time_range("pickup_datetime", start, end)
                       & greater("trip_miles", 1.0) & greater("tips", 0.0)
                       & greater("base_passenger_fare", 1.0))
    complete = kept.where(F.expr(" AND ".join(
        f"{c} IS NOT NULL" for c in TRIP_COLUMNS)))
    for c in ["trip_miles", "trip_time", "base_passenger_fare", "tolls", "sales_tax", "tips"]:
        complete = complete.where(is_number(c))
    features = complete.select(F.log10("trip_miles").alias("log_trip_miles"),
                               F.col("base_passenger_fare").cast("double").alias(
                                   "base_passenger_fare"),
                               F.col("trip_time").cast("double").alias("trip_time"),
                               "tips", "pickup_datetime")
    return standardize(features, FEATURES)


def tip_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_dataset(read_table(spark, data_dir, "fhv_trips"))


def split_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """Adds ``split`` (0 train, 1 validation, 2 test) from a seeded 64-bit hash of the row's values as
    delivered. Standardized features are left out: their last digits depend on the order of
    summation, and the split must not depend on row order or partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns if c not in FEATURES])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.withColumn("split", F.when(u < SPLIT_WEIGHTS[0], 0)
                         .when(u < SPLIT_WEIGHTS[0] + SPLIT_WEIGHTS[1], 1).otherwise(2))


def fit_tips(train: DataFrame) -> PipelineModel:
    """Ordinary least squares with an intercept (normal equations, aggregated in one pass)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="predictions",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    lr_model = lr.fit(assembler.transform(train))
    return PipelineModel(stages=[assembler, lr_model])


def r2_by_split(scored: DataFrame) -> dict[int, float | None]:
    """1 - RSS / TSS per split, TSS around the split's own mean; one aggregation pass."""
    rows = (scored.groupBy("split")
            .agg(F.sum(F.pow(F.col(TARGET) - F.col("predictions"), 2)).alias("rss"),
                 (F.var_pop(TARGET) * F.count(F.lit(1))).alias("tss"))
            .collect())
    return {r["split"]: (1.0 - r["rss"] / r["tss"]) if r["tss"] else None for r in rows}


def train_tip_model(spark: SparkSession, data_dir: str, store: str | None = None,
                    seed: int = 42) -> DataFrame:
    """Split, fit on train, score validation and test, save the model and the test rows."""
    root = resolve_root(spark, store)
    data = split_rows(tip_training_dataset(spark, data_dir), seed)
    # one written copy of the split rows: the fit, the scoring and the kept test rows all read it
    staged = store_table(data, root, "tip_model/split_rows")
    model = fit_tips(staged.where(F.col("split") == 0))
    model.write().overwrite().save(f"{root}/tip_model/model")
    store_table(staged.where(F.col("split") == 2).drop("split"), root, "tip_model/test_rows")
    r2 = r2_by_split(model.transform(staged.where(F.col("split") > 0)))
    counts = {r["split"]: r["count"] for r in staged.groupBy("split").count().collect()}
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    row = (float(lr.intercept), coef[0], coef[1], coef[2], r2.get(1), r2.get(2),
           counts.get(0, 0), counts.get(1, 0), counts.get(2, 0))
    return spark.createDataFrame([row], "intercept double, coef_log_trip_miles double, "
                                 "coef_base_passenger_fare double, coef_trip_time double, "
                                 "r2_validation double, r2_test double, n_train bigint, "
                                 "n_validation bigint, n_test bigint")


def predict_tips(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved model and predict the kept test rows; stores ``tip_predictions``."""
    model = PipelineModel.load(f"{root}/tip_model/model")
    test = spark.read.parquet(f"{root}/tip_model/test_rows")
    predicted = model.transform(test).select(*FEATURES, TARGET, "predictions")
    return store_table(predicted, root, "tip_predictions")


def tip_model_training(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return train_tip_model(spark, data_dir, store)


def tip_predictions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    root = resolve_root(spark, store)
    train_tip_model(spark, data_dir, root)
    return predict_tips(spark, root)


def residuals(predictions: DataFrame) -> DataFrame:
    """Actual minus predicted, with the range of actual tips on every row."""
    spark = predictions.sparkSession
    return spark.sql("""
        SELECT tips, predictions, tips - predictions AS residual,
               (SELECT min(tips) FROM {p}) AS tips_min, (SELECT max(tips) FROM {p}) AS tips_max
        FROM {p}""", p=predictions)


def tip_residuals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return residuals(tip_predictions(spark, data_dir, store))


def residual_histogram(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return histogram(tip_residuals(spark, data_dir, store), "residual")


def residual_density_curve(spark: SparkSession, data_dir: str,
                           store: str | None = None) -> DataFrame:
    return gaussian_kde(tip_residuals(spark, data_dir, store), "residual")


def feature_correlations(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Pairwise Pearson correlation of the numeric trip columns in long form."""
    if start is not None and end is not None:
        trips = trips.where(time_range("pickup_datetime", start, end))
    return correlations(trips, NUMERIC_TRIP_COLUMNS)


def trip_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_correlations(read_table(spark, data_dir, "fhv_trips"))


def target_correlations(trips: DataFrame, target: str = TARGET) -> DataFrame:
    """Correlation of every other numeric column with ``target``, strongest positive first."""
    pairs = feature_correlations(trips).where(
        (F.col("column_b") == target) & (F.col("column_a") != target))
    return rank_rows(pairs.select(F.col("column_a").alias("feature"), "correlation"),
                     [F.desc_nulls_last("correlation"), F.asc("feature")], limit=len(
                         NUMERIC_TRIP_COLUMNS))


def tip_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_correlations(read_table(spark, data_dir, "fhv_trips")).select(
        "rank", "feature", "correlation")


TIP_TRAINING_DATASET_SQL = """
WITH k AS (
  SELECT log10(trip_miles) AS l, base_passenger_fare::DOUBLE AS f, trip_time::DOUBLE AS t,
         tips, pickup_datetime
  FROM fhv_trips
  WHERE pickup_datetime >= TIMESTAMPTZ '2023-01-01 05:00:00+00'
    AND pickup_datetime < TIMESTAMPTZ '2023-03-31 05:00:00+00'
    AND trip_miles > 1 AND trip_miles::VARCHAR NOT ILIKE '%nan%' AND tips > 0 AND tips::VARCHAR NOT ILIKE '%nan%'
    AND base_passenger_fare > 1 AND base_passenger_fare::VARCHAR NOT ILIKE '%nan%'
    AND dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND trip_time IS NOT NULL AND tolls IS NOT NULL AND tolls::VARCHAR NOT ILIKE '%nan%'
    AND sales_tax IS NOT NULL AND sales_tax::VARCHAR NOT ILIKE '%nan%')
SELECT (l - avg(l) OVER ()) / coalesce(nullif(stddev_pop(l) OVER (), 0), 1) AS log_trip_miles,
       (f - avg(f) OVER ()) / coalesce(nullif(stddev_pop(f) OVER (), 0), 1) AS base_passenger_fare,
       (t - avg(t) OVER ()) / coalesce(nullif(stddev_pop(t) OVER (), 0), 1) AS trip_time,
       tips, pickup_datetime
FROM k
"""

_PAIR_SQL = """
SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN {value} END AS correlation
FROM (SELECT CASE WHEN {a}::VARCHAR ILIKE '%nan%' THEN NULL ELSE {a}::DOUBLE END AS x,
             CASE WHEN {b}::VARCHAR ILIKE '%nan%' THEN NULL ELSE {b}::DOUBLE END AS y FROM fhv_trips) p
"""
TRIP_FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _PAIR_SQL.format(a=a, b=b, value="1.0" if a == b else
                     "greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))))")
    for a in NUMERIC_TRIP_COLUMNS for b in NUMERIC_TRIP_COLUMNS)

TIP_TARGET_CORRELATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_a) AS INT) AS rank,
       column_a AS feature, correlation
FROM (""" + TRIP_FEATURE_CORRELATIONS_SQL + """) c
WHERE column_b = 'tips' AND column_a <> 'tips'
"""
