"""Trip-amount data product: daily statistics of the input port, audited against the output
port's contract and published only when every rule passes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_day_first, utc_midnight
from tessera.operators.publish import Catalog
from tessera.sources.imports import LandedTable
from tessera.sources.stores import resolve_root, store_table
from tessera.sources.tables import read_table

# Output port of the data product: declared columns and quality rules.
OUTPUT_PORT = {
    "name": "amountStatsTable",
    "columns": [
        {"name": "tripDate", "type": "string"},
        {"name": "avgTotal", "type": "number"},
        {"name": "avgTolls", "type": "number"},
        {"name": "avgTip", "type": "number"},
    ],
    "quality": [
        {"type": "freshness", "column": "tripDate", "days": 1},
        {"type": "duplicateCount", "column": "tripDate", "mustBe": 0},
        {"type": "null", "column": "tripDate", "mustBe": 0},
    ],
}
INPUT_SCHEMA = ("tpep_pickup_datetime string, Tip_amount double, Tolls_amount double, "
                "Total_amount double")
REPORT_SCHEMA = "rule string, column_name string, observed string, passed boolean"
RUN_LOG_SCHEMA = ("run_id string, author string, finished_at timestamp, published boolean, "
                  "failed_rules string")
DEFAULT_NOW = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)
NUMERIC = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def calculate_trip_stats(trips: DataFrame) -> DataFrame:
    """Mean tip, tolls and total per date text as stored (null dates dropped), named as the
    output port declares."""
    return (trips.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(F.col("tpep_pickup_datetime").alias("tripDate"))
            .agg(F.avg("Total_amount").alias("avgTotal"), F.avg("Tolls_amount").alias("avgTolls"),
                 F.avg("Tip_amount").alias("avgTip")))


def trip_amount_daily_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the daily stats as ``amountStatsTable`` and returns them."""
    stats = calculate_trip_stats(read_table(spark, data_dir, "trip_amounts"))
    return store_table(stats, resolve_root(spark, store), "amountStatsTable")


def check_contract(df: DataFrame, port: Mapping = OUTPUT_PORT, now: datetime = DEFAULT_NOW
                   ) -> DataFrame:
    """Every quality rule of ``port`` as one aggregate over ``df``: rows (rule, column_name,
    observed as text, passed). Freshness takes the latest date parsing as dd/MM/yyyy, at UTC
    midnight, and passes when ``now - days < it <= now``. Unknown rules raise."""
    aggs, rows = [], []
    for i, rule in enumerate(port["quality"]):
        kind, c = rule["type"], rule["column"]
        if kind == "freshness":
            aggs.append(F.max(parse_day_first(c)).alias(f"_r{i}"))
            latest = utc_midnight(F.col(f"_r{i}"))
            lo = F.lit(now - timedelta(days=rule["days"]))
            # formatted from the date itself, so the text does not depend on the session zone
            observed = F.concat(F.date_format(F.col(f"_r{i}"), "yyyy-MM-dd"), F.lit(" 00:00:00"))
            passed = F.coalesce((latest > lo) & (latest <= F.lit(now)), F.lit(False))
        elif kind == "duplicateCount":
            aggs.append((F.count(c) - F.count_distinct(c)).alias(f"_r{i}"))
            observed = F.col(f"_r{i}").cast("string")
            passed = F.col(f"_r{i}") == F.lit(rule.get("mustBe", 0))
        elif kind == "null":
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_r{i}"))
            observed = F.col(f"_r{i}").cast("string")
            passed = F.col(f"_r{i}") == F.lit(rule.get("mustBe", 0))
        else:
            raise ValueError(f"unknown quality rule {kind!r}")
        rows.append(F.struct(F.lit(kind).alias("rule"), F.lit(c).alias("column_name"),
                             observed.alias("observed"), passed.alias("passed")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def check_columns(df: DataFrame, port: Mapping = OUTPUT_PORT) -> DataFrame:
    """Declared columns against the output, by name: found, actual type, values that do not
    convert to the declared type ('number' = any integer or floating type), passed."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs, rows = [], []
    for i, col in enumerate(port["columns"]):
        name, declared = col["name"], col["type"]
        if name in actual:
            c = F.col(name)
            if declared == "number":
                bad = c.isNotNull() & (F.lit(actual[name] not in NUMERIC)
                                       & c.cast("string").try_cast("double").isNull())
            else:
                bad = c.isNotNull() & c.cast("string").try_cast(declared).isNull()
            aggs.append(F.count_if(bad).alias(f"_c{i}"))
            failed = F.col(f"_c{i}")
        else:
            failed = F.lit(0).cast("long")
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(declared).alias("declared_type"),
                             F.lit(name in actual).alias("found"),
                             F.lit(actual.get(name)).cast("string").alias("actual_type"),
                             failed.cast("long").alias("failed_casts"),
                             (F.lit(name in actual) & (failed == 0)).alias("passed")))
    base = df.agg(*aggs) if aggs else df.limit(1).select()
    return base.select(F.inline(F.array(*rows)))


def trip_stats_contract_check(spark: SparkSession, data_dir: str,
                              now: datetime = DEFAULT_NOW) -> DataFrame:
    return check_contract(calculate_trip_stats(read_table(spark, data_dir, "trip_amounts")),
                          OUTPUT_PORT, now)


def trip_stats_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_columns(calculate_trip_stats(read_table(spark, data_dir, "trip_amounts")))


def run_data_product(spark: SparkSession, landing: str, root: str, run_id: str,
                     now: datetime = DEFAULT_NOW) -> DataFrame:
    """One scheduled run: import the landed files into the input table (each file once), compute
    the stats over the whole input table, write the candidate out of readers' sight, run every
    contract rule and the column check on it, and publish it as amountStatsTable only when all
    pass. Every run, published or not, is recorded in ``run_log`` with its author and failed
    rules. Returns one row per check with ``published``."""
    table = LandedTable(spark, f"{root}/input/tripsTable")
    if not table.exists():
        table.create(INPUT_SCHEMA)
    table.import_data(landing)
    catalog = Catalog(spark, f"{root}/catalog")
    stats = calculate_trip_stats(table.read())
    candidate = catalog.write_candidate(stats, OUTPUT_PORT["name"], run_id)
    contract = check_contract(candidate, OUTPUT_PORT, now).select("rule", "column_name", "passed")
    columns = check_columns(candidate).select(F.lit("schema").alias("rule"), "column_name",
                                              "passed")
    checks = contract.unionByName(columns).collect()       # a handful of report rows
    published = all(r["passed"] for r in checks)
    if published:
        catalog.commit([OUTPUT_PORT["name"]], run_id, message="daily trip stats",
                       properties={"run_id": run_id})
    failed = ",".join(f"{r['rule']}:{r['column_name']}" for r in checks if not r["passed"])
    spark.createDataFrame(
        [(run_id, catalog.author, datetime.now(timezone.utc), published, failed or None)],
        RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/run_log")
    return spark.createDataFrame(
        [(run_id, r["rule"], r["column_name"], r["passed"], published) for r in checks],
        "run_id string, rule string, column_name string, passed boolean, published boolean")


TRIP_AMOUNT_DAILY_STATS_SQL = """
SELECT tpep_pickup_datetime AS tripDate, avg(Total_amount) AS avgTotal,
       avg(Tolls_amount) AS avgTolls, avg(Tip_amount) AS avgTip
FROM trip_amounts WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY tpep_pickup_datetime
"""

TRIP_STATS_CONTRACT_CHECK_SQL = """
WITH s AS (""" + TRIP_AMOUNT_DAILY_STATS_SQL + """),
f AS (SELECT max(try_strptime(tripDate, '%d/%m/%Y')) AS latest FROM s
      WHERE regexp_full_match(tripDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
SELECT 'freshness' AS rule, 'tripDate' AS column_name,
       strftime(latest, '%Y-%m-%d %H:%M:%S') AS observed,
       coalesce(latest > TIMESTAMP '2024-01-30 12:00:00'
                AND latest <= TIMESTAMP '2024-01-31 12:00:00', false) AS passed FROM f
UNION ALL
SELECT 'duplicateCount', 'tripDate', CAST(count(tripDate) - count(DISTINCT tripDate) AS VARCHAR),
       count(tripDate) - count(DISTINCT tripDate) = 0 FROM s
UNION ALL
SELECT 'null', 'tripDate', CAST(count(*) FILTER (WHERE tripDate IS NULL) AS VARCHAR),
       count(*) FILTER (WHERE tripDate IS NULL) = 0 FROM s
"""

TRIP_STATS_COLUMNS_CHECK_SQL = """
SELECT * FROM (VALUES ('tripDate', 'string', true, 'string', 0::BIGINT, true),
  ('avgTotal', 'number', true, 'double', 0::BIGINT, true),
  ('avgTolls', 'number', true, 'double', 0::BIGINT, true),
  ('avgTip', 'number', true, 'double', 0::BIGINT, true))
  v(column_name, declared_type, found, actual_type, failed_casts, passed)
"""
