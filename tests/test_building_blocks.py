import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.columns import first_or, parse_utc_text, template, utc_hour
from tessera.operators.inference import apply_rows
from tessera.operators.relational import top_k, value_counts
from tessera.sources.stores import store_table
from tessera.sources.tables import query, scan


def test_scan_filters_on_unprojected_column_with_parameters(spark, sf001):
    df = scan(spark, sf001, "fhv_trips", ["PULocationID"], "trip_miles > :m AND tips > 0",
              params={"m": 5.0})
    assert df.columns == ["PULocationID"]
    full = spark.read.parquet(f"{sf001}/fhv_trips.parquet")
    assert df.count() == full.where("trip_miles > 5.0 AND tips > 0").count()
    assert scan(spark, sf001, "taxi_zones", ["*"], limit=3).count() == 3


def test_query_with_row_cap(spark, sf001):
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    got = query(spark, "SELECT Borough, count(*) AS n FROM {z} GROUP BY Borough ORDER BY n DESC",
                {"z": zones}, max_rows=2)
    assert got.count() == 2


def test_store_append_and_replace(spark, scratch):
    a = spark.createDataFrame([(1,)], "v long")
    store_table(a, scratch, "t")
    store_table(a, scratch, "t", mode="append")
    assert spark.read.parquet(f"{scratch}/t").count() == 2
    assert store_table(a, scratch, "t").count() == 1


def test_value_counts_and_top_k(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), (None,)], "x string")
    assert [tuple(r) for r in value_counts(df, "x").collect()] == [(None, 3), ("a", 2), ("b", 1)]
    assert [tuple(r) for r in value_counts(df, "x", k=1).collect()] == [(None, 3)]
    nums = spark.range(10)
    assert [r.id for r in top_k(nums, "id", 3).collect()] == [9, 8, 7]


def test_global_rank_numbers_wide_rows_over_several_partitions(spark, scratch):
    from tessera.operators.relational import with_global_rank
    n = 40_000
    wide = spark.range(n).select("id", F.array(*[F.rand(i) for i in range(32)]).alias("vector"))
    ranked = with_global_rank(store_table(wide, scratch, "wide").orderBy("id"))
    got = ranked.withColumn("part", F.spark_partition_id()).toPandas()
    assert got["part"].nunique() > 1
    assert sorted(got["rank"]) == list(range(1, n + 1)) and (got["rank"] == got["id"] + 1).all()


def test_apply_rows_is_row_local(spark):
    df = spark.range(0, 100).repartition(4)

    def double(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": pdf["id"], "twice": pdf["id"] * 2})
    got = apply_rows(df, double, "id long, twice long").collect()
    assert sorted((r.id, r.twice) for r in got) == [(i, 2 * i) for i in range(100)]


def test_small_column_helpers(spark):
    df = spark.createDataFrame([("2024-01-20 13:05:09 UTC", ["x", "y"], None),
                                ("not a time", [], "b")], "t string, a array<string>, s string")
    rows = df.select(utc_hour(parse_utc_text("t")).alias("h"), first_or("a", "unknown").alias("f"),
                     template("[%s|%s]", "s", F.lit(1)).alias("p")).collect()
    assert rows[0].h is not None and rows[0].h.minute == 0 and rows[1].h is None
    assert [r.f for r in rows] == ["x", "unknown"]
    assert [r.p for r in rows] == ["[|1]", "[b|1]"]


def test_with_global_max(spark):
    from tessera.operators.relational import with_global_max
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "k long, v long")
    got = with_global_max(df.where("k < 3"), "v", "mx").collect()
    assert sorted((r.k, r.mx) for r in got) == [(1, 5), (2, 5)]


def test_row_count_check_and_money_rounding(spark):
    from tessera.functions.columns import money_round
    from tessera.operators.quality import expect_row_count
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,)], "x double")
    assert [tuple(r)[2:] for r in expect_row_count(df, 3).collect()] == [(0, True)]
    assert [tuple(r)[2:] for r in expect_row_count(df, 5).collect()] == [(2, False)]
    assert [r[0] for r in df.select(money_round("x")).collect()] == [1.01, 2.68, -0.13]


def test_lookup_broadcasts_only_within_byte_bound(spark):
    from tessera.operators.relational import lookup
    try:
        fact = spark.range(0, 1000).select((F.col("id") % 50).alias("k"), "id")
        dim = spark.range(0, 40).select(F.col("id").alias("key"), (F.col("id") * 10).alias("v"))
        small = lookup(fact, dim, "k", "key")
        plan_small = small._jdf.queryExecution().executedPlan().toString()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
        large = lookup(fact, dim, "k", "key")
        plan_large = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan_small and "BroadcastHashJoin" not in plan_large
        assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in large.collect())
        assert small.where("v IS NULL").count() == 200          # keys 40-49 have no dimension row
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
