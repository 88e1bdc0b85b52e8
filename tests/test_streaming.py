import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.quality import no_nulls
from tessera.plans import data_product, shop
from tessera.streaming import audited_ingest, micro_batch, shop_stream, trip_amounts_stream
from tests.sqlcheck import assert_same, same_rows


def _land(spark, data_dir, table, landing, parts, which):
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    for i in which:
        (df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1)
         .write.parquet(f"{landing}/f{i}"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_and_clean_survive_restart(spark, odd, scratch):
    _land(spark, odd, "shop_events", f"{scratch}/in", 3, [2])       # a late file first
    shop_stream.ingest_events(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/c1").awaitTermination()
    shop_stream.clean_events_stream(spark, f"{scratch}/in", f"{scratch}/clean",
                                    f"{scratch}/c2").awaitTermination()
    _land(spark, odd, "shop_events", f"{scratch}/in", 3, [0, 1])
    for _ in range(2):                  # restart twice: nothing is loaded twice
        shop_stream.ingest_events(spark, f"{scratch}/in", f"{scratch}/raw",
                                  f"{scratch}/c1").awaitTermination()
        shop_stream.clean_events_stream(spark, f"{scratch}/in", f"{scratch}/clean",
                                        f"{scratch}/c2").awaitTermination()
    assert_same(shop_stream.read_metric_table(spark, scratch, "raw"), odd, "SELECT * FROM shop_events")
    assert_same(shop_stream.read_metric_table(spark, scratch, "clean"), odd, shop.CLEAN_SQL)


def test_hourly_stream_and_dashboard_equal_batch(spark, odd, scratch):
    _land(spark, odd, "shop_events", f"{scratch}/in", 3, [1])
    shop_stream.hourly_metrics_stream(spark, f"{scratch}/in", f"{scratch}/h",
                                      f"{scratch}/c1").awaitTermination()
    shop_stream.dashboard_refresh_stream(spark, f"{scratch}/in", f"{scratch}/t",
                                         f"{scratch}/c2").awaitTermination()
    _land(spark, odd, "shop_events", f"{scratch}/in", 3, [0, 2])
    shop_stream.hourly_metrics_stream(spark, f"{scratch}/in", f"{scratch}/h",
                                      f"{scratch}/c1").awaitTermination()
    shop_stream.dashboard_refresh_stream(spark, f"{scratch}/in", f"{scratch}/t",
                                         f"{scratch}/c2").awaitTermination()
    assert_same(shop_stream.read_metric_table(spark, scratch, "h"), odd, shop.HOURLY_BRAND_METRICS_STREAM_SQL)
    base = shop_stream.read_metric_table(spark, f"{scratch}/t", "ecommerce_metrics_base")
    assert_same(base, odd, shop.HOURLY_BRAND_METRICS_SQL)
    assert_same(shop_stream.read_metric_table(spark, f"{scratch}/t", "metrics_orders"),
                odd, shop.BRAND_ORDER_METRICS_SQL)
    assert_same(shop_stream.read_metric_table(spark, f"{scratch}/t", "purchase_sessions"),
                odd, shop.PURCHASE_SESSIONS_SQL)


def test_replayed_dashboard_batch_changes_nothing(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/shop_events.parquet")
    half = F.pmod(F.xxhash64(*events.columns), F.lit(2))
    shop_stream.refresh_batch(events.where(half == 0), 0, scratch)
    shop_stream.refresh_batch(events.where(half == 1), 1, scratch)
    tables = ["ecommerce_metrics_base", "metrics_orders", "purchase_sessions"]
    first = {t: _rows(shop_stream.read_metric_table(spark, scratch, t)) for t in tables}
    shop_stream.refresh_batch(events.where(half == 1), 1, scratch)   # the last batch again
    for t in tables:
        assert same_rows(first[t], _rows(shop_stream.read_metric_table(spark, scratch, t))), t
    assert_same(shop_stream.read_metric_table(spark, scratch, "metrics_orders"), odd,
                shop.BRAND_ORDER_METRICS_SQL)


def test_micro_batch_loop_keeps_tables_on_failure(spark, odd, scratch):
    landing = f"{scratch}/in"
    micro_batch.run_loop(spark, landing, scratch, cycles=2, interval_s=0,
                         before_cycle=lambda n: _land(spark, odd, "shop_events", landing, 2, [n]))
    assert_same(micro_batch.read_table(spark, scratch, "ecommerce_metrics_base"), odd,
                shop.HOURLY_BRAND_METRICS_SQL)
    spark.createDataFrame([(1,)], "x long").write.parquet(f"{landing}/wrong_schema")
    with pytest.raises(Exception):
        micro_batch.refresh_cycle(spark, landing, scratch, "bad-cycle")
    assert_same(micro_batch.read_table(spark, scratch, "ecommerce_metrics_base"), odd,
                shop.HOURLY_BRAND_METRICS_SQL)


def test_trip_amount_stream(spark, odd, scratch):
    _land(spark, odd, "trip_amounts", f"{scratch}/in", 3, [0])
    trip_amounts_stream.daily_stats_stream(spark, f"{scratch}/in", f"{scratch}/s",
                                           f"{scratch}/c").awaitTermination()
    _land(spark, odd, "trip_amounts", f"{scratch}/in", 3, [1, 2])
    trip_amounts_stream.daily_stats_stream(spark, f"{scratch}/in", f"{scratch}/s",
                                           f"{scratch}/c").awaitTermination()
    assert_same(spark.read.parquet(f"{scratch}/s"), odd, data_product.TRIP_AMOUNT_DAILY_STATS_SQL)


def _bounded(spark, scratch, lateness="24 hours"):
    query = shop_stream.bounded_hourly_metrics_stream(spark, f"{scratch}/in", f"{scratch}/b", f"{scratch}/c3",
                                                      lateness)
    query.awaitTermination()
    return query


def test_bounded_hourly_stream_without_late_events_equals_batch(spark, odd, scratch):
    for part in (0, 1):
        _land(spark, odd, "shop_events", f"{scratch}/in", 2, [part])
        _bounded(spark, scratch, "1000 days")
    _bounded(spark, scratch, "1000 days")                    # a restart without new files
    measures = ", ".join(["event_hour", "brand", *shop_stream.MEASURES])
    assert_same(shop_stream.read_bounded_metrics(spark, f"{scratch}/b"), odd,
                f"SELECT {measures} FROM ({shop.HOURLY_BRAND_METRICS_STREAM_SQL})")


def test_bounded_hourly_stream_forgets_closed_hours(spark, scratch):
    def land(name, *rows):
        rows = [(t, "purchase", 1, 1, "c", "b", 2.5, 1, s) for t, s in rows]
        spark.createDataFrame(rows, shop.RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        query = _bounded(spark, scratch, "5 hours")
        return sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"])

    land("a", *[("2024-01-20 01:30:00 UTC", f"s{i}") for i in range(50)], ("no time", "s1"))
    assert land("b", ("2024-01-20 01:10:00 UTC", "s1"), ("2024-01-20 12:10:00 UTC", "s1")) <= 2
    land("c", ("2024-01-20 01:59:00 UTC", "late"), ("2024-01-20 08:00:00 UTC", "s9"), ("no time", "s1"))
    found = {r.event_hour and r.event_hour.hour: r[2:] for r in
             shop_stream.read_bounded_metrics(spark, f"{scratch}/b").collect()}
    # views, sessions, rows with a session, products, revenue: the late session only adds to sums
    assert found == {1: (0, 50, 52, 52, 130.0), 12: (0, 1, 1, 1, 2.5), 8: (0, 1, 1, 1, 2.5),
                     None: (0, 1, 2, 2, 5.0)}


def test_audited_ingest_holds_bad_files_back(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/shop_events.parquet").where("price is not null")
    half = F.pmod(F.xxhash64(*events.columns), F.lit(2))

    def load(name=None, df=None):
        if name:
            df.coalesce(1).write.parquet(f"{scratch}/in/{name}")
        audited_ingest.audited_ingest(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c",
                                      [no_nulls("price")]).awaitTermination()
        return [(r.row_count, r.published, r.visible_rows) for r in
                audited_ingest.ingest_report(spark, f"{scratch}/t").orderBy("batch_id").collect()]

    n, first = events.count(), events.where(half == 0).count()
    assert load("a", events.where(half == 0)) == [(first, True, first)]
    load("b", events.withColumn("price", F.when(F.col("product_id") > 0, F.col("price") * 0 / F.lit(None))))
    load("c", events.drop("brand"))
    want = [(first, True, first), (n, False, first), (n, False, first), (n - first, True, n)]
    assert load("d", events.where(half == 1)) == want
    assert load() == want                                        # a restart changes nothing
    assert same_rows(_rows(audited_ingest.visible_events(spark, f"{scratch}/t")), _rows(events))
    held = audited_ingest.held_back(spark, f"{scratch}/t", 1)
    assert held.count() == n and held.where("price is not null").count() == 0


def test_corrected_file_completes_the_table(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/shop_events.parquet").toArrow()
    os.makedirs(f"{scratch}/in")
    ingest = lambda: shop_stream.ingest_events(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/c",
                                               max_files=1).awaitTermination()
    pq.write_table(events.slice(0, 50), f"{scratch}/in/a.parquet")
    ingest()
    pq.write_table(events.slice(50).drop_columns(["brand"]), f"{scratch}/in/b.parquet")
    with pytest.raises(Exception, match="columns differ"):
        ingest()
    assert shop_stream.read_metric_table(spark, scratch, "raw").count() == 50
    pq.write_table(events.slice(50), f"{scratch}/in/b.parquet")
    ingest()
    assert_same(shop_stream.read_metric_table(spark, scratch, "raw"), odd, "SELECT * FROM shop_events")


@pytest.mark.parametrize("alter", [
    lambda df: df.withColumn("price", F.col("price").cast("string")),
    lambda df: df.drop("brand"),
    lambda df: df.withColumn("extra", F.lit(1)),
], ids=["type", "missing", "extra"])
def test_ingest_batch_with_wrong_schema_adds_nothing(spark, odd, scratch, alter):
    _land(spark, odd, "shop_events", f"{scratch}/in", 2, [0])
    shop_stream.ingest_events(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/c").awaitTermination()
    before = shop_stream.read_metric_table(spark, scratch, "raw").count()
    alter(spark.read.parquet(f"{odd}/shop_events.parquet")).coalesce(1).write.parquet(f"{scratch}/in/bad")
    with pytest.raises(Exception, match="columns differ|price"):
        shop_stream.ingest_events(spark, f"{scratch}/in", f"{scratch}/raw",
                                  f"{scratch}/c").awaitTermination()
    assert shop_stream.read_metric_table(spark, scratch, "raw").count() == before


def test_ingest_batch_that_fails_a_check_adds_nothing(spark, odd, scratch):
    _land(spark, odd, "shop_events", f"{scratch}/in", 2, [0])
    with pytest.raises(Exception, match="brand"):            # the table has events without a brand
        shop_stream.ingest_events(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/c",
                                  checks=[no_nulls("brand")]).awaitTermination()
    assert not os.path.exists(f"{scratch}/raw")
