import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.streaming import trending_stream
from tests.sqlcheck import assert_same


def test_lists_match_counting_each_window(spark):
    rng = random.Random(3)
    views = {(rng.choice([0, 1, 2, 30, 31, 55, 80]) + rng.randrange(4), rng.randrange(6), f"s{rng.randrange(9)}")
             for _ in range(150)}
    sessions = defaultdict(set)
    for hour, product, session in views:
        for end in range(hour + 1, hour + 25):
            sessions[end, product].add(session)
    want = []
    for end in {e for e, _ in sessions}:
        order = sorted((-len(s), p) for (e, p), s in sessions.items() if e == end)[:3]
        want += [(end * 3600, i, p, -n) for i, (n, p) in enumerate(order, 1)]
    rows = spark.createDataFrame(sorted(views), "hour long, product_id long, user_session string")
    found = trending_stream.trending_products(rows, top=3).withColumn("window_end", F.unix_seconds("window_end"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_late_files_and_a_restart_change_nothing(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/shop_events.parquet")
    part = F.pmod(F.xxhash64(*events.columns), F.lit(3))
    for i in (2, 0, 1):
        events.where(part == i).coalesce(1).write.parquet(f"{scratch}/in/f{i}")
        trending_stream.trending_products_stream(spark, f"{scratch}/in", f"{scratch}/t",
                                                 f"{scratch}/c").awaitTermination()
    assert_same(trending_stream.read_trending(spark, f"{scratch}/t"), odd, trending_stream.TRENDING_PRODUCTS_SQL)
    # the last batch again, as after a stop before its progress was saved
    trending_stream.refresh_trending(events.where(part == 1), 2, f"{scratch}/t")
    assert_same(trending_stream.read_trending(spark, f"{scratch}/t"), odd, trending_stream.TRENDING_PRODUCTS_SQL)
