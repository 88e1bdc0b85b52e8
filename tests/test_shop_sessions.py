import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import shop, shop_sessions
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("job, sql", [
    (shop_sessions.abandoned_carts, shop_sessions.ABANDONED_CARTS_SQL),
    (shop_sessions.purchase_attribution, shop_sessions.PURCHASE_ATTRIBUTION_SQL),
], ids=["carts", "attribution"])
def test_session_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _events(spark, rows):
    """Events of made-up sessions: (minute, type, product, brand, price, session)."""
    full = [(f"2024-01-20 10:{m:02d}:00 UTC" if m is not None else "?", t, p, 1, None, b, price, 1, s)
            for m, t, p, b, price, s in rows]
    return spark.createDataFrame(full, shop.RAW_SCHEMA).repartition(3)


def test_carts_with_equal_times_and_returns(spark):
    rows = [(1, "cart", 1, "b", 5.0, "s"), (1, "cart", 1, "b", 6.0, "s"),                    # left, dearer price
            (1, "cart", 2, "b", 5.0, "s"), (1, "remove_from_cart", 2, "b", 5.0, "s"),        # removed at once
            (2, "purchase", 3, "b", 5.0, "s"), (3, "cart", 3, "b", 7.0, "s"),                # put back later
            (1, "cart", 4, "b", 5.0, None), (None, "cart", 5, "b", 5.0, "s"), (9, "view", 1, "b", 1.0, "s")]
    found = {(r.product_id, r.carted_at.minute, r.price) for r in
             shop_sessions.carts_left(_events(spark, rows * 2)).collect()}
    assert found == {(1, 1, 6.0), (3, 3, 7.0)}


def test_prices_do_not_depend_on_batches(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/shop_events.parquet")
    order = list(range(4))
    for name in ("a", "b"):
        for i in order + order[:1]:                              # the first batch comes twice
            shop_sessions.update_prices(events.where(F.pmod(F.xxhash64(*events.columns), F.lit(4)) == i),
                                        f"{scratch}/{name}", parts=8)
        assert_same(shop_sessions.current_prices(spark, f"{scratch}/{name}"), odd,
                    shop_sessions.LATEST_PRODUCT_PRICES_SQL)
        random.Random(1).shuffle(order)


def test_an_update_rewrites_only_its_parts(spark, scratch):
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/t/*/*.parquet")}
    price = lambda *rows: _events(spark, [(m, "view", p, "b", v, "s") for m, p, v in rows])
    shop_sessions.update_prices(price(*[(5, p, 1.0) for p in range(200)]), f"{scratch}/t", parts=16)
    before = files()
    shop_sessions.update_prices(price((6, 7, 2.0), (4, 7, 9.0)), f"{scratch}/t", parts=99)
    assert len(before) == 16 and len(before.items() & files().items()) == 15
    bad = price((7, 7, 3.0)).withColumn("price", F.raise_error(F.lit("broken")).cast("double"))
    with pytest.raises(Exception, match="broken"):
        shop_sessions.update_prices(bad, f"{scratch}/t")
    now = {r.product_id: r.price for r in shop_sessions.current_prices(spark, f"{scratch}/t").collect()}
    assert now == {p: 2.0 if p == 7 else 1.0 for p in range(200)}
