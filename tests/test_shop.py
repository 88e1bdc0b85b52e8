from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera.operators.sampling import sample_n
from tessera.plans import shop
from tests.sqlcheck import assert_same, duck_rows, norm

CASES = [
    (shop.shop_events_clean, shop.CLEAN_SQL),
    (shop.purchase_sessions, shop.PURCHASE_SESSIONS_SQL),
    (shop.brand_order_metrics, shop.BRAND_ORDER_METRICS_SQL),
    (shop.hourly_brand_metrics, shop.HOURLY_BRAND_METRICS_SQL),
    (shop.daily_shop_kpis, shop.DAILY_SHOP_KPIS_SQL),
    (shop.hourly_shop_kpis, shop.HOURLY_SHOP_KPIS_SQL),
    (shop.hourly_kpi_deltas, shop.HOURLY_KPI_DELTAS_SQL),
    (shop.shop_kpis_jsonl_export, shop.DAILY_SHOP_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shop_jobs_match_sql(spark, request, which, job, sql, scratch):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir, store=scratch) if "store" in job.__code__.co_varnames \
        else job(spark, data_dir)
    assert_same(df, data_dir, sql)


def test_orders_count_session_under_each_brand(spark):
    rows = [  # one session views brand a, buys brand b in the same hour; another only views
        ("2024-01-20 10:05:00 UTC", "view", 1, 1, None, "a", 5.0, 1, "s1"),
        ("2024-01-20 10:15:00 UTC", "purchase", 2, 1, None, "b", 7.5, 1, "s1"),
        ("2024-01-20 10:20:00 UTC", "view", 2, 1, None, "b", 7.5, 2, "s2"),
        ("2024-01-20 11:20:00 UTC", "view", 1, 1, None, "a", 5.0, 1, "s1"),
        ("bad time", "view", 1, 1, None, None, 5.0, 3, None),
    ]
    events = spark.createDataFrame(rows, shop.RAW_SCHEMA)
    got = {(r.event_hour.hour if r.event_hour else None, r.brand): r
           for r in shop.hourly_brand(shop.ecommerce_clean(events)).collect()}
    assert got[(10, "a")].orders == 1 and got[(10, "b")].orders == 1
    assert got[(10, "b")].unique_sessions == 2 and got[(10, "b")].revenue == 7.5
    assert got[(11, "a")].orders == 0 and got[(10, "a")].revenue == 0.0
    assert got[(None, None)].total_sessions == 0 and got[(None, None)].views == 1


def test_conversion_rate_rounds_half_away(spark):
    base = spark.createDataFrame(
        [(datetime(2024, 1, 1, 3, tzinfo=timezone.utc), "x", 1, 8, 8, 1, 0, 0.0),
         (datetime(2024, 1, 2, 3, tzinfo=timezone.utc), "x", 1, 0, 0, 0, 0, 0.0)],
        "event_hour timestamp, brand string, views long, unique_sessions long, "
        "total_sessions long, orders long, purchased_products long, revenue double")
    got = {r.date.day: r.conversion_rate for r in shop.daily_kpis(base).collect()}
    assert got == {1: 12.5, 2: None}


def test_sample_exact_size_and_subset(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id") % 7)
    df = df.unionByName(df.where("id < 100"))          # repeated rows are distinct rows
    for n in (1, 37, 2500, 5100, 9999):
        got = sample_n(df, n, seed=7).collect()
        assert len(got) == min(n, 5100)
        src = Counter(tuple(r) for r in df.collect())
        assert not (Counter(tuple(r) for r in got) - src)
    again = sorted(tuple(r) for r in sample_n(df, 37, seed=7).collect())
    assert again == sorted(tuple(r) for r in sample_n(df, 37, seed=7).collect())


def test_event_window_sample(spark, sf001):
    got = shop.event_window_sample(spark, sf001, n=50).collect()
    cols, window_rows = duck_rows(sf001, "SELECT count(*) FROM (" + shop.CLEAN_SQL + ") c "
                                  "WHERE event_hour BETWEEN TIMESTAMPTZ '2024-01-19 00:00:00+00' "
                                  "AND TIMESTAMPTZ '2024-01-21 00:00:00+00'")
    assert len(got) == min(50, window_rows[0][0])
    _, mx = duck_rows(sf001, "SELECT max(event_hour) FROM (" + shop.CLEAN_SQL + ") c")
    assert {norm(r.max_hour) for r in got} == {norm(mx[0][0])}
    everything = shop.event_window_sample(spark, sf001, n=10 ** 9).count()
    assert everything == window_rows[0][0]


def test_category_summary_brute_force(spark, odd):
    now = datetime(2024, 2, 1, tzinfo=timezone.utc)
    got = {r.category_code: (r.total_price, r.purchases, r.created_at)
           for r in shop.category_summary(spark, odd, now=now).collect()}
    _, rows = duck_rows(odd, "SELECT * FROM shop_events")
    expect = {}
    for r in rows:
        if r[1] == "purchase" and all(v is not None for v in r):
            tot, n = expect.get(r[4], (0, 0))
            expect[r[4]] = (tot + round(r[6] * 100), n + 1)
    assert {k: (v[0], v[1]) for k, v in got.items()} == \
        {k: (v[0] / 100, v[1]) for k, v in expect.items()}
    assert {v[2].astimezone(timezone.utc) for v in got.values()} <= {now}


@pytest.mark.parametrize("job", [shop.daily_shop_kpis, shop.hourly_kpi_deltas,
                                 shop.clean_events, shop.category_summary],
                         ids=lambda f: f.__name__)
def test_native_jobs_have_no_python_stage(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
