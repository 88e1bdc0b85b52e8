import pytest
from pyspark.sql import functions as F

from tessera.operators.publish import Catalog, PublishError
from tessera.operators.version_changes import version_changes
from tessera.plans import data_product, history
from tessera.sources.exports import export_csv
from tessera.sources.stores import store_table, upsert_records
from tests.sqlcheck import assert_same


def test_publish_scenario(spark, scratch):
    cat = Catalog(spark, scratch, author="tester")
    one = spark.createDataFrame([(1,)], "v long")
    two = spark.createDataFrame([(2,)], "v long")
    cat.write_audit_publish(one, "t", publish_id="p1")
    cat.write_audit_publish(two, "t", publish_id="p2")
    assert cat.read("t").first().v == 2
    assert cat.read_as_of("t", 1).first().v == 1
    cat.label("t", "good", 1)
    assert cat.read_labelled("t", "good").first().v == 1
    with pytest.raises(PublishError):
        cat.write_audit_publish(spark.createDataFrame([(5,)], "v long"), "t", publish_id="p5",
                                audits=[history.fail_when("v", F.col("v") > 4)])
    assert cat.read("t").first().v == 2
    assert cat.read_version("t", "p5").first().v == 5          # kept for inspection
    cat.revert("t", label="good")
    assert cat.read("t").first().v == 1
    hist = cat.history("t").collect()
    assert [h.seq for h in hist] == [4, 3, 2, 1]
    assert "good" in hist[0].message and hist[0].predecessor_seq == 3
    assert hist[-1].predecessor_seq is None
    assert cat.history("t", message="revert").count() == 1
    assert cat.history("t", author="^tester$", limit=2).count() == 2
    cat.write_audit_publish(two, "t", publish_id="p6", mode="APPEND")
    assert sorted(r.v for r in cat.read("t").collect()) == [1, 2]


def test_parts_of_one_run_are_kept_and_count_once(spark, scratch):
    cat = Catalog(spark, scratch)
    rows = lambda *v: spark.createDataFrame([(x,) for x in v], "v long")
    publish = lambda df, mode, part="", run="r": cat.write_audit_publish(df, "t", run, mode=mode, part=part)
    found = lambda: sorted(r.v for r in cat.read("t").collect())
    publish(rows(9), "REPLACE", run="old")
    publish(rows(0, 1, 2), "REPLACE")
    publish(rows(10, 11), "APPEND")
    publish(rows(10, 11), "APPEND")                     # a restart repeats its last part
    assert found() == [0, 1, 2, 10, 11]
    publish(rows(20), "APPEND", "second")
    publish(rows(0, 1, 2), "REPLACE")                   # or its first one
    assert found() == [0, 1, 2, 10, 11, 20]
    publish(rows(10, 11), "APPEND", run="other")
    assert found() == [0, 1, 2, 10, 10, 11, 11, 20]
    assert [r.v for r in cat.read_as_of("t", 1).collect()] == [9]
    assert cat.read_as_of("t", 2).count() == 3


def test_all_or_nothing(spark, scratch):
    cat = Catalog(spark, scratch)
    a = spark.createDataFrame([(1,)], "v long")
    cat.publish_all({"a": a, "b": a}, publish_id="r1")
    with pytest.raises(PublishError):
        cat.publish_all({"a": a.union(a), "b": a.union(a)}, publish_id="r2",
                        audits={"b": [history.fail_when("v", F.lit(True))]})
    assert cat.read("a").count() == 1 and cat.read("b").count() == 1
    assert cat.log().where("publish_id = 'r2'").count() == 0


@pytest.mark.parametrize("job,sql", [
    (history.read_as_of, history.READ_AS_OF_SQL),
    (history.read_labelled, history.READ_LABELLED_SQL),
    (history.revert_table, history.REVERT_TABLE_SQL),
    (history.publish_time_travel_scenario, history.PUBLISH_TIME_TRAVEL_SQL),
    (history.publish_all_or_nothing, history.PUBLISH_ALL_OR_NOTHING_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_history_jobs(spark, odd, scratch, job, sql):
    assert_same(job(spark, odd, store=scratch), odd, sql)


def test_publish_history_rows(spark, sf001, scratch):
    rows = history.publish_history(spark, sf001, store=scratch).collect()
    assert [r.seq for r in rows] == [6, 5, 4, 3, 2, 1]
    assert rows[1].mode == "LABEL" and rows[1].label == "baseline" and rows[1].label_seq == 2
    assert rows[0].mode == "REPLACE" and "baseline" in rows[0].message
    assert [r.predecessor_seq for r in rows] == [5, 4, 3, 2, 1, None]


@pytest.mark.parametrize("job,sql", [
    (data_product.trip_amount_daily_stats, data_product.TRIP_AMOUNT_DAILY_STATS_SQL),
    (data_product.trip_stats_contract_check, data_product.TRIP_STATS_CONTRACT_CHECK_SQL),
    (data_product.trip_stats_columns_check, data_product.TRIP_STATS_COLUMNS_CHECK_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_data_product_jobs(spark, request, which, job, sql, scratch):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d, store=scratch) if "store" in job.__code__.co_varnames
                else job(spark, d), d, sql)


def test_contract_rules(spark):
    df = spark.createDataFrame([("30/01/2024",), ("31/01/2024",), ("31/01/2024",), (None,),
                                (" 15/01/2024",), ("31/02/2024",)], "tripDate string")
    got = {r.rule: (r.observed, r.passed) for r in data_product.check_contract(df).collect()}
    assert got["freshness"] == ("2024-01-31 00:00:00", True)
    assert got["duplicateCount"] == ("1", False) and got["null"] == ("1", False)
    with pytest.raises(ValueError):
        data_product.check_contract(df, {"quality": [{"type": "rowCount", "column": "x"}]})


def test_columns_check_by_name(spark):
    df = spark.createDataFrame([(1.0, "x", "2.5")], "avgTip double, tripDate string, avgTotal string")
    got = {r.column_name: r for r in data_product.check_columns(df).collect()}
    assert got["avgTip"].passed and got["tripDate"].passed
    assert got["avgTotal"].actual_type == "string" and got["avgTotal"].failed_casts == 0
    assert not got["avgTolls"].found and not got["avgTolls"].passed


def test_data_product_run_publishes_only_on_success(spark, scratch):
    good = spark.createDataFrame([("31/01/2024", 1.0, 0.0, 10.0), ("30/01/2024", 2.0, 1.0, 12.0)],
                                 data_product.INPUT_SCHEMA)
    good.coalesce(1).write.parquet(f"{scratch}/landing/a")
    out = data_product.run_data_product(spark, f"{scratch}/landing", f"{scratch}/dp", "run1")
    assert all(r.published for r in out.collect())
    cat = data_product.Catalog(spark, f"{scratch}/dp/catalog")
    assert cat.read("amountStatsTable").count() == 2
    stale = spark.createDataFrame([("01/07/2024", 1.0, 0.0, 10.0)], data_product.INPUT_SCHEMA)
    stale.coalesce(1).write.parquet(f"{scratch}/landing/b")
    out = data_product.run_data_product(spark, f"{scratch}/landing", f"{scratch}/dp", "run2")
    assert not any(r.published for r in out.collect())
    assert cat.read("amountStatsTable").count() == 2            # previous version still visible
    assert cat.read_version("amountStatsTable", "run2").count() == 3
    # a rerun imports no file twice
    data_product.run_data_product(spark, f"{scratch}/landing", f"{scratch}/dp", "run3")
    runs = {r.run_id: r for r in spark.read.parquet(f"{scratch}/dp/run_log").collect()}
    assert runs["run1"].published and not runs["run2"].published
    assert "freshness" in runs["run2"].failed_rules and runs["run2"].author
    assert data_product.LandedTable(spark, f"{scratch}/dp/input/tripsTable").read().count() == 3


def test_history_filters_and_time_travel_by_time(spark, scratch):
    from datetime import datetime, timedelta, timezone
    cat = Catalog(spark, scratch, author="ana")
    t0 = datetime.now(timezone.utc)
    cat.write_audit_publish(spark.createDataFrame([(1,)], "v long"), "t", publish_id="j1",
                            message="first load", properties={"source": "a"})
    cat.write_audit_publish(spark.createDataFrame([(2,)], "v long"), "t", publish_id="j2",
                            message="second load", properties={"source": "b"})
    later = datetime.now(timezone.utc) + timedelta(seconds=1)
    assert cat.history("t", since=t0 - timedelta(seconds=1), until=later).count() == 2
    assert cat.history("t", since=later).count() == 0
    assert [r.seq for r in cat.history("t", predecessor=1).collect()] == [2]
    assert [r.seq for r in cat.history("t", properties={"source": "a"}).collect()] == [1]
    assert [r.seq for r in cat.history("t", job_id="j2").collect()] == [2]
    assert [r.seq for r in cat.history("t", message="^first").collect()] == [1]
    assert cat.history("t", author="nobody").count() == 0
    assert cat.read_as_of("t", at=later).first().v == 2
    with pytest.raises(LookupError):
        cat.read_as_of("t", at=t0 - timedelta(days=1))


def test_as_of_with_appends(spark, scratch):
    cat = Catalog(spark, scratch)
    def rows(*v):
        return spark.createDataFrame([(x,) for x in v], "v long")
    cat.write_audit_publish(rows(1, 2), "t", publish_id="a")
    cat.write_audit_publish(rows(3), "t", publish_id="b", mode="APPEND")
    cat.write_audit_publish(rows(9), "t", publish_id="c")
    cat.write_audit_publish(rows(10), "t", publish_id="d", mode="APPEND")
    assert sorted(r.v for r in cat.read_as_of("t", 2).collect()) == [1, 2, 3]
    assert sorted(r.v for r in cat.read_as_of("t", 3).collect()) == [9]
    assert sorted(r.v for r in cat.read("t").collect()) == [9, 10]


def test_failed_rerun_leaves_the_published_rows(spark, scratch):
    cat = Catalog(spark, f"{scratch}/cat", author="tester")
    cat.write_audit_publish(spark.range(3), "t", publish_id="r1")
    with pytest.raises(PublishError):
        cat.write_audit_publish(spark.range(100, 107), "t", publish_id="r1",
                                audits=[history.fail_when("id", F.lit(True))])
    assert sorted(r.id for r in Catalog(spark, cat.root).read("t").collect()) == [0, 1, 2]
    assert cat.read_version("t", "r1").count() == 7


def test_failed_replace_leaves_the_old_table(spark, scratch):
    store_table(spark.range(3), scratch, "t")
    with pytest.raises(Exception):
        store_table(spark.range(5).select(F.raise_error(F.lit("made-up failure")).alias("id")),
                    scratch, "t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3
    again = store_table(spark.read.parquet(f"{scratch}/t").where("id > 0"), scratch, "t")
    assert sorted(r.id for r in again.collect()) == [1, 2]


def test_history_has_every_month_of_the_trips(spark, scratch):
    rows = [(1, f"2023-0{m}-10 12:00:00") for m in (1, 2, 3, 4, 5)]
    (spark.createDataFrame(rows, "PULocationID long, t string")
     .select("PULocationID", F.to_timestamp("t").alias("pickup_datetime"))
     .write.parquet(f"{scratch}/fhv_trips.parquet"))
    log = history.build_monthly_history(spark, scratch, f"{scratch}/store").history("monthly_pickups")
    assert [r.message for r in log.collect() if r.mode == "REPLACE"] == [
        f"pickups 2023-0{m}" for m in (5, 4, 3, 2, 1)]


def test_latest_of_several_updates_wins(spark, scratch):
    catalog = Catalog(spark, scratch)
    schema = "id long, v string, at long"
    upsert_records(catalog, "t", spark.createDataFrame([(1, "a", 1), (2, "b", 1)], schema), ["id"])
    updates = spark.createDataFrame([(1, "c", 2), (1, "e", 4), (1, "d", 3)], schema)
    got = upsert_records(catalog, "t", updates, ["id"], order_by=[F.desc("at")]).collect()
    assert sorted((r.id, r.v) for r in got) == [(1, "e"), (2, "b")]


def test_failed_export_keeps_the_files_before_it(spark, scratch):
    export_csv(spark.range(3), f"{scratch}/out")
    with pytest.raises(Exception, match="made-up failure"):
        export_csv(spark.range(5).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")),
                   f"{scratch}/out")
    assert spark.read.option("header", True).csv(f"{scratch}/out").count() == 3


@pytest.mark.parametrize("job,sql", [
    (history.publish_version_changes, history.PUBLISH_VERSION_CHANGES_SQL),
    (history.resumed_backfill, history.RESUMED_BACKFILL_SQL),
], ids=["changes", "backfill"])
def test_version_jobs(spark, odd, scratch, job, sql):
    assert_same(job(spark, odd, store=scratch), odd, sql)


def test_changes_turn_each_version_into_the_next(spark, scratch):
    cat = Catalog(spark, scratch)
    versions = [{1: "a", 2: "b", None: "n"}, {1: "a", 2: None, 3: "c", None: "m"}, {}, {3: None}]
    for v in versions:
        cat.write_audit_publish(spark.createDataFrame(list(v.items()), "id long, name string"), "t")
    state = dict(versions[0])
    changes = version_changes(cat, "t", ["id"]).collect()
    for seq, want in enumerate(versions[1:], 2):
        for r in (r for r in changes if r.to_seq == seq):
            assert (r.old is None) == (r.change == "added") and (r.old is None or state[r.id] == r.old.name)
            if r.change == "removed":
                del state[r.id]
            else:
                state[r.id] = r.new.name
        assert state == want
    with pytest.raises(LookupError):
        version_changes(cat, "t", ["id"], since=4)
