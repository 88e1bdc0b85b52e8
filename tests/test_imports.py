import glob

import pytest

from tessera.sources.imports import (LandedTable, SchemaMismatchError, TableExistsError, arrow_uri, file_schemas,
                                     normalize_column_names, resolve_types, schema_conflicts,
                                     unreadable_files)

SCHEMA = "id long, name string, amount double"


def _land(spark, path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_import_each_path_once(spark, scratch):
    _land(spark, f"{scratch}/in/a", [(1, "x", 1.0), (2, "y", 2.0)])
    _land(spark, f"{scratch}/in/b", [(3, "z", 3.0)])
    t = LandedTable(spark, f"{scratch}/t").create_from_files(f"{scratch}/in")
    assert t.read().count() == 0                       # created before rows arrive
    t.import_data(f"{scratch}/in")
    t.import_data(f"{scratch}/in")
    assert t.read().count() == 3
    _land(spark, f"{scratch}/in/a_copy", [(1, "x", 1.0), (2, "y", 2.0)])
    t.import_data(f"{scratch}/in")
    assert t.read().count() == 5


def test_strict_import_fails_whole(spark, scratch):
    t = LandedTable(spark, f"{scratch}/t").create(SCHEMA)
    _land(spark, f"{scratch}/in/good", [(1, "x", 1.0)])
    _land(spark, f"{scratch}/in/bad", [(2, "y", 2)], "id long, name string, amount long")
    with pytest.raises(SchemaMismatchError):
        t.import_data(f"{scratch}/in")
    assert t.read().count() == 0 and t.ledger().count() == 0


def test_best_effort(spark, scratch):
    t = LandedTable(spark, f"{scratch}/t").create(SCHEMA)
    _land(spark, f"{scratch}/in/good", [(1, "x", 1.0)])
    _land(spark, f"{scratch}/in/short", [(2, "note")], "id long, extra string")
    spark.createDataFrame([("garbage",)], "v string").write.text(f"{scratch}/in/junk")
    with pytest.raises(SchemaMismatchError):
        t.import_data(f"{scratch}/in")
    out = t.import_data(f"{scratch}/in", best_effort=True)
    assert len(out["skipped"]) == 1 and out["skipped"][0].endswith(".txt")
    got = sorted(tuple(r) for r in t.read().collect())
    assert got == [(1, "x", 1.0), (2, None, None)]


def test_conflicts_and_resolve(spark, scratch):
    _land(spark, f"{scratch}/in/a", [(1, "x", 1.5)])
    _land(spark, f"{scratch}/in/b", [(2, "y", "2.5")], "id int, name string, amount string")
    got = {r.column_name: r.file_types for r in schema_conflicts(spark, f"{scratch}/in").collect()}
    assert got == {"id": ["bigint", "int"], "amount": ["double", "string"]}
    rows = resolve_types(spark, f"{scratch}/in", {"id": "bigint", "name": "string",
                                                  "amount": "double"}).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "x", 1.5), (2, "y", 2.5)]


def test_unreadable_files_and_values_raise_unless_best_effort(spark, scratch):
    _land(spark, f"{scratch}/in/a", [(1, "x", "1.5"), (2, "y", "many")],
          "id long, name string, amount string")
    types = {"id": "bigint", "name": "string", "amount": "double"}
    with pytest.raises(Exception, match="amount holds a value that is no double: many"):
        resolve_types(spark, f"{scratch}/in", types).collect()
    spark.createDataFrame([("garbage",)], "v string").write.text(f"{scratch}/in/junk")
    for job in (lambda: resolve_types(spark, f"{scratch}/in", types),
                lambda: schema_conflicts(spark, f"{scratch}/in"),
                lambda: LandedTable(spark, f"{scratch}/t").create_from_files(f"{scratch}/in")):
        with pytest.raises(SchemaMismatchError, match="unreadable"):
            job()
    got = resolve_types(spark, f"{scratch}/in", types, best_effort=True).collect()
    assert sorted(tuple(r) for r in got) == [(1, "x", 1.5), (2, "y", None)]
    skipped = unreadable_files(spark, f"{scratch}/in").collect()
    assert len(skipped) == 1 and skipped[0].path.endswith(".txt")


def test_cluster_paths_open_with_arrow():
    assert arrow_uri("s3a://bucket/a b.parquet") == "s3://bucket/a%20b.parquet"
    assert arrow_uri("hdfs://name/f") == "hdfs://name/f" and arrow_uri("/tmp/f") == "/tmp/f"


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Model No` long, ID long")
    assert normalize_column_names(df).columns == ["model_no", "id"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`A B` long, a_b long"))


def test_unfinished_import_is_invisible(spark, scratch):
    t = LandedTable(spark, f"{scratch}/t").create(SCHEMA)
    _land(spark, f"{scratch}/in/a", [(1, "x", 1.0)])
    t.import_data(f"{scratch}/in")
    # rows written by an import that stopped before recording its files
    spark.createDataFrame([(9, "lost", 9.0)], SCHEMA).write.parquet(f"{scratch}/t/import_id=idead")
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "x", 1.0)]


def test_footers_fall_back_to_spark_for_unopenable_paths(spark, scratch):
    from tessera.sources.imports import FOOTER_SCHEMA, OPEN_ERROR, _read_footers
    import pandas as pd
    _land(spark, f"{scratch}/in/a", [(1, "x", 1.0)])
    out = next(_read_footers([pd.DataFrame({"path": ["nosuchscheme://bucket/file.parquet"]})]))
    assert out["error"][0].startswith(OPEN_ERROR)
    from tessera.sources.imports import file_schemas, list_files
    got = file_schemas(spark, list_files(spark, f"{scratch}/in")).collect()
    assert len(got) == 1 and got[0]["error"] is None and FOOTER_SCHEMA


def test_table_is_replaced_only_when_asked(spark, scratch):
    land = lambda name, rows, kind: spark.createDataFrame(rows, kind).coalesce(1).write.parquet(f"{scratch}/{name}")
    land("old", [("a", 1)], "code string, n int")
    codes = ["", " a ", "007", "7", None, "a/b=c", "Ä"]
    land("new", [(c, i, 0.5) for i, c in enumerate(codes * 2)], "code string, n int, x double")
    table = LandedTable(spark, f"{scratch}/t").create_from_files(f"{scratch}/old")
    table.import_data(f"{scratch}/old")
    with pytest.raises(TableExistsError):
        table.create_from_files(f"{scratch}/new")
    land("mixed/a", [(1,)], "n int")
    land("mixed/b", [("1",)], "n string")
    with pytest.raises(SchemaMismatchError):
        table.create_from_files(f"{scratch}/mixed", replace=True)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]     # still the old one
    table.create_from_files(f"{scratch}/new", replace=True, partitioned_by=["code"])
    assert table.read().count() == 0 and table.read().columns == ["code", "n", "x"]
    table.import_data(f"{scratch}/new")
    found = table.read().collect()
    assert sorted(map(repr, found)) == sorted(repr(r) for r in spark.read.parquet(f"{scratch}/new").collect())
    for i, code in enumerate(codes):
        assert sorted(r.n for r in table.read_partition(code=code).collect()) == [i, i + 7]


def test_footers_of_paths_with_blanks_are_read_by_tasks(spark, scratch, monkeypatch):
    _land(spark, f"{scratch}/in dir/a 100%", [(1, "x", 1.0)])
    monkeypatch.setattr(type(spark), "read", property(lambda s: pytest.fail("read on the driver")))
    paths = spark.createDataFrame([("file:" + p,) for p in glob.glob(f"{scratch}/in dir/*/*.parquet")], "path string")
    row, = file_schemas(spark, paths).collect()
    assert row.error is None and [c["name"] for c in row.columns] == ["id", "name", "amount"]
