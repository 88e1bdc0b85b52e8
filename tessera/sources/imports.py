"""Creating tables from landed Parquet files and importing files into them.

A table's rows live in one folder per import (``<table>/import_id=<id>``); beside it,
``<table>_imports`` records every imported file path and its import id. Rows of an import become
visible only once its ledger rows are written, so an import that dies halfway adds nothing and
can simply be rerun; importing the same landing folder again adds nothing, while a new path (even
with copied bytes) is imported. File schemas are read from the footers by Spark tasks (one task
handles many files), never by opening every file on the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

LEDGER_SCHEMA = "path string, import_id string, imported_at timestamp, rows bigint"
FOOTER_SCHEMA = "path string, columns array<struct<name:string,type:string>>, error string"
OPEN_ERROR = "cannot open with Arrow: "
# URI schemes of Hadoop file systems, and the scheme Arrow has for the same store
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SchemaMismatchError(RuntimeError):
    pass


def _arrow_to_spark(t) -> str:
    import pyarrow as pa
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def arrow_uri(path: str) -> str:
    """A Hadoop path as a URI for Arrow: with the scheme that Arrow has for the same store, and with blanks
    and other special characters encoded."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return quote(path)
    return ARROW_SCHEMES.get(scheme, scheme) + colon + quote(rest, safe="/:@?=&")


def _read_footers(batches):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    for batch in batches:
        out = []
        for path in batch["path"]:
            try:
                fs, inner = pafs.FileSystem.from_uri(arrow_uri(path))
            except Exception as e:  # a filesystem Arrow cannot open here; Spark reads it later
                out.append((path, None, f"{OPEN_ERROR}{type(e).__name__}: {e}"[:500]))
                continue
            try:
                with fs.open_input_file(inner) as f:
                    schema = pq.read_schema(f)
                cols = [{"name": n, "type": _arrow_to_spark(t)}
                        for n, t in zip(schema.names, schema.types)]
                out.append((path, cols, None))
            except Exception as e:  # an unreadable file is reported, not fatal
                out.append((path, None, f"{type(e).__name__}: {e}"[:500]))
        yield pd.DataFrame(out, columns=["path", "columns", "error"])


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """Paths of the files under ``landing`` (recursively; hidden files skipped), without reading
    their bytes."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
            .select("path", "length", "modificationTime"))


def file_schemas(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """One row per path: its columns (name, Spark simple type) from the Parquet footer, or an
    error when the file is not readable Parquet.

    Footers are read by tasks with Arrow. Files on a filesystem Arrow cannot open (for example
    Hadoop-only URI schemes) have their schema read by Spark's own Parquet reader instead; only
    those paths and their schemas pass through the driver."""
    ship_package(spark)
    scanned = paths.select("path").mapInPandas(_read_footers, FOOTER_SCHEMA)
    unopened = [r["path"] for r in scanned.where(F.col("error").startswith(OPEN_ERROR))
                .select("path").collect()]
    if not unopened:
        return scanned

    def columns(path: str) -> tuple:
        try:
            fields = spark.read.parquet(path).schema.fields
            return path, [{"name": f.name, "type": f.dataType.simpleString()} for f in fields], None
        except Exception as e:  # not Parquet after all
            return path, None, f"{type(e).__name__}: {e}"[:500]

    with ThreadPoolExecutor(16) as pool:
        rows = list(pool.map(columns, unopened))
    resolved = spark.createDataFrame(rows, FOOTER_SCHEMA)
    return scanned.where(~F.col("error").startswith(OPEN_ERROR) | F.col("error").isNull()
                         ).unionByName(resolved)


def unreadable_files(spark: SparkSession, landing: str) -> DataFrame:
    """``path`` and ``error`` of the files under ``landing`` that are not readable Parquet: those
    that best effort skips."""
    return file_schemas(spark, list_files(spark, landing)).where(F.col("error").isNotNull()).select(
        "path", "error")


def _readable(footers: DataFrame, best_effort: bool) -> DataFrame:
    """The footers that could be read; any other raises unless ``best_effort``."""
    if not best_effort:
        bad = footers.where(F.col("error").isNotNull()).select("path").limit(20).collect()
        if bad:
            raise SchemaMismatchError(f"unreadable files, such as {[r['path'] for r in bad]}")
    return footers.where(F.col("error").isNull())


def schema_conflicts(spark: SparkSession, landing: str, best_effort: bool = False) -> DataFrame:
    """Columns whose type differs between landed files, with the sorted distinct types.

    An unreadable file raises; with ``best_effort`` it is skipped (see ``unreadable_files``)."""
    cols = _readable(file_schemas(spark, list_files(spark, landing)), best_effort)
    cols = cols.select(F.explode("columns").alias("c")).select("c.name", "c.type")
    return (cols.groupBy(F.col("name").alias("column_name"))
            .agg(F.sort_array(F.collect_set("type")).alias("file_types"))
            .where(F.size("file_types") > 1))


def _signature(cols) -> tuple:
    return tuple((c["name"], c["type"]) for c in cols)


def _converted(name: str, target: T.DataType, best_effort: bool):
    value = F.col(name).try_cast(target)
    if best_effort:
        return value
    text = F.concat(F.lit(f"{name} holds a value that is no {target.simpleString()}: "),
                    F.col(name).cast("string"))
    return F.when(F.col(name).isNotNull() & value.isNull(), F.raise_error(text)).otherwise(value)


def read_resolved(spark: SparkSession, footers: list, target: T.StructType,
                  best_effort: bool = True) -> DataFrame:
    """Read files grouped by identical schema and bring every group to ``target``: columns cast
    (a value that does not convert is null with ``best_effort``, else it fails the job), missing
    ones null, extra ones dropped. ``footers`` rows carry (path, columns)."""
    groups: dict[tuple, list[str]] = {}
    for r in footers:
        groups.setdefault(_signature(r["columns"]), []).append(r["path"])
    out = None
    for sig, paths in groups.items():
        present = dict(sig)
        schema = ", ".join(f"`{n}` {t}" for n, t in sig)
        df = spark.read.schema(schema).parquet(*paths)
        cols = [(_converted(f.name, f.dataType, best_effort) if present[f.name] != f.dataType.simpleString()
                 else F.col(f.name)).alias(f.name) if f.name in present
                else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
        df = df.select(*cols)
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], target)
    return out


class TableExistsError(RuntimeError):
    pass


def folder_key(column: str) -> Column:
    """Text that names a folder for any value of ``column``: its UTF-8 bytes in hexadecimal digits, after a
    letter. Folder names would lose empty text, outer blanks and leading zeros."""
    return F.concat(F.lit("x"), F.hex(F.encode(F.col(column).cast("string"), "UTF-8")))


class LandedTable:
    """A Parquet table fed by imports of landed files.

    Its definition is a log beside it, of which the last entry counts: the schema, the columns it is partitioned
    by, and a number that the imports of this definition begin with. Replacing the table adds an entry, so it
    happens at once or not at all."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = self.path + "_imports"
        self.schema_path = self.path + "_schema"

    def _definitions(self) -> list[dict]:
        try:
            found = [json.loads(r[0]) for r in self.spark.read.text(self.schema_path).collect()]
        except AnalysisException:
            return []
        return sorted(found, key=lambda d: d["number"])

    def _definition(self) -> dict:
        if found := self._definitions():
            return found[-1]
        raise LookupError(f"no table at {self.path}")

    def exists(self) -> bool:
        return bool(self._definitions())

    def schema(self) -> T.StructType:
        return T.StructType.fromJson(self._definition()["schema"])

    def create(self, schema: T.StructType | str, replace: bool = False,
               partitioned_by: Sequence[str] = ()) -> "LandedTable":
        """Create the table empty with ``schema``, before any rows arrive. If there is one already, this raises
        unless ``replace`` is given; the new table then takes its place.

        Each distinct value of the columns ``partitioned_by`` has a folder of its own. The columns stay in the
        files too, so that any text comes back exactly; ``read_partition`` reads one folder."""
        definitions = self._definitions()
        if definitions and not replace:
            raise TableExistsError(f"there is a table at {self.path}")
        st = schema if isinstance(schema, T.StructType) else \
            self.spark.createDataFrame([], schema).schema
        if unknown := set(partitioned_by) - set(st.names):
            raise ValueError(f"no such columns: {sorted(unknown)}")
        entry = {"number": definitions[-1]["number"] + 1 if definitions else 1, "schema": st.jsonValue(),
                 "partitioned_by": list(partitioned_by)}
        self.spark.createDataFrame([(json.dumps(entry),)], "s string").coalesce(1).write.mode(
            "append").text(self.schema_path)
        return self

    def create_from_files(self, landing: str, best_effort: bool = False, replace: bool = False,
                          partitioned_by: Sequence[str] = ()) -> "LandedTable":
        """Create the table from the schema shared by the landed files; fails if they differ or one
        cannot be read. ``best_effort`` skips unreadable files (see ``unreadable_files``). For the rest see
        ``create``."""
        footers = _readable(file_schemas(self.spark, list_files(self.spark, landing)), best_effort
                            ).select("columns").distinct().limit(20).collect()
        if len(footers) != 1:
            raise SchemaMismatchError(f"landed files have {len(footers)} or more different schemas")
        ddl = ", ".join(f"`{c['name']}` {c['type']}" for c in footers[0]["columns"])
        return self.create(ddl, replace, partitioned_by)

    def ledger(self) -> DataFrame:
        """The imports of the table as it is defined now."""
        try:
            imports = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return imports.where(F.col("import_id").startswith(f"i{self._definition()['number']}-"))

    def _imported(self) -> DataFrame:
        """Rows of every completed import, with the columns that name their folders."""
        definition = self._definition()
        schema = T.StructType.fromJson(definition["schema"])
        folders = [T.StructField(f"{c}_folder", T.StringType()) for c in definition["partitioned_by"]]
        ids = [r[0] for r in self.ledger().select("import_id").distinct().collect()]
        full = T.StructType(schema.fields + folders)
        if not ids:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", self.path)
                .parquet(*[f"{self.path}/import_id={i}" for i in ids]).select(*full.names))

    def read(self) -> DataFrame:
        return self._imported().select(*self.schema().names)

    def read_partition(self, **values) -> DataFrame:
        """The rows with these values of partitioning columns, read from their folders alone."""
        rows = self._imported()
        for name, value in values.items():
            wanted = self.spark.range(1).select(F.lit(value).alias(name)).select(folder_key(name)).first()[0]
            rows = rows.where(F.col(f"{name}_folder").eqNullSafe(F.lit(wanted)))
        return rows.select(*self.schema().names)

    def import_data(self, landing: str, best_effort: bool = False,
                    import_duplicate_files: bool = False) -> dict:
        """Append the files under ``landing`` not imported before (by path).

        Strict mode: a file whose columns or types differ from the table's, or that cannot be
        read, fails the whole import and nothing is added. Best effort: unreadable files are
        skipped and reported, missing columns are null, extra columns dropped, types converted
        where possible. Returns ``{'imported': [...], 'skipped': [...]}``.
        """
        target = self.schema()
        listing = list_files(self.spark, landing)
        if not import_duplicate_files:
            listing = listing.join(self.ledger().select("path"), "path", "left_anti")
        footers = file_schemas(self.spark, listing).collect()   # one small row per new file
        bad = [r for r in footers if r["error"] is not None]
        good = [r for r in footers if r["error"] is None]
        want = [(f.name, f.dataType.simpleString()) for f in target.fields]
        if not best_effort:
            if bad:
                raise SchemaMismatchError(f"unreadable files: {[r['path'] for r in bad]}")
            differ = [r["path"] for r in good if sorted(_signature(r["columns"])) != sorted(want)]
            if differ:
                raise SchemaMismatchError(f"schema differs from the table's: {differ}")
        if not good:
            return {"imported": [], "skipped": [r["path"] for r in bad]}
        rows = read_resolved(self.spark, good, target)
        definition = self._definition()
        import_id = f"i{definition['number']}-{uuid.uuid4().hex[:12]}"
        by = {f"{c}_folder": folder_key(c) for c in definition["partitioned_by"]}
        writer = rows.withColumns(by).write.partitionBy(*by) if by else rows.write
        writer.parquet(f"{self.path}/import_id={import_id}")
        stamp = datetime.now(timezone.utc)
        self.spark.createDataFrame([(r["path"], import_id, stamp, None) for r in good],
                                   LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.ledger_path)
        return {"imported": [r["path"] for r in good], "skipped": [r["path"] for r in bad]}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names with spaces as '_'; two names that collide raise."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def ingest_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header, quoted fields holding commas, quotes (doubled) or line breaks, and
    types inferred unless ``schema`` is given, whose names must then be those of the header; column
    names normalized. Inference takes ``0012`` for a number: declare such columns as text."""
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"'))
    reader = (reader.schema(schema).option("enforceSchema", False) if schema
              else reader.option("inferSchema", True))
    return normalize_column_names(reader.csv(path))


def resolve_types(spark: SparkSession, landing: str, types: Mapping[str, str] | T.StructType,
                  best_effort: bool = False) -> DataFrame:
    """Read the landed files into one table with the chosen types.

    A file that cannot be read or a value that does not convert raises. With ``best_effort`` such
    files are skipped (``unreadable_files`` names them) and such values are null."""
    target = types if isinstance(types, T.StructType) else spark.createDataFrame(
        [], ", ".join(f"`{k}` {v}" for k, v in types.items())).schema
    footers = _readable(file_schemas(spark, list_files(spark, landing)), best_effort).collect()
    return read_resolved(spark, footers, target, best_effort)
