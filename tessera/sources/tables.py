"""Projected, filtered table reads (scan) and SQL over named tables (query)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file (or folder) per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None,
         where: Column | str | None = None, params: Mapping[str, object] | None = None,
         limit: int | None = None) -> DataFrame:
    """Read ``name`` keeping ``columns`` (all when None or ``['*']``) of rows passing ``where``.

    The filter may name columns that are not projected: it is applied before the projection, so
    Catalyst pushes it into the Parquet scan and prunes every other column. A string filter may
    use named parameters (``:name``) bound from ``params``.
    """
    df = read_table(spark, data_dir, name)
    if where is not None:
        if isinstance(where, str):
            df = spark.sql(f"SELECT * FROM {{t}} WHERE {where}", args=dict(params or {}), t=df)
        else:
            df = df.where(where)
    if columns and list(columns) != ["*"]:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
          params: Mapping[str, object] | None = None, max_rows: int | None = None) -> DataFrame:
    """Spark SQL over DataFrames bound by name (``{name}`` in the text), with an optional row cap."""
    df = spark.sql(sql, args=dict(params or {}), **tables)
    return df.limit(max_rows) if max_rows is not None else df
