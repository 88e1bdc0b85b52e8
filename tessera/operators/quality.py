"""Data-quality checks.

A check is an aggregate over a table; every check on one table is computed in a single
aggregation pass and returned as a small report DataFrame
``(check_name, column_name, observed, passed)``. ``gate`` turns a failed report into an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REPORT_SCHEMA = "check_name string, column_name string, observed bigint, passed boolean"


class DataQualityError(RuntimeError):
    """Raised when a gated check fails; ``failed`` lists the failed (check, column, observed)."""

    def __init__(self, failed: list[tuple[str, str, object]]):
        self.failed = failed
        names = ", ".join(f"{c} on {col} (observed {o})" for c, col, o in failed)
        super().__init__(f"data quality check failed: {names}")


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    observed: Column        # aggregate expression giving a count; passes when it is 0


def no_nulls(column: str) -> Check:
    return Check("no_nulls", column, F.count_if(F.col(column).isNull()))


def all_unique(column: str) -> Check:
    """Non-null values minus distinct values; nulls are tested by ``no_nulls``."""
    return Check("unique", column, F.count(column) - F.count_distinct(column))


def flagged(name: str, column: str, flag_col: str) -> Check:
    """Count of rows whose boolean ``flag_col`` is true."""
    return Check(name, column, F.count_if(F.col(flag_col)))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All ``checks`` in one aggregation over ``df``, unpivoted to one report row per check."""
    agg = df.agg(*[c.observed.cast("long").alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name"),
                 F.col(f"_c{i}").alias("observed"), (F.col(f"_c{i}") == 0).alias("passed"))
        for i, c in enumerate(checks)])
    return agg.select(F.inline(rows))


def with_orphan_flag(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, flag_col: str
                     ) -> DataFrame:
    """Adds ``flag_col``: true when the fact row's ``key`` matches no ``dim_key`` value.

    The distinct dimension keys are looked up without multiplying fact rows."""
    keys = dim.select(F.col(dim_key).alias(f"_k_{flag_col}")).where(
        F.col(f"_k_{flag_col}").isNotNull()).distinct()
    joined = fact.join(keys, fact[key] == F.col(f"_k_{flag_col}"), "left")
    return joined.withColumn(flag_col, F.col(f"_k_{flag_col}").isNull()).drop(f"_k_{flag_col}")


def gate(report: DataFrame, on_fail: str = "raise") -> DataFrame:
    """Collects the small report; with ``on_fail='raise'`` a failed check raises
    ``DataQualityError``, with ``'warn'`` the report is returned as computed."""
    if on_fail not in ("raise", "warn"):
        raise ValueError("on_fail must be 'raise' or 'warn'")
    rows = report.collect()
    spark = report.sparkSession
    materialized = spark.createDataFrame(rows, report.schema)
    failed = [(r[0], r[1], r[2]) for r in rows if r["passed"] is not True]
    if failed and on_fail == "raise":
        raise DataQualityError(failed)
    return materialized


def expect_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Report row: ('row_count', '*', |count - expected|, count == expected)."""
    return run_checks(df, [Check("row_count", "*", F.abs(F.count(F.lit(1)) - F.lit(expected)))])
