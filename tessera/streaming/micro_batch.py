"""The near-real-time loop as a sequence of batch cycles: import newly landed event files, then
rebuild the clean events and the three metric tables from full history and publish them
together. A failed import or rebuild publishes nothing, so readers keep the previous cycle."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.publish import Catalog
from tessera.plans.shop import (RAW_SCHEMA, brand_metrics, ecommerce_clean, hourly_brand,
                                purchase_session_counts)
from tessera.sources.imports import LandedTable

TABLES = ["ecommerce_clean", "purchase_sessions", "metrics_orders", "ecommerce_metrics_base"]


def raw_events_table(spark: SparkSession, root: str) -> LandedTable:
    table = LandedTable(spark, f"{root}/raw_events")
    return table if table.exists() else table.create(RAW_SCHEMA)


def refresh_cycle(spark: SparkSession, landing: str, root: str, cycle: str) -> dict:
    """One cycle; returns the import report. Raises (publishing nothing) on failure."""
    raw = raw_events_table(spark, root)
    report = raw.import_data(landing)
    catalog = Catalog(spark, f"{root}/catalog")
    clean = catalog.write_candidate(ecommerce_clean(raw.read()), "ecommerce_clean", cycle)
    catalog.write_candidate(purchase_session_counts(clean), "purchase_sessions", cycle)
    catalog.write_candidate(brand_metrics(clean), "metrics_orders", cycle)
    catalog.write_candidate(hourly_brand(clean), "ecommerce_metrics_base", cycle)
    catalog.commit(TABLES, cycle, message=f"refresh {cycle}",
                   properties={"files": str(len(report["imported"]))})
    return report


def run_loop(spark: SparkSession, landing: str, root: str, cycles: int | None = None,
             interval_s: float = 300.0, before_cycle: Callable[[int], None] | None = None,
             on_error: Callable[[Exception], None] | None = None) -> None:
    """Run ``cycles`` cycles (forever when None), one every ``interval_s`` seconds. A failed
    cycle is reported to ``on_error`` (re-raised when none) and the next one retries."""
    n = 0
    while cycles is None or n < cycles:
        started = time.time()
        if before_cycle:
            before_cycle(n)
        try:
            refresh_cycle(spark, landing, root, f"cycle-{int(started * 1000)}-{n}")
        except Exception as e:
            if on_error is None:
                raise
            on_error(e)
        n += 1
        if cycles is None or n < cycles:
            time.sleep(max(0.0, interval_s - (time.time() - started)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Catalog(spark, f"{root}/catalog").read(name)
