"""Tables kept up to date by key, in which an update rewrites only the parts that it touches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "table_part"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(PART)


def update_parts(rows: DataFrame, path: str, by: Sequence[str],
                 combine: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = 64) -> None:
    """Brings ``rows`` into the table at ``path``, which is created if it is missing.

    Rows are dealt to parts by a hash of the columns ``by``. ``combine(stored, rows)`` makes the new content
    of all parts that ``rows`` fall into, from what they hold now (None for a new table). Only these parts
    are written anew; all others keep their files. Readers see the old parts until the new ones are
    complete, and a failed update leaves them as they were. An update that stops while parts change places
    can be repeated if ``combine`` gives the same result again. ``parts`` counts for new tables only; an
    existing one keeps its number. One update at a time."""
    spark = rows.sparkSession
    if (stored := _stored(spark, path)) is not None:
        parts = int(stored.select(PART).first()[0].rpartition("-of-")[2])
    label = F.format_string(f"%05d-of-{parts}", F.pmod(F.xxhash64(*by), F.lit(parts)))
    rows = rows.withColumn(PART, label)
    if stored is not None:
        touched = [r[0] for r in rows.select(PART).distinct().collect()]     # at most ``parts``
        stored = stored.where(F.col(PART).isin(touched)).drop(PART)
    result = combine(stored, rows.drop(PART)).withColumn(PART, label)
    (result.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))
