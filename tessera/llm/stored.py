"""Intermediate tables kept in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again. Later steps start from the files instead of computing
    ``df`` anew, also after executors are lost, and Spark knows the table's size when it plans joins."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
