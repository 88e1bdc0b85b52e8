import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from tessera.operators.inference import apply_rows


def test_model_calls_take_long_texts_in_small_batches(spark):
    texts = spark.range(40, numPartitions=1).select(F.lpad(F.col("id").cast("string"), 1 << 20, "x").alias("prompt"))
    size = lambda rows: rows.assign(n=int(rows["prompt"].str.len().sum()))[["n"]]
    assert max(r.n for r in apply_rows(texts, size, "n long").distinct().collect()) <= 8 << 20
