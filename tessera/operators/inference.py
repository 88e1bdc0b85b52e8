"""Calling a user-supplied model on every row of a DataFrame.

The model is a *backend factory*: a picklable callable that, on an executor, returns a function
``prompt -> reply``. One backend is built per task; calls run on a bounded thread pool, so the
total concurrency is running tasks times ``workers``. A backend raises ``RateLimited`` to ask
for a retry after ``base_wait * 2 ** attempt`` seconds; any other failure is recorded in the
row's ``error`` and the job goes on. Replies are written back by row position within the batch,
so each result stays on its own row whatever order calls complete in.

Spark may run a task twice (retry, speculation) and a second action recomputes the plan, which
would call the model again: store the result once (``infer_and_store``) and read that.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import prepare_workers

BackendFactory = Callable[[], Callable[[str], str]]


class RateLimited(Exception):
    """Raised by a backend when the service asks the caller to slow down."""


def _call(backend, prompt, retries: int, base_wait: float, sleep) -> tuple[str | None, str | None]:
    if prompt is None:
        return None, "no prompt"
    for attempt in range(retries + 1):
        try:
            return backend(prompt), None
        except RateLimited as e:
            if attempt == retries:
                return None, f"rate limited after {retries} retries: {e}"
            sleep(base_wait * 2 ** attempt)
        except Exception as e:  # a failed row does not stop the job
            return None, f"{type(e).__name__}: {e}"[:1000]
    return None, "unreachable"


def infer(df: DataFrame, prompt_col: str, factory: BackendFactory, out_col: str = "response",
          error_col: str = "error", workers: int = 4, retries: int = 5,
          base_wait: float = 5.0, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Adds ``out_col`` (the reply, null on failure) and ``error_col`` to every row."""
    prepare_workers(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.StringType()),
                                              T.StructField(error_col, T.StringType())])

    def run(batches):
        backend = factory()
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for pdf in batches:
                prompts = pdf[prompt_col].tolist()
                results = list(pool.map(
                    lambda p: _call(backend, p, retries, base_wait, sleep), prompts))
                pdf = pdf.copy()
                pdf[out_col] = pd.Series([r[0] for r in results], index=pdf.index, dtype=object)
                pdf[error_col] = pd.Series([r[1] for r in results], index=pdf.index, dtype=object)
                yield pdf
    return df.mapInPandas(run, schema)


def infer_and_store(df: DataFrame, prompt_col: str, factory: BackendFactory, path: str,
                    **kwargs) -> DataFrame:
    """``infer`` written once to ``path`` (replacing it) and read back, so later actions do not
    call the model again."""
    out = infer(df, prompt_col, factory, **kwargs)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: T.StructType | str) -> DataFrame:
    """User pandas code applied batch by batch (Arrow transfer). ``fn`` sees one batch at a
    time, so it must be row-local: a value may depend only on its own row."""
    prepare_workers(df.sparkSession)

    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)
