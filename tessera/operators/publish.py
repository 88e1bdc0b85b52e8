"""Audited publishing with a readable history, on plain Parquet.

A catalog is a folder with

* ``tables/<table>/publish_id=<id>/attempt_id=<attempt>/``: the rows of each attempt at a publish,
  written out of readers' sight; the log names the attempt that was published;
* ``publish_log/``: an append-only log, one row per publish
  ``(table_name, seq, publish_id, mode, label, label_seq, published_at, author, message,
  properties)`` with ``mode`` ``REPLACE``, ``APPEND`` or ``LABEL``.

A table's visible rows as of ``seq`` are those of its last ``REPLACE`` at or before ``seq`` plus
any later ``APPEND`` up to ``seq``. A run may publish several parts under one publish id, told apart by
mode and by the name given as ``part``. A part that is published again takes the place of its earlier
rows, so a restarted run neither loses nor doubles any. Candidates are written and audited first; only then are
their log rows appended, all rows of one run in a single file, so a run publishes every table or
none. A failed candidate stays readable by its publish id. One writer per catalog at a time.
"""

from __future__ import annotations

import getpass
import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.quality import gate

LOG_SCHEMA = ("table_name string, seq bigint, publish_id string, mode string, label string, "
              "label_seq bigint, published_at timestamp, author string, message string, "
              "properties map<string,string>")

Audit = Callable[[DataFrame], DataFrame]      # candidate -> check report (check..., passed)


class PublishError(RuntimeError):
    """A run failed its audit; nothing was published. ``publish_id`` names the kept candidate."""

    def __init__(self, publish_id: str, table: str, cause: Exception):
        self.publish_id, self.table, self.cause = publish_id, table, cause
        super().__init__(f"run {publish_id} not published: audit of {table} failed: {cause}")


class Attempt(NamedTuple):
    """The folder name of written rows and their schema as JSON."""
    name: str
    columns: str


class Catalog:
    def __init__(self, spark: SparkSession, root: str, author: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.author = author or getpass.getuser()
        self._attempts: dict[tuple[str, str], Attempt] = {}

    # --- locations ----------------------------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def version_dir(self, table: str, publish_id: str) -> str:
        return f"{self.table_dir(table)}/publish_id={publish_id}"

    @property
    def log_dir(self) -> str:
        return f"{self.root}/publish_log"

    # --- log ----------------------------------------------------------------------------------
    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _next_seqs(self, tables: Sequence[str]) -> dict[str, int]:
        rows = (self.log().where(F.col("table_name").isin(list(tables)))
                .groupBy("table_name").agg(F.max("seq").alias("s")).collect())
        last = {r["table_name"]: r["s"] for r in rows}
        return {t: (last.get(t) or 0) + 1 for t in tables}

    def _append_log(self, rows: list[tuple]) -> None:
        # one small file holding every row of the run: it appears whole or not at all
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_dir)

    # --- publishing ---------------------------------------------------------------------------
    def write_candidate(self, df: DataFrame, table: str, publish_id: str) -> DataFrame:
        """Write rows under their publish id, invisible to readers until logged. Every attempt has a
        folder of its own, so a rerun never touches rows that readers already see."""
        attempt = f"attempt_id={time.time_ns()}-{uuid.uuid4().hex[:8]}"
        path = f"{self.version_dir(table, publish_id)}/{attempt}"
        df.write.parquet(path)
        self._attempts[table, publish_id] = Attempt(attempt, df.schema.json())
        return self.spark.read.schema(df.schema).parquet(path)

    def publish_all(self, outputs: Mapping[str, DataFrame], publish_id: str | None = None,
                    audits: Mapping[str, Sequence[Audit]] | None = None, mode: str = "REPLACE",
                    message: str = "", properties: Mapping[str, str] | None = None,
                    now: datetime | None = None, part: str = "") -> str:
        """Write every output, audit every written candidate, then log all of them at once.
        Raises ``PublishError`` (after writing, before logging) when any audit fails."""
        if mode not in ("REPLACE", "APPEND"):
            raise ValueError("mode must be REPLACE or APPEND")
        publish_id = publish_id or uuid.uuid4().hex[:12]
        written = {t: self.write_candidate(df, t, publish_id) for t, df in outputs.items()}
        for table, candidate in written.items():
            for audit in (audits or {}).get(table, ()):
                try:
                    gate(audit(candidate), "raise")
                except Exception as e:
                    raise PublishError(publish_id, table, e) from e
        return self.commit(list(outputs), publish_id, mode, message, properties, now, part)

    def commit(self, tables: Sequence[str], publish_id: str, mode: str = "REPLACE",
               message: str = "", properties: Mapping[str, str] | None = None,
               now: datetime | None = None, part: str = "") -> str:
        """Make already written and audited candidates visible: one log file for all tables."""
        seqs = self._next_seqs(list(tables))
        stamp = now or datetime.now(timezone.utc)
        props = {"job_id": publish_id, "part": part, **(properties or {})}
        self._append_log([(t, seqs[t], publish_id, mode, None, None, stamp, self.author, message,
                           {**props, "attempt": self._attempts[t, publish_id].name,
                            "columns": self._attempts[t, publish_id].columns}) for t in tables])
        return publish_id

    def write_audit_publish(self, df: DataFrame, table: str, publish_id: str | None = None,
                            audits: Sequence[Audit] = (), mode: str = "REPLACE",
                            message: str = "", properties: Mapping[str, str] | None = None,
                            part: str = "") -> str:
        return self.publish_all({table: df}, publish_id, {table: audits}, mode, message,
                                properties, part=part)

    def label(self, table: str, label: str, seq: int | None = None, message: str = "") -> int:
        """Name version ``seq`` (default: the latest) of ``table``; returns the label's seq."""
        target = seq if seq is not None else self.latest_seq(table)
        nxt = self._next_seqs([table])[table]
        self._append_log([(table, nxt, None, "LABEL", label, target,
                           datetime.now(timezone.utc), self.author,
                           message or f"label {label} -> seq {target}", {})])
        return nxt

    # --- reading ------------------------------------------------------------------------------
    def latest_seq(self, table: str) -> int:
        row = (self.log().where((F.col("table_name") == table) & (F.col("mode") != "LABEL"))
               .agg(F.max("seq")).first())
        if row[0] is None:
            raise LookupError(f"{table} has no published version")
        return row[0]

    def visible_ids(self, table: str, seq: int | None = None,
                    at: datetime | None = None) -> list[str]:
        """Publish ids visible as of ``seq`` (or time ``at``): last REPLACE plus later APPENDs."""
        return [r["publish_id"] for r in self._visible(table, seq, at)]

    def _visible(self, table: str, seq: int | None, at: datetime | None) -> list:
        log = self.log().where((F.col("table_name") == table) & (F.col("mode") != "LABEL"))
        if seq is not None:
            log = log.where(F.col("seq") <= seq)
        if at is not None:
            log = log.where(F.col("published_at") <= F.lit(at))
        of = lambda name: F.col("properties")[name].alias(name)
        parts = {}
        for r in log.select("publish_id", "mode", of("part"), of("attempt"), of("columns")).orderBy(
                "seq").collect():
            parts[r["publish_id"], r["mode"], r["part"]] = r     # published again: in its first place
        rows = list(parts.values())
        if not rows:
            raise LookupError(f"{table} has no published version at that point")
        return rows[max((i for i, r in enumerate(rows) if r["mode"] == "REPLACE"), default=0):]

    def read_version(self, table: str, publish_id: str) -> DataFrame:
        """Rows of the latest attempt under one publish id, published or not (for inspection)."""
        attempts = self.spark.read.parquet(self.version_dir(table, publish_id))
        latest = attempts.agg(F.max("attempt_id")).first()[0]
        return attempts.where(F.col("attempt_id") == latest).drop("attempt_id")

    def read_as_of(self, table: str, seq: int | None = None, at: datetime | None = None) -> DataFrame:
        # Attempts with the same columns are read together, however many there are.
        folders: dict[str, list[str]] = {}
        for r in self._visible(table, seq, at):
            path = f"{self.version_dir(table, r['publish_id'])}/{r['attempt']}"
            folders.setdefault(r["columns"], []).append(path)
        dfs = [self.spark.read.schema(StructType.fromJson(json.loads(columns))).parquet(*paths)
               for columns, paths in folders.items()]
        return reduce(DataFrame.unionByName, dfs)

    def read(self, table: str) -> DataFrame:
        return self.read_as_of(table)

    def label_seq(self, table: str, label: str) -> int:
        row = (self.log().where((F.col("table_name") == table) & (F.col("mode") == "LABEL")
                                & (F.col("label") == label))
               .orderBy(F.desc("seq")).select("label_seq").first())
        if row is None:
            raise LookupError(f"{table} has no label {label!r}")
        return row[0]

    def read_labelled(self, table: str, label: str) -> DataFrame:
        return self.read_as_of(table, self.label_seq(table, label))

    def revert(self, table: str, label: str | None = None, seq: int | None = None,
               audits: Sequence[Audit] = ()) -> str:
        """Publish the rows of an earlier version as a new REPLACE through the audited path."""
        target = self.label_seq(table, label) if label is not None else seq
        if target is None:
            raise ValueError("give a label or a seq")
        rows = self.read_as_of(table, target)
        what = f"label {label} (seq {target})" if label is not None else f"seq {target}"
        return self.write_audit_publish(rows, table, audits=audits, message=f"revert to {what}",
                                        properties={"reverted_to_seq": str(target)})

    def history(self, table: str, author: str | None = None, message: str | None = None,
                since: datetime | None = None, until: datetime | None = None,
                predecessor: int | None = None, properties: Mapping[str, str] | None = None,
                job_id: str | None = None, limit: int | None = None) -> DataFrame:
        """Audit trail of ``table``, newest first. ``author`` and ``message`` are regular
        expressions (plain text matches itself); the time range is closed."""
        log = self.log().where(F.col("table_name") == table).withColumn(
            "predecessor_seq", F.lag("seq").over(Window.partitionBy("table_name").orderBy("seq")))
        if author is not None:
            log = log.where(F.col("author").rlike(author))
        if message is not None:
            log = log.where(F.col("message").rlike(message))
        if since is not None:
            log = log.where(F.col("published_at") >= F.lit(since))
        if until is not None:
            log = log.where(F.col("published_at") <= F.lit(until))
        if predecessor is not None:
            log = log.where(F.col("predecessor_seq") == predecessor)
        for k, v in (properties or {}).items():
            log = log.where(F.col("properties")[k] == v)
        if job_id is not None:
            log = log.where(F.col("properties")["job_id"] == job_id)
        out = log.select("seq", "mode", "label", "label_seq", "predecessor_seq", "author",
                         "message").orderBy(F.desc("seq"))
        return out.limit(limit) if limit is not None else out
