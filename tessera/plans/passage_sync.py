"""A store of embedded Q&A passages that follows the posts: new passages come, deleted ones go."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.qa import PASSAGE_KEY, EmbedderFactory, embed_once, passage_text, qa_rows
from tessera.sources.keyed_parts import PART, update_parts

SCHEMA = ("question_id bigint, answer_text string, text string, embeddings array<double>, embedded_run int, "
          "removed boolean")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMA).parquet(path).drop(PART)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def read_passages(spark: SparkSession, path: str) -> DataFrame:
    """The stored passages, each with its vector and the run that made it. A missing store has none."""
    return _rows(spark, path).where("NOT removed").drop("removed")


def sync_passages(questions: DataFrame, answers: DataFrame, tags: DataFrame, path: str, factory: EmbedderFactory,
                  run: int) -> None:
    """Makes the store at ``path`` hold exactly the passages of these posts; it is created if it is missing.

    Only passages that the store lacks are embedded, once each, and marked with ``run``. A changed question gives
    its passages a new text, so they are embedded again. All others keep their vectors, and parts of the store
    without a change keep their files. A run that is repeated embeds and writes nothing.

    What goes is first marked as removed, since a part must not be left without rows; the marks are dropped when
    their part is next written."""
    spark = questions.sparkSession
    found = qa_rows(questions, answers, tags)
    wanted = found.select(*PASSAGE_KEY, passage_text(found).alias("text")).where("text IS NOT NULL")
    stored = read_passages(spark, path)
    known = [*PASSAGE_KEY, "text"]
    added = embed_once(wanted.join(stored.select(known), known, "left_anti"), "text", factory)
    added = added.withColumn("embedded_run", F.lit(run)).withColumn("removed", F.lit(False))
    gone = (stored.join(wanted, PASSAGE_KEY, "left_anti")
            .withColumn("embeddings", F.lit(None)).withColumn("removed", F.lit(True)))
    update_parts(added.unionByName(gone).checkpoint(), path, ["question_id"], _merge)


def _merge(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    if stored is None:
        return changes
    kept = stored.where("NOT removed").join(changes.select(PASSAGE_KEY), PASSAGE_KEY, "left_anti")
    return kept.unionByName(changes)
