"""Keeping the stored Q&A table up to date with the posts created since the last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.qa import PASSAGE_KEY, qa_rows
from tessera.sources.keyed_parts import read_parts, update_parts
from tessera.sources.tables import scan


def touched_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Ids of the questions that the given new posts bring something to: their own and those answered."""
    return (questions.select(F.col("id").alias("question_id"))
            .union(answers.select("parentid")).where("question_id IS NOT NULL").distinct())


def refresh_qa_table(spark: SparkSession, data_dir: str, path: str, run: int,
                     creation_date_start: datetime | None = None, until: datetime | None = None) -> None:
    """Brings the table at ``path`` up to date with posts created after ``creation_date_start`` (all posts by
    default) and not after ``until``. Read it with ``read_parts``.

    Only questions that new posts touch are joined again, with all of their answers, so the table is the
    same as after a full rebuild. ``written_run`` tells which ``run`` wrote a row as it is now; rows that come
    out as they were keep theirs, and repeating a run writes nothing."""
    where, params = "true", {}
    if until is not None:
        where, params = "creationdate <= :until", {"until": until}
    load = lambda name, extra="true", **more: scan(spark, data_dir, name, where=f"{where} AND {extra}",
                                                   params={**params, **more})
    questions, answers = load("questions"), load("answers")
    tags = scan(spark, data_dir, "question_tags")
    if creation_date_start is not None:
        new = [load(name, "creationdate > :start", start=creation_date_start) for name in ("questions", "answers")]
        touched = touched_questions(*new)
        questions, answers, tags = (
            rows.join(touched, rows[key] == touched["question_id"], "left_semi")
            for rows, key in ((questions, "id"), (answers, "parentid"), (tags, "id")))
    rows = qa_rows(questions, answers, tags).withColumn("written_run", F.lit(run))
    if creation_date_start is not None:
        same = ["question_text", "tags"]
        rows = _differing(rows, read_parts(spark, path), same)
    update_parts(rows, path, ["question_id"], _replace_passages)


def _match(a: DataFrame, b: DataFrame, columns: list[str]):
    found = F.lit(True)
    for c in columns:
        found = found & a[c].eqNullSafe(b[c])
    return found


def _differing(rows: DataFrame, stored: DataFrame, same: list[str]) -> DataFrame:
    """The rows that the store does not hold in just this form."""
    return rows.join(stored, _match(rows, stored, [*PASSAGE_KEY, *same]), "left_anti")


def _replace_passages(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    if stored is None:
        return rows
    return stored.join(rows, _match(stored, rows, PASSAGE_KEY), "left_anti").unionByName(rows)
