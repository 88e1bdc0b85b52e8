from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.columns import utc
from tessera.plans.qa_refresh import refresh_qa_table
from tessera.sources.keyed_parts import read_parts
from tests.sqlcheck import norm


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_late_answers_and_questions_meet_older_posts(spark, scratch):
    """Made-up posts: a new answer to an old question, and an older answer to a new question."""
    post = "id long, title string, body string, creationdate timestamp"
    day = lambda n: utc(2023, 1, n)
    save = lambda name, rows, kind: spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/{name}.parquet")
    save("questions", [(1, "old", "q", day(1)), (2, "new", "q", day(9))], post)
    save("answers", [(10, 1, "a", day(2)), (11, 1, None, day(8)), (12, 2, "b", day(3)), (13, 1, "a", day(9))],
         "id long, parentid long, body string, creationdate timestamp")
    save("question_tags", [(1, "x"), (2, "y")], "id long, tag string")
    refresh_qa_table(spark, scratch, f"{scratch}/t", run=1, until=day(5))
    refresh_qa_table(spark, scratch, f"{scratch}/t", run=2, creation_date_start=day(5))
    found = {(r.question_id, r.answer_text): (r.tags, r.written_run)
             for r in read_parts(spark, f"{scratch}/t").select("*", F.lit(0)).collect()}
    assert found == {(1, "a"): (["x", "x"], 2), (1, None): (["x"], 2), (2, "b"): (["y"], 2)}
