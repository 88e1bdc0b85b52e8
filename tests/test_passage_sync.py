import os

from tessera.functions.columns import utc
from tessera.plans.passage_sync import read_passages, sync_passages

DAY = utc(2023, 1, 1)


def logging_embedder(folder):
    """An embedder that keeps every text it is given in a file of its own, and returns lengths."""
    def start():
        def embed(texts):
            for t in texts:
                with open(f"{folder}/{os.getpid()}-{len(os.listdir(folder))}", "x") as f:
                    f.write(t)
            return [[float(len(t))] for t in texts]
        return embed
    return start


def test_only_changes_are_embedded(spark, scratch):
    """Made-up posts of two questions, whose answers come, go and repeat."""
    os.mkdir(seen := f"{scratch}/seen")
    questions = lambda *rows: spark.createDataFrame(
        [(i, title, "?", DAY) for i, title in rows], "id long, title string, body string, creationdate timestamp")
    answers = lambda *rows: spark.createDataFrame(
        [(n, q, body, DAY) for n, (q, body) in enumerate(rows)],
        "id long, parentid long, body string, creationdate timestamp").coalesce(1)
    tags = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "id long, tag string")

    def sync(run, q, a):
        sync_passages(q, a, tags, f"{scratch}/store", logging_embedder(seen), run)
        found = read_passages(spark, f"{scratch}/store").collect()
        assert all(r.embeddings == [len(r.text)] for r in found)
        return sorted((r.question_id, r.answer_text, r.embedded_run) for r in found)

    both = questions((1, "one"), (2, "two"))
    assert read_passages(spark, f"{scratch}/store").collect() == []
    assert sync(1, both, answers((1, "a"), (1, "a"), (1, None), (2, "b"), (2, ""))) == [
        (1, "a", 1), (2, "", 1), (2, "b", 1)]
    # one copy of "a" is left, question 2 loses all that it had in its part
    assert sync(2, both, answers((1, "a"), (1, "c"))) == [(1, "a", 1), (1, "c", 2)]
    files = sorted(spark.read.parquet(f"{scratch}/store").inputFiles())
    assert sync(3, both, answers((1, "a"), (1, "c"))) == [(1, "a", 1), (1, "c", 2)]
    assert sorted(spark.read.parquet(f"{scratch}/store").inputFiles()) == files
    assert len(os.listdir(seen)) == 4
    # a removed passage that comes back, and a question with a new title
    assert sync(4, questions((1, "uno"), (2, "two")), answers((1, "a"), (2, "b"))) == [(1, "a", 4), (2, "b", 4)]
    assert sync(5, both.limit(0), answers((1, "a"))) == []
