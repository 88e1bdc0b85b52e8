"""The mix of sources against plain Python on small rows made up for the tests."""

import random

import pytest

from tessera.llm import curriculum_mix as mix


def made_up_docs():
    rng = random.Random(4)
    docs = [(i, " ".join("w" * rng.randrange(1, 60)), f"s{i % 5}" if i % 7 else None, 1.0) for i in range(300)]
    docs += [(900, None, "s0", 1.0), (901, " \n", "s1", 1.0), (902, "long " * 20_000, "s2", 1.0),
             (903, None, "nothing", 1.0), (5, docs[5][1], docs[5][2], 1.0), (None, "a b", "s3", 1.0)]
    return docs


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id int, text string, source string, target double"
                                 ).repartition(3)


def level_targets(sizes, weights, share, repeats):
    """Gives out the demand by weight again and again, until no source is above its bound."""
    full, rest = {}, dict(weights)
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        level = left / sum(rest.values()) if rest else 0
        over = [s for s in rest if level * rest[s] >= repeats * sizes[s]]
        if not over:
            return full | {s: level * w for s, w in rest.items()}
        for s in over:
            full[s] = repeats * sizes[s]
            del rest[s]


@pytest.mark.parametrize("block, share", [(10_000, 1.5), (7, 0.6)])
def test_every_source_meets_its_target(spark, docs, monkeypatch, block, share):
    monkeypatch.setattr(mix, "DOCS_PER_BLOCK", block)
    found = mix.mix_documents(docs, share=share).collect()
    sizes = {}
    for _, text, source, _ in made_up_docs():
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted(s for s in sizes if s) + [None]
    want = level_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, share, 2)
    taken = dict.fromkeys(names, 0)
    for r in found:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size and r.taken == sum(u.words for u in r.uses)
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert len(found) == len(made_up_docs())
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in names)


def test_order_follows_the_schedules(docs):
    found = mix.mix_documents(docs, schedules=[((0, 1), (0.5, 0), (1, 0)), ((0, 0), (0.5, 0), (1, 2))],
                              share=1.0)
    rows = [tuple(r) for r in mix.training_order(found).collect()]
    assert rows == sorted(rows, key=lambda r: r[0]) and all(0 <= r[0] <= 1 for r in rows)
    early = {r.doc_id for r in found.collect() if r.source in ("nothing", "s1", "s3", None)}
    assert all(moment <= 0.5 if doc in early else moment >= 0.5 for moment, doc, _ in rows)


def test_moments_invert_the_area(spark):
    """Half of a weight that falls from 3 to 1 is asked for at the root of 3 t - t^2 = 1."""
    curve = mix.integrated(((0, 3), (1, 1)))
    row = spark.range(1).select(mix.F.lit(10.0).alias("target"), curve.alias("c")).select("target", "c.*")
    assert row.select(mix.moment(mix.F.lit(5))).first()[0] == pytest.approx((3 - 5 ** 0.5) / 2)


def test_reruns_agree_and_no_documents_give_no_rows(spark, docs):
    first, again = (mix.mix_documents(d).collect() for d in (docs, docs.repartition(5)))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    empty = spark.createDataFrame([], docs.schema)
    assert mix.mix_documents(empty).count() == 0
    with pytest.raises(ValueError):
        mix.integrated(((0.5, 1), (1, 1)))
