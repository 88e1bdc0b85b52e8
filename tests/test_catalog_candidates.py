import random

import pytest

from tessera.plans import catalog_candidates
from tests.sqlcheck import assert_same

KIND = "id long, title string, price double"


def test_candidates_match_all_pairs_in_sql(spark, odd):
    assert_same(catalog_candidates.catalog_match_candidates(spark, odd), odd,
                catalog_candidates.CATALOG_MATCH_CANDIDATES_SQL)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.6, 0.8, 1.0])
def test_no_similar_pair_is_missed(spark, least):
    rng = random.Random(6)
    title = lambda: " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(0, 9)))
    sides = [[(i, title(), 1.0) for i in range(120)] for _ in range(2)]
    sides[0] += [(500, " A\tb  B\n", 1.0), (501, "", 1.0), (502, "a b", None), (503, "a b", float("nan"))]
    left, right = (spark.createDataFrame(s, KIND).repartition(2) for s in sides)
    labels = spark.createDataFrame([(500, 3, 1)] * 2, "ltable_id long, rtable_id long, label long")
    found = catalog_candidates.match_candidates(left, right, labels, least).collect()
    words = lambda rows: [(i, set(t.lower().split())) for i, t, p in rows if p and p > 0 and t.split()]
    want = {(i, j): len(a & b) / len(a | b) for i, a in words(sides[0]) for j, b in words(sides[1])}
    assert {(r.ltable_id, r.rtable_id): r.similarity for r in found} == {
        k: v for k, v in want.items() if v >= least}
    assert len(found) == len({r[:2] for r in found})


def test_lists_of_any_length_are_compared_once_by_id(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (2, 5, 9, 16, 30, 50)]
    vary = lambda words: sorted({w if rng.random() < 0.8 else f"w{rng.randrange(90)}" for w in words})
    sides = [{tuple(vary(rng.choice(base))) for _ in range(80)} for _ in range(2)]
    left, right = (spark.createDataFrame([(i, list(w)) for i, w in enumerate(s)], "id long, words array<string>")
                   for s in sides)
    found = catalog_candidates.similar_titles(left, right, 0.6).collect()
    want = {(i, j): len({*a} & {*b}) / len({*a} | {*b}) for i, a in enumerate(sides[0]) for j, b in enumerate(sides[1])}
    assert len(found) == len({r[:2] for r in found})
    assert {(r.left_id, r.right_id): r.similarity for r in found} == {k: v for k, v in want.items() if v >= 0.6}
