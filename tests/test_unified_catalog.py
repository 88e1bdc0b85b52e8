import random

import pytest

from tessera.operators.components import connected_groups
from tessera.plans.catalog_candidates import catalog_match_candidates
from tessera.plans.unified_catalog import title_links, unified_catalog, unify_catalogs


def _smallest(links):
    """The smallest id of each id's group, by merging sets one link at a time."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {i: min(g) for i, g in group.items()}


def _chain(n):
    order = random.Random(1).sample(range(n), n)
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("links", [
    _chain(150), [(i, i + 1) for i in range(100)], [(0, i) for i in range(1, 80)] * 2,
    [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(180)]])
def test_groups_equal_merging_sets(spark, links):
    found = connected_groups(spark.createDataFrame(links, "id long, other long")).collect()
    assert {r.id: r.root for r in found} == _smallest([x for x in links if x[0] != x[1]])
    assert len(found) == len({r.id for r in found})


def test_labels_titles_and_chains(spark):
    kind = "id long, title string, price double"
    left = spark.createDataFrame([(1, "red lamp", 2.0), (2, "desk", None), (3, "blue chair", 1.0)], kind)
    right = spark.createDataFrame([(1, "lamp RED", 2.0), (2, "x", 1.0), (3, "blue chair", 1.0), (4, "y", None)], kind)
    # 2 is tied to the lamps by labels alone; the equal chairs are labelled as different; 9 does not exist
    labels = spark.createDataFrame([(2, 1, 1), (2, 2, 1), (2, 2, 1), (3, 3, 0), (9, 4, 1), (3, 9, 1)],
                                   "ltable_id long, rtable_id long, label long")
    assert sorted(map(tuple, unify_catalogs(left, right, labels).collect())) == [
        ("left", 1, "left", 1, 4), ("left", 2, "left", 1, 4), ("left", 3, "left", 3, 1),
        ("right", 1, "left", 1, 4), ("right", 2, "left", 1, 4), ("right", 3, "right", 3, 1),
        ("right", 4, "right", 4, 1)]
    assert unify_catalogs(left.limit(0), right.limit(0), labels).collect() == []


@pytest.mark.parametrize("few", [0, 2, 50])
def test_fewer_links_connect_what_similar_pairs_do(spark, few):
    rng = random.Random(few)
    title = lambda: " ".join([*rng.sample("abcdef", rng.randrange(1, 5)), f"m{rng.randrange(60)}"][:rng.randrange(1, 6)])
    sides = [[(i, title(), 1.0) for i in range(70)] for _ in range(2)]
    refused = {(rng.randrange(70), rng.randrange(70)) for _ in range(1500)}
    left, right = (spark.createDataFrame(s, "id long, title string, price double") for s in sides)
    links = title_links(left, right, spark.createDataFrame(list(refused), "ltable_id long, rtable_id long"), 0.6, few)
    found = {tuple(r.id): tuple(r.root) for r in connected_groups(links).collect() if r.id.side in ("left", "right")}
    words = lambda rows: [(i, set(t.split())) for i, t, _ in rows]
    assert found == _smallest([(("left", i), ("right", j)) for i, a in words(sides[0]) for j, b in words(sides[1])
                               if len(a & b) / len(a | b) >= 0.6 and (i, j) not in refused])


def test_links_grow_with_listings_not_with_pairs(spark):
    rows = lambda side: spark.range(200).selectExpr("id", f"concat('red desk lamp by voan {side}', id) AS title",
                                                    "1.0D AS price")
    refused = spark.createDataFrame([(1, 2)], "ltable_id long, rtable_id long")
    assert title_links(rows("x"), rows("y"), refused, 0.6).count() == 401     # of 39,999 similar pairs


def test_whole_catalogs(spark, odd):
    read = lambda t: spark.read.parquet(f"{odd}/{t}.parquet")
    nodes = {(s, r.id) for s in ("left", "right") for r in read(f"catalog_{s}").select("id").collect()}
    pairs = {(r.ltable_id, r.rtable_id) for r in read("product_pairs").where("label = 1").collect()}
    pairs |= {(r.ltable_id, r.rtable_id) for r in catalog_match_candidates(spark, odd).collect()
              if r.similarity >= 0.6 and r.label != 0}
    links = [(("left", a), ("right", b)) for a, b in pairs if {("left", a), ("right", b)} <= nodes]
    roots = {n: n for n in nodes} | _smallest(links)
    sizes = list(roots.values())
    found = unified_catalog(spark, odd).collect()
    assert sorted(map(tuple, found)) == sorted((*n, *m, sizes.count(m)) for n, m in roots.items())
