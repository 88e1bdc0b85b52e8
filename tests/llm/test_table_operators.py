"""Operators on hosts, pairs and groups of documents, against plain Python on small rows.

All texts, urls and chat turns here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import decontamination, host_reputation, preference_format, prefix_join
from tessera.llm.textwords import word_grams, word_hashes


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(texts, percent=80):
    sets, root = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(5)
    texts = [None, "", " \n ", "One two", "one  TWO", "two one", "a b c d e", "A b c d e"]
    for _ in range(6):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(40, 200))]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(9000)}"
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("few, block", [(16, 2_000_000), (2, 9_000)])
def test_components_match_all_pairs(spark, near_copies, monkeypatch, few, block):
    monkeypatch.setattr(prefix_join, "FEW_GROUPS", few)
    monkeypatch.setattr(prefix_join, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in near_copies],
                                 "doc_id int, text string, component_id int").repartition(3)
    found = {r.doc_id: r for r in prefix_join.link_documents(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == components(near_copies)
    assert all(found[i].n_shingles == len(shingles(t)) for i, t in near_copies)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert prefix_join.link_documents(docs).count() == 0
    assert decontamination.find_leaks(docs, items).count() == 0


def test_chains_of_links_end_at_the_smallest_id(spark):
    links = [(i + 1, i) for i in range(9)] + [(30, 20), (30, 25)]
    found = prefix_join.smallest_reachable(spark.createDataFrame(links, "id int, root int"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 10)} | {(25, 20), (30, 20)}


def test_word_grams_stay_within_their_text():
    texts = ["a b c", "", "d", None, "B c  d", "a b c"]
    grams = word_grams(word_hashes(pa.array(texts)), 2, short_whole=True)
    own = [grams.hashes[a:b].tolist() for a, b in zip(grams.starts, grams.starts[1:])]
    assert [len(x) for x in own] == [2, 0, 1, 0, 2, 2] and own[0] == own[5]
    assert own[0][1] == own[4][0] and len(np.unique(grams.hashes)) == 4


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(3)
    item = [f"i{k}" for k in range(40)]
    noise = lambda n: [f"n{rng.randrange(10**6)}" for _ in range(n)]
    damaged = [*item[:20], "x", *item[21:]]
    texts = [" ".join([*noise(5000), *item, *noise(900)]), " ".join([*noise(9), *damaged]),
             " ".join(noise(100) + item[:20]), None, "", "only Two words here", " ".join(item).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "two words"), (3, None), (4, "")],
                                  "item_id int, text string")
    for block in (16 << 20, 64):  # one block of items, and several
        found = {(r.doc_id, r.item_id): r.containment
                 for r in decontamination.find_leaks(docs, items, block_bytes=block).collect()}
        assert found == {(0, 1): 1.0, (1, 1): pytest.approx(31 / 36), (5, 2): 1.0, (6, 1): 1.0}
        kept = decontamination.remove_leaks(docs, items, block_bytes=block)
        assert {r.doc_id for r in kept.collect()} == {2, 3, 4}


def test_url_rules_and_learned_hosts(spark):
    urls = ["https://A.Example.org/es/1?q", "http://example.org/en/17", "x", None, "https://b.org?x/y",
            "https://www.shop.com/de/2#t", "https://notexample.org/es/", "ftp://h.net/a?b"]
    urls += [f"https://bad.com/de/{i}" for i in range(30)] + ["https://bad.com/en/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)],
                                  "page_id int, url string, host string")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages).collect()}
    short = lambda i: (found[i].host, found[i].path, found[i].rule, found[i].verdict)
    assert short(0) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert short(1) == ("example.org", "/en/17", "example.org/en/1", "block")
    assert short(2)[:3] == short(3)[:3] == ("", "", None)
    assert short(4)[:2] == ("b.org", "") and short(5)[3] == "block" and short(6)[2] == "org/"
    assert short(7)[:2] == ("h.net", "/a") and short(38)[2:] == (None, "block")


def test_preferences_share_their_prompt(spark):
    kind = "conv_id int, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "q"),
                                    (2, None, "assistant", None)], kind)
    rejected = spark.createDataFrame([(1, 1, "assistant", "no"), (1, 0, "user", "hi"), (2, 0, "user", "q"),
                                      (2, None, "assistant", None)], kind)
    found = preference_format.format_preferences(chosen, rejected).collect()
    parts = {(r.conv_id, r.part, r.turn): r.rendered[r.loss_start:r.loss_end] for r in found}
    assert parts == {(1, "prompt", 0): "", (1, "chosen", 1): "hello<|im_end|>",
                     (1, "rejected", 1): "no<|im_end|>", (2, "prompt", 0): "", (2, "prompt", None): ""}
