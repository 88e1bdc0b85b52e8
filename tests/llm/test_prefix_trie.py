"""The trie of conversation beginnings against one built in Python. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie
from tessera.llm.spilling_queue import SpillingQueue

TURNS = "conv_id int, turn int, role string, text string, depth int"


def plain_trie(convs):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = own + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                     len(members[node]), len(below[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    convs = {c: [("user" if d % 2 else "", rng.choice(["", "a", "b c", "long " * 900]))
                 for d in range(rng.randrange(6))] for c in range(-2, 80)}
    return convs | {100: [("user", "a")] * 300, 101: []}


@pytest.mark.parametrize("crowded", [prefix_trie.CROWDED, 3])
def test_trie_matches_plain_python(spark, conversations, monkeypatch, crowded):
    monkeypatch.setattr(prefix_trie, "CROWDED", crowded)
    rows = [(c, d or None, r or None, t or None, 7) for c, turns in conversations.items()
            for d, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost", 7)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    found = prefix_trie.build_trie(turns, ids).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_trie(conversations)


def test_repeated_and_missing_turns(spark):
    same = [(1, 0, "user", "x y", 0)] * 2 + [(2, 0, "user", "x y", 0), (2, 0, "user", "x y", 0)]
    found = prefix_trie.build_trie(spark.createDataFrame(same, TURNS)).collect()
    assert [(r.depth, r.n_convs, r.saved_tokens) for r in sorted(found, key=lambda r: r.depth)] == [
        (0, 2, 4), (1, 2, 4), (2, 2, 2)]
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.build_trie(empty).count() == 0
    only = prefix_trie.build_trie(empty, spark.createDataFrame([(5,)], "conv_id int")).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]


@pytest.mark.parametrize("limit", [1, 7, 10_000])
def test_queue_keeps_its_order_while_it_spills(limit):
    rng, queue, pushed = random.Random(limit), SpillingQueue(limit), []
    for level in range(30):
        for i in range(rng.randrange(90)):
            pushed.append((level + rng.randrange(1, 4), rng.randrange(5), i))
            queue.push(pushed[-1])
        for k in range(5):
            assert sorted(queue.pop_all((level, k))) == sorted(e for e in pushed if e[:2] == (level, k))
