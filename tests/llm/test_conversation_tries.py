"""Conversation tries against dictionaries of prefixes.  All turns are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from rimon.llm import conversation_tries
from rimon.llm.conversation_tries import DoubleArray, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, shard int"


def expected(paths: dict[int, tuple]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for i, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(i)
    children = {node: [n for n in nodes if n and n[:-1] == node] for node in nodes}
    out = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in members if paths[i] == node)
        out.add((members[0], len(node), nodes[node[:-1]][0] if node else None, len(members), len(children[node]),
                 sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("turns_a_shard", [200_000, 7])
def test_nodes_against_dictionaries(spark, monkeypatch, turns_a_shard):
    monkeypatch.setattr(conversation_tries, "TURNS_A_SHARD", turns_a_shard)
    monkeypatch.setattr(conversation_tries, "LEAST_SHARDS", 1)
    draw = random.Random(2)
    said = [(role, text) for role in ("user", "assistant", "") for text in ("", "one two", "Ça va bien", "x " * 30)]
    paths = {i: tuple(draw.choices(said, k=draw.choice([0, 1, 2, 3, 5]))) for i in range(150)}
    paths |= {i: paths[3] + (said[1],) for i in range(200, 260)} | {i: (said[2],) * 40 for i in (300, 301)} | {302: (said[2],) * 39}
    rows = [(i, k - 1 if k else None, role or None, text or None, "a", 1) for i, path in paths.items() for k, (role, text) in enumerate(path)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "a", 1)], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*paths, 5, None]], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(paths)
    assert {tuple(r) for r in conversation_trie(turns).collect()} == expected({i: p for i, p in paths.items() if p})


def test_conversations_without_turns_share_the_root(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(turns).count() == 0
    ids = spark.createDataFrame([(8,), (7,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie(turns, ids).collect()} == expected({7: (), 8: ()})


def test_double_arrays_follow_only_what_was_inserted():
    draw = np.random.default_rng(1)
    trie, nodes, known = DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(6):
        turns = [np.unique(draw.integers(0, 3000, draw.choice([1, 1, 2, 40]))) for _ in nodes]
        parents = np.repeat(nodes, list(map(len, turns)))
        trie.insert(parents, np.concatenate(turns))
        places = trie.follow(parents, np.concatenate(turns))
        assert len(set(places.tolist())) == len(places) and (places > 0).all()
        known |= dict(zip(zip(parents.tolist(), np.concatenate(turns).tolist()), places.tolist()))
        nodes = places[:60]
    assert len(set(known.values())) == len(known) == (trie.check >= 0).sum() - 1
    asked = np.array([(s, c) for s in {s for s, _ in known} for c in range(3000)])
    there = trie.follow(asked[:, 0], asked[:, 1])
    assert all(known.get((s, c), -1) == place for (s, c), place in zip(asked.tolist(), there.tolist()))
