"""Fingerprint groups against all pairs of small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from rimon.llm import fingerprints


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    counts = Counter(bit for run in runs for bit in range(64) if xxhash.xxh64_intdigest(run.encode(), seed=42) >> bit & 1)
    return sum(1 << bit for bit, n in counts.items() if 2 * n > len(runs))


def groups(values: dict[int, int]) -> dict[int, int]:
    """The smallest id that each id is linked with, over all pairs."""
    label = {i: i for i in values}
    links = [(a, b) for a in values for b in values if a < b and (values[a] ^ values[b]).bit_count() <= 2]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("crowd", [100, 3])
def test_groups_against_all_pairs(spark, crowd):
    draw = random.Random(5)
    words = "river Stone light É COLD　x morning harbour".split(" ")
    texts = {k: " ".join(draw.choices(words, k=draw.choice([1, 2, 3, 9, 60]))) for k in range(60)}
    long = " ".join(f"w{draw.randrange(500)}" for _ in range(900))
    texts |= {100 + k: long.replace(f"w{k} ", f"n{k} ") for k in range(60)} | {200: None, 201: "", 202: "\t\r\n", 203: long, 204: long}
    rows = [(i, t, 1, 2) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, long, 1, 2)], "doc_id long, text string, id int, half int")
    got = fingerprints.group_by_fingerprint(docs, crowd).collect()
    values = {i: simhash(t) for i, t in texts.items()}
    label = groups(values)
    assert len(got) == len(texts) + 2
    assert all((r.fingerprint % 2 ** 64, r.component_id) == (values[r.doc_id], label[r.doc_id]) for r in got if r.doc_id is not None)
    assert [(r.fingerprint % 2 ** 64, r.component_id) for r in got if r.doc_id is None] == [(values[203], None)]
    assert len({label[100 + k] for k in range(60)}) < 30
    assert fingerprints.group_by_fingerprint(docs.filter("false")).count() == 0


@pytest.mark.parametrize("crowd", [1000, 5])
def test_no_link_between_close_fingerprints_is_lost(spark, crowd):
    # Made-up fingerprints: a few random ones, each with neighbours that differ in up to five bits of either half.
    draw, values = random.Random(6), {0, 2 ** 64 - 1, 1, 2 ** 63, 2 ** 63 + 2 ** 31}
    for _ in range(12):
        centre = draw.getrandbits(64)
        values |= {centre ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(6))) for _ in range(25)}
    numbered = dict(enumerate(sorted(values)))
    signed = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in numbered.items()], "id long, fingerprint long")
    links = {tuple(sorted((r.a, r.b))) for r in fingerprints.near_fingerprints(signed, crowd).collect()}
    assert all((numbered[a] ^ numbered[b]).bit_count() <= 2 for a, b in links)
    label = {i: i for i in numbered}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == groups(numbered)


def test_an_id_with_several_texts_joins_their_groups(spark):
    rows = [(5, "one two three four"), (5, "a b c d e f g"), (2, "one two three four"), (7, "a b c d e f g"), (8, "h i j k")]
    got = fingerprints.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 2), (2, 2), (7, 2), (8, 8)}


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"W{k % 37}" for k in range(4000)) + "x" * 300
    whole = simhash(text)
    monkeypatch.setattr(fingerprints, "PIECE", 50)
    assert fingerprints.fingerprint_of(text.encode()) % 2 ** 64 == whole


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(k, f"river stone {k % 7} light") for k in range(30)], "doc_id long, text string")
    signed = spark.range(30).selectExpr("id", "id * id as fingerprint")
    for found in (fingerprints.group_by_fingerprint(docs), fingerprints.near_fingerprints(signed)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
