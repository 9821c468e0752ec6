"""Hard negatives against all pairs of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimon.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part string, searches int"


def expected(rows: dict[int, tuple[list[float], int]], anchors: list[int], low: int = 80) -> set[tuple]:
    whole = {i: [math.floor(256 * x) for x in v] for i, (v, _) in rows.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = set()
    for a in anchors:
        label = rows[a][1]
        ranked = sorted((i for i in rows if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if rows[i][1] == label][:5]:
            fit = [i for i in ranked if rows[i][1] != label and low * score(a, p) <= 100 * score(a, i) <= 100 * score(a, p)]
            out |= {(a, p, k, n, score(a, p), score(a, n)) for k, n in enumerate(fit[:5], 1)}
    return out


@pytest.mark.parametrize("low", [80, 33])
def test_negatives_against_all_pairs(spark, low):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    # Clustered, random and equal vectors of many lengths, so that lists end early for some anchors and never for others.
    vectors = [centres[k % 6] + 0.2 * draw.normal(size=8) for k in range(300)] + [draw.normal(size=8) * 10 ** draw.uniform(-2, 1) for _ in range(200)]
    vectors += [centres[0]] * 60 + [np.zeros(8)] * 3
    rows = {k: ([float(np.float32(x)) for x in v], int(draw.integers(4))) for k, v in enumerate(vectors)}
    rows[40] = rows[40][0], 77
    odd = [(None, [1.0] * 8, 1), (1000, None, 1), (1010, [1.0] * 8, None), (1020, [None] + [9.0] * 7, 1),
           (1030, [float("nan")] + [9.0] * 7, 1), (1040, [float("-inf")] + [9.0] * 7, 1)]
    table = [(k, v, label, "", 0) for k, (v, label) in rows.items()] + [(*r, "", 0) for r in odd]
    df = spark.createDataFrame([*table, table[10], table[11]], SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, low=low).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, list(range(0, len(vectors), 10)), low)
    assert hard_negatives.mine_hard_negatives(df.filter("false"), F.lit(True)).count() == 0


def test_lists_end_early(monkeypatch):
    # Ten narrow bundles of made-up vectors: an anchor needs only the rows of its own.
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(10, 16))
    vectors = np.round(256 * (centres[np.arange(5000) % 10] + 0.01 * draw.normal(size=(5000, 16))))
    rows = {"id": np.arange(5000), "label": np.zeros(5000, int), "vector": vectors}
    anchors = {name: values[:50] for name, values in rows.items()}
    searches = {"at": np.arange(50), "low": np.full(50, -2 ** 60), "high": np.full(50, 2 ** 60)}
    seen, add = [], hard_negatives.Best.add
    monkeypatch.setattr(hard_negatives.Best, "add", lambda self, s, scores, ids: (seen.append(len(scores)), add(self, s, scores, ids))[1])
    best = hard_negatives.walked(anchors, searches, rows, True, 5)
    scores = vectors[:50] @ vectors.T
    scores[np.arange(50), np.arange(50)] = -np.inf
    assert (best.scores == -np.sort(-scores, 1)[:, :5]).all()
    # A full walk takes nine steps for each cluster.
    assert len(seen) < 5 * len(hard_negatives.clusters(hard_negatives.directions(anchors["vector"])[0]))


def test_shorter_vectors_are_filled_up(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [1.0, 0.0, 5.0], 2), (3, [0.9], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 65536), (0, 1, 2, 3, 65536, 58880)]
