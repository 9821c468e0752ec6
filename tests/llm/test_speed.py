"""The steps that take most of the time on large corpora."""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np

from rimon.llm import language_id, near_duplicates


def seconds(work: Callable[[], object]) -> float:
    """Least CPU time of three runs."""
    taken = []
    for _ in range(3):
        start = time.process_time()
        work()
        taken.append(time.process_time() - start)
    return min(taken)


def test_a_text_is_judged_faster_than_its_ngrams_are_sorted(spark):
    rows = [("en", "the river and the stone"), ("nl", "de rivier en de steen")]
    model = language_id.train_language_model(spark.createDataFrame(rows, "lang string, text string"))
    text = "the stone and the river in the morning light " * 40_000
    grams = language_id.ngrams_of(*language_id.letters_of([text]))
    model.costs(["warm"])
    assert seconds(lambda: model.costs([text])) < seconds(lambda: np.unique(grams, return_inverse=True))


def test_short_minhashes_agree_as_often_as_sets_do():
    values = np.random.default_rng(4).integers(0, 1 << 64, (20, 700), np.uint64)
    found = [[near_duplicates.minhashes(part) for part in (row[100:], row[:600])] for row in values]
    assert found[0][0].itemsize == 4
    assert abs(np.mean([a == b for a, b in found]) - 500 / 700) < 0.02
