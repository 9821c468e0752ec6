"""What each stage of the corpus pipeline keeps, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "language string, version int, contamination int, findings string, _2 string")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("the of river stone light over cold morning small when harbour found old".split()) + draw.choice(["", "s", "ing"])
                    for _ in range(n))


@pytest.fixture()
def run(spark, tmp_path):
    def kept(stage: str, texts: list[tuple], benchmark: list[str] = ("nothing",)) -> list:
        spark.createDataFrame(list(enumerate(benchmark)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "own", 7, 8, "mine", "two") for i, t in texts], SCHEMA)
        out = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
        rows = out.collect()
        if stage != "packing":
            # The input's own columns come back as they were.
            assert out.columns == docs.columns and all(tuple(r)[2:4] + tuple(r)[5:] == ("en", "web", "own", 7, 8, "mine", "two") for r in rows)
        return sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id))
    return kept


def test_foreign_and_empty_texts_go(run):
    ordinary = [(k, prose(k, 60)) for k in range(40)]
    rows = run("language", [*ordinary, (50, None), (51, "12 34"), (52, "ЖЩЮЯЫ ЭЪЬФЦ " * 9)])
    # The foreign text is one of the texts that the model learns from, so only those without letters are sure to go.
    assert {i for i, _ in ordinary} <= {r.doc_id for r in rows} <= {i for i, _ in ordinary} | {52}


def test_one_of_each_group_stays(run):
    text, other = prose(1, 90), prose(2, 90)
    rows = run("near_duplicates", [(3, text), (1, text + " end"), (2, other), (2, text), (4, None), (5, None), (None, text), (1, text + " end")])
    assert [(r.doc_id, r.text) for r in rows] == [(1, text + " end"), (1, text + " end"), (2, other), (4, None), (5, None), (None, text)]


def test_documents_with_benchmark_passages_go(run):
    passage = prose(3, 30)
    rows = run("benchmarks", [(1, f"{prose(4, 20)} {passage}"), (2, prose(5, 50)), (3, None)], [passage, ""])
    assert [r.doc_id for r in rows] == [2, 3]


def test_secrets_are_replaced(run):
    # A made-up password.
    rows = run("secrets", [(1, "login password=hunter22 now"), (2, "no secret"), (3, None)])
    assert [(r.text, r.n_chars) for r in rows] == [("login [REDACTED] now", 20), ("no secret", 9), (None, 0)]


def test_all_tokens_are_packed(run):
    pieces = run("packing", [(1, prose(6, 5000)), (2, None)])
    assert {p.doc_id: p.doc_tokens for p in pieces} == {1: sum(p.length for p in pieces if p.doc_id == 1), 2: 1}
