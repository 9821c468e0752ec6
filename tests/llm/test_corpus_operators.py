"""Corpus operators against plain recomputations on small made-up documents."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimon.llm import (chunk_dedup, decontamination, language_id, near_duplicates, packing, quality_model, quality_rules,
                       repeated_text, secret_ledger, warc_fixity)
from rimon.llm.queries import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, n_words string, findings int, contamination int, language int"


def prose(seed: int, n: int, words: str = "the of and river stone light over cold morning small when harbour found old") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) + draw.choice(["", "", "s", "ing", "er", "."]) for _ in range(n))


def sample() -> dict[int | None, str | None]:
    """Odd and ordinary texts; the secrets among them are made up for the test."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = {
        0: base, 1: base, 2: base.replace("river", "brook", 2), 3: None, 4: "", 5: " \n\t ", 6: "one", 7: "One",
        8: prose(3, 80) + "\n" + passage, 9: passage + "\n" + prose(4, 90) + "\n" + passage, 10: "ab" * 150, 11: "é" * 130,
        12: prose(5, 20_000), 13: 'password = "hunter22"; token: abc api_key=' + "0f" * 20 + " AKIA" + "Z9" * 8,
        14: "!!! ### 123", 15: "x\x01y, a.b it's ÉCOLE　fin " + prose(6, 30), None: prose(7, 40),
    }
    return texts


@pytest.fixture(scope="module")
def texts():
    return sample()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "clash", 1, 2, 3) for i, t in texts.items()]
    # One row comes twice.
    return spark.createDataFrame([*rows, rows[8]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_packing_places_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer
    definition = tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(docs, definition, sequence_length=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start:p.start + p.length]
        assert p.doc_tokens == len(ids[p.doc_id])
    assert sum(p.length for p in pieces) == sum(map(len, ids.values())) + len(ids[8])
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for k, parts in sequences.items():
        ends = np.cumsum([n for _, n in parts])
        assert [o for o, _ in parts] == [0, *ends[:-1]] and (ends[-1] == 64 or k == max(sequences))
    assert packing.pack_documents(empty, definition).count() == 0


def test_rule_statistics(docs, empty, texts):
    got = by_id(quality_rules.judge_quality(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept")
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert got[i][:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                              len(lines) - len(set(lines)), len(repeated))
    assert not got[3][5] and not got[10][5]
    assert quality_rules.judge_quality(empty).count() == 0


def test_windows_with_equal_hashes_are_told_apart_by_their_words(spark, monkeypatch):
    texts = ["a b c d e", "a b c x a b c", "x a b y a b x a b", "a a a a", "b c a b d b c a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = [(r.n_repeat_words,) for r in quality_rules.text_statistics(rows).orderBy("doc_id").collect()]
    monkeypatch.setattr(quality_rules, "_hash_of", lambda window: F.lit(-7).cast("long"))
    assert [(r.n_repeat_words,) for r in quality_rules.text_statistics(rows).orderBy("doc_id").collect()] == expected == [(0,), (6,), (6,), (4,), (6,)]


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_benchmark_windows(spark, docs, empty, texts, block_words):
    items = [("long", texts[8][-200:]), ("short", "Hunter22 token"), ("none", "..."), ("null", None), ("absent", prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark(docs, benchmark, block_words=block_words)
    assert found.columns == docs.columns and found.count() == docs.count()
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    for row in found.collect():
        own, expected = words(row.text), set()
        for item, text in items:
            for window in {tuple(words(text)[k:k + 10]) for k in range(max(1, len(words(text)) - 9))} - {()}:
                expected |= {(item, k, k + len(window)) for k in range(len(own)) if tuple(own[k:k + len(window)]) == window}
        assert {tuple(h) for h in row.contamination["hits"]} == expected and row.contamination["n_words"] == len(own)
    assert decontamination.find_benchmark(empty, benchmark).count() == 0
    assert decontamination.find_benchmark(docs, benchmark.limit(0)).filter(F.size("contamination.hits") > 0).count() == 0


def test_secret_ledger_scans_each_blob_once(docs, empty, texts):
    ledger = secret_ledger.scan_new_blobs(docs)
    assert ledger.count() == len({t or "" for t in texts.values()})
    assert secret_ledger.scan_new_blobs(docs, ledger).count() == 0
    assert secret_ledger.scan_new_blobs(docs, ledger, secret_ledger.RULES[:2]).count() == ledger.count()
    rows = secret_ledger.locate_findings(docs, ledger).withColumn("clean", secret_ledger.redacted())
    found = by_id(rows, "findings", "clean")
    text = texts[13]
    assert [(f.kind, text[f.start:f.end]) for f in found[13][0]] == [
        ("assign", 'password = "hunter22'), ("assign", "api_key=" + "0f" * 20), ("hex", "0f" * 20), ("access", "AKIA" + "Z9" * 8)]
    assert found[13][1] == '[REDACTED]"; token: abc [REDACTED] [REDACTED]'
    assert found[0] == ([], texts[0]) and rows.count() == docs.count()
    assert secret_ledger.locate_findings(empty, ledger).count() == 0


def test_a_stored_ledger_spares_scanned_texts(spark, docs, texts, tmp_path, monkeypatch):
    folder = str(tmp_path / "ledger")
    first = secret_ledger.update_ledger(docs.filter("doc_id < 13"), folder)
    assert first.count() == len({t or "" for i, t in texts.items() if i is not None and i < 13})
    scanned, scan = [], secret_ledger.scan_new_blobs
    monkeypatch.setattr(secret_ledger, "scan_new_blobs", lambda *a: scanned.append(scan(*a).cache()) or scanned[-1])
    ledger = secret_ledger.update_ledger(docs, folder)
    assert scanned[0].count() == 4 and ledger.count() == len({t or "" for t in texts.values()})
    # The text of only a and b counts as hexadecimal digits.
    assert set(by_id(secret_ledger.locate_findings(docs, ledger).filter("size(findings) > 0"), "doc_id")) == {10, 13}


def test_repeated_text_is_removed_exactly(docs, empty, texts):
    got = by_id(repeated_text.remove_repeated_text(docs), "n_bytes", "n_removed", "n_spans", "kept")
    seen: set[bytes] = set()
    for i in sorted(texts, key=lambda i: -1 if i is None else i):
        data = (texts[i] or "").encode()
        mark = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                mark[k:k + 100] = b"\x01" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, m in zip(data, mark) if not m)
        assert got[i] == (len(data), sum(mark), len(re.findall(b"\x01+", mark)), kept), i
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_repeated_chunks_are_removed(docs, empty, texts):
    got = by_id(chunk_dedup.remove_repeated_chunks(docs), "n_bytes", "n_removed", "kept")
    assert got[1][1] >= len(texts[1].encode()) - 32 and got[0][1] == 0 and got[3] == (0, 0, b"")
    passage = texts[8].split("\n")[1].encode()
    assert got[9][1] > len(passage) and got[8][1] == 0
    assert all(kept.decode() is not None for _, _, kept in got.values())
    assert chunk_dedup.remove_repeated_chunks(empty).count() == 0


def test_short_repeated_passages_are_removed_to_their_edges(spark):
    # Made-up texts: each passage of 60 words stands once in each of two different surroundings.
    letters = lambda seed, n: " ".join("".join(random.Random(f"{seed} {k}").choices("abcdefghijklmnoprstuvwy", k=5)) for k in range(n))
    passages = {k: f"É{letters(k, 60)}É" for k in range(100)}
    rows = [(k + 1000 * side, f"{letters(k + 1000 * side + 5000, 40)}<{side}{p}{side}>{letters(k + 1000 * side + 9000, 40)}")
            for k, p in passages.items() for side in (0, 1)]
    got = by_id(chunk_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")), "n_removed")
    assert all(got[k] == (0,) and got[k + 1000][0] in (0, len(p.encode())) for k, p in passages.items())
    assert sum(got[k + 1000][0] > 0 for k in passages) >= 90


@pytest.mark.parametrize("text", [b"", b"a", b"a" * 1000, "é".encode() * 600, prose(8, 3000).encode()])
def test_chunks_cover_the_text_and_resist_insertions(text):
    ends = chunk_dedup.chunk_ends(text, 32, 5, 256)
    sizes = np.diff([0, *ends])
    assert (ends[-1] if ends else 0) == len(text) and (sizes[:-1] >= 32).all() and (sizes <= 259).all()

    def chunks(t):
        ends = chunk_dedup.chunk_ends(t, 32, 5, 256)
        return {t[a:b] for a, b in zip([0, *ends], ends)}

    if len(sizes) > 50:
        assert len(chunks(text) - chunks(b"new " + text)) <= 5


def test_near_duplicates_against_all_pairs(spark, docs, empty, texts):
    copies = {100 + k: " ".join(w if random.Random(k * 997 + j).random() > 0.02 else f"new{k}x{j}"
                                for j, w in enumerate(prose(11, 150).split())) for k in range(40)}
    every = docs.select("doc_id", "text").union(spark.createDataFrame(list(copies.items()), "doc_id long, text string"))
    got = by_id(near_duplicates.group_near_duplicates(every), "n_shingles", "component_id", "kept")
    sets = {}
    for i, text in {**texts, **copies}.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets if i is not None}
    links = [(a, b) for a in label for b in label if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert got[None][1:] == (None, True)
    for i, smallest in label.items():
        assert got[i] == (len(sets[i]), smallest, i == smallest), i
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_near_duplicates_with_unlucky_sketches_are_linked(spark):
    # Made-up words, chosen because the sketches differ in far more bits than usual; three of four shingles are shared.
    words = [f"w431x{j}" for j in range(8)]
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:7]))], "doc_id long, text string")
    assert by_id(near_duplicates.group_near_duplicates(pair), "component_id") == {1: (1,), 2: (1,)}


def test_language_models_tell_held_out_texts(spark, docs, empty):
    # Made-up languages that share an alphabet but not their words.
    words = {"en": "the of and river stone light morning", "xx": "ke lo nira tusu ekolo mipa ruto"}
    rows = [(k, prose(1000 + k, 40, words[lang]), lang) for k in range(60) for lang in words]
    model = language_id.train_language_model(spark.createDataFrame([r for r in rows if r[0] % 5], "doc_id long, text string, lang string"))
    held = spark.createDataFrame([r for r in rows if r[0] % 5 == 0], "doc_id long, text string, lang string")
    found = language_id.identify_language(held, model)
    assert found.filter("language.lang != lang or language.rejected or language.score < 0.5").count() == 0
    # A model's probabilities after any context add up to one over the alphabet it knows, and one unknown letter.
    letters = np.append(np.unique(model.grams & np.uint64(0xFFFF)), np.uint64(0xFFFE))
    assert np.allclose(model.probability((model.grams[5] >> np.uint64(16) << np.uint64(16)) | letters).sum(0), 1)
    odd = by_id(language_id.identify_language(docs, model), "language")
    assert all(odd[i][0] == ("und", 0.0, True) for i in (3, 4, 5, 14)) and odd[11][0].rejected
    assert language_id.identify_language(empty, model).count() == 0
    assert language_id.train_language_model(empty) is None
    assert language_id.identify_language(docs, None).filter("language.lang != 'und'").count() == 0


def test_language_costs_against_plain_counting(spark):
    rows = [("en", "The old river, 12 the old stone"), ("en", " the"), ("en", ""), ("xx", "Kelo KELO niraké 漢字 𝐀"), ("xx", "the lo"), (None, "zzz"), ("yy", None)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "lang string, text string"))
    fold = lambda text: "   " + "".join(" ".join("".join(min(c.lower(), "\uffff") if c.isalpha() else " " for c in text).split())) + " "
    grams = lambda text: [fold(text)[i:i + 4] for i in range(len(fold(text)) - 3)] if text.strip() else []
    assert model.langs == ["en", "xx"]
    levels = {lang: [Counter(g for known, text in rows if known == lang for g in grams(text))] for lang in model.langs}
    for counts in levels.values():
        for _ in range(3):
            counts.insert(0, Counter(g[1:] for g in counts[0]))
    letters = {g for counts in levels.values() for g in counts[0]}

    def probability(gram: str, counts: list[Counter]) -> float:
        p = 1 / (len(letters) + 1)
        for order, n in enumerate(counts, 1):
            once, twice = (sum(x == k for x in n.values()) for k in (1, 2))
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            own = gram[-order:]
            same = [x for g, x in n.items() if g[:-1] == own[:-1]]
            if same:
                p = (max(n[own] - discount, 0) + discount * len(same) * p) / sum(same)
        return p

    texts = ["the river", "Kelo the!", "1 漢 unknown", "𝐀", "old " * 5]
    nats, sizes = model.costs(texts)
    assert sizes.tolist() == [len(grams(text)) for text in texts]
    assert np.allclose(nats, [[-sum(math.log(probability(g, levels[lang])) for g in grams(text)) for lang in model.langs] for text in texts], rtol=1e-5)
    # Neither its neighbours nor its length change how a text is judged.
    assert np.allclose(model.costs(["old " * 600_000])[0] / model.costs(["old " * 600_000])[1], model.costs(["old " * 6_000])[0] / 24_000, rtol=1e-3)
    assert np.allclose(model.costs(texts[1:2])[0], nats[1:2])


def test_a_rare_language_is_learned_beside_a_million_ngrams(spark):
    # Made-up texts: random ideographs with over a million different n-grams, and one sentence in a language of its own.
    many = "".join(map(chr, np.random.default_rng(5).integers(0x4E00, 0x9F00, 1_050_000)))
    rows = [(1, many, "aa"), (2, "quick brown fox jumps", "zz")]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.langs == ["aa", "zz"] and len(model.grams) > 1_000_000
    found = language_id.identify_language(spark.createDataFrame([(3, "brown fox")], "doc_id long, text string"), model)
    assert found.first().language.lang == "zz" and not found.first().language.rejected


def test_quality_scores_on_held_out_documents(spark, docs, empty):
    rows = [(k, prose(k, 60) if k % 3 else " | ".join(prose(k, 60).upper().split()), int(k % 3 > 0)) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = by_id(quality_model.score_quality(table, table, F.col("doc_id") % 5 != 0, size=64), "score")
    good, bad = ([scored[k][0] for k, _, q in rows if k % 5 == 0 and q == label] for label in (1, 0))
    assert min(good) > 0.7 and max(bad) < 0.3
    labels = spark.createDataFrame([(0, 1), (0, 1), (None, 0), (77, None)], "doc_id long, quality int")
    assert set(by_id(quality_model.score_quality(docs, labels, F.lit(True)), "score").values()) == {(1.0,)}
    assert quality_model.score_quality(docs, labels.limit(0), F.lit(True)).filter("score = 0.5").count() == docs.count()
    assert quality_model.score_quality(empty, labels, F.lit(True)).count() == 0


def test_fixity_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", "<p>" + prose(k, 50 + k)) for k in range(200)] + [(500, None, None)],
                                  "page_id long, url string, html string")
    records = warc_fixity.archive_pages(pages, "2025-01-01T00:00:00Z", archive_bytes=40_000).cache()
    assert records.select("archive").distinct().count() > 1
    for r in records.collect():
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4
    # Deliberate damage: a changed byte, a lost record and one that should not be there.
    copy = (records.filter("record_id != 50").withColumn("record", F.when(F.col("record_id") == 7, F.lit(b"?")).otherwise(F.col("record")))
                   .union(spark.createDataFrame([(0, 10 ** 7, 900, b"x")], records.schema)))
    found = warc_fixity.audit_copies(records, copy, range_bytes=2000, fanout=4)
    assert {(r.record_id, r.status) for r in found.collect()} == {(7, "changed"), (50, "missing"), (900, "extra")}
    assert warc_fixity.audit_copies(records, records, range_bytes=2000).count() == 0
    assert warc_fixity.audit_copies(records.limit(0), records.limit(0)).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the test tables")
def test_held_out_languages_of_the_test_table(spark, sf001):
    from rimon.llm.queries import identify_languages
    found = identify_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
