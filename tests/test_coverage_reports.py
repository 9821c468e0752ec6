"""Goals of products, failed sources, recounted days and broken ids on made-up rows and against row-by-row recomputations."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from rimon.operators import goals, names
from rimon.operators import publications as pub
from rimon.operators import references
from rimon.plans import history, registry, taxonomy
from rimon.plans.stages import Stages
from rimon.sources.sinks import child_dirs

PRODUCT = "product_id string, source_ids array<string>"
IS, PART = "https://kb.example/prop/P31", "https://kb.example/prop/P361"


def words(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W\d_]{3,}", (text or "").lower()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tags_against_a_plain_scoring(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    t = Stages(spark, data_dir).t
    triples = [tuple(r) for r in t.taxonomy_triples.select("subject", "predicate", "object").collect()]
    labels: dict[str, str] = {}
    for r in t.node_labels.filter("lang = 'en' and label is not null").collect():
        labels[r.uri] = min(r.label, labels.get(r.uri, r.label))
    tops = {s for s, p, o in triples if p.endswith("/P31") and o == goals.GOAL_CLASS}
    nodes = [(g, g) for g in tops] + [(o, s) for s, o in {(s, o) for s, p, o in triples if p.endswith("/P361") and o in tops}]
    about = {uri: words(re.sub(r"^\s*\w+\s+[\d.]+:?", "", labels.get(uri, ""))) for _, uri in nodes}
    titles = {r.product_id: r.main_title for r in t.products.select("product_id", "main_title").collect()}
    seen = Counter(word for title in titles.values() for word in words(title))
    total = sum(title is not None for title in titles.values())
    weight = lambda terms: sum(math.log((total + 1) / (seen[term] + 1)) for term in terms)
    expected: dict = {}
    for product_id, title in titles.items():
        held = words(title)
        for goal, uri in nodes:
            both = held & about[uri]
            if about[uri] and len(both) >= min(2, len(about[uri])) and weight(both) >= 0.6 * weight(about[uri]):
                found = round(weight(both) / weight(about[uri]), 6), sorted(both)
                for node in {goal, uri}:
                    expected[product_id, node] = max(found, expected.get((product_id, node), found))
    got = taxonomy.tag_products_by_goal(spark, data_dir).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        score, terms = expected[r.product_id, r.uri]
        assert r.score == pytest.approx(score, abs=2e-6) and r.terms == terms and r.label == labels[r.uri]
        assert r.node_type == ("sdg:Goal" if r.uri in tops else "sdg:Target")


def test_titles_are_judged_by_their_rare_words(spark):
    triples = spark.createDataFrame([("g1", IS, goals.GOAL_CLASS), ("g2", IS, goals.GOAL_CLASS), ("t1", PART, "g1"), ("t1", PART, "g2"),
                                     ("i1", PART, "t1"), ("g3", IS, "other")], "subject string, predicate string, object string")
    labels = spark.createDataFrame([("g1", "en", "Goal 1: Clean water for all"), ("g2", "en", "Goal 2: Peace"), ("t1", "en", "Target 1.2b restore wetlands"),
                                    ("g1", "nl", "Doel 1: energie"), ("i1", "en", "Indicator 1 whales"), ("g3", "en", "Goal 3 whales")],
                                   "uri string, lang string, label string")
    titles = {"a": "CLEAN Water, for whales", "b": "for all", "c": "Peace!", "d": None, "e": "", "f": "Restore the wetlands", "g": "restore", "h": "for all energie",
              "i": "goal 1 target 2", "j": "all for one"}
    products = spark.createDataFrame(list(titles.items()) * 2, "product_id string, main_title string")
    terms = goals.label_terms(triples, labels)
    found = {(r.product_id, r.uri): r.terms for r in goals.tag_products(products, terms).collect()}
    assert found == {("a", "g1"): ["clean", "for", "water"], ("c", "g2"): ["peace"],
                     **{("f", node): ["restore", "wetlands"] for node in ("g1", "g2", "t1")}}
    assert goals.tag_products(products.limit(0), terms).count() == goals.tag_products(products, terms.limit(0)).count() == 0


def test_products_are_cut_off_if_all_their_sources_fail(spark):
    failed = spark.createDataFrame([("x",), ("x",), ("y",), ("z",)], "ds_id string")
    rows = [("1", ["x"]), ("1", ["x"]), ("2", ["x", "y", "x", None]), ("3", ["x", "other"]), ("4", ["other"]), ("5", []), ("6", ["X"]), ("7", None)]
    got = pub.outage_impact(failed, spark.createDataFrame(rows, PRODUCT)).collect()
    assert sorted(map(tuple, got)) == [("x", 3, 2), ("y", 1, 1), ("z", 0, 0)]


def test_groups_count_a_shared_product_once(spark):
    members = spark.createDataFrame([("o", "A"), ("o", "B"), ("p", "A"), ("q", None), ("q", None)], "org_id string, org_group string")
    schema = "product_id string, product_type string, publication_date date, best_access_right struct<label:string>, org_ids array<string>"
    day = dt.date(2020, 5, 1)
    rows = [("1", " Dataset", day, ("OPEN",), ["o", "p", "o"]), ("1", " Dataset", day, ("OPEN",), ["o", "p", "o"]), ("2", None, day, ("open",), ["q", None]),
            ("3", "other", None, None, ["p"]), ("4", "other", day, None, ["x"])]
    got = pub.group_outputs(members, spark.createDataFrame(rows, schema)).collect()
    one, two, three = (1, 0, 1, 0, 0, 1), (1, 0, 0, 0, 0, 0), (1, 0, 0, 0, 1, 0)
    assert Counter(map(tuple, got)) == Counter([
        ("group", "A", 2020, *one), ("group", "B", 2020, *one), ("group", None, 2020, *two), ("group", "A", None, *three),
        ("all", None, 2020, 2, 0, 1, 0, 0, 1), ("all", None, None, *three)])


def test_recounted_days_are_kept_and_go_on_after_a_stop(spark, odd, tmp_path):
    out, rows = str(tmp_path / "out"), lambda df: Counter(map(tuple, df.collect()))
    first, middle, last = dt.date(2025, 1, 20), dt.date(2025, 2, 3), dt.date(2025, 2, 10)
    part = rows(history.backfill_history(spark, odd, out, first, middle))
    stored = os.path.join(out, "recounted")
    # A write that was stopped left a file but no success marker.
    stopped = os.path.join(stored, "v=stopped", "snapshot_date=2025-02-05")
    os.makedirs(stopped)
    spark.createDataFrame([("wrong", 1)], "ds_id string, totals long").coalesce(1).write.parquet(os.path.join(stopped, "part"))
    whole = rows(history.backfill_history(spark, odd, out, first, last))
    assert part < whole == rows(history.backfill_history(spark, odd, None, first, last))
    versions = child_dirs(spark, stored)
    assert rows(history.backfill_history(spark, odd, out, first, last)) == whole and child_dirs(spark, stored) == versions
    assert rows(history.backfill_history(spark, odd, out, dt.date(2024, 1, 1), dt.date(2024, 2, 1))) == Counter()
    totals = defaultdict(list)
    for ds_id, day, n, *_, recounted in whole:
        if recounted:
            totals[ds_id].append((day, n))
    assert totals and all([n for _, n in sorted(days)] == sorted(n for _, n in days) for days in totals.values())


def test_ids_without_a_target(spark):
    sheet = spark.createDataFrame([("o1", " o1 ", "s1", "NA"), ("o2", None, "S1", " "), ("o2", "", None, "NA")],
                                  "openaire_org_id string, openorg_id string, main_datasource_id string, secondary_datasource_id string")
    products = spark.createDataFrame([(["o3", " o3", None, "o1"], ["s1"]), (["o3"], None)], "org_ids array<string>, source_ids array<string>")
    targets = {"org": spark.createDataFrame([("o1 ",), (None,)], "org_id string"), "source": spark.createDataFrame([("s1",)], "ds_id string")}
    got = references.broken_references({"org_registry": sheet, "products": products}, targets).collect()
    assert sorted(map(tuple, got)) == [
        ("org_registry", "main_datasource_id", "S1", 1), ("org_registry", "openaire_org_id", "o2", 2),
        ("org_registry", "secondary_datasource_id", "NA", 2), ("products", "org_ids", "o3", 2)]


def similar(unresolved: list[tuple], orgs: list[tuple]) -> dict[tuple, float]:
    """Every pair's score, compared one by one."""
    plain = lambda name: " ".join((name or "").split()).lower()
    parts = lambda name: {f" {plain(name)} "[i:i + 3] for i in range(len(plain(name)))}
    held = Counter(part for _, name in orgs for part in parts(name))
    weigh = lambda found: sum(math.log(1 + len(orgs) / (1 + held[part])) for part in found)
    scores = {(seq, org_id): weigh(parts(a) & parts(b)) / weigh(parts(a) | parts(b)) for seq, a in unresolved if plain(a) for org_id, b in orgs if plain(b)}
    return {pair: score for pair, score in scores.items() if score >= 0.6}


def test_similar_names_against_all_pairs(spark, sf001, odd):
    made_up = ([(1, " University  of\tNorth"), (2, "university of north"), (3, "é"), (4, None), (5, "Institute of Rivers"), (6, "E")],
               [("a", "UNIVERSITY OF NORTH"), ("b", "University of Norths"), ("c", "University of South"), ("d", " "), ("e", None), ("f", "É"), ("g", "Rivers Institute of")])
    cases = [made_up]
    for data_dir in (os.path.join(os.path.dirname(sf001), "sf0.1"), odd):
        s = Stages(spark, data_dir)
        cases.append(([(r.seq, r.org_name) for r in registry.unresolved_orgs(spark, data_dir).collect()], [(r.org_id, r.legal_name) for r in s.t.graph_orgs.collect()]))
    # Altered names of graph organisations, so that many pairs lie near the limit.
    cases.append(([(k, name[:len(name) - k % 9] + " of" * (k % 3)) for k, (_, name) in enumerate(cases[1][1]) if name], cases[1][1]))
    for unresolved, orgs in cases:
        expected = similar(unresolved, orgs)
        got = names.suggest_org_ids(spark.createDataFrame(unresolved, "seq long, org_name string"), spark.createDataFrame(orgs, "org_id string, legal_name string")).collect()
        assert len(got) == len(expected) and {(r.seq, r.org_id): r.score for r in got} == pytest.approx(expected)
    assert {pair for pair in similar(*made_up)} >= {(1, "a"), (2, "a"), (1, "b"), (3, "f")} and len(expected) > 50
