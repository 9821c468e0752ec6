"""Reports without reference SQL, recomputed in plain Python from their collected inputs.

These reports sit on the endpoint audit, whose XML parsing has no SQL
counterpart.  Each test collects the report's direct inputs from Spark and
rebuilds the report row by row in Python, on the regular and on the odd
tables.
"""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from rimon.functions.oai import FORMAT_NAMES
from rimon.operators import endpoints as ep
from rimon.operators import overview as ov
from rimon.operators import publications as pub
from rimon.operators.mart import build_source_mart
from rimon.plans.stages import Stages
from rimon.sources.tables import Tables

FLAGS = tuple(FORMAT_NAMES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stages(request, spark):
    return Stages(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def rows(df):
    return [r.asDict() for r in df.collect()]


def blank(v) -> bool:
    return v is None or v.strip().lower() in ("", "nan", "<na>", "none", "null")


def contains(v, *words) -> bool:
    return v is not None and any(w in v.lower() for w in words)


def link_index(links):
    return {(r["org_id"], r["ds_id"]): r for r in links if r["org_id"] is not None and r["ds_id"] is not None}


def test_coverage_summary(stages):
    audit, links = rows(stages.audit), link_index(rows(stages.links))
    n = Counter()
    for a in audit:
        link = links.get((a["org_id"], a["ds_id"]), {})
        ds_type, compat = link.get("ds_type"), link.get("compatibility")
        indexed = contains(compat, "openaire", "collected from a compatible aggregator") and not contains(
            compat, "not yet")
        checks = {
            "has_endpoint": not blank(a["endpoint"]),
            "passed": a["oai_status"] == "ok",
            "failed": a["oai_status"] == "error",
            "indexed": indexed,
            "cris_with_cerif": contains(ds_type, "cris") and a["detected_support_oai_cerif_openaire"],
            "literature_with_oai_openaire": contains(ds_type, "literature", "institutional")
            and a["detected_support_oai_openaire"],
            "data_with_data_format": contains(ds_type, "data repository") and a["detected_support_openaire_data"],
            "nl_didl": a["detected_support_nl_didl"],
            "rioxx": a["detected_support_rioxx"],
        }
        n.update(k for k, v in checks.items() if v)
    got = {r["metric"]: r["n"] for r in rows(ep.coverage_summary(stages.audit, stages.links))}
    assert len(got) == 9
    assert got == {k: n.get(k, 0) for k in got}


def test_format_support_by_type(stages):
    audit, links = rows(stages.audit), rows(stages.links)
    types = defaultdict(list)
    for r in links:
        if r["ds_type"] is not None:
            types[r["ds_id"]].append(r["ds_type"])
    flags = defaultdict(lambda: dict.fromkeys(FLAGS, False))
    for a in audit:
        for f in FLAGS:
            flags[a["ds_id"]][f] |= bool(a[f])
    expected = Counter()
    for ds_id, fl in flags.items():
        ds_type = min(types[ds_id]) if types.get(ds_id) else "Unknown"
        for f in FLAGS:
            expected[(ds_type, FORMAT_NAMES[f], "n")] += 1
            expected[(ds_type, FORMAT_NAMES[f], "yes")] += int(fl[f])
    got = rows(ep.format_support_by_type(stages.audit, stages.links))
    assert len(got) == len({(t, f) for t, f, _ in expected})
    for r in got:
        assert r["n_sources"] == expected[(r["ds_type"], r["format"], "n")]
        assert r["n_supporting"] == expected[(r["ds_type"], r["format"], "yes")]


def test_endpoint_failures(stages):
    audit = [a for a in rows(stages.audit) if a["oai_status"] == "error"]
    by_endpoint = defaultdict(list)
    for a in audit:
        by_endpoint[a["endpoint"]].append(a)
    got = {r["endpoint"]: r for r in rows(ep.endpoint_failures(stages.audit))}
    assert set(got) == set(by_endpoint)
    for endpoint, group in by_endpoint.items():
        assert {a["oai_error"] for a in group} == {got[endpoint]["oai_error"]}
        assert got[endpoint]["n_links"] == len(group)
        assert got[endpoint]["n_sources"] == len({a["ds_id"] for a in group})


def test_endpoint_kpis_and_facets(stages):
    base = rows(stages.overview)
    k = rows(ov.endpoint_kpis(stages.overview))[0]
    assert k["n_ok"] == sum(r["oai_status"] == "ok" for r in base)
    assert k["n_error"] == sum(r["oai_status"] == "error" for r in base)
    for name, flag in (("n_nl_didl", "detected_support_nl_didl"), ("n_oai_dc", "detected_support_oai_dc"),
                       ("n_oai_openaire", "detected_support_oai_openaire"),
                       ("n_cerif", "detected_support_oai_cerif_openaire"),
                       ("n_openaire_data", "detected_support_openaire_data")):
        assert k[name] == sum(bool(r[flag]) for r in base)
    assert k["n_admin_email"] == sum(r["admin_email"] is not None and r["admin_email"].strip() != "" for r in base)

    got = defaultdict(list)
    for r in rows(ov.facet_values(stages.overview)):
        got[r["facet"]].append((r["position"], r["value"]))
    for facet in ov.FACETS:
        values = {r[facet] for r in base}
        ordered = ([None] if None in values else []) + sorted(v for v in values if v is not None)
        assert sorted(got[facet]) == list(enumerate(ordered, start=1))


def test_public_view_is_the_base_without_ids_or_contacts(stages):
    renamed = {"org_name": "organisation", "ds_name": "data_source"}
    keep = [c for c in ov.OVERVIEW_COLUMNS if c not in ("seq", "org_id", "ds_id")]
    view = ov.public_view(stages.overview)
    assert not {"seq", "org_id", "ds_id", "contactpersoon", "contact_persoon_email"} & set(view.columns)
    expected = Counter(tuple(r[c] for c in keep) for r in rows(stages.overview))
    got = Counter(tuple(r[renamed.get(c, c)] for c in keep) for r in rows(view))
    assert got == expected


def test_source_mart(stages):
    audit, links = rows(stages.audit), link_index(rows(stages.links))
    history = rows(stages.history)
    last = max(r["snapshot_date"] for r in history)
    latest = {r["ds_id"]: r for r in history if r["snapshot_date"] == last}
    names = {}
    for r in sorted(rows(stages.enriched), key=lambda r: r["seq"]):
        if r["org_id"] is not None:
            names.setdefault(r["org_id"], r["org_name"])
    mart = rows(build_source_mart(stages.audit, stages.history, stages.enriched, stages.links))
    assert len(mart) == len(audit)
    assert Counter((m["org_id"], m["ds_id"]) for m in mart) == Counter((a["org_id"], a["ds_id"]) for a in audit)
    totals = defaultdict(int)
    for m in mart:
        totals[m["org_label"]] += m["totals"] or 0
    for m in mart:
        link = links.get((m["org_id"], m["ds_id"]), {})
        counts = latest.get(m["ds_id"])
        assert m["org_name"] == names.get(m["org_id"])
        assert m["org_label"] == (m["org_name"] if m["org_name"] is not None else "Unknown organisation")
        assert m["ds_name"] == (link.get("ds_name") or "Unknown datasource")
        assert m["ds_type"] == (link.get("ds_type") or "Unknown")
        assert m["compatibility"] == (link.get("compatibility") or "Not specified")
        assert m["totals"] == (counts["totals"] if counts else None)
        assert m["has_endpoint"] == (not blank(m["endpoint"]))
        assert m["latest_snapshot_date"] == last
        assert m["org_source_total"] == totals[m["org_label"]]


def test_country_features(spark, sf001):
    t = Tables(spark, sf001)
    counts, lookup = pub.count_by_country(t.products), pub.centroid_lookup(t.centroids)
    where = {r["code"]: (r["lon"], r["lat"]) for r in rows(lookup)}
    expected = {r["country_code"]: r["n"] for r in rows(counts)
                if r["country_code"] is not None and r["country_code"].upper() in where}
    got = rows(pub.country_features(counts, lookup))
    assert {r["country_code"]: r["n"] for r in got} == expected
    for r in got:
        lon, lat = where[r["country_code"].upper()]
        assert (r["lon"], r["lat"]) == (lon, lat)
        assert json.loads(r["feature"]) == {
            "type": "Feature", "geometry": {"type": "Point", "coordinates": [lon, lat]},
            "properties": {"weight": r["n"], "code": r["country_code"]}}


def test_heatmap_cells(stages):
    base = rows(stages.overview)
    types = {r["ds_type"] for r in base}
    compat = {r["compatibility"] for r in base}
    expected = Counter()
    for t in types:
        of_type = [r for r in base if r["ds_type"] == t]
        for c in compat:
            expected[(t, c)] = sum(r["compatibility"] == c for r in of_type)
        for f in ov.KPI_FLAGS:
            expected[(t, f)] = sum(r[f] == ov.YES for r in of_type)
    totals = Counter(r["ds_type"] for r in base)
    got = rows(ov.heatmap_cells(stages.overview))
    assert len(got) == len(expected)
    for r in got:
        assert r["n"] == expected[(r["ds_type"], r["measure"])], r
        assert r["type_total"] == totals[r["ds_type"]]


def test_author_count_quartiles_within_one_percent(spark, sf001):
    products = Tables(spark, sf001).products
    groups = defaultdict(list)
    seen = set()
    for r in products.select("product_id", "product_type", "authors").collect():
        if r.product_id in seen:
            continue
        seen.add(r.product_id)
        key = r.product_type.strip().lower() if r.product_type is not None else None
        groups[key].append(len(r.authors) if r.authors is not None else 0)
    got = {r["product_type"]: r for r in rows(pub.approx_author_count_quantiles(products))}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for f, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, col, v)
            target, slack = f * n, 0.01 * n + 1
            assert ranks[0] - slack <= target <= ranks[-1] + slack, (key, col, v, ranks[0], ranks[-1], target)


def test_warehouse_endpoint_metrics(stages):
    from rimon.operators.warehouse import warehouse_endpoint_metrics
    mart = rows(stages.mart)
    first = {}
    for m in sorted((m for m in mart if m["ds_id"] is not None and m["ds_id"].strip()),
                    key=lambda m: (m["org_id"] is None, m["org_id"] or "")):
        first.setdefault(m["ds_id"], m)
    got = {r["ds_id"]: r for r in rows(warehouse_endpoint_metrics(stages.mart))}
    assert set(got) == set(first)
    for ds_id, m in first.items():
        r = got[ds_id]
        assert r["openaire_compatibility"] == m["compatibility"]
        for c in ("oai_status", "metadata_prefixes_detected", "has_endpoint", "detected_support_nl_didl",
                  "detected_support_oai_openaire", "detected_support_rioxx",
                  "detected_support_oai_cerif_openaire", "detected_support_openaire_data"):
            assert r[c] == m[c], (ds_id, c)


def test_org_source_overview_is_a_full_outer_join(stages):
    matched = rows(stages.matched)
    audit, links = rows(stages.audit), link_index(rows(stages.links))
    kept = {}
    for c in sorted((c for c in rows(stages.cleaned_endpoints) if c["endpoint"] is not None), key=lambda c: c["seq"]):
        kept.setdefault(c["ds_id"], c)

    def trimmed(v):
        return None if v is None else v.strip()

    right = []
    for a in audit:
        link = links.get((a["org_id"], a["ds_id"]), {})
        cur = kept.get(a["ds_id"], {})
        right.append({"org_id": a["org_id"], "ds_id": a["ds_id"], "ds_name": link.get("ds_name"),
                      "ds_type": link.get("ds_type"), "compatibility": link.get("compatibility"),
                      "oai_status": a["oai_status"],
                      **{k: trimmed(cur.get(k)) for k in ("registered", "in_portal", "required",
                                                          "centrally_managed", "admin_email")}})
    empty_left = {"seq": None, "org_name": None, "org_group": None}
    empty_right = dict.fromkeys(right[0] if right else [], None)
    expected = []
    matched_right = set()
    for o in matched:
        hits = [i for i, r in enumerate(right) if o["org_id"] is not None and r["org_id"] == o["org_id"]]
        matched_right.update(hits)
        for i in hits or [None]:
            r = right[i] if i is not None else {**empty_right, "org_id": o["org_id"]}
            expected.append({**r, "seq": o["seq"], "org_name": o["org_name"], "org_group": o["org_group"],
                             "org_id": o["org_id"]})
    for i, r in enumerate(right):
        if i not in matched_right:
            expected.append({**empty_left, **r})
    cols = [c for c in ov.OVERVIEW_COLUMNS if c != "ds_link"]
    got = rows(stages.overview)
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(tuple(e.get(c) for c in cols) for e in expected)
    assert all((r["ds_link"] is None) == (r["ds_id"] is None) for r in got)
