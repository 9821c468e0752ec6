"""Operator behaviour on small rows built here, and brute-force checks for jobs without SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rimon.operators import endpoints as ep
from rimon.operators import history as hist
from rimon.operators import identity, overview
from rimon.operators import publications as pub
from rimon.operators.tables import global_ordinal, keep_first, outer_join_skewed
from rimon.plans import dashboard, history as hist_jobs, publications as pub_jobs, registry as reg_jobs
from rimon.plans.stages import Stages

OAI = 'xmlns="http://www.openarchives.org/OAI/2.0/"'


def test_keep_first_and_ordinal(spark):
    df = spark.createDataFrame([(k % 3, k, f"v{k}") for k in range(50)], "k int, seq int, v string")
    first = {r.k: r.v for r in keep_first(df, "k", "seq").collect()}
    assert first == {0: "v0", 1: "v1", 2: "v2"}
    ranked = global_ordinal(df.repartition(7), [F.col("v").desc(), F.col("seq")], "pos").collect()
    expected = sorted(df.collect(), key=lambda r: r.v, reverse=True)
    assert [r.v for r in sorted(ranked, key=lambda r: r.pos)] == [r.v for r in expected]
    assert sorted(r.pos for r in ranked) == list(range(1, 51))


def test_outer_join_keeps_both_sides_and_null_keys(spark):
    big = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, x int")
    small = spark.createDataFrame([("a", "A"), ("c", "C"), (None, "N")], "k string, y string")
    got = Counter((r.k, r.x, r.y) for r in outer_join_skewed(big, small, "k").collect())
    assert got == Counter([("a", 1, "A"), ("a", 2, "A"), (None, 3, None), ("b", 4, None), ("c", None, "C"),
                           (None, None, "N")])


def test_audit_tries_candidates_in_order(spark):
    ok_body = f"<OAI-PMH {OAI}><ListMetadataFormats><metadataFormat><metadataPrefix>oai_dc</metadataPrefix>" \
              "</metadataFormat><metadataFormat><metadataPrefix>rioxxv2</metadataPrefix></metadataFormat>" \
              "</ListMetadataFormats></OAI-PMH>"
    links = spark.createDataFrame(
        [("o1", "s1", "http://a.example/oai"), ("o1", "s2", "http://b.example/oai"), ("o2", "s3", None)],
        "org_id string, ds_id string, endpoint string")
    cleaned = links.select(F.lit(1).cast("bigint").alias("seq"), "ds_id", "endpoint")
    responses = spark.createDataFrame([
        ("http://a.example/oai?verb=ListMetadataFormats", 500, "<html/>", None),
        ("https://a.example/oai?verb=ListMetadataFormats", 200, ok_body, None),
        ("http://b.example/oai?verb=ListMetadataFormats", None, None, "ConnectTimeout"),
    ], "request_url string, status int, body string, transport_error string").withColumn(
        "fetched_at", F.current_timestamp())
    requests = ep.endpoint_requests(cleaned)
    audit = ep.audit_endpoints(links, requests, responses, ep.parse_oai_replies(responses), dt.datetime(2025, 3, 1))
    rows = {r.ds_id: r for r in audit.collect()}
    assert rows["s1"].oai_status == "ok" and rows["s1"].oai_error is None
    assert rows["s1"].metadata_prefixes_detected == "oai_dc, rioxxv2"
    assert rows["s1"].detected_support_rioxx and rows["s1"].detected_support_oai_dc
    assert not rows["s1"].detected_support_nl_didl
    assert rows["s2"].oai_status == "error"
    assert rows["s2"].oai_error == ("http://b.example/oai: ConnectTimeout; "
                                    "https://b.example/oai: no response")
    assert not rows["s2"].detected_support_oai_dc
    assert rows["s3"].oai_status == "missing_endpoint" and rows["s3"].oai_error is None


def test_append_history_is_idempotent(spark):
    schema = "ds_id string, snapshot_date date, ds_name string, totals bigint, publications bigint, " \
             "research_data bigint, research_software bigint, other_products bigint"
    history = spark.createDataFrame([("a", dt.date(2025, 1, 1), "A", 5, 1, 1, 1, 1)], schema)
    same_day = spark.createDataFrame([("b", dt.date(2025, 1, 1), "B", 7, 1, 1, 1, 1)], schema)
    older = spark.createDataFrame([("a", dt.date(2024, 12, 1), "A", 3, 1, 1, 1, 1)], schema)
    assert hist.append_history(history, same_day).count() == 1
    once = hist.append_history(history, older)
    twice = hist.append_history(once, older)
    assert sorted(once.collect()) == sorted(twice.collect()) and once.count() == 2
    assert hist.append_history(history, spark.createDataFrame([], schema)).count() == 1


def test_compare_snapshots_needs_two_dates(spark):
    schema = "ds_id string, snapshot_date date, ds_name string, totals bigint, publications bigint, " \
             "research_data bigint, research_software bigint, other_products bigint"
    links = spark.createDataFrame([("o", "a", "A", "T")], "org_id string, ds_id string, ds_name string, ds_type string")
    one_date = spark.createDataFrame([("a", dt.date(2025, 1, 1), "A", 5, 1, 1, 1, 1)], schema)
    assert hist.compare_snapshots(one_date, links).count() == 0
    two = one_date.unionByName(spark.createDataFrame([("b", dt.date(2025, 1, 3), None, 0, 0, 0, 0, 0)], schema))
    rows = {r.ds_id: r for r in hist.compare_snapshots(two, links).collect()}
    assert rows["a"].latest_total == 0 and rows["a"].previous_total == 5 and rows["a"].zero_latest
    assert rows["b"].ds_name == "Unknown" and rows["b"].previous_total == 0


def test_identity_clusters_match_union_find(spark, odd):
    t = Stages(spark, odd).t
    got = {r.org_id: (r.cluster, r.size) for r in identity.org_identity_clusters(t.graph_orgs, t.org_crosswalk).collect()}
    orgs = [r.org_id for r in t.graph_orgs.collect()]
    parent = {o: o for o in orgs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(list)
    for r in t.graph_orgs.collect():
        for p in r.pids or []:
            if p and p.strip():
                keys["pid:" + p.strip().lower()].append(r.org_id)
    known = set(orgs)
    for r in t.org_crosswalk.collect():
        if r.org_id and r.org_id.strip() and r.org_id in known and r.ror and r.ror.strip():
            keys["ror:" + r.ror.strip()].append(r.org_id)
    for members in keys.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for o in orgs:
        comps[find(o)].append(o)
    expected = {o: (min(ms), len(ms)) for ms in comps.values() for o in ms}
    assert got == expected


def test_country_pairs_brute_force(spark, sf001):
    got = {(r.code_a, r.code_b): r.n for r in pub_jobs.country_pairs(spark, sf001).collect()}
    seen, expected = set(), Counter()
    for r in Stages(spark, sf001).t.products.select("product_id", "countries").collect():
        if r.product_id in seen:
            continue
        seen.add(r.product_id)
        codes = sorted({c.code.strip().upper() for c in (r.countries or []) if c is not None and c.code is not None})
        for i, a in enumerate(codes):
            for b in codes[i + 1:]:
                expected[(a, b)] += 1
    assert got == dict(expected)


def test_approximate_reports_within_bounds(spark, sf001):
    products = Stages(spark, sf001).t.products
    exact = defaultdict(set)
    for r in products.select("source_ids", "authors").collect():
        names = {a.full_name for a in (r.authors or []) if a is not None and a.full_name is not None}
        for s in set(r.source_ids or []):
            if s is not None:
                exact[s] |= names
    est = {r.ds_id: r.est_authors for r in pub.approx_distinct_authors_by_source(products).collect()}
    assert set(est) == set(exact)
    for s, names in exact.items():
        n = len(names)
        assert abs(est[s] - n) <= (1 if n < 20 else 0.1 * n)
    months = defaultdict(Counter)
    for r in products.select(F.date_format("indexed_at", "yyyy-MM").alias("month"), "countries").collect():
        months[r.month].update(c.code.strip().upper() for c in r.countries or [] if c is not None and c.code is not None)
    heavy = {(month, code, n) for month, codes in months.items() for code, n in codes.items() if n >= 0.05 * codes.total()}
    top = pub.approx_top_countries_by_month(products).collect()
    assert len(top) == len(heavy) < sum(map(len, months.values())) and set(map(tuple, top)) == heavy


def test_sample_is_reproducible_and_distinct(spark, sf001):
    a = pub_jobs.sample_products(spark, sf001, 0.2, 7).collect()
    b = pub_jobs.sample_products(spark, sf001, 0.2, 7).collect()
    assert sorted(a) == sorted(b)
    ids = [r.product_id for r in a]
    assert len(ids) == len(set(ids))
    bigger = {r.product_id for r in pub_jobs.sample_products(spark, sf001, 0.4, 7).collect()}
    assert set(ids) <= bigger


def test_dashboard_properties(spark, sf001):
    ov = Stages(spark, sf001).overview
    n = ov.count()
    k = dashboard.source_kpis(spark, sf001).first()
    assert k.n_rows == n
    for name in ("registered", "in_portal", "required", "compatible"):
        assert k[f"n_{name}"] + k[f"not_{name}"] == n
    cells = dashboard.heatmap_cells(spark, sf001).collect()
    compat_values = {r.compatibility for r in ov.select("compatibility").distinct().collect()}
    per_type = defaultdict(int)
    for c in cells:
        if c.measure in compat_values and c.measure not in overview.KPI_FLAGS:
            per_type[c.ds_type] += c.n
    assert sum(per_type.values()) == n
    assert all(per_type[c.ds_type] == c.type_total for c in cells)
    cats = dashboard.category_counts(spark, sf001).collect()
    for dim in ("ds_type", "org_group"):
        assert sum(r.n for r in cats if r.dimension == dim) == n
    totals = [r for r in dashboard.distinct_orgs(spark, sf001).collect() if r.is_total]
    assert len(totals) == 1


def test_distinct_orgs_on_empty_input(spark, sf001):
    empty = Stages(spark, sf001).overview.limit(0)
    rows = overview.distinct_orgs(empty).collect()
    assert [(r.org_group, r.is_total, r.n_orgs) for r in rows] == [(None, True, 0)]


def test_filter_overview_null_and_empty_lists(spark, sf001):
    ov = Stages(spark, sf001).overview
    assert overview.filter_overview(ov, {"ds_type": []}).count() == ov.count()
    with_null = overview.filter_overview(ov, {"ds_type": [None]}).count()
    assert with_null == ov.filter(F.col("ds_type").isNull()).count()
    rows = [r.asDict() for r in ov.collect()]
    kind, group = next((r["ds_type"], r["org_group"]) for r in rows if r["ds_type"] and r["org_group"])
    chosen = {"ds_type": [kind, None], "org_group": [group]}
    passing = [r for r in rows if all(r[facet] in values for facet, values in chosen.items())]
    got = [r.asDict() for r in overview.filter_overview(ov, chosen).collect()]
    assert 0 < len(passing) < len(rows) and sorted(map(repr, got)) == sorted(repr({c: r[c] for c in got[0]}) for r in passing)


def test_validate_flags_later_copies(spark, sf001):
    rows = pub_jobs.validate_products(spark, sf001).collect()
    per_id = defaultdict(list)
    for r in rows:
        per_id[r.product_id].append(r.reason)
    for reasons in per_id.values():
        if len(reasons) > 1 and "bad_type" not in reasons and "no_source" not in reasons:
            assert reasons.count("duplicate") == len(reasons) - 1


def test_org_source_breakdown_positions(spark, sf001):
    rows = sorted(hist_jobs.org_source_breakdown(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].level == 0


def test_unresolved_plus_resolved_is_all(spark, odd):
    resolved = reg_jobs.resolve_org_ids(spark, odd)
    missing = reg_jobs.unresolved_orgs(spark, odd).count()
    assert missing + resolved.filter(F.coalesce(F.col("org_id"), F.lit("")) != "").count() == resolved.count()


def test_repartitioned_input_changes_nothing(spark, sf001):
    products = Stages(spark, sf001).t.products
    a = sorted(pub.count_by_country(products).collect())
    b = sorted(pub.count_by_country(products.repartition(11)).collect())
    assert a == b


def test_data_folder_is_required(spark, tmp_path):
    missing = os.path.join(str(tmp_path), "absent")
    try:
        pub_jobs.count_records(spark, missing).collect()
    except Exception as exc:
        assert "absent" in str(exc) or "PATH_NOT_FOUND" in str(exc)
    else:
        raise AssertionError("a missing folder must fail")


def test_identity_clusters_long_chain_and_cap(spark):
    # Made-up graph: a 40-link chain of organisations sharing one pid with the next, a star around
    # one pid, and a loner; ids are zero-padded so the smallest id is the first of each group.
    chain = [(f"o{i:03d}", [f"pid-{i}", f"pid-{i + 1}"]) for i in range(40)]
    star = [(f"s{i:03d}", ["hub", f"own-{i}"]) for i in range(10)]
    rows = [(o, o.upper(), pids, "NL", n) for n, (o, pids) in enumerate(chain[::-1] + star + [("z000", [])])]
    orgs = spark.createDataFrame(rows, "org_id string, legal_name string, pids array<string>, country string, "
                                       "seq bigint")
    crosswalk = spark.createDataFrame([], "ror string, org_id string")
    got = {r.org_id: (r.cluster, r.size) for r in identity.org_identity_clusters(orgs, crosswalk).collect()}
    assert all(got[o] == ("o000", 40) for o, _ in chain)
    assert all(got[o] == ("s000", 10) for o, _ in star)
    assert got["z000"] == ("z000", 1)
    try:
        identity.org_identity_clusters(orgs, crosswalk, max_iterations=1)
    except RuntimeError:
        pass
    else:
        raise AssertionError("an exhausted round limit must raise")
