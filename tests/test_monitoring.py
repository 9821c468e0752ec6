"""Listings, probes, reconciliation and the daily refresh on made-up rows and against row-by-row recomputations."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from collections import Counter, defaultdict

import pytest

from rimon.operators import endpoints as ep
from rimon.operators import graph
from rimon.operators import overview as ov
from rimon.operators import publications as pub
from rimon.plans import dashboard, history, monitoring, warehouse
from rimon.plans.stages import Stages
from rimon.sources.runs import Run, read_published
from rimon.sources.sinks import read_stage

PAGES = "org_id string, run_date date, page int, fetched_at timestamp, body string"


def day(n: int) -> dt.date:
    return dt.date(2025, 2, n)


def at(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 2, n, hour, tzinfo=dt.timezone.utc)


def listing(*sources: dict | str | int | None) -> str:
    return json.dumps({"header": {"numFound": len(sources)}, "results": list(sources)})


def source(ds_id: str, name: str | None = "A", kind: str | None = "Journal", level: str | None = "ok") -> dict:
    return {"id": ds_id, "officialName": name, "type": {"value": kind}, "openaireCompatibility": level}


def test_one_odd_element_costs_no_page(spark):
    odd = [source("s1"), {"id": "s2", "type": "Journal"}, "text", 5, None, {"id": " "}, {"id": "s3", "officialName": {"en": "x"}, "type": None}]
    bodies = [listing(*odd), listing(source("s4")) + " and more", listing(source("s5")) + "]", listing(source("s6"))[:-3], "", "[1]",
              '{"results": "none"}', "{'results': []}", listing()]
    pages = spark.createDataFrame([("o", day(1), k, at(1), body) for k, body in enumerate(bodies)], PAGES)
    found = {r.ds_id: (r.ds_name, r.ds_type) for r in graph.link_sources(pages).collect()}
    assert found == {"s1": ("A", "Journal"), "s2": (None, None), "s3": ('{"en":"x"}', None)}
    assert {r.page for r in graph.parse_source_pages(pages).filter("parse_failed").collect()} == {1, 2, 3, 4, 5, 7}
    assert graph.count_failed_pages(pages).first().failed_pages == 6


def test_drift_compares_with_the_last_readable_crawl(spark):
    crawls = [
        ("o", 1, 1, 0, listing(source("a"), source("b", None))), ("o", 1, 2, 0, listing(source("c"))),
        # The next crawl can't be read, and the one after lacks this organisation.
        ("o", 2, 1, 0, "<html>"),
        # A page stored twice: the later fetch counts, and the order of sources doesn't matter.
        ("o", 4, 1, 1, listing(source("c"), source("b", None, None, "new"), source("d"))), ("o", 4, 1, 0, listing(source("b", "old"), source("e"))),
        ("o", 5, 1, 0, listing()),
        ("o", 6, 1, 0, listing(source("a", ""))),
        ("p", 3, 1, 0, listing(source("a"))), ("p", 4, 1, 0, listing(source("a"))),
    ]
    log = spark.createDataFrame([(org, day(d), page, at(d, hour), body) for org, d, page, hour, body in crawls], PAGES)
    got = [tuple(r) for r in graph.listing_drift(log).collect()]
    change = lambda ds_id, now, what, before, old=None, new=None: ("o", ds_id, day(now), what, day(before), old, new)
    assert len(got) == len(set(got)) and set(got) == {
        change("a", 4, "vanished", 1), change("d", 4, "appeared", 1), change("e", 4, "appeared", 1),
        change("b", 4, "ds_type", 1, "Journal", None), change("b", 4, "compatibility", 1, "ok", "new"),
        *(change(ds_id, 5, "vanished", 4) for ds_id in "bcde"), change("a", 6, "appeared", 5)}


def test_outcomes_are_compared_between_runs_of_a_url(spark):
    formats = ('<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListMetadataFormats><metadataFormat>'
               "<metadataPrefix>oai_dc</metadataPrefix></metadataFormat></ListMetadataFormats></OAI-PMH>")
    probes = [
        # An early attempt failed, the last one of that run didn't.
        ("u", 1, 0, None, None, "timeout"), ("u", 1, 1, 200, formats, None),
        ("u", 3, 0, 503, formats, None), ("u", 4, 0, 200, None, None), ("u", 5, 0, None, formats, None), ("u", 5, 0, None, formats, None),
        ("v", 1, 0, 200, "<broken", None), ("v", 2, 0, 200, "<broken", None), ("v", 6, 0, 200, formats, None), ("w", 1, 0, 404, None, None),
    ]
    log = spark.createDataFrame([(url, day(d), status, body, error, at(d, hour)) for url, d, hour, status, body, error in probes],
                                "request_url string, run_date date, status int, body string, transport_error string, fetched_at timestamp")
    assert sorted(tuple(r) for r in ep.endpoint_outcome_changes(log).collect()) == [
        ("u", day(3), day(1), "broke", "HTTP 503"), ("u", day(5), day(4), "recovered", "no response"),
        ("v", day(6), day(2), "recovered", "XML parse error")]


def test_a_reply_without_a_body_is_no_response(spark):
    replies = spark.createDataFrame([("u", 200, None, None, at(1)), ("v", None, None, "timeout", at(1))],
                                    "request_url string, status int, body string, transport_error string, fetched_at timestamp")
    assert {r.request_url: (r.ok, r.message) for r in ep.endpoint_status(replies).collect()} == {"u": (False, "no response"), "v": (False, "timeout")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_sides_against_sets(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    s = Stages(spark, data_dir)
    orgs = {r.org_id for r in s.resolved.collect() if (r.org_id or "").strip()}
    own = defaultdict(set)
    for r in s.links.collect():
        own[r.org_id].add(r.ds_id)
    products = s.t.products.select("product_id", "org_ids", "source_ids").collect()
    got = {r.org_id: tuple(r)[1:] for r in history.reconcile_org_products(spark, data_dir).collect()}
    for org in orgs:
        affiliated = {p.product_id for p in products if org in p.org_ids}
        deposited = {p.product_id for p in products if own[org] & set(p.source_ids)}
        assert got.pop(org) == (len(affiliated & deposited), len(affiliated - deposited), len(deposited - affiliated))
    assert not got


def test_organisations_without_products_stay(spark, tmp_path):
    orgs = spark.createDataFrame([("o",), ("p",)], "org_id string")
    links = spark.createDataFrame([("o", "s"), ("o", "s"), ("o", "t"), ("x", "s")], "org_id string, ds_id string")
    products = spark.createDataFrame([(1, ["o", "o", "x"], []), (2, ["o"], ["s", "t", "s"]), (2, ["o"], ["s", "t", "s"]), (3, [], ["t"])],
                                     "product_id int, org_ids array<string>, source_ids array<string>")
    sides = pub.product_sides(orgs, links, products)
    assert {tuple(r) for r in sides.collect()} == {("o", 1, "affiliated_only"), ("o", 2, "both"), ("o", 3, "deposited_only")}
    assert {tuple(r) for r in pub.count_product_sides(orgs, sides).collect()} == {("o", 1, 1, 1), ("p", 0, 0, 0)}


def figures(rows: list[dict]) -> Counter:
    """The dashboard's figures, row by row; every level of compatibility counts for every type."""
    n: Counter = Counter({("distinct_orgs", None, "total"): len({r["org_name"] for r in rows})})
    levels = {r["compatibility"] for r in rows}
    for group in {r["org_group"] for r in rows}:
        n["distinct_orgs", group, "n_orgs"] = len({r["org_name"] for r in rows if r["org_group"] == group})
    kpi = lambda report, name, test: n.update({(report, None, name): sum(map(test, rows))})
    kpi("source_kpis", "n_rows", lambda r: True)
    compatible = lambda r: any(word in (r["compatibility"] or "") for word in ("OpenAIRE", "compatible"))
    for name, test in {**{f: lambda r, f=f: r[f] == "Ja" for f in ("registered", "in_portal", "required")}, "compatible": compatible}.items():
        kpi("source_kpis", f"n_{name}", test)
        kpi("source_kpis", f"not_{name}", lambda r, test=test: not test(r))
    for status in ("ok", "error"):
        kpi("endpoint_kpis", f"n_{status}", lambda r: r["oai_status"] == status)
    for name, flag in {"nl_didl": "nl_didl", "oai_dc": "oai_dc", "oai_openaire": "oai_openaire", "cerif": "oai_cerif_openaire",
                       "openaire_data": "openaire_data"}.items():
        kpi("endpoint_kpis", f"n_{name}", lambda r: bool(r[f"detected_support_{flag}"]))
    kpi("endpoint_kpis", "n_admin_email", lambda r: bool((r["admin_email"] or "").strip()))
    for r in rows:
        n["category_counts", r["ds_type"], "ds_type"] += 1
        n["category_counts", r["org_group"], "org_group"] += 1
        for measure in levels:
            n["heatmap_cells", r["ds_type"], measure] += r["compatibility"] == measure
        for flag in ("registered", "in_portal", "required"):
            n["heatmap_cells", r["ds_type"], flag] += r[flag] == "Ja"
    return n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_reports_follow_each_selection(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    rows = [r.asDict() for r in Stages(spark, data_dir).overview.collect()]
    kinds, names = sorted({r["ds_type"] for r in rows if r["ds_type"]}), sorted({r["org_name"] for r in rows if r["org_name"]})
    selections = [
        ov.Selection(),
        ov.Selection({"ds_type": [kinds[0], None], "org_group": []}),
        ov.Selection({"ds_type": kinds, "oai_status": ["ok"]}, ("oai_openaire", "oai_dc")),
        ov.Selection({"org_name": [names[0]]}),
        ov.Selection({"org_name": ["nobody"]}, ("cerif",)),
    ]
    flag = {"oai_openaire": "detected_support_oai_openaire", "oai_dc": "detected_support_oai_dc", "cerif": "detected_support_oai_cerif_openaire"}
    got = dashboard.dashboard_report(spark, data_dir, selections, str(tmp_path / "out")).collect()
    assert len(got) == len({tuple(r)[:4] for r in got})
    listed = Counter(r.selection for r in read_stage(spark, str(tmp_path / "out" / "listings")).collect())
    for number, chosen in enumerate(selections, 1):
        passing = [r for r in rows if all(not wanted or r[facet] in wanted for facet, wanted in chosen.facets.items())
                   and all(r[flag[name]] for name in chosen.formats)]
        expected = figures(passing)
        assert {tuple(r)[1:4]: r.n for r in got if r.selection == number} == dict(expected), number
        assert listed[number] == len(passing)
    assert listed[1] == len(rows) > listed[2] > 0 == listed[5]
    # The single reports count the same.
    whole = figures(rows)
    for report in (dashboard.source_kpis, dashboard.endpoint_kpis):
        assert report(spark, data_dir).first().asDict() == {m: n for (name, _, m), n in whole.items() if name == report.__name__}
    assert {(r.org_group, "total" if r.is_total else "n_orgs"): r.n_orgs for r in dashboard.distinct_orgs(spark, data_dir).collect()} == {
        (c, m): n for (name, c, m), n in whole.items() if name == "distinct_orgs"}
    assert {(r.value, r.dimension): r.n for r in dashboard.category_counts(spark, data_dir).collect()} == {
        (c, m): n for (name, c, m), n in whole.items() if name == "category_counts"}


class Stopped(Exception):
    pass


def test_a_stopped_refresh_goes_on_and_changes_nothing_twice(spark, odd, tmp_path, monkeypatch):
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    for name in os.listdir(odd):
        if not name.startswith("snapshot_log"):
            (data / name).symlink_to(os.path.join(odd, name))
    log = spark.read.parquet(f"{odd}/snapshot_log.parquet")
    # Made-up rows: a source that only rows without a date know, and one with an unreadable date.
    blank = [("new", "New", "7", None, 900001), ("new", "New", "8", " ", 900002), ("bad", "Bad", "9", "31-01-2025", 900003)]
    more = spark.createDataFrame(blank, "ds_id string, ds_name string, totals string, date_retrieved string, seq long")
    log.unionByName(more, allowMissingColumns=True).write.parquet(str(data / "snapshot_log.parquet"))
    rows = lambda df: Counter(map(tuple, df.collect()))
    whole = rows(monitoring.monitoring_refresh(spark, str(data), str(tmp_path / "whole")))

    stage, done = Run.stage, []

    def stopping(self, name, build):
        if name not in done:
            table = stage(self, name, build)
            done.append(name)
            # The stage was written, but the run ended before it went on.
            if len(done) % 3 == 0:
                raise Stopped
            return table
        return stage(self, name, lambda: pytest.fail(f"{name} was built again"))

    monkeypatch.setattr(Run, "stage", stopping)
    result = None
    while result is None:
        try:
            result = rows(monitoring.monitoring_refresh(spark, str(data), out))
        except Stopped:
            with pytest.raises(FileNotFoundError):
                read_published(spark, out, "snapshot")
    monkeypatch.undo()
    assert result == whole and len(os.listdir(os.path.join(out, "runs"))) == 1
    assert rows(monitoring.monitoring_refresh(spark, str(data), out)) == whole

    published = lambda name: read_published(spark, out, name)
    assert rows(published("orgs")) == rows(warehouse.warehouse_orgs(spark, odd))
    assert rows(published("datasources")) == rows(warehouse.warehouse_datasources(spark, odd))
    assert rows(published("endpoint_metrics")) == rows(warehouse.warehouse_endpoint_metrics(spark, odd))
    undated = [(r.ds_id, r.snapshot_date, r.totals) for r in published("snapshot").collect() if r.ds_id in ("new", "bad")]
    assert undated == [("new", monitoring.DAY, 7)] and published("quarantine").filter("ds_id = 'bad'").count() == 1
    sources = {r.ds_id: r for r in published("datasources").collect()}
    orgs, status = {r.org_id: r.name for r in published("orgs").collect()}, {r.ds_id: r.oai_status for r in published("endpoint_metrics").collect()}
    for ds_id, _, _, name, org_id, org_name, oai_status in whole:
        known = sources.get(ds_id)
        assert (name, org_id) == ((known.name, known.org_id) if known else (None, None))
        assert (org_name, oai_status) == (orgs.get(org_id), status.get(ds_id))

    # The next day, the log has one more date, which the history takes in beside the new day's counts.
    late = spark.createDataFrame([("new", "New", "5", "2024-12-31", 900004)], more.schema)
    data2 = tmp_path / "data2"
    shutil.copytree(data, data2, symlinks=True)
    log.unionByName(more.union(late), allowMissingColumns=True).write.mode("append").parquet(str(data2 / "snapshot_log.parquet"))
    tomorrow = monitoring.DAY + dt.timedelta(days=1)
    after = rows(monitoring.monitoring_refresh(spark, str(data2), out, tomorrow))
    dates = lambda found: {row[1] for row in found}
    assert dates(after) == dates(whole) | {tomorrow, dt.date(2024, 12, 31)}
    assert all(n == 1 for n in after.values())
    assert {r for r in whole if r[0] != "new"} == {r for r in after if r[1] not in (tomorrow, dt.date(2024, 12, 31))}


def test_every_problem_of_a_source_is_listed(spark):
    links = spark.createDataFrame([("o", "a", "OpenAIRE Data"), ("p", "a", "not yet"), ("o", "b", None), ("o", "c", "OpenAIRE"), ("o", "d", "OpenAIRE"),
                                   ("o", "e", "OpenAIRE")], "org_id string, ds_id string, compatibility string")
    audit = spark.createDataFrame([("a", "ok"), ("a", "ok"), ("b", "missing_endpoint"), ("c", "error"), ("d", "ok"), ("e", "ok")],
                                  "ds_id string, oai_status string")
    counts = [("a", 1, 5), ("a", 2, 9), ("b", 2, None), ("c", 1, 5), ("d", 1, 6), ("d", 2, 4), ("e", 1, None), ("e", 2, 3), ("x", 2, 0)]
    log = spark.createDataFrame([(ds_id, day(d), n) for ds_id, d, n in counts], "ds_id string, snapshot_date date, totals long")
    # Made-up contacts.
    sheet = spark.createDataFrame([("b", 1, " "), ("b", 3, "late@b.example"), ("b", 2, " b@b.example "), ("d", 4, None)],
                                  "ds_id string, seq long, admin_email string")
    got = sorted(tuple(r) for r in ep.source_problems(audit, links, log, sheet).collect())
    assert got == [("b", "no_endpoint", "b@b.example"), ("b", "not_indexed", "b@b.example"), ("b", "zero_total", "b@b.example"),
                   ("c", "endpoint_failed", None), ("c", "not_counted", None), ("d", "shrunk", None)]
    none = ep.source_problems(audit, links, log.limit(0), sheet).filter("problem = 'not_counted'")
    assert none.count() == 5
