"""The whole refresh, run twice, leaves identical tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from rimon.plans.refresh import refresh
from rimon.operators import history as hist
from rimon.plans.stages import Stages
from rimon.sources.sinks import append_dates, read_dates, read_stage

AS_OF = dt.date(2025, 3, 2)
TESTED = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
STAGES = ("orgs_clean", "orgs_enriched", "source_links", "source_links_curated", "endpoint_audit",
          "source_mart", "products_clean", "products_quarantine", "org_source_overview")
DATED = ("history", "snapshots")
TABLES = STAGES + DATED


def read(spark, out, table):
    path = os.path.join(out, table)
    return read_stage(spark, path) if table in STAGES else dated(spark, out, table)


def dated(spark, out, table):
    """A dated table, checked to hold each source and date once."""
    version = next(d for d in sorted(os.listdir(os.path.join(out, table))) if d.startswith("v="))
    rows = read_dates(spark, os.path.join(out, table), spark.read.parquet(os.path.join(out, table, version)).schema)
    assert rows.count() == rows.select("ds_id", "snapshot_date").distinct().count()
    return rows


def test_two_runs_leave_identical_tables(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    first = refresh(spark, odd, out, AS_OF, TESTED, warehouse_db="rimon_refresh_test")
    before = {t: Counter(map(repr, read(spark, out, t).collect())) for t in TABLES}
    files_before = {os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs}
    second = refresh(spark, odd, out, AS_OF, TESTED, warehouse_db="rimon_refresh_test")
    after = {t: Counter(map(repr, read(spark, out, t).collect())) for t in TABLES}
    # The second run adds versions but removes no file of the first, outside the warehouse tables.
    files_after = {os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs}
    warehouse = os.path.join(out, "warehouse")
    assert {f for f in files_before if not f.startswith(warehouse)} <= files_after
    for t in TABLES:
        assert before[t] == after[t], t
    assert first.snapshot_dates_written == ["2025-03-02"] and second.snapshot_dates_written == []
    assert first.history_dates_added == 1 and second.history_dates_added == 0
    assert first.updated_links > 0
    # Stages computed from the deduplicated products equal the standalone jobs over the raw table.
    from rimon.plans import registry as reg_jobs
    job = reg_jobs.enrich_orgs(spark, odd)
    stage = read(spark, out, "orgs_enriched").select(*job.columns)
    assert Counter(map(repr, stage.collect())) == Counter(map(repr, job.collect()))
    s = Stages(spark, odd)
    fresh = hist.snapshot_counts(s.links, s.t.products, AS_OF)
    assert Counter(map(repr, fresh.collect())) == Counter(
        map(repr, dated(spark, out, "snapshots").select(*fresh.columns).collect()))
    from rimon.plans import dashboard
    base = dashboard.org_source_overview(spark, odd)
    stored = read(spark, out, "org_source_overview").select(*base.columns)
    assert Counter(map(repr, stored.collect())) == Counter(map(repr, base.collect()))
    wh = spark.table("rimon_refresh_test.snapshot").count()
    assert wh == dated(spark, out, "history").count()


def test_dated_table_makes_up_for_stopped_appends(spark, sf001, tmp_path):
    log, path = hist.clean_history(Stages(spark, sf001).t.snapshot_log)[0], str(tmp_path / "history")
    dates = sorted(r[0] for r in log.select("snapshot_date").distinct().collect())
    # A first load that stopped: one finished part, one without its success marker, as a lost session leaves it.
    append_dates(log.filter(log.snapshot_date.isin(dates[:3])), path)
    append_dates(log.filter(log.snapshot_date.isin(dates[3:5])), path)
    os.remove(os.path.join(path, sorted(os.listdir(path))[-1], "_SUCCESS"))
    assert read_dates(spark, path, log.schema).select("snapshot_date").distinct().count() == 3
    assert append_dates(log.limit(0), path) == []
    assert append_dates(log, path) == [str(d) for d in dates[3:]]
    assert append_dates(log, path) == []
    assert Counter(read_dates(spark, path, log.schema).collect()) == Counter(log.collect())
    assert read_dates(spark, str(tmp_path / "none"), log.schema).count() == 0
