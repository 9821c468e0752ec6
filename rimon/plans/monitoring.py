"""The daily monitoring refresh: from raw tables to four warehouse tables that change together."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import graph, history as hist, warehouse as wh
from rimon.plans.stages import Stages
from rimon.session import fresh_dir
from rimon.sources.runs import Run
from rimon.sources.sinks import append_dates, assert_unique, read_dates

DAY = dt.date(2025, 3, 2)


def monitoring_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date = DAY,
                       warehouse_db: str | None = None) -> DataFrame:
    """Refresh everything for the day ``as_of`` and return its snapshot table with names and endpoint status.

    Tables are written below ``out_dir`` (by default a new shared work folder).  The history
    there gains the log's new dates and then the day's counts, unless the log has that day; nothing
    in it is rewritten.  Organisations are counted anew in every run.  Log rows without a date count
    for ``as_of`` where nothing else does, and unreadable dates go to ``quarantine``.

    A run that stopped is continued by the next call for the same day, and
    :func:`rimon.sources.runs.read_published` reads the last one that finished.  With ``warehouse_db`` the four
    tables of that database are then replaced too.
    """
    root = out_dir or fresh_dir(spark, "monitoring")
    run = Run(spark, root, as_of.isoformat())
    s = Stages(spark, data_dir, as_of, dt.datetime.combine(as_of, dt.time(), dt.timezone.utc))
    s.links = run.stage("source_links", lambda: graph.link_sources(s.t.source_pages))
    s.enriched = run.stage("orgs_enriched", lambda: Stages.enriched.func(s))

    run.stage("quarantine", lambda: s.quarantine)
    logged, stored = s.history, os.path.join(root, "history")
    # The log goes first: a date that both have keeps the logged rows.
    append_dates(logged, stored)
    append_dates(run.stage("snapshot_counts", lambda: s.snapshot).select(*logged.columns), stored)
    s.history = read_dates(spark, stored, logged.schema)
    undated = hist.undated_rows(s.t.snapshot_log, as_of).join(s.history, ["ds_id", "snapshot_date"], "left_anti")

    s.curated_links = run.stage("source_links_curated", lambda: Stages.curated_links.func(s))

    built = {
        "orgs": lambda: wh.warehouse_orgs(s.enriched),
        "datasources": lambda: wh.warehouse_datasources(s.curated_links, s.links),
        "snapshot": lambda: wh.warehouse_snapshot(s.history.unionByName(undated)),
        "endpoint_metrics": lambda: wh.warehouse_endpoint_metrics(s.mart),
    }
    tables = {name: run.stage(name, lambda: wh.warehouse_rows(build(), name)) for name, build in built.items()}
    for name, table in tables.items():
        assert_unique(table, wh.WAREHOUSE_TABLES[name][1])
    run.finish()
    if warehouse_db:
        wh.create_warehouse(spark, warehouse_db, os.path.join(root, "warehouse"))
        for name, table in tables.items():
            wh.refresh_table(table, warehouse_db, name)
    return wh.monitored_snapshot(**tables)
