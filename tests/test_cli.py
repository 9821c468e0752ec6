"""The command line lists reports, writes one as a new version and runs the refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rimon.__main__ import main, reports
from rimon.plans import publications
from rimon.sources.sinks import read_stage


def test_reports_cover_the_jobs():
    names = reports()
    assert {"reconcile_org_totals", "count_by_year", "catalog_inventory", "heatmap_cells"} <= set(names)
    assert "ingest_workbooks" not in names


def test_report_writes_a_version(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["report", "count_by_year", sf001, out]) == 0
    assert main(["report", "count_by_year", sf001, out]) == 0
    assert len([d for d in os.listdir(os.path.join(out, "count_by_year")) if d.startswith("v=")]) == 2
    got = sorted(read_stage(spark, os.path.join(out, "count_by_year")).collect())
    assert got == sorted(publications.count_by_year(spark, sf001).collect())
    assert "count_by_year:" in capsys.readouterr().out


def test_list(capsys):
    assert main(["list"]) == 0
    assert "source_type_trend" in capsys.readouterr().out.split()


def test_refresh_command_writes_the_stages(spark, odd, tmp_path, capsys):
    out = str(tmp_path / "refresh")
    assert main(["refresh", odd, out, "--as-of", "2025-03-02", "--warehouse", ""]) == 0
    for stage in ("orgs_enriched", "source_mart", "endpoint_audit", "org_source_overview"):
        assert read_stage(spark, os.path.join(out, stage)).count() > 0
    assert spark.read.parquet(os.path.join(out, "snapshots")).select("snapshot_date").distinct().count() == 1
    assert "RefreshReport" in capsys.readouterr().out
