"""Dashboard base table and the facet, filter and KPI results computed over it."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import overview as ov
from rimon.plans.stages import Stages
from rimon.session import fresh_dir
from rimon.sources.sinks import materialize


#: The wanted values of each facet, as :func:`rimon.operators.tables.filter_in` takes them.
Selection = Mapping[str, Sequence[object] | None] | None


def _overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return Stages(spark, data_dir).overview


def _selected(spark: SparkSession, data_dir: str, selection: Selection) -> DataFrame:
    """The base table, or its rows that pass ``selection``, so that every figure follows the user's filters."""
    overview = _overview(spark, data_dir)
    return overview if selection is None else ov.filter_overview(overview, selection)


def org_source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations full-outer-joined with audited sources."""
    return _overview(spark, data_dir).select(*ov.OVERVIEW_COLUMNS)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.facet_values(_overview(spark, data_dir))


def filter_overview(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    """Rows that pass ``selection``, or the dashboard's default one."""
    return ov.filter_overview(_overview(spark, data_dir), selection).select(
        "seq", "org_id", "ds_id", "org_name", "ds_type", "oai_status")


def source_kpis(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    return ov.source_kpis(_selected(spark, data_dir, selection))


def endpoint_kpis(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    return ov.endpoint_kpis(_selected(spark, data_dir, selection))


def distinct_orgs(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    return ov.distinct_orgs(_selected(spark, data_dir, selection))


def heatmap_cells(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    return ov.heatmap_cells(_selected(spark, data_dir, selection))


def category_counts(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    return ov.category_counts(_selected(spark, data_dir, selection))


def public_view(spark: SparkSession, data_dir: str, selection: Selection = None) -> DataFrame:
    return ov.public_view(_selected(spark, data_dir, selection))


#: Everything, and the sources that an aggregator can harvest in its own format.
DEFAULT_SELECTIONS = (ov.Selection(), ov.Selection(ov.DEFAULT_SELECTION, ("oai_openaire",)))


def dashboard_report(spark: SparkSession, data_dir: str, selections: Sequence[ov.Selection] = DEFAULT_SELECTIONS,
                     out_dir: str | None = None) -> DataFrame:
    """Every figure of the dashboard for each selection, from one pass over the base table.

    Each selection's public listing is written below ``out_dir`` (by default a new shared work folder).
    """
    root = out_dir or fresh_dir(spark, "dashboard_report")
    selected = materialize(spark, lambda: ov.selected_rows(_overview(spark, data_dir), selections), os.path.join(root, "rows"))
    materialize(spark, lambda: ov.public_view(selected, "selection"), os.path.join(root, "listings"))
    return ov.dashboard_report(selected, len(selections))
