"""Dashboard: the organisation x source base table, facets, filters and KPIs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimon.functions.oai import FORMAT_NAMES
from rimon.functions.text import is_compatible, strip_text
from rimon.operators.endpoints import CURATED_FLAGS, FLAG_COLUMNS, kept_endpoints
from rimon.operators.tables import (dense_grid, filter_in, global_ordinal, has_all_flags, outer_join_skewed,
                                    passes_choices, stack)

SOURCE_PORTAL_URL = "https://explore.example/search/dataprovider?datasourceId="
OVERVIEW_COLUMNS = ("seq", "org_id", "org_name", "org_group", "ds_id", "ds_name", "ds_type", "compatibility",
                    "registered", "in_portal", "required", "centrally_managed", "admin_email", "oai_status",
                    "ds_link")
FACETS = ("org_group", "org_name", "ds_type", "registered", "in_portal", "required", "centrally_managed",
          "compatibility", "oai_status")
YES = "Ja"
DEFAULT_SELECTION = {"ds_type": ["Institutional Repository", "CRIS system"], "oai_status": ["ok"]}
KPI_FLAGS = ("registered", "in_portal", "required")
#: Metadata formats by the names that users know, and the audit's flags for them.
FORMATS = {name: flag for flag, name in FORMAT_NAMES.items()}


def org_source_overview(matched: DataFrame, audit: DataFrame, links: DataFrame, cleaned_endpoints: DataFrame,
                        base_url: str = SOURCE_PORTAL_URL) -> DataFrame:
    """Full outer join of matched organisations and audited sources on organisation id.

    The source side carries the link's name, type and compatibility, the
    trimmed yes/no and contact columns of the kept curated row, and the audit
    flags (used by the endpoint KPIs).  NULL ids never match.
    """
    curated = kept_endpoints(cleaned_endpoints).select(
        "ds_id", *[strip_text(c).alias(c) for c in CURATED_FLAGS])
    src = (audit.join(links.select("org_id", "ds_id", "ds_name", "ds_type", "compatibility"),
                      ["org_id", "ds_id"], "left")
                .join(curated, "ds_id", "left")
                .select("org_id", "ds_id", "ds_name", "ds_type", "compatibility", *CURATED_FLAGS,
                        "oai_status", *FLAG_COLUMNS))
    orgs = matched.select("org_id", "seq", "org_name", "org_group")
    j = outer_join_skewed(src, orgs, "org_id")
    return j.select(*OVERVIEW_COLUMNS[:-1], F.concat(F.lit(base_url), F.col("ds_id")).alias("ds_link"),
                    *FLAG_COLUMNS)


def facet_values(overview: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Sorted distinct values per facet, NULL first, then by code point; 1-based position.

    Values are numbered in one range-partitioned global order of (facet,
    value), and each facet's first number (one row per facet) is subtracted,
    so a facet with very many values, such as organisation names, is never
    sorted in one task.
    """
    pairs = stack(overview, [], [(f, F.col(f).cast("string")) for f in facets], "facet", "value").distinct()
    ranked = global_ordinal(pairs, [F.col("facet").asc(), F.col("value").asc_nulls_first()], "_g")
    starts = ranked.groupBy("facet").agg(F.min("_g").alias("_start"))
    return (ranked.join(starts, "facet")
                  .select("facet", "value", (F.col("_g") - F.col("_start") + 1).cast("int").alias("position")))


def filter_overview(overview: DataFrame, selection: Mapping[str, Sequence[object] | None] | None = None
                    ) -> DataFrame:
    """Rows passing multi-valued facet selections (OR within a facet, AND across)."""
    return filter_in(overview, DEFAULT_SELECTION if selection is None else selection)


def source_kpi_counts() -> dict[str, Column]:
    """Row total, yes-counts of three flags and compatibility, with their complements."""
    passed = {**{flag: F.col(flag) == YES for flag in KPI_FLAGS}, "compatible": is_compatible("compatibility")}
    counts = {"n_rows": F.count(F.lit(1))}
    for name, condition in passed.items():
        counts |= {f"n_{name}": F.count_if(condition), f"not_{name}": F.count(F.lit(1)) - F.count_if(condition)}
    return counts


def endpoint_kpi_counts() -> dict[str, Column]:
    """Endpoint outcomes, supported formats and rows with an admin contact."""
    return {
        "n_ok": F.count_if(F.col("oai_status") == "ok"),
        "n_error": F.count_if(F.col("oai_status") == "error"),
        "n_nl_didl": F.count_if("detected_support_nl_didl"),
        "n_oai_dc": F.count_if("detected_support_oai_dc"),
        "n_oai_openaire": F.count_if("detected_support_oai_openaire"),
        "n_cerif": F.count_if("detected_support_oai_cerif_openaire"),
        "n_openaire_data": F.count_if("detected_support_openaire_data"),
        "n_admin_email": F.count_if(F.coalesce(strip_text("admin_email") != "", F.lit(False)))}


def source_kpis(overview: DataFrame) -> DataFrame:
    """One row with :func:`source_kpi_counts` over the base table."""
    return overview.agg(*(count.alias(name) for name, count in source_kpi_counts().items()))


def endpoint_kpis(overview: DataFrame) -> DataFrame:
    """One row with :func:`endpoint_kpi_counts` over the base table."""
    return overview.agg(*(count.alias(name) for name, count in endpoint_kpi_counts().items()))


def distinct_orgs(overview: DataFrame) -> DataFrame:
    """Distinct organisation names per grouping and overall (NULL counts as a name).

    One rollup pass; the total row is always present, 0 for empty input.
    """
    rolled = (overview.rollup("org_group")
                      .agg(F.count_distinct(F.struct("org_name")).alias("n_orgs"),
                           F.grouping_id().alias("_g"))
                      .select("org_group", (F.col("_g") == 1).alias("is_total"), "n_orgs"))
    zero = overview.sparkSession.range(1).select(F.lit(None).cast("string").alias("org_group"),
                                                 F.lit(True).alias("is_total"), F.lit(0).cast("bigint").alias("n_orgs"))
    return (rolled.unionByName(zero).groupBy("org_group", "is_total").agg(F.max("n_orgs").alias("n_orgs")))


def heatmap_cells(overview: DataFrame) -> DataFrame:
    """Dense type x measure grid of compatibility counts and yes-flag counts, with type totals.

    The base table is aggregated once, per (type, compatibility) with the
    yes-flag counts; the grid, the flag cells and the type totals are all
    derived from that small table.
    """
    per = overview.groupBy("ds_type", "compatibility").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f) == YES).alias(f) for f in KPI_FLAGS])
    grid = dense_grid(per.select("ds_type", F.col("compatibility").alias("measure"), "n"), "ds_type", "measure", "n")
    flags = per.groupBy("ds_type").agg(F.sum("n").alias("type_total"), *[F.sum(f).alias(f) for f in KPI_FLAGS])
    flag_cells = stack(flags, ["ds_type"], [(f, F.col(f)) for f in KPI_FLAGS], "measure", "n")
    cells = grid.unionByName(flag_cells.select("ds_type", "measure", "n"))
    totals = flags.select("ds_type", "type_total")
    j = cells.join(totals, cells["ds_type"].eqNullSafe(totals["ds_type"]), "left")
    return j.select(cells["ds_type"], "measure", F.col("n").cast("bigint").alias("n"),
                    F.coalesce("type_total", F.lit(0)).cast("bigint").alias("type_total"))


def category_counts(overview: DataFrame) -> DataFrame:
    """Row counts per source type and per organisation grouping, NULL kept as a value."""
    pairs = stack(overview, [], [("ds_type", F.col("ds_type")), ("org_group", F.col("org_group"))],
                  "dimension", "value")
    return pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


class Selection(NamedTuple):
    """What a user of the dashboard has chosen: values of facets, and formats that a source must all support."""

    facets: Mapping[str, Sequence[object] | None] = {}
    formats: Sequence[str] = ()

    def passes(self) -> Column:
        return passes_choices(self.facets) & has_all_flags([FORMATS[name] for name in self.formats])


def selected_rows(overview: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """The base table's rows once for each selection that they pass, with its number from 1 as ``selection``."""
    numbers = F.array(*(F.when(chosen.passes(), F.lit(k)) for k, chosen in enumerate(selections, 1)))
    return overview.select(F.explode(F.array_compact(numbers)).alias("selection"), "*")


def dashboard_report(selected: DataFrame, selections: int) -> DataFrame:
    """Every figure of the dashboard for each selection: ``(selection, report, category, measure, n)``.

    ``selected`` comes from :func:`selected_rows`.  A selection that nothing passes keeps the
    figures that have no category, all 0.
    """
    null = F.lit(None).cast("string")
    row = lambda report, category, measure, n: (
        "selection", F.lit(report).alias("report"), category.alias("category"), measure.alias("measure"), n.cast("bigint").alias("n"))

    # Distinct names first, so that a name in very many rows is one row of each task.
    names = selected.groupBy("selection", "org_group", "org_name").agg(F.count(F.lit(1)).alias("n"))
    per_group = names.groupBy("selection", "org_group").agg(F.count(F.lit(1)).alias("n"))
    orgs = per_group.select(*row("distinct_orgs", F.col("org_group"), F.lit("n_orgs"), F.col("n")))

    kpis = {("source_kpis", name): count for name, count in source_kpi_counts().items()}
    kpis |= {("endpoint_kpis", name): count for name, count in endpoint_kpi_counts().items()}
    kpis[("distinct_orgs", "total")] = F.count_distinct(F.struct("org_name"))
    every = selected.sparkSession.range(1, selections + 1).select(F.col("id").cast("int").alias("selection"))
    counted = every.join(selected.groupBy("selection").agg(*(count.alias(f"{report}.{name}") for (report, name), count in kpis.items())),
                         "selection", "left")
    figures = F.array(*(F.struct(F.lit(report).alias("report"), F.lit(name).alias("measure"),
                                 F.coalesce(F.col(f"`{report}.{name}`"), F.lit(0)).alias("n")) for report, name in kpis))
    totals = counted.select("selection", F.inline(figures)).select("selection", "report", null.alias("category"), "measure", "n")

    types = selected.groupBy("selection", "ds_type", "compatibility").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col(flag) == YES).alias(flag) for flag in KPI_FLAGS))
    levels = types.groupBy("selection").agg(F.collect_set(F.struct("compatibility")).alias("levels"))
    # A type's row of the heatmap has every level of compatibility that its selection has.
    by_type = types.groupBy("selection", "ds_type").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("compatibility"), "n"))).alias("counts"), *(F.sum(flag).alias(flag) for flag in KPI_FLAGS))
    dense = F.transform("levels", lambda level: F.struct(level["compatibility"].alias("measure"),
                                                        F.coalesce(F.try_element_at("counts", level), F.lit(0)).alias("n")))
    flags = F.array(*(F.struct(F.lit(flag).alias("measure"), F.col(flag).alias("n")) for flag in KPI_FLAGS))
    heatmap = (by_type.join(levels, "selection").select("selection", "ds_type", F.inline(F.concat(dense, flags)))
                      .select(*row("heatmap_cells", F.col("ds_type"), F.col("measure"), F.col("n"))))

    sizes = types.groupBy("selection", "ds_type").agg(F.sum("n").alias("n")).select(
        *row("category_counts", F.col("ds_type"), F.lit("ds_type"), F.col("n")))
    groups = names.groupBy("selection", "org_group").agg(F.sum("n").alias("n")).select(
        *row("category_counts", F.col("org_group"), F.lit("org_group"), F.col("n")))
    return reduce(DataFrame.unionByName, [orgs, totals, heatmap, sizes, groups])


def public_view(overview: DataFrame, *keys: str) -> DataFrame:
    """The base table without internal ids and contact names, but with ``keys``; names relabelled."""
    return overview.select(
        *keys,
        F.col("org_name").alias("organisation"), "org_group", F.col("ds_name").alias("data_source"),
        "ds_type", "compatibility", "registered", "in_portal", "required", "centrally_managed",
        "admin_email", "oai_status", "ds_link")
