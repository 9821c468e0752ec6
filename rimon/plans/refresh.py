"""The full monitoring refresh: every stage written once, in dependency order.

Stage tables are Parquet folders under ``out_dir``, each holding versions
(read the newest with :func:`rimon.sources.sinks.read_stage`).  Re-running the
refresh is safe and deletes nothing: every stage write adds a new version,
the day's snapshot and organisation counts are reused when present, history only
gains dates it did not have, and the warehouse tables are replaced in one load each.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rimon.operators import endpoints as ep
from rimon.operators import graph, history as hist
from rimon.operators import overview as ov
from rimon.operators import publications as pub
from rimon.operators import registry as reg
from rimon.operators import taxonomy as tax
from rimon.operators import warehouse as wh
from rimon.operators.mart import MART_COLUMNS, build_source_mart
from rimon.sources.sinks import append_dates, materialize, read_dates, write_json_lines
from rimon.sources.tables import Tables

HISTORY_REQUIRED = ("ds_id", "snapshot_date", "totals")


@dataclass
class RefreshReport:
    """Counters printed by the refresh, for follow-up by the data team."""
    failed_pages: int = 0
    newly_resolved: int = 0
    unresolved: int = 0
    updated_links: int = 0
    snapshot_dates_written: list[str] = field(default_factory=list)
    log_dates_added: int = 0
    history_dates_added: int = 0
    quarantined_log_rows: int = 0
    quarantined_products: int = 0


def refresh(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date, tested_at: dt.datetime,
            warehouse_db: str | None = "reporting", reuse_enriched: bool = True) -> RefreshReport:
    """Run every stage over the input folder and write the results below ``out_dir``."""
    t = Tables(spark, data_dir)
    rep = RefreshReport()

    def p(name: str) -> str:
        return os.path.join(out_dir, name)

    # Products: clean table and quarantine, then one deduplicated table reused by the counts.
    checked = pub.validate_products(t.products)
    materialize(spark, lambda: checked.filter("valid").drop("valid", "reason"), p("products_clean"))
    rep.quarantined_products = materialize(spark, lambda: checked.filter(~F.col("valid")),
                                           p("products_quarantine")).count()
    products = materialize(spark, lambda: pub.dedupe_products(
        t.products, carry=("main_title", "best_access_right", "countries", "authors")), p("products_dedup"))

    # Registry and source links.
    cleaned = materialize(spark, lambda: reg.clean_registry(t.org_registry), p("orgs_clean"))
    resolved = reg.resolve_org_ids(cleaned, t.graph_orgs)
    rep.failed_pages = graph.count_failed_pages(t.source_pages).first()[0]
    links = materialize(spark, lambda: graph.link_sources(t.source_pages), p("source_links"))
    enriched = materialize(spark, lambda: reg.enrich_orgs(resolved, products, links, deduplicated=True),
                           p("orgs_enriched"),
                           reuse=reuse_enriched, tag=as_of.isoformat())
    counts = enriched.agg(F.count_if("added_id"), F.count_if(F.coalesce(F.col("org_id"), F.lit("")) == "")).first()
    rep.newly_resolved, rep.unresolved = counts[0], counts[1]

    # Snapshot of the day and the cumulative history.
    snapshot = hist.snapshot_counts(links, products, as_of, deduplicated=True)
    rep.snapshot_dates_written = append_dates(snapshot, p("snapshots"))
    history_log, quarantine = hist.clean_history(t.snapshot_log)
    rep.quarantined_log_rows = materialize(spark, lambda: quarantine, p("history_quarantine")).count()
    # The log first: a date that both have keeps the logged rows.
    rep.log_dates_added = len(append_dates(history_log, p("history")))
    days = read_dates(spark, p("snapshots"), snapshot.schema)
    rep.history_dates_added = len(append_dates(days.select(*history_log.columns), p("history")))
    history = read_dates(spark, p("history"), history_log.schema)

    # Endpoints: curation, audit, mart.
    cleaned_eps = ep.clean_endpoints(t.curated_sources)
    curated = materialize(spark, lambda: ep.apply_curated_endpoints(links, cleaned_eps), p("source_links_curated"))
    rep.updated_links = curated.agg(F.count_if("updated")).first()[0]
    audit = materialize(spark, lambda: ep.audit_endpoints(
        curated, ep.endpoint_requests(cleaned_eps), t.oai_responses, ep.parse_oai_replies(t.oai_responses),
        tested_at), p("endpoint_audit"))
    mart = materialize(spark, lambda: build_source_mart(audit, history, enriched, links), p("source_mart"),
                       required=MART_COLUMNS)

    # Dashboard base table: every facet, KPI and heatmap of the dashboard is computed from it.
    matched = reg.match_orgs(cleaned, t.org_crosswalk)
    materialize(spark, lambda: ov.org_source_overview(matched, audit, links, cleaned_eps), p("org_source_overview"))

    # Publications geo features and the taxonomy as JSON Lines.
    features = pub.country_features(pub.count_by_country(t.products), pub.centroid_lookup(t.centroids))
    write_json_lines(features, "feature", p("country_features"))
    nodes = tax.taxonomy_nodes(tax.match_hierarchy(t.taxonomy_triples, t.node_labels))
    write_json_lines(tax.jsonld_records(nodes), "record", p("taxonomy_jsonld"), tax.jsonld_context())

    # Warehouse.
    if warehouse_db:
        wh.create_warehouse(spark, warehouse_db, p("warehouse"))
        wh.refresh_table(wh.warehouse_orgs(enriched), warehouse_db, "orgs")
        wh.refresh_table(wh.warehouse_datasources(curated, links), warehouse_db, "datasources")
        wh.refresh_table(wh.warehouse_snapshot(history), warehouse_db, "snapshot")
        wh.refresh_table(wh.warehouse_endpoint_metrics(mart), warehouse_db, "endpoint_metrics")
    return rep
