"""Reference SQL (DuckDB dialect) stating what the jobs return, over the input tables as views.

These are independent, declarative statements of the same results, used to
test the Spark jobs; each constant lives beside its job and is named for
what it computes.
"""

from rimon.plans import endpoints as _ep
from rimon.plans import history as _hist
from rimon.plans import publications as _pub
from rimon.plans import taxonomy as _tax
from rimon.plans import warehouse as _wh
from rimon.plans import registry as _reg

ALL: dict[str, str] = {
    "clean_registry": _reg.CLEANED_REGISTRY_SQL,
    "resolve_org_ids": _reg.RESOLVED_ORG_IDS_SQL,
    "unresolved_orgs": _reg.UNRESOLVED_ORGS_SQL,
    "match_orgs": _reg.MATCHED_ORGS_SQL,
    "enrich_orgs": _reg.ENRICHED_ORGS_SQL,
    "scenario_metrics": _reg.SCENARIO_METRICS_SQL,
    "rank_orgs_by_total": _reg.RANKED_ORGS_SQL,
    "org_id_conflicts": _reg.PID_CONFLICTS_SQL,
    "registry_duplicates": _reg.REGISTRY_DUPLICATES_SQL,
    "link_sources": _hist.SOURCE_LINKS_SQL,
    "shared_sources": _hist.SHARED_SOURCES_SQL,
    "snapshot_counts": _hist.SNAPSHOT_COUNTS_SQL,
    "clean_history": _hist.CLEAN_HISTORY_SQL,
    "append_history": _hist.APPENDED_HISTORY_SQL,
    "latest_snapshot": _hist.LATEST_SNAPSHOT_SQL,
    "compare_snapshots": _hist.COMPARED_SNAPSHOTS_SQL,
    "reconcile_org_totals": _hist.RECONCILED_TOTALS_SQL,
    "org_source_breakdown": _hist.ORG_SOURCE_BREAKDOWN_SQL,
    "attach_type": _hist.TYPED_HISTORY_SQL,
    "history_gaps": _hist.HISTORY_GAPS_SQL,
    "source_growth": _hist.SOURCE_GROWTH_SQL,
    "snapshot_drift": _hist.SNAPSHOT_DRIFT_SQL,
    "clean_endpoints": _ep.CLEANED_ENDPOINTS_SQL,
    "apply_curated_endpoints": _ep.CURATED_LINKS_SQL,
    "endpoint_requests": _ep.ENDPOINT_REQUESTS_SQL,
    "compatibility_matrix": _ep.COMPATIBILITY_MATRIX_SQL,
    "warehouse_orgs": _wh.WAREHOUSE_ORGS_SQL,
    "warehouse_datasources": _wh.WAREHOUSE_DATASOURCES_SQL,
    "warehouse_snapshot": _wh.WAREHOUSE_SNAPSHOT_SQL,
    "count_records": _pub.RECORD_COUNTS_SQL,
    "count_by_year": _pub.YEAR_COUNTS_SQL,
    "count_by_access": _pub.ACCESS_COUNTS_SQL,
    "count_by_country": _pub.COUNTRY_COUNTS_SQL,
    "filter_by_country": _pub.COUNTRY_FILTER_SQL,
    "centroid_lookup": _pub.CENTROID_LOOKUP_SQL,
    "explode_authors": _pub.AUTHOR_ROWS_SQL,
    "flatten_authors": _pub.FLAT_AUTHORS_SQL,
    "preview_products": _pub.PREVIEW_SQL,
    "dedupe_products": _pub.DEDUPED_PRODUCTS_SQL,
    "validate_products": _pub.VALIDATED_PRODUCTS_SQL,
    "source_year_counts": _pub.SOURCE_YEAR_COUNTS_SQL,
    "open_access_share_by_org": _pub.OPEN_SHARE_SQL,
    "country_pairs": _pub.COUNTRY_PAIRS_SQL,
    "top_authors_by_pid": _pub.TOP_AUTHORS_SQL,
    "projects_by_funder_org": _pub.FUNDER_ORG_PROJECTS_SQL,
    "project_outputs": _pub.PROJECT_OUTPUTS_SQL,
    "funder_outputs": _pub.FUNDER_OUTPUTS_SQL,
    "group_outputs": _pub.GROUP_OUTPUTS_SQL,
    "backfill_history": _hist.BACKFILLED_HISTORY_SQL,
    "source_versions": _hist.SOURCE_VERSIONS_SQL,
    "broken_references": _reg.BROKEN_REFERENCES_SQL,
    "match_hierarchy": _tax.HIERARCHY_SQL,
    "taxonomy_nodes": _tax.TAXONOMY_NODES_SQL,
    "source_type_trend": _hist.SOURCE_TYPE_TREND_SQL,
    "source_freshness": _hist.SOURCE_FRESHNESS_SQL,
    "author_pid_coverage": _pub.AUTHOR_PID_COVERAGE_SQL,
    "org_country_mix": _pub.ORG_COUNTRY_MIX_SQL,
    "snapshot_counts_incremental": _hist.SNAPSHOT_COUNTS_SQL,
}
