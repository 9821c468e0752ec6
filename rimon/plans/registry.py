"""Registry jobs: cleaning, id resolution, matching and per-organisation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import identity, names, references
from rimon.operators import registry as reg
from rimon.plans.sql_common import (CLEANED_CTE, ENRICHED_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, RESOLVED_CTE, WS,
                                    nonblank, trim_u, type_counts, type_key, with_ctes)
from rimon.plans.stages import Stages


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned organisation table (one row per named registry row)."""
    return Stages(spark, data_dir).cleaned


def resolve_org_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned organisations with ids filled from graph persistent ids."""
    return Stages(spark, data_dir).resolved.select("seq", "org_name", "ror", "ror_link", "org_id", "added_id")


def unresolved_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations still without a graph id."""
    return reg.unresolved_orgs(Stages(spark, data_dir).resolved)


def match_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned organisations joined to the ROR crosswalk."""
    return Stages(spark, data_dir).matched


def scenario_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six counts per organisation under three matching scenarios."""
    s = Stages(spark, data_dir)
    return reg.scenario_metrics(s.resolved, s.t.products, s.t.projects, s.links)


def enrich_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched organisation table."""
    return Stages(spark, data_dir).enriched.select(*reg.ENRICHED_COLUMNS)


def rank_orgs_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched organisations ranked by product total, ascending."""
    return reg.rank_orgs_by_total(Stages(spark, data_dir).enriched)


def org_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistent ids claimed by several graph organisations."""
    return reg.org_id_conflicts(Stages(spark, data_dir).t.graph_orgs)


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry organisations held more than once."""
    return reg.registry_duplicates(Stages(spark, data_dir).cleaned)


def org_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of graph organisations sharing ids or RORs."""
    t = Stages(spark, data_dir).t
    return identity.org_identity_clusters(t.graph_orgs, t.org_crosswalk)


def suggest_org_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph organisations with a similar name for each organisation whose id can't be resolved."""
    s = Stages(spark, data_dir)
    return names.suggest_org_ids(reg.unresolved_orgs(s.resolved), s.t.graph_orgs)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in any monitoring table that point to nothing, with the number of rows that hold each."""
    s = Stages(spark, data_dir)
    targets = {"org": s.t.graph_orgs.select("org_id"), "source": s.links.select("ds_id"),
               "product": s.t.products.select("product_id"), "project": s.t.projects.select("project_id")}
    return references.broken_references({name: getattr(s.t, name) for name in references.REFERENCES}, targets)


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

CLEANED_REGISTRY_SQL = with_ctes(CLEANED_CTE) + "SELECT * FROM cleaned"

RESOLVED_ORG_IDS_SQL = with_ctes(CLEANED_CTE, RESOLVED_CTE) + \
    "SELECT seq, org_name, ror, ror_link, org_id, added_id FROM resolved"

UNRESOLVED_ORGS_SQL = with_ctes(CLEANED_CTE, RESOLVED_CTE) + \
    "SELECT seq, org_name, ror, ror_link FROM resolved WHERE coalesce(org_id, '') = ''"

MATCHED_ORGS_SQL = with_ctes(CLEANED_CTE, f"""xw AS (
  SELECT DISTINCT {trim_u('ror')} AS xw_ror, org_id AS xw_org_id FROM org_crosswalk
  WHERE {nonblank('org_id')} IS NOT NULL)""") + """
SELECT c.seq, x.xw_org_id AS org_id, c.org_name, c.acronym_en, c.org_group, c.ror_link,
  'https://explore.example/organization?orgId=' || x.xw_org_id AS org_link
FROM cleaned c JOIN xw x ON c.ror = x.xw_ror"""

ENRICHED_ORGS_SQL = with_ctes(CLEANED_CTE, RESOLVED_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, ENRICHED_CTE) + \
    "SELECT * FROM enriched"

SCENARIO_METRICS_SQL = with_ctes(
    CLEANED_CTE, RESOLVED_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE,
    f"""scen AS (
  SELECT seq, 'organization' AS scenario, 'org' AS kind, {nonblank('org_id')} AS id FROM resolved
  UNION ALL SELECT seq, 'main_datasource', 'source', {nonblank('main_ds_id')} FROM resolved
  UNION ALL SELECT seq, 'secondary_datasource', 'source', {nonblank('secondary_ds_id')} FROM resolved)""",
    f"""prod AS (
  SELECT 'org' AS kind, id, {type_counts()} FROM (
    SELECT unnest(list_distinct(org_ids)) AS id, {type_key()} AS _type FROM products_dedup) WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'source', id, {type_counts()} FROM (
    SELECT unnest(list_distinct(source_ids)) AS id, {type_key()} AS _type FROM products_dedup) WHERE id IS NOT NULL GROUP BY id)""",
    """proj AS (
  SELECT 'org' AS kind, id, count(DISTINCT project_id) AS projects FROM (
    SELECT project_id, unnest(list_distinct(org_ids)) AS id FROM projects) WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'source', id, count(DISTINCT project_id) FROM (
    SELECT project_id, unnest(list_distinct(source_ids)) AS id FROM projects) WHERE id IS NOT NULL GROUP BY id)""",
    """srcs AS (
  SELECT 'org' AS kind, org_id AS id, count(DISTINCT ds_id) AS n_sources FROM links GROUP BY org_id
  UNION ALL SELECT DISTINCT 'source', ds_id, 1 FROM links)""") + """
SELECT s.seq, s.scenario,
  CASE WHEN s.id IS NOT NULL THEN CAST(coalesce(j.projects, 0) AS BIGINT) END AS projects,
  CASE WHEN s.id IS NOT NULL THEN CAST(coalesce(n.n_sources, 0) AS BIGINT) END AS n_sources,
  CASE WHEN s.id IS NOT NULL THEN coalesce(p.publications, 0) END AS publications,
  CASE WHEN s.id IS NOT NULL THEN coalesce(p.research_data, 0) END AS research_data,
  CASE WHEN s.id IS NOT NULL THEN coalesce(p.research_software, 0) END AS research_software,
  CASE WHEN s.id IS NOT NULL THEN coalesce(p.other_products, 0) END AS other_products
FROM scen s LEFT JOIN prod p ON s.kind = p.kind AND s.id = p.id
  LEFT JOIN proj j ON s.kind = j.kind AND s.id = j.id
  LEFT JOIN srcs n ON s.kind = n.kind AND s.id = n.id"""

RANKED_ORGS_SQL = with_ctes(CLEANED_CTE, RESOLVED_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, ENRICHED_CTE) + """
SELECT seq, org_name,
  CASE WHEN length(org_name) > 40 THEN substr(org_name, 1, 39) || '…' ELSE org_name END AS label,
  totals, coalesce(org_id, '') = '' AS missing_id,
  CAST(row_number() OVER (ORDER BY totals ASC NULLS LAST, seq) AS INTEGER) AS rank
FROM enriched"""

PID_CONFLICTS_SQL = f"""
SELECT pid, CAST(count(*) AS BIGINT) AS n_orgs, list_sort(list(org_id)) AS org_ids FROM (
  SELECT DISTINCT org_id, lower({nonblank('pid')}) AS pid FROM (SELECT org_id, unnest(pids) AS pid FROM graph_orgs))
WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) >= 2"""

REGISTRY_DUPLICATES_SQL = with_ctes(CLEANED_CTE) + f"""
SELECT kind, value, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(seq)) AS seqs FROM (
  SELECT seq, 'name' AS kind, lower(regexp_replace(org_name, '{WS}+', ' ', 'g')) AS value FROM cleaned
  UNION ALL SELECT seq, 'ror', lower(ror) FROM cleaned)
WHERE value IS NOT NULL GROUP BY kind, value HAVING count(*) >= 2"""


def _held_ids(table: str, column: str, target: str) -> str:
    """SQL for the number of rows of a table that hold each id that ``target`` lacks."""
    trimmed = f"[{trim_u('x')} FOR x IN {column}]" if column in ("org_ids", "source_ids") else f"[{trim_u(column)}]"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, id, count(*) AS n "
            f"FROM (SELECT unnest(list_distinct({trimmed})) AS id FROM {table}) "
            f"WHERE id <> '' AND id NOT IN (SELECT {trim_u(target.split('.')[1])} FROM {target.split('.')[0]}) GROUP BY id")


_TARGETS = {"org": "graph_orgs.org_id", "source": "links.ds_id", "product": "products.product_id", "project": "projects.project_id"}
BROKEN_REFERENCES_SQL = with_ctes(LINKS_CTE) + " UNION ALL ".join(
    _held_ids(table, column, _TARGETS[kind]) for table, columns in references.REFERENCES.items() for column, kind in columns.items())
