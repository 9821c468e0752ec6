"""Source links, dated snapshots and the per-source history reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimon.operators import graph, history as hist, publications
from rimon.operators.tables import drop_blank_keys
from rimon.plans.sql_common import (CLEANED_CTE, ENRICHED_CTE, HISTORY_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE,
                                    RESOLVED_CTE, snapshot_cte, trim_u, type_counts, type_key, with_ctes)
from rimon.plans.stages import AS_OF, Stages
from rimon.session import fresh_dir
from rimon.sources.sinks import materialize, new_version, read_dates


def link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (organisation, source) from stored listing pages."""
    return Stages(spark, data_dir).links


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources that appeared, vanished or changed in an organisation's listing between crawls."""
    return graph.listing_drift(Stages(spark, data_dir).t.listing_log)


def source_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How each source was named, typed and rated on any past day, written as a table below ``out_dir``.

    Without ``out_dir``, a new shared work folder takes it.
    """
    log = Stages(spark, data_dir).t.listing_log
    return materialize(spark, lambda: graph.source_versions(log), out_dir or fresh_dir(spark, "source_versions"))


def reconcile_org_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per organisation, products that name it and products in its own sources, and how far they agree.

    The products themselves, with the side that they are on, are written below ``out_dir`` (by default a
    new shared work folder), so that missing affiliations and missing deposits can be followed up.
    """
    s = Stages(spark, data_dir)
    org_ids = drop_blank_keys(s.resolved.select("org_id"), "org_id").distinct()
    sides = materialize(spark, lambda: publications.product_sides(org_ids, s.links, s.t.products),
                        out_dir or fresh_dir(spark, "product_sides"))
    return publications.count_product_sides(org_ids, sides)


def shared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources shared by organisations, and orphan sources."""
    s = Stages(spark, data_dir)
    return graph.shared_sources(s.links, s.t.products)


def snapshot_counts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-source counts for the run date."""
    return Stages(spark, data_dir, as_of).snapshot


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history, one row per source and date."""
    return Stages(spark, data_dir).history


def append_history(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """History with the run date's snapshot appended unless the date is recorded."""
    s = Stages(spark, data_dir, as_of)
    return hist.append_history(s.history, s.snapshot)


def backfill_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     first_day: dt.date = dt.date(2025, 1, 2), last_day: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Every source's counts on every day of the range: as logged, or else recounted from products as they stood then.

    Recounted rows are kept below ``out_dir`` (by default a new shared work folder), and later runs count only
    what is still missing there.  An append that was stopped is never read, so the next run makes up for it.
    A day that is logged later replaces its recounted row in the result.
    """
    s, stored = Stages(spark, data_dir), os.path.join(out_dir or fresh_dir(spark, "backfill"), "recounted")
    columns = ["ds_id", "snapshot_date", *hist.COUNT_COLUMNS]
    logged, key = s.history.select(columns), ["ds_id", "snapshot_date"]
    held = read_dates(spark, stored, logged.schema)
    missing = hist.missing_days(logged, first_day, last_day)
    new = missing.join(held, key, "left_anti")
    if not new.isEmpty():
        hist.recount_days(new, s.t.products).write.partitionBy("snapshot_date").parquet(new_version(stored))
    recounted = read_dates(spark, stored, logged.schema).join(missing, key, "left_semi")
    within = logged.filter(F.col("snapshot_date").between(F.lit(first_day), F.lit(last_day)))
    return within.withColumn("recounted", F.lit(False)).union(recounted.withColumn("recounted", F.lit(True)))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of the latest snapshot ranked by total."""
    return hist.latest_snapshot(Stages(spark, data_dir).history)


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals at the two most recent snapshot dates."""
    s = Stages(spark, data_dir)
    return hist.compare_snapshots(s.history, s.links)


def reconcile_org_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affiliated totals beside summed source totals, per organisation."""
    s = Stages(spark, data_dir)
    return hist.reconcile_org_totals(s.enriched, s.links, s.history)


def org_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations by total, each followed by its sources."""
    s = Stages(spark, data_dir)
    return hist.org_source_breakdown(s.enriched, s.links, s.history)


def attach_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with the source type."""
    s = Stages(spark, data_dir)
    return hist.attach_type(s.history, s.links).select("ds_id", "snapshot_date", "ds_type", "totals")


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a source missed after its first appearance."""
    return hist.history_gaps(Stages(spark, data_dir).history)


def source_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in total between consecutive snapshots of each source."""
    return hist.source_growth(Stages(spark, data_dir).history)


def snapshot_drift(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Latest logged total against the total counted now."""
    s = Stages(spark, data_dir, as_of)
    return hist.snapshot_drift(s.history, s.snapshot)


def source_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources logged and summed counts per source type and snapshot date."""
    s = Stages(spark, data_dir)
    return hist.source_type_trend(s.history, s.links)


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days since each linked source was last indexed, as of the run date."""
    s = Stages(spark, data_dir, as_of)
    return graph.source_freshness(s.links, s.as_of)


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
_BASE = (CLEANED_CTE, RESOLVED_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, ENRICHED_CTE, HISTORY_CTE)

SOURCE_LINKS_SQL = with_ctes(LINKS_CTE) + "SELECT * FROM links"

SHARED_SOURCES_SQL = with_ctes(LINKS_CTE, PRODUCTS_DEDUP_CTE) + """,
per_link AS (SELECT ds_id, count(DISTINCT org_id) AS n_orgs FROM links GROUP BY ds_id),
per_prod AS (SELECT ds_id, count(*) AS n_products FROM (
  SELECT unnest(list_distinct(source_ids)) AS ds_id FROM products_dedup) WHERE ds_id IS NOT NULL GROUP BY ds_id)
SELECT CASE WHEN l.n_orgs >= 2 THEN 'shared' ELSE 'orphan' END AS kind, coalesce(l.ds_id, p.ds_id) AS ds_id,
  CAST(coalesce(l.n_orgs, 0) AS BIGINT) AS n_orgs, CAST(coalesce(p.n_products, 0) AS BIGINT) AS n_products
FROM per_link l FULL JOIN per_prod p ON l.ds_id = p.ds_id
WHERE l.n_orgs >= 2 OR l.ds_id IS NULL"""

SNAPSHOT_COUNTS_SQL = with_ctes(LINKS_CTE, PRODUCTS_DEDUP_CTE, snapshot_cte()) + "SELECT * FROM snapshot"

CLEAN_HISTORY_SQL = with_ctes(HISTORY_CTE) + "SELECT * FROM history"

APPENDED_HISTORY_SQL = with_ctes(HISTORY_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, snapshot_cte()) + """
SELECT * FROM history
UNION ALL
SELECT ds_id, snapshot_date, ds_name, totals, publications, research_data, research_software, other_products
FROM snapshot WHERE snapshot_date NOT IN (SELECT snapshot_date FROM history)"""

LATEST_SNAPSHOT_SQL = with_ctes(HISTORY_CTE) + """
SELECT ds_id, ds_name,
  CASE WHEN length(coalesce(ds_name, ds_id)) > 40 THEN substr(coalesce(ds_name, ds_id), 1, 39) || '…'
       ELSE coalesce(ds_name, ds_id) END AS label,
  totals, snapshot_date, coalesce(totals > 0, false) AS active,
  CASE WHEN totals > 0 THEN CAST(row_number() OVER (PARTITION BY coalesce(totals > 0, false)
                                                  ORDER BY totals DESC, ds_id) AS INTEGER) END AS rank
FROM latest"""

COMPARED_SNAPSHOTS_SQL = with_ctes(HISTORY_CTE, LINKS_CTE) + """,
d AS (SELECT max(snapshot_date) AS l, (SELECT max(snapshot_date) FROM history
      WHERE snapshot_date < (SELECT max(snapshot_date) FROM history)) AS p FROM history),
cur AS (SELECT ds_id, ds_name, totals FROM history WHERE snapshot_date = (SELECT l FROM d)),
old AS (SELECT ds_id, totals FROM history WHERE snapshot_date = (SELECT p FROM d)),
types AS (SELECT ds_id, min(ds_type) AS ds_type FROM links GROUP BY ds_id)
SELECT coalesce(c.ds_id, o.ds_id) AS ds_id, coalesce(c.ds_name, 'Unknown') AS ds_name,
  coalesce(t.ds_type, 'Unknown') AS ds_type, coalesce(c.totals, 0) AS latest_total,
  coalesce(o.totals, 0) AS previous_total, (SELECT l FROM d) AS latest_date, (SELECT p FROM d) AS previous_date,
  coalesce(c.totals, 0) <= 0 AS zero_latest
FROM cur c FULL JOIN old o ON c.ds_id = o.ds_id LEFT JOIN types t ON t.ds_id = coalesce(c.ds_id, o.ds_id)
WHERE (SELECT p FROM d) IS NOT NULL"""

RECONCILED_TOTALS_SQL = with_ctes(*_BASE) + """,
per_org AS (
  SELECT l.org_id, CAST(sum(coalesce(t.totals, 0)) AS BIGINT) AS source_total, count(*) AS n_linked
  FROM (SELECT DISTINCT org_id, ds_id FROM links) l LEFT JOIN latest t ON l.ds_id = t.ds_id GROUP BY l.org_id)
SELECT e.seq, e.org_name, e.org_id, coalesce(e.totals, 0) AS org_total,
  coalesce(p.source_total, 0) AS source_total, coalesce(p.n_linked, 0) AS n_linked
FROM enriched e LEFT JOIN per_org p ON e.org_id = p.org_id"""

ORG_SOURCE_BREAKDOWN_SQL = with_ctes(*_BASE) + """,
orgs AS (SELECT seq, org_id, org_name, coalesce(totals, 0) AS org_total FROM enriched WHERE org_id IS NOT NULL),
rows AS (
  SELECT seq, org_total, 0 AS level, CAST(NULL AS VARCHAR) AS ds_id, org_name AS label, org_total AS total FROM orgs
  UNION ALL
  SELECT o.seq, o.org_total, 1, l.ds_id, '    ↳ ' || coalesce(l.ds_name, l.ds_id), coalesce(t.totals, 0)
  FROM orgs o JOIN links l ON o.org_id = l.org_id LEFT JOIN latest t ON t.ds_id = l.ds_id)
SELECT row_number() OVER (ORDER BY org_total DESC, seq, level, total DESC, ds_id) AS position,
  CAST(level AS INTEGER) AS level, seq, ds_id, label, total, total = 0 AS zero
FROM rows"""

TYPED_HISTORY_SQL = with_ctes(HISTORY_CTE, LINKS_CTE) + """
SELECT h.ds_id, h.snapshot_date, t.ds_type, h.totals
FROM history h LEFT JOIN (SELECT ds_id, min(ds_type) AS ds_type FROM links GROUP BY ds_id) t USING (ds_id)"""

HISTORY_GAPS_SQL = with_ctes(HISTORY_CTE) + """,
runs AS (SELECT DISTINCT snapshot_date AS d FROM history),
firsts AS (SELECT ds_id, min(snapshot_date) AS first_seen FROM history GROUP BY ds_id)
SELECT f.ds_id, r.d AS missing_date, f.first_seen
FROM firsts f JOIN runs r ON r.d > f.first_seen
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.ds_id = f.ds_id AND h.snapshot_date = r.d)"""

SOURCE_GROWTH_SQL = with_ctes(HISTORY_CTE) + """
SELECT ds_id, snapshot_date, totals,
  lag(snapshot_date) OVER w AS prev_date, totals - lag(totals) OVER w AS delta,
  CAST(date_diff('day', lag(snapshot_date) OVER w, snapshot_date) AS INTEGER) AS days
FROM history WINDOW w AS (PARTITION BY ds_id ORDER BY snapshot_date)"""

SNAPSHOT_DRIFT_SQL = with_ctes(HISTORY_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, snapshot_cte()) + """
SELECT coalesce(l.ds_id, s.ds_id) AS ds_id, l.totals AS logged, s.totals AS counted, s.totals - l.totals AS diff
FROM latest l FULL JOIN snapshot s ON l.ds_id = s.ds_id"""

SOURCE_TYPE_TREND_SQL = with_ctes(HISTORY_CTE, LINKS_CTE) + """
SELECT coalesce(t.ds_type, 'Unknown') AS ds_type, h.snapshot_date, count(*) AS n_sources,
  CAST(sum(coalesce(h.totals, 0)) AS BIGINT) AS totals,
  CAST(sum(coalesce(h.publications, 0)) AS BIGINT) AS publications,
  CAST(sum(coalesce(h.research_data, 0)) AS BIGINT) AS research_data,
  CAST(sum(coalesce(h.research_software, 0)) AS BIGINT) AS research_software,
  CAST(sum(coalesce(h.other_products, 0)) AS BIGINT) AS other_products
FROM history h LEFT JOIN (SELECT ds_id, min(ds_type) AS ds_type FROM links GROUP BY ds_id) t USING (ds_id)
GROUP BY 1, 2"""

SOURCE_FRESHNESS_SQL = with_ctes(LINKS_CTE) + """
SELECT ds_id, min(ds_name) AS ds_name, max(last_indexed_date) AS last_indexed_date,
  CAST(date_diff('day', max(last_indexed_date), DATE '2025-03-01') AS INTEGER) AS days_since_indexed,
  coalesce(date_diff('day', max(last_indexed_date), DATE '2025-03-01') > 30, true) AS stale
FROM links GROUP BY ds_id"""

BACKFILLED_HISTORY_SQL = with_ctes(HISTORY_CTE, PRODUCTS_DEDUP_CTE) + f""",
days AS (
  SELECT ds_id, CAST(unnest(generate_series(greatest(min(snapshot_date), DATE '2025-01-02'), DATE '2025-03-01', INTERVAL 1 DAY)) AS DATE) AS day
  FROM history GROUP BY ds_id),
collected AS (
  SELECT unnest(list_distinct(source_ids)) AS ds_id, {type_key()} AS _type, indexed_at FROM products_dedup),
counted AS (
  SELECT d.ds_id, d.day, count(c.ds_id) AS totals, {type_counts()} FROM days d LEFT JOIN collected c
    ON c.ds_id = d.ds_id AND c.indexed_at < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ) GROUP BY d.ds_id, d.day)
SELECT c.ds_id, c.day AS snapshot_date,
  {', '.join(f"CASE WHEN h.ds_id IS NULL THEN c.{name} ELSE h.{name} END AS {name}" for name in hist.COUNT_COLUMNS)},
  h.ds_id IS NULL AS recounted
FROM counted c LEFT JOIN history h ON h.ds_id = c.ds_id AND h.snapshot_date = c.day"""

SOURCE_VERSIONS_SQL = f"""WITH items AS (
  SELECT org_id, run_date, page, fetched_at, generate_subscripts(items, 1) AS pos, unnest(items) AS item FROM (
    SELECT *, CAST(json_extract(body, '$.results[*]') AS JSON[]) AS items FROM listing_log WHERE json_valid(body))),
states AS (
  SELECT {trim_u("item->>'id'")} AS ds_id, run_date,
    coalesce(NULLIF(item->>'officialName', ''), NULLIF(item->>'englishName', '')) AS ds_name,
    item->'type'->>'value' AS ds_type, item->>'openaireCompatibility' AS compatibility
  FROM items QUALIFY row_number() OVER (PARTITION BY ds_id, run_date ORDER BY org_id, fetched_at DESC, page, pos) = 1),
versions AS (
  SELECT * FROM states WHERE ds_id <> '' WINDOW w AS (PARTITION BY ds_id ORDER BY run_date)
  QUALIFY row_number() OVER w = 1 OR (ds_name, ds_type, compatibility) IS DISTINCT FROM
    (lag(ds_name) OVER w, lag(ds_type) OVER w, lag(compatibility) OVER w))
SELECT ds_id, run_date AS valid_from, lead(run_date) OVER (PARTITION BY ds_id ORDER BY run_date) AS valid_to,
  ds_name, ds_type, compatibility FROM versions"""
