"""Reports over the nested research-product table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import publications as pub
from rimon.operators.tables import drop_blank_keys
from rimon.plans.sql_common import (CLEANED_CTE, PRODUCT_TYPE_COUNTS, PRODUCTS_DEDUP_CTE, RESOLVED_CTE, nonblank, trim_u,
                                    type_counts, type_key, with_ctes)
from rimon.plans.stages import AS_OF, Stages
from rimon.sources.tables import Tables

AUTHORS_VIEW = "authors_flat"


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).products


def count_records(spark, data_dir):
    return pub.count_records(_products(spark, data_dir))


def count_by_year(spark, data_dir):
    return pub.count_by_year(_products(spark, data_dir))


def count_by_access(spark, data_dir):
    return pub.count_by_access(_products(spark, data_dir))


def count_by_country(spark, data_dir):
    return pub.count_by_country(_products(spark, data_dir))


def filter_by_country(spark, data_dir, code: str = "NL"):
    return pub.filter_by_country(_products(spark, data_dir), code)


def centroid_lookup(spark, data_dir):
    return pub.centroid_lookup(Tables(spark, data_dir).centroids)


def country_features(spark, data_dir):
    t = Tables(spark, data_dir)
    return pub.country_features(pub.count_by_country(t.products), pub.centroid_lookup(t.centroids))


def explode_authors(spark, data_dir):
    return pub.explode_authors(_products(spark, data_dir))


def flatten_authors(spark, data_dir):
    """Flat authors, also registered as the session view ``authors_flat``."""
    flat = pub.flatten_authors(_products(spark, data_dir))
    flat.createOrReplaceTempView(AUTHORS_VIEW)
    return flat


def preview_products(spark, data_dir, n: int = 10):
    return pub.preview_products(_products(spark, data_dir), n)


def validate_products(spark, data_dir):
    return pub.validate_products(_products(spark, data_dir), ["product_id"]).select("product_id", "valid", "reason")


def dedupe_products(spark, data_dir):
    return pub.dedupe_products(_products(spark, data_dir))


def source_year_counts(spark, data_dir):
    return pub.source_year_counts(_products(spark, data_dir))


def open_access_share_by_org(spark, data_dir):
    return pub.open_access_share_by_org(_products(spark, data_dir))


def country_pairs(spark, data_dir):
    return pub.country_pairs(_products(spark, data_dir))


def author_pid_coverage(spark, data_dir):
    """Share of author entries carrying a persistent id, per collecting source."""
    return pub.author_pid_coverage(_products(spark, data_dir))


def org_country_mix(spark, data_dir):
    """Distinct products per organisation and country code, with the organisation's share."""
    return pub.org_country_mix(_products(spark, data_dir))


def top_authors_by_pid(spark, data_dir):
    return pub.top_authors_by_pid(_products(spark, data_dir))


def projects_by_funder_org(spark, data_dir, as_of: dt.date = AS_OF):
    return pub.projects_by_funder_org(Tables(spark, data_dir).projects, as_of)


def project_outputs(spark, data_dir):
    """What each project delivered, projects without products included."""
    t = Tables(spark, data_dir)
    return pub.project_outputs(t.projects, t.product_projects, t.products)


def funder_outputs(spark, data_dir):
    """Products, open access share and active projects per funder and publication year."""
    t = Tables(spark, data_dir)
    return pub.funder_outputs(t.projects, t.product_projects, t.products)


def group_outputs(spark, data_dir):
    """Research output of each group of registered organisations and of all of them, by publication year."""
    s = Stages(spark, data_dir)
    return pub.group_outputs(drop_blank_keys(s.resolved, "org_id"), s.t.products)


def approx_distinct_authors_by_source(spark, data_dir):
    return pub.approx_distinct_authors_by_source(_products(spark, data_dir))


def approx_author_count_quantiles(spark, data_dir):
    return pub.approx_author_count_quantiles(_products(spark, data_dir))


def approx_top_countries_by_month(spark, data_dir):
    return pub.approx_top_countries_by_month(_products(spark, data_dir))


def sample_products(spark, data_dir, fraction: float = 0.01, seed: int = 42):
    return pub.sample_products(_products(spark, data_dir), fraction, seed)


# Reference SQL (DuckDB) for the reports above, over the input tables as views.
RECORD_COUNTS_SQL = "SELECT count(*) AS n_rows, count(DISTINCT product_id) AS n_products FROM products"

YEAR_COUNTS_SQL = """
SELECT CAST(year(publication_date) AS INTEGER) AS year, count(*) AS n FROM products
WHERE publication_date IS NOT NULL GROUP BY 1 ORDER BY year DESC LIMIT 20"""

ACCESS_COUNTS_SQL = """
SELECT coalesce(best_access_right.label, 'unknown') AS label, count(*) AS n FROM products
GROUP BY 1 ORDER BY n DESC, label LIMIT 10"""

COUNTRY_COUNTS_SQL = """
SELECT code AS country_code, count(*) AS n FROM (SELECT unnest(countries).code AS code FROM products)
WHERE code IS NOT NULL GROUP BY 1"""

COUNTRY_FILTER_SQL = """
SELECT 'NL' AS code, CAST(count_if(coalesce(list_bool_or([c.code = 'NL' FOR c IN countries]), false)) AS BIGINT)
  AS n FROM products"""

CENTROID_LOOKUP_SQL = f"""
WITH c AS (
  SELECT seq, TRY_CAST({trim_u('lon')} AS DOUBLE) AS lon, TRY_CAST({trim_u('lat')} AS DOUBLE) AS lat,
    [upper({nonblank('iso2')}), upper({nonblank('iso3')})] AS codes FROM centroids),
good AS (SELECT * FROM c WHERE isfinite(lon) AND isfinite(lat)),
per AS (SELECT seq, lon, lat, unnest(codes) AS code FROM good)
SELECT code, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY seq DESC) AS rn
                            FROM per WHERE code IS NOT NULL) WHERE rn = 1"""

AUTHOR_ROWS_SQL = """
SELECT product_id, CAST(generate_subscripts(authors, 1) AS INTEGER) AS position, unnest(authors) AS author
FROM products"""

FLAT_AUTHORS_SQL = """
SELECT product_id, position, author.full_name AS full_name, author.rank AS rank,
  author.pid.scheme AS pid_scheme, author.pid.value AS pid_value
FROM (""" + AUTHOR_ROWS_SQL + ")"

PREVIEW_SQL = """
SELECT product_id, product_type, main_title, publication_date FROM products
ORDER BY product_id, indexed_at LIMIT 10"""

DEDUPED_PRODUCTS_SQL = with_ctes(PRODUCTS_DEDUP_CTE) + f"""
SELECT product_id, {type_key()} AS product_type, publication_date, list_sort(list_distinct(org_ids)) AS org_ids,
  list_sort(list_distinct(source_ids)) AS source_ids, indexed_at FROM products_dedup"""

VALIDATED_PRODUCTS_SQL = f"""
SELECT product_id, reason IS NULL AS valid, reason FROM (
  SELECT product_id, CASE
    WHEN coalesce({type_key()} NOT IN ('publication', 'dataset', 'software', 'other'), true) THEN 'bad_type'
    WHEN len(source_ids) = 0 THEN 'no_source'
    WHEN row_number() OVER (PARTITION BY product_id ORDER BY indexed_at) > 1 THEN 'duplicate' END AS reason
  FROM products)"""

SOURCE_YEAR_COUNTS_SQL = with_ctes(PRODUCTS_DEDUP_CTE) + """
SELECT ds_id, year, count(*) AS n FROM (
  SELECT unnest(list_distinct(source_ids)) AS ds_id, CAST(year(publication_date) AS INTEGER) AS year
  FROM products_dedup) WHERE ds_id IS NOT NULL GROUP BY ds_id, year"""

OPEN_SHARE_SQL = with_ctes(PRODUCTS_DEDUP_CTE) + """
SELECT org_id, count(*) AS n_products, CAST(count_if(is_open) AS BIGINT) AS n_open,
  CAST(count_if(is_open) AS DOUBLE) / count(*) AS open_share FROM (
  SELECT unnest(list_distinct(org_ids)) AS org_id, coalesce(best_access_right.label = 'OPEN', false) AS is_open
  FROM products_dedup) WHERE org_id IS NOT NULL GROUP BY org_id"""

COUNTRY_PAIRS_SQL = with_ctes(PRODUCTS_DEDUP_CTE) + f""",
codes AS (SELECT product_id, list_distinct([upper({trim_u('c.code')}) FOR c IN countries]) AS cs FROM products_dedup),
one AS (SELECT product_id, unnest(cs) AS code FROM codes)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n
FROM one a JOIN one b ON a.product_id = b.product_id AND a.code < b.code
GROUP BY 1, 2"""

TOP_AUTHORS_SQL = f"""
WITH a AS (
  SELECT DISTINCT product_id, au.pid.scheme AS scheme, au.pid.value AS value FROM (
    SELECT product_id, unnest(authors) AS au FROM products)
  WHERE au.pid IS NOT NULL AND {trim_u('au.pid.value')} <> ''),
k AS (SELECT scheme, value, count(*) AS n FROM a GROUP BY scheme, value)
SELECT scheme, value, n, CAST(row_number() OVER (ORDER BY n DESC, scheme NULLS FIRST, value) AS INTEGER) AS rank
FROM k ORDER BY n DESC, scheme NULLS FIRST, value LIMIT 100"""

FUNDER_ORG_PROJECTS_SQL = """
SELECT funder, org_id, count(DISTINCT project_id) AS n,
  count(DISTINCT CASE WHEN start_date <= DATE '2025-03-01'
                       AND (end_date IS NULL OR end_date >= DATE '2025-03-01') THEN project_id END) AS active_on
FROM (SELECT funder, project_id, start_date, end_date, unnest(list_distinct(org_ids)) AS org_id FROM projects)
WHERE org_id IS NOT NULL GROUP BY funder, org_id"""

AUTHOR_PID_COVERAGE_SQL = with_ctes(PRODUCTS_DEDUP_CTE) + f""",
per_product AS (
  SELECT unnest(list_distinct(source_ids)) AS ds_id,
    CASE WHEN authors IS NULL THEN 0 ELSE len(list_filter(authors, lambda a: a IS NOT NULL)) END AS n_authors,
    CASE WHEN authors IS NULL THEN 0 ELSE len(list_filter(authors,
      lambda a: coalesce(a.pid IS NOT NULL AND {trim_u('a.pid.value')} <> '', false))) END AS n_with_pid
  FROM products_dedup)
SELECT ds_id, count(*) AS n_products, CAST(sum(n_authors) AS BIGINT) AS n_authors,
  CAST(sum(n_with_pid) AS BIGINT) AS n_with_pid,
  CASE WHEN sum(n_authors) > 0 THEN sum(n_with_pid) / sum(n_authors) END AS pid_share
FROM per_product WHERE ds_id IS NOT NULL GROUP BY ds_id"""

ORG_COUNTRY_MIX_SQL = with_ctes(PRODUCTS_DEDUP_CTE) + f""",
per_product AS (
  SELECT list_filter(list_distinct(org_ids), lambda o: o IS NOT NULL) AS orgs,
    coalesce(list_distinct(list_filter([upper({trim_u('c.code')}) FOR c IN countries], lambda x: x IS NOT NULL)),
             []) AS codes
  FROM products_dedup),
totals AS (SELECT org_id, count(*) AS org_products FROM (SELECT unnest(orgs) AS org_id FROM per_product)
           GROUP BY org_id),
pairs AS (
  SELECT org_id, country_code, count(*) AS n_products FROM (
    SELECT org_id, unnest(codes) AS country_code FROM (SELECT unnest(orgs) AS org_id, codes FROM per_product))
  GROUP BY 1, 2)
SELECT p.org_id, p.country_code, p.n_products, p.n_products / t.org_products AS share
FROM pairs p JOIN totals t USING (org_id)"""

FUNDED_PRODUCTS_CTE = """funded AS (
  SELECT DISTINCT l.project_id, p.product_id, p.product_type, p.publication_date, p.best_access_right.label AS access
  FROM product_projects l JOIN products p ON l.product_id = p.product_id)"""

PROJECT_OUTPUTS_SQL = with_ctes(FUNDED_PRODUCTS_CTE) + f"""
SELECT j.project_id, count(f.product_id) AS totals,
  {', '.join(f"count(*) FILTER (WHERE lower({trim_u('f.product_type')}) = '{kind}') AS {name}" for name, kind in PRODUCT_TYPE_COUNTS)},
  min(f.publication_date) AS first_date, max(f.publication_date) AS last_date
FROM projects j LEFT JOIN funded f ON j.project_id = f.project_id GROUP BY j.project_id"""

FUNDER_OUTPUTS_SQL = with_ctes(FUNDED_PRODUCTS_CTE) + """
SELECT j.funder, CAST(year(f.publication_date) AS INTEGER) AS year, count(DISTINCT f.product_id) AS n_products,
  count(DISTINCT f.product_id) FILTER (WHERE f.access = 'OPEN') AS n_open,
  count(DISTINCT f.product_id) FILTER (WHERE f.access = 'OPEN') / count(DISTINCT f.product_id) AS open_share,
  count(DISTINCT f.project_id) AS n_projects
FROM funded f JOIN projects j ON f.project_id = j.project_id GROUP BY ALL"""

GROUP_OUTPUTS_SQL = with_ctes(CLEANED_CTE, RESOLVED_CTE, PRODUCTS_DEDUP_CTE) + f""",
named AS (
  SELECT product_id, CAST(year(publication_date) AS INTEGER) AS year, {type_key()} AS _type, best_access_right.label AS access, unnest(org_ids) AS org_id
  FROM products_dedup),
counted AS (
  SELECT DISTINCT product_id, year, _type, access, unnest(['group', 'all']) AS scope, unnest([org_group, NULL]) AS org_group
  FROM named JOIN resolved USING (org_id) WHERE {trim_u('org_id')} <> '')
SELECT scope, org_group, year, count(*) AS totals, {type_counts()}, count(*) FILTER (WHERE access = 'OPEN') AS n_open FROM counted GROUP BY ALL"""
