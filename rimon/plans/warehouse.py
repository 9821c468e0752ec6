"""Contents of the four warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import warehouse as wh
from rimon.plans.endpoints import CLEANED_ENDPOINTS_CTE
from rimon.plans.sql_common import (CLEANED_CTE, ENRICHED_CTE, HISTORY_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE,
                                    RESOLVED_CTE, trim_u, with_ctes)
from rimon.plans.stages import Stages


def warehouse_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.warehouse_orgs(Stages(spark, data_dir).enriched)


def warehouse_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Stages(spark, data_dir)
    return wh.warehouse_datasources(s.curated_links, s.links)


def warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.warehouse_snapshot(Stages(spark, data_dir).history)


def warehouse_endpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.warehouse_endpoint_metrics(Stages(spark, data_dir).mart)


# Reference SQL (DuckDB) for the tables above, over the input tables as views.
WAREHOUSE_ORGS_SQL = with_ctes(CLEANED_CTE, RESOLVED_CTE, LINKS_CTE, PRODUCTS_DEDUP_CTE, ENRICHED_CTE) + f"""
SELECT org_id, org_name AS name, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS type FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY seq) AS rn FROM enriched
  WHERE coalesce({trim_u('org_id')}, '') <> '') WHERE rn = 1"""

WAREHOUSE_DATASOURCES_SQL = with_ctes(LINKS_CTE, CLEANED_ENDPOINTS_CTE) + f"""
SELECT ds_id, org_id, name, type, oai_endpoint FROM (
  SELECT c.ds_id, c.org_id, l.ds_name AS name, l.ds_type AS type, c.endpoint AS oai_endpoint,
    row_number() OVER (PARTITION BY c.ds_id ORDER BY c.org_id) AS rn
  FROM curated_links c LEFT JOIN links l ON c.org_id = l.org_id AND c.ds_id = l.ds_id
  WHERE coalesce({trim_u('c.ds_id')}, '') <> '') WHERE rn = 1"""

WAREHOUSE_SNAPSHOT_SQL = with_ctes(HISTORY_CTE) + f"""
SELECT ds_id, totals, publications, research_data, research_software, other_products, snapshot_date
FROM history WHERE coalesce({trim_u('ds_id')}, '') <> ''"""
