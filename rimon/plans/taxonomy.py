"""Taxonomy chains, nodes and JSON-LD records from the triple table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import goals, taxonomy as tax
from rimon.sources.tables import Tables


def _chains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tax.match_hierarchy(t.taxonomy_triples, t.node_labels)


def match_hierarchy(spark, data_dir):
    return _chains(spark, data_dir)


def taxonomy_nodes(spark, data_dir):
    return tax.taxonomy_nodes(_chains(spark, data_dir))


def taxonomy_jsonld(spark, data_dir):
    return tax.jsonld_records(tax.taxonomy_nodes(_chains(spark, data_dir)))


def tag_products_by_goal(spark, data_dir):
    """The goals and targets that each product's title is about."""
    t = Tables(spark, data_dir)
    return goals.tag_products(t.products, goals.label_terms(t.taxonomy_triples, t.node_labels))


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
HIERARCHY_CTE = """goals AS (
  SELECT DISTINCT subject AS goal FROM taxonomy_triples
  WHERE predicate LIKE '%/P31' AND object = 'https://kb.example/entity/Q900001'),
part_of AS (SELECT DISTINCT subject AS child, object AS parent FROM taxonomy_triples WHERE predicate LIKE '%/P361'),
en AS (SELECT uri, min(label) AS label FROM node_labels WHERE lang = 'en' GROUP BY uri),
codes AS (SELECT subject AS uri, min(object) AS code FROM taxonomy_triples WHERE predicate LIKE '%/P6845' GROUP BY uri),
chains AS (
  SELECT g.goal, gl.label AS goal_label, t.child AS target, tl.label AS target_label,
    i.child AS indicator, il.label AS indicator_label, c.code
  FROM goals g JOIN part_of t ON t.parent = g.goal JOIN part_of i ON i.parent = t.child
    LEFT JOIN en gl ON gl.uri = g.goal LEFT JOIN en tl ON tl.uri = t.child LEFT JOIN en il ON il.uri = i.child
    LEFT JOIN codes c ON c.uri = i.child)"""

HIERARCHY_SQL = "WITH " + HIERARCHY_CTE + "\nSELECT * FROM chains"

TAXONOMY_NODES_SQL = "WITH " + HIERARCHY_CTE + """
SELECT 'sdg:Goal' AS node_type, goal AS uri, min(goal_label) AS label, list_sort(list(DISTINCT target)) AS children,
  CAST(NULL AS VARCHAR) AS code FROM chains GROUP BY goal
UNION ALL
SELECT 'sdg:Target', target, min(target_label), list_sort(list(DISTINCT indicator)), NULL FROM chains GROUP BY target
UNION ALL
SELECT 'sdg:Indicator', indicator, min(indicator_label), CAST([] AS VARCHAR[]), min(NULLIF(code, ''))
FROM chains GROUP BY indicator"""
