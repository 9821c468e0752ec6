"""The four keyed reporting tables refreshed from the stage results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimon.functions.oai import FORMAT_ALIASES
from rimon.operators.history import COUNT_COLUMNS
from rimon.operators.tables import conform, drop_blank_keys, keep_first
from rimon.sources.sinks import assert_unique

FLAGS_BUT_DC = tuple(c for c in FORMAT_ALIASES if c != "detected_support_oai_dc")
# Table name -> (column DDL, key columns).
WAREHOUSE_TABLES = {
    "orgs": ("org_id string, name string, country string, type string", ("org_id",)),
    "datasources": ("ds_id string, org_id string, name string, type string, oai_endpoint string", ("ds_id",)),
    "snapshot": ("ds_id string, totals bigint, publications bigint, research_data bigint, "
                 "research_software bigint, other_products bigint, snapshot_date date", ("ds_id", "snapshot_date")),
    "endpoint_metrics": ("ds_id string, oai_status string, metadata_prefixes_detected string, "
                         "openaire_compatibility string, "
                         + ", ".join(f"{c} boolean" for c in FLAGS_BUT_DC) + ", has_endpoint boolean", ("ds_id",)),
}


def warehouse_orgs(enriched: DataFrame) -> DataFrame:
    """One row per organisation id (smallest ``seq``); blank ids dropped, kept ids untrimmed."""
    kept = keep_first(drop_blank_keys(enriched.select("org_id", "seq", "org_name"), "org_id"), "org_id", "seq")
    return kept.select("org_id", F.col("org_name").alias("name"), F.lit(None).cast("string").alias("country"),
                       F.lit(None).cast("string").alias("type"))


def warehouse_datasources(curated_links: DataFrame, links: DataFrame) -> DataFrame:
    """One row per source: the link with the smallest organisation id, with its curated endpoint."""
    j = curated_links.join(links.select("org_id", "ds_id", "ds_name", "ds_type"), ["org_id", "ds_id"], "left")
    kept = keep_first(drop_blank_keys(j.select("ds_id", "org_id", "ds_name", "ds_type", "endpoint"), "ds_id"),
                      "ds_id", "org_id")
    return kept.select("ds_id", "org_id", F.col("ds_name").alias("name"), F.col("ds_type").alias("type"),
                       F.col("endpoint").alias("oai_endpoint"))


def warehouse_snapshot(history: DataFrame) -> DataFrame:
    """History rows with a non-blank source id: the five counts and the date."""
    return drop_blank_keys(history, "ds_id").select("ds_id", *COUNT_COLUMNS, "snapshot_date")


def warehouse_endpoint_metrics(mart: DataFrame) -> DataFrame:
    """One row per source from the mart (smallest organisation id), with five format flags."""
    cols = ["ds_id", "org_id", "oai_status", "metadata_prefixes_detected", "compatibility", *FLAGS_BUT_DC,
            "has_endpoint"]
    kept = keep_first(drop_blank_keys(mart.select(*cols), "ds_id"), "ds_id", "org_id")
    return kept.select("ds_id", "oai_status", "metadata_prefixes_detected",
                       F.col("compatibility").alias("openaire_compatibility"), *FLAGS_BUT_DC, "has_endpoint")


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the four tables if absent (Parquet tables at ``location``)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, (ddl, _) in WAREHOUSE_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet")


def refresh_table(df: DataFrame, database: str, table: str, keys: Sequence[str] | None = None) -> None:
    """Replace all rows of a warehouse table in one load, after checking the key is unique."""
    spark = df.sparkSession
    target = spark.table(f"{database}.{table}")
    keys = keys or WAREHOUSE_TABLES[table][1]
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
    assert_unique(out, keys)
    out.write.insertInto(f"{database}.{table}", overwrite=True)


def warehouse_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the columns of a warehouse table; raises if one is missing."""
    columns = {field.name: field.dataType for field in StructType.fromDDL(WAREHOUSE_TABLES[table][0])}
    return conform(df, columns, required=columns)


def monitored_snapshot(snapshot: DataFrame, datasources: DataFrame, orgs: DataFrame, endpoint_metrics: DataFrame) -> DataFrame:
    """Every snapshot row's total with its source's name, organisation and endpoint status, NULL where a table lacks them."""
    sources = datasources.select("ds_id", F.col("name").alias("source_name"), "org_id")
    return (snapshot.join(sources, "ds_id", "left")
                    .join(orgs.select("org_id", F.col("name").alias("org_name")), "org_id", "left")
                    .join(endpoint_metrics.select("ds_id", "oai_status"), "ds_id", "left")
                    .select("ds_id", "snapshot_date", "totals", "source_name", "org_id", "org_name", "oai_status"))
