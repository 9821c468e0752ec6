"""The input tables as a lake in Spark's catalog, and an inventory of that catalog.

A lake is a set of schemas (Spark databases) whose tables are external
Parquet tables over the files of one data folder.  Jobs can then address a
table by its qualified name, ``spark.table("graph.products")``, and the
inventory lists what the catalog holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimon.sources.sinks import path_exists
from rimon.sources.tables import table_path

# Schema of each input table in the lake.
LAKE_LAYOUT: Mapping[str, Sequence[str]] = {
    "registry": ("org_registry", "org_crosswalk", "curated_sources", "centroids"),
    "graph": ("graph_orgs", "source_pages", "products", "projects", "product_projects"),
    "monitoring": ("snapshot_log", "oai_responses", "listing_log", "probe_log"),
    "taxonomy": ("taxonomy_triples", "node_labels"),
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_lake(spark: SparkSession, data_dir: str,
                  layout: Mapping[str, Sequence[str]] = LAKE_LAYOUT) -> list[str]:
    """Create each schema if absent and point its tables at the folder's Parquet files.

    An external table already registered under the same qualified name is
    re-pointed: its catalog entry is dropped and created again, which never
    touches data files.  A managed table of that name is refused, since
    dropping it would delete its data.  Tables whose file is absent from the
    folder are skipped.  Returns the qualified names.
    """
    names = []
    for schema, tables in layout.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
        for table in tables:
            path = table_path(data_dir, table)
            if not path_exists(spark, path):
                continue
            qualified = f"{_quote(schema)}.{_quote(table)}"
            if spark.catalog.tableExists(f"{schema}.{table}"):
                kind = spark.catalog.getTable(f"{schema}.{table}").tableType
                if kind != "EXTERNAL":
                    raise ValueError(f"{schema}.{table} exists as a {kind.lower()} table; it is left untouched")
                spark.sql(f"DROP TABLE {qualified}")
            location = path.replace("'", "\\'")
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
            names.append(f"{schema}.{table}")
    return names


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A lake table by qualified name (``schema.table``), whole or projected.

    Nested fields may be named with dots (``best_access_right.label``); they
    keep their leaf name.  The projection reaches the Parquet scan, so only
    the named columns are read.
    """
    df = spark.table(name)
    return df if columns is None else df.select(*[F.col(c) for c in columns])


def catalog_inventory(spark: SparkSession, exclude: Sequence[str] = ("default",),
                      with_counts: bool = True, only: Sequence[str] | None = None) -> DataFrame:
    """Tables of every schema but the excluded ones, joined to their schema, sorted by both names.

    ``only`` names the schemas to look into, so that a lake in a large metastore lists no other's tables.

    Columns: ``schema_name``, ``table_name``, ``n_columns`` and, with
    ``with_counts``, ``n_rows``.  Temporary views belong to no schema and are
    left out.  The catalog calls are metadata-only; the row counts are one
    Spark job that scans every listed table without reading any column, so
    Parquet answers them from file footers.
    """
    schemas = (spark.sql("SHOW DATABASES").select(F.col("namespace").alias("schema_name"))
                    .filter(~F.col("schema_name").isin(list(exclude)) & (F.col("schema_name").isin(list(only)) if only is not None else F.lit(True))))
    listed = [spark.sql(f"SHOW TABLES IN {_quote(r.schema_name)}") for r in schemas.collect()]
    if not listed:
        columns = "schema_name string, table_name string, n_columns int"
        return spark.createDataFrame([], columns + (", n_rows bigint" if with_counts else ""))
    tables = listed[0]
    for more in listed[1:]:
        tables = tables.unionByName(more)
    tables = (tables.filter(~F.col("isTemporary"))
                    .select(F.col("namespace").alias("schema_name"), F.col("tableName").alias("table_name")))
    found = schemas.join(tables, "schema_name", "inner")
    shapes = []
    for r in found.collect():
        table = spark.table(f"{_quote(r.schema_name)}.{_quote(r.table_name)}")
        shape = table.agg(F.count(F.lit(1)).alias("n_rows")) if with_counts else spark.range(1)
        shapes.append(shape.select(F.lit(r.schema_name).alias("schema_name"),
                                   F.lit(r.table_name).alias("table_name"),
                                   F.lit(len(table.columns)).alias("n_columns"),
                                   *(["n_rows"] if with_counts else [])))
    if not shapes:
        return found.select("schema_name", "table_name", F.lit(None).cast("int").alias("n_columns"),
                            *([F.lit(None).cast("bigint").alias("n_rows")] if with_counts else []))
    out = shapes[0]
    for more in shapes[1:]:
        out = out.unionByName(more)
    return out.orderBy("schema_name", "table_name")
