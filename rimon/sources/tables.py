"""Access to the Parquet input tables of one data folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "org_registry", "org_crosswalk", "graph_orgs", "source_pages", "products", "projects",
    "snapshot_log", "curated_sources", "oai_responses", "taxonomy_triples", "node_labels",
    "centroids", "listing_log", "probe_log", "product_projects",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; callers project and filter, and Catalyst prunes the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazily opened input tables of a folder holding ``<name>.parquet`` files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            df = read_table(self.spark, self.data_dir, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES
