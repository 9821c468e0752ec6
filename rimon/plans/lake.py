"""Jobs over the lake catalog and over workbook folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rimon.sources import lake
from rimon.sources.workbooks import read_workbooks


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the folder's tables as the lake, then list every lake table with its schema and size."""
    lake.register_lake(spark, data_dir)
    return lake.catalog_inventory(spark, only=list(lake.LAKE_LAYOUT))


def ingest_workbooks(spark: SparkSession, folder: str, columns: Sequence[str], sheet: str | None = None) -> DataFrame:
    """Rows of one sheet of every workbook in ``folder``, with file name and row number."""
    return read_workbooks(spark, folder, columns, sheet)
