"""Delimited text sheets read as all-text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a header-first delimited sheet with every column as text.

    Empty cells become ``""`` rather than NULL, and missing-looking words such
    as ``NA`` stay text.  Fields may be double-quoted, with doubled quotes
    inside and separators or line breaks in the value.  A missing path fails.
    """
    df = (spark.read
          .option("header", True)
          .option("sep", sep)
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", True)
          .option("inferSchema", False)
          .option("mode", "FAILFAST")
          .csv(path))
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``df`` as one header-first delimited sheet per partition, NULL as an empty cell.

    ``path`` must not exist yet; nothing is overwritten.

    Padding is kept: the CSV writer would otherwise trim it, and padded codes
    and names are part of what a sheet carries.
    """
    (df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
       .write.mode("errorifexists")
       .option("header", True).option("sep", sep)
       .option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
