"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rimon.session import fresh_dir


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new Parquet folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and a plan
    that uses the table twice computes it once.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
