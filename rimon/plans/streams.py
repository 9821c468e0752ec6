"""Streaming jobs run to completion over a table folder (one available-now run)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rimon.session import fresh_dir
from rimon.sources.sinks import is_dir
from rimon.sources.tables import read_table, table_path
from rimon.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a file stream: its part files when it is a folder, else its single file."""
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return jobs.stream_files(spark, path, "*.parquet", schema)
    return jobs.stream_files(spark, data_dir, f"{name}.parquet", schema)


def stream_daily_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source daily counts of newly indexed products, maintained by a stream."""
    root = fresh_dir(spark, "stream_daily_source_counts")
    q = jobs.start_daily_source_counts(_stream(spark, data_dir, "products"),
                                       os.path.join(root, "table"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return jobs.read_daily_source_counts(spark, os.path.join(root, "table"))


def stream_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history maintained from the snapshot log read as a stream."""
    root = fresh_dir(spark, "stream_history_append")
    for q in jobs.start_history_append(_stream(spark, data_dir, "snapshot_log"), os.path.join(root, "table"),
                                       os.path.join(root, "quarantine"), os.path.join(root, "checkpoint")):
        q.awaitTermination()
    return jobs.read_history(spark, os.path.join(root, "table"))


def stream_endpoint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outcome per request URL, maintained from captured replies read as a stream."""
    root = fresh_dir(spark, "stream_endpoint_status")
    q = jobs.start_endpoint_status(_stream(spark, data_dir, "oai_responses"), os.path.join(root, "table"),
                                   os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return jobs.read_endpoint_status(spark, os.path.join(root, "table"))


def snapshot_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's per-source snapshot, kept from the daily product events instead of a full rescan."""
    from rimon.plans.stages import Stages
    root = fresh_dir(spark, "snapshot_counts_incremental")
    table = os.path.join(root, "table")
    q = jobs.start_daily_source_counts(_stream(spark, data_dir, "products"), table, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    s = Stages(spark, data_dir)
    return jobs.snapshot_counts_from_events(spark, table, s.links, s.as_of)
