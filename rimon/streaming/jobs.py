"""Streaming jobs over the products, snapshot log and captured endpoint replies."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from rimon.operators.endpoints import endpoint_status
from rimon.functions.text import product_type_key, utc_date
from rimon.operators.history import COUNT_COLUMNS, snapshot_from_pairs, type_history
from rimon.operators.tables import keep_first
from rimon.sources.sinks import child_dirs, is_complete

STREAM_HISTORY_COLUMNS = ("ds_id", "snapshot_date", *COUNT_COLUMNS)
HISTORY_KEYS = ["ds_id", "snapshot_date"]
HISTORY_SCHEMA = (("ds_id", StringType()), ("snapshot_date", DateType()),
                  *[(c, LongType()) for c in COUNT_COLUMNS], ("seq", LongType()))


def stream_files(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, sink: str, checkpoint: str, name: str, partition_by: Sequence[str] = (),
         once: bool = True):
    writer = (df.writeStream.format("parquet").outputMode("append")
                .option("path", sink).option("checkpointLocation", checkpoint).queryName(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _complete_attempts(spark: SparkSession, sink: str) -> list[tuple[int, str]]:
    """``(batch id, folder)`` of every finished batch attempt in an upsert table (a metadata listing)."""
    found = []
    for name in child_dirs(spark, sink):
        if not name.startswith("batch_id="):
            continue
        for attempt in child_dirs(spark, os.path.join(sink, name)):
            folder = os.path.join(sink, name, attempt)
            if is_complete(spark, folder):
                found.append((int(name.split("=", 1)[1]), folder))
    return sorted(found)


def _read_attempts(spark: SparkSession, sink: str, folders: Sequence[str]) -> DataFrame:
    return spark.read.option("basePath", sink).parquet(*folders).drop("batch_id", "attempt")


def start_keyed_upsert(df: DataFrame, keys: Sequence[str], order: str, smallest: bool, sink: str,
                       checkpoint: str, name: str, once: bool = True, partition_key: str | None = None):
    """Stream ``df`` into a table that keeps, per key, the best row by ``order``.

    Each micro-batch is first reduced to its best row per key by a map-side
    combined aggregation, so a key holding a large share of a batch is never
    gathered in one task.  Rows whose key already holds an equal or better
    row from an earlier batch are dropped (an anti-join on the keys over the
    stored key and order columns), and the rest are appended as a new attempt
    folder of the batch.  A batch replayed after a restart is skipped when an
    attempt of it already finished, so every batch lands once; nothing is
    deleted, and an unfinished attempt is never read.

    ``partition_key`` (one of ``keys``, of low cardinality per batch, such as
    a date) partitions the stored attempts, and a batch then reads only the
    stored partitions of the values it carries, so the check does not grow
    with the whole table.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _complete_attempts(spark, sink)
        if any(b == batch_id for b, _ in done):
            return
        best = keep_first(batch, keys, order, descending=not smallest)
        earlier = [folder for b, folder in done if b < batch_id]
        if earlier:
            stored = _read_attempts(spark, sink, earlier)
            if partition_key is not None:
                # The batch's own values of the partition key: a handful, listed to prune the scan.
                values = [r[0] for r in best.select(partition_key).distinct().collect()]
                stored = stored.filter(F.col(partition_key).isin(values))
            stored = stored.select(*keys, order)
            prior = stored.groupBy(*keys).agg((F.min if smallest else F.max)(order).alias("_prior"))
            better = (F.col(order) < F.col("_prior")) if smallest else (F.col(order) > F.col("_prior"))
            best = (best.join(prior, list(keys), "left")
                        .filter(F.col("_prior").isNull() | better).drop("_prior"))
        target = os.path.join(sink, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
        writer = best.write.mode("errorifexists")
        if partition_key is not None:
            writer = writer.partitionBy(partition_key)
        writer.parquet(target)

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_upserted(spark: SparkSession, sink: str, keys: Sequence[str], order: str, smallest: bool,
                  schema: StructType) -> DataFrame:
    """The current keyed table: the best stored row per key over all finished attempts."""
    folders = [folder for _, folder in _complete_attempts(spark, sink)]
    if not folders:
        return spark.createDataFrame([], schema)
    return keep_first(_read_attempts(spark, sink, folders), keys, order, descending=not smallest)


def start_daily_source_counts(products: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Stream products into per-(source, day) product events.

    Each product adds one ``(ds_id, day, product_id, product_type)`` event
    per distinct source for its UTC indexing day, appended to an exactly-once file sink
    partitioned by day.  The stream keeps no state: copies of a product are
    whole-row equal, so they fall on the same day and are counted once when
    the table is read.  No watermark, so late rows still land in their own
    day and nothing is dropped.
    """
    events = (products.select(F.explode(F.array_distinct("source_ids")).alias("ds_id"),
                              utc_date("indexed_at").alias("day"), "product_id",
                              product_type_key("product_type").alias("product_type"))
                      .filter(F.col("ds_id").isNotNull()))
    return _run(events, sink, checkpoint, "daily_source_counts", ["day"], once)


def read_daily_source_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-(source, day) counts of distinct newly indexed products.

    The distinct count is planned with a first shuffle on (source, day,
    product), so an aggregator source holding many products is spread over
    many tasks before the per-source counts are merged.
    """
    return (spark.read.parquet(sink).groupBy("ds_id", "day")
                 .agg(F.count_distinct("product_id").alias("n")).select("ds_id", "day", "n"))


def snapshot_counts_from_events(spark: SparkSession, sink: str, links: DataFrame, as_of: dt.date) -> DataFrame:
    """The day's per-source snapshot counts, from the daily event table instead of the products.

    Only the day partitions up to ``as_of`` are read, and only four narrow
    columns, so a daily snapshot no longer rescans the whole products table.
    Copies of a product share their day, source and type, so one distinct
    ``(ds_id, product_id, product_type)`` row per product and source remains;
    the result equals :func:`rimon.operators.history.snapshot_counts` over the
    products the stream has seen.
    """
    events = spark.read.parquet(sink).filter(F.col("day") <= F.lit(as_of).cast("date"))
    pairs = events.select("ds_id", "product_id", F.col("product_type").alias("_type")).distinct()
    return snapshot_from_pairs(links, pairs.select("ds_id", "_type"), as_of)


def start_history_append(log: DataFrame, sink: str, quarantine: str, checkpoint: str, once: bool = True):
    """Stream the snapshot log into typed history with a per-(source, date) upsert guard.

    Returns the two running queries: history rows (a key already stored with
    a smaller ``seq`` is not added again) and quarantined unreadable rows.
    """
    typed = type_history(log)
    valid = typed.filter(F.col("snapshot_date").isNotNull()).select(*STREAM_HISTORY_COLUMNS, "seq")
    bad = typed.filter(F.col("snapshot_date").isNull()).select(
        "seq", "ds_id", "date_retrieved", F.lit("unreadable_date").alias("reason"))
    q1 = start_keyed_upsert(valid, HISTORY_KEYS, "seq", True, sink, os.path.join(checkpoint, "history"),
                            "history_append", once, partition_key="snapshot_date")
    q2 = _run(bad, quarantine, os.path.join(checkpoint, "quarantine"), "history_quarantine", (), once)
    return q1, q2


def read_history(spark: SparkSession, sink: str) -> DataFrame:
    """Current history: per (source, date) the stored row with the smallest ``seq``."""
    schema = StructType([StructField(c, t, True) for c, t in HISTORY_SCHEMA])
    return read_upserted(spark, sink, HISTORY_KEYS, "seq", True, schema).select(*STREAM_HISTORY_COLUMNS)


def start_endpoint_status(responses: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Stream captured replies into per-request-URL outcomes, newest reply winning."""
    status = endpoint_status(responses).withColumn("_t", F.unix_micros("fetched_at"))
    return start_keyed_upsert(status, ["request_url"], "_t", False, sink, checkpoint, "endpoint_status", once)


def read_endpoint_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current status table: the outcome of each request URL's newest reply."""
    schema = StructType([StructField("request_url", StringType()), StructField("status", IntegerType()),
                         StructField("ok", BooleanType()), StructField("message", StringType()),
                         StructField("fetched_at", TimestampType()), StructField("_t", LongType())])
    return (read_upserted(spark, sink, ["request_url"], "_t", False, schema)
            .select("request_url", "status", "ok", "message", "fetched_at"))
