"""Writers: versioned stage tables, dated snapshot partitions, JSON Lines and warehouse tables.

No writer deletes anything.  A stage is a folder of versions: every write
goes to a new ``v=<time>-<id>`` folder below the stage path, and readers take
the newest complete version, so a rerun never removes an earlier output and
readers never see a half-written one.  Dated tables only ever gain
partitions for dates they do not hold yet.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimon.operators.tables import require_columns

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its success marker exists)."""
    return path_exists(spark, os.path.join(path, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker of a folder that several writes have filled."""
    fs, marker = _fs(spark, os.path.join(path, SUCCESS_MARKER))
    fs.create(marker, True).close()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def new_version(path: str, tag: str = "") -> str:
    """A fresh version folder below a stage path; names sort by creation time and end with ``tag``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(path, f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}{tag and '-' + tag}")


def latest_version(spark: SparkSession, path: str, tag: str = "") -> str | None:
    """The newest complete version folder of a stage, with ``tag`` if given, or None (a metadata listing only)."""
    for name in sorted(child_dirs(spark, path), reverse=True):
        if (name.startswith(VERSION_PREFIX) and name.endswith(tag and f"-{tag}")
                and is_complete(spark, os.path.join(path, name))):
            return os.path.join(path, name)
    return None


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a stage written by :func:`materialize`."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(latest)


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str, reuse: bool = False,
                partition_by: Sequence[str] = (), required: Sequence[str] = (), tag: str = "") -> DataFrame:
    """Write a stage result as a new Parquet version below ``path`` and return it read back.

    With ``reuse`` the newest complete version with the same ``tag`` is read instead of rebuilt.
    A rerun after a failure writes another version; the incomplete one is
    never read and nothing is deleted.
    """
    if reuse:
        latest = latest_version(spark, path, tag)
        if latest is not None:
            return spark.read.parquet(latest)
    df = require_columns(build(), required)
    target = new_version(path, tag)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def _finished_appends(spark: SparkSession, path: str) -> list[str]:
    """Version folders of a dated table whose write has finished, oldest first."""
    folders = [os.path.join(path, name) for name in sorted(child_dirs(spark, path)) if name.startswith(VERSION_PREFIX)]
    return [folder for folder in folders if is_complete(spark, folder)]


def append_dates(df: DataFrame, path: str, date_column: str = "snapshot_date") -> list[str]:
    """Add the dates of ``df`` that the dated table below ``path`` doesn't hold yet; returns them.

    Each call writes one version folder, partitioned by date.  A date counts as
    held only if its folder's write has finished, so an append that was stopped is made
    up for by the next run.  Held dates are never rewritten, and an empty input
    writes nothing.  The dates are listed on the driver, one for each run day.
    """
    spark = df.sparkSession
    held = {name.split("=", 1)[1] for folder in _finished_appends(spark, path) for name in child_dirs(spark, folder)
            if name.startswith(f"{date_column}=")}
    dates = [r[0] for r in df.select(date_column).filter(F.col(date_column).isNotNull()).distinct().collect()]
    new = sorted(date for date in dates if str(date) not in held)
    if new:
        df.filter(F.col(date_column).isin(new)).write.partitionBy(date_column).parquet(new_version(path))
    return [str(date) for date in new]


def read_dates(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The dated table below ``path`` with the columns of ``schema``; empty if nothing was appended."""
    folders = _finished_appends(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def write_json_lines(df: DataFrame, column: str, path: str, context: dict | None = None) -> str:
    """Write one JSON document per row (JSON Lines) and, if given, the shared ``@context`` beside it.

    The output is a new version folder below ``path`` (returned), holding
    ``records`` and ``context``.
    """
    target = new_version(path)
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(os.path.join(target, "records"))
    if context is not None:
        spark = df.sparkSession
        ctx = spark.createDataFrame([(json.dumps({"@context": context}, ensure_ascii=False),)], "value string")
        ctx.coalesce(1).write.mode("errorifexists").text(os.path.join(target, "context"))
    # The version is complete once both parts are written.
    mark_complete(df.sparkSession, target)
    return target


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key occurs twice (one aggregation; only the first clash is fetched)."""
    clash = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"duplicate key {dict(clash[0].asDict())} in {list(keys)}")
