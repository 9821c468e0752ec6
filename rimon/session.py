"""Session construction and shared storage locations."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


_LOCAL_ROOTS: dict[str, str] = {}
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
#: Jobs read a few narrow columns, so about this part of the input reaches a shuffle.
SHUFFLED_SHARE = 0.1


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of input on ``total_cores`` executor cores.

    A shuffle exchanges one block for each pair of a map and a reduce task, so for
    large inputs partitions grow along with their number: from 256 MB up to
    2 GB read by a scan task and 1 GB by a shuffle task.  There are at least two waves of
    shuffle tasks, and adaptive execution joins those that come out small.
    Pass the result as ``conf`` to :func:`build_session`.
    """
    growth = max(1.0, (input_bytes / 2 ** 40) ** 0.5)
    scan = int(TARGET_PARTITION_BYTES * min(8.0, growth))
    shuffle = int(TARGET_PARTITION_BYTES * min(4.0, growth))
    n = max(2 * total_cores, math.ceil(input_bytes * SHUFFLED_SHARE / shuffle))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(scan),
    }


def input_bytes(spark: SparkSession, data_dir: str) -> int:
    """Total size of the files below ``data_dir`` (one metadata call to the file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def build_session(app_name: str = "rimon", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    On a cluster pass ``master=None`` and let spark-submit decide; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    Uses ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without that setting gets a fresh private folder; a cluster session without
    it is refused, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="rimon-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`work_dir` for one run of one job."""
    return os.path.join(work_dir(spark), purpose, uuid.uuid4().hex)
