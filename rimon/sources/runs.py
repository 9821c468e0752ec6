"""Runs of several stages that can be continued after a stop and are published as a whole.

A run is a folder below ``<root>/runs`` that holds every stage's table.  Its success
marker is written last, so readers see the tables of one finished run together, never
some of the next one.  A run that stopped keeps the stages that it finished.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rimon.sources.sinks import child_dirs, is_complete, latest_version, mark_complete, materialize, new_version, read_stage


class Run:
    """The run of ``tag`` below ``root`` that was left unfinished, or else a new one."""

    def __init__(self, spark: SparkSession, root: str, tag: str) -> None:
        self.spark, runs = spark, os.path.join(root, "runs")
        last = max((name for name in child_dirs(spark, runs) if name.endswith(f"-{tag}")), default=None)
        resumed = last is not None and not is_complete(spark, os.path.join(runs, last))
        self.folder = os.path.join(runs, last) if resumed else new_version(runs, tag)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's table, written unless this run has finished it before."""
        return materialize(self.spark, build, os.path.join(self.folder, name), reuse=True)

    def finish(self) -> None:
        """Publish the run's tables."""
        mark_complete(self.spark, self.folder)


def read_published(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """A stage's table as the last finished run below ``root`` left it."""
    run = latest_version(spark, os.path.join(root, "runs"))
    if run is None:
        raise FileNotFoundError(f"no finished run below {root}")
    return read_stage(spark, os.path.join(run, stage))
