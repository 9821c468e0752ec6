"""Secret scan over content-addressed versions: text that was scanned before isn't scanned again.

A blob is a distinct text, named by its SHA-256.  The ledger says what each
rule set found in each blob.  A run scans the blobs that the ledger lacks under
the present rules, and a join then leads from findings to every path that holds
the blob.  All of it is built-in Spark functions.
"""

from __future__ import annotations

import hashlib
import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimon.sources.sinks import child_dirs, is_complete, new_version


class Rule(NamedTuple):
    """A kind of secret: its pattern and, if a group must be long enough, that group and length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which findings with the same start are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("service_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,})"),
)

FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def blob_id(text: str = "text") -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _found(rule: Rule, rank: int) -> Column:
    """Findings of one rule in ``text``, in code points.

    Spark returns matches without their positions, but splitting by the same
    pattern gives what lies between them, and the lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    pairs = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("judged"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + pair["gap"]
        end = begin + F.coalesce(pair["size"], F.lit(0))
        finding = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(pair["judged"] >= rule.least, F.concat(so_far["found"], F.array(finding)))
                        .otherwise(so_far["found"]).alias("found"))

    return F.when(F.col("text").rlike(rule.pattern), F.aggregate(pairs, start, step, lambda end: end["found"])) \
            .otherwise(F.array().cast(FINDINGS))


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows ``(blob_id, rules_version, findings)`` for blobs not yet scanned under ``rules``.

    ``versions`` needs ``text``.  Copies of a text are combined before the
    shuffle, so a text that fills a third of the rows is one row of each task.
    ``findings`` is ordered by start, then by the order of the rules, and is
    empty for clean blobs; null texts count as empty ones.
    """
    version = rules_version(rules)
    texts = versions.select(blob_id().alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = texts.groupBy("blob_id").agg(F.first("text").alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.filter(F.col("rules_version") == version).select("blob_id"), "blob_id", "left_anti")
    found = F.array_sort(F.concat(*(_found(rule, rank) for rank, rule in enumerate(rules))))
    return blobs.select("blob_id", F.lit(version).alias("rules_version"), found.alias("findings"))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """All finished entries of the ledger below ``folder``; None if there are none."""
    entries = [os.path.join(folder, name) for name in child_dirs(spark, folder)]
    finished = [entry for entry in entries if is_complete(spark, entry)]
    return spark.read.schema(f"blob_id binary, rules_version string, findings {FINDINGS}").parquet(*finished) if finished else None


def update_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger below ``folder`` lacks, add it there and return the whole ledger.

    Each run adds one entry, and one that was stopped counts for nothing.  Runs on the same
    ledger must follow each other.
    """
    spark = versions.sparkSession
    scan_new_blobs(versions, read_ledger(spark, folder), rules).write.parquet(new_version(folder))
    return read_ledger(spark, folder)


def locate_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns of ``versions`` and ``findings``, an empty array where the ledger has none.

    An input column named ``findings`` is replaced.  Every row stays, repeated
    ones too.
    """
    known = (ledger.filter((F.col("rules_version") == rules_version(rules)) & (F.size("findings") > 0))
                   .select(F.col("blob_id").alias("_blob_id"), F.col("findings").alias("_findings")))
    rows = versions.drop("findings")
    return (rows.withColumn("_blob", blob_id()).join(known, F.col("_blob") == F.col("_blob_id"), "left")
                .select(*[rows[c] for c in rows.columns],
                        F.coalesce("_findings", F.array().cast(FINDINGS)).alias("findings")))


def redacted(text: str = "text", findings: str = "findings", mark: str = "[REDACTED]") -> Column:
    """``text`` with each finding, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(so_far: Column, finding: Column) -> Column:
        gap = F.substring(F.col(text), so_far["at"] + 1, F.greatest(finding["start"] - so_far["at"], F.lit(0)))
        marked = F.when(finding["start"] >= so_far["at"], F.concat(so_far["out"], gap, F.lit(mark))).otherwise(so_far["out"])
        return F.struct(marked.alias("out"), F.greatest(so_far["at"], finding["end"]).alias("at"))

    rest = lambda end: F.concat(end["out"], F.substring(F.col(text), end["at"] + 1, F.length(text)))
    return F.when(F.size(findings) > 0, F.aggregate(findings, start, step, rest)).otherwise(F.col(text))
