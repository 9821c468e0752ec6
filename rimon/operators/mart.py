"""Per-source reporting mart: audit outcome, latest counts and organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimon.functions.text import is_blank
from rimon.operators.endpoints import FLAG_COLUMNS
from rimon.operators.history import COUNT_COLUMNS, latest_date
from rimon.operators.tables import group_total, require_columns

MART_COLUMNS = ("org_id", "ds_id", "org_label", "org_name", "ds_name", "ds_type", "compatibility", "oai_status",
                "endpoint", "metadata_prefixes_detected", *COUNT_COLUMNS, "has_endpoint", "latest_snapshot_date",
                "org_source_total")
# Labels for missing values in the mart.
UNKNOWN_ORG = "Unknown organisation"
UNKNOWN_SOURCE = "Unknown datasource"
NOT_SPECIFIED = "Not specified"
UNKNOWN = "Unknown"


def build_source_mart(audit: DataFrame, history: DataFrame, enriched: DataFrame, links: DataFrame) -> DataFrame:
    """One row per audited link with latest counts, organisation name, defaults and totals.

    Counts come from the single greatest history date and stay NULL for a
    source absent there; an empty history fails the job.  ``org_source_total``
    sums the totals of all rows sharing an organisation label.  The audit
    flags are carried after the mart columns.
    """
    last = latest_date(history)
    latest = history.filter(F.col("snapshot_date") == last).select("ds_id", *COUNT_COLUMNS)
    names = enriched.groupBy(F.col("org_id").alias("_oid")).agg(F.min_by("org_name", "seq").alias("org_name"))
    j = (audit.join(links.select("org_id", "ds_id", "ds_name", "ds_type", "compatibility"), ["org_id", "ds_id"], "left")
              .join(latest, "ds_id", "left"))
    j = j.join(names, j["org_id"] == names["_oid"], "left")
    checked_date = F.coalesce(last, F.raise_error(F.lit("history is empty: no latest snapshot date")))
    mart = j.select(
        "org_id", "ds_id", F.coalesce("org_name", F.lit(UNKNOWN_ORG)).alias("org_label"), "org_name",
        F.coalesce("ds_name", F.lit(UNKNOWN_SOURCE)).alias("ds_name"),
        F.coalesce("ds_type", F.lit(UNKNOWN)).alias("ds_type"),
        F.coalesce("compatibility", F.lit(NOT_SPECIFIED)).alias("compatibility"),
        F.coalesce("oai_status", F.lit(UNKNOWN)).alias("oai_status"),
        "endpoint", "metadata_prefixes_detected", *COUNT_COLUMNS,
        (~is_blank("endpoint")).alias("has_endpoint"),
        checked_date.cast("date").alias("latest_snapshot_date"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FLAG_COLUMNS])
    out = group_total(mart, "org_label", "totals", "org_source_total")
    return require_columns(out.select(*MART_COLUMNS, *FLAG_COLUMNS), MART_COLUMNS)
