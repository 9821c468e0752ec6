"""Per-source snapshot history: cleaning, snapshots, appends and comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimon.functions.text import (PRODUCT_TYPES, blank_to_null, product_type_key, strip_text,
                                  to_count, to_iso_date, truncate_label, utc_date)
from rimon.operators.graph import source_types
from rimon.operators.registry import dedupe_by_id
from rimon.operators.tables import global_ordinal

COUNT_COLUMNS = ("totals", "publications", "research_data", "research_software", "other_products")
HISTORY_COLUMNS = ("ds_id", "snapshot_date", "ds_name", *COUNT_COLUMNS)
UNKNOWN = "Unknown"


def type_history(log: DataFrame) -> DataFrame:
    """Typed log rows: trimmed id, strict date, lenient counts; ``seq`` kept."""
    return log.select(
        strip_text("ds_id").alias("ds_id"),
        to_iso_date("date_retrieved").alias("snapshot_date"),
        blank_to_null("ds_name").alias("ds_name"),
        *[to_count(c).alias(c) for c in COUNT_COLUMNS],
        F.col("seq").cast("bigint").alias("seq"),
        F.col("date_retrieved"))


def collapse_history(typed: DataFrame) -> DataFrame:
    """One row per (source, date): the row with the smallest ``seq`` (map-side combined)."""
    payload = F.struct(*[F.col(c) for c in ("ds_name", *COUNT_COLUMNS, "seq")])
    best = typed.groupBy("ds_id", "snapshot_date").agg(F.min_by(payload, "seq").alias("v"))
    return best.select("ds_id", "snapshot_date", *[F.col("v")[c].alias(c) for c in ("ds_name", *COUNT_COLUMNS, "seq")])


def clean_history(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed history (one row per source and date) and the quarantine of unreadable dates.

    A run logged twice, and a source logged once per owning organisation, both
    collapse to the row with the smallest ``seq``.
    """
    typed = type_history(log)
    quarantine = typed.filter(F.col("snapshot_date").isNull()).select(
        "seq", "ds_id", "date_retrieved", F.lit("unreadable_date").alias("reason"))
    history = collapse_history(typed.filter(F.col("snapshot_date").isNotNull())).select(*HISTORY_COLUMNS)
    return history, quarantine


def latest_date(history: DataFrame):
    """Scalar subquery: the single greatest snapshot date over all sources."""
    return history.agg(F.max("snapshot_date")).scalar()


def latest_rows(history: DataFrame) -> DataFrame:
    """History rows at the global greatest date (a partition filter on a date-partitioned table)."""
    return history.filter(F.col("snapshot_date") == latest_date(history))


def snapshot_counts(links: DataFrame, products: DataFrame, as_of: dt.date,
                    deduplicated: bool = False) -> DataFrame:
    """Today's per-source counts: one row per distinct linked source.

    Products indexed before the end of ``as_of`` (UTC) are deduplicated on id
    (unless ``deduplicated`` says they already are) and counted per distinct
    source id, overall and per type; the grouping is combined map-side, then
    joined to the (much smaller) source list.
    """
    end = F.timestamp_seconds(F.lit(((as_of - dt.date(1970, 1, 1)).days + 1) * 86_400))
    indexed = products.filter(F.col("indexed_at") < end)
    base = indexed if deduplicated else dedupe_by_id(indexed, "product_type", "source_ids")
    pairs = base.select(F.explode(F.array_distinct("source_ids")).alias("ds_id"),
                        product_type_key("product_type").alias("_type"))
    return snapshot_from_pairs(links, pairs, as_of)


def snapshot_from_pairs(links: DataFrame, pairs: DataFrame, as_of: dt.date) -> DataFrame:
    """The snapshot rows from one ``(ds_id, _type)`` row per (source, distinct product).

    Every distinct linked source gets a row; sources without products count 0.
    """
    counts = pairs.groupBy("ds_id").agg(
        F.count(F.lit(1)).alias("totals"),
        *[F.count_if(F.col("_type") == t).alias(name) for name, t in PRODUCT_TYPES])
    sources = links.groupBy("ds_id").agg(F.min("ds_name").alias("ds_name"))
    j = sources.join(counts, "ds_id", "left")
    return j.select("ds_id", "ds_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
                    F.lit(as_of).cast("date").alias("snapshot_date"))


def backfill_dates(snapshot: DataFrame, as_of: dt.date, column: str = "snapshot_date") -> DataFrame:
    """Set a missing snapshot date to the run date ``as_of``; applied before keys are checked."""
    return snapshot.withColumn(column, F.coalesce(F.col(column), F.lit(as_of).cast("date")))


def undated_rows(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Log rows without any date, as if logged on ``as_of``: one for each source, the one with the smallest ``seq``."""
    blank = F.coalesce(strip_text("date_retrieved") == "", F.lit(True))
    return collapse_history(backfill_dates(type_history(log).filter(blank), as_of)).select(*HISTORY_COLUMNS)


def missing_days(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``(ds_id, snapshot_date)`` for each day of the range, from the source's first date on, that the history lacks."""
    first = F.greatest(F.min("snapshot_date"), F.lit(first_day))
    sources = history.groupBy("ds_id").agg(first.alias("first")).filter(F.col("first") <= F.lit(last_day))
    days = sources.select("ds_id", F.explode(F.sequence("first", F.lit(last_day))).alias("snapshot_date"))
    return days.join(history, ["ds_id", "snapshot_date"], "left_anti")


def recount_days(days: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of ``days`` (``ds_id``, ``snapshot_date``) with the source's counts of products at the end of that day.

    Products are added up by source and day of indexing, whatever the number of days that are asked for,
    and a running sum over these days gives the counts.
    """
    added = (dedupe_by_id(products, "product_type", "source_ids", "indexed_at")
                 .select(F.explode(F.array_distinct("source_ids")).alias("ds_id"), utc_date("indexed_at").alias("snapshot_date"),
                         product_type_key("product_type").alias("_type"))
                 .groupBy("ds_id", "snapshot_date")
                 .agg(F.count(F.lit(1)).alias("totals"), *(F.count_if(F.col("_type") == kind).alias(name) for name, kind in PRODUCT_TYPES)))
    none = [F.lit(0).cast("bigint").alias(name) for name in COUNT_COLUMNS]
    events = added.select("ds_id", "snapshot_date", *COUNT_COLUMNS, F.lit(False).alias("asked")).union(
        days.select("ds_id", "snapshot_date", *none, F.lit(True)))
    # At most two rows for each day of a source.
    until = Window.partitionBy("ds_id").orderBy("snapshot_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.select("ds_id", "snapshot_date", *(F.sum(name).over(until).alias(name) for name in COUNT_COLUMNS), "asked")
                  .filter("asked").drop("asked"))


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History plus the batch rows of dates not yet recorded.

    The guard is per date: a date already present adds nothing, even new
    sources, so applying the same batch twice equals applying it once.  The
    recorded dates are a small table (one row per run day).
    """
    dates = history.select("snapshot_date").distinct()
    new = batch.join(dates, "snapshot_date", "left_anti")
    return history.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Sources at the latest date ranked by total; zero or missing totals are reported unranked."""
    rows = latest_rows(history).select(
        "ds_id", "ds_name", truncate_label(F.coalesce("ds_name", "ds_id")).alias("label"),
        "totals", "snapshot_date", F.coalesce(F.col("totals") > 0, F.lit(False)).alias("active"))
    active = global_ordinal(rows.filter("active"), [F.col("totals").desc(), F.col("ds_id").asc()], "rank")
    inactive = rows.filter(~F.col("active")).withColumn("rank", F.lit(None).cast("bigint"))
    return active.unionByName(inactive).withColumn("rank", F.col("rank").cast("int"))


def compare_snapshots(history: DataFrame, links: DataFrame) -> DataFrame:
    """Each source's total at the latest date L beside the greatest earlier date P.

    Sources present at either date appear; absent totals are 0, the name comes
    from L (else ``Unknown``), the type from the links.  Fewer than two dates
    give no rows.  ``zero_latest`` marks the zero report.
    """
    last = latest_date(history)
    prev = history.filter(F.col("snapshot_date") < last).agg(F.max("snapshot_date")).scalar()
    cur = history.filter(F.col("snapshot_date") == last).select(
        "ds_id", F.col("ds_name").alias("l_name"), F.col("totals").alias("l_total"))
    old = history.filter(F.col("snapshot_date") == prev).select("ds_id", F.col("totals").alias("p_total"))
    j = cur.join(old, "ds_id", "full").join(source_types(links).select("ds_id", "ds_type"), "ds_id", "left")
    latest_total = F.coalesce("l_total", F.lit(0)).cast("bigint")
    return (j.filter(prev.isNotNull())
             .select("ds_id", F.coalesce("l_name", F.lit(UNKNOWN)).alias("ds_name"),
                     F.coalesce("ds_type", F.lit(UNKNOWN)).alias("ds_type"),
                     latest_total.alias("latest_total"),
                     F.coalesce("p_total", F.lit(0)).cast("bigint").alias("previous_total"),
                     last.alias("latest_date"), prev.alias("previous_date"),
                     (latest_total <= 0).alias("zero_latest")))


def org_source_totals(links: DataFrame, history: DataFrame) -> DataFrame:
    """Per organisation id: the summed latest totals of its distinct linked sources."""
    latest = latest_rows(history).select("ds_id", "totals")
    per_link = links.select("org_id", "ds_id").distinct().join(latest, "ds_id", "left")
    return per_link.groupBy("org_id").agg(
        F.sum(F.coalesce("totals", F.lit(0))).cast("bigint").alias("source_total"),
        F.count(F.lit(1)).alias("n_linked"))


def reconcile_org_totals(enriched: DataFrame, links: DataFrame, history: DataFrame) -> DataFrame:
    """Each organisation's affiliated total beside the summed latest totals of its own sources.

    A source shared by several organisations adds its full total to each.
    """
    per_org = org_source_totals(links, history).withColumnRenamed("org_id", "_oid")
    j = enriched.join(per_org, enriched["org_id"] == per_org["_oid"], "left")
    return j.select("seq", "org_name", "org_id",
                    F.coalesce("totals", F.lit(0)).cast("bigint").alias("org_total"),
                    F.coalesce("source_total", F.lit(0)).cast("bigint").alias("source_total"),
                    F.coalesce("n_linked", F.lit(0)).cast("bigint").alias("n_linked"))


def org_source_breakdown(enriched: DataFrame, links: DataFrame, history: DataFrame) -> DataFrame:
    """Two-level report: each organisation by total, followed by its sources by latest total."""
    orgs = enriched.filter(F.col("org_id").isNotNull()).select(
        "seq", "org_id", "org_name", F.coalesce("totals", F.lit(0)).cast("bigint").alias("org_total"))
    latest = latest_rows(history).select("ds_id", F.col("totals").alias("ds_total"))
    srcs = (links.select(F.col("org_id").alias("_oid"), "ds_id", "ds_name")
                 .join(latest, "ds_id", "left"))
    level0 = orgs.select("seq", "org_total", F.lit(0).alias("level"), F.lit(None).cast("string").alias("ds_id"),
                         F.col("org_name").alias("label"), F.col("org_total").alias("total"))
    level1 = orgs.join(srcs, orgs["org_id"] == srcs["_oid"], "inner").select(
        "seq", "org_total", F.lit(1).alias("level"), "ds_id",
        F.concat(F.lit("    ↳ "), F.coalesce("ds_name", "ds_id")).alias("label"),
        F.coalesce("ds_total", F.lit(0)).cast("bigint").alias("total"))
    both = level0.unionByName(level1)
    order = [F.col("org_total").desc(), F.col("seq").asc(), F.col("level").asc(),
             F.col("total").desc(), F.col("ds_id").asc()]
    ranked = global_ordinal(both, order, "position")
    return ranked.select("position", F.col("level").cast("int").alias("level"), "seq", "ds_id", "label",
                         "total", (F.col("total") == 0).alias("zero"))


def attach_type(history: DataFrame, links: DataFrame) -> DataFrame:
    """History rows with the source type from the links (smallest non-NULL), filled per row."""
    types = source_types(links).select("ds_id", F.col("ds_type").alias("_link_type"))
    base = history if "ds_type" in history.columns else history.withColumn("ds_type", F.lit(None).cast("string"))
    j = base.join(types, "ds_id", "left")
    return j.withColumn("ds_type", F.coalesce("ds_type", "_link_type")).drop("_link_type")


def history_gaps(history: DataFrame) -> DataFrame:
    """(source, run date) pairs after the source's first date on which it has no row.

    The run dates (one per run day, a bounded list) come from a scalar
    subquery; each source's own dates are gathered per source (at most one per
    run), so no join is needed.
    """
    runs = history.agg(F.array_sort(F.collect_set("snapshot_date"))).scalar()
    per_src = history.groupBy("ds_id").agg(F.min("snapshot_date").alias("first_seen"),
                                           F.collect_set("snapshot_date").alias("seen"))
    missing = per_src.select("ds_id", F.explode(F.array_except(runs, F.col("seen"))).alias("missing_date"),
                             "first_seen")
    return missing.filter(F.col("missing_date") > F.col("first_seen"))


def source_growth(history: DataFrame) -> DataFrame:
    """Change in total since each source's previous recorded snapshot (window per source)."""
    w = Window.partitionBy("ds_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_total = F.lag("totals").over(w)
    return history.select("ds_id", "snapshot_date", "totals", prev_date.alias("prev_date"),
                          (F.col("totals") - prev_total).alias("delta"),
                          F.datediff("snapshot_date", prev_date).alias("days"))


def snapshot_drift(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Latest logged total beside the total counted now from products."""
    logged = latest_rows(history).select("ds_id", F.col("totals").alias("logged"))
    counted = counts.select("ds_id", F.col("totals").alias("counted"))
    j = logged.join(counted, "ds_id", "full")
    return j.select("ds_id", "logged", "counted", (F.col("counted") - F.col("logged")).alias("diff"))


def source_type_trend(history: DataFrame, links: DataFrame) -> DataFrame:
    """Per source type and snapshot date: sources logged and their summed counts.

    A source's type is its smallest non-NULL type among the links, else
    ``Unknown``.  History holds one row per source and date, and the type
    table one row per source, so the join cannot fan out; the grouping is
    combined map-side.
    """
    typed = history.join(source_types(links).select("ds_id", "ds_type"), "ds_id", "left")
    return typed.groupBy(F.coalesce("ds_type", F.lit(UNKNOWN)).alias("ds_type"), "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_sources"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in COUNT_COLUMNS])
