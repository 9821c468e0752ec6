"""Scholarly-graph extracts: source links parsed from stored listing pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimon.functions.text import strip_text, to_iso_date
from rimon.operators.registry import dedupe_by_id

# A stored listing reply of a graph search for an organisation's data sources, with a mark that is read only
# if nothing else follows the reply.
PAGE_SCHEMA = "array<struct<results:string, whole:boolean>>"
# Every field is read as text, so an element of another shape costs no more than that field.
SOURCE_SCHEMA = ("id string, officialName string, englishName string, type string, websiteUrl string, "
                 "openaireCompatibility string, lastIndexedDate string, lastIndexDate string, dateOfValidation string")
DRIFT_COLUMNS = ("ds_name", "ds_type", "compatibility")
LINK_COLUMNS = ("org_id", "ds_id", "ds_name", "ds_type", "website_url", "compatibility",
                "last_indexed_date", "validation_date")


def parse_source_pages(pages: DataFrame) -> DataFrame:
    """Pages with the JSON texts of their ``results`` and a ``parse_failed`` flag.

    A body fails unless all of it is one JSON object.  One without a list of results parses and lists nothing.
    """
    doc = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"whole":true}]')), PAGE_SCHEMA, {"allowSingleQuotes": "false"})
    parsed = pages.withColumn("doc", doc)
    whole = F.coalesce((F.size("doc") == 2) & F.col("doc")[0].isNotNull() & F.get("doc", F.lit(1))["whole"], F.lit(False))
    return parsed.select(*pages.columns, F.from_json(F.get("doc", F.lit(0))["results"], "array<string>").alias("results"),
                         (~whole).alias("parse_failed"))


def listed_sources(parsed: DataFrame, keys: tuple[str, ...] = ("org_id",)) -> DataFrame:
    """One row per ``keys`` and data source from parsed pages.

    Every ``results`` element with a non-blank id gives a row.  Name is the
    official name, else the English one; the index date falls back from
    ``lastIndexedDate`` to ``lastIndexDate``.  A source seen in several fetches keeps
    the latest fetch, then the lowest page, then the first element; the choice is an
    aggregation, combined map-side.
    """
    items = (parsed.filter(~F.col("parse_failed")).select(*keys, "page", "fetched_at", F.posexplode("results").alias("pos", "r"))
                   .withColumn("r", F.from_json("r", SOURCE_SCHEMA)))
    rows = items.select(
        *keys, "page", "fetched_at", "pos",
        strip_text("r.id").alias("ds_id"),
        F.coalesce(F.when(F.col("r.officialName") != "", F.col("r.officialName")),
                   F.when(F.col("r.englishName") != "", F.col("r.englishName"))).alias("ds_name"),
        F.get_json_object("r.type", "$.value").alias("ds_type"),
        F.col("r.websiteUrl").alias("website_url"),
        F.col("r.openaireCompatibility").alias("compatibility"),
        to_iso_date(F.coalesce(F.when(F.col("r.lastIndexedDate") != "", F.col("r.lastIndexedDate")),
                               F.col("r.lastIndexDate"))).alias("last_indexed_date"),
        to_iso_date("r.dateOfValidation").alias("validation_date"),
    ).filter(F.col("ds_id") != "")
    payload = F.struct(*[F.col(c) for c in LINK_COLUMNS[2:]])
    order = F.struct(F.col("fetched_at"), -F.col("page"), -F.col("pos"))
    best = rows.groupBy(*keys, "ds_id").agg(F.max_by(payload, order).alias("v"))
    return best.select(*keys, "ds_id", *[F.col("v")[c].alias(c) for c in LINK_COLUMNS[2:]])


def link_sources(pages: DataFrame) -> DataFrame:
    """One row per (organisation, data source) from stored listing pages."""
    return listed_sources(parse_source_pages(pages))


def listing_drift(log: DataFrame) -> DataFrame:
    """What changed in each organisation's listing from one crawl to the next that can be read.

    ``log`` has the columns of stored pages and ``run_date``.  A crawl without a readable page of an
    organisation says nothing about it, while an empty listing says that it has no sources.  A
    source that appeared or vanished gives one row, and one that stayed a row for each of its name, type
    and compatibility that differs.
    """
    parsed = parse_source_pages(log)
    keys = ("org_id", "run_date")
    # One row per organisation and crawl, so the window never holds more than an organisation's crawls.
    order = Window.partitionBy("org_id").orderBy("run_date")
    crawls = (parsed.filter(~F.col("parse_failed")).select(*keys).distinct()
                    .select(*keys, F.lag("run_date").over(order).alias("prev_run_date"), F.lead("run_date").over(order).alias("next_run_date")))
    sources = listed_sources(parsed, keys).join(crawls, list(keys))
    # A source stands in the comparison that its crawl ends and in the one that it begins.
    listed = F.struct(*DRIFT_COLUMNS)
    ends = sources.select("org_id", "ds_id", "run_date", "prev_run_date", listed.alias("new"), F.lit(None).alias("old"))
    begins = sources.select("org_id", "ds_id", F.col("next_run_date").alias("run_date"), F.col("run_date").alias("prev_run_date"),
                            F.lit(None).alias("new"), listed.alias("old"))
    both = (ends.union(begins).filter("run_date is not null and prev_run_date is not null")
                .groupBy("org_id", "ds_id", "run_date", "prev_run_date").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    change = lambda name, old, new: F.struct(F.lit(name).alias("change"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    null = F.lit(None)
    differing = F.filter(F.array(*(change(c, F.col("old")[c], F.col("new")[c]) for c in DRIFT_COLUMNS)),
                         lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    changes = (F.when(F.col("old").isNull(), F.array(change("appeared", null, null)))
                .when(F.col("new").isNull(), F.array(change("vanished", null, null))).otherwise(differing))
    return both.select("org_id", "ds_id", "run_date", "prev_run_date", F.inline(changes)).select(
        "org_id", "ds_id", "run_date", "change", "prev_run_date", "old_value", "new_value")


def source_versions(log: DataFrame) -> DataFrame:
    """``(ds_id, valid_from, valid_to)`` with the name, type and compatibility that a source had between these days.

    ``log`` has the columns of stored pages and ``run_date``.  A crawl that doesn't list a source says nothing
    about it.  Where organisations disagree in a crawl, the smallest ``org_id`` decides.  ``valid_to`` is
    the day on which the next version begins, and NULL for the last one.
    """
    listed = listed_sources(parse_source_pages(log), ("org_id", "run_date"))
    states = listed.groupBy("ds_id", "run_date").agg(F.min_by(F.struct(*DRIFT_COLUMNS), "org_id").alias("state"))
    # One row per source and crawl, so the window never holds more than a source's crawls.
    order = Window.partitionBy("ds_id").orderBy("run_date")
    changed = states.withColumn("before", F.lag("state").over(order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("ds_id", F.col("run_date").alias("valid_from"), F.lead("run_date").over(order).alias("valid_to"), "state.*")


def count_failed_pages(pages: DataFrame) -> DataFrame:
    """One row: the number of stored pages whose body does not parse."""
    return parse_source_pages(pages).agg(F.count_if("parse_failed").alias("failed_pages"))


def source_types(links: DataFrame) -> DataFrame:
    """Per source id: the smallest non-NULL type and name among its links."""
    return links.groupBy("ds_id").agg(F.min("ds_type").alias("ds_type"), F.min("ds_name").alias("ds_name"))


def shared_sources(links: DataFrame, products: DataFrame) -> DataFrame:
    """Sources linked to two or more organisations, and orphan sources seen only in products."""
    per_link = links.groupBy("ds_id").agg(F.count_distinct("org_id").alias("n_orgs"))
    per_prod = (dedupe_by_id(products, "source_ids")
                .select("product_id", F.explode(F.array_distinct("source_ids")).alias("ds_id"))
                .filter(F.col("ds_id").isNotNull())
                .groupBy("ds_id").agg(F.count(F.lit(1)).alias("n_products")))
    j = per_link.join(per_prod, "ds_id", "full")
    kind = F.when(F.col("n_orgs") >= 2, "shared").when(F.col("n_orgs").isNull(), "orphan")
    return (j.select(kind.alias("kind"), "ds_id",
                     F.coalesce("n_orgs", F.lit(0)).cast("bigint").alias("n_orgs"),
                     F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))
             .filter(F.col("kind").isNotNull()))


def source_freshness(links: DataFrame, as_of: dt.date, stale_after_days: int = 30) -> DataFrame:
    """Per linked source: its latest index date in the listings and the days since, as of ``as_of``.

    A source never indexed has no date and counts as stale, as does one last
    indexed more than ``stale_after_days`` days before ``as_of``.
    """
    per_source = links.groupBy("ds_id").agg(F.min("ds_name").alias("ds_name"),
                                             F.max("last_indexed_date").alias("last_indexed_date"))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_indexed_date"))
    return per_source.select("ds_id", "ds_name", "last_indexed_date", days.alias("days_since_indexed"),
                             F.coalesce(days > stale_after_days, F.lit(True)).alias("stale"))
