"""Nested research-product records: counts, countries, authors, validation and sampling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rimon.functions.text import PRODUCT_TYPES, nonblank, product_type_key, strip_text, utc_date
from rimon.operators.registry import dedupe_by_id
from rimon.operators.tables import keep_last, top_k

VALID_TYPES = tuple(t for _, t in PRODUCT_TYPES)
OPEN_LABEL = "OPEN"


def count_records(products: DataFrame) -> DataFrame:
    """Rows (repeats included) and distinct product ids."""
    return products.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("product_id").alias("n_products"))


def count_by_year(products: DataFrame, k: int = 20) -> DataFrame:
    """Products per publication year for the ``k`` most recent years present."""
    per_year = (products.filter(F.col("publication_date").isNotNull())
                        .groupBy(F.year("publication_date").cast("int").alias("year"))
                        .agg(F.count(F.lit(1)).alias("n")))
    return top_k(per_year, [F.col("year").desc()], k)


def count_by_access(products: DataFrame, k: int = 10) -> DataFrame:
    """Products per best access right label (``unknown`` when missing), ``k`` largest."""
    label = F.coalesce(F.col("best_access_right.label"), F.lit("unknown"))
    per_label = products.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(per_label, [F.col("n").desc(), F.col("label").asc()], k)


def country_code(products: DataFrame, element: Column) -> Column:
    """The code of a ``countries`` element: its ``code`` field, or the element if it is text."""
    etype = products.schema["countries"].dataType
    if isinstance(etype, ArrayType) and isinstance(etype.elementType, StructType):
        return element["code"]
    return element


def _codes(products: DataFrame) -> Column:
    return F.transform("countries", lambda e: country_code(products, e))


def count_by_country(products: DataFrame) -> DataFrame:
    """Country occurrences per code as stored; a code repeated in one product counts twice."""
    codes = products.select(F.explode(_codes(products)).alias("country_code"))
    return (codes.filter(F.col("country_code").isNotNull())
                 .groupBy("country_code").agg(F.count(F.lit(1)).alias("n")))


def filter_by_country(products: DataFrame, code: str = "NL") -> DataFrame:
    """Products rows listing ``code`` at least once (exact match), counted as rows."""
    hit = F.exists(_codes(products), lambda c: c == F.lit(code))
    return products.agg(F.lit(code).alias("code"), F.count_if(F.coalesce(hit, F.lit(False))).alias("n"))


def centroid_lookup(centroids: DataFrame) -> DataFrame:
    """One (lon, lat) per upper-cased ISO code; the row with the greatest ``seq`` wins.

    Rows whose coordinates do not read as finite numbers are skipped; ``NA``
    (Namibia) is a code like any other.
    """
    code_cols = [c for c in ("iso2", "iso_2", "alpha2", "iso3", "iso_3", "alpha3") if c in centroids.columns]
    lon = strip_text("lon").try_cast("double")
    lat = strip_text("lat").try_cast("double")

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    good = centroids.select("seq", lon.alias("lon"), lat.alias("lat"),
                            F.array(*[F.upper(nonblank(c)) for c in code_cols]).alias("codes"))
    good = good.filter(finite(F.col("lon")) & finite(F.col("lat")))
    per_code = (good.select("seq", "lon", "lat", F.explode("codes").alias("code"))
                    .filter(F.col("code").isNotNull()))
    return keep_last(per_code.select("code", "lon", "lat", "seq"), "code", "seq").select("code", "lon", "lat")


def country_features(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per-country counts located on centroids, with a GeoJSON Point feature.

    Codes are upper-cased but not trimmed: a padded
    code misses.
    """
    j = counts.join(lookup, F.upper(counts["country_code"]) == lookup["code"], "inner")
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
        F.struct(F.col("n").alias("weight"), F.col("country_code").alias("code")).alias("properties")))
    return j.select("country_code", "n", "lon", "lat", feature.alias("feature"))


def explode_authors(products: DataFrame) -> DataFrame:
    """One row per product row and author element, in array order (1-based position)."""
    return products.select("product_id", F.posexplode("authors").alias("pos", "author")).select(
        "product_id", (F.col("pos") + 1).cast("int").alias("position"), "author")


def _leaves(dtype: StructType, path: list[str]) -> list[tuple[list[str], object]]:
    out = []
    for field in dtype.fields:
        if isinstance(field.dataType, StructType):
            out += _leaves(field.dataType, [*path, field.name])
        else:
            out.append(([*path, field.name], field.dataType))
    return out


def flatten_authors(products: DataFrame) -> DataFrame:
    """Authors with nested fields expanded to leaf columns named by their ``_``-joined path."""
    exploded = explode_authors(products)
    author_type = exploded.schema["author"].dataType
    cols = []
    for path, _ in _leaves(author_type, []):
        c = F.col("author")
        for part in path:
            c = c[part]
        cols.append(c.alias("_".join(path)))
    return exploded.select("product_id", "position", *cols)


def preview_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` products by id, then index time, with a short projection."""
    cols = ["product_id", "product_type", "main_title", "publication_date"]
    return top_k(products.select(*cols, "indexed_at"), [F.col("product_id"), F.col("indexed_at")], n).select(*cols)


def validate_products(products: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every product row with the first rule it breaks (``reason``) or NULL when valid.

    Rules, in order: ``bad_type`` (type not one of the four, NULL included),
    ``no_source`` (empty ``source_ids``), ``duplicate`` (a second or later copy
    of a product id).  Copies are whole-row equal, so the rows are grouped on
    their columns with a copy count (one hash aggregation, combined map-side,
    so a product with very many copies is reduced before the shuffle), and the
    count is expanded again: the first copy keeps the rule-based reason, every
    further copy gets that reason or else ``duplicate``.  ``columns`` names
    the product columns to carry (default: all), plus ``valid`` and
    ``reason``; grouping on just those, the id and the rule columns is exact
    for whole-row copies and lets the scan read nothing else.  There is one
    output row per input row.
    """
    wanted = products.columns if columns is None else list(columns)
    cols = list(dict.fromkeys(["product_id", "product_type", "source_ids", *wanted]))
    grouped = products.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rule = (F.when(~F.coalesce(product_type_key("product_type").isin(*VALID_TYPES), F.lit(False)), "bad_type")
             .when(F.size("source_ids") == 0, "no_source"))
    rows = grouped.select(*cols, rule.alias("_rule"), F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    reason = F.when(F.col("_copy") == 1, F.col("_rule")).otherwise(F.coalesce("_rule", F.lit("duplicate")))
    return rows.select(*wanted, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def dedupe_products(products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per product id with a normalised type and sorted distinct id arrays.

    ``carry`` names further columns passed through unchanged, so a full
    deduplicated table costs one shuffle on the product id.
    """
    base = dedupe_by_id(products, "product_type", "publication_date", "org_ids", "source_ids", "indexed_at", *carry)
    return base.select("product_id", product_type_key("product_type").alias("product_type"), "publication_date",
                       F.array_sort(F.array_distinct("org_ids")).alias("org_ids"),
                       F.array_sort(F.array_distinct("source_ids")).alias("source_ids"), "indexed_at", *carry)


def source_year_counts(products: DataFrame) -> DataFrame:
    """Distinct products per collecting source and publication year (NULL year kept)."""
    base = dedupe_by_id(products, "publication_date", "source_ids")
    return (base.select(F.explode(F.array_distinct("source_ids")).alias("ds_id"),
                        F.year("publication_date").cast("int").alias("year"))
                .filter(F.col("ds_id").isNotNull())
                .groupBy("ds_id", "year").agg(F.count(F.lit(1)).alias("n")))


def open_access_share_by_org(products: DataFrame) -> DataFrame:
    """Per organisation: distinct products, open ones, and the open share."""
    base = dedupe_by_id(products, "best_access_right", "org_ids")
    per_org = (base.select(F.explode(F.array_distinct("org_ids")).alias("org_id"),
                           (F.col("best_access_right.label") == OPEN_LABEL).alias("_open"))
                   .filter(F.col("org_id").isNotNull())
                   .groupBy("org_id").agg(F.count(F.lit(1)).alias("n_products"), F.count_if("_open").alias("n_open")))
    return per_org.withColumn("open_share", (F.col("n_open") / F.col("n_products")).cast("double"))


def country_pairs(products: DataFrame) -> DataFrame:
    """Distinct products per unordered pair of distinct (trimmed, upper-cased) country codes.

    Pairs are formed inside each product's own country array, which is short;
    nothing is paired across products.
    """
    base = dedupe_by_id(products, "countries")
    codes = F.array_sort(F.array_distinct(F.filter(
        F.transform(_codes(products), lambda c: F.upper(strip_text(c))), lambda c: c.isNotNull())))
    with_codes = base.select(codes.alias("c"))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("c") - 1, F.lit(1))),
        lambda i: F.transform(F.slice("c", i + 1, F.size("c")),
                              lambda b: F.struct(F.element_at("c", i).alias("code_a"), b.alias("code_b")))))
    return (with_codes.filter(F.size("c") >= 2)
                      .select(F.inline(pairs))
                      .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n")))


def has_author_pid(author: Column) -> Column:
    """An author element carrying a persistent id with a non-blank value."""
    return author["pid"].isNotNull() & (strip_text(author["pid"]["value"]) != "")


def author_pid_coverage(products: DataFrame) -> DataFrame:
    """Per collecting source: author entries on its distinct products and how many carry a persistent id.

    Each product's two tallies are computed from its author array in place,
    so authors are never exploded; the per-source sums are combined map-side,
    so an aggregator source does not load one task.  ``pid_share`` is NULL for
    a source whose products list no authors.
    """
    def tally(keep) -> Column:
        # size(NULL) is -1 under the legacy setting, so a missing array is counted as 0 explicitly.
        return F.when(F.col("authors").isNull(), F.lit(0)).otherwise(F.size(F.filter("authors", keep)))

    n_authors = tally(lambda a: a.isNotNull())
    n_with_pid = tally(lambda a: F.coalesce(has_author_pid(a), F.lit(False)))
    # Counted before copies are dropped, so that no author array is shuffled.
    counted = products.select("product_id", "source_ids", n_authors.alias("_a"), n_with_pid.alias("_p"))
    per_source = (dedupe_by_id(counted, "source_ids", "_a", "_p")
                      .select(F.explode(F.array_distinct("source_ids")).alias("ds_id"), "_a", "_p")
                      .filter(F.col("ds_id").isNotNull())
                      .groupBy("ds_id")
                      .agg(F.count(F.lit(1)).alias("n_products"), F.sum("_a").cast("bigint").alias("n_authors"),
                           F.sum("_p").cast("bigint").alias("n_with_pid")))
    share = F.when(F.col("n_authors") > 0, F.col("n_with_pid") / F.col("n_authors"))
    return per_source.withColumn("pid_share", share.cast("double"))


def org_country_mix(products: DataFrame) -> DataFrame:
    """Per organisation and country code: distinct products, and the share of the organisation's products.

    Codes are trimmed and upper-cased, as in the pair counts.  Each distinct
    product pairs its own distinct organisations with its own distinct codes
    (two short arrays of one row); nothing is paired across products.  Both
    groupings are combined map-side, so a busy organisation never sits whole
    in one task.  ``share`` divides by the organisation's distinct products,
    country listed or not, so shares of one organisation may sum past 1.
    """
    base = dedupe_by_id(products, "org_ids", "countries")
    codes = F.array_distinct(F.filter(F.transform(_codes(products), lambda c: F.upper(strip_text(c))),
                                      lambda c: c.isNotNull()))
    orgs = F.filter(F.array_distinct("org_ids"), lambda o: o.isNotNull())
    per_product = base.select(orgs.alias("orgs"), F.coalesce(codes, F.array().cast("array<string>")).alias("codes"))
    totals = (per_product.select(F.explode("orgs").alias("org_id"))
                         .groupBy("org_id").agg(F.count(F.lit(1)).alias("org_products")))
    pairs = (per_product.select(F.explode("orgs").alias("org_id"), "codes")
                        .select("org_id", F.explode("codes").alias("country_code"))
                        .groupBy("org_id", "country_code").agg(F.count(F.lit(1)).alias("n_products")))
    return (pairs.join(totals, "org_id")
                 .select("org_id", "country_code", "n_products",
                         (F.col("n_products") / F.col("org_products")).cast("double").alias("share")))


def top_authors_by_pid(products: DataFrame, k: int = 100) -> DataFrame:
    """Identified authors ranked by distinct products; top ``k``, ties by scheme then value."""
    authors = (products.select("product_id", F.explode("authors").alias("a"))
                       .filter(F.col("a.pid").isNotNull() & (strip_text("a.pid.value") != ""))
                       .select("product_id", F.col("a.pid.scheme").alias("scheme"),
                               F.col("a.pid.value").alias("value"))
                       .distinct())
    per_key = authors.groupBy("scheme", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("scheme").asc_nulls_first(), F.col("value").asc()]
    top = top_k(per_key, order, k)
    # The ranked set is at most k rows, so a global window over it is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def projects_by_funder_org(projects: DataFrame, as_of: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Projects per funder and related organisation, and those running on ``as_of``."""
    day = F.lit(as_of).cast("date")
    active = (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    exploded = projects.select("funder", "project_id", F.explode(F.array_distinct("org_ids")).alias("org_id"),
                               F.coalesce(active, F.lit(False)).alias("_active"))
    return (exploded.filter(F.col("org_id").isNotNull())
                    .groupBy("funder", "org_id")
                    .agg(F.count_distinct("project_id").alias("n"),
                         F.count_distinct(F.when(F.col("_active"), F.col("project_id"))).alias("active_on")))


def approx_distinct_authors_by_source(products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct author names per collecting source (HyperLogLog++, mergeable map-side)."""
    names = F.array_distinct(F.filter(F.transform("authors", lambda a: a["full_name"]), lambda n: n.isNotNull()))
    per = products.select(F.explode(F.array_distinct("source_ids")).alias("ds_id"), names.alias("names"))
    flat = per.filter(F.col("ds_id").isNotNull()).select("ds_id", F.explode_outer("names").alias("name"))
    return flat.groupBy("ds_id").agg(F.approx_count_distinct("name", rsd).alias("est_authors"))


def approx_author_count_quantiles(products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of authors per distinct product, per normalised product type."""
    n = F.when(F.col("authors").isNull(), F.lit(0)).otherwise(F.size("authors"))
    # Counted before copies are dropped, so that no author array is shuffled.
    base = dedupe_by_id(products.select("product_id", "product_type", n.alias("_n")), "product_type", "_n")
    q = F.percentile_approx("_n", [0.25, 0.5, 0.75], accuracy)
    agg = base.groupBy(product_type_key("product_type").alias("product_type")).agg(q.alias("q"))
    return agg.select("product_type", *[F.col("q")[i].cast("int").alias(name)
                                        for i, name in enumerate(["p25", "p50", "p75"])])


def approx_top_countries_by_month(products: DataFrame, share: float = 0.05) -> DataFrame:
    """Country codes holding at least ``share`` of a month's occurrences, with their counts.

    Counting per (month, code) is combined map-side and yields a table bounded
    by months x country codes, so the shares are exact.
    """
    month = F.date_format(utc_date("indexed_at"), "yyyy-MM")
    codes = products.select(month.alias("month"),
                            F.explode(F.transform(_codes(products), lambda c: F.upper(strip_text(c)))).alias("country_code"))
    per = (codes.filter(F.col("country_code").isNotNull())
                .groupBy("month", "country_code").agg(F.count(F.lit(1)).alias("est_n")))
    totals = per.groupBy("month").agg(F.sum("est_n").alias("_total"))
    return (per.join(totals, "month")
               .filter(F.col("est_n") >= F.lit(share) * F.col("_total"))
               .select("month", "country_code", "est_n"))


def sample_products(products: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of distinct products.

    Membership is decided by a seeded hash of the product id, so every copy
    of a product and every rerun decide alike, and the sample of a larger
    fraction contains that of a smaller one.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "product_id"), F.lit(1 << 30))
    picked = products.filter(bucket < F.lit(int(fraction * (1 << 30))))
    return picked.select("product_id", product_type_key("product_type").alias("product_type"), "main_title",
                         "publication_date", "indexed_at").distinct()


SIDES = ("both", "affiliated_only", "deposited_only")


def product_sides(org_ids: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """``(org_id, product_id, side)``: each product of each organisation once.

    A product is affiliated if it names the organisation, and deposited if it was collected
    from a source that ``links`` lists for it.  ``org_ids`` holds each organisation once.
    """
    each = lambda ids, name: products.select("product_id", F.explode(F.array_distinct(ids)).alias(name))
    pairs = lambda df, affiliated: df.select("org_id", "product_id", F.lit(affiliated).alias("affiliated"))
    own = links.select("org_id", "ds_id").distinct().join(org_ids, "org_id", "left_semi")
    named = pairs(each("org_ids", "org_id").join(org_ids, "org_id", "left_semi"), True)
    collected = pairs(each("source_ids", "ds_id").join(own, "ds_id"), False)
    # Keyed by both ids, an organisation or source with a large share of all products is spread out.
    found = named.union(collected).groupBy("org_id", "product_id").agg(F.max("affiliated").alias("affiliated"), F.min("affiliated").alias("alone"))
    both, affiliated, deposited = SIDES
    return found.select("org_id", "product_id", F.when(~F.col("affiliated"), deposited).when(F.col("alone"), affiliated).otherwise(both).alias("side"))


def count_product_sides(org_ids: DataFrame, sides: DataFrame) -> DataFrame:
    """How many products of each organisation are on both sides or on one only; 0 without any."""
    counts = sides.groupBy("org_id").agg(*(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in SIDES))
    return org_ids.join(counts, "org_id", "left").select("org_id", *(F.coalesce(f"n_{side}", F.lit(0)).cast("bigint").alias(f"n_{side}") for side in SIDES))


def project_outputs(projects: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """What each project delivered: products overall and by type, and the first and last publication date.

    ``links`` pairs products with projects.  Pairs are made distinct first, so that each
    counts once in a plain sum, which a project with a large share of all links doesn't hold up.
    """
    pairs = links.select("project_id", "product_id").distinct()
    known = dedupe_by_id(products, "product_type", "publication_date")
    joined = pairs.join(known.withColumn("_type", product_type_key("product_type")), "product_id")
    sums = joined.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("totals"), *(F.count_if(F.col("_type") == kind).alias(name) for name, kind in PRODUCT_TYPES),
        F.min("publication_date").alias("first_date"), F.max("publication_date").alias("last_date"))
    counts = ("totals", *(name for name, _ in PRODUCT_TYPES))
    return projects.select("project_id").join(sums, "project_id", "left").select(
        "project_id", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts), "first_date", "last_date")


def funder_outputs(projects: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """Per funder and publication year: distinct products, how many are open access, and distinct projects that have any."""
    known = dedupe_by_id(products, "publication_date", "best_access_right").select(
        "product_id", F.year("publication_date").alias("year"), F.coalesce(F.col("best_access_right.label") == "OPEN", F.lit(False)).alias("open"))
    funded = links.select("project_id", "product_id").distinct().join(projects.select("project_id", "funder"), "project_id").join(known, "product_id")
    counts = funded.groupBy("funder", "year").agg(
        F.count_distinct("product_id").alias("n_products"), F.count_distinct(F.when(F.col("open"), F.col("product_id"))).alias("n_open"),
        F.count_distinct("project_id").alias("n_projects"))
    return counts.select("funder", "year", "n_products", "n_open", (F.col("n_open") / F.col("n_products")).alias("open_share"), "n_projects")


def group_outputs(members: DataFrame, products: DataFrame) -> DataFrame:
    """Per group of organisations (scope ``group``) and for all together (``all``): distinct products by publication year.

    ``members`` pairs ``org_id`` with ``org_group``, which may be NULL.  Each product first gathers the groups
    of its own few organisations, so it counts once in each, and the sums are combined before the shuffle.
    """
    known = dedupe_by_id(products, "product_type", "publication_date", "best_access_right", "org_ids").select(
        "product_id", F.year("publication_date").alias("year"), product_type_key("product_type").alias("kind"),
        F.coalesce(F.col("best_access_right.label") == OPEN_LABEL, F.lit(False)).alias("open"), F.explode(F.array_distinct("org_ids")).alias("org_id"))
    belongs = F.struct(F.lit("group").alias("scope"), "org_group")
    everyone = F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("org_group"))
    per_product = (known.join(members.select("org_id", "org_group").distinct(), "org_id")
                        .groupBy("product_id", "year", "kind", "open").agg(F.collect_set(belongs).alias("groups")))
    return (per_product.select("year", "kind", "open", F.inline(F.array_append("groups", everyone)))
                       .groupBy("scope", "org_group", "year")
                       .agg(F.count(F.lit(1)).alias("totals"), *(F.count_if(F.col("kind") == kind).alias(name) for name, kind in PRODUCT_TYPES),
                            F.count_if("open").alias("n_open")))


def outage_impact(failed: DataFrame, products: DataFrame) -> DataFrame:
    """Per source of ``failed`` (``ds_id``): distinct products from it, and those that no other source can update.

    A product is cut off if all of its sources failed.  Each product is judged by its own few
    sources first; the sums by source are combined before the shuffle.
    """
    failed = failed.select("ds_id").distinct()
    collected = (dedupe_by_id(products, "source_ids").select("product_id", F.explode(F.array_distinct("source_ids")).alias("ds_id"))
                     .filter(F.col("ds_id").isNotNull()).join(failed.withColumn("failed", F.lit(True)), "ds_id", "left"))
    judged = collected.groupBy("product_id").agg(F.collect_list(F.when(F.col("failed"), F.col("ds_id"))).alias("lost"),
                                                 F.every(F.col("failed").isNotNull()).alias("cut_off"))
    counts = (judged.select(F.explode("lost").alias("ds_id"), "cut_off").groupBy("ds_id")
                    .agg(F.count(F.lit(1)).alias("n_products"), F.count_if("cut_off").alias("n_cut_off")))
    return failed.join(counts, "ds_id", "left").select(
        "ds_id", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_products", "n_cut_off")))
