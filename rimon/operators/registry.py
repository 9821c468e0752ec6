"""Organisation registry: cleaning, id resolution, matching and per-organisation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimon.functions.text import (PRODUCT_TYPES, first_nonblank, nonblank, product_type_key,
                                  ror_id, ror_link, row_total, strip_text, truncate_label)
from rimon.operators.tables import global_ordinal

# Registry header aliases in priority order: the first non-blank value wins.
REGISTRY_ALIASES = {
    "org_name": ("full_name_in_english", "full_name_in_English", "university", "University",
                 "organization_name"),
    "acronym_en": ("acronym_en", "acronym_EN"),
    "acronym_agg": ("acronym_agg", "acronym_AGG"),
    "org_group": ("main_grouping",),
    "ror": ("ror", "ROR"),
    "ror_link": ("ror_link", "ROR_LINK"),
    "org_id": ("openaire_org_id", "OpenAIRE_ORG_ID", "OpenAIRE OpenORG ID",
               "OpenAIRE OpenORG ID LINK", "openorg_id"),
    "main_ds_id": ("main_datasource_id", "OpenAIRE Data Source ID (Main/CRIS)",
                   "OpenAIRE Data Source ID (Main/CRIS) LINK"),
    "secondary_ds_id": ("secondary_datasource_id", "OpenAIRE Data Source (Secondary/Repository)",
                        "OpenAIRE Data Source (Secondary/Repository) LINK"),
}
CLEAN_REGISTRY_COLUMNS = ("seq", "org_name", "acronym_en", "acronym_agg", "org_group", "ror",
                          "ror_link", "org_id", "main_ds_id", "secondary_ds_id")
ORG_PORTAL_URL = "https://explore.example/organization?orgId="
SCENARIOS = (("organization", "org_id", "org"),
             ("main_datasource", "main_ds_id", "source"),
             ("secondary_datasource", "secondary_ds_id", "source"))


def _pick(df: DataFrame, name: str):
    present = [a for a in REGISTRY_ALIASES[name] if a in df.columns]
    return first_nonblank(*[F.col(f"`{a}`") for a in present]) if present else F.lit(None).cast("string")


def clean_registry(raw: DataFrame) -> DataFrame:
    """Normalise the raw, all-text organisation sheet.

    Header aliases are resolved once; every field is the first non-blank
    trimmed alias.  ROR values in any form become a bare id and a full link,
    each filling the other.  A main source id that is an OpenDOAR id moves to
    the secondary slot when that is empty.  Nameless rows are dropped;
    repeated organisations stay.
    """
    picked = raw.select(
        F.col("seq").cast("bigint").alias("seq"),
        *[_pick(raw, c).alias(c) for c in REGISTRY_ALIASES])
    picked = picked.filter(F.col("org_name").isNotNull()).withColumn("ror", ror_id("ror"))
    linked = picked.withColumn("ror_link", ror_link(F.coalesce(F.col("ror_link"), F.col("ror"))))
    linked = linked.withColumn("ror", F.coalesce(F.col("ror"), ror_id("ror_link")))
    main, second = F.col("main_ds_id"), F.col("secondary_ds_id")
    moved = F.coalesce(main.startswith("opendoar") & second.isNull(), F.lit(False))
    out = linked.withColumn("_ds", F.when(moved, F.struct(F.lit(None).cast("string").alias("m"), main.alias("s")))
                                   .otherwise(F.struct(main.alias("m"), second.alias("s"))))
    out = out.withColumns({"main_ds_id": F.col("_ds.m"), "secondary_ds_id": F.col("_ds.s")})
    return out.select(*CLEAN_REGISTRY_COLUMNS)


def pid_lookup(graph_orgs: DataFrame) -> DataFrame:
    """``(pid_key, org_id)``: per trimmed, lower-cased persistent id, the claimant with smallest seq."""
    pids = graph_orgs.select("org_id", "seq", F.explode("pids").alias("pid")).select(
        "org_id", "seq", F.lower(nonblank("pid")).alias("pid_key"))
    return (pids.filter(F.col("pid_key").isNotNull())
                .groupBy("pid_key")
                .agg(F.min_by("org_id", "seq").alias("matched_id")))


def resolve_org_ids(cleaned: DataFrame, graph_orgs: DataFrame) -> DataFrame:
    """Fill missing organisation ids from graph organisations' persistent ids.

    A non-blank id is kept.  Otherwise the ROR link (else ``https://ror.org/``
    plus the id) is compared, trimmed and case-insensitively, with every
    ``pids`` element; the matching organisation with smallest ``seq`` wins and
    ``added_id`` is set.  No match leaves the id NULL.  All cleaned columns are
    carried.
    """
    has_id = nonblank("org_id").isNotNull()
    key = F.lower(nonblank(F.coalesce(F.col("ror_link"),
                                      F.concat(F.lit("https://ror.org/"), F.col("ror")))))
    probe = cleaned.withColumn("_pid_key", F.when(~has_id, key))
    lookup = pid_lookup(graph_orgs)
    joined = probe.join(lookup, probe["_pid_key"] == lookup["pid_key"], "left")
    return joined.select(
        *[c for c in cleaned.columns if c != "org_id"],
        F.when(has_id, F.col("org_id")).otherwise(F.col("matched_id")).alias("org_id"),
        (~has_id & F.col("matched_id").isNotNull()).alias("added_id"),
    ).select(*cleaned.columns, "added_id")


def unresolved_orgs(resolved: DataFrame) -> DataFrame:
    """Organisations whose graph id is still NULL or empty, for manual follow-up."""
    return (resolved.filter(F.coalesce(F.col("org_id"), F.lit("")) == "")
                    .select("seq", "org_name", "ror", "ror_link"))


def match_orgs(cleaned: DataFrame, crosswalk: DataFrame, base_url: str = ORG_PORTAL_URL) -> DataFrame:
    """Attach graph organisation ids through the ROR crosswalk (inner join, exact case).

    Crosswalk RORs are trimmed; rows with a blank id never match and repeated
    identical crosswalk rows count once, so a ROR mapped to k ids gives k rows.
    """
    xw = (crosswalk.select(strip_text("ror").alias("xw_ror"), F.col("org_id").alias("xw_org_id"))
                   .filter(nonblank("xw_org_id").isNotNull())
                   .distinct())
    j = cleaned.join(xw, cleaned["ror"] == xw["xw_ror"], "inner")
    return j.select(
        "seq", F.col("xw_org_id").alias("org_id"), "org_name", "acronym_en", "org_group", "ror_link",
        F.concat(F.lit(base_url), F.col("xw_org_id")).alias("org_link"))


def dedupe_by_id(products: DataFrame, *columns: str) -> DataFrame:
    """One row per product id, projected to ``columns``.

    Rows that share a product id are whole copies of each other, so the
    distinct projected rows are exactly one per id.  ``distinct`` plans a
    partial hash aggregation; "keep one row per id" would instead carry the
    array columns through a sort-based aggregation.
    """
    return products.select("product_id", *columns).distinct()


def product_counts(products: DataFrame, id_column: str, deduplicated: bool = False) -> DataFrame:
    """Per element of ``id_column``: distinct products and the four per-type counts.

    Products are deduplicated on their id first (a shuffle on the product id,
    which is evenly spread), then each product adds one per distinct id in
    its array; the grouping is combined map-side, so a hot id (an aggregator)
    does not concentrate rows in one task.  ``deduplicated`` says the caller
    already holds one row per product.
    """
    base = products if deduplicated else dedupe_by_id(products, "product_type", id_column)
    exploded = base.select(F.explode(F.array_distinct(id_column)).alias("id"),
                           product_type_key("product_type").alias("_type"))
    return (exploded.filter(F.col("id").isNotNull())
                    .groupBy("id")
                    .agg(F.count(F.lit(1)).alias("n_products"),
                         *[F.count_if(F.col("_type") == t).alias(name) for name, t in PRODUCT_TYPES]))


def tagged_product_counts(products: DataFrame, id_columns: dict[str, str]) -> DataFrame:
    """Per ``(kind, id)``: distinct products and the four per-type counts, for several id arrays at once.

    ``id_columns`` maps a kind label to an array column.  One deduplication
    and one exploded, map-side combined aggregation serve every kind, instead
    of a shuffle of the products per kind.
    """
    base = dedupe_by_id(products, "product_type", *id_columns.values())

    def tag(kind: str):
        return lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("id"))

    tagged = F.concat(*[
        F.transform(F.array_distinct(F.coalesce(F.col(c), F.array().cast("array<string>"))), tag(kind))
        for kind, c in id_columns.items()])
    exploded = base.select(F.inline(tagged), product_type_key("product_type").alias("_type"))
    return (exploded.filter(F.col("id").isNotNull())
                    .groupBy("kind", "id")
                    .agg(F.count(F.lit(1)).alias("n_products"),
                         *[F.count_if(F.col("_type") == t).alias(name) for name, t in PRODUCT_TYPES]))


def project_counts(projects: DataFrame, id_column: str) -> DataFrame:
    """Per element of ``id_column``: the number of distinct projects listing it."""
    exploded = projects.select("project_id", F.explode(F.array_distinct(id_column)).alias("id"))
    return (exploded.filter(F.col("id").isNotNull())
                    .groupBy("id").agg(F.count_distinct("project_id").alias("projects")))


def scenario_metrics(resolved: DataFrame, products: DataFrame, projects: DataFrame,
                     links: DataFrame) -> DataFrame:
    """Six counts per organisation and matching scenario.

    ``organization`` matches the organisation id against products' and
    projects' ``org_ids``; ``main_datasource`` and ``secondary_datasource``
    match a source id against ``source_ids``.  ``n_sources`` is the number of
    linked sources (organization) or whether the source is linked at all.  A
    blank scenario id gives six NULLs; an id without matches gives zeros.

    Every count is aggregated once per id over the fact tables, then all
    metrics are merged into one ``(kind, id)`` table and joined once.
    """
    types = [name for name, _ in PRODUCT_TYPES]
    zero_types = [F.lit(None).cast("bigint").alias(t) for t in types]
    parts = [
        tagged_product_counts(products, {"org": "org_ids", "source": "source_ids"}).select(
            "kind", "id", *types, F.lit(None).cast("bigint").alias("projects"),
            F.lit(None).cast("bigint").alias("n_sources")),
        project_counts(projects, "org_ids").select(F.lit("org").alias("kind"), "id", *zero_types,
                                                   "projects", F.lit(None).cast("bigint").alias("n_sources")),
        project_counts(projects, "source_ids").select(F.lit("source").alias("kind"), "id", *zero_types,
                                                      "projects", F.lit(None).cast("bigint").alias("n_sources")),
        links.groupBy(F.col("org_id").alias("id")).agg(F.count_distinct("ds_id").alias("n_sources"))
             .select(F.lit("org").alias("kind"), "id", *zero_types,
                     F.lit(None).cast("bigint").alias("projects"), "n_sources"),
        links.select(F.col("ds_id").alias("id")).distinct()
             .select(F.lit("source").alias("kind"), "id", *zero_types,
                     F.lit(None).cast("bigint").alias("projects"), F.lit(1).cast("bigint").alias("n_sources")),
    ]
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    metrics = metrics.groupBy("kind", "id").agg(
        *[F.max(c).alias(c) for c in ["projects", "n_sources", *types]])

    arr = F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(kind).alias("kind"),
                             nonblank(col).alias("id")) for s, col, kind in SCENARIOS])
    rows = resolved.select("seq", F.inline(arr))
    j = rows.join(metrics, ["kind", "id"], "left")
    has_id = F.col("id").isNotNull()
    return j.select(
        "seq", "scenario",
        *[F.when(has_id, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
          for c in ["projects", "n_sources", *types]])


def enrich_orgs(resolved: DataFrame, products: DataFrame, links: DataFrame,
                deduplicated: bool = False) -> DataFrame:
    """Resolved organisations with source count, four product-type counts and their total.

    Rows without an id stay, with NULL metrics; an id without products gets
    zeros.  ``totals`` is the sum of the four type counts.  ``deduplicated``
    says ``products`` already holds one row per product id, which saves the
    deduplicating shuffle.
    """
    types = [name for name, _ in PRODUCT_TYPES]
    prod = product_counts(products, "org_ids", deduplicated).select(F.col("id").alias("_pid"), *types)
    srcs = links.groupBy(F.col("org_id").alias("_sid")).agg(F.count_distinct("ds_id").alias("n_sources"))
    has_id = F.col("org_id").isNotNull()
    # Most rows may lack an id.  Each of them gets a key of its own that no id equals, so they don't meet in one task.
    key = F.coalesce("org_id", F.concat(F.lit("\x00"), F.col("seq").cast("string")))
    j = (resolved.withColumn("_key", key).join(prod, F.col("_key") == F.col("_pid"), "left")
                 .join(srcs, F.col("_key") == F.col("_sid"), "left"))
    metrics = {c: F.when(has_id, F.coalesce(F.col(c), F.lit(0))).cast("bigint") for c in ["n_sources", *types]}
    return j.select(
        "seq", "org_name", "ror", "org_id", "added_id",
        *[m.alias(c) for c, m in metrics.items()],
        F.when(has_id, row_total(*[metrics[t] for t in types])).alias("totals"),
        "org_group", "ror_link", "acronym_en", "main_ds_id", "secondary_ds_id")


ENRICHED_COLUMNS = ("seq", "org_name", "ror", "org_id", "added_id", "n_sources", "publications",
                    "research_data", "research_software", "other_products", "totals")


def rank_orgs_by_total(enriched: DataFrame) -> DataFrame:
    """Organisations by ``totals`` ascending (NULL last, ties by seq), with a missing-id flag."""
    base = enriched.select(
        "seq", "org_name", truncate_label("org_name").alias("label"), "totals",
        (F.coalesce(F.col("org_id"), F.lit("")) == "").alias("missing_id"))
    ranked = global_ordinal(base, [F.col("totals").asc_nulls_last(), F.col("seq").asc()], "rank")
    return ranked.select("seq", "org_name", "label", "totals", "missing_id",
                         F.col("rank").cast("int").alias("rank"))


def org_id_conflicts(graph_orgs: DataFrame) -> DataFrame:
    """Persistent ids claimed by two or more distinct graph organisations."""
    pids = (graph_orgs.select("org_id", F.explode("pids").alias("pid"))
                      .select("org_id", F.lower(nonblank("pid")).alias("pid"))
                      .filter(F.col("pid").isNotNull())
                      .distinct())
    grouped = pids.groupBy("pid").agg(F.array_sort(F.collect_set("org_id")).alias("org_ids"))
    return (grouped.select("pid", F.size("org_ids").cast("bigint").alias("n_orgs"), "org_ids")
                   .filter(F.col("n_orgs") >= 2))


def registry_duplicates(cleaned: DataFrame) -> DataFrame:
    """Registry organisations held more than once, by normalised name or by ROR id."""
    name_key = F.lower(F.regexp_replace("org_name", r"(?U)\s+", " "))
    keyed = cleaned.select("seq", F.inline(F.array(
        F.struct(F.lit("name").alias("kind"), name_key.alias("value")),
        F.struct(F.lit("ror").alias("kind"), F.lower("ror").alias("value")))))
    return (keyed.filter(F.col("value").isNotNull())
                 .groupBy("kind", "value")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("seq")).alias("seqs"))
                 .filter(F.col("n_rows") >= 2))
