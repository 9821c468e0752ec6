"""Shared pieces of the reference SQL (DuckDB dialect).

``WS`` is the Unicode whitespace class; ``trim_u`` and ``nonblank`` mirror the
Column functions of the same names.  The ``*_CTE`` constants define the
common stage results as named subqueries, so each statement stays
self-contained over the input tables.
"""

# Unicode whitespace (RE2 syntax): ASCII space characters, VT, NEL and every separator.
WS = r"[\s\x{0B}\x{85}\p{Z}]"
PRODUCT_TYPE_COUNTS = (("publications", "publication"), ("research_data", "dataset"),
                       ("research_software", "software"), ("other_products", "other"))


def trim_u(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{WS}+|{WS}+$', '', 'g')"


def nonblank(expr: str) -> str:
    return f"NULLIF({trim_u(expr)}, '')"


def first_nonblank(*exprs: str) -> str:
    return "coalesce(" + ", ".join(nonblank(e) for e in exprs) + ")"


def ror_id(expr: str) -> str:
    return (f"CASE WHEN {expr} LIKE 'http%' THEN NULLIF(regexp_extract(rtrim({expr}, '/'), '([^/]*)$', 1), '') "
            f"ELSE {expr} END")


def ror_link(expr: str) -> str:
    return (f"CASE WHEN {expr} LIKE 'http%' THEN {expr} WHEN {expr} LIKE 'ror.org%' THEN 'https://' || {expr} "
            f"WHEN trim({expr}, '/') <> '' THEN 'https://ror.org/' || trim({expr}, '/') END")


def type_key(expr: str = "product_type") -> str:
    return f"lower({trim_u(expr)})"


def type_counts(col: str = "_type") -> str:
    return ", ".join(f"CAST(count_if({col} = '{t}') AS BIGINT) AS {name}" for name, t in PRODUCT_TYPE_COUNTS)


CLEANED_CTE = f"""cleaned_raw AS (
  SELECT seq,
    {first_nonblank('full_name_in_english', 'university', 'organization_name')} AS org_name,
    {nonblank('acronym_en')} AS acronym_en, {nonblank('acronym_agg')} AS acronym_agg,
    {nonblank('main_grouping')} AS org_group, {nonblank('ror')} AS ror_raw, {nonblank('ror_link')} AS link_raw,
    {first_nonblank('openaire_org_id', 'openorg_id')} AS org_id,
    {nonblank('main_datasource_id')} AS main_raw, {nonblank('secondary_datasource_id')} AS sec_raw
  FROM org_registry),
cleaned_ror AS (
  SELECT *, {ror_id('ror_raw')} AS ror0 FROM cleaned_raw WHERE org_name IS NOT NULL),
cleaned_link AS (
  SELECT *, {ror_link('coalesce(link_raw, ror0)')} AS ror_link FROM cleaned_ror),
cleaned AS (
  SELECT seq, org_name, acronym_en, acronym_agg, org_group,
    coalesce(ror0, {ror_id('ror_link')}) AS ror, ror_link, org_id,
    CASE WHEN main_raw LIKE 'opendoar%' AND sec_raw IS NULL THEN NULL ELSE main_raw END AS main_ds_id,
    CASE WHEN main_raw LIKE 'opendoar%' AND sec_raw IS NULL THEN main_raw ELSE sec_raw END AS secondary_ds_id
  FROM cleaned_link)"""

RESOLVED_CTE = f"""pid_lookup AS (
  SELECT pid_key, arg_min(org_id, seq) AS matched_id FROM (
    SELECT org_id, seq, lower({nonblank('pid')}) AS pid_key FROM (SELECT org_id, seq, unnest(pids) AS pid FROM graph_orgs))
  WHERE pid_key IS NOT NULL GROUP BY pid_key),
resolved AS (
  SELECT c.seq, c.org_name, c.acronym_en, c.acronym_agg, c.org_group, c.ror, c.ror_link,
    CASE WHEN c.org_id IS NOT NULL THEN c.org_id ELSE l.matched_id END AS org_id,
    c.main_ds_id, c.secondary_ds_id,
    (c.org_id IS NULL AND l.matched_id IS NOT NULL) AS added_id
  FROM cleaned c LEFT JOIN pid_lookup l
    ON c.org_id IS NULL AND lower({nonblank("coalesce(c.ror_link, 'https://ror.org/' || c.ror)")}) = l.pid_key)"""

LINKS_CTE = f"""page_items AS (
  SELECT org_id, page, fetched_at, generate_subscripts(items, 1) AS pos, unnest(items) AS item FROM (
    SELECT org_id, page, fetched_at, CAST(json_extract(body, '$.results[*]') AS JSON[]) AS items
    FROM source_pages WHERE json_valid(body))),
link_rows AS (
  SELECT org_id, page, fetched_at, pos, {trim_u("item->>'id'")} AS ds_id,
    coalesce(NULLIF(item->>'officialName', ''), NULLIF(item->>'englishName', '')) AS ds_name,
    item->'type'->>'value' AS ds_type, item->>'websiteUrl' AS website_url,
    item->>'openaireCompatibility' AS compatibility,
    TRY_CAST(coalesce(NULLIF(item->>'lastIndexedDate', ''), item->>'lastIndexDate') AS DATE) AS last_indexed_date,
    TRY_CAST(item->>'dateOfValidation' AS DATE) AS validation_date
  FROM page_items),
links AS (
  SELECT org_id, ds_id, ds_name, ds_type, website_url, compatibility, last_indexed_date, validation_date FROM (
    SELECT *, row_number() OVER (PARTITION BY org_id, ds_id ORDER BY fetched_at DESC, page, pos) AS rn
    FROM link_rows WHERE ds_id <> '') WHERE rn = 1)"""

PRODUCTS_DEDUP_CTE = """products_dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id) AS rn FROM products) WHERE rn = 1)"""

ORG_PRODUCTS_CTE = f"""org_products AS (
  SELECT id, count(*) AS n_products, {type_counts()} FROM (
    SELECT unnest(list_distinct(org_ids)) AS id, {type_key()} AS _type FROM products_dedup)
  WHERE id IS NOT NULL GROUP BY id)"""

ENRICHED_CTE = f"""{ORG_PRODUCTS_CTE},
org_links AS (SELECT org_id AS lid, count(DISTINCT ds_id) AS n_sources FROM links GROUP BY org_id),
enriched AS (
  SELECT r.seq, r.org_name, r.ror, r.org_id, r.added_id,
    CASE WHEN r.org_id IS NOT NULL THEN coalesce(ol.n_sources, 0) END AS n_sources,
    CASE WHEN r.org_id IS NOT NULL THEN coalesce(p.publications, 0) END AS publications,
    CASE WHEN r.org_id IS NOT NULL THEN coalesce(p.research_data, 0) END AS research_data,
    CASE WHEN r.org_id IS NOT NULL THEN coalesce(p.research_software, 0) END AS research_software,
    CASE WHEN r.org_id IS NOT NULL THEN coalesce(p.other_products, 0) END AS other_products,
    CASE WHEN r.org_id IS NOT NULL THEN coalesce(p.publications, 0) + coalesce(p.research_data, 0)
      + coalesce(p.research_software, 0) + coalesce(p.other_products, 0) END AS totals
  FROM resolved r LEFT JOIN org_products p ON r.org_id = p.id LEFT JOIN org_links ol ON r.org_id = ol.lid)"""


def to_count(expr: str) -> str:
    return f"CAST(trunc(TRY_CAST({expr} AS DECIMAL(38,6))) AS BIGINT)"


HISTORY_CTE = f"""typed_log AS (
  SELECT {trim_u('ds_id')} AS ds_id,
    CASE WHEN regexp_full_match(date_retrieved, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(date_retrieved AS DATE) END
      AS snapshot_date,
    CASE WHEN {trim_u('ds_name')} <> '' THEN ds_name END AS ds_name,
    {to_count('totals')} AS totals, {to_count('publications')} AS publications,
    {to_count('research_data')} AS research_data, {to_count('research_software')} AS research_software,
    {to_count('other_products')} AS other_products, seq
  FROM snapshot_log),
history AS (
  SELECT ds_id, snapshot_date, ds_name, totals, publications, research_data, research_software, other_products
  FROM (SELECT *, row_number() OVER (PARTITION BY ds_id, snapshot_date ORDER BY seq) AS rn
        FROM typed_log WHERE snapshot_date IS NOT NULL) WHERE rn = 1),
latest AS (SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history))"""


def snapshot_cte(as_of: str = "2025-03-01") -> str:
    return f"""src_counts AS (
  SELECT ds_id, count(*) AS totals, {type_counts()} FROM (
    SELECT unnest(list_distinct(source_ids)) AS ds_id, {type_key()} AS _type FROM products_dedup
    WHERE indexed_at < CAST(DATE '{as_of}' + INTERVAL 1 DAY AS TIMESTAMPTZ))
  WHERE ds_id IS NOT NULL GROUP BY ds_id),
snapshot AS (
  SELECT s.ds_id, s.ds_name, coalesce(c.totals, 0) AS totals, coalesce(c.publications, 0) AS publications,
    coalesce(c.research_data, 0) AS research_data, coalesce(c.research_software, 0) AS research_software,
    coalesce(c.other_products, 0) AS other_products, DATE '{as_of}' AS snapshot_date
  FROM (SELECT ds_id, min(ds_name) AS ds_name FROM links GROUP BY ds_id) s LEFT JOIN src_counts c USING (ds_id))"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
