"""Harvesting endpoints: curation, candidate requests, reply parsing and the audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimon.functions.oai import FORMAT_ALIASES, FORMAT_NAMES, format_flags, parse_formats, prefix_list
from rimon.functions.text import is_blank, is_indexed, source_classes, strip_text
from rimon.functions.urls import clean_endpoint, endpoint_candidates, request_url
from rimon.operators.graph import source_types
from rimon.operators.history import latest_date
from rimon.operators.tables import keep_first, keep_last, stack

FLAG_COLUMNS = tuple(FORMAT_ALIASES)
AUDIT_COLUMNS = ("org_id", "ds_id", "endpoint", "oai_status", "oai_error", "metadata_prefixes_detected",
                 *FLAG_COLUMNS, "tested_at")
# Curated sheet yes/no and contact columns: output name -> sheet header.
CURATED_FLAGS = {
    "registered": "is_geregistreerd",
    "in_portal": "in_portal",
    "required": "wenselijk",
    "centrally_managed": "akkoord_centraal_nl_beheer",
    "admin_email": "admin_email",
}


def clean_endpoints(curated: DataFrame) -> DataFrame:
    """One row per curated row: trimmed source id and one endpoint URL or NULL."""
    return curated.select(F.col("seq").cast("bigint").alias("seq"),
                          strip_text("openaire_datasource_id").alias("ds_id"),
                          clean_endpoint("oai_endpoint").alias("endpoint"),
                          *[F.col(src).alias(name) for name, src in CURATED_FLAGS.items()])


def kept_endpoints(cleaned: DataFrame) -> DataFrame:
    """Per source id, the curated row with the smallest ``seq`` among rows with an endpoint."""
    return keep_first(cleaned.filter(F.col("endpoint").isNotNull()), "ds_id", "seq")


def apply_curated_endpoints(links: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Each source link with its curated endpoint (NULL if none) and an ``updated`` flag."""
    kept = kept_endpoints(cleaned).select("ds_id", "endpoint")
    j = links.select("org_id", "ds_id").join(kept, "ds_id", "left")
    return j.select("org_id", "ds_id", "endpoint", F.col("endpoint").isNotNull().alias("updated"))


def endpoint_requests(cleaned: DataFrame) -> DataFrame:
    """Ordered candidate request URLs for every distinct curated endpoint."""
    eps = (cleaned.select("endpoint").filter(F.col("endpoint").isNotNull()).distinct()
                  .withColumn("_raw", strip_text("endpoint")))
    return (eps.select("endpoint", F.posexplode(endpoint_candidates("_raw")).alias("pos", "candidate"))
               .select("endpoint", (F.col("pos") + 1).cast("int").alias("position"), "candidate",
                       request_url("candidate").alias("request_url")))


def parse_oai_replies(responses: DataFrame) -> DataFrame:
    """Prefixes (document order, repeats kept) or an error text per captured reply body."""
    parsed = responses.filter(F.col("body").isNotNull()).select(
        "request_url", parse_formats("body").alias("p"))
    return parsed.select("request_url", F.col("p.prefixes").alias("prefixes"), F.col("p.error").alias("error"))


def reply_failure(parse_error: Column | str) -> Column:
    """Why a captured reply with ``status``, ``transport_error`` and ``has_body`` is no list of formats; NULL if it is one."""
    return (F.when(F.col("transport_error").isNotNull(), F.col("transport_error"))
             .when(F.col("status") >= 400, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
             .when(~F.coalesce("has_body", F.lit(False)), F.lit("no response"))
             .otherwise(parse_error if isinstance(parse_error, Column) else F.col(parse_error)))


def endpoint_outcome_changes(probes: DataFrame) -> DataFrame:
    """Request URLs that broke or recovered since the run before in which they were probed.

    Of several attempts in a run the last counts.  ``message`` is the failure of the
    run that failed.  A URL that fails in another way than before hasn't changed.
    """
    last = keep_last(probes.select("request_url", "run_date", "fetched_at", "status", "transport_error", "body"),
                     ["request_url", "run_date"], "fetched_at")
    parsed = last.select("*", F.col("body").isNotNull().alias("has_body"), parse_formats("body").alias("parsed"))
    judged = parsed.select("request_url", "run_date", reply_failure("parsed.error").alias("failure"))
    order = Window.partitionBy("request_url").orderBy("run_date")
    beside = judged.select("*", F.lag("run_date").over(order).alias("prev_run_date"), F.lag("failure").over(order).alias("before"))
    broke = F.col("failure").isNotNull()
    return (beside.filter(F.col("prev_run_date").isNotNull() & (broke != F.col("before").isNotNull()))
                  .select("request_url", "run_date", "prev_run_date", F.when(broke, "broke").otherwise("recovered").alias("change"),
                          F.coalesce("failure", "before").alias("message")))


def candidate_outcomes(requests: DataFrame, responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per (endpoint, candidate): success flag, prefixes and the failure message."""
    resp = responses.select("request_url", "status", "transport_error", F.col("body").isNotNull().alias("has_body"))
    j = (requests.join(resp, "request_url", "left").join(parsed, "request_url", "left"))
    message = reply_failure("error")
    return j.select("endpoint", "position", "candidate", "status", "prefixes", message.isNull().alias("success"), message.alias("message"))


def endpoint_results(requests: DataFrame, responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per distinct endpoint: status, error text, detected prefixes and flags.

    The first successful candidate (by position) gives ``ok``; otherwise the
    messages of all candidates, in position order, form the error.  Each
    endpoint has at most a few candidates, so the per-endpoint lists are small.
    """
    outcomes = candidate_outcomes(requests, responses, parsed)
    agg = outcomes.groupBy("endpoint").agg(
        F.min_by("prefixes", F.when(F.col("success"), F.col("position"))).alias("ok_prefixes"),
        F.max("success").alias("ok"),
        F.array_sort(F.collect_list(F.struct("position", F.concat_ws(": ", "candidate", "message").alias("m"))))
         .alias("msgs"))
    ok = F.col("ok")
    prefixes = F.when(ok, F.col("ok_prefixes"))
    flags = format_flags(F.coalesce(prefixes, F.array().cast("array<string>")))
    return agg.select(
        "endpoint",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("oai_status"),
        F.when(~ok, F.array_join(F.transform("msgs", lambda s: s["m"]), "; ")).alias("oai_error"),
        F.when(ok, prefix_list(prefixes)).alias("metadata_prefixes_detected"),
        *[(ok & flag).alias(name) for name, flag in flags.items()])


def audit_endpoints(curated_links: DataFrame, requests: DataFrame, responses: DataFrame,
                    parsed: DataFrame, tested_at: dt.datetime) -> DataFrame:
    """Audit every source link's endpoint from captured replies.

    Results are computed once per distinct endpoint and joined back to the
    links; a link without endpoint is ``missing_endpoint`` with no error.
    Malformed replies only ever produce error rows.
    """
    results = endpoint_results(requests, responses, parsed)
    j = curated_links.join(results, "endpoint", "left")
    has = F.col("endpoint").isNotNull()
    return j.select(
        "org_id", "ds_id", "endpoint",
        F.when(has, F.coalesce("oai_status", F.lit("error"))).otherwise(F.lit("missing_endpoint")).alias("oai_status"),
        F.when(has, F.col("oai_error")).alias("oai_error"),
        F.when(has, F.col("metadata_prefixes_detected")).alias("metadata_prefixes_detected"),
        *[F.coalesce(has & F.col(c), F.lit(False)).alias(c) for c in FLAG_COLUMNS],
        F.lit(tested_at).cast("timestamp").alias("tested_at"))


def coverage_summary(audit: DataFrame, links: DataFrame) -> DataFrame:
    """Nine named counts of endpoint coverage over the audit rows (one per link)."""
    j = audit.join(links.select("org_id", "ds_id", "ds_type", "compatibility"), ["org_id", "ds_id"], "left")
    cls = source_classes("ds_type")
    metrics = [
        ("has_endpoint", ~is_blank("endpoint")),
        ("passed", F.col("oai_status") == "ok"),
        ("failed", F.col("oai_status") == "error"),
        ("indexed", is_indexed("compatibility")),
        ("cris_with_cerif", cls["is_cris"] & F.col("detected_support_oai_cerif_openaire")),
        ("literature_with_oai_openaire", cls["is_literature"] & F.col("detected_support_oai_openaire")),
        ("data_with_data_format", cls["is_data"] & F.col("detected_support_openaire_data")),
        ("nl_didl", F.col("detected_support_nl_didl")),
        ("rioxx", F.col("detected_support_rioxx")),
    ]
    one = j.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in metrics])
    return stack(one, [], [(name, F.col(name)) for name, _ in metrics], "metric", "n")


def compatibility_matrix(links: DataFrame) -> DataFrame:
    """Link rows per (source type, compatibility), zero-filled over both label sets."""
    from rimon.operators.tables import dense_grid
    labelled = links.select(F.coalesce("ds_type", F.lit("Unknown")).alias("ds_type"),
                            F.coalesce("compatibility", F.lit("Unknown")).alias("compatibility"))
    counts = labelled.groupBy("ds_type", "compatibility").agg(F.count(F.lit(1)).alias("n"))
    return dense_grid(counts, "ds_type", "compatibility", "n")


def format_support_by_type(audit: DataFrame, links: DataFrame) -> DataFrame:
    """Per source type and format: distinct audited sources and those supporting it."""
    per_src = audit.groupBy("ds_id").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS])
    typed = per_src.join(source_types(links).select("ds_id", "ds_type"), "ds_id", "left").withColumn(
        "ds_type", F.coalesce("ds_type", F.lit("Unknown")))
    agg = typed.groupBy("ds_type").agg(F.count(F.lit(1)).alias("n_sources"),
                                       *[F.count_if(c).alias(c) for c in FLAG_COLUMNS])
    return stack(agg, ["ds_type", "n_sources"], [(FORMAT_NAMES[c], F.col(c)) for c in FLAG_COLUMNS],
                 "format", "n_supporting").select("ds_type", "format", "n_sources", "n_supporting")


def endpoint_failures(audit: DataFrame) -> DataFrame:
    """Distinct failing endpoints with their error and how many links and sources they affect."""
    return (audit.filter(F.col("oai_status") == "error")
                 .groupBy("endpoint")
                 .agg(F.min("oai_error").alias("oai_error"), F.count(F.lit(1)).alias("n_links"),
                      F.count_distinct("ds_id").alias("n_sources")))


def endpoint_status(responses: DataFrame) -> DataFrame:
    """Per reply: status, ok (the body yields prefixes) and the audit's candidate message."""
    parsed = responses.select("request_url", "status", "transport_error", "fetched_at", F.col("body").isNotNull().alias("has_body"),
                              F.when(F.col("body").isNotNull(), parse_formats("body")).alias("p"))
    return parsed.select("request_url", "status", F.col("p.prefixes").isNotNull().alias("ok"),
                         reply_failure("p.error").alias("message"), "fetched_at")


def source_problems(audit: DataFrame, links: DataFrame, history: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every problem of every linked source, with the contact to write to: ``(ds_id, problem, admin_email)``.

    Counts are judged at the history's greatest date, over all sources, and compared with the date before it.
    """
    last = latest_date(history)
    previous = history.filter(F.col("snapshot_date") < last).agg(F.max("snapshot_date")).scalar()
    totals_on = lambda date, name: history.filter(F.col("snapshot_date") == date).select("ds_id", F.struct("totals").alias(name))
    outcome = audit.groupBy("ds_id").agg(F.collect_set("oai_status").alias("outcomes"))
    indexed = links.groupBy("ds_id").agg(F.bool_or(is_indexed("compatibility")).alias("indexed"))
    contact = strip_text("admin_email")
    contacts = keep_first(cleaned.select("ds_id", "seq", contact.alias("admin_email")).filter(F.col("admin_email") != ""), "ds_id", "seq")
    facts = (indexed.join(outcome, "ds_id", "left").join(totals_on(last, "now"), "ds_id", "left")
                    .join(totals_on(previous, "before"), "ds_id", "left").join(contacts.drop("seq"), "ds_id", "left"))
    now, counted = F.col("now.totals"), F.col("now").isNotNull()
    rules = {
        "no_endpoint": F.array_contains("outcomes", "missing_endpoint"),
        "endpoint_failed": F.array_contains("outcomes", "error"),
        "not_indexed": ~F.col("indexed"),
        "not_counted": ~counted,
        "zero_total": counted & (F.coalesce(now, F.lit(0)) <= 0),
        "shrunk": (now > 0) & (now < F.col("before.totals")),
    }
    problems = F.array_compact(F.array(*(F.when(found, F.lit(problem)) for problem, found in rules.items())))
    return facts.select("ds_id", F.explode(problems).alias("problem"), "admin_email")
