"""Shared stage results of one data folder, built lazily and reused within a job."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rimon.operators import endpoints as ep
from rimon.operators import graph, history as hist, overview as ov, registry as reg
from rimon.operators.mart import build_source_mart
from rimon.sources.tables import Tables

AS_OF = dt.date(2025, 3, 1)
TESTED_AT = dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


class Stages:
    """The monitoring pipeline's intermediate tables for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                 tested_at: dt.datetime = TESTED_AT):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.as_of = as_of
        self.tested_at = tested_at

    @cached_property
    def cleaned(self) -> DataFrame:
        return reg.clean_registry(self.t.org_registry)

    @cached_property
    def resolved(self) -> DataFrame:
        return reg.resolve_org_ids(self.cleaned, self.t.graph_orgs)

    @cached_property
    def links(self) -> DataFrame:
        return graph.link_sources(self.t.source_pages)

    @cached_property
    def enriched(self) -> DataFrame:
        return reg.enrich_orgs(self.resolved, self.t.products, self.links)

    @cached_property
    def history(self) -> DataFrame:
        return hist.clean_history(self.t.snapshot_log)[0]

    @cached_property
    def quarantine(self) -> DataFrame:
        return hist.clean_history(self.t.snapshot_log)[1]

    @cached_property
    def snapshot(self) -> DataFrame:
        return hist.snapshot_counts(self.links, self.t.products, self.as_of)

    @cached_property
    def cleaned_endpoints(self) -> DataFrame:
        return ep.clean_endpoints(self.t.curated_sources)

    @cached_property
    def curated_links(self) -> DataFrame:
        return ep.apply_curated_endpoints(self.links, self.cleaned_endpoints)

    @cached_property
    def requests(self) -> DataFrame:
        return ep.endpoint_requests(self.cleaned_endpoints)

    @cached_property
    def parsed_replies(self) -> DataFrame:
        return ep.parse_oai_replies(self.t.oai_responses)

    @cached_property
    def audit(self) -> DataFrame:
        return ep.audit_endpoints(self.curated_links, self.requests, self.t.oai_responses,
                                  self.parsed_replies, self.tested_at)

    @cached_property
    def mart(self) -> DataFrame:
        return build_source_mart(self.audit, self.history, self.enriched, self.links)

    @cached_property
    def matched(self) -> DataFrame:
        return reg.match_orgs(self.cleaned, self.t.org_crosswalk)

    @cached_property
    def overview(self) -> DataFrame:
        return ov.org_source_overview(self.matched, self.audit, self.links, self.cleaned_endpoints)
