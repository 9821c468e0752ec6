"""Plan shapes of the product reports: pruned scans, no pairwise joins, no Python in the plan.

The products table is by far the largest input, so these plans decide how
the reports scale.  Each report must read only the columns it uses, must not
plan a cartesian or nested-loop join, and must stay in JVM expressions.
"""

from __future__ import annotations

import re

import pytest

from rimon.plans import history, publications, registry, taxonomy

# Report -> the only top-level product columns it may read.
PRODUCT_READS = {
    publications.count_by_year: {"publication_date"},
    publications.count_by_access: {"best_access_right"},
    publications.count_by_country: {"countries"},
    publications.filter_by_country: {"product_id", "countries"},
    publications.source_year_counts: {"product_id", "source_ids", "publication_date"},
    publications.open_access_share_by_org: {"product_id", "org_ids", "best_access_right"},
    publications.country_pairs: {"product_id", "countries"},
    publications.top_authors_by_pid: {"product_id", "authors"},
    publications.author_pid_coverage: {"product_id", "source_ids", "authors"},
    publications.org_country_mix: {"product_id", "org_ids", "countries"},
    publications.validate_products: {"product_id", "product_type", "source_ids"},
    publications.approx_distinct_authors_by_source: {"source_ids", "authors", "product_id"},
    registry.scenario_metrics: {"product_id", "product_type", "org_ids", "source_ids"},
    history.snapshot_counts: {"product_id", "product_type", "source_ids", "indexed_at"},
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _product_reads(plan: str) -> set[str]:
    """Top-level columns that the products scans output (nested pruning aside)."""
    cols = set()
    for names in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*?products\.parquet", plan):
        cols |= {re.sub(r"#\d+L?$", "", n.strip()) for n in names.split(",") if n.strip()}
    return cols


@pytest.mark.parametrize("job", list(PRODUCT_READS), ids=lambda j: j.__name__)
def test_product_report_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    reads = _product_reads(plan)
    assert reads, "the report must scan products"
    assert reads <= PRODUCT_READS[job], f"reads more than it needs: {sorted(reads - PRODUCT_READS[job])}"
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)


def test_year_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    from rimon.sources.tables import read_table
    df = read_table(spark, sf001, "products").filter(F.col("publication_date") >= "2020-01-01").select("product_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(publication_date), GreaterThanOrEqual(publication_date" in plan


# Reports over products alone: every aggregation must be hash-based (map-side combined, no sort).
PRODUCT_ONLY = [publications.count_by_year, publications.count_by_access, publications.count_by_country,
                publications.source_year_counts, publications.open_access_share_by_org, publications.country_pairs,
                publications.top_authors_by_pid, publications.author_pid_coverage, publications.org_country_mix,
                publications.dedupe_products, publications.validate_products]


@pytest.mark.parametrize("job", PRODUCT_ONLY, ids=lambda j: j.__name__)
def test_product_aggregations_are_hash_based(spark, sf001, job):
    assert "SortAggregate" not in _plan(job(spark, sf001))


def test_latest_snapshot_prunes_history_partitions(spark, odd, tmp_path):
    from rimon.operators import history as hist
    from rimon.plans.stages import Stages
    path = str(tmp_path / "history")
    Stages(spark, odd).history.write.partitionBy("snapshot_date").parquet(path)
    stored = spark.read.parquet(path)
    latest = hist.latest_rows(stored)
    plan = _plan(latest)
    filters = [line.split("PartitionFilters:")[1] for line in plan.splitlines() if "FileScan parquet" in line]
    # The latest date is a subquery evaluated before the scan, so only its partition is listed.
    assert any(re.search(r"\(snapshot_date#\d+ = Subquery", f) for f in filters), filters
    last = stored.agg({"snapshot_date": "max"}).first()[0]
    assert {r.snapshot_date for r in latest.collect()} == {last}


def test_titles_are_dealt_out_once_to_tag_products(spark, sf001):
    plan = _plan(taxonomy.tag_products_by_goal(spark, sf001))
    assert plan.count("Exchange hashpartitioning(product_id") == plan.count("Exchange hashpartitioning") == 1
