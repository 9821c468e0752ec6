"""Identity clusters of graph organisations (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimon.functions.text import nonblank
from rimon.session import work_dir


def identity_edges(graph_orgs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Bipartite ``(org_id, key)`` edges: shared persistent ids and shared crosswalk RORs.

    Organisations are linked through a key node instead of pairwise, so a key
    claimed by very many organisations adds one edge per organisation, never
    one per pair.
    """
    pid_edges = (graph_orgs.select("org_id", F.explode("pids").alias("pid"))
                           .select("org_id", F.concat(F.lit("pid:"), F.lower(nonblank("pid"))).alias("key")))
    nodes = graph_orgs.select("org_id")
    xw = (crosswalk.select(F.col("org_id").alias("xw_org"),
                           F.concat(F.lit("ror:"), nonblank("ror")).alias("key"))
                   .filter(nonblank("xw_org").isNotNull()))
    ror_edges = xw.join(nodes, xw["xw_org"] == nodes["org_id"], "inner").select("org_id", "key")
    return pid_edges.unionByName(ror_edges).filter(F.col("key").isNotNull()).distinct()


def org_identity_clusters(graph_orgs: DataFrame, crosswalk: DataFrame,
                          max_iterations: int | None = None) -> DataFrame:
    """``(org_id, cluster, size)``: cluster is the smallest org id in the connected component.

    Min-label propagation over the bipartite graph: each key takes the
    smallest label of its organisations, each organisation the smallest label
    of its keys, and then the label of its label (pointer jumping, which
    shortens long chains geometrically instead of by one hop per round).  It
    runs until no label changes; a given ``max_iterations`` that is reached
    first raises instead of returning unfinished clusters.  Labels are
    checkpointed every round to keep the lineage short; each round is a few
    joins and map-side combined aggregations, and a label shared by a huge
    cluster is a skewed join key that adaptive execution splits.
    """
    spark = graph_orgs.sparkSession
    work_dir(spark)
    edges = identity_edges(graph_orgs, crosswalk).checkpoint(eager=True)
    labels = graph_orgs.select("org_id", F.col("org_id").alias("label")).distinct().checkpoint(eager=True)
    rounds = 0
    while True:
        if max_iterations is not None and rounds >= max_iterations:
            raise RuntimeError(f"identity clusters did not converge within {max_iterations} rounds")
        rounds += 1
        key_min = edges.join(labels, "org_id").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = edges.join(key_min, "key").groupBy("org_id").agg(F.min("key_label").alias("proposed"))
        step = labels.join(proposed, "org_id", "left").select(
            "org_id", F.least("label", F.coalesce("proposed", "label")).alias("label"))
        hop = step.select(F.col("org_id").alias("_via"), F.col("label").alias("_hop"))
        jumped = step.join(hop, step["label"] == hop["_via"], "left").select(
            "org_id", F.least("label", F.coalesce("_hop", "label")).alias("label"))
        old = labels.select("org_id", F.col("label").alias("_old"))
        new = (jumped.join(old, "org_id")
                     .select("org_id", "label", (F.col("label") < F.col("_old")).alias("_changed"))
                     .checkpoint(eager=True))
        changed = new.filter(F.col("_changed")).limit(1).count()
        labels = new.select("org_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("org_id", F.col("label").alias("cluster"), "size")
