"""Goal -> target -> indicator taxonomy from a triple table, and its JSON-LD records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOAL_CLASS = "https://kb.example/entity/Q900001"
INSTANCE_OF, PART_OF, CODE = "P31", "P361", "P6845"
GOAL, TARGET, INDICATOR = "sdg:Goal", "sdg:Target", "sdg:Indicator"
HIERARCHY_COLUMNS = ("goal", "goal_label", "target", "target_label", "indicator", "indicator_label", "code")


def _pred(name: str):
    return F.col("predicate").endswith(f"/{name}")


def match_hierarchy(triples: DataFrame, labels: DataFrame, goal_class: str = GOAL_CLASS) -> DataFrame:
    """Distinct goal/target/indicator chains with English labels and the optional indicator code.

    Goals are instances of ``goal_class``; targets are part of a goal and
    indicators part of a target.  Chains without an indicator drop out; an
    indicator with two parent targets gives two chains.
    """
    goals = (triples.filter(_pred(INSTANCE_OF) & (F.col("object") == goal_class))
                    .select(F.col("subject").alias("goal")).distinct())
    part_of = triples.filter(_pred(PART_OF)).select(F.col("subject").alias("child"),
                                                   F.col("object").alias("parent")).distinct()
    targets = part_of.join(goals, part_of["parent"] == goals["goal"]).select("goal", F.col("child").alias("target"))
    chains = (part_of.join(targets, part_of["parent"] == targets["target"])
                     .select("goal", "target", F.col("child").alias("indicator")))
    en = labels.filter(F.col("lang") == "en").groupBy("uri").agg(F.min("label").alias("label"))
    codes = triples.filter(_pred(CODE)).groupBy(F.col("subject").alias("uri")).agg(F.min("object").alias("code"))

    def label_of(df: DataFrame, col: str) -> DataFrame:
        lab = en.select(F.col("uri").alias(f"_{col}"), F.col("label").alias(f"{col}_label"))
        return df.join(lab, df[col] == lab[f"_{col}"], "left").drop(f"_{col}")

    out = label_of(label_of(label_of(chains, "goal"), "target"), "indicator")
    out = out.join(codes.withColumnRenamed("uri", "_ind"), out["indicator"] == F.col("_ind"), "left").drop("_ind")
    return out.select(*HIERARCHY_COLUMNS)


def taxonomy_nodes(chains: DataFrame) -> DataFrame:
    """Goal, target and indicator nodes with sorted distinct child sets; a URI may appear per level."""
    goals = chains.groupBy(F.col("goal").alias("uri")).agg(
        F.min("goal_label").alias("label"), F.array_sort(F.collect_set("target")).alias("children"))
    targets = chains.groupBy(F.col("target").alias("uri")).agg(
        F.min("target_label").alias("label"), F.array_sort(F.collect_set("indicator")).alias("children"))
    indicators = chains.groupBy(F.col("indicator").alias("uri")).agg(
        F.min("indicator_label").alias("label"), F.min(F.when(F.col("code") != "", F.col("code"))).alias("code"))
    none = F.lit(None).cast("string")
    return (goals.select(F.lit(GOAL).alias("node_type"), "uri", "label", "children", none.alias("code"))
            .unionByName(targets.select(F.lit(TARGET).alias("node_type"), "uri", "label", "children",
                                        none.alias("code")))
            .unionByName(indicators.select(F.lit(INDICATOR).alias("node_type"), "uri", "label",
                                           F.array().cast("array<string>").alias("children"), "code")))


def jsonld_records(nodes: DataFrame) -> DataFrame:
    """``(uri, node_type, record)``: one compact JSON-LD object per node; NULL fields omitted."""
    source = F.regexp_extract("uri", r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]+/)", 1)
    record = F.to_json(F.struct(
        F.col("uri").alias("@id"),
        F.col("node_type").alias("@type"),
        F.when(F.col("label").isNotNull(),
               F.struct(F.col("label").alias("@value"), F.lit("en").alias("@language"))).alias("label"),
        F.when(source != "", source).alias("source"),
        F.when(F.col("node_type") == GOAL, F.col("children")).alias("hasTarget"),
        F.when(F.col("node_type") == TARGET, F.col("children")).alias("hasIndicator"),
        F.col("code").alias("indicatorCode")))
    return nodes.select("uri", "node_type", record.alias("record"))


BINDING_SCHEMA = "results struct<bindings: array<map<string, struct<type:string, value:string>>>>"
BINDING_VARS = (("goal", "goal"), ("goal_label", "goalLabel"), ("target", "target"),
                ("target_label", "targetLabel"), ("indicator", "indicator"),
                ("indicator_label", "indicatorLabel"), ("code", "code"))


def jsonld_context(vocabulary: str = "https://example.org/sdg-taxonomy/") -> dict:
    """What the terms of :func:`jsonld_records` mean; ``vocabulary`` is the address of the taxonomy's own terms."""
    links = {term: {"@id": f"sdg:{term}", "@type": "@id"} for term in ("hasTarget", "hasIndicator")}
    return {"sdg": vocabulary, "indicatorCode": "sdg:indicatorCode", **links,
            "label": "http://www.w3.org/2000/01/rdf-schema#label", "source": "http://purl.org/dc/terms/source"}


def parse_bindings(documents: DataFrame, body: str = "body") -> DataFrame:
    """Flatten stored SPARQL JSON result documents into one row per binding.

    Keeps every column of ``documents`` except the body and adds ``position``
    (1-based binding index inside its document) and the seven variables;
    an unbound optional variable is NULL.
    """
    doc = F.from_json(body, BINDING_SCHEMA)
    keep = [c for c in documents.columns if c != body]
    rows = documents.select(*keep, F.posexplode(doc["results"]["bindings"]).alias("pos", "b"))
    return rows.select(*keep, (F.col("pos") + 1).cast("int").alias("position"),
                       *[F.col("b")[var]["value"].alias(name) for name, var in BINDING_VARS])
