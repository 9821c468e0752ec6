"""Organisations with similar names, compared by the weighted three-character parts of the names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimon.functions.text import nonblank


def plain_name(name: str) -> Column:
    """The trimmed, lower-cased name with single spaces inside; NULL if blank."""
    return F.lower(F.regexp_replace(nonblank(name), r"(?U)\s+", " "))


def parts_of(name: Column) -> Column:
    """All distinct runs of three characters of the name with a space before and after it."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.substring(padded, i, F.lit(3))))


def suggest_org_ids(unresolved: DataFrame, graph_orgs: DataFrame, least: float = 0.6) -> DataFrame:
    """``(seq, org_id, legal_name, score)``: graph organisations whose name is like that of an unresolved one.

    ``score`` is the weight of the parts that both names have, divided by the weight of those that either has.  A
    part weighs the less, the more graph organisations have it.  All pairs with a score of at least ``least`` appear.

    Such a pair shares at least one of the rarest parts of each name: those before the rest falls below ``least``
    of the name's weight.  So names meet only by these, not by the common parts that most names have.
    """
    wanted = unresolved.select("seq", plain_name("org_name").alias("name")).filter(F.col("name").isNotNull())
    orgs = graph_orgs.select("org_id", "legal_name", plain_name("legal_name").alias("name")).filter(F.col("name").isNotNull())
    held = orgs.select(F.explode(parts_of(F.col("name"))).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = graph_orgs.agg(F.count(F.lit(1))).scalar()

    names = (wanted.select("name", F.lit(True).alias("wanted"), F.lit(False).alias("known"))
                   .union(orgs.select("name", F.lit(False), F.lit(True)))
                   .groupBy("name").agg(F.max("wanted").alias("wanted"), F.max("known").alias("known")))
    weight = F.log(1 + total / (1 + F.coalesce("n", F.lit(0))))
    weighted = names.select("*", F.explode(parts_of(F.col("name"))).alias("part")).join(held, "part", "left").withColumn("weight", weight)
    # One name's parts, from the most common one to the rarest.
    upwards = Window.partitionBy("name").orderBy("weight", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.struct("weight", "part")
    profiles = (weighted.withColumn("rest", F.sum("weight").over(upwards)).groupBy("name", "wanted", "known")
                        .agg(F.array_sort(F.collect_list(part)).alias("parts"), F.collect_list(F.struct("rest", "part")).alias("ranked")))
    weigh = lambda parts: F.aggregate(parts, F.lit(0.0), lambda sum_, p: sum_ + p["weight"])
    # A little less than ``least``, so that rounding loses no pair.
    rare = F.transform(F.filter("ranked", lambda p: p["rest"] >= (least - 1e-9) * F.col("weight")), lambda p: p["part"])
    keyed = profiles.withColumn("weight", weigh(F.col("parts"))).select("name", "wanted", "known", "parts", "weight", F.explode(rare).alias("part"))
    side = lambda flag, prefix: keyed.filter(flag).select("part", *(F.col(c).alias(f"{prefix}_{c}") for c in ("name", "parts", "weight")))
    both = weigh(F.array_intersect("a_parts", "b_parts"))
    pairs = (side("wanted", "a").join(side("known", "b"), "part")
                 .filter(F.least("a_weight", "b_weight") >= (least - 1e-9) * F.greatest("a_weight", "b_weight"))
                 .select("a_name", "b_name", (both / (F.col("a_weight") + F.col("b_weight") - both)).alias("score"))
                 .filter(F.col("score") >= least).distinct())
    return (pairs.join(wanted.withColumnRenamed("name", "a_name"), "a_name").join(orgs.withColumnRenamed("name", "b_name"), "b_name")
                 .select("seq", "org_id", "legal_name", "score"))
