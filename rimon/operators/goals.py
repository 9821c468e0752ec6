"""Which goals and targets of the taxonomy research products are about, judged by their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimon.operators.registry import dedupe_by_id
from rimon.operators.taxonomy import GOAL, GOAL_CLASS, INSTANCE_OF, PART_OF, TARGET
from rimon.session import fresh_dir

# A label begins with its level's name and its number, as in "Goal 3:" or "Target 1.2", which say nothing about its subject.
LABEL_HEADING = r"^\s*\p{L}+\s+\d+(?:\.\w+)*\s*:?\s*"


def words_of(text: Column) -> Column:
    """The distinct lower-cased words of three or more letters; none for NULL."""
    return F.array_distinct(F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}{3,})")), F.array().cast("array<string>")))


def label_terms(triples: DataFrame, labels: DataFrame, goal_class: str = GOAL_CLASS) -> DataFrame:
    """``(goal, uri, node_type, label, term)``: the words of the English labels of all goals and of their targets.

    A target of two goals is listed under both.  Goals need no targets, nor targets indicators.
    """
    related = lambda name: triples.filter(F.col("predicate").endswith(f"/{name}"))
    goals = related(INSTANCE_OF).filter(F.col("object") == goal_class).select(F.col("subject").alias("goal")).distinct()
    targets = related(PART_OF).select(F.col("object").alias("goal"), F.col("subject").alias("uri")).distinct().join(goals, "goal")
    nodes = goals.select("goal", F.col("goal").alias("uri"), F.lit(GOAL).alias("node_type")).union(
        targets.select("goal", "uri", F.lit(TARGET).alias("node_type")))
    english = labels.filter(F.col("lang") == "en").groupBy("uri").agg(F.min("label").alias("label"))
    return nodes.join(english, "uri").select(
        "goal", "uri", "node_type", "label", F.explode(words_of(F.regexp_replace("label", LABEL_HEADING, ""))).alias("term"))


def weighted_index(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, nodes)``: all goals and targets that each term speaks for, each with the weights of all its terms."""
    # Each title also counts as one empty word, which tells how many there are.
    words = F.when(F.col("main_title").isNotNull(), F.array_append(words_of(F.col("main_title")), F.lit("")))
    seen = titles.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = F.coalesce(seen.filter("term = ''").select("n").scalar(), F.lit(0))
    weight = F.log((total + 1) / (F.coalesce("n", F.lit(0)) + 1))
    names = terms.filter(F.col("node_type") == GOAL).select("goal", F.col("label").alias("goal_label")).distinct()
    nodes = (terms.join(seen, "term", "left").withColumn("weight", weight).groupBy("goal", "uri", "node_type", "label")
                  .agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("parts"))
                  .join(names, "goal", "left"))
    node = F.struct("goal", "goal_label", "uri", "node_type", "label", "parts")
    return nodes.select(F.explode("parts.term").alias("term"), node.alias("node")).groupBy("term").agg(F.collect_list("node").alias("nodes"))


def tag_products(products: DataFrame, terms: DataFrame, least: float = 0.6) -> DataFrame:
    """``(product_id, node_type, uri, label, score, terms)``: the goals and targets that each product is about.

    A term weighs the more, the fewer titles have it.  A product is about a node if its title
    holds words with at least ``least`` of the weight of the node's label (``score``), and two
    of them unless the label has only one.  A product about a target is also about the target's goal,
    which then shows the better of both scores and the words behind it.  Titles that are missing match nothing.

    Titles are dealt out by product once.  Each is then compared with the nodes that share a word with it where
    it lies, so neither its words nor its near misses are written to disk.
    """
    titles = dedupe_by_id(products.select("product_id", "main_title").repartition("product_id"), "main_title")
    index = weighted_index(titles, terms)
    # Stored, so that Spark knows how small it is and needn't deal out all title words to look them up.
    path = fresh_dir(products.sparkSession, "goal-terms")
    index.write.parquet(path)
    index = products.sparkSession.read.schema(index.schema).parquet(path)

    held = titles.select("product_id", words_of(F.col("main_title")).alias("held"))
    near = held.select("product_id", "held", F.explode("held").alias("term")).join(index, "term").select("*", F.inline("nodes"))
    both = near.withColumn("both", F.filter("parts", lambda part: F.array_contains("held", part["term"])))
    weight = lambda parts: F.aggregate(parts, F.lit(0.0), lambda so_far, part: so_far + part["weight"])
    # A node comes up once for each word that it shares with the title; the first of them stands for all.
    # Scores are rounded, so that the order of additions can't decide.
    about = (both.filter((F.col("both")[0]["term"] == F.col("term")) & (F.size("both") >= F.least(F.size("parts"), F.lit(2))))
                 .withColumn("score", F.round(weight("both") / F.nullif(weight("parts"), F.lit(0.0)), 6))
                 .filter(F.col("score") >= least))
    row = lambda kind, uri, label: F.struct(kind.alias("node_type"), F.col(uri).alias("uri"), F.col(label).alias("label"))
    goal, own = row(F.lit(GOAL), "goal", "goal_label"), row(F.col("node_type"), "uri", "label")
    tagged = about.select("product_id", F.struct("score", F.col("both.term").alias("terms")).alias("evidence"),
                          F.inline(F.when(F.col("node_type") == GOAL, F.array(goal)).otherwise(F.array(goal, own))))
    return tagged.groupBy("product_id", "node_type", "uri", "label").agg(F.max("evidence").alias("best")).select(
        "product_id", "node_type", "uri", "label", "best.*")
