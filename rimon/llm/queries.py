"""The corpus operators applied to whole tables: functions of ``(spark, data_dir)``.

``data_dir`` holds one ``<table>.parquet`` for each table.  Tokenizer files are
found by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimon.llm import (chunk_dedup, decontamination, fingerprints, language_id, near_duplicates, packing, quality_model,
                       quality_rules, repeated_text, secret_ledger)
from rimon.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def tokenizer_json(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, a few megabytes, to be sent along with the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled documents."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    scored = quality_model.score_quality(docs, labels, ~held_out())
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether the rules keep it."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_exclamations", "n_stop_words", "n_lines")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and which items."""
    found = decontamination.find_benchmark(table(spark, data_dir, "documents").select("doc_id", "text"),
                                           table(spark, data_dir, "benchmark"))
    hits = F.col("contamination.hits")
    covered = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["end"] - 1))))
    items = F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["item_id"])))
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), F.size(covered).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hits) > 0).alias("contaminated"))


def find_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: counts by kind and all places as ``kind:start:end``.

    ``ledger`` is a shared folder that tells later runs which texts were scanned; without it, this run starts a new one.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    located = secret_ledger.locate_findings(docs, secret_ledger.update_ledger(docs, ledger or fresh_dir(spark, "secret-ledger")))
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    joined = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return located.select("doc_id", count("assign"), count("access"), count("hex"),
                          F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without text of 100 bytes or more that occurs earlier."""
    left = repeated_text.remove_repeated_text(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it stands for it."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents")).drop("version")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~held_out()))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.col("language.rejected").alias("rejected"))


def remove_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the content-defined chunks that an earlier document holds."""
    left = chunk_dedup.remove_repeated_chunks(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.col("kept").cast("string").alias("text"))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal digits, and the group of close fingerprints that it belongs to."""
    found = fingerprints.group_by_fingerprint(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
