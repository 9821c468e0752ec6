"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each function takes ``(spark, docs,
data_dir)``, works on everything that the stage before kept, and returns the
columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimon.llm import decontamination, language_id, near_duplicates, packing, secret_ledger
from rimon.llm.queries import table, tokenizer_json
from rimon.llm.spans import version_of
from rimon.llm.storage import stored
from rimon.session import fresh_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` named by number, so that no operator's own column replaces one."""
    return docs.toDF(*[name if name in ("doc_id", "text") else f"_{k}" for k, name in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a language model recognises; ``lang`` keeps what the source says."""
    model, rows = language_id.train_language_model(docs), numbered(docs)
    found = language_id.identify_language(rows, model).filter(~F.col("language.rejected"))
    return found.select(rows.columns).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay; so do rows that repeat a kept document's id and text.
    Rows that share an id but not a text are judged each by its own text.
    """
    groups, rows = near_duplicates.group_near_duplicates(docs), numbered(docs)
    gone = groups.filter(~F.col("kept")).select("doc_id", "version").distinct()
    kept = rows.withColumn("version", version_of()).join(gone, ["doc_id", "version"], "left_anti")
    return kept.select(rows.columns).toDF(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    rows = numbered(docs)
    found = decontamination.find_benchmark(rows, table(spark, data_dir, "benchmark"))
    return found.filter(F.size("contamination.hits") == 0).select(rows.columns).toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    rows = numbered(docs)
    located = secret_ledger.locate_findings(rows, secret_ledger.update_ledger(rows, fresh_dir(spark, "secret-ledger")))
    clean = located.withColumn("text", secret_ledger.redacted())
    if "n_chars" in docs.columns:
        counted = rows.columns[docs.columns.index("n_chars")]
        clean = clean.withColumn(counted, F.when(F.size("findings") > 0, F.length("text").cast(rows.schema[counted].dataType))
                                 .otherwise(F.col(counted)))
    return clean.select(rows.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, cut into sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result; what every other stage keeps is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
