"""Rule-based quality filter: a table of thresholds compiled into one projection.

Everything is built-in Spark functions on one row at a time: no shuffle, no
Python, and a document's length is the only bound on its cost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it", "for", "was", "on", "are", "as",
    "by", "this", "from",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "dans", "est", "pour", "par", "sur", "pas",
    "der", "die", "das", "und", "den", "von", "mit", "zu", "ein", "eine", "ist", "nicht", "auf", "dem", "im", "sich",
    "el", "los", "las", "y", "en", "por", "con", "para", "no", "se", "una", "su", "al", "lo", "del",
)


class Rule(NamedTuple):
    """A statistic, divided by another if one is named, must lie between the bounds given."""

    statistic: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def passed(self) -> Column:
        value = F.col(self.statistic)
        if self.per:
            value = value / F.greatest(F.col(self.per), F.lit(1))
        return ((value >= self.low if self.low is not None else F.lit(True))
                & (value <= self.high if self.high is not None else F.lit(True)))


#: Too short or mostly repeating itself.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("n_repeat_words", per="n_words", high=0.5),
)

RULES = (
    Rule("word_chars", per="n_words", low=2, high=14),
    Rule("n_symbols", per="n_words", high=0.1),
    Rule("n_exclamations", per="n_words", high=0.1),
    Rule("n_stop_words", per="n_words", low=0.05),
    Rule("n_dup_lines", per="n_lines", high=0.4),
)


def _count_of(characters: str) -> Column:
    return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")


def _hash_of(window: list[Column]) -> Column:
    return F.xxhash64(*window)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, each over the whole text.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts the
    words of three-word windows that the text holds at least twice: each window
    becomes one number, its hash above its position, so that sorting brings equal
    windows together and still tells where they are.  Those with equal hashes are then
    compared by their words.
    """
    text = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    words = text.select(
        "doc_id", F.array_remove(F.split("text", SPACE), "").alias("words"), lines.alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"), _count_of("!").alias("n_exclamations"))
    n = F.size("words")
    counted = words.select(
        "doc_id", "words", "word_chars", "n_symbols", "n_exclamations", n.cast("long").alias("n_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(n.cast("long"))).alias("bits"))
    words_at = lambda i: [F.get("words", i + k) for k in range(3)]
    window = F.transform(
        F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.call_function("shiftleft", _hash_of(words_at(i)), F.col("bits"))
        .bitwiseOR(i.cast("long")))
    windows = counted.withColumn("windows", F.sort_array(window))

    def has_equal(i: Column, equals: Callable[[Column], Column]) -> Column:
        """Whether the sorted window before or after the one at ``i`` equals it."""
        return reduce(Column.__or__, (F.coalesce(equals(F.get("windows", i + step)), F.lit(False)) for step in (-1, 1)))

    position = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    alike = F.filter("windows", lambda code, i: has_equal(
        i, lambda other: F.call_function("shiftrightunsigned", code.bitwiseXOR(other), F.col("bits")) == 0))
    spelled = F.transform(F.transform(alike, lambda code: code.bitwiseAND(position).cast("int")),
                          lambda p: F.struct(F.struct(*words_at(p)).alias("words"), p.alias("at")))
    candidates = windows.withColumn("windows", F.sort_array(spelled))
    repeated = F.filter("windows", lambda w, i: has_equal(i, lambda other: other["words"] == w["words"]))
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return candidates.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("words", "windows", "bits")


def judge_quality(docs: DataFrame) -> DataFrame:
    """:func:`text_statistics` with ``base_failed`` and ``kept``.

    ``base_failed`` marks documents that break a rule of ``BASE_RULES``;
    ``kept`` those that break none at all.  Null and empty texts have no words,
    so they fail; repeated rows are judged alike; an empty input gives no rows.
    """
    passed = lambda table: reduce(Column.__and__, (rule.passed() for rule in table))
    return text_statistics(docs).withColumns({
        "base_failed": ~passed(BASE_RULES), "kept": passed(BASE_RULES) & passed(RULES)})
