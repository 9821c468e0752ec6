"""Quality scores learned from labelled documents.

Each document becomes a few statistics of its whole text.  Random Fourier
features turn a ridge regression on them into one with a Gaussian kernel; its
normal equations are sums over rows, so every partition adds up its own and
only those sums travel.  Isotonic regression then maps the fitted values to
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.storage import stored

#: Bytes whose shares of the text are statistics.
_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".", b",", b"!?",
           b"|", b"#*$%&<>", b"()[]{}", b"\"':;-_/=+", bytes(range(128, 256)))
_MEMBERS = np.array([[b in group for b in range(256)] for group in _GROUPS], float)


def text_statistics(text: bytes) -> list[float]:
    """Statistics of a UTF-8 text, each of moderate size; an empty text has zeros."""
    data = np.frombuffer(text, np.uint8)
    shares = np.sqrt(_MEMBERS @ np.bincount(data, minlength=256) / max(1, len(data)))
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(1, len(words))
    distinct, pairs = len(set(words)), len(set(zip(words, words[1:])))
    return [*shares.tolist(), np.log1p(len(data)), np.log1p(len(words)), min(len(data) / n, 50) / 10,
            distinct / n, distinct / n ** 0.8, pairs / n, len(set(lines)) / max(1, len(lines)), np.log1p(len(data) / max(1, len(lines)))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, x)``: the statistics of every text; null counts as empty."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("x", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([text_statistics(t.as_py() or b"") for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(measure, schema)


class KernelFeatures:
    """Random Fourier features of standardised statistics, for a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, size: int, width: float, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = random.normal(0, 1 / width, (len(mean), size))
        self.phases = random.uniform(0, 2 * np.pi, size)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((x - self.mean) / self.deviation, -8, 8) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_ridge(examples: DataFrame, features: KernelFeatures, penalty: float) -> np.ndarray:
    """Weights that predict ``y`` from ``x``; ``penalty`` is per example."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if batch.num_rows:
                z = features(_matrix(batch.column(0)))
                total = total + z.T @ np.hstack([z, batch.column(1).to_numpy()[:, None]])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist())], names=["i", "sums"])

    parts = examples.select("x", "y").mapInArrow(sums, "i long, sums array<double>")
    added = parts.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    equations = np.array([r["sums"] for r in sorted(added.collect(), key=lambda r: r["i"])])
    matrix, target = equations[:, :-1], equations[:, -1]
    return np.linalg.solve(matrix + penalty * matrix[-1, -1] * np.eye(len(matrix)), target)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, size: int = 384, width: float = 6.0,
                  penalty: float = 1e-6, bins: int = 2000) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability of label 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); only ids for which
    ``learn_from`` holds are learned from.  A quarter of them, chosen by their
    text's statistics, only calibrate.  Values are calibrated in ``bins`` steps.

    Null and empty texts are scored like any other.  Labels that are null or
    name no document are ignored.  Without labels of both kinds every score is the
    mean label, or 0.5 if there is none.
    """
    known = stored(document_statistics(docs), "quality-statistics")
    marks = labels.filter(learn_from & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.avg("quality").cast("double").alias("y"))
    examples = stored(known.join(marks, "doc_id").withColumn("fold", F.pmod(F.hash("x"), F.lit(4))), "quality-examples")
    about = examples.agg(F.count("y").alias("n"), F.avg("y").alias("y"), F.min("y").alias("low"), F.max("y").alias("high")).first()
    if not about["n"] or about["low"] == about["high"]:
        return known.select("doc_id", F.lit(0.5 if about["y"] is None else float(about["y"])).alias("score"))
    vector = array_to_vector("x")
    about = examples.agg(Summarizer.mean(vector).alias("mean"), Summarizer.std(vector).alias("deviation")).first()
    features = KernelFeatures(about["mean"].toArray(), about["deviation"].toArray(), size, width, seed=5)
    fitting = examples.filter("fold > 0")
    weights = fit_ridge(fitting if fitting.limit(1).count() else examples, features, penalty)

    def values(table: DataFrame) -> DataFrame:
        columns = [c for c in table.columns if c != "x"]
        schema = T.StructType([*(table.schema[c] for c in columns), T.StructField("value", T.DoubleType())])

        def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    value = features(_matrix(batch.column(len(columns)))) @ weights
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(value)], names=schema.names)

        return table.select(*columns, "x").mapInArrow(fitted, schema)

    calibrating = examples.filter("fold = 0")
    step = F.round(F.least(F.greatest(F.col("value"), F.lit(-0.5)), F.lit(1.5)) * (bins / 2)) / (bins / 2)
    binned = values((calibrating if calibrating.limit(1).count() else examples).select("y", "x")).groupBy(
        step.alias("value")).agg(F.avg("y").alias("y"), F.count("y").cast("double").alias("n"))
    curve = IsotonicRegression(featuresCol="value", labelCol="y", weightCol="n").fit(binned)
    at, height = curve.boundaries.toArray(), curve.predictions.toArray()

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column(1).to_numpy()
            # A trace of the value itself keeps the order within a level of the curve.
            score = 0.999 * np.interp(value, at, height) + 0.001 * np.clip((value + 0.5) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return values(known).mapInArrow(calibrated, T.StructType([known.schema["doc_id"], T.StructField("score", T.DoubleType())]))
