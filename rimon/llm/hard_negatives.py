"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors meet all other rows in blocks.  Within a block, anchors that point in
similar directions form a cluster, and the block's rows are sorted once for each
cluster by the highest score that any of its anchors could reach with them: a
row at an angle to the cluster's centre is at least that angle less the cluster's
own width away from each anchor.  Every anchor then walks down this list and stops as soon as
nothing that follows can change its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.storage import stored

#: Rows, and anchors, that one task holds at most, give or take the evenness of a hash.
ROWS_A_TASK, ANCHORS_A_TASK = 65_536, 16_384
#: Tasks that even a small table is dealt to.
LEAST_TASKS = 16
#: Components are rounded down to this part of one, which makes every score a whole number.
STEPS = 256
_NONE = np.iinfo(np.int64).max
_SLACK = 1e-6


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, and the lengths before."""
    lengths = np.sqrt((vectors ** 2).sum(1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def clusters(units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(centre, members)`` of up to the square root as many clusters as there are vectors."""
    centres = units[::max(1, int(len(units) ** 0.5))]
    for _ in range(3):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = directions(sums)[0]
    return [(centres[k], np.flatnonzero(nearest == k)) for k in np.unique(nearest)]


class Best:
    """For each search the ``k`` highest scores so far, of equal ones those with the smallest ids."""

    def __init__(self, searches: int, k: int) -> None:
        self.scores = np.full((searches, k), -_NONE)
        self.ids = np.full((searches, k), _NONE)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(searches):
            return
        changed, k = np.unique(searches), self.scores.shape[1]
        searches = np.concatenate([np.repeat(changed, k), searches])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, searches))
        ranked = searches[order]
        first = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
        self.scores[changed], self.ids[changed] = scores[first].reshape(-1, k), ids[first].reshape(-1, k)


def walked(anchors: dict[str, np.ndarray], searches: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, k: int) -> Best:
    """The best rows for every search.

    A search belongs to the anchor ``at`` and allows scores from ``low`` to ``high``.  An
    anchor finds only rows of its own label, or only those of others, and never itself.
    """
    best = Best(len(searches["at"]), k)
    anchor_units, anchor_lengths = directions(anchors["vector"])
    row_units, row_lengths = directions(rows["vector"])
    cluster_of = np.empty(len(anchor_units), np.int64)
    found = clusters(anchor_units)
    for number, (_, members) in enumerate(found):
        cluster_of[members] = number
    searches_of = cluster_of[searches["at"]]
    for number, (centre, members) in enumerate(found):
        width = np.arccos(np.clip(anchor_units[members] @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(row_units @ centre, -1, 1))
        reach = row_lengths * np.cos(np.clip(angles - width - _SLACK, 0, np.pi))
        order = np.argsort(-reach)
        open_searches, at, step = np.flatnonzero(searches_of == number), 0, 128
        while at < len(order) and len(open_searches):
            part = order[at:at + step]
            own, place = np.unique(searches["at"][open_searches], return_inverse=True)
            scores = np.rint(anchors["vector"][own] @ rows["vector"][part].T).astype(np.int64)
            fits = (anchors["label"][own][:, None] == rows["label"][part]) == same_label
            fits &= anchors["id"][own][:, None] != rows["id"][part]
            scores, last = scores[place], best.scores[open_searches, -1][:, None]
            fits = fits[place] & (scores >= searches["low"][open_searches][:, None]) & (scores <= searches["high"][open_searches][:, None])
            fits &= (scores > last) | (scores == last) & (rows["id"][part] < best.ids[open_searches, -1][:, None])
            search, column = np.nonzero(fits)
            best.add(open_searches[search], scores[search, column], rows["id"][part[column]])
            at, step = at + step, min(2 * step, 1024)
            if at < len(order):
                most = anchor_lengths[searches["at"][open_searches]] * reach[order[at]]
                least = np.maximum(best.scores[open_searches, -1], searches["low"][open_searches])
                open_searches = open_searches[least <= most + _SLACK * (1 + np.abs(most))]
    return best


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(anchor_id, search, rank, vec_id, score)``: for each search of each anchor its ``k`` best rows.

    ``anchors`` has the columns of ``rows`` and ``searches``, an array of ``(low, high)``.
    """
    blocks = LEAST_TASKS + rows.count() // ROWS_A_TASK
    parts = 1 + anchors.count() // ANCHORS_A_TASK
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select(dealt(parts).alias("part"), every(blocks).alias("block"), "vec_id", "label", "embedding", "searches")
    right = rows.select(every(parts).alias("part"), dealt(blocks).alias("block"), "vec_id", "label", "embedding")
    schema = T.StructType([T.StructField("anchor_id", T.LongType()), T.StructField("search", T.IntegerType()),
                           T.StructField("vec_id", T.LongType()), T.StructField("score", T.LongType())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        kinds = pa.schema([("anchor_id", pa.int64()), ("search", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not left.num_rows or not right.num_rows:
            return kinds.empty_table()
        longest = max(int(np.max(t["embedding"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (left, right))
        sides = [{"id": t["vec_id"].to_numpy(), "label": t["label"].to_numpy(), "vector": matrix(t["embedding"], longest)} for t in (left, right)]
        wanted = left["searches"].combine_chunks()
        sizes = wanted.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        limits = wanted.flatten()
        at = np.repeat(np.arange(len(sizes)), sizes)
        searches = {"at": at, **{name: limits.field(name).to_numpy(zero_copy_only=False) for name in ("low", "high")}}
        best = walked(*sides[:1], searches, sides[1], same_label, k)
        number = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        there = best.ids != _NONE
        repeated = lambda values: np.repeat(values, k).reshape(-1, k)[there]
        return pa.table([sides[0]["id"][repeated(at)], repeated(number).astype(np.int32), best.ids[there], best.scores[there]], schema=kinds)

    keys = ["part", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Scores are inner products of components
    rounded down to 1/256, in units of 1/65536, and exact up to 2 to the power of 53.  An
    anchor's positives are the best other rows of its label.  Its negatives for a positive
    are the best rows of other labels that score from ``low`` to ``high`` per cent of it.  Equal
    scores are ranked by ``vec_id``.

    Rows without an id or a label, and vectors that are null or hold a null or a
    value that isn't finite, take no part.  Rows that repeat an id count once, with the smallest
    label.  A shorter vector counts as filled up with zeros.  An anchor without
    positives, and a positive without negatives in its range, give no rows, nor does an empty table.
    """
    value = F.col("embedding")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select("vec_id", "label", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & ~F.exists(value, bad))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "vectors")
    anchors = stored(rows.filter(is_anchor), "anchors")
    limits = lambda least, most: F.struct(least.cast("long").alias("low"), most.cast("long").alias("high"))

    anything = F.array(limits(F.lit(-_NONE), F.lit(_NONE)))
    found = best_rows(rows, anchors.withColumn("searches", anything), True, positives)
    found = stored(found.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    # The bounds are rounded inwards, with whole-number remainders.
    inside = limits((low * score + F.pmod(-low * score, F.lit(100))) / 100, (high * score - F.pmod(high * score, F.lit(100))) / 100)
    ranges = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", inside.alias("limits")))).alias("found"))
    searching = stored(anchors.join(ranges, "vec_id").withColumn("searches", F.col("found.limits")).drop("found"), "anchors")
    harder = best_rows(rows, searching, False, negatives).select(
        "anchor_id", (F.col("search") + 1).alias("positive"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = found.withColumnRenamed("rank", "positive")
    return harder.join(named, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
