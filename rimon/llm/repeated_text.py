"""Exact removal of repeated text: distributed prefix doubling over sampled suffixes.

Every substring of ``least`` bytes that occurs twice is found and its later
occurrences are removed, as a suffix array would show them, but without ranking
every position of the corpus.

A *place* stands for some neighbouring substrings of ``least`` bytes.  It has a
``core``, a shorter string that all of them contain, and a ``whole``, the string
that they cover together.  Spark sorts the places by core, whole and position:

* a core that occurs once makes all its substrings unique, so the place is done;
* a whole that occurred before makes all its substrings repeats;
* places with the same core but different wholes stay open, are split into
  shorter places with longer cores, and sorted again, until the core has grown
  to ``least`` bytes.

The first cores are the substrings' minimizers: the ``CORE`` bytes with the
smallest hash within each substring, so equal substrings always choose equal
cores, and only one position in about 35 is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.hashing import Substrings
from rimon.llm.spans import matched, packed_texts, unpacked, version_of, without_spans
from rimon.llm.storage import stored

CORE = 32
#: How many substrings a place may stand for after the first sort, and after the second.
STEPS = (8, 1)


def minimizer_places(text: Substrings, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, core, whole)``: starts of the substrings with the same minimizer, its start and the whole's hash."""
    grams = text.windows(CORE)
    window = least - CORE + 1
    # The hash above the position: the smallest value is the leftmost smallest hash.
    low = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = window - size
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    chosen = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    return first, last, chosen[first], grams[chosen[first]]


def _places_schema(docs: DataFrame, extra: str = "") -> T.StructType:
    fields = [T.StructField("core", T.LongType()), T.StructField("whole", T.LongType()), docs.schema["doc_id"],
              T.StructField("version", T.ShortType()), T.StructField("first", T.IntegerType()),
              T.StructField("shape", T.IntegerType())]
    return T.StructType(fields + ([T.StructField(extra, T.BinaryType())] if extra else []))


def _first_places(docs: DataFrame, least: int) -> DataFrame:
    """All places of all texts; ``shape`` is the distance from first to last substring, then to the core."""
    schema = _places_schema(docs)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                if len(data) >= least:
                    strings = Substrings(data)
                    first, last, core, gram = minimizer_places(strings, least)
                    found.append((gram.view(np.int64), strings.hashes(first, last + least).view(np.int64),
                                  first.astype(np.int32), ((last - first) << 16 | (core - first)).astype(np.int32)))
                    rows.append(np.full(len(first), row))
            if found:
                gram, whole, first, shape = map(np.concatenate, zip(*found))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(whole), batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(first), pa.array(shape)], names=schema.names)

    return docs.select("doc_id", version_of().alias("version"), F.col("text").cast("binary")).mapInArrow(places, schema)


def _sorted_out(places: DataFrame) -> DataFrame:
    """The places that are repeats or still open, with ``open``; the others are dropped.

    The sort is by range over all keys, so a core that very many documents share
    spreads over as many tasks as it fills.  A task can't see its neighbours'
    places: it leaves those at its two ends open, which a later sort settles.
    """
    keys = ["core", "whole", "doc_id", "version", "first"]
    schema = T.StructType([*places.schema.fields, T.StructField("open", T.BooleanType())])

    def flagged(rows: pa.RecordBatch, wanted: np.ndarray, is_open: bool) -> pa.RecordBatch:
        rows = rows.take(pa.array(wanted))
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(wanted), is_open))], names=schema.names)

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first place with the last whole so far
        held_open = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([held, batch]) if held else batch
            core, whole = (rows.column(i).to_numpy() for i in (0, 1))
            new = np.ones(len(core), bool)
            new[1:] = (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])
            firsts = np.flatnonzero(new)
            repeats = np.flatnonzero(~_same_place(rows, firsts[np.cumsum(new) - 1]))
            shared = np.zeros(len(firsts), bool)
            shared[1:] = core[firsts[1:]] == core[firsts[:-1]]
            shared[:-1] |= shared[1:]
            shared[0] |= held_open
            yield flagged(rows, repeats, False)
            yield flagged(rows, firsts[:-1][shared[:-1]], True)
            held, held_open = rows.slice(firsts[-1], 1), bool(shared[-1])
        if held:
            yield flagged(held, np.zeros(1, np.int64), True)

    return places.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(sort_out, schema)


def _same_place(rows: pa.RecordBatch, others: np.ndarray) -> np.ndarray:
    """Whether each row lies where the row at ``others`` does, as repeated rows of one document do."""
    there = rows.take(pa.array(others))
    doc, other = rows.column(2), there.column(2)
    same = pc.or_(pc.fill_null(pc.equal(doc, other), False), pc.and_(pc.is_null(doc), pc.is_null(other)))
    return (same.to_numpy(zero_copy_only=False) & (rows.column(3).to_numpy() == there.column(3).to_numpy())
            & (rows.column(4).to_numpy() == there.column(4).to_numpy()))


def _with_strings(docs: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """``places`` with ``string``, the bytes that each covers, so that later sorts need no documents."""
    schema = _places_schema(docs, "string")
    each = places.groupBy("doc_id", "version").agg(F.collect_list(F.struct("core", "first", "shape")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                counts = np.diff(part.column(3).offsets.to_numpy())
                flat = part.column(3).flatten()
                core, first, shape = (flat.field(k) for k in range(3))
                ends = first.to_numpy() + (shape.to_numpy() >> 16) + least
                texts = [unpacked(p, unpacker) for p in part.column(2)]
                rows = np.repeat(np.arange(len(texts)), counts)
                strings = [texts[r][a:b] for r, a, b in zip(rows.tolist(), first.to_pylist(), ends.tolist())]
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [core, core, part.column(0).take(at), part.column(1).take(at), first, shape, pa.array(strings, pa.binary())],
                    names=schema.names)

    return matched(packed_texts(docs), each, "inner").select("doc_id", "version", "packed", "places").mapInArrow(cut, schema)


def _split(places: DataFrame, least: int, step: int) -> DataFrame:
    """Each place as places of at most ``step`` substrings, with cores of ``least - step + 1`` bytes.

    Substrings are dealt out by their distance to the core that they came with,
    so equal substrings fall into equally placed parts.
    """
    schema = places.schema

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, shape = (batch.column(i).to_numpy().astype(np.int64) for i in (4, 5))
            strings = batch.column(6).to_pylist()
            joined = b"".join(strings)
            span, to_core = shape >> 16, shape & 0xFFFF
            # Distances from substring to core run from to_core - span to to_core; cut them at multiples of step.
            lowest = (to_core - span) // step
            counts = to_core // step - lowest + 1
            row = np.repeat(np.arange(len(first)), counts)
            near = (lowest[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
            begin = np.repeat(np.cumsum([0] + [len(x) for x in strings[:-1]]), counts)
            core = to_core[row] - near
            start, end = np.maximum(core - step + 1, 0), np.minimum(core, span[row])
            hashes = Substrings(np.frombuffer(joined, np.uint8))
            parts = [joined[a:b] for a, b in zip((begin + start).tolist(), (begin + end + least).tolist())]
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.hashes(begin + core, begin + core - step + 1 + least).view(np.int64)),
                 pa.array(hashes.hashes(begin + start, begin + end + least).view(np.int64)),
                 batch.column(2).take(at), batch.column(3).take(at), pa.array((first[row] + start).astype(np.int32)),
                 pa.array(((end - start) << 16 | (core - start)).astype(np.int32)), pa.array(parts, pa.binary())],
                names=schema.names)

    return places.mapInArrow(split, schema)


def repeated_spans(docs: DataFrame, least: int = 100) -> DataFrame:
    """``(doc_id, version, starts, ends)``: byte ranges covered by substrings that also start earlier.

    Earlier means a smaller ``doc_id``, or the same document and a smaller start.
    Only documents with such a range have a row.
    """
    columns = ["doc_id", "version", "first", "shape"]
    settled = stored(_sorted_out(_first_places(docs, least)), "repeated-text")
    repeats = settled.filter(~F.col("open")).select(columns)
    # Written first, so that each task runs one Python worker at a time.
    places = stored(_with_strings(docs, settled.filter("open"), least), "repeated-text")
    for step in STEPS:
        settled = stored(_sorted_out(_split(places, least, step)), "repeated-text")
        repeats = repeats.unionByName(settled.filter(~F.col("open")).select(columns))
        places = settled.filter("open").drop("open")
    # Places are single substrings now, so only those at the ends of a task are open: two of each task at most.
    here = F.struct("doc_id", "version", "first")
    at_ends = places.withColumn("earliest", F.min(here).over(Window.partitionBy("core")))
    repeats = repeats.unionByName(at_ends.filter(~here.eqNullSafe(F.col("earliest"))).select(columns))
    return repeats.groupBy("doc_id", "version").agg(
        F.collect_list("first").alias("starts"),
        F.collect_list(F.col("first") + F.shiftright("shape", 16) + least).alias("ends"))


def remove_repeated_text(docs: DataFrame, least: int = 100) -> DataFrame:
    """Every document without the bytes covered by substrings of ``least`` bytes that also start earlier.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)``, ``kept`` being the
    bytes that are left.  Matches never cross documents and are judged on the
    input.  Null and empty texts, and texts shorter than ``least`` bytes, lose
    nothing.  Rows that repeat an id and its text count as one document and get
    the same result; an id with several texts names several documents, in a
    fixed order.  Rows without an id come first in order.
    """
    return without_spans(docs, repeated_spans(docs, least))
