"""Remove repeated passages by content-defined chunks.

A gear hash rolls over each text and ends a chunk wherever its high bits are
zero.  That depends only on the bytes just before, so an insertion moves the
chunk borders around it and no others, and a passage shared by two texts
soon falls into the same chunks.  Chunks are found again by their digests, and
each run of matches is then followed byte by byte to both sides, to where the texts part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.hashing import byte_codes
from rimon.llm.spans import matched, packed_texts, unpacked, version_of, without_spans
from rimon.llm.storage import stored

#: Bytes beside a run of matches that are compared.  After it the texts part within the next chunk.  Before
#: it, chunks may take a while to fall into step.
BEFORE, AFTER = 512, 260

_GEAR = byte_codes(11).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: twice the one before plus the byte's number.

    A byte is shifted out after 16 steps, so two texts agree on borders from the
    sixteenth byte that they share.  The sum over the last 16 bytes is built from
    sums over 1, 2, 4 and 8 bytes.
    """
    hashes = _GEAR[data]
    for k in range(4):
        width = 1 << k
        shifted = hashes[:-width] << np.uint16(width)
        hashes = hashes.copy()
        hashes[width:] += shifted
    return hashes


def chunk_ends(text: bytes, least: int, bits: int, most: int) -> list[int]:
    """Ends of the chunks of a UTF-8 text: at least ``least`` bytes each, but for the last, and about ``most`` at most.

    On average a chunk goes on for 2 to the power of ``bits`` bytes beyond
    ``least``.  No chunk ends within a character.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return []
    starts_character = np.append((data[1:] & 0xC0) != 0x80, True)
    quiet = gear_hashes(data) >> np.uint16(16 - bits) == 0
    ends, at = [], 0

    def fill(to: int) -> int:
        begin = at
        while to - begin > most:
            end = begin + most
            while end < to and not starts_character[end - 1]:
                end += 1
            ends.append(end)
            begin = end
        return begin

    for end in (np.flatnonzero(quiet & starts_character) + 1).tolist():
        if end - at >= least:
            at = fill(end)
            if end > at:
                ends.append(end)
                at = end
    at = fill(len(data))
    if at < len(data):
        ends.append(len(data))
    return ends


def document_chunks(docs: DataFrame, least: int, bits: int, most: int) -> DataFrame:
    """``(digest, doc_id, version, start, size)`` for every chunk of every text."""
    schema = T.StructType([T.StructField("digest", T.BinaryType()), docs.schema["doc_id"], T.StructField("version", T.ShortType()),
                           T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                digests, rows, starts, sizes = [], [], [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    at = 0
                    for end in chunk_ends(text or b"", least, bits, most):
                        digests.append(hashlib.blake2b(text[at:end], digest_size=16).digest())
                        rows.append(row)
                        starts.append(at)
                        sizes.append(end - at)
                        at = end
                owner = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), part.column(0).take(owner), part.column(1).take(owner),
                     pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())], names=schema.names)

    return docs.select("doc_id", version_of().alias("version"), F.col("text").cast("binary")).mapInArrow(cut, schema)


def matched_runs(matches: DataFrame) -> DataFrame:
    """Matches that follow each other in both texts, joined: ``(doc_id, version, start, end, source_id, source_version, source_start)``.

    ``matches`` has ``(doc_id, version, start, size, earliest)``.
    """
    order = Window.partitionBy("doc_id", "version").orderBy("start")
    end = F.col("start") + F.col("size")
    source = F.struct("earliest.doc_id", "earliest.version", (F.col("earliest.start") - F.col("start")).alias("shift"))
    follows = (F.lag("source").over(order) == F.col("source")) & (F.lag("end").over(order) == F.col("start"))
    placed = matches.select("doc_id", "version", "start", end.alias("end"), source.alias("source"))
    numbered = placed.withColumn("first", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("run", F.sum("first").over(order))
    runs = numbered.groupBy("doc_id", "version", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("source").alias("source"))
    return runs.select("doc_id", "version", "start", "end", F.col("source.doc_id").alias("source_id"), F.col("source.version").alias("source_version"),
                       (F.col("start") + F.col("source.shift")).alias("source_start"))


def text_beside(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """``(source_id, source_version, source_start, length, before, after)``: what stands beside each run in its source.

    Each text comes once, whatever number of runs it is the source of, and a passage asked for by many runs is one request.
    """
    place = F.struct(F.col("source_start").alias("start"), "length")
    asked = (runs.select("source_id", "source_version", "source_start", "length").distinct()
                 .groupBy(F.col("source_id").alias("doc_id"), F.col("source_version").alias("version")).agg(F.collect_list(place).alias("places")))
    schema = T.StructType([T.StructField("source_id", docs.schema["doc_id"].dataType), T.StructField("source_version", T.ShortType()),
                           T.StructField("source_start", T.IntegerType()), T.StructField("length", T.IntegerType()),
                           T.StructField("before", T.BinaryType()), T.StructField("after", T.BinaryType())])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                text = unpacked(batch.column(3)[row], unpacker)
                places = batch.column(2)[row].values
                starts, lengths = (places.field(k).to_numpy() for k in range(2))
                owner = pa.array(np.full(len(places), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, (starts, lengths)),
                     pa.array([text[max(0, at - BEFORE):at] for at in starts.tolist()], pa.binary()),
                     pa.array([text[at:at + AFTER] for at in (starts + lengths).tolist()], pa.binary())], names=schema.names)

    found = matched(asked, packed_texts(docs), "inner").select("doc_id", "version", "places", "packed").mapInArrow(look, schema)
    # Repeated rows of a source say the same again.
    return found.dropDuplicates(schema.names[:4])


def repeated_ranges(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, version, starts, ends, before, after)``: ranges of each document that stand earlier too, and the earlier text beside them."""
    runs = stored(matched_runs(matches).withColumn("length", F.col("end") - F.col("start")), "runs")
    there = text_beside(runs, docs).withColumnsRenamed({"source_id": "_id", "source_version": "_version", "source_start": "_start", "length": "_length"})
    same = (F.col("source_id").eqNullSafe(F.col("_id")) & (F.col("source_version") == F.col("_version"))
            & (F.col("source_start") == F.col("_start")) & (F.col("length") == F.col("_length")))
    places = runs.join(there, same).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end", "before", "after")).alias("places"))
    return places.select("doc_id", "version", *(F.col(f"places.{old}").alias(new) for old, new in
                                                (("start", "starts"), ("end", "ends"), ("before", "before"), ("after", "after"))))


def remove_repeated_chunks(docs: DataFrame, least: int = 32, bits: int = 5, most: int = 256) -> DataFrame:
    """Every document without the passages that also occur earlier, as ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    A passage is found by any whole chunk in it, and removed as far as it is equal, but for
    what lies over 512 bytes before the first chunk that falls into step.

    Earlier means a smaller ``doc_id``, or the same document and a smaller start.
    Chunks of fewer than ``least`` bytes, which only end a text, aren't looked
    up.  The first place of each digest is found by a combined aggregation,
    so a passage in a third of all documents is one row of each task.

    Null and empty texts have no chunks.  Rows that repeat an id and its text
    count as one document and get the same result; an id with several texts
    names several documents.  Rows without an id come first in order.
    """
    chunks = stored(document_chunks(docs, least, bits, most).filter(F.col("size") >= least), "chunks")
    place = F.struct("doc_id", "version", "start")
    repeated = (chunks.groupBy("digest").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                      .filter(~F.col("earliest").eqNullSafe(F.col("latest"))).select("digest", "earliest"))
    matches = chunks.join(repeated, "digest").filter(~place.eqNullSafe(F.col("earliest")))
    return without_spans(docs, repeated_ranges(matches, docs))
