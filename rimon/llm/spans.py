"""Cut byte ranges out of documents."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """The ranges in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def version_of(text: str = "text") -> Column:
    """Tells apart texts that share a ``doc_id``."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(1 << 15)).cast("smallint")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, packed)``: texts compressed well enough to be shuffled cheaply; null counts as empty."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("version", T.ShortType()),
                           T.StructField("packed", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = pa.array([packer.compress(t or b"") for t in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], names=schema.names)

    texts = docs.select("doc_id", version_of().alias("version"), F.col("text").cast("binary"))
    return texts.mapInArrow(pack, schema)


def unpacked(value: pa.Scalar, unpacker: zstandard.ZstdDecompressor) -> bytes:
    return unpacker.decompress(value.as_py())


def matched(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` and ``version``; rows without an id match each other."""
    other = right.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    on = left["doc_id"].eqNullSafe(other["_doc_id"]) & (left["version"] == other["_version"])
    return left.join(other, on, how).drop("_doc_id", "_version")


def extended(text: bytes, start: int, end: int, before: bytes, after: bytes) -> tuple[int, int]:
    """The range as far as ``text`` goes on like ``before`` and ``after`` beside it, in whole characters."""
    own = text[max(0, start - len(before)):start]
    first = start - len(commonprefix([own[::-1], before[::-1]]))
    last = end + len(commonprefix([text[end:end + len(after)], after]))
    while first < len(text) and text[first] & 0xC0 == 0x80:
        first += 1
    while last < len(text) and text[last] & 0xC0 == 0x80:
        last -= 1
    return first, last


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``spans`` has ``(doc_id, version, starts, ends)``, at most one row for each
    document, with byte ranges in any order that may overlap.  If it also has ``before``
    and ``after``, each range goes on as far as the text agrees with them.  ``kept``
    holds the bytes that are left.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, *places in zip(*batch.columns[1:]):
                text, kept, at = unpacked(packed, unpacker), [], 0
                starts, ends, *beside = (x.as_py() or [] for x in places)
                if beside:
                    starts, ends = zip(*(extended(text, *place) for place in zip(starts, ends, *beside))) if starts else ([], [])
                ranges = merged(starts, ends)
                for start, end in ranges:
                    kept.append(text[at:start])
                    at = end
                left = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(left), len(ranges), left))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    columns = [name for name in ("starts", "ends", "before", "after") if name in spans.columns]
    return matched(packed_texts(docs), spans, "left").select("doc_id", "packed", *columns).mapInArrow(cut, schema)
