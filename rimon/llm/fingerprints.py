"""Groups of documents whose SimHash fingerprints almost agree, found by multi-index hashing.

A fingerprint has 64 bits, and two are linked if at most two of them differ.
Each fingerprint is filed in two tables, by its upper and by its lower half.
If two bits differ, either at most one of them lies in the upper half, or the
lower halves are equal.  So a fingerprint looks up its upper half with each bit
changed in turn, and its lower half as it is, and compares itself in full with
what it finds there.

A half that very many fingerprints share would make pairs without number.  They
meet half way instead: two fingerprints differ in at most two bits exactly if
one value differs from each in at most one.  Each of them is therefore
filed under the 65 values next to it, and no value is next to more than 65.

All tables here grow with the number of documents, so they are joined by sorting.  Spark would
broadcast them while their compressed files are small, and they take many times that in its driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.near_duplicates import components
from rimon.llm.storage import stored

SHINGLE = 3
DIFFERING = 2
#: Fingerprints that share a half and are still compared pair by pair.
CROWD = 100
#: Bytes of a text that are hashed in one go.
PIECE = 1 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_HASH = partial(xxhash.xxh64_intdigest, seed=42)
_HALF = 0xFFFFFFFF


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The text's lower-cased words in order, some at a time."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE)
        end = gap.end() if gap else len(text)
        yield text[at:end].translate(_LOWER).split()
        at = end


def fingerprint_of(text: bytes) -> int:
    """A signed 64-bit number; a bit is set if over half of the hashes of all runs of three words have it."""
    counts, n, words = np.zeros(64, np.int64), 0, []
    for piece in pieces(text):
        words += piece
        if len(words) >= SHINGLE:
            hashes = np.fromiter(map(_HASH, map(b" ".join, zip(*(words[k:] for k in range(SHINGLE))))), np.uint64)
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            n += len(hashes)
            words = words[1 - SHINGLE:]
    if words and not n:
        return int(np.uint64(_HASH(b" ".join(words))).astype(np.int64))
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; zero for a text without words."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = pa.array([fingerprint_of(text.as_py() or b"") for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(sign, schema)


def _upper(value: Column) -> Column:
    return F.shiftrightunsigned(value, 32)


def _lower(value: Column) -> Column:
    """The lower half, numbered apart from the upper ones."""
    return value.bitwiseAND(F.lit(_HALF)) + F.lit(_HALF + 1)


def near_fingerprints(signed: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that join all ids whose fingerprints differ in at most two bits.

    ``signed`` has ``(id, fingerprint)``, each fingerprint once.  Fingerprints in a crowd
    are linked by way of a third one's id where that says the same.
    """
    own = F.col("fingerprint")
    filed = signed.select(F.explode(F.array(_upper(own), _lower(own))).alias("half"), "id", "fingerprint")
    sizes = filed.groupBy("half").agg(F.count("id").alias("size"))
    # Of two halves that differ in one bit only one has it set, so changing set bits is enough.
    changed = F.transform(F.filter(F.sequence(F.lit(0), F.lit(31)), lambda k: F.call_function("getbit", _upper(own), k) == 1),
                          lambda k: _upper(own) - F.call_function("shiftleft", F.lit(1).cast("long"), k))
    asked = filed.select("half", "id", "fingerprint", F.lit(True).alias("own")).union(
        signed.select(F.explode(changed), "id", "fingerprint", F.lit(False)))
    # Its own half tells something new only if another fingerprint shares it.
    found = stored(asked.join(sizes.hint("merge"), "half").filter(~F.col("own") | (F.col("size") > 1)), "halves")

    there = filed.select("half", F.col("id").alias("b"), F.col("fingerprint").alias("other"))
    apart = F.bit_count(own.bitwiseXOR(F.col("other")))
    pairs = (found.filter(F.col("size") <= crowd).join(there.hint("merge"), "half")
                  .filter((F.col("id") != F.col("b")) & (apart <= DIFFERING)).select(F.col("id").alias("a"), "b"))

    bits = F.array(F.lit(0).cast("long"), *(F.lit(1 << k if k < 63 else -1 << 63).cast("long") for k in range(64)))
    crowded = found.filter(F.col("size") > crowd).select("id", "fingerprint").distinct()
    between = crowded.select(F.explode(F.transform(bits, lambda bit: own.bitwiseXOR(bit))).alias("between"), "id")
    met = between.groupBy("between").agg(F.min("id").alias("a"), F.collect_list("id").alias("ids")).filter(F.size("ids") > 1)
    return pairs.union(met.select("a", F.explode("ids").alias("b")).filter("a != b")).distinct()


def group_by_fingerprint(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Words are lower-cased (A to Z) and parted by ASCII white space; a text of fewer
    than three counts as one run of them.  Null texts and texts without words have
    the fingerprint zero and are linked like any other.  ``component_id`` is the smallest id
    that links lead to.  Rows without an id link nothing and have no
    ``component_id``; rows that repeat an id link all of its texts.  An empty
    input gives no rows.
    """
    signed = stored(fingerprints(docs), "fingerprints")
    ids = signed.filter("doc_id is not null")
    # Copies count once; an id with several texts is linked to itself through its first one.
    classes = stored(ids.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "classes")
    several = ids.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"), F.max("fingerprint").alias("last"))
    several = several.filter("fingerprint != last").select("doc_id").join(ids.hint("merge"), "doc_id").join(classes.hint("merge"), "fingerprint")
    links = near_fingerprints(classes, crowd).union(several.filter("doc_id != id").select(F.col("doc_id"), "id"))
    groups = components(stored(links, "links"))
    label = (classes.join(groups.hint("merge"), "id", "left")
                    .select(F.col("fingerprint").alias("_fingerprint"), F.coalesce("label", "id").alias("label")))
    found = signed.join(label.hint("merge"), F.col("fingerprint") == F.col("_fingerprint"), "left")
    return found.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("label")).alias("component_id"))
