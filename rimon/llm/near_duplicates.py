"""Groups of near-duplicate documents: banded MinHash, odd sketches and exact confirmation.

Documents with equal sets of word shingles form a class, and only classes are
compared.  MinHash bands propose pairs.  An odd sketch, the parities of a
document's MinHash values over a bitmap, tells from the bits in which two
documents differ how similar they are; it drops pairs that are clearly too
different.  What remains is confirmed on the full sets of shingles.

A band shared by very many classes isn't expanded into all its pairs: each
class is first compared with the band's smallest one.  Only classes that are
then still in different groups are compared with each other, in blocks of
bounded size.  The texts of those with a similar sketch in their block come to it once
each, and the block returns only links that join groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.hashing import Substrings, mixed
from rimon.llm.spans import packed_texts, unpacked, version_of
from rimon.llm.storage import stored

SHINGLE = 5
#: Of pairs at the threshold, about one in four million shares none of the bands.
BANDS, ROWS = 40, 4
SAMPLES = 512
SKETCH_WORDS = 32
#: How far below the threshold a sketch's estimate may be; about six standard errors, as what passes is confirmed exactly.
SLACK = 0.12
#: Classes of one band that are compared in one go, and shingles that they have in all.
BLOCK, BLOCK_SHINGLES = 1000, 4_000_000
#: Bytes of a text that are split into words in one go.
PIECE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_RANDOM = np.random.default_rng(3)
_PLACES = _RANDOM.integers(0, 1 << 64, SHINGLE, np.uint64) | np.uint64(1)
_FACTORS = _RANDOM.integers(0, 1 << 64, SAMPLES, np.uint64) | np.uint64(1)
_SALTS = _RANDOM.integers(0, 1 << 64, SAMPLES, np.uint64)
_SHORT_FACTORS, _SHORT_SALTS = _FACTORS.astype(np.uint32), _SALTS.astype(np.uint32)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the text's lower-cased words in order."""
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE)
        end = gap.end() if gap else len(text)
        data = _LOWER[np.frombuffer(text, np.uint8, end - at, at)]
        edges = np.diff(np.concatenate([[True], _IS_SPACE[data], [True]]).astype(np.int8))
        found.append(Substrings(data).hashes(np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)))
        at = end
    return np.concatenate(found)


def shingles_of(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the runs of five lower-cased words; of all words if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs += words[k:len(words) - size + 1 + k] * _PLACES[k]
    runs = np.sort(mixed(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SAMPLES`` hash functions over the shingles.

    32 bits are enough to propose pairs, and processors multiply them several times faster than 64.
    """
    low, short = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32), shingles.astype(np.uint32)[:, None]
    # Few at a time, as each takes a number for every function.
    for i in range(0, len(short), 64):
        values = short[i:i + 64] ^ _SHORT_SALTS
        values *= _SHORT_FACTORS
        np.minimum(low, values.min(0), out=low)
    return low


def signature(shingles: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
    """``(size, fingerprint, bands, sketch)`` of a set of shingles that isn't empty."""
    low = minhashes(shingles)
    values = mixed(low ^ _SALTS)
    bands = (values[:BANDS * ROWS].reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(1, dtype=np.uint64)
    bits = np.bincount((values >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    sketch = np.packbits(bits.astype(np.uint8)).view(np.int64)
    fingerprint = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return len(shingles), fingerprint.astype(np.int64), mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64), sketch


def differing_bits(percent: int) -> int:
    """In how many bits two odd sketches may differ if the sets may share ``percent`` of a hundred parts.

    Of the ``SAMPLES`` values about the same share is equal; the others flip one bit
    each in either sketch, and two flips of a bit cancel out.
    """
    flips = 2 * SAMPLES * (1 - percent / 100 + SLACK)
    size = 64 * SKETCH_WORDS
    return int(size / 2 * (1 - (1 - 2 / size) ** flips))


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, n_shingles, fingerprint, bands, sketch)``; a text without words has no bands and no sketch."""
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([docs.schema["doc_id"], T.StructField("version", T.ShortType()), T.StructField("n_shingles", T.LongType()),
                           T.StructField("fingerprint", T.LongType()), T.StructField("bands", longs), T.StructField("sketch", longs)])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = []
            for text in batch.column(2):
                shingles = shingles_of(text.as_py() or b"")
                signed.append(signature(shingles) if len(shingles) else (0, None, None, None))
            if signed:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(x, t) for x, t in zip(zip(*signed), kinds))],
                                                 names=schema.names)

    return docs.select("doc_id", version_of().alias("version"), F.col("text").cast("binary")).mapInArrow(sign, schema)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` whose shingle sets share at least ``percent`` of a hundred parts of their union."""
    kind = T.StructType([pairs.schema["a"], pairs.schema["b"]])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, last, ours = zstandard.ZstdDecompressor(), None, None
        for batch in batches:
            linked = []
            for packed, other in zip(batch.column(2), batch.column(3)):
                if packed != last:
                    last, ours = packed, shingles_of(unpacked(packed, unpacker))
                linked.append(similar(ours, shingles_of(unpacked(other, unpacker)), percent))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda name: texts.select(F.col("id").alias(name), F.col("packed").alias(f"text_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_b", "text_a").mapInArrow(confirm, kind)


def similar(ours: np.ndarray, theirs: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of a hundred parts of their union."""
    both = len(np.intersect1d(ours, theirs, assume_unique=True))
    return 100 * both >= percent * (len(ours) + len(theirs) - both)


def joined_in_blocks(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the groups of all similar members of each band.

    ``members`` has ``(band, at, id, label, n, bands, sketch)``; equal labels are one group.  A
    band's members are dealt into blocks, and each two blocks meet in one task, so no task holds
    more than two blocks at once.  A pair is compared in the first band that it shares.
    """
    most = differing_bits(percent)
    blocks = members.groupBy("band").agg(F.ceil(F.count("id") / BLOCK + F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(blocks, "band").withColumn("own", own).withColumn("other", other)
                    .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "at", "id",
                            "label", "n", "bands", "sketch"))
    keys = ["band", "i", "j"]

    def pairs_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Members whose sizes and sketches allow the similarity, and in how many bits the sketches differ."""
        own, label, n = (rows.column(k).to_numpy() for k in (3, 6, 7))
        bands, sketch = (rows.column(k).flatten().to_numpy().reshape(len(own), -1).view(np.uint64) for k in (8, 9))
        i, j, at = (rows.column(k)[0].as_py() for k in (1, 2, 4))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        found = [np.zeros((3, 0), np.int64)]
        for a in left:
            b = right[right > a] if i == j else right
            size = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
            b = b[size & (label[b] != label[a])]
            bits = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
            fits = (bits <= most) & ((bands[b] == bands[a]).argmax(1) == at)
            found.append(np.stack([np.full(fits.sum(), a), b[fits], bits[fits]]))
        return tuple(np.concatenate(found, axis=1))

    def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_batches([rest, batch]) if rest else batch
            key = np.stack([rows.column(k).to_numpy() for k in range(3)])
            ends = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
            for start, end in zip([0, *ends], ends):
                yield rows.slice(start, end - start)
            rest = rows.slice(ends[-1] if len(ends) else 0)
        if rest and rest.num_rows:
            yield rest

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in each_block(batches):
            a, b, _ = pairs_of(rows)
            yield rows.take(pa.array(np.union1d(a, b)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for rows in each_block(batches):
            a, b, bits = pairs_of(rows)
            group, sets, links = np.unique(rows.column(6).to_numpy(), return_inverse=True)[1], {}, []
            # The most similar come first, since pairs within a group needn't be compared any more.
            order = np.argsort(bits, kind="stable")
            for one, other in zip(a[order].tolist(), b[order].tolist()):
                if group[one] != group[other]:
                    for k in (one, other):
                        if k not in sets:
                            sets[k] = shingles_of(unpacked(rows.column(10)[k], unpacker))
                    if similar(sets[one], sets[other], percent):
                        group[group == group[other]] = group[one]
                        links.append((one, other))
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([rows.column(5).take(pa.array(ends[:, k])) for k in range(2)], names=["a", "b"])

    in_blocks = lambda df: df.repartition(*keys).sortWithinPartitions(*keys)
    near = stored(in_blocks(dealt).mapInArrow(with_partner, dealt.schema), "partners")
    kind = T.StructType([T.StructField(name, members.schema["id"].dataType) for name in "ab"])
    return in_blocks(near.join(texts, "id").select(*near.columns, "packed")).mapInArrow(join, kind)


def components(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every id in ``links`` ``(a, b)``: the smallest id that links lead to.

    Each round every id takes the smallest label around it and then that label's
    own label, which halves the longest way left.  Joins are by sorting, as a broadcast of labels could fill the driver.
    """
    ways = stored(links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))), "links")
    labels = ways.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    labels = stored(labels.withColumn("changed", F.lit(True)), "labels")
    while labels.filter("changed").limit(1).count():
        near = (ways.join(labels.select(F.col("id").alias("b"), "label").hint("merge"), "b")
                    .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        nearer = labels.join(near.hint("merge"), "id").select("id", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("beyond"))
        labels = stored(nearer.join(jump.hint("merge"), "next").select("id", F.least("next", "beyond").alias("new"), "label")
                        .select("id", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed")), "labels")
    return labels.select("id", "label")


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, version, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their sets of five-word shingles share at least
    ``percent`` of a hundred parts of their union.  ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document that has it.

    Null texts and texts without words are linked with nothing.  Rows that share
    an id but not a text are told apart by ``version``, a number made from the text.  Rows
    without an id are kept and have no ``component_id``.  An empty input gives no rows.
    """
    signed = stored(signatures(docs), "signatures")
    named = signed.filter("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are a class, named by the set's fingerprint.
    classes = stored(named.groupBy(F.col("fingerprint").alias("id")).agg(
        F.min(F.struct("doc_id", "version")).alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "classes")
    buckets = classes.select(F.posexplode("bands").alias("at", "band"), "id")
    leaders = buckets.groupBy("band").agg(F.min("id").alias("leader"), F.count("id").alias("size")).filter("size > 1")
    shared = stored(buckets.join(leaders.select("band", "leader"), "band"), "bands")
    several = shared.select("id").distinct().join(classes.select("id", "first.*"), "id")
    texts = stored(packed_texts(docs).join(several, ["doc_id", "version"]).select("id", "packed").dropDuplicates(["id"]), "texts")

    pairs = shared.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(confirmed(_likely(pairs, classes, percent), texts, percent), "links")
    groups = components(links)
    members = shared.join(groups, "id", "left").select("band", "at", "id", F.coalesce("label", "id").alias("label"))
    split = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    apart = members.join(split.select("band"), "band").join(classes.select("id", "n", "bands", "sketch"), "id")
    more = stored(joined_in_blocks(apart, texts, percent), "links")
    if more.limit(1).count():
        groups = components(links.unionByName(more))

    grouped = classes.join(groups, "id", "left").select("id", F.coalesce("label", "id").alias("label"), "first.doc_id")
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    found = signed.join(grouped.join(smallest, "label").select(F.col("id").alias("fingerprint"), "smallest"), "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return found.select("doc_id", "version", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sizes and sketches allow the similarity."""
    of = lambda name: classes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    sized = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    bits = F.zip_with("sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    close = F.aggregate(bits, F.lit(0), lambda total, n: total + n) <= differing_bits(percent)
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(sized & close).select("a", "b")
