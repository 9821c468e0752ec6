"""Find benchmark passages in documents: a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document that
holds a window holds all its words, also its rarest one, so only that word has
to be looked up: words are ordered by how many documents contain them, and a
window is joined by the first word in that order.  Position and length bounds
then rule out places where the window can't fit, and what remains is compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimon.llm.storage import stored

#: Lower-cases ASCII letters and turns ASCII characters other than letters and digits into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

CONTAMINATION = "struct<n_words:bigint,hits:array<struct<item_id:string,start:int,end:int>>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; a null text has none."""
    return (text or b"").translate(_FOLD).split()


def item_windows(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter item is one window, one without words has none."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many rows of ``docs`` each word of ``vocabulary`` occurs; absent words are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            for text in batch.column(0):
                for word in vocabulary.intersection(words_of(text.as_py())):
                    seen[word] = seen.get(word, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class WindowIndex:
    """The windows of some items by their rarest word: ``{word: [(offset, window, item ids)]}``."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int, frequency: dict[bytes, int]) -> None:
        owners: dict[tuple[bytes, ...], list[str]] = {}
        for item_id, words in items:
            for window in item_windows(words, size):
                owners.setdefault(window, []).append(item_id)
        self.by_word: dict[bytes, list[tuple[int, tuple[bytes, ...], list[str]]]] = {}
        for window, ids in owners.items():
            offset = min(range(len(window)), key=lambda k: (frequency.get(window[k], 0), window[k], k))
            self.by_word.setdefault(window[offset], []).append((offset, window, ids))

    def search(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """``(item_id, start, end)`` of every window that occurs in ``words``."""
        rare = self.by_word.keys() & set(words)
        if not rare:
            return []
        found = []
        for at, word in enumerate(words):
            if word in rare:
                for offset, window, ids in self.by_word[word]:
                    start, end = at - offset, at - offset + len(window)
                    if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                        found += [(item_id, start, end) for item_id in ids]
        return found


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """The columns of ``docs`` and ``contamination``: where windows of benchmark items occur.

    ``contamination`` holds the document's number of words and ``hits``, one
    ``(item_id, start, end)`` in words for each occurring window; an input column
    of that name is replaced.  Each task holds an index of at most about
    ``block_words`` words of the benchmark (or of one item, if that is longer);
    a larger benchmark is searched for in blocks, one pass over the documents each.
    Items without words are found nowhere, and documents without words hold
    none.  Repeated items and documents are reported as often as they occur.
    """
    items = (benchmark.filter(F.col("text").isNotNull())
                      .select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (6 * block_words)))
    result = docs.withColumn("contamination", F.lit(None).cast(CONTAMINATION))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        owned = [(r["item_id"], words_of(bytes(r["text"]))) for r in part.collect()]
        frequency = document_frequencies(docs, {w for _, words in owned for w in words})
        result = _search(result if block == 0 else stored(result, "benchmark-blocks"),
                         WindowIndex(owned, window, frequency))
    return result


def _search(docs: DataFrame, index: WindowIndex) -> DataFrame:
    """``docs`` with what ``index`` finds added to ``contamination``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    hit = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(hit))])
    text_at, found_at = docs.columns.index("text"), docs.columns.index("contamination")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, before in zip(batch.column(text_at), batch.column(found_at).to_pylist()):
                words = words_of((text.as_py() or "").encode())
                hits = [dict(zip(("item_id", "start", "end"), hit)) for hit in shared.value.search(words)]
                found.append({"n_words": len(words), "hits": (before["hits"] if before else []) + hits})
            columns = batch.columns
            columns[found_at] = pa.array(found, kind)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(search, docs.schema)
