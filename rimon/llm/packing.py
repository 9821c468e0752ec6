"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

All token streams are laid end to end and cut every ``sequence_length``
tokens.  Where a document lies in that stream follows from two prefix sums:
each partition numbers its own tokens while it tokenises, and the totals of the
partitions, one number each, are then summed in order.  No step sorts or moves
the tokens.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.storage import stored

#: Words whose ids a Python worker remembers; at about 200 bytes each.
CACHED_WORDS = 800_000

_ACCENTED = "ß-öø-ÿ"
#: Lower-case letters, and ASCII signs but for the apostrophe of "don't" and the bracket that opens special tokens.
_PIECE = re.compile(rf"[a-z{_ACCENTED}]+|[!-&(-/:;=-@\[-`{{-~]+")
_PLAIN = re.compile(rf"(?:{_PIECE.pattern})+")
_WORKER: dict[str, WordIds] = {}


class WordIds(dict):
    """The token ids of each word as little-endian unsigned 32-bit integers, worked out when first asked for.

    Runs of plain letters and signs need no normalising or splitting and go
    straight to the tokenizer's model; other words take the whole way.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        accented = filter(re.compile(f"[{_ACCENTED}]").match, map(chr, range(256)))
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accented}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        low = text.lower()
        if _PIECE.fullmatch(low):
            tokens = self.model.tokenize(low if low.isascii() else low.translate(self.spelling))
            found = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        elif _PLAIN.fullmatch(low):
            found = b"".join([self[piece.encode()] for piece in _PIECE.findall(low)])
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found


def encode_texts(texts: list[bytes], tokenizer_json: str) -> list[bytes]:
    """Token ids of each UTF-8 text as little-endian unsigned 32-bit integers.

    For tokenizers that ignore case and white space and split words into runs of
    letters and runs of signs: a text's ids are then its words' ids in a row, and
    each distinct word is encoded once.
    """
    if tokenizer_json not in _WORKER:
        _WORKER.clear()
        _WORKER[tokenizer_json] = WordIds(tokenizer_json)
    ids = _WORKER[tokenizer_json]
    if len(ids) > CACHED_WORDS:
        ids.clear()
    # Special tokens are told by their case.
    return [b"".join(map(ids.__getitem__, (text if b"<|" in text else text.lower()).split())) for text in texts]


def tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``(doc_id, part, part_start, n_tokens, ids)``: each document's ids, then ``end_id``.

    ``part_start`` counts the tokens before the document in its partition
    ``part``.  A null or empty text has only the end id.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("part", T.IntegerType()),
                           T.StructField("part_start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                rows = batch.slice(i, 512)
                ids = [x + end for x in encode_texts([t or b"" for t in rows.column(1).to_pylist()], tokenizer_json)]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                starts = done + np.cumsum(n) - n
                done += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(n), part, np.int32)), pa.array(starts), pa.array(n),
                     pa.array(ids, pa.binary())], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence_length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``: ``start``
    and ``length`` count the document's tokens, ``offset`` the sequence's, and
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    Only the last sequence is shorter than ``sequence_length`` and needs padding.

    The token table is written once, so a lost executor can't change the order
    that the offsets rest on.  Null and empty texts give one piece, the end id;
    repeated rows are packed as often as they occur; an empty input gives no
    rows.  A document longer than a sequence spreads over several.
    """
    tokens = stored(tokenize_documents(docs, tokenizer_json, end_id), "packing-tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per input partition: small enough for one task and for a broadcast at any input size.
    before = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    size = F.lit(sequence_length).cast("long")
    first = F.col("before") + F.col("part_start")
    placed = tokens.join(F.broadcast(before), "part").select("doc_id", "n_tokens", "ids", first.alias("first"))

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("first"), F.lit(0))
        length = F.least((sequence + 1) * size - F.col("first"), F.col("n_tokens")) - start
        return F.struct(start.alias("start"), length.alias("length"), F.col("n_tokens").alias("doc_tokens"),
                        sequence.alias("sequence_id"),
                        F.greatest(F.col("first") - sequence * size, F.lit(0)).alias("offset"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    def sequence_of(token):
        return F.floor(token / size).cast("long")

    spans = F.sequence(sequence_of(F.col("first")), sequence_of(F.col("first") + F.col("n_tokens") - 1))
    return placed.select("doc_id", F.inline(F.transform(spans, piece)))
