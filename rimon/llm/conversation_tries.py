"""A prefix trie of conversations: what they share from their first turn on.

A conversation's path is the digests of its turns laid end to end, so paths sort
in the order of a walk through the trie.  Ranges of that order are shards of like
size, however many conversations begin alike.  Each shard packs its part of the
trie into a double array: from node ``s`` the turn with number ``c`` leads to
``BASE[s] + c``, and ``CHECK`` there names ``s``.

Only nodes at the edges of a shard occur in others too.  A shard counts such a
node's turn only if no earlier shard has it, so that all figures of a node are
sums over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rimon.llm.storage import stored

#: Turns of different conversations in one shard, and shards that even a small table is dealt to.
TURNS_A_SHARD, LEAST_SHARDS = 200_000, 16
#: Bytes of a turn in a path: its digest, then how many words it has.
DIGEST, TURN = 16, 20
WORD = r"[^\x20\x09-\x0D]+"
#: Places that are tried for a node's next turns before they are put behind all others.
TRIES = 64


class DoubleArray:
    """``BASE`` and ``CHECK`` arrays over numbered turns; the root is node 0."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.start, self.top = 0, 1, 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def free(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        holes = self.start + np.flatnonzero(self.check[self.start:self.top] < 0)[:n]
        return np.append(holes, np.arange(self.top, self.top + n - len(holes)))

    def _take(self, places: np.ndarray, parents: np.ndarray | int) -> None:
        self._reserve(int(places.max()) + 1)
        self.check[places] = parents
        self.top = max(self.top, int(places.max()) + 1)
        taken = self.check[self.start:self.top] >= 0
        self.start = self.top if taken.all() else self.start + int(taken.argmin())

    def insert(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children that have none yet; those of one parent follow each other."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            own, low = turns[start:start + size], turns[start:start + size].min()
            first = np.append(self.free(TRIES), self.top)
            self._reserve(int(first.max() + own.max() - low) + 1)
            fits = (self.check[first[:, None] + (own - low)] < 0).all(1)
            parent = parents[start]
            self.base[parent] = first[fits.argmax()] - low
            self._take(self.base[parent] + own, parent)
        single = starts[sizes == 1]
        if len(single):
            places = self.free(len(single))
            self.base[parents[single]] = places - turns[single]
            self._take(places, parents[single])

    def follow(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Where ``turns`` lead from ``nodes``; -1 if nowhere."""
        places = self.base[nodes] + turns
        inside = (places > 0) & (places < self.top)
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)


def numbered(turns: np.ndarray) -> np.ndarray:
    """Dense numbers for equal turns, in the order in which they first come."""
    _, first, ids = np.unique(turns, return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[ids]


def shard_nodes(paths: list[bytes], convs: np.ndarray, counts: np.ndarray, before: bytes | None, after: bytes | None) -> dict[str, list]:
    """Every node on the sorted, different ``paths``, with its share of the figures.

    ``before`` and ``after`` are the paths next to the shard.  ``end`` tells which path ends at a node, if any.
    """
    joined = b"".join(paths)
    turns = numbered(np.frombuffer(joined, f"S{TURN}"))
    words = np.frombuffer(joined, np.uint8).reshape(-1, TURN)[:, DIGEST:].copy().view(">u4").ravel().astype(np.int64)
    lengths = np.fromiter(map(len, paths), np.int64) // TURN
    offsets = np.cumsum(lengths) - lengths
    known = len(commonprefix([paths[0], before])) // TURN if before is not None else -1

    trie, active, at = DoubleArray(), np.flatnonzero(lengths > 0), np.zeros(len(paths), np.int64)
    node_at, hashers = np.zeros(1, np.int64), [hashlib.md5()]
    node_of = np.zeros(len(paths), np.int64)
    keys, parents, levels, own = [hashers[0].digest()], [np.array([-1])], [0, 1], [np.array([known < 0])]
    smallest, members, saved = [convs.min(keepdims=True)], [counts.sum(keepdims=True)], [np.zeros(1, np.int64)]
    depth = 0
    while len(active):
        nodes, here = at[active], offsets[active] + depth
        code = turns[here]
        heads = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]) | (code[1:] != code[:-1])))
        trie.insert(nodes[heads], code[heads])
        at[active] = trie.follow(nodes, code)
        if len(node_at) < len(trie.check):
            node_at = np.append(node_at, np.zeros(len(trie.check) - len(node_at), np.int64))
        above = node_at[trie.check[at[active[heads]]]]
        node_at[at[active[heads]]] = levels[-1] + np.arange(len(heads))
        node_of[active] = node_at[at[active]]
        fresh = np.ones(len(heads), bool)
        fresh[0] = active[0] > 0 or depth >= known
        before_level, hashers = hashers, []
        for parent, turn in zip((above - levels[-2]).tolist(), here[heads].tolist()):
            hashers.append(before_level[parent].copy())
            hashers[-1].update(joined[turn * TURN:(turn + 1) * TURN])
        keys += [h.digest() for h in hashers]
        parents.append(above)
        own.append(fresh)
        members.append(np.add.reduceat(counts[active], heads))
        smallest.append(np.minimum.reduceat(convs[active], heads))
        saved.append((members[-1] - fresh) * words[here[heads]])
        levels.append(levels[-1] + len(heads))
        depth += 1
        active = active[lengths[active] > depth]

    parent, own, saved = map(np.concatenate, (parents, own, saved))
    children, leaves = np.zeros(len(parent), np.int64), np.zeros(len(parent), np.int64)
    np.add.at(children, parent[1:], own[1:])
    leaves[node_of] = [not later.startswith(path) for path, later in zip(paths, [*paths[1:], after if after is not None else b"-"])]
    if after is None and not paths[-1]:
        leaves[0] = 1
    for start, end in zip(levels[-2:0:-1], levels[:1:-1]):
        for total in (leaves, saved):
            np.add.at(total, parent[start:end], total[start:end])
    end = np.full(len(parent), -1)
    end[node_of] = np.arange(len(paths))
    return {"key": keys, "parent_key": [keys[p] if p >= 0 else None for p in parent],
            "depth": np.repeat(np.arange(len(levels) - 1), np.diff(levels)), "conv_id": np.concatenate(smallest),
            "n_convs": np.concatenate(members), "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "end": end}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, path)`` for every conversation."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast("binary"))
    words = F.lpad(F.hex(F.regexp_count(text("text"), F.lit(WORD))), 2 * (TURN - DIGEST), "0")
    placed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", F.concat(digest, words).alias("digest")).alias("placed"))
    if conversations is not None:
        placed = placed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("placed")), lambda t: t["digest"])
    return placed.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def distinct_paths(members: DataFrame, shards: int) -> DataFrame:
    """``(shard, path, conv_id, n_convs, ends_sha256)``: each different path once, with a digest of its conversations' ids.

    A path that very many conversations have is first summed up where its rows lie, and
    the ids are then hashed in order as they come, so no task holds them all.
    """
    parts = T.StructType([T.StructField("path", T.BinaryType()), T.StructField("conv_id", T.LongType()),
                          T.StructField("n_convs", T.LongType()), T.StructField("ids", T.StringType())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, same in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), lambda row: row[0]):
                ids = [i for _, i in same]
                rows.append((path, ids[0], len(ids), ",".join(map(str, ids))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                                 names=parts.names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row = None

        def closed(rows: list[list]) -> pa.RecordBatch:
            columns = [[r[k] for r in rows] for k in range(3)] + [[r[3].hexdigest() for r in rows]]
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], names=parts.names)

        for batch in batches:
            done = []
            for path, conv, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if open_row and open_row[0] == path:
                    open_row[2] += n
                    open_row[3].update(b"," + ids.encode())
                else:
                    done += [open_row] if open_row else []
                    open_row = [path, conv, n, hashlib.sha256(ids.encode())]
            yield closed(done)
        if open_row:
            yield closed([open_row])

    summed = stored(members.select("path", "conv_id").repartitionByRange(shards, "path", "conv_id")
                           .sortWithinPartitions("path", "conv_id").mapInArrow(joined, parts), "paths")
    placed = summed.repartitionByRange(shards, "path").sortWithinPartitions("path", "conv_id").mapInArrow(hashed, parts)
    return stored(placed.withColumnRenamed("ids", "ends_sha256").withColumn("shard", F.spark_partition_id()), "paths")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: each different sequence of first turns, and the root that all conversations share.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name ids
    that have no turns.  A node's columns are ``conv_id``, the smallest of its conversations, whose first
    ``depth`` turns spell it; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the
    childless nodes below it or itself; ``saved_tokens``, the words that needn't be read again
    below it or in itself if turns that conversations share are read once; and ``ends_sha256``, a
    digest of the ids of the conversations that end there, in order.

    Turns go by ``turn``, null first, and equal ones by a digest of role and text.  A null role or
    text counts as empty.  Rows without a ``conv_id`` take no part.  Repeated rows are repeated
    turns.  No conversations give no rows.  One conversation's turns are held together, as 20 bytes each.
    """
    members = stored(conversation_paths(turns, conversations), "conversations")
    total = members.agg(F.coalesce(F.sum(F.length("path")), F.lit(0))).first()[0] // TURN
    paths = distinct_paths(members, LEAST_SHARDS + total // TURNS_A_SHARD)
    in_order = Window.orderBy("shard")
    edges = (paths.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
                  .select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))
    schema = T.StructType([T.StructField(name, T.BinaryType()) for name in ("key", "parent_key")]
                          + [T.StructField(name, T.LongType()) for name in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
                          + [T.StructField("ends_sha256", T.StringType())])
    kinds = pa.schema([(name, pa.binary()) for name in schema.names[:2]] + [(name, pa.int64()) for name in schema.names[2:-1]]
                      + [(schema.names[-1], pa.string())])

    def build(own: pa.Table, edge: pa.Table) -> pa.Table:
        own = own.sort_by("path")
        nodes = shard_nodes(own["path"].to_pylist(), own["conv_id"].to_numpy(), own["n_convs"].to_numpy(),
                            edge["before"][0].as_py(), edge["after"][0].as_py())
        end = nodes.pop("end")
        digests = own["ends_sha256"].combine_chunks().take(pa.array(end, mask=end < 0))
        return pa.table([*nodes.values(), digests], schema=kinds)

    parts = paths.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(build, schema)
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = stored(parts.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in figures), F.max("ends_sha256").alias("ends_sha256")), "nodes")
    above = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent_key", "left").select(
        "conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
