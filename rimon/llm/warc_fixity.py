"""Find damaged records in copies of web archives by comparing hash trees.

An archive is divided into ranges of its offsets.  A leaf of the tree hashes
the digests of the records that start in its range, and every node above hashes
its children, up to one root for each archive.  Copies with equal roots are
equal.  Where roots differ, only the children of differing nodes are compared,
so a small fault in a large archive leads to few records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimon.llm.storage import stored


def archive_pages(pages: DataFrame, date: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """``(archive, offset, record_id, record)``: each page as a WARC 1.1 resource record.

    Records are dealt into archives of about ``archive_bytes`` and laid end to end
    in the order of ``page_id``.  A null body is empty and a null address is left
    out.  Repeated pages are repeated records; an empty input gives no rows.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha1:"),
        F.sha1(F.concat_ws(" ", F.col("page_id").cast("string"), "url").cast("binary")), F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(F.col("page_id").alias("record_id"),
                           F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    total = records.agg(F.sum(F.length("record"))).first()[0] or 0
    archives = max(1, -(-total // archive_bytes))
    dealt = records.withColumn("archive", F.pmod(F.xxhash64("record_id", F.xxhash64("record")), F.lit(archives)))
    before = Window.partitionBy("archive").orderBy("record_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.select("archive", F.coalesce(F.sum(F.length("record").cast("long")).over(before), F.lit(0)).alias("offset"),
                        "record_id", "record")


def record_digests(records: DataFrame) -> DataFrame:
    """``(archive, offset, record_id, digest)``: the SHA-256 of each record; null counts as empty."""
    return records.select("archive", "offset", "record_id",
                          F.unhex(F.sha2(F.coalesce("record", F.lit(b"")), 256)).alias("digest"))


def hash_tree(digests: DataFrame, range_bytes: int, fanout: int, levels: int) -> list[DataFrame]:
    """``(archive, node, digest)`` of each level, leaves first.

    A group is what starts in one range, or the children of one node, so its
    size doesn't depend on the archive's.
    """

    def hashed(nodes: DataFrame, parent, order: str) -> DataFrame:
        children = F.array_sort(F.collect_list(F.struct(F.col(order), F.hex("digest").alias("digest"))))
        text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c[order].cast("string"), c["digest"])), ",")
        return nodes.groupBy("archive", parent.alias("parent")).agg(F.unhex(F.sha2(text, 256)).alias("digest")) \
                    .withColumnRenamed("parent", "node")

    tree = [stored(hashed(digests, F.floor(F.col("offset") / range_bytes), "offset"), "hash-tree")]
    for _ in range(levels):
        tree.append(stored(hashed(tree[-1], F.floor(F.col("node") / fanout), "node"), "hash-tree"))
    return tree


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and both sides' digests where these differ or a side has none."""
    right = other.withColumnRenamed("digest", "other_digest")
    return one.join(right, keys, "full_outer").filter(~F.col("digest").eqNullSafe(F.col("other_digest")))


def audit_copies(one: DataFrame, other: DataFrame, range_bytes: int = 1 << 18, fanout: int = 16) -> DataFrame:
    """``(archive, offset, record_id, status)`` of every record in which two copies differ.

    Both copies have ``(archive, offset, record_id, record)``.  ``status`` is
    ``changed``, or ``missing`` or ``extra`` if only ``one`` or only ``other`` has a record at
    the offset.  Equal or empty copies give no rows.  Of repeated rows at one
    offset the number counts too: one row tells of a difference.
    """
    sides = [stored(record_digests(side), "record-digests") for side in (one, other)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // range_bytes
    levels = 0
    while last:
        last, levels = last // fanout, levels + 1
    trees = [hash_tree(side, range_bytes, fanout, levels) for side in sides]
    wrong = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in reversed(range(levels)):
        parents = wrong.withColumnRenamed("node", "parent")
        below = [tree[level].withColumn("parent", F.floor(F.col("node") / fanout)).join(parents, ["archive", "parent"], "left_semi")
                 .drop("parent") for tree in trees]
        wrong = stored(_differing(*below, ["archive", "node"]).select("archive", "node"), "differing-ranges")
    suspects = [side.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(wrong, ["archive", "node"], "left_semi")
                .groupBy("archive", "offset").agg(F.min("record_id").alias("record_id"),
                                                  F.array_sort(F.collect_list("digest")).alias("digest")) for side in sides]
    found = _differing(suspects[0], suspects[1].withColumnRenamed("record_id", "other_id"), ["archive", "offset"])
    status = F.when(F.col("digest").isNull(), "extra").when(F.col("other_digest").isNull(), "missing").otherwise("changed")
    return found.select("archive", "offset", F.coalesce("record_id", "other_id").alias("record_id"), status.alias("status"))
