"""Find damaged records in replicas of web archives by comparing Merkle trees.

Every record of an archive has a digest.  Records that start in the same stretch of the archive are
hashed together in order of their offsets, neighbouring stretches are hashed into a parent, and so on
up to one root for each archive.  Equal roots settle an archive; otherwise only the children of
unequal nodes are compared, down to single records.  Because nodes stand for offsets, not for record
numbers, a lost record does not disturb the nodes after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.tables import stored

# Bytes of an archive under the lowest nodes, and children of each node above.
STRETCH = 1 << 18
FANOUT = 16
ARCHIVE_RECORDS = 1000


def warc_records(pages: DataFrame, date: str, archive_records: int = ARCHIVE_RECORDS) -> DataFrame:
    """Pages as WARC resource records: ``archive``, ``record_id`` and ``record``.

    An archive holds the pages whose ``page_id`` falls into the same ``archive_records`` numbers.  Pages without a ``page_id`` are left out, since nothing places them.  NULL addresses
    and bodies are empty.  ``date`` is the capture date to state.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    digest = F.sha2(F.concat_ws("\n", address, F.col("page_id").cast("string"), body), 256)
    number = F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), number, F.lit(">\r\nWARC-Date: "), F.lit(date),
        F.lit("\r\nWARC-Target-URI: "), address, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.where("page_id IS NOT NULL").select(
        F.floor(F.col("page_id") / archive_records).alias("archive"), F.col("page_id").cast("long").alias("record_id"),
        F.encode(F.concat(head, body, F.lit("\r\n\r\n")), "UTF-8").alias("record"))


def record_index(records: DataFrame) -> DataFrame:
    """``records`` with ``length``, ``digest`` and ``offset`` in place of ``record``; other columns stay.

    The records of an archive follow each other in order of ``record_id``, and of their digests where that is
    equal.  They are hashed first, so whole records are never moved.  NULL records are empty.
    """
    content = F.coalesce("record", F.lit(b""))
    hashed = records.withColumns({"length": F.octet_length(content).cast("long"), "digest": F.sha2(content, 256)}).drop("record")
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return stored(hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))), "record-index")


def _parent(nodes: DataFrame, index: Column, order: str) -> DataFrame:
    """Hash the nodes that share ``index`` into one, in order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).cast("long").alias("at"), "digest")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])), "\n")
    return nodes.groupBy("archive", index.alias("node")).agg(F.sha2(text, 256).alias("digest"))


def merkle_levels(digests: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of the trees (``archive``, ``node``, ``digest``), the lowest level first."""
    nodes = [stored(_parent(digests, F.floor(F.col("offset") / STRETCH), "offset"), "tree-nodes")]
    for _ in range(levels):
        nodes.append(stored(_parent(nodes[-1], F.floor(F.col("node") / FANOUT), "node"), "tree-nodes"))
    return nodes


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    other = theirs.select("archive", key, F.struct("*").alias("replica"))
    return ours.select("archive", key, F.struct("*").alias("original")).join(other, ["archive", key], "full").where(
        "NOT (original.digest <=> replica.digest)")


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica`` differs from ``original``: ``archive``, ``offset``, ``record_id``, ``damage``,
    ``expected`` and ``found`` digests.

    Both tables have ``archive``, ``offset``, ``record_id`` and ``digest``, as ``record_index`` gives them; other
    columns are ignored.  ``damage`` is ``changed``, ``missing`` or ``extra``.  A record without a digest is
    the same as a missing one.  A record listed more than once at an offset counts once.  Equal or
    empty tables give no rows.
    """
    sides = [side.select("archive", "offset", "record_id", "digest").where("digest IS NOT NULL")
             .dropDuplicates(["archive", "offset", "digest"]) for side in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels, reach = 0, STRETCH
    while reach <= last:
        levels, reach = levels + 1, reach * FANOUT
    trees = [merkle_levels(side, levels) for side in sides]
    unequal = _differing(trees[0][-1], trees[1][-1], "node").select("archive", "node")

    def descend(parents: DataFrame, level: int) -> DataFrame:
        parents = stored(parents.withColumnRenamed("node", "parent"), "unequal-nodes")
        children = [tree[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi")
                    for tree in trees]
        return _differing(*children, "node").select("archive", "node")

    unequal = stored(reduce(descend, range(levels - 1, -1, -1), unequal), "unequal-nodes")
    suspects = [side.withColumn("node", F.floor(F.col("offset") / STRETCH)).join(unequal, ["archive", "node"], "left_semi")
                for side in sides]
    damage = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "extra").otherwise("changed")
    return _differing(*suspects, "offset").select(
        "archive", "offset", F.coalesce("original.record_id", "replica.record_id").alias("record_id"), damage.alias("damage"),
        F.col("original.digest").alias("expected"), F.col("replica.digest").alias("found"))
