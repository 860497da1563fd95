"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.tables import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from rows of ``a`` and ``b``.

    In every round a node takes the smallest label among its neighbours, then the label of that
    label, so that long chains shrink fast.  Each round is written out; nothing is collected.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a != b").distinct(), "links")
    table = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        labels = table.select("node", "component")
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "node"))
        moved = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        table, before = stored(moved.join(jump, "component", "left").select(
            "node", F.least("component", "further").alias("component"), "old"), "labels"), table
        discard(before)
        if table.where("component < old").isEmpty():
            discard(both)
            return table.select("node", "component")
