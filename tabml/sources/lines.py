"""Raw text exports as a line table ``(file_name, line_no, value)``.

Spark's text reader splits large files across tasks and does not number
lines.  Each row's split is known (``_metadata.file_block_start``) and rows of
one split are contiguous within a task, so a small table of per-split line
counts gives every split its first line number: numbering is exact and
distributed, and no file is read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of file splits whose line offsets are broadcast to every task
# (about 100 bytes each); beyond it the offsets are joined by a shuffle.
MAX_BROADCAST_SPLITS = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: file name, 1-based line number, text."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   "value"))
    blocks = raw.groupBy("_path", "_block").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = blocks.select("_path", "_block", "_first", "_before")
    # Each task reads whole splits, and each split start begins at most one new
    # (file, split) pair per task or file, so this bounds the offset table
    # before any data is read.
    bound = raw.rdd.getNumPartitions() + len(raw.inputFiles())
    if bound <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value")
