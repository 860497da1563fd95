"""Exact 0-based numbering of rows within groups, without sending a large group to one task.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` puts every row of a group
in one task.  That is used only when the whole table has a proven small size.
Otherwise the rows are range-partitioned by ``(g, order...)`` across all
tasks; each task knows the first position of its slice, and a small table of
per-slice counts turns positions into ranks.  Tables are checkpointed so
every read sees the same rows and order even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir

# Up to this many rows in total, a group is numbered inside one task by a window.
WINDOW_MAX_ROWS = 1_000_000


def number_within_groups(df: DataFrame, group: str, order: list[Column], out: str = "idx",
                         window_max_rows: int = WINDOW_MAX_ROWS) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... within each ``group`` by ``order``, which must be a total order.

    ``df`` (usually a small table of aggregated counts) is checkpointed and
    counted.  With at most ``window_max_rows`` rows no group can be larger, and
    a window numbers each group in one task; otherwise the slices are used.
    """
    ensure_checkpoint_dir(df.sparkSession)
    table = df.checkpoint(eager=True)
    if table.count() <= window_max_rows:
        w = Window.partitionBy(group).orderBy(*order)
        return table.withColumn(out, (F.row_number().over(w) - 1).cast("int"))
    return _number_by_slices(table, group, order, out)


def _number_by_slices(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... within each ``group`` by ``order``, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(F.col(group), *order)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = tagged.groupBy("_slice", group).agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(slices.select("_slice", group, "_first", "_before"), ["_slice", group])
    return (numbered
            .withColumn(out, (F.col("_before") + F.col("_pos") - F.col("_first")).cast("int"))
            .drop("_slice", "_pos", "_first", "_before"))
