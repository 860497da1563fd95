"""Running aggregates over the time line of each key, for keys with any number of rows.

A window over a whole key would put all its rows into one task.  Here each key's time is cut into slices.
A slice aggregates its own rows, and what came before it is carried over from the slices' totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGGREGATES = {"sum": F.sum, "max": F.max}


def add_running(rows: DataFrame, key: str, at: str, width: int | Column, aggregates: dict[str, tuple[str, str]],
                up_to: int = 0) -> DataFrame:
    """``rows`` with one column per entry of ``aggregates`` (name -> ``sum`` or ``max``, and a column).

    It covers all rows of the same ``key`` whose time ``at`` (or another number) is at most the row's own plus
    ``up_to``, which is 0 or less.  ``width`` is the length of a slice, the same for all rows of a key.  Rows without a time get NULL or 0 and
    count nowhere, provided that their columns are NULL.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(at) / width))
    inside = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, up_to)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(key, "_slice").agg(*(AGGREGATES[kind](c).alias(f"_{name}") for name, (kind, c) in aggregates.items()))
    carried = totals.select(key, "_slice", *(AGGREGATES[kind](f"_{name}").over(earlier).alias(f"_{name}")
                                             for name, (kind, _) in aggregates.items()))

    def both(name: str, kind: str):
        if kind == "max":
            return F.greatest(name, f"_{name}")
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))

    running = sliced.withColumns({name: AGGREGATES[kind](c).over(inside) for name, (kind, c) in aggregates.items()})
    return (running.join(carried, [key, "_slice"], "left")
            .withColumns({name: both(name, kind) for name, (kind, _) in aggregates.items()})
            .select(*rows.columns, *aggregates))
