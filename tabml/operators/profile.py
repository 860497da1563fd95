"""Column profiles that size encodings and tree bins: cardinalities, quantile edges, category maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, NULL counted as one more value, and whether NULL occurs.

    One unpivot and a ``distinct`` on (column, value) -- a single shuffle of
    partially aggregated pairs -- instead of one job per column.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    pairs = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"))


def value_spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values and the count of the most frequent value, per column (NULLs ignored)."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    return counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"), F.max("count").alias("max_count"))


def approx_category_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-NULL values, all columns in one pass and no shuffle of values.

    ``rsd`` is the relative standard error.  At 0.01 an estimate that is off by
    5% is five standard errors out, and small counts come out exact.
    """
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("bigint"))


def quantile_edges(df: DataFrame, columns: Sequence[str], bins: int = 120,
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile cut points i/bins, i = 1..bins-1, of each column.

    ``percentile_approx`` merges Greenwald-Khanna summaries from every
    partition, so the cost is one pass and a tiny merge; rank error is about
    1/accuracy of the row count.
    """
    probs = [i / bins for i in range(1, bins)]
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                   for c in columns])
    long = agg.unpivot([], list(columns), "column_name", "edges")
    return long.select("column_name", F.posexplode("edges").alias("pos", "edge")).select(
        "column_name", (F.col("pos") + 1).cast("int").alias("i"), "edge")


def vector_category_map(df: DataFrame, features_col: str, max_categories: int) -> DataFrame:
    """Slots of a vector column with at most ``max_categories`` distinct values, and their numbering.

    One row per (slot, value) of a categorical slot, numbered from 0: first 0.0
    if it occurs, then the other values in ascending order.  ``VectorIndexer``
    finds and numbers them: each partition keeps at most ``max_categories + 1``
    values per slot and the sets are merged, so continuous slots never shuffle
    their values.  The result is bounded by slots x ``max_categories`` rows.
    """
    model = VectorIndexer(inputCol=features_col, outputCol="_indexed",
                          maxCategories=max_categories).fit(df.select(features_col))
    rows = [(int(slot), float(value), int(i))
            for slot, values in sorted(model.categoryMaps.items()) for value, i in values.items()]
    return df.sparkSession.createDataFrame(rows, "slot int, value double, category int")
