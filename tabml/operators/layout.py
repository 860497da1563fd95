"""Partition layout of tables that are read many times, such as training sets.

Tree learners and cross-validation scan their cached input once per tree
level and per candidate, with one task per partition.  Input can arrive in one
partition, which would train on one core.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

FOREST_PARTITION_ROWS = 1_000_000


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal ``df``'s rows evenly over the cluster's cores, or over as many partitions as shuffles use.

    Round-robin rather than hashing a key: many copies of one key would
    otherwise all land in one partition.  Spark sorts each input partition
    before dealing its rows, so a recomputed partition gets the same rows.
    """
    spark = df.sparkSession
    return df.repartition(min_partitions or max(spark.sparkContext.defaultParallelism,
                                                int(spark.conf.get("spark.sql.shuffle.partitions"))))


def forest_partitions(spark: SparkSession, n_rows: int = 0) -> int:
    """How many partitions a forest should train on: one per core, more only for very large tables.

    In every partition a forest counts classes for all nodes of a level, and these counts are shuffled.  With
    many partitions that costs more than reading the rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // FOREST_PARTITION_ROWS))


def cache_for_training(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread, persist and fill a table that training will scan repeatedly (spills to disk if needed).

    The cache is filled before training starts: parallel fits (cross-validation
    runs several at once) would otherwise each compute the same uncached input.
    """
    cached = spread(df, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
