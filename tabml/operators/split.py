"""Repeatable keyed train/test splits and cross-validation folds.

A row's side depends only on a hash of its key, never on partitioning or row
order (unlike ``randomSplit``), so reruns, restarts and other engines agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import keyed_bucket, keyed_uniform

SPLIT_SALT = "0"
FOLD_SALT = "fold"


def keyed_split(df: DataFrame, key: str, train_fraction: float, salt: str = SPLIT_SALT,
                side_col: str = "side", u_col: str = "u") -> DataFrame:
    """Add ``u`` in [0, 1) from the key and ``side`` = 'train' when u < train_fraction, else 'test'."""
    u = keyed_uniform(key, salt)
    return (df.withColumn(u_col, u)
            .withColumn(side_col, F.when(F.col(u_col) < train_fraction, "train").otherwise("test")))


def train_test(df: DataFrame, key: str, train_fraction: float,
               salt: str = SPLIT_SALT) -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`keyed_split` as separate DataFrames (the hash is computed in each filter)."""
    u = keyed_uniform(key, salt)
    return df.where(u < train_fraction), df.where(u >= train_fraction)


def assign_folds(df: DataFrame, key: str, k: int = 3, salt: str = FOLD_SALT,
                 fold_col: str = "fold") -> DataFrame:
    """Add a fold in 0..k-1 that depends only on the key, with a salt unrelated to the split's."""
    return df.withColumn(fold_col, keyed_bucket(key, k, salt))


def split_counts(df: DataFrame, key: str, label: str, train_fraction: float,
                 salt: str = SPLIT_SALT) -> DataFrame:
    """Rows, distinct keys and zero labels per side; both sides always appear."""
    sided = keyed_split(df, key, train_fraction, salt)
    counts = sided.groupBy("side").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(key).alias("n_jobs"),
        F.count(F.when(F.col(label) == 0, True)).alias("n_zero_label"))
    sides = df.sparkSession.createDataFrame([("train",), ("test",)], "side string")
    return (sides.join(counts, "side", "left")
            .select("side", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("n_rows", "n_jobs", "n_zero_label")]))
