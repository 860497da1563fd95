"""Keyed splits and folds: repeatable, partition-independent, balanced."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tabml.operators import split


def python_u(key: str, salt: str = "0") -> float:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_u_is_md5_prefix(spark):
    keys = ["JR-000000001", "", "ключ", "1000000000020"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["u"] for r in split.keyed_split(df, "k", 0.8).collect()}
    assert got == {k: python_u(k) for k in keys}


def test_split_ignores_partitioning_and_keeps_keys_together(spark):
    df = spark.range(5000).select(F.col("id").alias("record_id"))
    df = df.union(df.limit(300))
    a = split.keyed_split(df.repartition(3), "record_id", 0.9).select("record_id", "side")
    b = split.keyed_split(df.repartition(17), "record_id", 0.9).select("record_id", "side")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("record_id").agg(F.count_distinct("side").alias("n")).where("n > 1").count() == 0
    train, test = split.train_test(df, "record_id", 0.9)
    assert train.count() + test.count() == df.count()
    assert train.join(test, "record_id").count() == 0


def test_folds_balanced_and_unrelated_to_side(spark):
    df = split.keyed_split(spark.range(6000).select(F.col("id").alias("record_id")), "record_id", 0.5)
    folds = split.assign_folds(df, "record_id", 3)
    shares = {r["fold"]: r["count"] / 6000 for r in folds.groupBy("fold").count().collect()}
    assert set(shares) == {0, 1, 2} and all(0.30 <= s <= 0.37 for s in shares.values())
    by_side = {(r["side"], r["fold"]): r["count"] for r in folds.groupBy("side", "fold").count().collect()}
    assert len(by_side) == 6


def test_split_counts_show_empty_sides(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0)], "job_ref string, tool_days int")
    got = {r["side"]: (r["n_rows"], r["n_jobs"], r["n_zero_label"])
           for r in split.split_counts(df, "job_ref", "tool_days", 0.8).collect()}
    side = "train" if python_u("a") < 0.8 else "test"
    other = "test" if side == "train" else "train"
    assert got == {side: (2, 1, 2), other: (0, 0, 0)}
