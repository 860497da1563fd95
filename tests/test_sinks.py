"""CSV export with vectors as JSON, refusal to overwrite, single-file export, model round trip."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tabml.session import list_files, new_path
from tabml.sources import sinks


def test_vectors_round_trip_as_json(spark):
    df = spark.createDataFrame(
        [("a, \"quoted\"", 1, Vectors.sparse(4, [1], [2.5]), [0.25, 1.0]),
         ("b", None, Vectors.dense([1.0, 0.0, 0.0, 3.0]), [])],
        StructType([StructField("name", StringType()), StructField("n", IntegerType()),
                    StructField("v", VectorUDT()), StructField("arr", ArrayType(DoubleType()))]))
    path = new_path(spark, "test_csv")
    sinks.write_csv(df, path)
    back = {r["name"]: r for r in sinks.read_csv(spark, path, "name string, n int, v string, arr string").collect()}
    assert json.loads(back['a, "quoted"']["v"]) == [0.0, 2.5, 0.0, 0.0]
    assert json.loads(back["b"]["v"]) == [1.0, 0.0, 0.0, 3.0]
    assert json.loads(back["b"]["arr"]) == [] and back["b"]["n"] is None
    before = sorted(os.listdir(path.replace("file:", "")))
    with pytest.raises(Exception):
        sinks.write_csv(df, path)
    assert sorted(os.listdir(path.replace("file:", ""))) == before


def test_single_file(spark):
    df = spark.range(1000).repartition(7).selectExpr("id", "cast(id as string) as s")
    path = new_path(spark, "test_single")
    sinks.write_csv(df, path, single_file=True)
    data_files = [f for f in list_files(spark, path) if not f.startswith(("_", "."))]
    assert len(data_files) == 1
    assert sinks.read_csv(spark, path, "id long, s string").count() == 1000


def test_long_tables_become_files_of_bounded_length(spark):
    n = 2 * sinks.ROWS_PER_FILE + 1
    path, single = new_path(spark, "test_long"), new_path(spark, "test_long_single")
    sinks.write_csv(spark.range(n).coalesce(1), path)
    sinks.write_csv(spark.range(n), single, single_file=True)
    assert len([f for f in list_files(spark, path) if f.endswith(".csv")]) == 3
    assert len([f for f in list_files(spark, single) if f.endswith(".csv")]) == 1
    assert sinks.read_csv(spark, path, "id long").count() == n


def test_any_text_comes_back_unchanged(spark):
    # Made-up awkward texts.
    texts = [" warning", "late ", "", None, 'say "hi", then', "two\nlines", "a\\b", '"', "tab\t", "\r\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = new_path(spark, "test_texts")
    sinks.write_csv(df, path, single_file=True)
    back = {r["i"]: r["t"] for r in sinks.read_csv(spark, path, "i int, t string").collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_many_tasks_read_one_long_file_unless_text_holds_line_breaks(spark):
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for text, split in (('say "a, b"', True), ("one\ntwo", False), ('"\r"', False)):
            df = spark.range(5000).select("id", F.when(F.col("id") % 1000 != 7, "plain").otherwise(text).alias("text"))
            path = new_path(spark, "one_long_file")
            sinks.write_csv(df, path, single_file=True)
            back = sinks.read_csv(spark, path, df.schema)
            assert (back.rdd.getNumPartitions() > 1) == split
            assert sorted(back.collect()) == sorted(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
