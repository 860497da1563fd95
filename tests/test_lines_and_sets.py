"""Line numbering of raw text files split across tasks, and row subtraction."""

from __future__ import annotations

import os
import tempfile

import pytest

from tabml.operators.prepare import subtract_rows
from tabml.sources.lines import read_lines


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    expected = []
    for name, n in [("b.csv", 3000), ("a.csv", 5), ("c.csv", 1)]:
        lines = [f"{name},{i},{'x' * (i % 17)}" for i in range(n)]
        if name == "a.csv":
            lines[2] = ""
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(name, i + 1, v) for i, v in enumerate(lines)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(expected)


def test_subtract_keeps_other_repeats_and_matches_nulls(spark):
    schema = "a string, b int"
    left = spark.createDataFrame([("x", 1), ("x", 1), ("y", None), ("y", None), ("z", 3), (None, 4)], schema)
    right = spark.createDataFrame([("z", 3), ("z", 3), ("y", None), (None, 5)], schema)
    got = sorted((tuple(r) for r in subtract_rows(left, right).collect()), key=str)
    assert got == sorted([("x", 1), ("x", 1), (None, 4)], key=str)


def test_jobs_run_on_raw_files(spark, data_root):
    from tabml.plans import jobs

    table = spark.read.parquet(f"{data_root}/odd/job_lines.parquet")
    folder = tempfile.mkdtemp(prefix="export-")
    for (name,) in table.select("file_name").distinct().collect():
        rows = table.where(table.file_name == name).orderBy("line_no").collect()
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(r["value"] for r in rows) + "\n")
    from_files = jobs.linear_job(read_lines(spark, folder)).first()
    from_table = jobs.tool_days_linear_job(spark, f"{data_root}/odd").first()
    assert from_files[:3] == from_table[:3]
    assert from_files["relative_error"] == pytest.approx(from_table["relative_error"], rel=1e-12)


def test_classification_job_on_raw_files(spark, data_root):
    from tabml.plans import failure
    from tabml.session import new_path

    table = spark.read.parquet(f"{data_root}/odd/reading_lines.parquet")
    folder = tempfile.mkdtemp(prefix="readings-")
    for (name,) in table.select("file_name").distinct().collect():
        rows = table.where(table.file_name == name).orderBy("line_no").collect()
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(r["value"] for r in rows) + "\n")
    lines = read_lines(spark, folder)
    assert sorted(tuple(r) for r in lines.collect()) == sorted(tuple(r) for r in table.collect())
    from_files = failure.classification_job(lines, new_path(spark, "test_raw_export")).collect()
    from_table = failure.failure_classification_job(spark, f"{data_root}/odd").collect()
    assert sorted(r["record_id"] for r in from_files) == sorted(r["record_id"] for r in from_table)
