"""Queries whose results are open in detail, checked by their laws on the sf0.01 tables."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators.encode import categorical_arities
from tabml.operators.layout import cache_for_training
from tabml.plans import failure, jobs
from tabml.session import new_path
from tabml.sources import job_export
from tabml.sources.tables import JOB_COLUMNS
from tests.test_text import murmur3_32


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_preview_rows_come_from_the_table(spark, data_dir):
    table = Counter(tuple(r) for r in jobs.job_records(spark, data_dir).collect())
    got = Counter(tuple(r) for r in jobs.preview_job_records(spark, data_dir).collect())
    assert sum(got.values()) == min(20, sum(table.values()))
    assert all(table[row] >= n for row, n in got.items())


def test_approximate_cardinality_within_five_percent(spark, data_dir):
    records = jobs.job_records(spark, data_dir)
    got = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_category_cardinality(spark, data_dir).collect()}
    for c in ["c1", "c2", "c3", "c4", "c5"]:
        exact = records.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(got[c] - exact) <= 0.05 * exact


def test_fold_assignment_laws(spark, data_dir):
    folds = failure.cv_fold_assignment(spark, data_dir)
    rows = folds.collect()
    assert len(rows) >= 3000
    by_id = {}
    for r in rows:
        assert by_id.setdefault(r["record_id"], r["fold"]) == r["fold"]
    shares = Counter(r["fold"] for r in rows)
    assert set(shares) == {0, 1, 2} and all(0.30 <= n / len(rows) <= 0.37 for n in shares.values())
    sides = {r["record_id"]: r["u"] for r in failure.reading_train_test_split(spark, data_dir).collect()}
    assert {r["record_id"] for r in rows} <= {k for k, u in sides.items() if u < 0.9}


def test_bin_edges_rank_condition(spark, data_dir):
    usable = jobs.usable_job_rows(spark, data_dir).toPandas()
    edges = jobs.numeric_bin_edges(spark, data_dir).toPandas()
    for c in ["x1", "x2", "x3", "x4"]:
        values = np.sort(usable[c].astype(np.float32).astype(float).to_numpy())
        n = len(values)
        col = edges[edges.column_name == c].sort_values("i")
        assert list(col.i) == list(range(1, 120))
        assert (np.diff(col.edge.to_numpy()) >= 0).all()
        for i, e in zip(col.i, col.edge):
            assert e in set(values)
            lo, hi = np.searchsorted(values, e, "left") + 1, np.searchsorted(values, e, "right")
            target = i * n / 120
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_hashed_counts_sum_to_tokens(spark, data_dir):
    buckets = jobs.hashing_tf_remarks(spark, data_dir)
    tokens = jobs.tokenize_remarks(spark, data_dir)
    per_job = {r["job_ref"]: r["n"] for r in buckets.groupBy("job_ref").agg(F.sum("n_terms").alias("n")).collect()}
    distinct_jobs = jobs.job_records(spark, data_dir).select("job_ref", "remarks").dropDuplicates(["job_ref"])
    expected = {r["job_ref"]: r["n"] for r in tokens.join(distinct_jobs.select("job_ref"), "job_ref")
                .groupBy("job_ref").agg(F.count_distinct("position").alias("n")).collect()}
    assert per_job == expected
    sample = tokens.where(F.col("job_ref") == F.lit(sorted(per_job)[0])).collect()
    want = Counter(murmur3_32(r["token"].encode("utf-8")) % (1 << 18) for r in sample)
    got = {r["bucket"]: r["n_terms"] for r in buckets.where(F.col("job_ref") == sorted(per_job)[0]).collect()}
    assert got == dict(want)


def test_encoded_csv_round_trip(spark, data_dir):
    path = new_path(spark, "test_encoded_csv")
    exported = jobs.export_encoded_jobs_csv(spark, data_dir, path=path).collect()
    encoded = jobs.encode_jobs_one_hot(spark, data_dir).collect()
    assert sorted((r["job_ref"], r["tool_days"], tuple(json.loads(r["features"]))) for r in exported) == \
        sorted((r["job_ref"], r["tool_days"], tuple(r["features"])) for r in encoded)
    with pytest.raises(Exception):
        jobs.export_encoded_jobs_csv(spark, data_dir, path=path)


def test_model_summary(spark, data_dir):
    s = failure.failure_model_summary(spark, data_dir).first()
    table = failure.failure_training_table(spark, data_dir)
    k = {c: table.select(c).distinct().count() for c in ["event_type", "channel", "component"]}
    assert s["num_trees"] in (10, 100) and s["max_depth"] in (5, 10)
    assert s["num_features"] == 5 + sum(v - 1 for v in k.values())
    assert s["num_classes"] == table.select("failure_class").distinct().count()
    assert s["total_nodes"] >= s["num_trees"]


def test_indexed_jobs_record_the_arity_of_each_category(spark, data_dir):
    out = jobs.encode_jobs_indexed(spark, data_dir)
    sizes = Counter(r["column_name"] for r in jobs.job_category_index(spark, data_dir).collect())
    assert categorical_arities(out, "features") == {i: sizes[c] for i, c in enumerate(["c1", "c2", "c3", "c4", "c5"])}


def test_only_new_export_rows_are_appended(spark, data_dir):
    records = jobs.job_records(spark, data_dir).select(*JOB_COLUMNS)
    table = new_path(spark, "job_table")
    records.write.parquet(table)
    before = records.count()
    added = jobs.append_new_export_jobs(spark, data_dir, table)
    assert 0 < added.count() == spark.read.parquet(table).count() - before
    assert added.select(*JOB_COLUMNS).intersect(records).count() == 0
    assert jobs.append_new_export_jobs(spark, data_dir, table).count() == 0
    assert spark.read.parquet(table).count() == before + added.count()


def test_bad_number_words_go_to_the_quarantine(spark):
    # A made-up export with one good and one bad job.
    names = "job_ref,c1,c2,c3,c4,c5,site_code,Tool Days,crew_size,x1,x2,x3,x4,start_date,end_date,supervisor,status,remarks"
    good = "JR-1,a,b,c,d,e,s,3,2,1.5,0.1,2.0,9.5,2024-01-01,2024-01-04,v,closed,fine"
    lines = spark.createDataFrame([("f", 1, names), ("f", 2, good), ("f", 3, good.replace("1.5", "nan")), ("f", 4, good.replace("9.5", "-inf"))],
                                  "file_name string, line_no bigint, value string")
    assert [r["line_no"] for r in job_export.validate_job_lines(lines).where("reason = 'bad_number'").orderBy("line_no").collect()] == [3, 4]
    assert jobs.export_training_rows(lines).count() == 1


def test_cached_tables_leave_out_remarks(spark, data_dir, monkeypatch):
    cached = []

    def note(df):
        cached.append(df.columns)
        return cache_for_training(df)

    monkeypatch.setattr(jobs, "cache_for_training", note)
    for job in (jobs.tool_days_forest_job, jobs.tool_days_encoding_comparison, jobs.score_open_jobs, jobs.save_and_reload_job_model):
        job(spark, data_dir)
    assert len(cached) == 4 and not any("remarks" in columns for columns in cached)
