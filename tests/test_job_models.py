"""Tool-days models on the sf0.01 tables, checked against simple baselines and brute-force recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators import split
from tabml.plans import jobs
from tabml.sources import job_export
from tabml.sources.tables import JOB_COLUMNS, JOB_NUMERICS
from tests.test_linear import brute_force_descent


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def export_rows(spark, data_dir):
    parsed = job_export.as_job_records(jobs.parse_job_lines(spark, data_dir), JOB_COLUMNS)
    cond = F.col("tool_days").isNotNull()
    for c in JOB_NUMERICS:
        cond = cond & F.col(c).isNotNull()
    return split.keyed_split(parsed.where(cond), "job_ref", 0.8)


def mean_baseline(rows, denominator):
    """Error of predicting the training mean of the label on every test row."""
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    p = train.tool_days.astype(float).mean()
    y = test.tool_days.astype(float).to_numpy()
    d = y if denominator == "label" else np.full_like(y, p)
    terms = np.where(d != 0, np.abs(p - y) / np.where(d != 0, d, 1.0), 0.0)
    return terms.sum() / len(y), len(train), len(test)


def test_forest_job_beats_training_mean(spark, data_dir):
    rows = export_rows(spark, data_dir).toPandas()
    baseline, n_train, n_test = mean_baseline(rows, "prediction")
    got = jobs.tool_days_forest_job(spark, data_dir).first()
    assert (got["n_train"], got["n_test"]) == (n_train, n_test)
    assert got["relative_error"] < baseline


def test_encoding_comparison(spark, data_dir):
    rows = export_rows(spark, data_dir).toPandas()
    baseline, n_train, n_test = mean_baseline(rows, "prediction")
    arity = {c: rows[c].nunique() for c in ["c1", "c2", "c3", "c4", "c5"]}
    got = {r["encoding"]: r for r in jobs.tool_days_encoding_comparison(spark, data_dir).collect()}
    assert got["one_hot"]["n_features"] == sum(k - 1 for k in arity.values()) + 4
    assert got["indexed"]["n_features"] == 9
    for r in got.values():
        assert (r["n_train"], r["n_test"]) == (n_train, n_test)
        assert r["relative_error"] < baseline


def test_linear_job_matches_brute_force(spark, data_dir):
    rows = export_rows(spark, data_dir).toPandas()
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    x = train[JOB_NUMERICS].astype(float).to_numpy()
    w, steps = brute_force_descent(x, train.tool_days.astype(float).to_numpy())
    p = test[JOB_NUMERICS].astype(float).to_numpy() @ w
    y = test.tool_days.astype(float).to_numpy()
    err = np.where(y != 0, np.abs(p - y) / np.where(y != 0, y, 1.0), 0.0).sum() / len(y)
    got = jobs.tool_days_linear_job(spark, data_dir).first()
    assert (got["n_train"], got["n_test"], got["steps"]) == (len(train), len(test), steps)
    assert got["relative_error"] == pytest.approx(err, rel=1e-9)


def usable_sides(spark, data_dir):
    return split.keyed_split(jobs.usable_job_rows(spark, data_dir), "job_ref", 0.8).toPandas()


def test_linear_models_and_laws(spark, data_dir):
    rows = usable_sides(spark, data_dir)
    train = rows[rows.side == "train"]
    x = train[JOB_NUMERICS].astype(float).to_numpy()
    y = train.tool_days.astype(float).to_numpy()
    lsq = {r["term"]: r["weight"] for r in jobs.least_squares_job_model(spark, data_dir).collect()}
    assert [lsq[t] for t in JOB_NUMERICS] == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], rel=1e-6)
    ridge0 = {r["term"]: r["weight"] for r in jobs.ridge_job_model(spark, data_dir, reg=0.0).collect()}
    assert [ridge0[t] for t in JOB_NUMERICS] == pytest.approx([lsq[t] for t in JOB_NUMERICS], rel=1e-6)
    model = {r["term"]: (r["weight"], r["steps"]) for r in jobs.linear_gd_job_model(spark, data_dir).collect()}
    trace = jobs.linear_gd_trace(spark, data_dir).orderBy("step").collect()
    last = trace[-1]
    assert last["step"] == model["x1"][1] == len(trace)
    assert [last["w1"], last["w2"], last["w3"], last["w4"]] == [model[t][0] for t in JOB_NUMERICS]
    for r in trace[1:-1]:
        norm = np.linalg.norm([r["w1"], r["w2"], r["w3"], r["w4"]])
        assert r["change"] >= 0.001 * max(norm, 1.0)


def test_model_comparison(spark, data_dir):
    rows = usable_sides(spark, data_dir)
    baseline, n_train, n_test = mean_baseline(rows, "prediction")
    got = {r["model"]: r for r in jobs.job_model_comparison(spark, data_dir).collect()}
    assert set(got) == {"linear", "forest", "gbt_one_hot", "gbt_indexed"}
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    w = np.linalg.lstsq(train[JOB_NUMERICS].astype(float).to_numpy(),
                        train.tool_days.astype(float).to_numpy(), rcond=None)[0]
    p = test[JOB_NUMERICS].astype(float).to_numpy() @ w
    y = test.tool_days.astype(float).to_numpy()
    by_label = np.where(y != 0, np.abs(p - y) / np.where(y != 0, y, 1.0), 0.0).sum() / len(y)
    by_pred = np.where(p != 0, np.abs(y - p) / np.where(p != 0, p, 1.0), 0.0).sum() / len(y)
    assert got["linear"]["error_by_label"] == pytest.approx(by_label, rel=1e-6)
    assert got["linear"]["error_by_prediction"] == pytest.approx(by_pred, rel=1e-6)
    for name, r in got.items():
        assert (r["n_train"], r["n_test"]) == (n_train, n_test)
        if name != "linear":
            assert r["error_by_prediction"] < baseline


def test_save_and_reload(spark, data_dir):
    got = jobs.save_and_reload_job_model(spark, data_dir).toPandas()
    rows = usable_sides(spark, data_dir)
    assert len(got) == (rows.side == "test").sum()
    assert (got.prediction == got.reloaded_prediction).all()
    train_mean = rows[rows.side == "train"].tool_days.mean()
    y = rows[rows.side == "test"].set_index("job_ref").tool_days
    merged = got.assign(y=got.job_ref.map(y.groupby(level=0).first()))
    err = (np.abs(merged.y - merged.prediction) / merged.prediction).sum() / len(merged)
    base = (np.abs(merged.y - train_mean) / train_mean).sum() / len(merged)
    assert err < base


def test_score_open_jobs(spark, data_dir):
    got = jobs.score_open_jobs(spark, data_dir).toPandas()
    records = jobs.job_records(spark, data_dir).toPandas()
    ok = records[["c1", "c2", "c3", "c4", "c5"]].notna().all(axis=1)
    for c in JOB_NUMERICS:
        ok &= records[c].notna() & ~np.isnan(records[c].astype(float))
    labelled = records[ok & records.tool_days.notna()]
    assert len(got) == (ok & records.tool_days.isna()).sum()
    assert got.predicted_days.between(labelled.tool_days.min(), labelled.tool_days.max()).all()


def test_linear_job_writes_its_quarantine(spark, data_dir):
    from tabml.session import new_path

    path = new_path(spark, "test_quarantine")
    jobs.tool_days_linear_job(spark, data_dir, quarantine_path=path).collect()
    written = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert written == sorted(tuple(r) for r in jobs.validate_job_lines(spark, data_dir).collect())


def test_export_indexing_laws(spark, data_dir):
    from pyspark.ml import Pipeline, PipelineModel

    from tabml.operators import vocab
    from tabml.operators.encode import index_col

    labels = vocab.fit_labels(jobs.usable_job_rows(spark, data_dir), ["c1", "c2", "c3", "c4", "c5"])
    stages = vocab.indexer_models(labels, ["c1", "c2", "c3", "c4", "c5"],
                                  [index_col(c) for c in ["c1", "c2", "c3", "c4", "c5"]], "keep")
    parsed = jobs.parse_job_lines(spark, data_dir)
    cols = ["file_name", "line_no"] + [index_col(c) for c in ["c1", "c2", "c3", "c4", "c5"]]
    one_by_one = parsed
    for stage in stages:
        one_by_one = stage.transform(one_by_one)
    sequence = PipelineModel(stages=stages).transform(parsed)
    refitted = Pipeline(stages=stages).fit(spark.range(3)).transform(parsed)
    a, b, c = (sorted(tuple(r) for r in df.select(*cols).collect()) for df in (one_by_one, sequence, refitted))
    assert a == b == c
    got = {(r["file_name"], r["line_no"]): r for r in jobs.index_export_with_records_vocab(spark, data_dir).collect()}
    for r in a[:200]:
        assert tuple(got[(r[0], r[1])])[2:] == tuple(int(v) for v in r[2:])


def test_ranges_hold_most_durations(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = jobs.tool_days_ranges(spark, data_dir).collect()
    assert all(r["low_days"] <= r["high_days"] for r in rows)
    closed = [r for r in rows if r["tool_days"] is not None]
    assert len(closed) >= 1000 and len(closed) < len(rows)
    assert sum(r["low_days"] <= r["tool_days"] <= r["high_days"] for r in closed) >= 0.88 * len(closed)
    low, high = jobs.usable_job_rows(spark, data_dir).approxQuantile("tool_days", [0.05, 0.95], 0.0)
    assert sum(r["high_days"] - r["low_days"] for r in closed) / len(closed) < high - low
