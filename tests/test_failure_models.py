"""The tuned failure classifier on the sf0.01 tables: tuning table, hold-out metrics, scores, export."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabml.operators import split
from tabml.plans import failure
from tabml.session import new_path, path_exists


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sides(spark, data_dir):
    return failure.reading_train_test_split(spark, data_dir).toPandas()


def majority_share(sides, side):
    train_major = sides[sides.side == "train"].failure_class.value_counts().idxmax()
    part = sides[sides.side == side]
    return (part.failure_class == train_major).mean()


def test_cross_validation_table(spark, data_dir, sides):
    got = failure.failure_cross_validation(spark, data_dir).toPandas()
    assert sorted(zip(got.num_trees, got.max_depth)) == [(10, 5), (10, 10), (100, 5), (100, 10)]
    assert got.chosen.sum() == 1
    chosen = got[got.chosen].iloc[0]
    assert (chosen.mean_accuracy >= got.mean_accuracy).all()
    share = sides[sides.side == "train"].failure_class.value_counts(normalize=True).max()
    assert (got.mean_accuracy >= share - 0.05).all()


def test_model_metrics(spark, data_dir, sides):
    m = failure.failure_model_metrics(spark, data_dir).first()
    assert m["n"] == (sides.side == "test").sum()
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])
    assert m["test_error"] == pytest.approx(1 - m["accuracy"])
    assert m["accuracy"] > majority_share(sides, "test")


def test_scores_and_probabilities(spark, data_dir, sides):
    got = failure.score_labelled_readings(spark, data_dir).toPandas()
    assert len(got) == len(sides)
    sums = got.probability.map(lambda p: float(np.sum(p)))
    assert np.allclose(sums, 1.0)
    test = got[got.side == "test"]
    assert (test.predicted_label == test.failure_class).mean() > majority_share(sides, "test")
    labels = failure.failure_label_index(spark, data_dir).orderBy("label_index").toPandas().failure_class.tolist()
    argmax = got.probability.map(lambda p: labels[int(np.argmax(p))])
    assert (argmax == got.predicted_label).all()


def test_vector_indexed_forest(spark, data_dir, sides):
    got = failure.failure_forest_vector_indexed(spark, data_dir).toPandas()
    assert len(got) == (sides.side == "test").sum()
    assert (got.predicted_label == got.failure_class).mean() > majority_share(sides, "test")


def test_classification_job_exports_and_refuses_existing_path(spark, data_dir):
    path = new_path(spark, "test_failure_export")
    out = failure.failure_classification_job(spark, data_dir, export_path=path)
    rows = out.collect()
    assert all(sum(r["probability"]) == pytest.approx(1) for r in rows)
    common = max(sum(r["failure_class"] == c for r in rows) for c in {r["failure_class"] for r in rows})
    assert sum(r["predicted_label"] == r["failure_class"] for r in rows) > common
    assert path_exists(spark, path)
    exported = spark.read.option("header", "true").csv(path)
    assert "probability" in exported.columns and "features" in exported.columns
    assert exported.count() == len(rows)
    assert exported.where(~F.col("features").startswith("[")).count() == 0
    with pytest.raises(FileExistsError):
        failure.failure_classification_job(spark, data_dir, export_path=path)


def test_columns_importance(spark, data_dir):
    rows = {r["column_name"]: r for r in failure.failure_feature_importance(spark, data_dir).collect()}
    assert list(rows) == ["record_id", "failed", "acq_time", "fail_time", "reading", "event_type", "channel", "component"]
    assert sum(r["importance"] for r in rows.values()) == pytest.approx(1)
    assert min(r["importance"] for r in rows.values()) >= 0 and rows["failed"]["importance"] == 0


def test_watchlist_rates_running_units_by_their_latest_reading(spark, data_dir):
    readings = failure.readings(spark, data_dir).toPandas()
    got = failure.unit_failure_watchlist(spark, data_dir).toPandas().set_index("unit_id")
    running = readings[~readings.unit_id.isin(readings[readings.failed == 1].unit_id)]
    usable = running[running.acq_time.notna() & running.component.isin(["label1", "label3", "label6"])]
    latest = usable.sort_values(["acq_time", "record_id"]).groupby("unit_id").tail(1).set_index("unit_id")
    assert got.record_id.to_dict() == latest.record_id.to_dict()
    assert got.risk.between(0, 1).all() and (got.risk[got.predicted_label != "all_good"] > 0.25).all()


def test_a_unit_that_failed_once_or_has_no_usable_reading_is_not_running(spark):
    rows = spark.createDataFrame(
        [(1, 0, 10, "label1", 7), (2, None, 30, "label1", 7), (3, 0, 30, "label3", 7), (4, 0, 40, "label2", 7), (5, 0, None, "label1", 7),
         (6, 0, 50, "label1", 8), (7, 1, 5, "label2", 8), (8, 0, 50, "label2", 9), (9, 0, 50, "label1", None), (10, 1, None, None, None)],
        "record_id bigint, failed int, acq_time bigint, component string, unit_id bigint").selectExpr(
        "*", "'status' AS event_type", "'lte' AS channel", "CAST(NULL AS double) AS fail_time", "1 AS reading")
    got = failure.latest_of_running_units(rows)
    assert [(r["unit_id"], r["record_id"]) for r in got.collect()] == [(7, 3)]


def test_backtest_of_unseen_units(spark, data_dir, sides):
    got = failure.failure_warning_backtest(spark, data_dir).toPandas()
    assert (got.n_due + got.n_early).sum() == len(sides)
    assert (got.n_caught <= got.n_due).all() and (got.n_false <= got.n_early).all()
    assert got.lead_seconds.dropna().between(0, 86400).all()
    right = (got.n_caught + got.n_early - got.n_false).sum() / len(sides)
    assert right > sides.failure_class.value_counts(normalize=True).max()


def test_calibrated_risk_matches_observed_shares(spark, data_root):
    rows = failure.calibrated_failure_risk(spark, f"{data_root}/sf0.01").collect()
    due = [float(r["failure_class"] != "all_good") for r in rows]
    n = len(rows)
    assert all(0 <= r["raw_risk"] <= 1 and 0 <= r["calibrated_risk"] <= 1 for r in rows)
    by_raw = sorted((r["raw_risk"], r["calibrated_risk"]) for r in rows)
    assert all(a[1] <= b[1] and (a[0] < b[0] or a[1] == b[1]) for a, b in zip(by_raw, by_raw[1:]))
    assert abs(sum(r["calibrated_risk"] for r in rows) - sum(due)) / n < 0.05

    def distance(name):
        return sum((r[name] - d) ** 2 for r, d in zip(rows, due)) / n

    assert distance("calibrated_risk") <= distance("raw_risk") + 0.005
