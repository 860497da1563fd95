"""Relative errors and class-weighted metrics."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabml.operators import metrics

PAIRS = [(10.0, 8.0), (20.0, 25.0), (0.0, 5.0), (4.0, 0.0), (-5.0, -4.0)]


def test_relative_error_two_denominators(spark):
    df = spark.createDataFrame(PAIRS, "y double, p double")
    by_label = metrics.relative_error(df, "y", "p", "label").first()
    by_pred = metrics.relative_error(df, "y", "p", "prediction").first()
    assert by_label["n_test"] == 5 and by_label["relative_error"] == pytest.approx(0.25)
    assert by_pred["relative_error"] == pytest.approx(0.24)
    both = metrics.both_relative_errors(df, "y", "p").first()
    assert both["error_by_label"] == pytest.approx(0.25)
    assert both["error_by_prediction"] == pytest.approx(0.24)


def test_relative_error_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "y double, p double")
    r = metrics.relative_error(df, "y", "p", "label").first()
    assert r["n_test"] == 0 and r["relative_error"] is None


def test_weighted_metrics_agree_with_spark(spark):
    rng = random.Random(7)
    rows = [(float(rng.randrange(4)), float(rng.choice([0, 1, 1, 2, 3, 4]))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.weighted_class_metrics(df, "label", "prediction").first()
    for name, field in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")]:
        spark_value = MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        assert ours[field] == pytest.approx(spark_value), name
    assert ours["n"] == 500


def test_confusion_sums_to_rows(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("a", "a")], "t string, p string")
    got = {(r["failure_class"], r["predicted"]): r["n_rows"] for r in metrics.confusion(df, "t", "p").collect()}
    assert got == {("a", "a"): 2, ("a", "b"): 1, ("b", "b"): 1}


def test_errors_of_several_models_in_one_pass(spark):
    rows = [(y, p, 2 * p) for y, p in PAIRS]
    df = spark.createDataFrame(rows, "y double, a double, b double")
    r = metrics.relative_errors_of(df, "y", {"m1": "a", "m2": "b"}).first()
    single = metrics.both_relative_errors(df.select("y", df.b.alias("p")), "y", "p").first()
    assert r["n_test"] == 5
    assert r["m1_by_label"] == pytest.approx(0.25) and r["m1_by_prediction"] == pytest.approx(0.24)
    assert r["m2_by_label"] == pytest.approx(single["error_by_label"])
    assert r["m2_by_prediction"] == pytest.approx(single["error_by_prediction"])
