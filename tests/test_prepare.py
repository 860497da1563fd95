"""Failure filter, horizon label and NULL filling on boundary rows."""

from __future__ import annotations

import math

from tabml.operators import prepare

SCHEMA = ("record_id bigint, failed int, acq_time bigint, event_type string, channel string, "
          "component string, fail_time double, reading int, unit_id bigint")
# (record_id, failed, acq_time, fail_time, component) -> expected class, None when dropped
CASES = [
    (1, 1, 1000, 1000.0, "label1", "label1"),     # failure in the reading's own second
    (2, 1, 1000, 87400.9, "label3", "label3"),    # truncates to exactly 24 hours later
    (3, 1, 1000, 87401.0, "label6", "all_good"),  # one second beyond the horizon
    (4, 1, 1000, 999.9, "label1", None),          # read after the failure
    (5, 0, 1000, 2000.0, "label1", None),         # unit did not fail
    (6, 1, 1000, 2000.0, "label2", None),         # class not selected
    (7, 1, 1000, None, "label1", None),
    (8, 1, 1000, 2000.0, None, None),
    (9, 1, 1000, 2000.0, "LABEL1", None),
    (10, 1, 1000, 2000.0, " label3", None),
    (11, None, 1000, 2000.0, "label1", None),
    (12, 1, None, 2000.0, "label1", None),
]


def readings(spark):
    rows = [(rid, f, t, None if rid % 2 else "status", None, comp, ft, None if rid % 3 else 5, 77)
            for rid, f, t, ft, comp, _ in CASES]
    rows.append((2, 1, 1000, "status", "can0", "label3", 87400.9, 5, 77))  # a repeated reading
    return spark.createDataFrame(rows, SCHEMA)


def test_horizon_labels(spark):
    got = sorted((r["record_id"], r["failure_class"]) for r in
                 prepare.failure_horizon_labels(prepare.pre_failure_readings(readings(spark))).collect())
    expected = sorted([(rid, cls) for rid, *_, cls in CASES if cls] + [(2, "label3")])
    assert got == expected


def test_training_table_is_filled(spark):
    rows = prepare.failure_training_table(readings(spark)).collect()
    assert len(rows) == 4
    for r in rows:
        assert all(v is not None for v in r)
        assert r["channel"] in ("empty", "can0")
    assert {r["event_type"] for r in rows if r["record_id"] == 1} == {"empty"}
    assert {r["reading"] for r in rows if r["record_id"] == 1} == {0}


def test_fill_keeps_nan_and_text(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, " Up", None, float("nan"), None, 5)], SCHEMA)
    r = prepare.fill_reading_nulls(df).first()
    assert r["failed"] == 0 and r["acq_time"] == 0 and r["reading"] == 0
    assert r["event_type"] == "empty" and r["channel"] == " Up" and r["component"] == "empty"
    assert math.isnan(r["fail_time"])


def test_class_counts(spark):
    got = {r["failure_class"]: (r["n_rows"], r["n_units"])
           for r in prepare.failure_class_counts(readings(spark)).collect()}
    assert got == {"label1": (1, 1), "label3": (2, 1), "all_good": (1, 1)}
