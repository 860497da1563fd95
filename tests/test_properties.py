"""Property tests: metrics against plain Python on generated pairs."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabml.operators import metrics

values = st.one_of(st.just(0.0), st.integers(-50, 50).map(float),
                   st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False))
pairs = st.lists(st.tuples(values, values), max_size=40)


def python_error(rows, by):
    if not rows:
        return None
    total = 0.0
    for y, p in rows:
        d = y if by == "label" else p
        if d != 0:
            total += abs(p - y) / d
    return total / len(rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs)
def test_relative_errors_match_python(spark, rows):
    df = spark.createDataFrame(rows, "y double, p double")
    got = metrics.both_relative_errors(df, "y", "p").first()
    assert got["n_test"] == len(rows)
    for by, col in (("label", "error_by_label"), ("prediction", "error_by_prediction")):
        expected = python_error(rows, by)
        if expected is None:
            assert got[col] is None
        else:
            assert got[col] == pytest.approx(expected, rel=1e-9, abs=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_keyed_hash_matches_python_md5(spark, keys):
    import hashlib

    from tabml.operators import split

    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [(r["k"], r["u"]) for r in split.keyed_split(df, "k", 0.5).collect()]
    for k, u in got:
        assert u == int(hashlib.md5(f"0:{k}".encode("utf-8")).hexdigest()[:8], 16) / 2 ** 32


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(st.text(alphabet=st.characters(blacklist_characters=",\n\r"), max_size=5),
                               min_size=1, max_size=20), min_size=1, max_size=20))
def test_naive_split_matches_python(spark, lines):
    from tabml.sources import job_export

    values = [",".join(fields) for fields in lines]
    rows = [("f.csv", i + 2, v) for i, v in enumerate(values)] + [("f.csv", 1, "HEADER")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r["line_no"]: (list(r["fields"]), r["n_fields"]) for r in job_export.split_job_fields(df, "HEADER").collect()}
    for i, v in enumerate(values):
        if v == "HEADER":
            continue
        # UTF-8 has no lone surrogates; Spark stores each as the replacement character.
        stored = re.sub("[\ud800-\udfff]", "\ufffd", v)
        assert got[i + 2] == (stored.split(","), len(stored.split(",")))
