"""Distributed numbering within groups equals a plain sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabml.operators.ranking import number_within_groups


@pytest.mark.parametrize("window_max_rows", [0, 1_000_000])
def test_numbering_matches_sorted_order(spark, window_max_rows):
    rng = random.Random(11)
    rows = [(f"g{rng.randrange(4)}", rng.randrange(50), f"v{i}") for i in range(3000)]
    rows += [("lonely", 1, "only")]
    df = spark.createDataFrame(rows, "column_name string, n long, value string").repartition(13)
    got = {(r["column_name"], r["value"]): r["idx"] for r in
           number_within_groups(df, "column_name", [F.col("n").desc(), F.col("value")],
                                      window_max_rows=window_max_rows).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2].encode()))
        expected.update({(g, r[2]): i for i, r in enumerate(ordered)})
    assert got == expected
