"""Tree models recover rules planted in made-up data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tabml.operators import regression, vocab
from tabml.operators.encode import encode_frame


def test_forest_finds_a_categorical_rule(spark):
    rng = random.Random(5)
    # Made-up jobs: the label depends only on whether the category is in a set, not on its order.
    cats = [f"k{i:02d}" for i in range(40)]
    special = set(cats[::3])
    rows = [(c, float(rng.random()), 30.0 if c in special else 10.0) for c in (rng.choice(cats) for _ in range(3000))]
    df = spark.createDataFrame(rows, "c1 string, x1 double, y double")
    labels = vocab.fit_labels(df, ["c1"])
    enc = encode_frame(df, labels, ["c1"], ["x1"], ["index"])
    model = regression.forest("f_index", "y", max_bins=64, num_trees=20, max_depth=4).fit(enc)
    scored = model.transform(enc)
    right_side = ((F.col("prediction") > 20) == (F.col("y") > 20)).cast("double")
    assert scored.agg(F.avg(right_side)).first()[0] > 0.99


def test_single_category_gives_an_empty_block(spark):
    df = spark.createDataFrame([("a", "z", 1.0), ("b", "z", 2.0), ("a", "z", 3.0)], "c1 string, c2 string, x1 double")
    labels = vocab.fit_labels(df, ["c1", "c2"])
    out = encode_frame(df, labels, ["c1", "c2"], ["x1"], ["one_hot", "index"])
    sizes = {len(r["f_one_hot"]) for r in out.collect()}
    assert sizes == {(2 - 1) + (1 - 1) + 1}
