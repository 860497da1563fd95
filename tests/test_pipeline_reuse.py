"""Fitted encodings are reused unchanged, vocabularies span all rows, and indices survive any join order."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tabml.operators import vocab
from tabml.operators.encode import categorical_arities, require_rows_for_categories

# Made-up jobs: shift and drill model.
JULY = [("night", "DR-9"), ("day", "DR-9"), ("night", "TX-1"), ("night", "DR-9")]
AUGUST = [("relief", "TX-1"), ("day", "QQ-4"), ("day", "TX-1")]


@pytest.fixture(scope="module")
def months(spark):
    return tuple(spark.createDataFrame(rows, "shift string, drill string") for rows in (JULY, AUGUST))


def test_fitting_again_leaves_fitted_indexers_alone(months):
    july, august = months
    stages = vocab.indexer_models(vocab.fit_labels(july, ["shift"]), ["shift"], ["shift_no"], "keep")
    refitted = Pipeline(stages=stages).fit(august)
    assert refitted.stages[0].labels == ["night", "day"]
    assert [r["shift_no"] for r in refitted.transform(august).collect()] == [2.0, 1.0, 1.0]


def test_joined_vocabulary_gives_the_indices_of_fitted_stages(months):
    july, august = months
    columns, outputs = ["shift", "drill"], ["shift_no", "drill_no"]
    rows = august.unionByName(july.limit(0)).union(august.sparkSession.createDataFrame([("", None)], august.schema))
    joined = vocab.index_by_vocabulary(rows, vocab.category_vocabulary(july, columns), columns, outputs)
    assert sorted((r["shift_no"], r["drill_no"]) for r in joined.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_too_large_vocabulary_is_refused(months):
    with pytest.raises(ValueError, match="more than 1 values"):
        vocab.fit_labels(months[0], ["shift"], max_labels=1)


def test_spellings_merge_into_the_most_frequent(spark):
    rows = [("Nord",)] * 2 + [(" nord ",)] * 3 + [("NORD",), ("n ord",), ("",), (None,)]
    counts = vocab.category_counts(spark.createDataFrame(rows, "c string"), ["c"])
    merged = {r["value"]: r["merged_value"] for r in vocab.merge_spellings(counts).collect()}
    assert merged == {"Nord": " nord ", " nord ": " nord ", "NORD": " nord ", "n ord": "n ord", "": ""}


def test_frequency_ties_use_binary_order(spark):
    rows = [("é",), ("z",), ("Z",), ("a",), ("a",), (None,)]
    v = vocab.category_vocabulary(spark.createDataFrame(rows, "c string"), ["c"])
    got = [(r["value"], r["idx"]) for r in v.orderBy("idx").collect()]
    assert got == [("a", 0), ("Z", 1), ("z", 2), ("é", 3)]


def test_driver_ordering_equals_distributed_ranking(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/job_records.parquet")
    cols = ["c1", "c2", "c3", "c4", "c5"]
    ranked = vocab.category_vocabulary(df, cols).collect()
    by_rank = {c: [r["value"] for r in sorted((r for r in ranked if r["column_name"] == c),
                                               key=lambda r: r["idx"])] for c in cols}
    assert vocab.fit_labels(df, cols) == by_rank


def test_more_categories_than_training_rows_names_the_slot(spark):
    rows = [(f"v{i % 7}", f"w{i % 2}", float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "a string, b string, x double")
    stages = vocab.indexer_models(vocab.fit_labels(df, ["a", "b"]), ["a", "b"], ["ia", "ib"])
    out = VectorAssembler(inputCols=["ia", "ib", "x"], outputCol="f").transform(PipelineModel(stages=stages).transform(df))
    assert categorical_arities(out, "f") == {0: 7, 1: 2}
    require_rows_for_categories(out, "f", 7)
    with pytest.raises(ValueError, match="slot 0 .* 7 categories but only 6"):
        require_rows_for_categories(out, "f", 6)


def test_missing_columns_are_named(spark):
    from tabml.operators.encode import encode_frame

    df = spark.createDataFrame([("a", 1.0)], "c1 string, x1 double")
    with pytest.raises(ValueError, match="c2"):
        encode_frame(df, {"c1": ["a"], "c2": ["b"]}, ["c1", "c2"], ["x1"])
    with pytest.raises(ValueError, match="x9"):
        vocab.fit_labels(df, ["x9"])
