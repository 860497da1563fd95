"""Feature encoding with stock ``pyspark.ml`` stages.

Encodings:

* ``one_hot`` -- each category index becomes k-1 slots (last category all
  zeros), then the numeric columns.  No slot is categorical.
* ``index``   -- the category indices themselves, marked categorical with
  their arities in the vector metadata, then the numeric columns.

Vectors stay sparse inside Spark; :func:`features_array` densifies them only
for output, keeping the vector's ML attribute metadata on the array column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.vocab import indexer_models, require_columns


def index_col(c: str) -> str:
    """Name of the index column of category column ``c``."""
    return f"idx_{c}"


def one_hot_col(c: str) -> str:
    """Name of the one-hot column of category column ``c``."""
    return f"onehot_{c}"


def index_stages(labels: dict[str, list[str]], categories: Sequence[str], numerics: Sequence[str],
                 features_col: str = "features", handle_invalid: str = "error") -> list:
    """Stages that index ``categories`` with ``labels`` and assemble them, followed by ``numerics``."""
    idx_cols = [index_col(c) for c in categories]
    return [*indexer_models(labels, categories, idx_cols, handle_invalid),
            VectorAssembler(inputCols=[*idx_cols, *numerics], outputCol=features_col, handleInvalid="error")]


def features_array(col: str, df: DataFrame, name: str | None = None):
    """A vector column as ``array<double>``, keeping its ML attribute metadata."""
    meta = df.schema[col].metadata
    return vector_to_array(F.col(col)).alias(name or col, metadata=meta)


def categorical_arities(df: DataFrame, features_col: str) -> dict[int, int]:
    """Slot -> arity of the nominal slots recorded in a vector column's metadata."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    out = {}
    for attr in meta.get("attrs", {}).get("nominal", []):
        n = attr.get("num_vals", len(attr.get("vals", [])))
        out[int(attr["idx"])] = int(n)
    return out


def vector_indexer(input_col: str, output_col: str, max_categories: int) -> VectorIndexer:
    """Detects slots with at most ``max_categories`` values and renumbers them as categories."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories,
                         handleInvalid="error")


def nameless_nominal(df: DataFrame, cols: Sequence[str], arities: Sequence[int]) -> DataFrame:
    """Keep each index column's arity in its metadata but drop the value names.

    ``OneHotEncoder`` names its output slots after the category values and
    rejects an empty name, so a category that is the empty string (as in the
    raw export) needs this before one-hot encoding.
    """
    return df.withColumns({
        c: F.col(c).alias(c, metadata={"ml_attr": {"type": "nominal", "name": c, "num_vals": int(k)}})
        for c, k in zip(cols, arities)})


def encode_frame(df: DataFrame, labels: dict[str, list[str]], categories: Sequence[str],
                 numerics: Sequence[str], encodings: Sequence[str] = ("one_hot",),
                 handle_invalid: str = "error") -> DataFrame:
    """Add one vector column per encoding, named ``f_<encoding>``, sharing one set of indices.

    Works for any category text, the empty string included.
    """
    require_columns(df, list(categories) + list(numerics))
    idx_cols = [index_col(c) for c in categories]
    out = PipelineModel(stages=indexer_models(labels, categories, idx_cols, handle_invalid)).transform(df)
    if "index" in encodings:
        out = VectorAssembler(inputCols=idx_cols + list(numerics), outputCol="f_index").transform(out)
    if "one_hot" in encodings:
        # A column with one category has a block of k - 1 = 0 slots; OneHotEncoder rejects it.
        varied = [c for c in categories if len(labels[c]) > 1]
        oh_cols = [one_hot_col(c) for c in varied]
        out = nameless_nominal(out, [index_col(c) for c in varied], [len(labels[c]) for c in varied])
        if varied:
            out = OneHotEncoder(inputCols=[index_col(c) for c in varied], outputCols=oh_cols,
                                dropLast=True).fit(out).transform(out)
        out = VectorAssembler(inputCols=oh_cols + list(numerics), outputCol="f_one_hot").transform(out)
    return out


def require_rows_for_categories(df: DataFrame, features_col: str, n_rows: int) -> None:
    """Fail, naming the slot, if a categorical slot has more values than there are training rows.

    Tree learners use no more bins than training rows, and need one bin for each value of a slot.
    """
    for slot, arity in sorted(categorical_arities(df, features_col).items()):
        if arity > n_rows:
            raise ValueError(f"slot {slot} of {features_col} has {arity} categories but only {n_rows} training "
                             "rows; train on more rows or lower the number of categories a slot may have")
