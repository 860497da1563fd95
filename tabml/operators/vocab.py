"""Category vocabularies: frequency-ordered indices, computed once over all the rows given.

A vocabulary is a DataFrame ``(column_name, value, n_rows, idx)``: the most
frequent value of each column gets 0, ties go to the smaller value in binary
(UTF-8 byte) order, which is Spark's string order.  Several columns are
counted in one pass (unpivot + one ``groupBy`` with map-side partial
aggregation), and ranking is distributed (:mod:`tabml.operators.ranking`).

To encode, the vocabulary is turned into stock ``StringIndexerModel`` stages,
so the indices carry nominal metadata (arity) that the tree learners read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.ranking import number_within_groups

# Largest vocabulary, over all columns, that encoders may hold in memory unless they are told otherwise.
MAX_INDEXER_LABELS = 5_000_000


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value) over non-NULL values, all columns in one aggregation."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count("*").alias("n_rows")))


def rank_by_frequency(counts: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Add ``idx``: 0 for the largest count in each column, ties by the smaller value."""
    return number_within_groups(counts, "column_name",
                                [F.col(count_col).desc(), F.col("value").asc()], out="idx")


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n_rows, idx)`` for every non-NULL value of ``columns``."""
    return rank_by_frequency(category_counts(df, columns)).select(
        "column_name", "value", "n_rows", "idx")


def merge_spellings(counts: DataFrame) -> DataFrame:
    """Add ``merged_value`` to vocabulary counts: the most frequent spelling of each category.

    Values of a column are spellings of one category when they are equal without spaces at either end
    and in lower case.  Ties go to the smaller value in binary order.
    """
    spellings = Window.partitionBy("column_name", F.lower(F.trim("value"))).orderBy(F.desc("n_rows"), "value")
    return counts.withColumn("merged_value", F.first("value").over(spellings))


def labels_from_counts(counts: DataFrame, columns: Sequence[str],
                       max_labels: int = MAX_INDEXER_LABELS) -> dict[str, list[str]]:
    """Labels of each column in index order, from ``(column_name, value, n_rows)`` counts.

    The counts are vocabulary metadata (one row per distinct value) and are
    size-checked before they reach the driver; ordering them there (count
    descending, then UTF-8 bytes) avoids a distributed sort for a list the
    indexers hold in memory anyway.
    """
    rows = (counts.where(F.col("column_name").isin(*columns))
            .select("column_name", "value", "n_rows").limit(max_labels + 1).collect())
    if len(rows) > max_labels:
        raise ValueError(f"the vocabularies have more than {max_labels} values; index such columns with "
                         "index_by_vocabulary, or raise max_labels if the driver can hold more")
    grouped: dict[str, list[tuple[int, bytes, str]]] = {c: [] for c in columns}
    for r in rows:
        grouped[r["column_name"]].append((-r["n_rows"], r["value"].encode("utf-8"), r["value"]))
    return {c: [v for _, _, v in sorted(items)] for c, items in grouped.items()}


def fit_labels(df: DataFrame, columns: Sequence[str],
               max_labels: int = MAX_INDEXER_LABELS) -> dict[str, list[str]]:
    """Frequency-ordered labels of ``columns`` over all rows of ``df``, in one counting pass.

    They are collected for encoders that hold them in memory; more than ``max_labels`` raise an error.
    """
    require_columns(df, columns)
    return labels_from_counts(category_counts(df, columns), columns, max_labels)


def index_by_vocabulary(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str],
                        output_cols: Sequence[str]) -> DataFrame:
    """Add the vocabulary index of each of ``columns``; a value that is missing from it gets k, its size.

    The vocabulary table is joined, never collected, so its size does not matter.
    """
    require_columns(df, columns)
    sizes = {r["column_name"]: r["k"] for r in vocabulary.groupBy("column_name").agg(F.count("*").alias("k")).collect()}
    for column, output in zip(columns, output_cols):
        indices = vocabulary.where(F.col("column_name") == column).select(
            F.col("value").alias("_value"), F.col("idx").cast("int").alias("_idx"))
        df = df.join(indices, F.col(column) == F.col("_value"), "left").withColumn(
            output, F.coalesce("_idx", F.lit(sizes.get(column, 0)))).drop("_value", "_idx")
    return df


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail early, naming them, if any of ``columns`` is missing.

    Fitted indexers skip a missing input column with only a warning, so the
    check is made before encoding.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


def indexer_models(labels: dict[str, list[str]], columns: Sequence[str],
                   output_cols: Sequence[str], handle_invalid: str = "error") -> list[StringIndexerModel]:
    """One fitted ``StringIndexerModel`` per column from precomputed labels.

    ``handle_invalid='keep'`` sends values outside the vocabulary to one extra
    index, k; ``'error'`` raises on them.
    """
    empty = [c for c in columns if not labels.get(c)]
    if empty:
        raise ValueError(f"no values to index in {empty}: the rows given are empty or all NULL")
    return [StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=o,
                                           handleInvalid=handle_invalid)
            for c, o in zip(columns, output_cols)]
