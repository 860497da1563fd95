"""Evaluation metrics as DataFrame aggregations.

The relative error here is not standard MAPE: the sum of ``|p - y| / d`` runs
over rows with ``d != 0`` only, but is divided by *all* scored rows, and a
negative ``d`` gives a negative term.  ``d`` is either the label or the
prediction; compare models only under the same setting.

Classification metrics come from one ``groupBy(label, prediction)``: the
confusion table is at most classes^2 rows, and everything else is
arithmetic on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import relative_error_sum


def relative_error(df: DataFrame, label: str, prediction: str, denominator: str,
                   n_col: str = "n_test", error_col: str = "relative_error",
                   weight: str | None = None) -> DataFrame:
    """One row: the number of scored rows and the relative error (NULL when there are none).

    ``weight`` names a column that tells how many scored rows a row stands for.
    """
    n = F.count("*") if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    return df.agg(n.alias(n_col),
                  relative_error_sum(label, prediction, denominator, weight).alias("_sum")).select(
        n_col, F.try_divide(F.coalesce("_sum", F.lit(0.0)), F.col(n_col)).cast("double").alias(error_col))


def both_relative_errors(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, error divided by the label, error divided by the prediction, in one pass."""
    n = F.count("*")
    return df.agg(n.alias("n_test"),
                  relative_error_sum(label, prediction, "label").alias("_by_label"),
                  relative_error_sum(label, prediction, "prediction").alias("_by_prediction")
                  ).select(
        "n_test",
        F.try_divide(F.coalesce("_by_label", F.lit(0.0)), F.col("n_test")).alias("error_by_label"),
        F.try_divide(F.coalesce("_by_prediction", F.lit(0.0)), F.col("n_test")).alias("error_by_prediction"))


def relative_errors_of(df: DataFrame, label: str, predictions: dict[str, str]) -> DataFrame:
    """One row: n_test, then ``<name>_by_label`` and ``<name>_by_prediction`` for every prediction column.

    All models are measured in one aggregation over the scored rows.
    """
    sums = []
    for name, col in predictions.items():
        sums.append(relative_error_sum(label, col, "label").alias(f"_{name}_l"))
        sums.append(relative_error_sum(label, col, "prediction").alias(f"_{name}_p"))
    agg = df.agg(F.count("*").alias("n_test"), *sums)
    out = [F.col("n_test")]
    for name in predictions:
        for tag, suffix in (("l", "by_label"), ("p", "by_prediction")):
            out.append(F.try_divide(F.coalesce(f"_{name}_{tag}", F.lit(0.0)), F.col("n_test"))
                       .cast("double").alias(f"{name}_{suffix}"))
    return agg.select(*out)


def confusion(df: DataFrame, label: str, prediction: str,
              label_out: str = "failure_class", prediction_out: str = "predicted") -> DataFrame:
    """Rows per (true, predicted) pair that occurs."""
    return (df.groupBy(F.col(label).alias(label_out), F.col(prediction).alias(prediction_out))
            .agg(F.count("*").alias("n_rows")))


def weighted_class_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, accuracy, and precision, recall and F1 weighted by true class size.

    A class that is predicted but never true adds no weight; a class never
    predicted has precision 0.  All metrics are NULL when there are no rows.
    """
    pairs = confusion(df, label, prediction, "t", "p")
    every = Window.partitionBy()
    by_true = Window.partitionBy("t")
    by_pred = Window.partitionBy("p")
    table = pairs.select(
        "t", "p", "n_rows",
        F.sum("n_rows").over(by_true).alias("n_true"),
        F.sum("n_rows").over(by_pred).alias("n_pred"),
        F.sum("n_rows").over(every).alias("n"))
    per_class = (table.groupBy("t").agg(
        F.first("n_true").alias("n_true"),
        F.first("n").alias("n"),
        F.sum(F.when(F.col("t") == F.col("p"), F.col("n_rows")).otherwise(0)).alias("tp"),
        F.max(F.when(F.col("t") == F.col("p"), F.col("n_pred"))).alias("n_pred_same")))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred_same")), F.lit(0.0))
    recall = F.col("tp") / F.col("n_true")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    per_class = per_class.select("n_true", "n", "tp", precision.alias("pr"), recall.alias("rc"), f1.alias("f1"))
    # The window over the confusion table and this aggregate run on at most classes^2 rows.
    summary = per_class.agg(
        F.sum("tp").alias("correct"), F.max("n").alias("n"),
        F.sum(F.col("n_true") * F.col("pr")).alias("wp"),
        F.sum(F.col("n_true") * F.col("rc")).alias("wr"),
        F.sum(F.col("n_true") * F.col("f1")).alias("wf"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return summary.select(
        n.alias("n"),
        F.try_divide(F.col("correct"), F.col("n")).cast("double").alias("accuracy"),
        F.try_divide(F.col("wp"), F.col("n")).cast("double").alias("weighted_precision"),
        F.try_divide(F.col("wr"), F.col("n")).cast("double").alias("weighted_recall"),
        F.try_divide(F.col("wf"), F.col("n")).cast("double").alias("weighted_f1"))
