"""Row preparation: usable-row filters, the failure filter and horizon label, and NULL filling.

All of it is ``where`` / ``withColumns`` with built-in expressions, so the
predicates reach the Parquet scan and the projections collapse into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import is_usable_number, trunc_seconds
from tabml.sources.tables import JOB_CATEGORIES, JOB_NUMERICS, READING_COLUMNS

# The failure classes the classifier is trained to tell apart.
SELECTED_COMPONENTS = ("label1", "label3", "label6")
# One day in seconds: a failure within this horizon after a reading labels it.
HORIZON_SECONDS = 86400
HEALTHY_CLASS = "all_good"
FILL_TEXT = "empty"

READING_NUMERICS = ("record_id", "failed", "acq_time", "fail_time", "reading")
READING_CATEGORIES = ("event_type", "channel", "component")


def usable_jobs(records: DataFrame, label: str = "tool_days",
                categories: Sequence[str] = JOB_CATEGORIES,
                numerics: Sequence[str] = JOB_NUMERICS) -> DataFrame:
    """Rows with a label, every category and every numeric feature present (not NULL, not NaN)."""
    cond = F.col(label).isNotNull()
    for c in categories:
        cond = cond & F.col(c).isNotNull()
    for c in numerics:
        cond = cond & is_usable_number(c)
    return records.where(cond)


def failure_class_filter(readings: DataFrame,
                         components: Sequence[str] = SELECTED_COMPONENTS) -> DataFrame:
    """Readings of units filed under the selected components (exact text; NULL is dropped)."""
    return readings.where(F.col("component").isin(*components))


def is_pre_failure(components: Sequence[str] = SELECTED_COMPONENTS) -> Column:
    """Whether a reading is of a failed unit under a selected component and no later than the failure."""
    return (F.col("component").isin(*components)
            & (F.col("failed") == 1)
            & (trunc_seconds("fail_time") >= F.col("acq_time")))


def pre_failure_readings(readings: DataFrame,
                         components: Sequence[str] = SELECTED_COMPONENTS) -> DataFrame:
    """Readings of failed units under a selected component, taken no later than the failure.

    The failure time is truncated to whole seconds first; a NULL in any of the
    four columns drops the row.
    """
    return readings.where(is_pre_failure(components))


def horizon_label(horizon: int = HORIZON_SECONDS, healthy: str = HEALTHY_CLASS):
    """The failing component when the failure comes within ``horizon`` seconds, else ``healthy``."""
    return (F.when(trunc_seconds("fail_time") <= F.col("acq_time") + F.lit(horizon), F.col("component"))
            .otherwise(F.lit(healthy)))


def failure_horizon_labels(pre_failure: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Add ``failure_class`` to pre-failure readings; both ends of the horizon are inclusive."""
    return pre_failure.withColumn("failure_class", horizon_label(horizon))


def fill_nulls(df: DataFrame, numerics: Sequence[str], categories: Sequence[str],
               text: str = FILL_TEXT) -> DataFrame:
    """NULL numbers become 0 and NULL text becomes ``text``; NaN and other values stay."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in numerics}
    fills.update({c: F.coalesce(F.col(c), F.lit(text)) for c in categories})
    return df.withColumns(fills)


def fill_reading_nulls(readings: DataFrame) -> DataFrame:
    """Filled readings: the nine columns, none NULL."""
    return fill_nulls(readings.select(*READING_COLUMNS), READING_NUMERICS, READING_CATEGORIES)


def failure_training_table(readings: DataFrame,
                           components: Sequence[str] = SELECTED_COMPONENTS,
                           horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Filtered, labelled and filled readings: the nine columns plus ``failure_class``."""
    labelled = failure_horizon_labels(
        pre_failure_readings(readings.select(*READING_COLUMNS), components), horizon)
    filled = fill_nulls(labelled, READING_NUMERICS, READING_CATEGORIES)
    return filled.withColumn("failure_class", F.coalesce("failure_class", F.lit(FILL_TEXT)))


def failure_class_counts(readings: DataFrame) -> DataFrame:
    """Readings and distinct units per failure class, over the labelled pre-failure readings."""
    labelled = failure_horizon_labels(pre_failure_readings(readings))
    return labelled.groupBy("failure_class").agg(
        F.count("*").alias("n_rows"), F.count_distinct("unit_id").alias("n_units"))


def subtract_rows(df: DataFrame, other: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` that occur nowhere in ``other``; other rows keep all their repeats.

    Rows are compared in ``columns``, by default all of ``df``.

    NULLs compare equal.  ``other`` is reduced to distinct rows first (partial
    aggregation collapses repeats before the shuffle); unlike
    ``DataFrame.subtract``, the remaining rows of ``df`` are not deduplicated.
    """
    columns = list(columns or df.columns)
    keys = other.select(*columns).distinct()
    cond = None
    for c in columns:
        e = df[c].eqNullSafe(keys[c])
        cond = e if cond is None else (cond & e)
    return df.join(keys, cond, "left_anti")
