"""Reports about the units that send telemetry: calibrations, sessions and how long units last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.timeline import add_running
from tabml.sources.tables import unit_readings

DAY = 86400
SESSION_GAP = 3600
ALERTS = ("warning", "error")


def last_calibration_of_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its unit's latest earlier calibration and the seconds since, to judge its value."""
    once = unit_readings(spark, data_dir).select("record_id", "unit_id", "acq_time", "event_type").dropDuplicates(["record_id"])
    is_calibration = (F.col("event_type") == "calibration") & F.col("acq_time").isNotNull()
    marked = once.withColumn("own", F.when(is_calibration, F.struct("acq_time", "record_id")))
    # Up to the second before: a calibration at the same second doesn't count.
    found = add_running(marked, "unit_id", "acq_time", DAY, {"last": ("max", "own")}, up_to=-1)
    return found.select("record_id", "unit_id", F.col("last.record_id").alias("calibration_id"),
                        (F.col("acq_time") - F.col("last.acq_time")).alias("seconds_since"))


def unit_report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of each unit's readings without a gap of an hour, with how often it warned.

    Readings in the same clock hour always belong together, so they are counted per hour first.
    """
    once = (unit_readings(spark, data_dir).where("acq_time IS NOT NULL")
            .select("record_id", "unit_id", "acq_time", "event_type").dropDuplicates(["record_id"]))
    hours = once.groupBy("unit_id", F.floor(F.col("acq_time") / SESSION_GAP).alias("hour")).agg(
        F.min("acq_time").alias("first"), F.max("acq_time").alias("last"), F.count("*").alias("n"),
        F.count_if(F.col("event_type").isin(*ALERTS)).alias("alerts"))
    in_order = Window.partitionBy("unit_id").orderBy("hour")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= SESSION_GAP, F.lit(True))
    numbered = hours.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("unit_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_readings"),
        F.sum("alerts").alias("n_alerts")).drop("session")


def unit_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of units still running by age in days (product-limit estimate).

    Units that have not failed count as at risk for as long as they were observed.
    """
    failure = F.when((F.col("failed") == 1) & ~F.isnan("fail_time"), F.col("fail_time"))
    units = unit_readings(spark, data_dir).groupBy("unit_id").agg(
        F.min("acq_time").alias("start"), F.max("acq_time").alias("last"), F.min(failure).alias("failure"))
    lives = units.where("start IS NOT NULL AND (failure IS NULL OR failure >= start)").select(
        F.floor((F.coalesce("failure", "last") - F.col("start")) / DAY).cast("int").alias("age_days"),
        F.col("failure").isNotNull().alias("failed"))
    # One row per day of age from here on.
    ages = lives.groupBy("age_days").agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed"))
    older = Window.orderBy(F.desc("age_days"))
    at_risk = ages.withColumn("n_at_risk", F.sum("n").over(older)).where("n_failed > 0")
    younger = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("age_days", "n_at_risk", "n_failed",
                          F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(younger).alias("survival"))
