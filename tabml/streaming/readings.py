"""Streaming ingest, labelling and scoring of telemetry.

Sources are folders of Parquet files.  A line table file holds the lines of
one CSV export ``(file_name, line_no, value)``; a readings file holds typed
readings with the columns of ``unit_readings``.  Each file is read whole by
one micro-batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabml.operators import prepare
from tabml.operators.classification import FAILURE_LABEL, probability_array
from tabml.sources import reading_export
from tabml.sources.tables import READING_COLUMNS, READING_FIELDS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SILENCE_SECONDS = 3 * 86400

LINE_SCHEMA = "file_name string, line_no bigint, value string"
READING_SCHEMA = ", ".join(f"{n} {t}" for n, t in READING_FIELDS)


def _source(spark: SparkSession, source_dir: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    """Files as they arrive; every batch takes all that wait unless ``max_files_per_trigger`` is set."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _sink(df: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _started(df.writeStream.format("parquet").outputMode("append").option("path", out_path)
                    .option("checkpointLocation", checkpoint), available_now)


def _started(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that ends after the files that have landed, or looks for new ones every 10 seconds."""
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def landed_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line 1 in the landing folder, with the first file that has it.  One short row per header text."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(source_dir)
    return lines.where("line_no = 1").groupBy(F.col("value").alias("_header")).agg(F.min("file_name").alias("_first_file"))


def stream_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines that hold data: not empty, not a file's line 1, and not a copy of a header.

    A header is line 1 of the file itself or of one that comes before it in name order.  A line that
    equals only a later file's line 1 is data.
    """
    known = lines.where("line_no != 1 AND value != ''").join(headers, F.col("value") == F.col("_header"), "left")
    return known.where("_first_file IS NULL OR _first_file > file_name").drop("_header", "_first_file")


def _append_once(batch: DataFrame, batch_id: int, out_path: str) -> None:
    """Add a batch to the table at ``out_path`` as its partition ``batch``, unless it is there already.

    Rows are written beside the table and moved into it in one step, so a batch that is repeated
    after a stop is neither doubled nor half there.  The file system must rename folders at once.
    """
    spark = batch.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    table, written = hadoop_path(out_path), hadoop_path(f"{out_path}/_arriving/{uuid.uuid4().hex}")
    target = hadoop_path(table, f"batch={batch_id}")
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    batch.write.parquet(written.toString())
    if not files.rename(written, target):
        raise OSError(f"could not move {written} to {target}")


def start_reading_ingest(spark: SparkSession, source_dir: str, readings_path: str, quarantine_path: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Two queries over the same landing folder: typed readings, and flagged lines (quarantine).

    Headers are looked up again for each batch, after its files have landed, so a query that keeps running
    knows the header of every file it reads.  Both tables have a further column ``batch``.
    """
    def ingest(keep: Callable[[DataFrame], DataFrame], out_path: str, name: str) -> StreamingQuery:
        def load(lines: DataFrame, batch_id: int) -> None:
            headers = landed_headers(lines.sparkSession, source_dir)
            _append_once(keep(reading_export.parse_fields(stream_data_lines(lines, headers))), batch_id, out_path)

        writer = (_source(spark, source_dir, LINE_SCHEMA, max_files_per_trigger).writeStream
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}").foreachBatch(load))
        return _started(writer, available_now)

    return [ingest(reading_export.typed_readings, readings_path, "readings"),
            ingest(reading_export.flagged_lines, quarantine_path, "quarantine")]


def start_failure_labels(spark: SparkSession, source_dir: str, out_path: str, checkpoint_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arriving reading that passes the failure filter, labelled and filled.

    The label of a reading depends on that reading alone, so no state is kept
    and late or repeated readings are labelled like any other.
    """
    readings = _source(spark, source_dir, READING_SCHEMA, max_files_per_trigger)
    return _sink(prepare.failure_training_table(readings), out_path, checkpoint_dir, available_now)


def start_unique_readings(spark: SparkSession, source_dir: str, out_path: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the first copy of each ``record_id`` that arrives, however late it is, and drop all others.

    A copy may arrive after any time, so every id is remembered.  RocksDB keeps the ids on the executors' disks
    and in the checkpoint instead of in memory.
    """
    readings = _source(spark, source_dir, READING_SCHEMA, max_files_per_trigger)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return _sink(readings.dropDuplicates(["record_id"]), out_path, checkpoint_dir, available_now)
    finally:
        spark.conf.set(STATE_STORE, before)


def start_silence_alerts(spark: SparkSession, source_dir: str, activity_path: str, checkpoint_dir: str,
                         alert: Callable[[DataFrame], None] | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record when units report, and after each batch hand the current ``silences`` to ``alert``.

    Of each unit and stretch of three days only the first and last time in a batch are appended to
    ``activity_path``.  A batch that is repeated after a stop appends the same times again, which changes no
    silence.  ``alert`` gets all silences each time, so late readings correct earlier alerts.
    """
    def record(batch: DataFrame, _: int) -> None:
        times = batch.where("acq_time IS NOT NULL").groupBy("unit_id", F.floor(F.col("acq_time") / SILENCE_SECONDS).alias("stretch"))
        times.agg(F.min("acq_time").alias("first"), F.max("acq_time").alias("last")).write.mode("append").parquet(activity_path)
        if alert is not None:
            alert(silences(batch.sparkSession.read.parquet(activity_path)))

    writer = (_source(spark, source_dir, READING_SCHEMA, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(record))
    return _started(writer, available_now)


def silences(activity: DataFrame) -> DataFrame:
    """``unit_id``, ``silent_since`` and ``resumed_at`` of all silences of more than three days so far.

    A unit that is silent now has no ``resumed_at``; the latest reading of any unit tells what time it is.
    Two readings within a stretch of ``activity`` are never that far apart.
    """
    stretches = activity.groupBy("unit_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    now = activity.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("unit_id").orderBy("stretch"))
    return stretches.select("unit_id", F.col("last").alias("silent_since"), following.alias("resumed_at")).where(
        F.coalesce("resumed_at", F.lit(now)) - F.col("silent_since") > SILENCE_SECONDS)


def tolerant(model: PipelineModel) -> tuple[PipelineModel, dict[str, list[str]]]:
    """A copy of a fitted failure model that scores categories it never saw instead of failing.

    Unseen feature values are scored as the last category of their column,
    whose one-hot block is all zeros, so the vector width is unchanged; the
    true-class indexer keeps unseen classes, since scoring does not use it.
    """
    stages = []
    guards = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            if stage.getInputCol() == FAILURE_LABEL:
                stage = stage.copy().setHandleInvalid("keep")
            else:
                guards[stage.getInputCol()] = list(stage.labels)
        stages.append(stage)
    return PipelineModel(stages=stages), guards


def guard_categories(df: DataFrame, guards: dict[str, list[str]]) -> DataFrame:
    """Replace values outside each column's labels with that column's last label."""
    return df.withColumns({c: F.when(F.col(c).isin(labels), F.col(c)).otherwise(F.lit(labels[-1]))
                           for c, labels in guards.items()})


def start_scoring(spark: SparkSession, source_dir: str, model_path: str, out_path: str,
                  checkpoint_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving readings that pass the failure filter with a saved model, loaded once."""
    model, guards = tolerant(PipelineModel.load(model_path))
    readings = prepare.failure_training_table(
        _source(spark, source_dir, READING_SCHEMA, max_files_per_trigger))
    scored = model.transform(guard_categories(readings, guards))
    out = scored.select("record_id", "unit_id", FAILURE_LABEL, "predicted_label", probability_array())
    return _sink(out, out_path, checkpoint_dir, available_now)
