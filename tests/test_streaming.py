"""Streams resume after a stop without losing or doubling rows, and match the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabml.operators import prepare
from tabml.session import new_path
from tabml.sources import reading_export
from tabml.sources.tables import READING_COLUMNS
from tabml.streaming import readings as streams

HEADER = ",".join(READING_COLUMNS)
LINE_SCHEMA = "file_name string, line_no bigint, value string"
# Made-up export files: headers, a blank line, a quoted comma, a short line and a bad number.
FILES = {
    "r_000.csv": [HEADER, "1,1,1000,heartbeat,can0,label1,2000.5,17,9",
                  '2,1,1001,"warning, retried",can0,label1,2000.5,,9', ""],
    "r_001.csv": [HEADER, "3,1,1002,status,can1", HEADER, "4,1,1003,error,lte,label3,50000,n/a,8"],
    "r_002.csv": [HEADER, "1,1,1000,heartbeat,can0,label1,2000.5,17,9", "5,0,1004,reset,wifi,label6,,3,7"],
}


def land_lines(spark, folder, names):
    for name in names:
        rows = [(name, i + 1, v) for i, v in enumerate(FILES[name])]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def finish(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_ingest_resumes_and_matches_batch(spark):
    landing, out = new_path(spark, "t_landing"), new_path(spark, "t_ingest")
    names = sorted(FILES)
    land_lines(spark, landing, names[:1])
    finish(streams.start_reading_ingest(spark, landing, f"{out}/r", f"{out}/q", f"{out}/cp"))
    assert spark.read.parquet(f"{out}/r").count() == 2
    land_lines(spark, landing, names[1:])
    finish(streams.start_reading_ingest(spark, landing, f"{out}/r", f"{out}/q", f"{out}/cp"))
    finish(streams.start_reading_ingest(spark, landing, f"{out}/r", f"{out}/q", f"{out}/cp"))
    all_lines = spark.createDataFrame(
        [(n, i + 1, v) for n in names for i, v in enumerate(FILES[n])], LINE_SCHEMA)
    batch = reading_export.load_reading_lines(all_lines)
    streamed = spark.read.parquet(f"{out}/r").select(*batch.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    flagged = reading_export.validate_reading_lines(all_lines)
    assert sorted(spark.read.parquet(f"{out}/q").select(*flagged.columns).collect()) == sorted(flagged.collect())


def test_a_later_header_is_data_in_earlier_files(spark):
    # Made-up files whose headers differ.
    other = HEADER.replace("reading", "value")
    files = {"a.csv": [HEADER, other, HEADER], "b.csv": [other, HEADER, other, "1,1,1000,status,can0,label1,,1,9"]}
    landing, out = new_path(spark, "t_headers"), new_path(spark, "t_ingest")
    rows = [(name, i + 1, v) for name, lines in files.items() for i, v in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(landing)
    finish(streams.start_reading_ingest(spark, landing, f"{out}/r", f"{out}/q", f"{out}/cp"))
    assert sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{out}/r").collect()) == [("a.csv", 2), ("b.csv", 4)]


def test_a_running_ingest_learns_new_headers(spark):
    # Made-up files; the second has a header of its own, which it repeats.
    other = HEADER.replace("reading", "value")
    files = {"a.csv": [HEADER, "1,1,1000,status,can0,label1,,1,9"], "b.csv": [other, other, "2,1,1000,status,can0,label1,,1,9", HEADER, "3,1"]}
    landing, out = new_path(spark, "t_headers"), new_path(spark, "t_ingest")

    def land(name):
        spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(files[name])], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def places(table):
        return sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{out}/{table}").collect())

    land("a.csv")
    running = streams.start_reading_ingest(spark, landing, f"{out}/r", f"{out}/q", f"{out}/cp", available_now=False)
    try:
        for q in running:
            q.processAllAvailable()
        land("b.csv")
        for q in running:
            q.processAllAvailable()
    finally:
        for q in running:
            q.stop()
    finish(streams.start_reading_ingest(spark, landing, f"{out}/new_r", f"{out}/new_q", f"{out}/new_cp"))
    assert places("r") == places("new_r") == [("a.csv", 2), ("b.csv", 3), ("b.csv", 5)]
    assert places("q") == places("new_q") == [("b.csv", 5)]


def test_a_repeated_batch_is_not_doubled(spark):
    path = new_path(spark, "t_once")
    for rows in (3, 3):
        streams._append_once(spark.range(rows), 0, path)
    streams._append_once(spark.range(2), 1, path)
    assert spark.read.parquet(path).count() == 5


def test_labels_resume_and_match_batch(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/odd/unit_readings.parquet").select(*READING_COLUMNS)
    # Checkpointed so every write below sees the same range boundaries.
    parts = readings.repartitionByRange(4, "record_id").withColumn("_p", F.spark_partition_id()).checkpoint()
    landing, out = new_path(spark, "t_readings"), new_path(spark, "t_labels")
    for i in range(4):
        parts.where(F.col("_p") == i).drop("_p").write.mode("append").parquet(landing)
        if i in (1, 3):
            finish([streams.start_failure_labels(spark, landing, f"{out}/t", f"{out}/cp")])
    batch = prepare.failure_training_table(readings)
    streamed = spark.read.parquet(f"{out}/t").select(*batch.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def plain_silences(rows):
    times = {}
    for r in rows:
        if r["acq_time"] is not None:
            times.setdefault(r["unit_id"], set()).add(r["acq_time"])
    now = max(max(t) for t in times.values())
    gaps = set()
    for unit, seen in times.items():
        order = sorted(seen)
        gaps |= {(unit, a, b) for a, b in zip(order, order[1:]) if b - a > 259200}
        if now - order[-1] > 259200:
            gaps.add((unit, order[-1], None))
    return gaps


def test_unique_readings_and_silences_resume_in_any_order(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/odd/unit_readings.parquet").select(*READING_COLUMNS)
    rows = readings.collect()
    landing, out = new_path(spark, "t_arrivals"), new_path(spark, "t_state")
    alerts = []
    for part in (2, 0, 1):
        # Copies of a reading arrive in different parts.
        arrived = [r for i, r in enumerate(rows) if i % 3 == part]
        spark.createDataFrame(arrived, readings.schema).write.mode("append").parquet(landing)
        for _ in range(2):
            finish([streams.start_unique_readings(spark, landing, f"{out}/r", f"{out}/cp"),
                    streams.start_silence_alerts(spark, landing, f"{out}/a", f"{out}/cpa", lambda df: alerts.append(df.collect()))])
        if part == 2:
            assert {tuple(r) for r in alerts[-1]} == plain_silences(arrived)
    assert len(alerts) == 3 and sorted(map(tuple, alerts[-1]), key=str) == sorted(plain_silences(rows), key=str)
    unique = spark.read.parquet(f"{out}/r").select(*READING_COLUMNS)
    assert unique.count() == len({r["record_id"] for r in rows}) and unique.exceptAll(readings.distinct()).isEmpty()
