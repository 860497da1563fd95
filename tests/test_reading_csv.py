"""Telemetry CSV lines against the declared schema: quoting, missing and extra fields, bad numbers."""

from __future__ import annotations

import pytest

from tabml.sources import reading_export

HEADER = "record_id,failed,acq_time,event_type,channel,component,fail_time,reading,unit_id"
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "1,1,1000,heartbeat,can0,label1,2000.5,17,9"),
    ("a.csv", 3, '2,0,1001,"warning, retried",wifi,label3,,n/a,9'),   # quoted comma, empty, n/a
    ("a.csv", 4, "3,1,1002,status,can1"),                             # only 5 fields
    ("a.csv", 5, "4,1,1003,reset,lte,label6,2000,5,9,extra"),         # 10 fields
    ("a.csv", 6, ""),                                                 # blank line
    ("a.csv", 7, HEADER),                                             # header again
    ("a.csv", 8, "5,1,1004, Status,can0,LABEL1,1e3,12.0,9"),          # text kept as written
    ("a.csv", 9, "1,1,1000,heartbeat,can0,label1,2000.5,17,9"),       # repeated line
    ("a.csv", 10, '6,1,1005,"say ""hi"", then",can0,label3,,1,9'),    # doubled quotes and a comma
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, value string")


def test_load_binds_by_position(lines):
    rows = {r["line_no"]: r for r in reading_export.load_reading_lines(lines).collect()}
    assert set(rows) == {2, 3, 4, 5, 8, 9, 10}
    assert rows[10]["event_type"] == 'say "hi", then' and rows[10]["channel"] == "can0"
    assert rows[2]["fail_time"] == 2000.5 and rows[2]["reading"] == 17 and rows[2]["unit_id"] == 9
    assert rows[3]["event_type"] == "warning, retried"
    assert rows[3]["fail_time"] is None and rows[3]["reading"] is None and rows[3]["unit_id"] == 9
    assert rows[4]["channel"] == "can1" and rows[4]["component"] is None and rows[4]["unit_id"] is None
    assert rows[5]["unit_id"] == 9
    assert rows[8]["event_type"] == " Status" and rows[8]["component"] == "LABEL1"
    assert rows[8]["fail_time"] == 1000.0 and rows[8]["reading"] is None
    assert rows[9]["record_id"] == 1


def test_quarantine_lists_only_lines_not_loaded_as_written(lines):
    got = {r["line_no"]: (r["reason"], r["n_fields"])
           for r in reading_export.validate_reading_lines(lines).collect()}
    assert got == {3: ("bad_number", 9), 4: ("field_count", 5), 5: ("field_count", 10),
                   8: ("bad_number", 9)}


def test_long_quoted_field_is_one_field(spark):
    long = "x, " * 14_000
    line = f'7,1,1006,"{long}",can0,label3,,1,9'
    lines = spark.createDataFrame([("b.csv", 1, HEADER), ("b.csv", 2, line)], "file_name string, line_no bigint, value string")
    assert reading_export.validate_reading_lines(lines).count() == 0
    assert reading_export.load_reading_lines(lines).first()["event_type"] == long
