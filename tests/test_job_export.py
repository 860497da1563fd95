"""The naive comma-split export: headers anywhere, field counts, number parsing, quarantine."""

from __future__ import annotations

import pytest

from tabml.sources import job_export

HEADER = "id,c1,c2,c3,c4,c5,s6,Tool Days,i8,x1,x2,x3,x4,s13,s14,s15,s16,s17"
GOOD = "r1,a,b,c,d,e,f,12,3,1.5,2.0,0.25,4.0,p,q,r,s,t"
LINES = [
    ("f0.csv", 1, HEADER),
    ("f0.csv", 2, GOOD),
    ("f1.csv", 1, HEADER),
    ("f1.csv", 2, GOOD),
    ("f1.csv", 3, HEADER),                                                  # header again mid-file
    ("f1.csv", 4, GOOD),                                                    # same row twice
    ("f1.csv", 5, "r2,a,b,c,d,e,f,12,3,1.5,2.0,0.25,4.0,p,q,r,s"),          # 17 fields
    ("f1.csv", 6, GOOD + ",x"),                                             # 19 fields
    ("f1.csv", 7, ""),                                                      # blank
    ("f1.csv", 8, 'r3,"a,b",b,c,d,e,f,12,3,1.5,2.0,0.25,4.0,p,q,r,s,t'),    # quoted comma splits
    ("f1.csv", 9, "r4,a,b,c,d,e,f,12,3,1.5,2.0,0.25,4.0,p,q,r,s,"),         # empty last field
    ("f1.csv", 10, "r5,a,b,c,d,e,f,12,3,,2.0,0.25,4.0,p,q,r,s,t"),          # empty x1
    ("f1.csv", 11, "r6,a,b,c,d,e,f,12.0,3,abc,2.0,0.25,1e3,p,q,r,s,t"),     # 12.0 in an int slot, abc
    ("f1.csv", 12, HEADER.upper()),                                         # differs in case: not a header
    ("f1.csv", 13, "   "),                                                  # blanks only
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, value string")


def test_header_is_first_files_line_one(lines):
    assert job_export.header_line(lines) == HEADER


def test_schema_from_header(lines):
    rows = {r["position"]: r for r in job_export.job_export_schema(lines).collect()}
    assert len(rows) == 18
    assert rows[7]["name"] == "Tool Days" and rows[7]["data_type"] == "int"
    assert rows[8]["data_type"] == "int"
    assert [rows[i]["data_type"] for i in range(9, 13)] == ["float"] * 4
    assert rows[0]["data_type"] == rows[17]["data_type"] == "string"
    assert all(r["nullable"] for r in rows.values())


def test_drop_header_lines_keeps_repeats_and_blanks(lines):
    kept = sorted((r["file_name"], r["line_no"]) for r in job_export.drop_header_lines(lines).collect())
    assert ("f1.csv", 3) not in kept and ("f0.csv", 1) not in kept and ("f1.csv", 1) not in kept
    assert ("f1.csv", 7) in kept and ("f1.csv", 13) in kept and ("f1.csv", 12) in kept
    assert len(kept) == len(LINES) - 3


def test_split_counts_every_comma(lines):
    n = {r["line_no"]: r["n_fields"] for r in job_export.split_job_fields(lines).collect()
         if r["file_name"] == "f1.csv"}
    assert n[5] == 17 and n[6] == 19 and n[7] == 1 and n[8] == 19 and n[9] == 18 and n[13] == 1


def test_parse_types_and_values(lines):
    rows = {(r["file_name"], r["line_no"]): r for r in job_export.parse_job_lines(lines).collect()}
    assert set(rows) == {("f0.csv", 2), ("f1.csv", 2), ("f1.csv", 4), ("f1.csv", 9), ("f1.csv", 10),
                         ("f1.csv", 11), ("f1.csv", 12)}
    good = rows[("f1.csv", 2)]
    assert good["Tool Days"] == 12 and good["i8"] == 3 and good["x1"] == 1.5 and good["x3"] == 0.25
    assert rows[("f1.csv", 9)]["s17"] == ""
    assert rows[("f1.csv", 10)]["x1"] is None
    odd = rows[("f1.csv", 11)]
    assert odd["Tool Days"] is None and odd["x1"] is None and odd["x4"] == 1000.0
    assert rows[("f1.csv", 12)]["Tool Days"] is None


def test_quarantine_reasons(lines):
    got = {(r["file_name"], r["line_no"]): (r["reason"], r["n_fields"])
           for r in job_export.validate_job_lines(lines).collect()}
    assert got[("f0.csv", 1)] == ("header", 18)
    assert got[("f1.csv", 3)] == ("header", 18)
    for line_no, n in [(5, 17), (6, 19), (7, 1), (8, 19), (13, 1)]:
        assert got[("f1.csv", line_no)] == ("field_count", n)
    for line_no in (10, 11, 12):
        assert got[("f1.csv", line_no)] == ("bad_number", 18)
    assert ("f1.csv", 2) not in got and ("f1.csv", 9) not in got


def test_clean_rows_are_the_unlisted_lines(lines):
    clean = {(r["file_name"], r["line_no"]) for r in job_export.clean_job_rows(lines).collect()}
    listed = {(r["file_name"], r["line_no"]) for r in job_export.validate_job_lines(lines).collect()}
    everything = {(f, n) for f, n, _ in LINES}
    assert clean == everything - listed


def test_export_schema_types_by_position():
    schema = job_export.export_schema(HEADER)
    assert schema.names == HEADER.split(",")
    kinds = [f.dataType.simpleString() for f in schema.fields]
    assert kinds[7:9] == ["int", "int"] and kinds[9:13] == ["float"] * 4
    assert set(kinds[:7] + kinds[13:]) == {"string"} and all(f.nullable for f in schema.fields)


def test_strict_parse_fails_on_bad_numbers(lines, spark):
    good_only = lines.where(lines.line_no.isin(1, 2, 4, 9))
    assert job_export.parse_job_lines(good_only, HEADER, strict=True).count() == 4
    with pytest.raises(Exception, match="bad number"):
        job_export.parse_job_lines(lines, HEADER, strict=True).collect()
