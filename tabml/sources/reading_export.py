"""Telemetry CSV exports: standard CSV lines read against a declared 9-column schema.

Unlike the job export, these lines follow standard CSV: a field in double
quotes may hold commas.  Spark's own CSV parser (``from_csv``) splits the
fields, so the work stays in the JVM.  Fields are first read as text, then
converted with ``try_cast``, so one bad number nulls only its own field and
the quarantine (:func:`validate_reading_lines`) can tell exactly which lines
were not loaded as written.

Input is a line table ``(file_name, line_no, value)``, one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import parse_float_strict, parse_int_strict
from tabml.sources.tables import READING_FIELDS

# Beyond this many distinct header texts, headers are removed with an anti join instead of a literal set.
MAX_LITERAL_HEADERS = 10_000

_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Standard CSV: a quote inside a quoted field is written twice ("a ""b"" c").
    "escape": '"',
}
# A quoted field.  One with doubled quotes inside matches as several of these in a row.
_QUOTED = r'"[^"]*"'


def _text_schema(fields) -> str:
    return ", ".join(f"`{name}` string" for name, _ in fields)


def _convert(raw, kind: str):
    if kind in ("int", "bigint"):
        return parse_int_strict(raw, kind)
    if kind in ("double", "float"):
        return parse_float_strict(raw, kind)
    return raw


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold data: not empty and not equal to any file's line 1."""
    headers = lines.where(F.col("line_no") == 1).select("value").distinct()
    found = [r["value"] for r in headers.limit(MAX_LITERAL_HEADERS + 1).collect()]
    body = lines.where(F.col("value") != F.lit(""))
    if len(found) <= MAX_LITERAL_HEADERS:
        return body.where(~F.col("value").isin(found)) if found else body
    return body.join(headers, on="value", how="left_anti")


def parse_fields(data: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Data lines with their CSV fields as text (struct ``f``) and their field count ``n_fields``.

    Row-local, so it runs the same on a batch or a stream of lines.
    """
    text = F.from_csv(F.col("value"), _text_schema(fields), _CSV_OPTIONS)
    unquoted = F.regexp_replace(F.col("value"), _QUOTED, "")
    n_fields = F.size(F.split(unquoted, ",", -1)).cast("int")
    return data.select("file_name", "line_no", "value", text.alias("f"), n_fields.alias("n_fields"))


def csv_fields(lines: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Data lines of a line table with their CSV fields as text and their field count."""
    return parse_fields(data_lines(lines), fields)


def typed_readings(parsed: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Typed readings from parsed lines: empty or unparsable numbers are NULL, text is kept as written."""
    typed = [_convert(F.col(f"f.`{name}`"), kind).alias(name) for name, kind in fields]
    return parsed.select("file_name", "line_no", *typed)


def flagged_lines(parsed: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Parsed lines with missing or extra fields ('field_count') or a bad number ('bad_number').

    The reason is computed inside one function of the parsed struct, so that
    the filter on it (which the optimizer moves below the parse) parses each
    line once instead of once per field.
    """
    def reason_of(row):
        f = row["f"]
        bad = F.lit(False)
        for name, kind in fields:
            if kind != "string":
                raw = f[name]
                bad = bad | (raw.isNotNull() & _convert(raw, kind).isNull())
        return (F.when(row["n"] != len(fields), F.lit("field_count"))
                .when(bad, F.lit("bad_number")))

    packed = F.array(F.struct(F.col("f").alias("f"), F.col("n_fields").alias("n")))
    reason = F.transform(packed, reason_of)[0]
    return (parsed.select("file_name", "line_no", reason.alias("reason"), "n_fields")
            .where(F.col("reason").isNotNull()))


def load_reading_lines(lines: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Typed readings, one per data line, with its file_name and line_no.

    Missing trailing fields are NULL, extra fields are ignored, an empty field
    is NULL and a number that does not parse is NULL; text is kept as written.
    """
    return typed_readings(csv_fields(lines, fields), fields)


def validate_reading_lines(lines: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Quarantine of data lines with missing or extra fields or a bad number."""
    return flagged_lines(csv_fields(lines, fields), fields)
