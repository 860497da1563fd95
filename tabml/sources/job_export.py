"""The tool-job export: CSV lines split on every comma, with a header that names the columns.

The export dialect is naive: a line is split at *every* comma (quotes mean
nothing), so a quoted comma in the free-text remarks gives 19 fields and the
line is not a job row.  Empty fields stay as ``''``.  Positions 7-8 are
integers and 9-12 are 32-bit floats; all others are text.  A number that does
not parse, ``nan`` and ``inf`` included, becomes NULL in the parsed table, and
such lines are listed with a reason by :func:`validate_job_lines` so they can be
kept out of training.

Input is a line table ``(file_name, line_no, value)``, one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from tabml.functions.columns import parse_float_strict, parse_int_strict

JOB_FIELD_COUNT = 18
INT_POSITIONS = (7, 8)
FLOAT_POSITIONS = (9, 10, 11, 12)
NUMBER_POSITIONS = INT_POSITIONS + FLOAT_POSITIONS
# Positions a tool-days model needs: the label (Tool Days) and x1-x4.
MODEL_POSITIONS = (7, 9, 10, 11, 12)


def position_type(position: int) -> str:
    """Declared type of a field by its position: 'int', 'float' or 'string'."""
    if position in INT_POSITIONS:
        return "int"
    if position in FLOAT_POSITIONS:
        return "float"
    return "string"


def header_line(lines: DataFrame) -> str:
    """The header: line 1 of the file whose name sorts first.

    Only line-1 rows are read (the filter reaches the Parquet scan) and one
    string returns to the driver.
    """
    row = (lines.where(F.col("line_no") == 1)
           .agg(F.min_by("value", "file_name").alias("header"))
           .first())
    if row is None or row["header"] is None:
        raise ValueError("the export has no line 1 to take the header from")
    return row["header"]


def header_names(header: str) -> list[str]:
    """Column names of the export, as written in the header."""
    return header.split(",")


def export_schema(header: str) -> StructType:
    """Schema from the header: names as written, types by position, all nullable."""
    names = header_names(header)
    kinds = {"int": IntegerType(), "float": FloatType(), "string": StringType()}
    return StructType([StructField(n, kinds[position_type(i)], True) for i, n in enumerate(names)])


def job_export_schema(lines: DataFrame) -> DataFrame:
    """One row per header field: position, name, data_type, nullable.

    Computed by Spark from the header line itself, so nothing but the schema is produced.
    """
    first = (lines.where(F.col("line_no") == 1)
             .agg(F.min_by("value", "file_name").alias("header")))
    fields = first.select(F.posexplode(F.split("header", ",", -1)).alias("position", "name"))
    pos = F.col("position")
    data_type = (F.when(pos.isin(*INT_POSITIONS), F.lit("int"))
                 .when(pos.isin(*FLOAT_POSITIONS), F.lit("float"))
                 .otherwise(F.lit("string")))
    return fields.select(pos.cast("int").alias("position"), "name",
                         data_type.alias("data_type"), F.lit(True).alias("nullable"))


def drop_header_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Every line except those equal to the header, wherever they occur; repeats stay."""
    header = header_line(lines) if header is None else header
    return lines.where(F.col("value") != F.lit(header)).select("file_name", "line_no", "value")


def split_job_fields(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Split each non-header line at every comma; empty fields are kept."""
    body = drop_header_lines(lines, header)
    fields = F.split("value", ",", -1)
    return body.select("file_name", "line_no", fields.alias("fields"),
                       F.size(fields).cast("int").alias("n_fields"))


def _typed_fields(fields: str, names: list[str], strict: bool = False) -> list:
    out = []
    for i, name in enumerate(names):
        raw = F.get(F.col(fields), i)
        kind = position_type(i)
        if kind == "string":
            out.append(raw.alias(name))
            continue
        value = parse_int_strict(raw, "int") if kind == "int" else parse_float_strict(raw, finite=True)
        if strict:
            message = F.concat(F.lit(f"bad number for {name}: '"), raw, F.lit("' in "),
                               F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))
            value = F.when(value.isNull(), F.raise_error(message)).otherwise(value)
        out.append(value.alias(name))
    return out


def parse_job_lines(lines: DataFrame, header: str | None = None, strict: bool = False) -> DataFrame:
    """Typed job rows from the export: lines with exactly 18 fields, numbers parsed by position.

    Columns: file_name, line_no, then the 18 header names.  Unparsable numbers
    are NULL, or with ``strict`` fail the job naming the line; text fields are
    never NULL (an empty field is ``''``).
    """
    header = header_line(lines) if header is None else header
    names = header_names(header)
    if len(names) != JOB_FIELD_COUNT:
        raise ValueError(f"the header has {len(names)} fields, expected {JOB_FIELD_COUNT}")
    split = split_job_fields(lines, header).where(F.col("n_fields") == JOB_FIELD_COUNT)
    return split.select("file_name", "line_no", *_typed_fields("fields", names, strict))


def _numbers_parse(fields, positions=NUMBER_POSITIONS):
    """Whether every value at ``positions`` of a field array parses as its declared type."""
    ok = F.lit(True)
    for i in positions:
        raw = F.get(fields, i)
        parsed = parse_int_strict(raw) if i in INT_POSITIONS else parse_float_strict(raw, finite=True)
        ok = ok & parsed.isNotNull()
    return ok


def _once(array_col, fn):
    """``fn`` applied to an array-valued expression that is evaluated only once per row.

    Filters are moved below projections by substituting expressions; wrapping
    the work in one lambda keeps the line split from being repeated per field.
    """
    return F.transform(F.array(array_col), fn)[0]


def validate_job_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Quarantine: every line that does not become a fully typed job row, with its reason.

    reason is 'header' for lines equal to the header, 'field_count' for lines
    that do not split into 18 fields (blank lines included), and 'bad_number'
    when a value at positions 7-12 does not parse.
    """
    header = header_line(lines) if header is None else header

    def reason_of(fields):
        return (F.when(F.col("value") == F.lit(header), F.lit("header"))
                .when(F.size(fields) != JOB_FIELD_COUNT, F.lit("field_count"))
                .when(~_numbers_parse(fields), F.lit("bad_number")))

    split = F.split("value", ",", -1)
    return (lines.select("file_name", "line_no", _once(split, reason_of).alias("reason"),
                         F.size(split).cast("int").alias("n_fields"))
            .where(F.col("reason").isNotNull()))


def rows_with_numbers(lines: DataFrame, positions, header: str | None = None) -> DataFrame:
    """Parsed rows whose values at ``positions`` all parse (are not NULL once typed)."""
    header = header_line(lines) if header is None else header
    names = header_names(header)
    split = split_job_fields(lines, header)
    ok = _once(F.col("fields"), lambda f: (F.size(f) == JOB_FIELD_COUNT) & _numbers_parse(f, positions))
    return split.where(ok).select("file_name", "line_no", *_typed_fields("fields", names))


def clean_job_rows(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Parsed rows with no NULL among Tool Days, crew size and x1-x4 (the lines not quarantined)."""
    return rows_with_numbers(lines, NUMBER_POSITIONS, header)


def as_job_records(parsed: DataFrame, job_columns: list[str]) -> DataFrame:
    """Parsed export rows renamed by position to the typed table's names (``Tool Days`` -> ``tool_days``)."""
    data_cols = [c for c in parsed.columns if c not in ("file_name", "line_no")]
    if len(data_cols) != len(job_columns):
        raise ValueError("the parsed export and the job table differ in width")
    return parsed.select(*[F.col(f"`{a}`").alias(b) for a, b in zip(data_cols, job_columns)])
