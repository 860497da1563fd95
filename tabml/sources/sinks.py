"""CSV export of scored and encoded tables, and persistence of fitted models.

CSV cannot hold vectors, so vector and array columns are written as JSON
arrays of numbers.  Text comes back exactly as it was: a quote inside a quoted
field is doubled, blanks at either end and line breaks stay, and blank text
(``""``) differs from NULL (nothing).  Writers never overwrite: if the target
path exists the write fails and leaves it unchanged.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tabml.session import new_path

_EXACT_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Read as NULL: only a field with nothing in it, so the marker is a character that no text holds.
_NO_NULL_TEXT = "\u0001"
# Text may hold line breaks, so one task reads a whole file back; long tables become many files.
ROWS_PER_FILE = 20_000


def csv_ready(df: DataFrame) -> DataFrame:
    """Turn vector and array columns into JSON text so every column fits in CSV."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, VectorUDT):
            out.append(F.to_json(vector_to_array(c)).alias(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            out.append(F.to_json(c).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header line; fail if ``path`` exists.

    With ``single_file`` the folder receives exactly one data file.  One final
    task must get all rows then, so many tasks first write them in packed
    columns, which are several times smaller than the same rows in a shuffle.
    Otherwise no file has more than ``ROWS_PER_FILE`` rows.
    """
    out = csv_ready(df)
    if single_file:
        packed = new_path(df.sparkSession, "packed_rows")
        out.write.option("compression", "zstd").parquet(packed)
        out = df.sparkSession.read.parquet(packed).coalesce(1)
    (out.write.mode("errorifexists").options(**_EXACT_TEXT)
     .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with a declared schema.

    Many tasks share a long file, unless text in the folder holds line breaks: then one task reads each file.
    """
    # Up to the first break inside a field, lines hold whole rows, with quotes in pairs.  Blank lines are only read as rows
    # if the file is read whole.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).where((quotes % 2 == 1) | (F.trim("value") == "")).isEmpty()
    return spark.read.schema(schema).options(
        **_EXACT_TEXT, multiLine=str(broken).lower(), nullValue=_NO_NULL_TEXT).csv(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Save fitted stages; fails if ``path`` exists."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
