"""Lookup tables exchanged as CSV text with a header line.

Written and read with the same dialect so that a round trip keeps every value: double
quotes quote and escape, white space is never trimmed, embedded line breaks are
allowed, an unquoted empty field is NULL and a quoted empty field is the empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Unquoted empty fields are read as this marker and then as NULL; quoted empty fields
# stay empty text. A field holding exactly one NUL character would also read as NULL.
_NULL_MARKER = "\u0000"


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV files with a header line into the new folder ``path``."""
    df.write.mode("errorifexists").options(**_DIALECT).csv(path)


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, line_breaks: bool = True) -> DataFrame:
    """Reads CSV written by :func:`write_lookup_csv` (or any file in that dialect).

    Pass a ``schema``: inference costs an extra pass over the files and turns codes
    such as ``007`` into numbers. Where no value holds a line break, ``line_breaks=False``
    lets several tasks share a large file.
    """
    reader = spark.read.options(**_DIALECT).option("multiLine", line_breaks).option("nullValue", _NULL_MARKER)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_reference_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, line_breaks: bool = True) -> DataFrame:
    """Reads a reference table delivered as CSV with a header line. ``line_breaks`` is as in
    :func:`read_lookup_csv`."""
    return read_lookup_csv(spark, path, schema, line_breaks)
