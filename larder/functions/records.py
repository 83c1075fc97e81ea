"""Whole-row encodings and date parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import as_column, column

# ISO-8601 with microseconds and a zone offset, as JSON text for timestamps.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


def row_json(df: DataFrame) -> Column:
    """Encode each row as one JSON object text; null fields are omitted."""
    return F.to_json(F.struct(*[column(c) for c in df.columns]), JSON_OPTIONS)


def creation_year(col: Column | str) -> Column:
    """UTC calendar year of a timestamp, whatever the session time zone."""
    local = as_column(col).cast("timestamp_ntz")
    return F.year(F.convert_timezone(None, F.lit("UTC"), local)).cast("int")
