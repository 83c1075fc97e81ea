"""Typing of text fields: numbers, integers and ISO-8601 timestamps.

Catalogue exports carry every value as text, and a single bad cell must not
turn a whole column into strings or make arithmetic fail. Each parser here
accepts one well-defined textual form and yields null for anything else.
They are plain Column expressions, so they stay inside whole-stage code
generation and never leave the JVM.

Spark's own casts are too lenient to use alone: ``CAST('NaN' AS DOUBLE)`` and
``CAST('Infinity' AS DOUBLE)`` succeed, and so do Java suffixes such as
``'1d'``. A regular-expression gate in front of ``try_cast`` fixes that.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.columns import as_column

# A decimal number with optional sign, fraction and exponent, padded by spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# An integer: optional sign and digits, padded by spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

# An ISO-8601 date and time that names its zone ('Z' or an offset).
ISO_TIMESTAMP_TEXT = (
    r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?) *\z"
)


def finite(value: Column) -> Column:
    """A double as it is; null instead of an infinite one or NaN."""
    return F.when(F.abs(value) <= F.lit(sys.float_info.max), value)


def parse_decimal(col: Column | str) -> Column:
    """Read decimal text as a double; anything but a plain number is null.

    Exponent form ('1.5e-02') and surrounding spaces are accepted. 'NaN',
    'n/a', '-', decimal commas and empty text give null, and so does a number
    too large for a double.
    """
    c = as_column(col)
    return finite(F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double")))


def parse_integer(col: Column | str) -> Column:
    """Read an optionally signed run of digits as an int; otherwise null."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def parse_iso_timestamp(col: Column | str) -> Column:
    """Read ISO-8601 text with a zone as a timestamp; otherwise null.

    Text without a zone, epoch seconds and free text give null, so the result
    never depends on the session time zone.
    """
    c = as_column(col)
    # Spark's cast needs seconds; ISO-8601 lets them out ('2025-06-04T08:04Z').
    with_seconds = F.regexp_replace(F.trim(c), r"^([0-9-]{10}[T ][0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")
    return F.when(c.rlike(ISO_TIMESTAMP_TEXT), with_seconds.try_cast("timestamp"))


_PARSERS = {
    "int": parse_integer,
    "integer": parse_integer,
    "double": parse_decimal,
    "timestamp": parse_iso_timestamp,
}

_SPARK_TYPES = {
    "string": "string",
    "int": "int",
    "integer": "int",
    "double": "double",
    "timestamp": "timestamp",
}


def spark_type_name(data_type: str) -> str:
    """Spark SQL type name for a declared export type."""
    try:
        return _SPARK_TYPES[data_type.lower()]
    except KeyError:
        raise ValueError(f"unsupported declared type {data_type!r}") from None


def typed_value(col: Column | str, data_type: str) -> Column:
    """Convert text to the declared type by the parsers above.

    ``string`` keeps the text as it is. Never infers: the type comes from the
    caller, by column name.
    """
    parser = _PARSERS.get(data_type.lower())
    if parser is None:
        spark_type_name(data_type)
        return as_column(col).cast("string")
    return parser(col)
