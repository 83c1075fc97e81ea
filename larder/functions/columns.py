"""Small helpers for addressing columns whose names may hold dots or spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Column reference by exact name, whatever characters it contains."""
    return F.col(quoted(name))


def as_column(col: Column | str) -> Column:
    """Accept a Column or an exact column name."""
    return col if isinstance(col, Column) else column(col)
