"""Schema and projection operators.

Each function takes a DataFrame and returns one, so they chain with
``df.transform``. Checks run against ``df.columns`` while the plan is built,
before any data is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import column, quoted
from larder.functions.text import tidy_name


def normalize_names(df: DataFrame) -> DataFrame:
    """Tidy every column name (see :func:`larder.functions.text.tidy_name`).

    Raises ``ValueError`` naming the originals when two names tidy to the
    same one, instead of leaving an ambiguous column for later.
    """
    tidy = [tidy_name(c) for c in df.columns]
    seen: dict[str, list[str]] = {}
    for raw, new in zip(df.columns, tidy):
        seen.setdefault(new, []).append(raw)
    clashes = {new: raws for new, raws in seen.items() if len(raws) > 1}
    if clashes:
        detail = "; ".join(f"{' and '.join(repr(r) for r in raws)} -> {new!r}" for new, raws in clashes.items())
        raise ValueError(f"column names collide once tidied: {detail}")
    if tidy == df.columns:
        return df
    return df.toDF(*tidy)


def keep_columns(df: DataFrame, cols: Iterable[str], skip_missing: bool = False) -> DataFrame:
    """Keep the listed columns, in list order.

    A missing column is an error unless ``skip_missing``, in which case only
    the listed columns that exist (compared case-sensitively) are kept.
    """
    wanted = list(cols)
    if skip_missing:
        present = set(df.columns)
        wanted = [c for c in wanted if c in present]
    else:
        require_columns(df, wanted)
    return df.select(*[column(c) for c in wanted])


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Schema contract: raise ``ValueError`` naming every missing column."""
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df


def derive(df: DataFrame, name: str, expr: Column, requires: Iterable[str] = ()) -> DataFrame:
    """Add or replace column ``name``; skip the step when an input is absent."""
    present = set(df.columns)
    if any(r not in present for r in requires):
        return df
    return df.withColumn(name, expr)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; names that are absent are ignored."""
    return df.drop(*list(cols))


def flatten_struct(df: DataFrame, struct_col: str, drop: bool = True) -> DataFrame:
    """Append the fields of a struct column as top-level columns."""
    fields = df.schema[struct_col].dataType.fieldNames()
    out = df.select("*", *[column(struct_col).getField(f).alias(f) for f in fields])
    return out.drop(struct_col) if drop else out


def type_columns(df: DataFrame, types: Mapping[str, str], parse: Callable[[Column, str], Column]) -> DataFrame:
    """Convert text columns to declared types, matched by column name.

    ``types`` maps a column name to a declared type name; columns it does not
    name, and columns already of a non-text type, are left alone. ``parse``
    builds the conversion for one column, so the reading rules stay in one
    place.
    """
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for c in df.columns:
        declared = types.get(c)
        if declared is None or kinds[c] != "string":
            out.append(column(c))
        else:
            out.append(parse(column(c), declared).alias(c))
    return df.select(*out)


def profile_columns(df: DataFrame) -> DataFrame:
    """Schema profile: ``(position, column_name, data_type, non_null_count)``.

    One aggregate pass counts the non-null values of every column; the result
    is then turned into one row per column. Empty text counts as non-null.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(column(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{i + 1}, {_sql_string(f.name)}, {_sql_string(f.dataType.simpleString())}, {quoted(f'n{i}')}"
        for i, f in enumerate(fields)
    )
    stacked = counts.selectExpr(f"stack({len(fields)}, {rows}) AS (position, column_name, data_type, non_null_count)")
    return stacked.select(
        F.col("position").cast("int"),
        F.col("column_name").cast("string"),
        F.col("data_type").cast("string"),
        F.col("non_null_count").cast("bigint"),
    )


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
