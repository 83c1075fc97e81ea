"""Raw tab-separated export files, stored one physical line per row.

An export table holds ``(line_id, file_name, line_no, line)``. Files differ
in their headers: column order, untidy or colliding names, extra and missing
columns. This module turns such lines into typed product rows, matching
columns by header name, without ever inferring a type from the data.

How it runs on Spark:

* Headers are the rows with ``line_no = 1``; the filter reaches the Parquet
  scan, so row groups holding no first line are skipped.
* Data lines are split into fields by one JVM regular expression
  (``regexp_extract_all``), so no Python runs per row.
* Each data line meets its file's header through a join on ``file_name``.
  The header side has one row per file. It is broadcast when the number of
  files is below a checked bound; beyond it the join is a shuffle join,
  which adaptive execution splits when one file holds many of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import tidy_name_expr
from larder.functions.values import spark_type_name, typed_value

# At most this many declared columns are read to the driver; a longer table
# is not a schema and is refused.
MAX_DECLARED_COLUMNS = 10_000

# Files below this count have their header table broadcast to every task.
# Each header row is a file name and a few dozen small integers.
BROADCAST_MAX_FILES = 200_000

BYTE_ORDER_MARK = "\ufeff"

# One field of a data line. A field starts at the line start or right after
# a tab. A field opening with '"' runs past the next '"' (tabs before it
# included) to the tab behind it, or to the end of the line when no '"'
# follows. Other fields run to the next tab.
FIELD_PATTERN = r'(?<=^|\t)("[^"]*"[^\t]*|"[^"]*\z|[^\t]*)'
# A field whose quotes enclose all of it but spaces; both are taken off.
QUOTED_FIELD = r'^"([^"]*)" *\z'
UNCLOSED_FIELD = r'^"[^"]*\z'

# U+FFFF is no character, so no text has it; separating by it keeps each line whole.
NO_SEPARATOR = "\uffff"


@dataclass(frozen=True)
class DeclaredColumn:
    """One column of the typed export table."""

    name: str
    data_type: str
    required: bool
    position: int


def read_column_types(column_types: DataFrame) -> list[DeclaredColumn]:
    """The declared export columns, in position order.

    This is schema metadata (one row per output column), needed while the
    plan is built because it fixes the output columns. At most
    ``MAX_DECLARED_COLUMNS`` rows are fetched; more is an error.
    """
    picked = column_types.select("column_name", "data_type", "required", "position")
    rows = picked.limit(MAX_DECLARED_COLUMNS + 1).collect()
    if len(rows) > MAX_DECLARED_COLUMNS:
        raise ValueError(f"column types table has more than {MAX_DECLARED_COLUMNS} rows; it is not a schema")
    cols = [DeclaredColumn(r["column_name"], r["data_type"], bool(r["required"]), int(r["position"]))
            for r in rows]
    for c in cols:
        spark_type_name(c.data_type)
    return sorted(cols, key=lambda c: c.position)


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def header_fields(lines: DataFrame) -> DataFrame:
    """``(file_name, raw_names)`` from line 1 of each file.

    The header loses one trailing carriage return and a leading byte-order
    mark, then splits at every tab.
    """
    first = lines.filter(F.col("line_no") == F.lit(1))
    text = F.regexp_replace(strip_line_end(F.col("line")), "^" + BYTE_ORDER_MARK, "")
    return first.select("file_name", F.split(text, "\t", -1).alias("raw_names"))


def header_names(lines: DataFrame) -> DataFrame:
    """One row per header field: ``(file_name, position, raw_name, column_name, collides)``.

    ``column_name`` is the tidied name; ``collides`` is true when another
    field of the same file tidies to the same name.
    """
    heads = header_fields(lines).select(
        "file_name", F.posexplode("raw_names").alias("pos", "raw_name")
    )
    named = heads.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        tidy_name_expr(F.col("raw_name")).alias("column_name"),
    )
    # Header rows only: a window partition holds the fields of one file.
    same = F.count(F.lit(1)).over(Window.partitionBy("file_name", "column_name"))
    return named.select("*", (same > 1).alias("collides"))


def missing_required(lines: DataFrame, declared: Sequence[DeclaredColumn]) -> DataFrame:
    """``(file_name, column_name)`` for each required column a file's header lacks.

    Names compare exactly, after tidying. A file missing none has no row.
    """
    required = [c.name for c in declared if c.required]
    wanted = F.array(*[F.lit(n) for n in required]) if required else F.array().cast("array<string>")
    return tidy_headers(lines).select(
        "file_name", F.explode(F.array_except(wanted, F.col("names"))).alias("column_name")
    )


def split_fields(line: Column) -> Column:
    """Split one data line into its fields (array of text, empty as null).

    Quoted fields lose both quotes and may hold tabs; an unclosed quote takes
    the rest of the line and loses its opening quote. A field with text behind
    its second quote stays as written.
    """
    tokens = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    # An unclosed field runs to the end of the line; when its text ends with
    # a tab, the pattern also matches an empty field after it, which is not one.
    n = F.size(tokens)
    before_last = F.get(tokens, n - F.lit(2))
    spurious = (n >= 2) & (F.get(tokens, n - F.lit(1)) == F.lit("")) & before_last.rlike(UNCLOSED_FIELD)
    fields = F.when(spurious, F.slice(tokens, F.lit(1), n - F.lit(1))).otherwise(tokens)
    return F.transform(fields, _unquote)


def _unquote(t: Column) -> Column:
    value = (F.when(~t.startswith(F.lit('"')), t)
             .when(t.rlike(QUOTED_FIELD), F.regexp_extract(t, QUOTED_FIELD, 1))
             .when(t.rlike(UNCLOSED_FIELD), F.substring(t, F.lit(2), F.length(t)))
             .otherwise(t))
    return F.nullif(value, F.lit(""))


@dataclass(frozen=True)
class ParsedExport:
    """Typed rows of all usable files, with the header reports beside them."""

    rows: DataFrame
    header_names: DataFrame
    missing_required: DataFrame


def _data_lines(lines: DataFrame, names: Sequence[str], broadcast_max_files: int) -> DataFrame:
    """Data lines of usable files as ``file_name, line_no, __fields, __width, __pos0, __pos1 ...``.

    ``__width`` is the number of header fields and ``__pos<i>`` the place of
    ``names[i]`` among them, 0 if the file lacks it.
    """
    heads = tidy_headers(lines).filter(~names_collide())
    text = strip_line_end(F.col("line"))
    data = lines.filter((F.col("line_no") > F.lit(1)) & (text != F.lit(""))).select(
        "file_name", "line_no", split_fields(text).alias("__fields")
    )
    return with_field_places(data, heads, names, "inner", broadcast_max_files)


def tidy_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, names)`` from line 1 of each file, names tidied."""
    return header_fields(lines).select("file_name", F.transform("raw_names", tidy_name_expr).alias("names"))


def with_field_places(data: DataFrame, heads: DataFrame, names: Sequence[str], how: str,
                      broadcast_max_files: int = BROADCAST_MAX_FILES) -> DataFrame:
    """``data`` with its file's ``__width``, ``__collides`` and ``__pos0, __pos1 ...`` from ``heads`` (see :func:`tidy_headers`)."""
    positions = heads.select(
        "file_name", F.size("names").alias("__width"), names_collide().alias("__collides"),
        *[F.array_position("names", F.lit(n)).cast("int").alias(f"__pos{i}") for i, n in enumerate(names)],
    )
    if positions.count() <= broadcast_max_files:
        positions = F.broadcast(positions)
    return data.join(positions, on="file_name", how=how)


def names_collide() -> Column:
    """Whether two of a header's tidied ``names`` are the same."""
    return F.size(F.array_distinct("names")) < F.size("names")


def field_at(i: int) -> Column:
    """Text of the declared column ``i`` in a line from :func:`with_field_places`; null if the file lacks it."""
    pos = F.col(f"__pos{i}")
    return F.when(pos > F.lit(0), F.get(F.col("__fields"), pos - F.lit(1)))


def parse_export(lines: DataFrame, declared: Sequence[DeclaredColumn],
                 broadcast_max_files: int = BROADCAST_MAX_FILES) -> ParsedExport:
    """Parse export lines into typed rows, columns matched by header name.

    Output columns: ``file_name``, ``line_no``, then every declared column in
    position order, typed by its declared type; null when the file lacks it.
    Files whose tidied header names collide are left out (see
    ``header_names``). Data lines are the non-empty lines after line 1;
    repeated lines give repeated rows. Extra header columns are dropped,
    missing trailing fields are null and extra fields are ignored;
    :func:`export_faults` reports them.
    """
    rows = _data_lines(lines, [c.name for c in declared], broadcast_max_files).select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        *[typed_value(field_at(i), c.data_type).cast(spark_type_name(c.data_type)).alias(c.name)
          for i, c in enumerate(declared)],
    )
    return ParsedExport(rows=rows, header_names=header_names(lines), missing_required=missing_required(lines, declared))


def export_faults(lines: DataFrame, declared: Sequence[DeclaredColumn],
                  broadcast_max_files: int = BROADCAST_MAX_FILES) -> DataFrame:
    """What :func:`parse_export` skips, cuts, pads or turns into null: ``(file_name, line_no, fault, column_name, value)``.

    ``header_collision`` has one row for a file that is left out whole.
    ``missing_fields`` and ``extra_fields`` name lines with fewer or more fields
    than their header, and ``bad_value`` each field that its declared type
    can't read, with its text. Fields beyond the header are not checked.
    """
    typed = [c for c in declared if spark_type_name(c.data_type) != "string"]
    data = _data_lines(lines, [c.name for c in typed], broadcast_max_files)
    nothing = F.lit(None).cast("string")

    def fault(name: str, column_name: Column = nothing, value: Column = nothing) -> Column:
        return F.struct(F.lit(name).alias("fault"), column_name.alias("column_name"), value.alias("value"))

    n = F.size("__fields")
    found = [F.when(n < F.col("__width"), fault("missing_fields")).when(n > F.col("__width"), fault("extra_fields"))]
    for i, c in enumerate(typed):
        bad = field_at(i).isNotNull() & typed_value(field_at(i), c.data_type).isNull()
        found.append(F.when(bad, fault("bad_value", F.lit(c.name), field_at(i))))
    of_lines = data.select(F.col("file_name").cast("string"), F.col("line_no").cast("bigint"), F.inline(F.array_compact(F.array(*found))))
    of_files = tidy_headers(lines).filter(names_collide()).select(
        F.col("file_name").cast("string"), F.lit(1).cast("bigint").alias("line_no"), F.inline(F.array(fault("header_collision"))))
    return of_files.unionByName(of_lines)


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of export files as ``file_name, line_no, line``, for :func:`parse_export`.

    ``paths`` may name files, folders or patterns. Large files are read by many
    tasks. ``line_no`` is 1 for a header and 2 for every other line, as a task
    doesn't know how many lines lie before its part. The header is the first
    line with any text; lines of white space alone are left out.
    """
    name = F.col("_metadata.file_path").alias("file_name")
    first = spark.read.text([*paths], lineSep="\n").where((F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"\S"))
    headers = first.select(name, "value", F.monotonically_increasing_id().alias("place")).groupBy("file_name").agg(
        F.min_by("value", "place").alias("line"))
    # As CSV with one field to a line, Spark itself leaves out the first line of each file.
    data = spark.read.schema("line string").csv(
        [*paths], header=True, sep=NO_SEPARATOR, quote="", lineSep="\n", mode="PERMISSIVE")
    return headers.select("file_name", F.lit(1).alias("line_no"), "line").unionByName(
        data.where("line is not null").select(name, F.lit(2).alias("line_no"), "line"))


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export lines table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/export_lines.parquet")
