"""Readers and writers for the catalogue's files.

Parquet is the format between stages: columnar, typed, splittable, with
filter and projection pushdown. CSV and JSON Lines are offered at the edges
because exports and hand-offs use them; their options are chosen so that
what is written reads back unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import column
from larder.functions.records import JSON_TIMESTAMP_FORMAT
from larder.functions.values import typed_value

# Session setting naming a shared folder for job outputs. When unset, outputs
# go below the session's checkpoint folder (``spark.checkpoint.dir``).
OUTPUT_DIR_CONF = "larder.output.dir"

# CSV written by this library marks null as \N, keeps spaces around values
# and doubles quotes inside quoted values, so that empty text, blank text,
# quotes, separators and line breaks all survive a round trip.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": CSV_NULL,
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def job_output_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Folder for one run of ``job``.

    An explicit ``output_dir`` wins. Otherwise a new folder is made below the
    shared folder named by the ``larder.output.dir`` setting, or else by the
    session's checkpoint folder, so each run's results stay readable while
    later runs write elsewhere.
    """
    if output_dir:
        return output_dir
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"no output folder: pass output_dir, or set {OUTPUT_DIR_CONF} or spark.checkpoint.dir "
                "to a folder every executor can reach"
            )
        root = _local_scratch()
    return f"{root.rstrip('/')}/larder-output/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(job_output_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


_SCRATCH: list[str] = []


def _local_scratch() -> str:
    """A folder of this process for a single-machine session with no output folder set."""
    if not _SCRATCH:
        _SCRATCH.append(tempfile.mkdtemp(prefix="larder-"))
    return _SCRATCH[0]


def read_delimited(spark: SparkSession, path: str, sep: str = "\t",
                   types: Mapping[str, str] | None = None, quote: str = '"') -> DataFrame:
    """Read delimited text with a header, typing columns by name.

    Every field is read as text first, so one bad cell cannot change a
    column's type. Columns named in ``types`` are then converted with the
    library's parsers (declared type names: string, int, double, timestamp);
    the others stay text. Empty fields are null. Pass ``quote=""`` to treat
    double quotes as ordinary characters.
    """
    raw = spark.read.csv(path, sep=sep, header=True, inferSchema=False, quote=quote, mode="PERMISSIVE")
    if not types:
        return raw
    return raw.select(*[
        typed_value(column(c), types[c]).alias(c) if c in types else column(c) for c in raw.columns
    ])


# The CSV format has no way to write U+0000, nor the text that stands for null, and a file with line breaks inside
# values can't be split between readers. Text with any of these characters, or with a backslash in front, is written
# as this mark and the text with them and all backslashes spelt out. So each row is one line.
CSV_SPELT_OUT = "\\e"
# Characters and how they are spelt out; the backslash comes first.
CSV_SPELLINGS = {"\\": "\\b", "\0": "\\0", "\n": "\\n", "\r": "\\r"}


def _spelt_out(text: Column) -> Column:
    spelt = text
    for character, spelling in CSV_SPELLINGS.items():
        spelt = F.replace(spelt, F.lit(character), F.lit(spelling))
    needed = text.startswith("\\") | text.rlike("[\\x00\\n\\r]")
    return F.when(needed, F.concat(F.lit(CSV_SPELT_OUT), spelt)).otherwise(text)


def _as_it_was(text: Column) -> Column:
    plain = F.substring(text, len(CSV_SPELT_OUT) + 1, 2**31 - 1)
    for character, spelling in reversed(CSV_SPELLINGS.items()):
        plain = F.replace(plain, F.lit(spelling), F.lit(character))
    return F.when(text.startswith(CSV_SPELT_OUT), plain).otherwise(text)


def _map_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[
        change(column(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else column(f.name) for f in df.schema
    ])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write CSV with a header, replacing earlier output at ``path``.

    ``single_file`` gathers the rows into one part file (the path is still a
    folder). It uses a shuffle into one partition rather than ``coalesce(1)``
    so the work before it keeps its parallelism; rows that come straight from
    files can be passed with ``coalesce(1)`` instead, which spares that shuffle.
    """
    out = _map_text(df, _spelt_out)
    out = out.repartition(1) if single_file else out
    # Readers skip blank lines, which blank text in an only column would make.
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("quoteAll", len(out.columns) == 1).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with declared types, never inferred."""
    return _map_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path), _as_it_was)


def write_json(df: DataFrame, path: str) -> str:
    """Write UTF-8 JSON Lines, one object per row, replacing earlier output.

    Null fields are omitted; timestamps are ISO-8601 with a zone offset.
    """
    (df.write.mode("overwrite")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "true")
     .option("encoding", "UTF-8")
     .json(path))
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON Lines with a declared schema; an omitted field reads as null."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def record_report(spark: SparkSession, df: DataFrame, path: str, order_by: Sequence | None = None) -> DataFrame:
    """Write a small report as JSON Lines at ``path`` and return it read back.

    The report is computed once, by the write, and written unsorted (a global
    sort would cost a sampling pass and a shuffle); ``order_by`` is applied to
    the recorded copy that is returned, so later use does not recompute it.
    """
    write_json(df, path)
    back = read_json(spark, path, df.schema)
    return back.orderBy(*order_by) if order_by else back


def read_json_text(spark: SparkSession, path: str, name: str = "json") -> DataFrame:
    """Read JSON Lines files as one text column, one object text per row."""
    return spark.read.text(path).withColumnRenamed("value", name)


# Shuffle partitions of a write in folders, at least. Above 2,000 Spark keeps only average sizes of them.
FOLDER_SHUFFLE_PARTITIONS = 2000


def gathered_by_folder(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` dealt to writer tasks so that each folder of ``columns`` gets one file.

    Adaptive execution merges small shuffle partitions. One above its advisory size
    it splits, and then every folder in it gets a file from each piece. With many
    partitions only those with a really large folder are split, however much is written.
    """
    wanted = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", max(FOLDER_SHUFFLE_PARTITIONS, wanted), *columns)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  compression: str = "snappy") -> str:
    """Write Parquet, replacing earlier output, optionally in folders by columns.

    For partitioned output the rows are rebalanced on the folder columns
    first (:func:`gathered_by_folder`): each folder's rows meet in one task, so a
    folder gets one file, while adaptive execution splits a folder that holds
    a large share of the rows over several tasks and merges small ones. No
    sampling pass is needed, unlike range partitioning.
    """
    writer_df = gathered_by_folder(df, partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read Parquet; with ``schema``, partition columns keep the declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
