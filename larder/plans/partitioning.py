"""The partition job: listings as Parquet folders by category label and year.

Steps: tidy the column names, check that name, category and brand columns
exist (before any work), add the UTC creation year, keep complete rows, keep
one row per barcode, turn categories into folder-safe labels, and write
Snappy Parquet in folders ``categories=<label>/year=<year>``.

Writing rebalances rows on (label, year): each folder is written as one
file, and adaptive execution splits a folder that holds a large share of the
rows over several writer tasks instead of leaving it to one. Reading one label and year back lists and
reads only that folder.

A later delivery is merged into a saved catalogue by rewriting only the folders
whose rows change. A folder that loses its last row is not deleted: it gets a
placeholder row, marked in the column ``emptied``, which the readers here leave out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from larder.functions.columns import column
from larder.functions.records import creation_year
from larder.functions.text import sanitize_label
from larder.operators.cleaning import drop_incomplete
from larder.operators.columns import normalize_names, require_columns
from larder.plans import sql_text as sql
from larder.plans.catalog import read_products
from larder.plans.extract import EXTRACT_REQUIRED, one_per_barcode
from larder.sources.files import gathered_by_folder, job_output_dir, read_parquet, write_parquet

PARTITION_COLUMNS = ["categories", "year"]
SLICE_LABEL = "Snacks Sweet snacks Biscuits"
SLICE_YEAR = 2020


def newest_per_barcode(rows: DataFrame) -> DataFrame:
    """The latest created row of each barcode, a null time being the earliest; null barcodes form one group."""
    others = [c for c in rows.columns if c not in ("code", "created_datetime")]
    newest = rows.groupBy("code").agg(F.max(F.struct(*[column(c) for c in ("created_datetime", *others)])).alias("_newest"))
    return newest.select("code", "_newest.*").select(*[column(c) for c in rows.columns])


def partitioned_rows(raw: DataFrame, pick: Callable[[DataFrame], DataFrame] = one_per_barcode) -> DataFrame:
    """Every column of the surviving listings, categories as labels, plus ``year``; ``pick`` keeps one row per barcode.

    Raises ``ValueError`` naming all missing required columns before any
    data is read. ``year`` is null when ``created_datetime`` is absent.
    """
    tidy = normalize_names(raw)
    require_columns(tidy, EXTRACT_REQUIRED)
    if "created_datetime" in tidy.columns:
        year = creation_year("created_datetime")
    else:
        year = F.lit(None).cast("int")
    with_year = tidy.withColumn("year", year)
    survivors = pick(drop_incomplete(with_year, EXTRACT_REQUIRED))
    return survivors.withColumn("categories", sanitize_label("categories"))


# Longest label, in bytes, that names a folder as it is; file systems allow 255 for the whole name.
FOLDER_BYTES = 240
# Column of the full label where the folder has a shorter name.
FULL_LABEL = "full_label"
# True in the placeholder row of a folder without listings.
EMPTIED = "emptied"


def folder_label(label: str) -> str:
    """Folder name of a label: the label itself, or its beginning and a digest if it is too long."""
    data = label.encode()
    return label if len(data) <= FOLDER_BYTES else f"{label[:50]}_{hashlib.md5(data).hexdigest()}"


def with_folder_labels(rows: DataFrame) -> DataFrame:
    """``rows`` with ``categories`` as :func:`folder_label` and the full label of long ones beside it."""
    label = F.col("categories")
    is_long = F.octet_length(label) > FOLDER_BYTES
    short = F.concat(F.substring(label, 1, 50), F.lit("_"), F.md5(label.cast("binary")))
    return rows.withColumns({"categories": F.when(is_long, short).otherwise(label), FULL_LABEL: F.when(is_long, label)})


def is_plain(label: str) -> bool:
    """Whether a label has only characters that folder names never escape: letters, digits, ``_``, space and ``-``."""
    return all(c in "_ -" or c.isalnum() for c in label)


# Folder name Spark gives a null or empty partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _listings(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(EMPTIED).isNull()).drop(EMPTIED)


@dataclass(frozen=True)
class PartitionRun:
    """What one run of the partition job produced."""

    path: str
    schema: T.StructType
    rows: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        """All folders read back: labels as text, ``year`` as int, in column order.

        An empty label and a null year read back as null, because a folder
        cannot be named by empty text.
        """
        back = self.read_folders(spark)
        back = back.withColumn("categories", F.coalesce(FULL_LABEL, "categories"))
        return back.select(*[column(c) for c in self.schema.fieldNames()])

    def read_folders(self, spark: SparkSession) -> DataFrame:
        """The rows as written: ``categories`` names the folder, long labels stand in full beside it."""
        return _listings(read_parquet(spark, self.path, self.written_schema))

    @property
    def written_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(FULL_LABEL, T.StringType()), T.StructField(EMPTIED, T.BooleanType())])

    def read_slice(self, spark: SparkSession, label: str, year: int | None) -> DataFrame:
        """Rows of one label and year, listing and reading only that folder."""
        label_dir = folder_label(label) if label else NULL_FOLDER
        year_dir = NULL_FOLDER if year is None else str(int(year))
        if not is_plain(label or ""):
            return partition_slice(self.read(spark), label, year)
        folder = f"{self.path}/categories={label_dir}/year={year_dir}"
        try:
            back = _listings(spark.read.schema(self.written_schema).option("basePath", self.path).parquet(folder))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], self.schema)
        restored = back.withColumn("categories", F.lit(label).cast("string"))
        return restored.select(*[column(c) for c in self.schema.fieldNames()])


def open_partitioned(spark: SparkSession, path: str) -> PartitionRun:
    """The catalogue that an earlier run of the partition job wrote at ``path``."""
    found = spark.read.option("basePath", path).parquet(path).schema
    types = {"categories": T.StringType(), "year": T.IntegerType()}
    names = [n for n in found.fieldNames() if n not in (FULL_LABEL, EMPTIED)]
    schema = T.StructType([T.StructField(n, types.get(n, found[n].dataType)) for n in names])
    run = PartitionRun(path, schema, spark.createDataFrame([], schema))
    return replace(run, rows=run.read(spark))


def _in_folders(rows: DataFrame, folders: DataFrame) -> DataFrame:
    """The rows of some folders. Spark reads only these, and those without a label or year."""
    named = F.col("categories").isNotNull() & F.col("year").isNotNull()
    others = folders.where(~named).select(F.col("categories").alias("_label"), F.col("year").alias("_year"))
    same = F.col("categories").eqNullSafe(F.col("_label")) & F.col("year").eqNullSafe(F.col("_year"))
    return rows.where(named).join(folders.where(named), PARTITION_COLUMNS, "left_semi").select(*rows.columns).unionByName(
        rows.where(~named).join(others, same, "left_semi"))


def update_partitioned(spark: SparkSession, path: str, delivery: DataFrame, staging: str) -> PartitionRun:
    """Merge the raw listings of ``delivery`` into the catalogue saved at ``path``.

    Per barcode the delivery's newest listing replaces the saved one, wherever
    that lies; other rows stay. Only folders that lose or gain rows are written
    again, first to the new folder ``staging``, so that a failure on the way leaves
    the catalogue as it was. Updates of one catalogue must not run side by side.
    """
    run = open_partitioned(spark, path)
    labelled = with_folder_labels(partitioned_rows(delivery, newest_per_barcode))
    labelled = labelled.withColumn("categories", F.nullif("categories", F.lit("")))
    new = read_parquet(spark, write_parquet(labelled, f"{staging}/delivery"))
    saved = run.read_folders(spark)
    codes = new.select(F.col("code").alias("_code"))
    replaced = saved.join(codes, F.col("code").eqNullSafe(F.col("_code")), "left_semi").select(*PARTITION_COLUMNS)
    folders = read_parquet(spark, write_parquet(
        replaced.unionByName(new.select(*PARTITION_COLUMNS)).distinct(), f"{staging}/folders"))
    staying = _in_folders(saved, folders).join(codes, F.col("code").eqNullSafe(F.col("_code")), "left_anti")
    rows = read_parquet(spark, write_parquet(staying.unionByName(new, allowMissingColumns=True), f"{staging}/rows"))
    # Every folder to write has a row, be it a placeholder.
    filled = rows.select(F.col("categories").alias("_label"), F.col("year").alias("_year")).distinct()
    emptied = folders.join(filled, F.col("categories").eqNullSafe(F.col("_label")) & F.col("year").eqNullSafe(F.col("_year")), "left_anti")
    rows = rows.unionByName(emptied.withColumn(EMPTIED, F.lit(True)), allowMissingColumns=True)
    (gathered_by_folder(rows, PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(*PARTITION_COLUMNS).parquet(path))
    spark.catalog.refreshByPath(path)
    return open_partitioned(spark, path)


def run_partitioning(spark: SparkSession, raw: DataFrame, path: str,
                     pick: Callable[[DataFrame], DataFrame] = one_per_barcode) -> PartitionRun:
    """Write the partitioned catalogue at ``path``, replacing earlier output."""
    rows = partitioned_rows(raw, pick)
    write_parquet(with_folder_labels(rows), path, partition_by=PARTITION_COLUMNS, compression="snappy")
    return PartitionRun(path, rows.schema, rows)


def partitioned_catalog(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the partition job; return the rows it wrote, in column order.

    The rows come from the same deterministic plan that was written, so no
    folder listing is needed to return them.
    """
    path = job_output_dir(spark, "partitioned_catalog", output_dir)
    return run_partitioning(spark, read_products(spark, tables_dir), path).rows


def partition_counts(folders: DataFrame) -> DataFrame:
    """``(categories, year, row_count)``: rows per written folder."""
    return folders.groupBy("categories", "year").agg(F.count(F.lit(1)).alias("row_count"))


def catalog_partition_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the partition job; count the rows of each folder it wrote."""
    path = job_output_dir(spark, "catalog_partition_counts", output_dir)
    run = run_partitioning(spark, read_products(spark, tables_dir), path)
    return partition_counts(run.read(spark))


def partition_slice(folders: DataFrame, label: str, year: int) -> DataFrame:
    """Rows of one label and year; only that folder is read."""
    return folders.filter((F.col("categories") == F.lit(label)) & (F.col("year") == F.lit(year)))


def catalog_partition_slice(spark: SparkSession, tables_dir: str, label: str = SLICE_LABEL,
                            year: int = SLICE_YEAR, output_dir: str | None = None) -> DataFrame:
    """Run the partition job; read back one label and year."""
    path = job_output_dir(spark, "catalog_partition_slice", output_dir)
    run = run_partitioning(spark, read_products(spark, tables_dir), path)
    return run.read_slice(spark, label, year)


def category_labels(raw: DataFrame) -> DataFrame:
    """``(categories, label)`` for every distinct categories value, null included."""
    distinct = raw.select("categories").distinct()
    return distinct.select("categories", sanitize_label("categories").alias("label"))


def sanitized_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder label of every distinct raw categories value."""
    return category_labels(read_products(spark, tables_dir))


# DuckDB SQL over the product table stating what the partition reports return.
_PARTITIONED_SELECT = (sql.product_select(label_categories=True)
                       + f", {sql.utc_year('created_datetime')} AS year")

PARTITIONED_CATALOG_SQL = f"""WITH {sql.extract_survivors_cte()}
SELECT {_PARTITIONED_SELECT} FROM survivors"""

CATALOG_PARTITION_COUNTS_SQL = f"""WITH {sql.extract_survivors_cte()},
labelled AS (SELECT {_PARTITIONED_SELECT} FROM survivors)
SELECT nullif(categories, '') AS categories, year, count(*) AS row_count FROM labelled GROUP BY ALL"""

CATALOG_PARTITION_SLICE_SQL = f"""WITH {sql.extract_survivors_cte()},
labelled AS (SELECT {_PARTITIONED_SELECT} FROM survivors)
SELECT * FROM labelled WHERE categories = '{SLICE_LABEL}' AND year = {SLICE_YEAR}"""

SANITIZED_CATEGORY_LABELS_SQL = f"""SELECT categories, {sql.label('categories')} AS label
FROM (SELECT DISTINCT categories FROM food_products)"""
