"""Typing errors in product names, which exact deduplication would keep as separate products.

Two names one typing error apart are equal once one character is left out of
either or both. Names are joined on hashes of these shortened forms within their
category, so no name is compared with all others, however large the category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.cleaning import dedupe, drop_incomplete
from larder.plans.catalog import COLUMN_TYPES_TABLE, NUTRITION_KEYS
from larder.sources.export_lines import parse_export, read_column_types
from larder.sources.files import job_output_dir, read_parquet, read_table, write_parquet

DELIVERY_LINES_TABLE = "delivery_lines"
# Characters that a typing error may add, lose, replace or swap; figures aren't among them, so '50 g' and '500 g' differ.
TYPED_BY_MISTAKE = r"^[\p{L} -]*\z"


def _without(name: Column, at: Column) -> Column:
    """``name`` without its character at ``at``, counted from 1; 0 leaves it whole."""
    return F.when(at == 0, name).otherwise(F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))


def _character(name: Column, at: Column) -> Column:
    return F.when(at == 0, F.lit("")).otherwise(F.substring(name, at, F.lit(1)))


def name_corrections(rows: DataFrame) -> DataFrame:
    """``(categories, product_name, listing_count, corrected_name, corrected_count)`` for names with a likely typing error.

    These are names one error away from a more frequent name of the same
    category; the most frequent of those is the correction, the smallest on a
    tie. An error is one letter, space or hyphen too many, missing or replaced,
    or two neighbours swapped. Rows without a name or category are passed over.
    """
    names = drop_incomplete(rows, NUTRITION_KEYS).groupBy(*NUTRITION_KEYS).agg(F.count(F.lit(1)).alias("n"))
    name = F.col("product_name")
    forms = names.select("categories", name.alias("name"), "n", F.explode(F.sequence(F.lit(0), F.length(name))).alias("at"))
    forms = forms.withColumn("form", F.xxhash64("categories", _without(F.col("name"), F.col("at"))))
    a, b = forms.alias("a"), forms.alias("b")
    pairs = a.join(b, (F.col("a.form") == F.col("b.form")) & (F.col("a.categories") == F.col("b.categories")) & (F.col("a.n") < F.col("b.n")))
    i, j = F.col("a.at"), F.col("b.at")
    left, right = _character(F.col("a.name"), i), _character(F.col("b.name"), j)
    swapped = (F.abs(i - j) == 1) & (left == right)
    # The neighbour that changed places with the character left out.
    neighbour = F.when((i > 0) & (j > 0) & (i != j), _character(F.col("a.name"), j)).otherwise(F.lit(""))
    one_error = (i == 0) | (j == 0) | (i == j) | swapped
    same_form = _without(F.col("a.name"), i) == _without(F.col("b.name"), j)
    found = pairs.where(one_error & same_form & F.concat(left, right, neighbour).rlike(TYPED_BY_MISTAKE))
    best = F.min(F.struct((-F.col("b.n")).alias("n"), F.col("b.name").alias("name"))).alias("best")
    return found.groupBy(F.col("a.categories").alias("categories"), F.col("a.name").alias("product_name"), F.col("a.n").alias("listing_count")).agg(
        best).select("categories", "product_name", "listing_count", F.col("best.name").alias("corrected_name"), (-F.col("best.n")).alias("corrected_count"))


def run_corrections(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``path/corrections`` and ``path/products``, the rows with corrected names and one per name and category; return the former."""
    corrections = read_parquet(spark, write_parquet(name_corrections(rows), f"{path}/corrections"))
    complete = drop_incomplete(rows, NUTRITION_KEYS)
    corrected = complete.join(corrections.select(*NUTRITION_KEYS, "corrected_name"), NUTRITION_KEYS, "left")
    corrected = corrected.withColumn("product_name", F.coalesce("corrected_name", "product_name")).select(*rows.columns)
    write_parquet(dedupe(corrected, NUTRITION_KEYS), f"{path}/products")
    return corrections


def correct_product_names(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Likely typing errors in the names of delivered products, with their corrections."""
    path = job_output_dir(spark, "correct_product_names", output_dir)
    declared = read_column_types(read_table(spark, tables_dir, COLUMN_TYPES_TABLE))
    rows = parse_export(read_table(spark, tables_dir, DELIVERY_LINES_TABLE), declared).rows
    return run_corrections(spark, rows.drop("file_name", "line_no"), path)
