"""Spelling variants: raw values that name the same thing written differently.

Exports write one barcode several ways (spaces around it, extra leading
zeros: an 8-digit code padded to 13 digits, '0300...' beside '300...'), and
one category several ways (other case, a trailing space, a no-break space).
Exact deduplication and grouping keep such variants apart on purpose; these
reports list them so they can be reviewed.

Plan: one aggregate per (canonical, raw) value, partial in every map task,
then a window over each canonical value's raw spellings. A window group holds
the distinct spellings of one value, so it stays small even when that value
has a very large number of listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.columns import column
from larder.plans.catalog import read_products

NO_BREAK_SPACE = "\u00a0"


def canonical_barcode(code: Column) -> Column:
    """Barcode without surrounding spaces and leading zeros ('0' stays '0')."""
    trimmed = F.trim(code)
    stripped = F.regexp_replace(trimmed, "^0+(?=.)", "")
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)


def canonical_category(categories: Column) -> Column:
    """Categories in lower case, no-break spaces as spaces, spaces around removed."""
    return F.lower(F.trim(F.translate(categories, NO_BREAK_SPACE, " ")))


def spelling_variants(df: DataFrame, col: str, canonical: Column, canonical_name: str,
                      count_name: str = "listing_count") -> DataFrame:
    """``(canonical_name, col, count_name)`` for canonical values spelled more than one way.

    Null values and null canonical forms are left out.
    """
    keyed = df.select(canonical.alias(canonical_name), column(col)).filter(
        F.col(canonical_name).isNotNull() & column(col).isNotNull())
    counts = keyed.groupBy(canonical_name, col).agg(F.count(F.lit(1)).alias(count_name))
    spellings = F.count(F.lit(1)).over(Window.partitionBy(canonical_name))
    return counts.withColumn("__spellings", spellings).filter(F.col("__spellings") > 1).drop("__spellings")


def barcode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw barcodes that differ only by spaces or leading zeros, with listing counts."""
    raw = read_products(spark, tables_dir)
    return spelling_variants(raw, "code", canonical_barcode(F.col("code")), "canonical_code")


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw categories values that differ only in case or spacing, with listing counts."""
    raw = read_products(spark, tables_dir)
    return spelling_variants(raw, "categories", canonical_category(F.col("categories")), "canonical_categories")


# DuckDB SQL over the product table stating what the variant reports return.
BARCODE_VARIANTS_SQL = """WITH keyed AS (
  SELECT CASE WHEN trim(code, ' ') = '' THEN NULL
              ELSE regexp_replace(trim(code, ' '), '^0+(.)', '\\1') END AS canonical_code, code
  FROM food_products WHERE code IS NOT NULL
),
counts AS (SELECT canonical_code, code, count(*) AS listing_count FROM keyed
           WHERE canonical_code IS NOT NULL GROUP BY ALL)
SELECT canonical_code, code, listing_count FROM counts
WHERE canonical_code IN (SELECT canonical_code FROM counts GROUP BY 1 HAVING count(*) > 1)"""

CATEGORY_VARIANTS_SQL = """WITH keyed AS (
  SELECT lower(trim(translate(categories, chr(160), ' '), ' ')) AS canonical_categories, categories
  FROM food_products WHERE categories IS NOT NULL
),
counts AS (SELECT canonical_categories, categories, count(*) AS listing_count FROM keyed GROUP BY ALL)
SELECT canonical_categories, categories, listing_count FROM counts
WHERE canonical_categories IN (SELECT canonical_categories FROM counts GROUP BY 1 HAVING count(*) > 1)"""
