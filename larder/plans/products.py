"""One record per product, put together from all listings of its barcode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import column
from larder.functions.text import is_non_blank
from larder.plans import sql_text as sql
from larder.plans.catalog import read_products, typed_products
from larder.plans.variants import canonical_barcode

MERGED_COLUMNS = [
    "product_name", "quantity", "packaging", "brands", "categories", "countries", "states", "ingredients_text",
    "nutriscore_score", "nutriscore_grade", "sodium_100g", "sugars_100g", "fat_100g", "proteins_100g",
]


def newest_value(col: str, created: str, is_text: bool) -> Column:
    """Aggregate: the value of the newest row that has one, the smallest on a tie; blank text is no value.

    A null creation time is the oldest. The aggregate is partial in every map task.
    """
    value = column(col)
    has_value = is_non_blank(value) if is_text else value.isNotNull()
    age = F.coalesce(-F.unix_micros(column(created)), F.lit(2**63 - 1))
    return F.min(F.when(has_value, F.struct(age.alias("age"), value.alias("value"))))["value"].alias(col)


def merge_listings(raw: DataFrame) -> DataFrame:
    """``code``, each of ``MERGED_COLUMNS``, ``last_created`` and ``listing_count`` for every barcode.

    Barcodes that differ only in spaces around them or leading zeros are one;
    listings without a barcode, or with zeros alone, are left out. A record may mix
    listings, as every column takes its own newest value. All columns come from one aggregate.
    """
    listings = typed_products(raw).withColumn("code", canonical_barcode(column("code")))
    listings = listings.where(F.col("code").isNotNull() & (F.col("code") != "0"))
    texts = {f.name for f in listings.schema if isinstance(f.dataType, T.StringType)}
    return listings.groupBy("code").agg(
        *[newest_value(c, "created_datetime", c in texts) for c in MERGED_COLUMNS],
        F.max("created_datetime").alias("last_created"), F.count(F.lit(1)).alias("listing_count"))


def merged_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per product, each field from the newest listing that has it."""
    return merge_listings(read_products(spark, tables_dir))


def _newest(col: str) -> str:
    typed = sql.integer(col) if col == "nutriscore_score" else sql.decimal(col) if col.endswith("_100g") else col
    has_value = f"trim({col}, ' ') <> ''" if typed == col else f"{typed} IS NOT NULL"
    return f"first({typed} ORDER BY created_datetime DESC NULLS LAST, {typed}) FILTER (WHERE {has_value}) AS {col}"


# DuckDB SQL over the product table stating what the merge returns.
MERGED_PRODUCTS_SQL = f"""SELECT ltrim(trim(code, ' '), '0') AS code, {", ".join(map(_newest, MERGED_COLUMNS))},
  {sql.utc_wall_clock("max(created_datetime)")} AS last_created, count(*) AS listing_count
FROM food_products WHERE ltrim(trim(code, ' '), '0') <> '' GROUP BY 1"""
