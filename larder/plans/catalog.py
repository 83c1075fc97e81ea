"""Definitions shared by the catalogue jobs: tables, column lists and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.functions.values import typed_value
from larder.operators.columns import type_columns
from larder.sources.files import read_table

PRODUCTS_TABLE = "food_products"
EXPORT_LINES_TABLE = "export_lines"
COLUMN_TYPES_TABLE = "column_types"

# Declared types of the product columns that are not text.
PRODUCT_TYPES = {
    "nutriscore_score": "int",
    "sodium_100g": "double",
    "sugars_100g": "double",
    "fat_100g": "double",
    "proteins_100g": "double",
    "created_datetime": "timestamp",
}

# The cleaned nutrition table: its columns in output order.
NUTRITION_COLUMNS = [
    "product_name",
    "categories",
    "packaging",
    "brands",
    "nutriscore_score",
    "nutriscore_grade",
    "sodium_100g",
    "sugars_100g",
    "fat_100g",
    "proteins_100g",
]

NUTRITION_KEYS = ["product_name", "categories"]

NUTRITION_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("packaging", T.StringType()),
    T.StructField("brands", T.StringType()),
    T.StructField("nutriscore_score", T.IntegerType()),
    T.StructField("nutriscore_grade", T.StringType()),
    T.StructField("sodium_100g", T.DoubleType()),
    T.StructField("sugars_100g", T.DoubleType()),
    T.StructField("fat_100g", T.DoubleType()),
    T.StructField("proteins_100g", T.DoubleType()),
])


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product listings table (every field text but the creation time)."""
    return read_table(spark, tables_dir, PRODUCTS_TABLE)


def typed_products(df: DataFrame) -> DataFrame:
    """Convert the product measures, score and time from text by column name."""
    return type_columns(df, PRODUCT_TYPES, typed_value)
