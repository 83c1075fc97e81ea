"""Schema profile of the raw product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.columns import profile_columns as profile
from larder.plans.catalog import read_products
from larder.plans.sql_text import PRODUCT_COLUMNS


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every product column."""
    return profile(read_products(spark, tables_dir))


# DuckDB SQL stating the profile of the product table as stored: every column
# is text except the creation time.
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'{'timestamp' if c == 'created_datetime' else 'string'}' AS data_type, count({c}) AS non_null_count "
    f"FROM food_products"
    for i, c in enumerate(PRODUCT_COLUMNS)
)
