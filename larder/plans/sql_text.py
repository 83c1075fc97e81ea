"""Building blocks for the DuckDB SQL that states what each report returns.

The reports' checks are written in SQL over the same tables, registered as
views under their table names. These helpers spell out the reading rules
(numbers, integers, timestamps, nutrient JSON, labels) once, so every check
applies the same rules as the library does in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from larder.functions.values import DECIMAL_TEXT, INTEGER_TEXT, ISO_TIMESTAMP_TEXT


def decimal(col: str) -> str:
    """Decimal text as DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def integer(col: str) -> str:
    """Integer text as INTEGER, else NULL."""
    return f"(CASE WHEN regexp_matches({col}, '{INTEGER_TEXT}') THEN TRY_CAST(trim({col}) AS INTEGER) END)"


def iso_timestamp(col: str) -> str:
    """ISO-8601 text with a zone as TIMESTAMPTZ, else NULL."""
    return (f"(CASE WHEN regexp_matches({col}, '{ISO_TIMESTAMP_TEXT}') "
            f"THEN TRY_CAST(trim({col}) AS TIMESTAMPTZ) END)")


def json_number(col: str, key: str) -> str:
    """The number under ``key`` of a strict JSON object text, as DOUBLE, else NULL."""
    path = f"'$.\"{key}\"'"
    return (f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
            f"AND json_type({col}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract({col}, {path}) AS DOUBLE) END)")


def label(col: str) -> str:
    """Folder label of free text: 'Unknown' for null or empty, else letters,
    digits, '-', '_' and spaces, cut to 100 code points."""
    return (f"(CASE WHEN {col} IS NULL OR {col} = '' THEN 'Unknown' "
            f"ELSE substring(regexp_replace({col}, '[^\\p{{L}}\\p{{N}}_ -]', '', 'g'), 1, 100) END)")


def utc_wall_clock(col: str) -> str:
    """A TIMESTAMPTZ as the plain TIMESTAMP of its UTC wall clock."""
    return f"timezone('UTC', {col})"


def product_select(columns: Sequence[str] | None = None, label_categories: bool = False) -> str:
    """Select list of product columns, the creation time as UTC wall clock."""
    out = []
    for c in columns or PRODUCT_COLUMNS:
        if c == "created_datetime":
            out.append(f"{utc_wall_clock(c)} AS {c}")
        elif c == "categories" and label_categories:
            out.append(f"{label(c)} AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


def utc_year(col: str) -> str:
    """UTC calendar year of a TIMESTAMPTZ as INTEGER."""
    return f"CAST(year(timezone('UTC', {col})) AS INTEGER)"


def first_row_order(cols: Sequence[str]) -> str:
    """ORDER BY list that picks the same survivor as the library's dedup:
    the smallest row under the listed columns, field by field, nulls first."""
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


PRODUCT_COLUMNS = [
    "code", "product_name", "quantity", "packaging", "brands", "categories", "categories_tags",
    "countries", "states", "ingredients_text", "nutriscore_score", "nutriscore_grade",
    "sodium_100g", "sugars_100g", "fat_100g", "proteins_100g", "nutriments", "created_datetime",
]

TYPED_NUTRITION_SELECT = (
    "product_name, categories, packaging, brands, "
    f"{integer('nutriscore_score')} AS nutriscore_score, nutriscore_grade, "
    f"{decimal('sodium_100g')} AS sodium_100g, {decimal('sugars_100g')} AS sugars_100g, "
    f"{decimal('fat_100g')} AS fat_100g, {decimal('proteins_100g')} AS proteins_100g"
)

NUTRITION_ORDER = first_row_order([
    "packaging", "brands", "nutriscore_score", "nutriscore_grade",
    "sodium_100g", "sugars_100g", "fat_100g", "proteins_100g",
])


def cleaned_rows_cte(source: str = "food_products", typed_source: bool = False) -> str:
    """CTE ``cleaned``: complete rows, one per (product_name, categories), typed."""
    select = ("product_name, categories, packaging, brands, nutriscore_score, nutriscore_grade, "
              "sodium_100g, sugars_100g, fat_100g, proteins_100g") if typed_source else TYPED_NUTRITION_SELECT
    return f"""
cleaned_typed AS (
  SELECT {select}
  FROM {source}
  WHERE product_name IS NOT NULL AND categories IS NOT NULL
),
cleaned_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_name, categories ORDER BY {NUTRITION_ORDER}) AS rn
  FROM cleaned_typed
),
cleaned AS (
  SELECT product_name, categories, packaging, brands, nutriscore_score, nutriscore_grade,
         sodium_100g, sugars_100g, fat_100g, proteins_100g
  FROM cleaned_ranked WHERE rn = 1
)"""


def extract_survivors_cte(source: str = "food_products", columns: Sequence[str] = PRODUCT_COLUMNS) -> str:
    """CTE ``survivors``: complete rows (name, category, brand), one per code."""
    others = [c for c in columns if c != "code"]
    return f"""
complete_rows AS (
  SELECT {", ".join(columns)} FROM {source}
  WHERE product_name IS NOT NULL AND categories IS NOT NULL AND brands IS NOT NULL
),
ranked_by_code AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY {first_row_order(others)}) AS rn
  FROM complete_rows
),
survivors AS (
  SELECT {", ".join(columns)} FROM ranked_by_code WHERE rn = 1
)"""


ACTIVE_CONDITION = ("product_name IS NOT NULL AND trim(product_name, ' ') <> '' "
                    "AND states IS NOT NULL AND NOT contains(states, 'discontinued')")
