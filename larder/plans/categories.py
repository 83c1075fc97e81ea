"""Reports that compare listings within their category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.values import parse_decimal
from larder.plans.analysis import MIN_CATEGORY_SIZE
from larder.plans.catalog import read_products
from larder.plans.cleaning import clean_rows
from larder.plans.normalization import with_nutrients

GRADES = ("a", "b", "c", "d", "e")
NO_GRADE = "missing"

# Rounding grams to two decimals moves a value by up to 5 mg.
SODIUM_TOLERANCE_MG = 5.0


def grade_mix(cleaned: DataFrame, min_count: int = MIN_CATEGORY_SIZE) -> DataFrame:
    """``(categories, grade, product_count, share)`` in categories of at least ``min_count`` products.

    Grades count without case and surrounding spaces; null and any other text
    are ``missing``. Every grade has a row, also where no product has it.
    """
    grade = F.lower(F.trim("nutriscore_grade"))
    counts = [F.count_if(grade == g).alias(g) for g in GRADES]
    mix = cleaned.groupBy("categories").agg(F.count("*").alias("n"), *counts).where(F.col("n") >= min_count)
    known = sum((F.col(g) for g in GRADES), F.lit(0))
    rows = [F.struct(F.lit(g).alias("grade"), F.col(g).alias("product_count")) for g in GRADES]
    rows.append(F.struct(F.lit(NO_GRADE).alias("grade"), (F.col("n") - known).alias("product_count")))
    return mix.select("categories", "n", F.inline(F.array(*rows))).select(
        "categories", "grade", "product_count", (F.col("product_count") / F.col("n")).alias("share"))


def sodium_conflicts(raw: DataFrame, tolerance_mg: float = SODIUM_TOLERANCE_MG) -> DataFrame:
    """``(categories, compared_count, conflict_count)`` for categories with listings that contradict themselves.

    A listing states its sodium in grams and, in its nutrient JSON, in
    milligrams. It is compared where it states both.
    """
    stated = with_nutrients(raw.select("categories", parse_decimal("sodium_100g").alias("grams"), "nutriments"))
    difference = F.round(F.abs(1000 * F.col("grams") - F.col("sodium")), 3)
    return stated.groupBy("categories").agg(
        F.count(difference).alias("compared_count"), F.count_if(difference > tolerance_mg).alias("conflict_count"),
    ).where("conflict_count > 0")


def nutrition_by_single_category(cleaned: DataFrame) -> DataFrame:
    """Nutrient means and product count for each item of the comma-separated category lists.

    Items count without case and surrounding spaces, no-break ones included; a
    product belongs to each of its items once.
    """
    items = F.transform(F.split("categories", ","), lambda c: F.lower(F.regexp_replace(c, "^[ \u00a0]+|[ \u00a0]+\\z", "")))
    single = cleaned.withColumn("category", F.explode(F.array_distinct(F.array_remove(items, ""))))
    means = [F.avg(f"{n}_100g").alias(f"avg_{n}") for n in ("sodium", "sugars", "fat", "proteins")]
    return single.groupBy("category").agg(*means, F.count("*").alias("product_count"))


def grade_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nutrition grades of the cleaned products in well-populated categories."""
    return grade_mix(clean_rows(read_products(spark, tables_dir)))


def nutrient_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories with listings whose two sodium values disagree."""
    return sodium_conflicts(read_products(spark, tables_dir))


def single_category_nutrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean nutrients of the cleaned products of every single category."""
    return nutrition_by_single_category(clean_rows(read_products(spark, tables_dir)))
