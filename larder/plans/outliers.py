"""The outlier job: complete listings with plausible sodium, one per name and barcode.

Steps: keep rows with a name, category, nutrient JSON and packaging; parse
the JSON; keep sodium from 0 to 1000 mg (bounds included); keep one row per
(product_name, code); write Parquet. Stage counts come from one aggregate
over the same keys.

A second job judges each nutrient by the usual range of the listing's own category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import parse_nutrients
from larder.functions.text import is_present
from larder.operators.cleaning import all_present, dedupe, drop_incomplete, within_range
from larder.operators.quantiles import group_quantiles
from larder.operators.reports import stage_table
from larder.plans import sql_text as sql
from larder.plans.catalog import read_products, typed_products
from larder.plans.normalization import with_nutrients
from larder.sources.files import job_output_dir, read_parquet, record_report, write_parquet

OUTLIER_REQUIRED = ["product_name", "categories", "nutriments", "packaging"]
OUTLIER_KEYS = ["product_name", "code"]
SODIUM_MIN_MG = 0.0
SODIUM_MAX_MG = 1000.0


def outlier_rows(raw: DataFrame, lo: float = SODIUM_MIN_MG, hi: float = SODIUM_MAX_MG) -> DataFrame:
    """Complete rows with ``lo <= sodium <= hi``, one per (name, barcode), plus the parsed nutrients."""
    complete = drop_incomplete(raw, OUTLIER_REQUIRED)
    in_range = within_range(with_nutrients(complete), "sodium", lo, hi)
    return dedupe(in_range, OUTLIER_KEYS)


def outlier_stage_counts_of(raw: DataFrame, lo: float = SODIUM_MIN_MG, hi: float = SODIUM_MAX_MG) -> DataFrame:
    """``(step, stage, row_count)`` for raw, complete, in_range and deduplicated rows."""
    complete = all_present(OUTLIER_REQUIRED, raw)
    sodium = parse_nutrients("nutriments").getField("sodium")
    in_range = complete & sodium.between(F.lit(lo), F.lit(hi))
    per_key = raw.groupBy(*OUTLIER_KEYS).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(F.coalesce(in_range, F.lit(False))).alias("n_in_range"),
    )
    totals = per_key.agg(
        F.sum("n_raw").alias("raw"),
        F.sum("n_complete").alias("complete"),
        F.sum("n_in_range").alias("in_range"),
        F.count_if(F.col("n_in_range") > 0).alias("deduplicated"),
    )
    return stage_table(totals, [(s, s) for s in ("raw", "complete", "in_range", "deduplicated")])


@dataclass(frozen=True)
class OutlierRun:
    """What one run of the outlier job produced."""

    path: str
    rows: DataFrame
    stage_counts: DataFrame


def run_outliers(spark: SparkSession, raw: DataFrame, path: str) -> OutlierRun:
    """Write the outlier-free listings as Parquet under the job folder ``path``.

    ``path/listings`` receives the rows, replacing earlier output, and
    ``path/stage_counts`` records the rows left at each stage.
    """
    rows = outlier_rows(raw)
    write_parquet(rows, f"{path}/listings")
    counts = record_report(spark, outlier_stage_counts_of(raw), f"{path}/stage_counts", [F.col("step")])
    return OutlierRun(path, read_parquet(spark, f"{path}/listings").select(*rows.columns), counts)


def remove_outliers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the outlier job on the product table; return the written rows."""
    path = job_output_dir(spark, "remove_outliers", output_dir)
    return run_outliers(spark, read_products(spark, tables_dir), path).rows


def outlier_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the outlier job."""
    return outlier_stage_counts_of(read_products(spark, tables_dir))


MEASURES = ["sodium_100g", "sugars_100g", "fat_100g", "proteins_100g"]
# How many times the middle half's width a value may lie outside of it.
USUAL_RANGE = 3.0


def outliers_by_category(raw: DataFrame, min_count: int = 50, usual: float = USUAL_RANGE) -> DataFrame:
    """``(code, product_name, categories, measure, value, lower_limit, upper_limit)`` of values unusual for their category.

    The limits lie ``usual`` times the distance of both quartiles outside them.
    Only measures with at least ``min_count`` values in the category are judged.
    A listing has one row for each unusual measure, a repeated one repeated rows.
    """
    typed = typed_products(raw).where(is_present("categories")).select("code", "product_name", "categories", *MEASURES)
    values = typed.unpivot(["code", "product_name", "categories"], MEASURES, "measure", "value").where("value is not null")
    quartiles = group_quantiles(values, ["categories", "measure"], "value", [0.25, 0.75], min_count)
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    limits = quartiles.select(
        "categories", "measure", (q1 - usual * (q3 - q1)).alias("lower_limit"), (q3 + usual * (q3 - q1)).alias("upper_limit"))
    unusual = (F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit"))
    return values.join(limits, ["categories", "measure"]).where(unusual).select(
        "code", "product_name", "categories", "measure", "value", "lower_limit", "upper_limit")


def category_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose nutrients lie far outside the usual range of their category."""
    return outliers_by_category(read_products(spark, tables_dir))


# DuckDB SQL over the product table stating what the outlier reports return.
_OUTLIER_PARSED = f"""parsed AS (
  SELECT *, {", ".join(f"{sql.json_number('nutriments', n)} AS {n}" for n in ("sodium", "sugars", "fat", "proteins"))}
  FROM food_products
  WHERE product_name IS NOT NULL AND categories IS NOT NULL AND nutriments IS NOT NULL AND packaging IS NOT NULL
),
in_range AS (SELECT * FROM parsed WHERE sodium BETWEEN 0 AND 1000)"""

_OUTLIER_ORDER = sql.first_row_order(
    [c for c in sql.PRODUCT_COLUMNS if c not in OUTLIER_KEYS] + ["sodium", "sugars", "fat", "proteins"]
)

REMOVE_OUTLIERS_SQL = f"""WITH {_OUTLIER_PARSED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_name, code ORDER BY {_OUTLIER_ORDER}) AS rn FROM in_range)
SELECT {sql.product_select()}, sodium, sugars, fat, proteins FROM ranked WHERE rn = 1"""

OUTLIER_STAGE_COUNTS_SQL = f"""WITH {_OUTLIER_PARSED}
SELECT CAST(1 AS INTEGER) AS step, 'raw' AS stage, count(*) AS row_count FROM food_products
UNION ALL SELECT 2, 'complete', count(*) FROM parsed
UNION ALL SELECT 3, 'in_range', count(*) FROM in_range
UNION ALL SELECT 4, 'deduplicated', count(*) FROM (SELECT DISTINCT product_name, code FROM in_range)"""

CATEGORY_OUTLIERS_SQL = f"""WITH measured AS ({" UNION ALL ".join(
    f"SELECT code, product_name, categories, '{m}' AS measure, {sql.decimal(m)} AS value FROM food_products WHERE categories IS NOT NULL"
    for m in MEASURES)}),
quartiles AS (
  SELECT categories, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM measured WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 50
),
limits AS (SELECT categories, measure, q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit FROM quartiles)
SELECT code, product_name, categories, measure, value, lower_limit, upper_limit
FROM measured JOIN limits USING (categories, measure) WHERE value < lower_limit OR value > upper_limit"""
