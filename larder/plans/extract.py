"""The extract job: active listings, one per barcode, as a JSON export.

Steps: dump the raw rows as JSON Lines, tidy the column names (failing on a
collision), keep rows with a name, a category and a brand, keep one row per
barcode, and only then drop survivors that are blank-named or discontinued.
The order is deliberate: a barcode whose survivor is discontinued vanishes
instead of falling back to another of its rows.

Plan shape: one scan and one shuffle on ``code``, partially aggregated per
map task, so the null barcode group or any other hot barcode stays cheap.
Stage counts come from the same per-barcode aggregate in a single action.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import column
from larder.functions.text import is_non_blank, is_present, lacks_text
from larder.operators.cleaning import active_products, all_present, dedupe, drop_incomplete
from larder.operators.columns import keep_columns, normalize_names
from larder.operators.reports import stage_table, take_rows
from larder.plans import sql_text as sql
from larder.plans.catalog import read_products
from larder.sources.files import job_output_dir, read_json, read_json_text, record_report, write_json

EXTRACT_KEY = "code"
EXTRACT_REQUIRED = ["product_name", "categories", "brands"]
EXTRACT_COLUMNS = ["code", "product_name", "brands", "categories", "countries"]
# What the extract reads of each listing: its output columns and the states.
EXTRACT_INPUT = [*EXTRACT_COLUMNS, "states"]
EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS])
RETIRED_STATE = "discontinued"
SAMPLE_ROWS = 150


def one_per_barcode(tidy: DataFrame) -> DataFrame:
    """Complete listings (name, category, brand present), one per exact barcode.

    All null barcodes form one group. The survivor is the first row under
    the other columns' values, so it does not depend on partitioning.
    """
    return dedupe(drop_incomplete(tidy, EXTRACT_REQUIRED), [EXTRACT_KEY])


def extract_rows(raw: DataFrame) -> DataFrame:
    """The five-column extract of active survivors, as a lazy plan.

    Only the five output columns and ``states`` are carried into the
    barcode shuffle: the survivor is chosen by name, brand, category,
    country and states, which fixes everything the extract outputs, so long
    free-text columns never cross the network.
    """
    narrow = keep_columns(normalize_names(raw), EXTRACT_INPUT)
    survivors = one_per_barcode(narrow)
    return keep_columns(active_products(survivors, retired=RETIRED_STATE), EXTRACT_COLUMNS)


def extract_stage_counts_of(raw: DataFrame) -> DataFrame:
    """``(step, stage, row_count)`` for raw, complete, deduplicated, active, exported.

    One scan and one shuffle: rows are grouped by barcode, counting all and
    complete rows and keeping the survivor the extract would keep; the
    per-barcode results are then summed.
    """
    tidy = keep_columns(normalize_names(raw), EXTRACT_INPUT)
    complete = all_present(EXTRACT_REQUIRED, tidy)
    others = [c for c in tidy.columns if c != EXTRACT_KEY]
    per_code = tidy.groupBy(column(EXTRACT_KEY)).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(complete).alias("n_complete"),
        F.min(F.when(complete, F.struct(*[column(c) for c in others]))).alias("kept"),
    )
    name, states = F.col("kept").getField("product_name"), F.col("kept").getField("states")
    active = is_present(name) & is_non_blank(name) & lacks_text(states, RETIRED_STATE)
    totals = per_code.agg(
        F.sum("n_raw").alias("raw"),
        F.sum("n_complete").alias("complete"),
        F.count_if(F.col("n_complete") > 0).alias("deduplicated"),
        F.count_if(F.coalesce(active, F.lit(False))).alias("active"),
    )
    totals = totals.withColumn("exported", F.col("active"))
    return stage_table(totals, [(s, s) for s in ("raw", "complete", "deduplicated", "active", "exported")])


@dataclass(frozen=True)
class ExtractRun:
    """What one run of the extract job produced."""

    path: str
    extract: DataFrame
    raw_json: DataFrame | None
    stage_counts: DataFrame


def run_extract(spark: SparkSession, raw: DataFrame, path: str, raw_dump: bool = True) -> ExtractRun:
    """Run the extract job, writing JSON Lines below the job folder ``path``.

    ``path/raw`` receives every raw row before cleaning when ``raw_dump``;
    ``path/extract`` receives the extract; ``path/stage_counts`` records the
    rows left at each stage.
    """
    raw_json = None
    if raw_dump:
        write_json(raw, f"{path}/raw")
        raw_json = read_json_text(spark, f"{path}/raw")
    rows = extract_rows(raw)
    write_json(rows, f"{path}/extract")
    written = read_json(spark, f"{path}/extract", EXTRACT_SCHEMA)
    counts = record_report(spark, extract_stage_counts_of(raw), f"{path}/stage_counts", [F.col("step")])
    return ExtractRun(path, written, raw_json, counts)


def catalog_extract(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the extract job on the product table; return the exported rows."""
    path = job_output_dir(spark, "catalog_extract", output_dir)
    return run_extract(spark, read_products(spark, tables_dir), path).extract


def extract_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the extract job."""
    return extract_stage_counts_of(read_products(spark, tables_dir))


def extract_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``n`` rows of the extract, for a quick look at the export."""
    return take_rows(extract_rows(read_products(spark, tables_dir)), n)


def raw_rows_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dump every raw row as JSON Lines; return the written object texts."""
    path = job_output_dir(spark, "raw_rows_json", output_dir)
    write_json(read_products(spark, tables_dir), path)
    return read_json_text(spark, path)


# DuckDB SQL over the product table stating what the extract reports return.
CATALOG_EXTRACT_SQL = f"""WITH {sql.extract_survivors_cte(columns=EXTRACT_INPUT)}
SELECT code, product_name, brands, categories, countries FROM survivors WHERE {sql.ACTIVE_CONDITION}"""

EXTRACT_STAGE_COUNTS_SQL = f"""WITH {sql.extract_survivors_cte(columns=EXTRACT_INPUT)},
active AS (SELECT count(*) AS n FROM survivors WHERE {sql.ACTIVE_CONDITION})
SELECT CAST(1 AS INTEGER) AS step, 'raw' AS stage, count(*) AS row_count FROM food_products
UNION ALL SELECT 2, 'complete', count(*) FROM complete_rows
UNION ALL SELECT 3, 'deduplicated', count(*) FROM survivors
UNION ALL SELECT 4, 'active', n FROM active
UNION ALL SELECT 5, 'exported', n FROM active"""
