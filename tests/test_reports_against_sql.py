"""Every report with a SQL statement of its result matches DuckDB on real tables.

The tables are the full product export at scale 0.01 and the 'odd' copy with
nulls, repeated rows and repeated keys. Reports with an order are also
checked for that order.
"""

from __future__ import annotations

import pytest

from larder.plans import (analysis, cleaning, deliveries, export_files, extract, normalization, outliers, partitioning, products,
                          profiling, variants)
from oracle import assert_same_rows, assert_sorted_desc

# name, report function, SQL, column the rows must be sorted on (descending)
REPORTS = [
    ("clean_nutrition", cleaning.clean_nutrition, cleaning.CLEANED_ROWS_SQL, None),
    ("clean_stage_counts", cleaning.clean_stage_counts, cleaning.CLEANING_STAGE_COUNTS_SQL, None),
    ("clean_category_counts", cleaning.clean_category_counts, cleaning.CLEAN_CATEGORY_COUNTS_SQL, 1),
    ("clean_csv_handoff", cleaning.clean_csv_handoff, cleaning.CLEANED_ROWS_SQL, None),
    ("top_clean_categories", cleaning.top_clean_categories, cleaning.TOP_CLEAN_CATEGORIES_SQL, 1),
    ("low_score_products", cleaning.low_score_products, cleaning.LOW_SCORE_PRODUCTS_SQL, None),
    ("high_sodium_products", cleaning.high_sodium_products, cleaning.HIGH_SODIUM_PRODUCTS_SQL, None),
    ("raw_category_counts", normalization.raw_category_counts, normalization.RAW_CATEGORY_COUNTS_SQL, 1),
    ("top_raw_categories", normalization.top_raw_categories, normalization.TOP_RAW_CATEGORIES_SQL, 1),
    ("profile_columns", profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL, None),
    ("catalog_extract", extract.catalog_extract, extract.CATALOG_EXTRACT_SQL, None),
    ("extract_stage_counts", extract.extract_stage_counts, extract.EXTRACT_STAGE_COUNTS_SQL, None),
    ("partitioned_catalog", partitioning.partitioned_catalog, partitioning.PARTITIONED_CATALOG_SQL, None),
    ("catalog_partition_counts", partitioning.catalog_partition_counts,
     partitioning.CATALOG_PARTITION_COUNTS_SQL, None),
    ("catalog_partition_slice", partitioning.catalog_partition_slice,
     partitioning.CATALOG_PARTITION_SLICE_SQL, None),
    ("sanitized_category_labels", partitioning.sanitized_category_labels,
     partitioning.SANITIZED_CATEGORY_LABELS_SQL, None),
    ("normalize_nutrients", normalization.normalize_nutrients, normalization.NORMALIZE_NUTRIENTS_SQL, None),
    ("parsed_nutrients", normalization.parsed_nutrients, normalization.PARSED_NUTRIENTS_SQL, None),
    ("remove_outliers", outliers.remove_outliers, outliers.REMOVE_OUTLIERS_SQL, None),
    ("outlier_stage_counts", outliers.outlier_stage_counts, outliers.OUTLIER_STAGE_COUNTS_SQL, None),
    ("parse_export_lines", export_files.parse_export_lines, export_files.PARSE_EXPORT_LINES_SQL, None),
    ("export_header_names", export_files.export_header_names, export_files.EXPORT_HEADER_NAMES_SQL, None),
    ("missing_required_columns", export_files.missing_required_columns,
     export_files.MISSING_REQUIRED_COLUMNS_SQL, None),
    ("clean_nutrition_from_lines", export_files.clean_nutrition_from_lines,
     export_files.CLEAN_NUTRITION_FROM_LINES_SQL, None),
    ("catalog_extract_from_lines", export_files.catalog_extract_from_lines,
     export_files.CATALOG_EXTRACT_FROM_LINES_SQL, None),
    ("export_faults", export_files.export_faults_report, export_files.EXPORT_FAULTS_SQL, None),
    ("apply_deliveries", deliveries.apply_deliveries, deliveries.CURRENT_RECORDS_SQL, None),
    ("product_history", deliveries.product_history, deliveries.RECORD_VERSIONS_SQL, None),
    ("same_products", deliveries.same_products, deliveries.SAME_PRODUCTS_SQL, None),
    ("merged_products", products.merged_products, products.MERGED_PRODUCTS_SQL, None),
    ("category_outliers", outliers.category_outliers, outliers.CATEGORY_OUTLIERS_SQL, None),
    ("nutrition_reports", analysis.nutrition_reports, analysis.NUTRITION_REPORTS_SQL, None),
    ("most_caloric_per_category", analysis.most_caloric_per_category,
     analysis.MOST_CALORIC_PER_CATEGORY_SQL, None),
    ("brand_product_counts", analysis.brand_product_counts, analysis.BRAND_PRODUCT_COUNTS_SQL, 1),
    ("category_nutrient_stats", analysis.category_nutrient_stats, analysis.CATEGORY_NUTRIENT_STATS_SQL, 1),
    ("category_nutrient_means", analysis.category_nutrient_means, analysis.CATEGORY_NUTRIENT_MEANS_SQL, 1),
    ("top_brands", analysis.top_brands, analysis.TOP_BRANDS_SQL, 1),
    ("top_sodium_categories", analysis.top_sodium_categories, analysis.TOP_SODIUM_CATEGORIES_SQL, 1),
    ("product_calories", analysis.product_calories, analysis.PRODUCT_CALORIES_SQL, None),
    ("brand_trend_by_year", analysis.brand_trend_by_year, analysis.BRAND_TREND_BY_YEAR_SQL, None),
    ("barcode_variants", variants.barcode_variants, variants.BARCODE_VARIANTS_SQL, None),
    ("category_variants", variants.category_variants, variants.CATEGORY_VARIANTS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,report,sql,sorted_on", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, tables, scale, name, report, sql, sorted_on):
    folder = tables(scale)
    got = assert_same_rows(report(spark, folder), folder, sql)
    if sorted_on is not None:
        assert_sorted_desc([r[sorted_on] for r in got])
