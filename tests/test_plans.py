"""The physical plans have the shape the library is designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from larder.plans import analysis, cleaning, export_files, extract, normalization, outliers, partitioning, profiling
from larder.plans.catalog import read_products
from larder.sources.export_lines import parse_export, read_column_types

REPORTS = [
    cleaning.clean_stage_counts, cleaning.clean_category_counts, cleaning.top_clean_categories,
    cleaning.low_score_products, cleaning.high_sodium_products, normalization.raw_category_counts,
    normalization.top_raw_categories, normalization.parsed_nutrients, profiling.profile_columns,
    extract.extract_stage_counts, extract.extract_sample, partitioning.sanitized_category_labels,
    outliers.outlier_stage_counts, export_files.parse_export_lines, export_files.export_header_names,
    export_files.missing_required_columns, analysis.most_caloric_per_category, analysis.brand_product_counts,
    analysis.category_nutrient_stats, analysis.category_nutrient_means, analysis.top_brands,
    analysis.top_sodium_categories, analysis.product_calories,
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def smallest(tables):
    return tables("sf0.001")


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_in_the_plan(spark, smallest, report):
    text = plan(report(spark, smallest))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_cleaning_filters_reach_the_scan_and_dedup_is_partial(spark, smallest):
    text = plan(cleaning.low_score_products(spark, smallest))
    assert "PushedFilters: [IsNotNull(product_name), IsNotNull(categories)" in text
    assert "ingredients_text" not in text and "nutriments" not in text
    assert text.index("partial_min") > text.index("Exchange hashpartitioning(product_name")


def test_extract_shuffles_only_what_it_outputs(spark, smallest):
    text = plan(extract.extract_sample(spark, smallest))
    assert "ingredients_text" not in text and "quantity" not in text
    assert "partial_min" in text


def test_top_reports_are_bounded(spark, smallest):
    for report in (analysis.top_brands, analysis.top_sodium_categories, cleaning.top_clean_categories,
                   normalization.top_raw_categories):
        assert "TakeOrderedAndProject(limit=10" in plan(report(spark, smallest))


def test_most_caloric_is_an_aggregate_not_a_window(spark, smallest):
    text = plan(analysis.most_caloric_per_category(spark, smallest))
    assert "partial_max(struct(calories" in text and "Window" not in text


def test_stage_counts_scan_once(spark, smallest):
    for report in (cleaning.clean_stage_counts, extract.extract_stage_counts, outliers.outlier_stage_counts):
        assert plan(report(spark, smallest)).count("FileScan") == 1


def test_partition_slice_reads_one_folder(spark, smallest, out_dir):
    run = partitioning.run_partitioning(spark, read_products(spark, smallest), out_dir)
    files = run.read_slice(spark, "Snacks Sweet snacks Biscuits", 2020).inputFiles()
    assert files and all("/categories=Snacks%20Sweet%20snacks%20Biscuits/year=2020/" in f for f in files)


def test_export_header_broadcast_is_checked(spark, smallest):
    lines = spark.read.parquet(f"{smallest}/export_lines.parquet")
    declared = read_column_types(spark.read.parquet(f"{smallest}/column_types.parquet"))
    assert "BroadcastHashJoin" in plan(parse_export(lines, declared).rows)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(parse_export(lines, declared, broadcast_max_files=0).rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text


def test_normalization_shuffles_parsed_values_not_json(spark, smallest):
    from larder.plans.normalization import normalized_rows
    rows, _ = normalized_rows(read_products(spark, smallest))
    text = plan(rows)
    partial = next(line for line in text.splitlines() if "partial_min(struct(" in line)
    assert "nutriments" not in partial and "sodium" in partial


def test_top_n_per_group_limits_before_the_shuffle(spark):
    from larder.operators import top_per_group
    df = spark.range(1000).selectExpr("id % 7 AS g", "CAST(id AS DOUBLE) AS v", "CAST(id AS STRING) AS name")
    text = plan(top_per_group(df, by="g", order_by="v", keep=["name"], n=3))
    partial = text.index("WindowGroupLimit [g")
    assert "Partial" in text[partial:] and text.index("Exchange hashpartitioning(g") < text.rindex("Partial")
