"""Each job writes its main output and records its side reports beside it."""

from __future__ import annotations

import json
import os

from larder.functions import row_json
from larder.plans import analysis, cleaning, extract, normalization, outliers
from larder.plans.catalog import read_products


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_job_records_its_reports(spark, tables, out_dir):
    tables = tables("odd")
    run = cleaning.run_cleaning(spark, read_products(spark, tables), out_dir)
    assert as_set(run.stage_counts) == as_set(cleaning.clean_stage_counts(spark, tables))
    assert as_set(run.category_counts) == as_set(cleaning.clean_category_counts(spark, tables))
    assert sorted(os.listdir(out_dir)) == ["category_counts", "cleaned", "nutrition", "stage_counts"]
    assert as_set(run.cleaned) == as_set(run.handoff)
    assert len([f for f in os.listdir(f"{out_dir}/nutrition") if f.startswith("part-")]) == 1


def test_extract_job_records_its_reports(spark, tables, out_dir):
    tables = tables("odd")
    run = extract.run_extract(spark, read_products(spark, tables), out_dir)
    assert as_set(run.stage_counts) == as_set(extract.extract_stage_counts(spark, tables))
    counts = {r.stage: r.row_count for r in run.stage_counts.collect()}
    assert counts["exported"] == run.extract.count() == counts["active"]
    assert run.raw_json.count() == counts["raw"]


def test_normalization_job_records_its_reports(spark, tables, out_dir):
    tables = tables("odd")
    run = normalization.run_normalization(spark, read_products(spark, tables), out_dir)
    assert as_set(run.raw_category_counts) == as_set(normalization.raw_category_counts(spark, tables))
    assert as_set(run.clean_category_counts) == as_set(cleaning.clean_category_counts(spark, tables))
    assert run.normalized.count() == sum(r["count"] for r in run.clean_category_counts.collect())


def test_outlier_job_records_its_reports(spark, tables, out_dir):
    tables = tables("odd")
    run = outliers.run_outliers(spark, read_products(spark, tables), out_dir)
    counts = [r.row_count for r in run.stage_counts.orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True) and counts[-1] == run.rows.count()
    assert as_set(run.stage_counts) == as_set(outliers.outlier_stage_counts(spark, tables))


def test_row_json_omits_nulls(spark):
    df = spark.createDataFrame([("a", None, 1.5), (None, None, None)], "`x y` string, b string, c double")
    got = [json.loads(r.j) for r in df.select(row_json(df).alias("j")).collect()]
    assert got == [{"x y": "a", "c": 1.5}, {}]


def test_stacked_reports_are_not_sorted(spark, tables, out_dir):
    stacked = analysis.nutrition_reports(spark, tables("odd"), out_dir)
    assert "Sort [" not in stacked._jdf.queryExecution().optimizedPlan().toString()
