"""Results do not depend on shuffle partitioning, adaptive execution or time zone."""

from __future__ import annotations

import pytest

from larder.plans import analysis, cleaning, export_files, extract, partitioning
from oracle import assert_same_rows

REPORTS = [
    (cleaning.clean_nutrition, cleaning.CLEANED_ROWS_SQL),
    (extract.catalog_extract, extract.CATALOG_EXTRACT_SQL),
    (partitioning.catalog_partition_counts, partitioning.CATALOG_PARTITION_COUNTS_SQL),
    (export_files.parse_export_lines, export_files.PARSE_EXPORT_LINES_SQL),
    (analysis.most_caloric_per_category, analysis.MOST_CALORIC_PER_CATEGORY_SQL),
    (analysis.brand_trend_by_year, analysis.BRAND_TREND_BY_YEAR_SQL),
]

SETTINGS = {
    "spark.sql.shuffle.partitions": "37",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture()
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_same_rows_under_other_settings(spark, tables, other_settings, report, sql):
    folder = tables("sf0.001")
    assert_same_rows(report(spark, folder), folder, sql)
