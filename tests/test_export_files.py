"""Reading export files from their paths, and the faults that parsing reports."""

from __future__ import annotations

import os

import pytest

from larder.plans.analysis import nutrition_reports_of, run_analysis
from larder.plans.export_files import clean_files
from larder.sources.export_lines import export_faults, parse_export, read_export_files
from test_sources import DECLARED, EXPORT_FILES, export_lines, expected_export_rows

# Made-up files beside those of the parser's tests: one repeats its header as a data line, one has a header only.
FILES = EXPORT_FILES | {"d.tsv": ["code\tproduct_name", "1\tx", "code\tproduct_name", "1\tx"], "e.tsv": ["code\tproduct_name"]}


@pytest.fixture()
def paths(out_dir):
    os.makedirs(out_dir, exist_ok=True)
    for name, lines in FILES.items():
        with open(f"{out_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{line}\n" for line in lines))
    return [f"{out_dir}/{name}" for name in FILES]


def rows_of(df) -> list:
    return sorted((tuple(r)[2:] for r in df.collect() if any(v is not None for v in r[2:])), key=repr)


@pytest.mark.parametrize("split", ["128m", "40b"])
def test_files_give_the_rows_of_their_lines(spark, paths, split):
    table = spark.createDataFrame(
        [(0, n, i, line) for n, lines in FILES.items() for i, line in enumerate(lines, 1)], "line_id long, file_name string, line_no long, line string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = rows_of(parse_export(read_export_files(spark, paths[::-1]), DECLARED).rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == rows_of(parse_export(table, DECLARED).rows) and len(got) == len(expected_export_rows()) + 2


def test_analysis_starts_from_the_saved_path(spark, paths, out_dir):
    types = spark.createDataFrame(
        [(n, t, False, i) for i, (n, t) in enumerate([("product_name", "string"), ("code", "string"), ("brands", "string"), ("categories", "string"),
                                                      *[(f"{m}_100g", "double") for m in ("sodium", "sugars", "fat", "proteins")]])],
        "column_name string, data_type string, required boolean, position int")
    with open(f"{out_dir}/f.tsv", "w") as f:
        f.write("categories\tproduct_name\tsodium.100g\tsugars_100g\tfat_100g\tproteins_100g\n" + "".join(f"Tea\tTea {i % 70}\t{i % 70}\t1\t1\t1\n" for i in range(90)))
    run = clean_files(spark, [f"{out_dir}/f.tsv", *paths], types, f"{out_dir}/clean")
    reports = run_analysis(spark, run.saved, f"{out_dir}/reports")
    assert [tuple(r) for r in reports.category_stats.collect()] == [("Tea", 34.5, 1.0, 1.0, 1.0, 70)]
    assert {r["row_count"] for r in run.stage_counts.where("stage = 'complete'").collect()} == {90}
    assert reports.most_caloric.collect() == nutrition_reports_of(run.cleaned).most_caloric.collect()
    assert sorted(os.listdir(f"{out_dir}/reports")) == ["brands", "category_stats", "most_caloric"]


def test_every_kind_of_fault(spark, export_lines):
    found = sorted(map(tuple, export_faults(export_lines, DECLARED, broadcast_max_files=1).collect()), key=repr)
    assert found == sorted([
        ("a.tsv", 5, "missing_fields", None, None), ("a.tsv", 6, "missing_fields", None, None), ("a.tsv", 7, "extra_fields", None, None),
        ("a.tsv", 8, "extra_fields", None, None), ("a.tsv", 10, "missing_fields", None, None),
        ("a.tsv", 11, "missing_fields", None, None), ("a.tsv", 12, "missing_fields", None, None),
        *[("a.tsv", n, "bad_value", c, v) for n in (7, 8) for c, v in (("sodium_100g", "1,5"), ("nutriscore_score", "n/a"))],
        ("c.tsv", 1, "header_collision", None, None)], key=repr)
