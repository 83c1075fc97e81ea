"""Deliveries taken in piece by piece, in any order, and products with several barcodes. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from larder.plans.deliveries import RAW_LINE, current_records, link_same_products, record_versions, take_in
from larder.sources.export_lines import DeclaredColumn

DECLARED = [DeclaredColumn("code", "string", True, 1), DeclaredColumn("product_name", "string", True, 2),
            DeclaredColumn("brands", "string", True, 3), DeclaredColumn("nutriscore_score", "int", False, 4)]
FILES = {
    ("a", "2024-01-01"): ["\ufeff code \tproduct name\tnutriscore.score\r", "1\tTea\t5\r", "2\tJam\tnone\r", "\tno code\t1\r", "3\tshort\r", "\r"],
    ("b", "2024-02-01"): ["brands\tcode", "Acme\t1", "Best\t1", "\t2"],
    ("c", "2024-02-01"): ["code\tproduct_name\tnutriscore_score\textra", "1\tTea\t5\tx\ty", "2\t\t7\tx"],
    ("d", "2024-03-01"): ["code\tproduct name\tproduct.name", "1\tlost\tlost"],
    ("e", "2024-03-01"): ["product_name\tbrands", "lost\tlost"],
    ("f", "2024-04-01"): ["code\tproduct_name", "2\tJam"],
    ("g", "2024-05-01"): ["code\tnutriscore_score", "1\t5"],
}
LINES = [(name, at, n, line) for (name, at), lines in FILES.items() for n, line in enumerate(lines, 1)]
RECORDS = {("1", "Tea", "Best", 5, "2024-05-01"), ("2", "Jam", None, 7, "2024-04-01")}
VERSIONS = {("1", "2024-01-01", "2024-02-01", "Tea", None, 5), ("1", "2024-02-01", None, "Tea", "Best", 5),
            ("2", "2024-01-01", "2024-02-01", "Jam", None, None), ("2", "2024-02-01", "2024-04-01", None, None, 7),
            ("2", "2024-04-01", None, "Jam", None, 7)}
SET_ASIDE = {("a", 4, "no_code"), ("a", 5, "missing_fields"), ("d", 2, "header_collision"), ("e", 2, "no_code_column")}


def arrive(spark, lines: list[tuple], folder: str) -> None:
    rows = spark.createDataFrame(lines, "file_name string, at string, line_no bigint, line string")
    rows.selectExpr("file_name", "cast(at as timestamp) delivered_at", "line_no", "line").coalesce(1).write.mode("append").parquet(folder)


def day(column: str) -> str:
    return f"date_format({column}, 'yyyy-MM-dd') {column}"


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_lines_in_any_order_give_the_same_records(spark, out_dir, seed):
    lines = LINES[::-1]
    if seed is not None:
        random.Random(seed).shuffle(lines)
    parts = [lines[:9], lines[9:10], lines[10:]] if seed is not None else [lines]
    arriving, path = f"{out_dir}/arriving", f"{out_dir}/log"
    for part in parts:
        arrive(spark, part, arriving)
        # Each call is a restart that must go on where the last one ended.
        log = take_in(spark, spark.readStream.schema(RAW_LINE).option("maxFilesPerTrigger", 1).parquet(arriving), DECLARED, path)
    log = take_in(spark, spark.readStream.schema(RAW_LINE).parquet(arriving), DECLARED, path)
    assert log.lines("accepted").count() == 9
    columns = ["product_name", "brands", "nutriscore_score"]
    assert {tuple(r) for r in current_records(log).selectExpr("code", *columns, day("updated_at")).collect()} == RECORDS
    assert {tuple(r) for r in record_versions(log).selectExpr("code", day("valid_from"), day("valid_to"), *columns).collect()} == VERSIONS
    assert sorted(tuple(r)[:3] for r in log.set_aside().collect()) == sorted(SET_ASIDE)


def test_lines_wait_for_their_header(spark, out_dir):
    header, *data = [line for line in LINES if line[0] == "f"]
    arriving, path = f"{out_dir}/arriving", f"{out_dir}/log"
    arrive(spark, data, arriving)
    stream = spark.readStream.schema(RAW_LINE).parquet(arriving)
    log = take_in(spark, stream, DECLARED, path)
    assert current_records(log).count() == 0 and log.lines("waiting").count() == 1
    arrive(spark, [header], arriving)
    assert [r["product_name"] for r in current_records(take_in(spark, stream, DECLARED, path)).collect()] == ["Jam"]


def test_barcodes_are_linked_through_others(spark):
    rows = [("9", "Tea", "A", "x"), ("5", "Tea", "A", "x"), ("5", "Mint tea", "A", "x"), ("30", "Mint tea", "A", "x"), ("7", "Tea", "B", "x"),
            ("8", " ", "A", "x"), ("6", " ", "A", "x"), ("4", None, "A", "x"), (None, "Tea", "A", "x"), ("9", "Tea", "A", "x")]
    got = link_same_products(spark.createDataFrame(rows, "code string, product_name string, brands string, categories string"))
    assert {tuple(r) for r in got.collect()} == {("9", "30", 3), ("5", "30", 3), ("30", "30", 3), ("7", "7", 1), ("8", "8", 1), ("6", "6", 1), ("4", "4", 1)}
    assert got.where("code = '0'").count() == 0 and link_same_products(got.selectExpr("code", "code product_name", "code brands", "code categories").limit(0)).count() == 0
