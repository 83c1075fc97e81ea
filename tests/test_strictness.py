"""Values that only look well-formed, text that files can't hold as it is, and category reports, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.functions.nutrition import parse_nutrients
from larder.functions.values import parse_decimal, parse_integer, parse_iso_timestamp
from larder.plans.catalog import read_products
from larder.plans.categories import grade_mix, nutrition_by_single_category, sodium_conflicts
from larder.plans.normalization import with_nutrients
from larder.plans.partitioning import open_partitioned, run_partitioning
from larder.sources.files import read_csv, write_csv


def values(spark, texts, *parsers):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [tuple(r)[1:] for r in rows.select("i", *[p("t").alias(f"c{k}") for k, p in enumerate(parsers)]).orderBy("i").collect()]


def test_line_ends_and_infinite_numbers_are_no_values(spark):
    texts = ["3\n", "1.5\r", "3\r\n", "2025-01-01T00:00:00Z\n", "1e400", "-1e999"]
    assert set(values(spark, texts, parse_decimal, parse_integer, parse_iso_timestamp)) == {(None, None, None)}


@pytest.mark.parametrize("text, sodium", [
    ('{"sodium":1}', 1.0), (' {"sodium":1, "x":{"y":[2]}}\n', 1.0), ('{"sodium":1}}', None), ('{"sodium":1} {"x":2}', None),
    ('{"sodium":1} junk }', None), ('{"sodium":1},{"sodium":2}', None), ('{"sodium":1e999}', None), ('{"sodium":1', None),
    ('[{"sodium":1}]', None), ("{}", None), (None, None), ('{"sodium":1},{"end":1}', None),
])
def test_nutrients_come_from_one_whole_object(spark, text, sodium):
    assert values(spark, [text], lambda c: parse_nutrients(c)["sodium"]) == [(sodium,)]


def test_filters_on_nutrients_parse_each_json_once(spark, tables, capsys):
    rows = with_nutrients(read_products(spark, tables("sf0.001"))).where("sodium between 0 and 1000")
    capsys.readouterr()
    rows.explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_csv_keeps_every_text(spark, out_dir):
    rng = random.Random(3)
    texts = [None, "", "\\N", "\\\\N", "\\e", "\\", "a\0b", "\0", "\\0", "\\b\0", '"', "a,b\n\r\n", " x ", "\ufeffx"]
    texts += ["".join(rng.choices('\\N0be\0 ",\n\ré文', k=rng.randrange(1, 9))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_csv(df, out_dir)
    back = {r["i"]: r["t"] for r in read_csv(spark, out_dir, df.schema).collect()}
    assert back == dict(enumerate(texts))


def test_one_csv_file_is_read_by_several_tasks(spark, out_dir):
    texts = ["a\nb", "\r", "  ", "", None, "c\r\n\\d", "\t"] * 3000
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    write_csv(df, out_dir, single_file=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = read_csv(spark, out_dir, df.schema)
        assert back.rdd.getNumPartitions() > 3
        assert Counter(r["t"] for r in back.collect()) == Counter(texts)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_partitions_with_long_labels(spark, out_dir):
    labels = ["文" * 99 + "字", "文" * 90 + "字" * 10, "short", ""]
    rows = [(str(i), f"name {i}", "brand", label or "!!!", None) for i, label in enumerate(labels)]
    raw = spark.createDataFrame(rows, "code string, product_name string, brands string, categories string, created_datetime timestamp")
    raw = raw.withColumn("created_datetime", F.lit("2020-05-05 00:00:00").cast("timestamp"))
    run_partitioning(spark, raw, out_dir)
    again = open_partitioned(spark, out_dir)
    assert {r["code"]: r["categories"] or "" for r in again.read(spark).collect()} == {str(i): label for i, label in enumerate(labels)}
    for i, label in enumerate(labels[:3]):
        assert [(r["code"], r["categories"]) for r in again.read_slice(spark, label, 2020).collect()] == [(str(i), label)]


def test_grade_mix_counts_every_grade_from_the_minimum_size(spark):
    rows = [("x", g) for g in [" B ", "b", None, "", "z", "a"]] + [("y", "a")] * 5
    got = {(r[0], r[1]): (r[2], r[3]) for r in grade_mix(
        spark.createDataFrame(rows, "categories string, nutriscore_grade string"), min_count=6).collect()}
    assert got == {("x", g): (n, n / 6) for g, n in zip(("a", "b", "c", "d", "e", "missing"), (1, 2, 0, 0, 0, 3))}


def test_sodium_conflicts_compare_grams_with_milligrams(spark):
    rows = [("x", "0.4", '{"sodium":400}'), ("x", "0.4", '{"sodium":405}'), ("x", "0.4", '{"sodium":405.002}'),
            ("x", None, '{"sodium":1}'), ("y", "1", '{"sodium":1000}'), (None, "1", '{"sodium":1}')]
    df = spark.createDataFrame(rows, "categories string, sodium_100g string, nutriments string")
    assert {tuple(r) for r in sodium_conflicts(df).collect()} == {("x", 3, 1), (None, 1, 1)}


def test_single_categories_count_a_product_once(spark):
    rows = [("Snacks, Biscuits,snacks ", 1.0), ("\u00a0snacks,,", None), ("fr:x", 3.0)]
    df = spark.createDataFrame(rows, "categories string, sodium_100g double").selectExpr(
        "*", "sodium_100g as sugars_100g", "sodium_100g as fat_100g", "sodium_100g as proteins_100g")
    got = {r["category"]: (r["product_count"], r["avg_sodium"]) for r in nutrition_by_single_category(df).collect()}
    assert got == {"snacks": (2, 1.0), "biscuits": (1, 1.0), "fr:x": (1, 3.0)}
