"""Operators and jobs on small hand-built tables with awkward rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import (category_stats, dedupe, derive, drop_columns, drop_incomplete, flatten_struct,
                              high_sodium, keep_columns, low_score, normalize_names, profile_columns,
                              rename_columns, require_columns, sort_by, take_rows, top_k, top_per_group,
                              value_counts, within_range)
from larder.plans.analysis import most_caloric
from larder.plans.extract import extract_rows, extract_stage_counts_of
from larder.plans.partitioning import partitioned_rows

CATALOGUE_SCHEMA = "row_id string, code string, product_name string, categories string, brands string, " \
                   "states string, countries string"

# Eleven listings covering every extract rule; only rows 1, 2, 6 and 11 survive.
# Row 4 is the first of barcode 010 by name, brand, category, country and
# states, so it survives deduplication and then the barcode drops out.
CATALOGUE = [
    ("01", "007", "Tea", "Drinks", "A", "en:complete", "FR"),
    ("02", "7", "Tea", "Drinks", "A", "en:complete", "FR"),
    ("03", "007", "Tea XL", "Drinks", "A", "en:complete", "FR"),
    ("04", "010", "Jam", "Spreads", "B", "en:discontinued", "BE"),
    ("05", "010", "Jam", "Spreads", "B", "en:complete", "FR"),
    ("06", None, "Oil", "Fats", "C", "en:complete", None),
    ("07", None, "Salt", "Spices", "C", "en:complete", "FR"),
    ("08", "011", "   ", "Drinks", "A", "en:complete", "FR"),
    ("09", "012", "Rice", "Grains", None, "en:complete", "FR"),
    ("10", "013", "Bread", "Grains", "D", None, "FR"),
    ("11", "014", "Milk", "Dairy", "D", "en:Discontinued", "FR"),
]


@pytest.fixture()
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, CATALOGUE_SCHEMA)


def test_extract_dedups_before_the_active_filter(catalogue):
    rows = extract_rows(catalogue).collect()
    assert sorted(((r.code, r.product_name) for r in rows), key=str) == sorted(
        [("007", "Tea"), ("7", "Tea"), (None, "Oil"), ("014", "Milk")], key=str)
    assert rows[0].__fields__ == ["code", "product_name", "brands", "categories", "countries"]


def test_extract_survivor_is_the_first_by_output_columns(catalogue):
    from larder.operators.columns import keep_columns
    from larder.plans.extract import EXTRACT_INPUT, one_per_barcode
    survivors = {r.code: r for r in one_per_barcode(keep_columns(catalogue, EXTRACT_INPUT)).collect()}
    assert survivors["010"].states == "en:discontinued"
    assert survivors["007"].product_name == "Tea" and survivors[None].product_name == "Oil"


def test_extract_stage_counts(catalogue):
    got = [(r.step, r.stage, r.row_count) for r in extract_stage_counts_of(catalogue).orderBy("step").collect()]
    assert got == [(1, "raw", 11), (2, "complete", 10), (3, "deduplicated", 7), (4, "active", 4),
                   (5, "exported", 4)]


def test_extract_survivors_do_not_depend_on_partitioning(catalogue):
    base = sorted(map(tuple, extract_rows(catalogue).collect()), key=str)
    for n in (1, 3, 7):
        shuffled = catalogue.repartition(n, "row_id")
        assert sorted(map(tuple, extract_rows(shuffled).collect()), key=str) == base


def test_tidy_names_fail_on_collision(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a b` int, `a.b` int, c int")
    with pytest.raises(ValueError, match="'a b' and 'a.b'"):
        normalize_names(df)
    tidy = normalize_names(spark.createDataFrame([(1, 2, 3)], "` code ` int, `product name` int, `x.y` int"))
    assert tidy.columns == ["code", "product_name", "x_y"]


def test_require_columns_names_every_missing_one(spark):
    df = spark.createDataFrame([(1,)], "code int")
    with pytest.raises(ValueError, match="product_name, categories, brands"):
        require_columns(df, ["code", "product_name", "categories", "brands"])
    with pytest.raises(ValueError, match="brands"):
        partitioned_rows(spark.createDataFrame([("1", "n", "c")], "code string, product_name string, categories string"))


def test_keep_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert keep_columns(df, ["c", "x", "a"], skip_missing=True).columns == ["c", "a"]
    with pytest.raises(ValueError, match="x"):
        keep_columns(df, ["c", "x"])


def test_drop_incomplete_keeps_blank_and_drops_nan(spark):
    df = spark.createDataFrame([("", 1.0), ("  ", 2.0), (None, 3.0), ("x", float("nan")), ("y", None)],
                               "name string, v double")
    assert sorted(r.name for r in drop_incomplete(df, ["name", "v"]).collect()) == ["", "  "]


def test_dedupe_matches_a_plain_python_choice(spark):
    rows = [("a", 1, "x"), ("a", 0, "y"), ("a", None, "z"), (None, 5, "p"), (None, 2, "q"), ("b", 3, None),
            ("b", 3, "r"), ("A", 9, "s"), ("a ", 4, "t"), ("a", 0, "y")]
    df = spark.createDataFrame(rows, "k string, n int, t string")
    got = sorted(map(tuple, dedupe(df, ["k"]).collect()), key=str)

    def order(row):  # nulls first, then by value, column by column
        return tuple((v is not None, v if v is not None else 0) for v in row[1:])

    best = {}
    for r in rows:
        if r[0] not in best or order(r) < order(best[r[0]]):
            best[r[0]] = r
    assert got == sorted(best.values(), key=str)
    assert sorted(map(tuple, dedupe(dedupe(df, ["k"]), ["k"]).collect()), key=str) == got


def test_thresholds(spark):
    scores = spark.createDataFrame([(3,), (-15,), (4,), (None,)], "nutriscore_score int")
    assert sorted(r[0] for r in low_score(scores).collect()) == [-15, 3]
    sodium = spark.createDataFrame([(1.0625,), (1.0,), (None,)], "sodium_100g double")
    assert [r[0] for r in high_sodium(sodium).collect()] == [1.0625]
    ranged = spark.createDataFrame([(0.0,), (1000.0,), (-0.5,), (1000.5,), (None,), (float("nan"),)], "s double")
    assert sorted(r[0] for r in within_range(ranged, "s", 0, 1000).collect()) == [0.0, 1000.0]


def test_category_stats_minimum_is_inclusive(spark):
    rows = [("big", 1.0)] * 50 + [("small", 2.0)] * 49
    df = spark.createDataFrame(rows, "categories string, sodium_100g double") \
        .withColumn("sugars_100g", F.lit(None).cast("double")) \
        .withColumn("fat_100g", F.lit(1.0)).withColumn("proteins_100g", F.lit(2.0))
    got = category_stats(df, min_count=50).collect()
    assert [(r.categories, r.product_count, r.avg_sugars) for r in got] == [("big", 50, None)]


def test_most_caloric_and_means_on_ties_and_nulls(spark):
    df = spark.createDataFrame([
        ("Bar", "Snacks", 10.0, 5.0, 2.0, 1.0), ("Anise", "Snacks", 15.0, 0.0, 2.0, 1.0),
        ("Chip", "Snacks", None, 5.0, 30.0, 1.0), ("Water", "Drinks", None, 0.0, 0.0, 0.0),
    ], "product_name string, categories string, sugars_100g double, proteins_100g double, fat_100g double, "
       "sodium_100g double")
    top = most_caloric(df).collect()
    assert len(top) == 1 and top[0].categories == "Snacks" and top[0].calories == 78.0
    assert top[0].product_name in ("Bar", "Anise")
    stats = {r.categories: r for r in category_stats(df).collect()}
    assert stats["Snacks"].avg_sugars == 12.5 and stats["Snacks"].product_count == 3
    assert stats["Drinks"].avg_sugars is None


def test_value_counts_and_top_k(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,), ("",)], "c string")
    counts = value_counts(df, "c").collect()
    assert [(r.c, r["count"]) for r in counts][0] == (None, 3)
    assert sum(r["count"] for r in counts) == 7
    assert [r.c for r in top_k(value_counts(df, "c"), [F.col("count").desc()], 2).collect()] == [None, "a"]


def test_profile_columns(spark):
    df = spark.createDataFrame([("", None, 1), ("x", None, None)], "a string, `b.c` double, d int")
    got = [tuple(r) for r in profile_columns(df).collect()]
    assert got == [(1, "a", "string", 2), (2, "b.c", "double", 0), (3, "d", "int", 1)]


def test_column_steps(spark):
    df = spark.createDataFrame([(1, "x")], "sodium_100g int, nutriments string")
    assert derive(df, "y", F.lit(2), requires=["absent"]).columns == df.columns
    assert derive(df, "y", F.lit(2), requires=["nutriments"]).columns == [*df.columns, "y"]
    assert rename_columns(df, {"sodium_100g": "sodium_g_per_100g", "absent": "z"}).columns == \
        ["sodium_g_per_100g", "nutriments"]
    assert drop_columns(df, ["nutriments", "categories_tags"]).columns == ["sodium_100g"]
    nested = df.select("*", F.struct(F.lit(1.0).alias("a"), F.lit(None).cast("double").alias("b")).alias("s"))
    assert flatten_struct(nested, "s").columns == ["sodium_100g", "nutriments", "a", "b"]


def test_sorting_and_caps(spark):
    df = spark.createDataFrame([(i % 4, float(i)) for i in range(20)], "g int, v double")
    assert [r.v for r in sort_by(df, [F.col("v").desc()]).limit(3).collect()] == [19.0, 18.0, 17.0]
    assert take_rows(df, None).count() == 20 and take_rows(df, 5).count() == 5
    assert [r.v for r in take_rows(df, 2, [F.col("v").asc()]).collect()] == [0.0, 1.0]
    top2 = top_per_group(df, by="g", order_by="v", keep=[], n=2).collect()
    assert sorted((r.g, r.v) for r in top2) == sorted([(0, 16.0), (0, 12.0), (1, 17.0), (1, 13.0), (2, 18.0),
                                                        (2, 14.0), (3, 19.0), (3, 15.0)])
