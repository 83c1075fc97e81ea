"""Column functions: typing text, nutrient JSON, labels, names, calories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions import (calories, creation_year, parse_decimal, parse_integer, parse_iso_timestamp,
                              parse_nutrients, sanitize_label, tidy_name)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_decimal(spark):
    cases = {
        "1.5": 1.5, " 1.5": 1.5, "1.5 ": 1.5, "1.5e-02": 0.015, "1.847e+01": 18.47, "-2": -2.0, "+3": 3.0,
        ".5": 0.5, "7.": 7.0, "NaN": None, "Infinity": None, "n/a": None, "unknown": None, "-": None,
        "": None, "1,5": None, "1d": None, "0x10": None, None: None,
    }
    got = dict(one_column(spark, list(cases)).select("v", parse_decimal("v").alias("d")).collect())
    assert got == cases


def test_parse_integer(spark):
    cases = {"3": 3, "-15": -15, " 40": 40, "+2": 2, "3.0": None, "n/a": None, "": None, "99999999999": None,
             None: None}
    got = dict(one_column(spark, list(cases)).select("v", parse_integer("v").alias("i")).collect())
    assert got == cases


def test_parse_iso_timestamp(spark):
    cases = {
        "2025-06-04T08:04:27Z": dt.datetime(2025, 6, 4, 8, 4, 27),
        "2025-06-04T10:04:27+02:00": dt.datetime(2025, 6, 4, 8, 4, 27),
        "2025-06-04T08:04:27.250Z": dt.datetime(2025, 6, 4, 8, 4, 27, 250000),
        "2025-06-04T08:04Z": dt.datetime(2025, 6, 4, 8, 4),
        "2025-06-04T08:04:27-05:30": dt.datetime(2025, 6, 4, 13, 34, 27),
        "2025-02-30T08:04:27Z": None,
        "2025-06-04T08:04:27": None,
        "1374339406": None,
        "": None,
        "yesterday": None,
    }
    got = dict(one_column(spark, list(cases)).select("v", parse_iso_timestamp("v").alias("t")).collect())
    assert got == cases


@pytest.mark.parametrize("text,sodium,sugars", [
    ('{"sodium":1,"sugars":2}', 1.0, 2.0),
    ('{"sodium":1}', 1.0, None),
    ('{"sodium":"1.5","sugars":2}', None, 2.0),
    ('{"Sodium":1}', None, None),
    ('{bad', None, None),
    (None, None, None),
    ("{'sodium':1}", None, None),
    ('{"sodium":1,"sugars":2', None, None),
    ("[]", None, None),
    ("null", None, None),
    ("", None, None),
    ('{"sodium":null,"sugars":0}', None, 0.0),
    ('{"sodium": -5, "other": {"x": 1}}', -5.0, None),
    ('{"sodium":NaN}', None, None),
])
def test_parse_nutrients(spark, text, sodium, sugars):
    row = one_column(spark, [text]).select(parse_nutrients("v").alias("p")).first()
    assert (row.p.sodium, row.p.sugars) == (sodium, sugars)


@pytest.mark.parametrize("text,label", [
    ("Snacks, Sucrés", "Snacks Sucrés"),
    ("fr:Pâtes/LARGE", "frPâtesLARGE"),
    ("a_b-c d", "a_b-c d"),
    ("!!!", ""),
    ("", "Unknown"),
    (None, "Unknown"),
    ("   ", "   "),
    ("Tea\u00a0time", "Teatime"),
    ("e\u0301clair", "eclair"),
    ("Snacks 🍪", "Snacks "),
    ("Кофе 2", "Кофе 2"),
    ("é" * 120, "é" * 100),
    ("漢" * 150, "漢" * 100),
])
def test_sanitize_label(spark, text, label):
    got = one_column(spark, [text]).select(sanitize_label("v").alias("l")).first().l
    assert got == label


@pytest.mark.parametrize("name,tidy", [
    (" code ", "code"), ("product name", "product_name"), ("nutriscore.grade", "nutriscore_grade"),
    ("energy-kcal_100g", "energy-kcal_100g"), ("Brands", "Brands"),
])
def test_tidy_name(name, tidy):
    assert tidy_name(name) == tidy


def test_calories(spark):
    df = spark.createDataFrame([(10.0, 5.0, 2.0), (15.0, 0.0, 2.0), (None, 5.0, 30.0), (-1.0, 0.0, 0.0)],
                               "s double, p double, f double")
    got = [r.c for r in df.select(calories("s", "p", "f").alias("c")).collect()]
    assert got == [78.0, 78.0, None, -4.0]


def test_creation_year_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2020-12-31T23:30:00Z",), ("2021-01-01T00:30:00+02:00",)], "t string")
    ts = df.select(F.col("t").cast("timestamp").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.y for r in ts.select(creation_year("t").alias("y")).collect()] == [2020, 2020]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
