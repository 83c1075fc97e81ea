"""Merging a delivery into a saved catalogue, quantiles of groups, and outliers by category."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from larder.operators import quantiles
from larder.operators.quantiles import group_quantiles
from larder.plans.partitioning import newest_per_barcode, open_partitioned, run_partitioning, update_partitioned

SCHEMA = "code string, product_name string, brands string, categories string, created_datetime timestamp"


def listings(spark, rows: list[tuple]):
    """Made-up listings of code, name, category and creation time."""
    return spark.createDataFrame([(c, n, "b", k, t) for c, n, k, t in rows], "code string, name string, brands string, k string, t string").selectExpr(
        "code", "name as product_name", "brands", "k as categories", "cast(t as timestamp) as created_datetime")


def files_of(path: str) -> dict:
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_update_rewrites_only_folders_that_change(spark, out_dir):
    long = "x" * 60 + "é" * 95
    base = [("1", "old", "Tea", "2020-05-01"), ("2", "stays", "Tea", "2020-05-01"), ("3", "moves", "Jam", "2021-05-01"), ("4", "alone", "Ice", "2021-05-01"),
            ("5", "marks", "!!!", None), (None, "no code", "Tea", None), ("6", "long", long, "2020-05-01"), ("1", "older", "Tea", "2019-05-01")]
    path = run_partitioning(spark, listings(spark, base), f"{out_dir}/catalogue", newest_per_barcode).path
    before = files_of(path)
    delivery = [("1", "new", "Tea", "2020-06-01"), ("3", "moved", "Tea", "2025-05-01"), ("7", "added", "!!!", None), (None, "still no code", "Tea", "2025-05-01"),
                ("3", "between", "Jam", "2025-01-01"), ("6", "longer", long, "2020-07-01"), ("8", None, "Tea", "2025-05-01")]
    run = update_partitioned(spark, path, listings(spark, delivery), f"{out_dir}/staging")
    got = {r["code"]: (r["product_name"], r["categories"], r["year"]) for r in run.rows.collect()}
    assert got == {"1": ("new", "Tea", 2020), "2": ("stays", "Tea", 2020), "3": ("moved", "Tea", 2025), "4": ("alone", "Ice", 2021), "5": ("marks", None, None),
                   "7": ("added", None, None), None: ("still no code", "Tea", 2025), "6": ("longer", long[:100], 2020)}
    assert run.rows.count() == 8 and run.read_slice(spark, "Jam", 2021).count() == 0 and run.read_slice(spark, "Tea", 2020).count() == 2
    after = files_of(path)
    untouched = {f for f in before if "categories=Ice" in f}
    assert len(untouched) == 1 and all(after.get(f) == before[f] for f in untouched)
    assert not {f for f in before if "categories=Jam" in f or "categories=Tea" in f} & set(after)
    again = update_partitioned(spark, path, listings(spark, [("9", "back", "Jam", "2021-05-01")]), f"{out_dir}/second")
    assert {r["code"] for r in again.read_slice(spark, "Jam", 2021).collect()} == {"9"}
    assert open_partitioned(spark, path).rows.count() == 9


def test_each_folder_is_one_file_however_much_is_written(spark, out_dir):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")
    try:
        rows = spark.range(8000).repartition(8).selectExpr(
            "cast(id as string) code", "sha2(cast(id as string), 512) product_name", "sha2(cast(-id as string), 512) brands",
            "concat('label ', id % 50) categories", "make_timestamp(2018 + int(id / 50) % 4, 5, 1, 0, 0, 0) created_datetime")
        path = run_partitioning(spark, rows, f"{out_dir}/catalogue").path
        assert len(files_of(path)) == 200
        run = update_partitioned(spark, path, rows.where("code % 3 = 0").withColumn("brands", F.lit("new")), f"{out_dir}/staging")
        assert len(files_of(path)) == 200 and run.rows.count() == 8000
    finally:
        spark.conf.set(advisory, before)


def test_group_quantiles_equal_numpy_in_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "LARGE_GROUP", 20_000)
    rng = random.Random(4)
    # One group holds over half of the rows.
    groups = {"hot": 60_000, "ties": 30_000, "small": 50, "odd": 51, "few": 49, "middle": 7000, "one value": 80}
    data = {k: [float(rng.randrange(3)) if k == "ties" else 1.5 if k == "one value" else rng.gauss(0, 1) ** 3 for _ in range(n)] for k, n in groups.items()}
    rows = spark.createDataFrame([(k, v) for k, values in data.items() for v in [*values, None]], "k string, v double").repartition(7)
    asked = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    for limit in (quantiles.BROADCAST_GROUPS, 0):
        monkeypatch.setattr(quantiles, "BROADCAST_GROUPS", limit)
        got = {r["k"]: r for r in group_quantiles(rows, ["k"], "v", asked).collect()}
        assert got.keys() == groups.keys() - {"few"}
        for k, r in got.items():
            assert r["n"] == groups[k] and np.allclose(r["quantiles"], np.quantile(data[k], asked), rtol=0, atol=1e-12), k
