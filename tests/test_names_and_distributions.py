"""Corrections of product names against brute force, and quantiles from merged summaries against exact ones."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.plans.corrections import name_corrections, run_corrections
from larder.plans.distributions import MEASURES, PROBABILITIES, distributions, save_summaries


def typo(a: str, b: str) -> bool:
    """Whether one typing error of letters, spaces or hyphens turns ``a`` into ``b``."""
    def fine(text: str) -> bool:
        return all(c.isalpha() or c in " -" for c in text)
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
        return (len(off) == 1 or swapped) and fine("".join(a[i] + b[i] for i in off))
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short and fine(long[i]) for i in range(len(long)))


def test_corrections_equal_brute_force(spark, out_dir):
    rng, rows = random.Random(8), []
    # Made-up names with typing errors, figures and characters of several scripts.
    for word in ("Tea 50 g", "Tea 500 g", "aab", "Käse-Brot", "文字 x", "Milk", "aa", "🙂 jam"):
        for _ in range(40):
            chars, at = list(word), rng.randrange(len(word))
            if rng.random() < 0.6:
                rng.choice([lambda: chars.insert(at, rng.choice("ab5 é-")), lambda: chars.pop(at), lambda: chars.__setitem__(at, rng.choice("ab5é")),
                            lambda: chars.__setitem__(slice(at, at + 2), chars[at:at + 2][::-1])])()
            rows.append((rng.choice(("Hot", "Hot", "Cold")), "".join(chars), 1))
    rows += [(None, "Milk", 1), ("Hot", None, 1), ("Hot", "", 1)]
    counts, want = Counter(r[:2] for r in rows if None not in r), {}
    for (category, name), n in counts.items():
        better = [(-m, other) for (k, other), m in counts.items() if k == category and m > n and typo(name, other)]
        if better:
            want[category, name] = (n, min(better, key=lambda x: (x[0], x[1].encode()))[1], -min(better)[0])
    table = spark.createDataFrame(rows, "categories string, product_name string, size int")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in name_corrections(table).collect()} == want and len(want) > 50
    run_corrections(spark, table, out_dir)
    kept = spark.read.parquet(f"{out_dir}/products")
    assert kept.columns == table.columns and kept.count() == len({(k, want.get((k, n), (0, n))[1]) for k, n in counts})


def test_merged_summaries_stay_near_exact_quantiles(spark, tables, out_dir):
    rng, values = random.Random(2), defaultdict(list)
    rows = []
    for year in (2019, 2020, None):
        for _ in range(6000):
            kind, value = rng.choice(("Tea", "Tea", "Jam")), round(rng.gauss(5, 3) ** 3, 2)
            values[kind, year].append(value)
            rows.append((kind, str(value), None, "n/a", "1", f"{year}-05-05" if year else None))
    names = ["categories", *MEASURES, "created"]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).select(
        *names[:-1], F.col("created").cast("timestamp").alias("created_datetime"), F.lit(None).cast("string").alias("nutriscore_score"))
    # The last year comes later, and once more to see that it replaces itself.
    save_summaries(raw.where("created_datetime < '2020-01-01' or created_datetime is null"), out_dir)
    for _ in range(2):
        save_summaries(raw.where("created_datetime >= '2020-01-01'"), out_dir)
    for years in (None, [2020]):
        got = {(r["categories"], r["measure"]): r for r in distributions(spark, out_dir, years).collect()}
        assert set(got) == {(k, m) for k in ("Tea", "Jam") for m in ("sodium_100g", "proteins_100g")}
        for kind in ("Tea", "Jam"):
            all_values = [v for (k, y), vs in values.items() if k == kind and (years is None or y in years) for v in vs]
            row, n = got[kind, "sodium_100g"], len(all_values)
            assert row["value_count"] == n
            for name, p in PROBABILITIES.items():
                assert sum(v < row[name] for v in all_values) <= (p + 0.01) * n + 1
                assert sum(v <= row[name] for v in all_values) >= (p - 0.01) * n - 1
