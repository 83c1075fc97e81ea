"""Readers and writers: round trips, raw TSV files and export lines."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from larder.plans import extract, partitioning
from larder.plans.catalog import NUTRITION_SCHEMA, read_products
from larder.plans.cleaning import run_cleaning
from larder.sources import (header_names, missing_required, parse_export, read_csv, read_delimited, read_json,
                            read_json_text, write_csv, write_json, write_parquet)
from larder.sources.export_lines import DeclaredColumn

AWKWARD_TEXT = [" a ", "   ", "", None, 'q"x,y', "line\nbreak", "cr\rreturn", "\t", "back\\slash", "漢字 é 😀"]


def test_csv_round_trip_is_lossless(spark, out_dir):
    rows = [(t, t, float(i) / 3 if i % 2 else -1e-300, i - 5) for i, t in enumerate(AWKWARD_TEXT)]
    df = spark.createDataFrame(rows, "a string, b string, d double, n int")
    write_csv(df, out_dir, single_file=True)
    parts = [f for f in os.listdir(out_dir) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_csv(spark, out_dir, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    write_csv(df.limit(2), out_dir, single_file=True)
    assert read_csv(spark, out_dir, df.schema).count() == 2


def test_cleaning_job_hands_off_exactly(spark, tables, out_dir):
    raw = read_products(spark, tables("odd"))
    run = run_cleaning(spark, raw, out_dir)
    assert len([f for f in os.listdir(f"{out_dir}/nutrition") if f.startswith("part-")]) == 1
    written = sorted(map(tuple, run.cleaned.collect()), key=repr)
    from larder.plans.cleaning import clean_rows
    assert written == sorted(map(tuple, clean_rows(raw).collect()), key=repr)
    assert run.cleaned.schema == NUTRITION_SCHEMA
    counts = [r.row_count for r in run.stage_counts.orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True) and counts[-1] == len(written)
    assert sum(r["count"] for r in run.category_counts.collect()) == len(written)


def test_json_round_trip(spark, out_dir):
    rows = [(t, i, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)) for i, t in enumerate(AWKWARD_TEXT)]
    df = spark.createDataFrame(rows, "s string, n int, t timestamp")
    write_json(df, out_dir)
    assert sorted(map(tuple, read_json(spark, out_dir, df.schema).collect()), key=repr) == \
        sorted(map(tuple, df.collect()), key=repr)
    texts = [json.loads(r.json) for r in read_json_text(spark, out_dir).collect()]
    assert {"n": 3} in [{k: v for k, v in o.items() if k == "n"} for o in texts]
    assert all("s" not in o for o in texts if o["n"] == 3)


def test_raw_rows_json_decodes_to_the_stored_rows(spark, tables):
    tables = tables("odd")
    dumped = extract.raw_rows_json(spark, tables).collect()
    raw = read_products(spark, tables)
    stored = raw.collect()
    assert len(dumped) == len(stored)

    def as_key(obj: dict) -> str:
        return json.dumps(obj, sort_keys=True, ensure_ascii=False)

    def from_row(row) -> dict:
        out = {}
        for k, v in row.asDict().items():
            if v is None:
                continue
            out[k] = v.replace(tzinfo=dt.timezone.utc).isoformat(timespec="microseconds") \
                if isinstance(v, dt.datetime) else v
        return out

    def from_json(text: str) -> dict:
        obj = json.loads(text)
        if "created_datetime" in obj:
            t = dt.datetime.fromisoformat(obj["created_datetime"]).astimezone(dt.timezone.utc)
            obj["created_datetime"] = t.isoformat(timespec="microseconds")
        return obj

    assert sorted(as_key(from_json(r.json)) for r in dumped) == sorted(as_key(from_row(r)) for r in stored)


def test_extract_sample_is_a_subset(spark, tables):
    tables = tables("sf0.01")
    sample = [tuple(r) for r in extract.extract_sample(spark, tables).collect()]
    whole = {tuple(r) for r in extract.extract_rows(read_products(spark, tables)).collect()}
    assert len(sample) == min(150, len(whole)) and len(set(sample)) == len(sample)
    assert set(sample) <= whole


def test_partition_folders_read_back(spark, tables, out_dir):
    raw = read_products(spark, tables("sf0.001"))
    run = partitioning.run_partitioning(spark, raw, out_dir)
    back = run.read(spark)
    assert dict(back.dtypes)["categories"] == "string" and dict(back.dtypes)["year"] == "int"
    written = run.rows.select(F.nullif("categories", F.lit("")).alias("c"), "year").collect()
    folders = {(r.categories, r.year): r.row_count for r in partitioning.partition_counts(back).collect()}
    assert sum(folders.values()) == len(written)
    label, year = next((k for k in folders if k[0] and k[1] is not None))
    one = run.read_slice(spark, label, year)
    assert one.count() == folders[(label, year)]
    assert one.columns == run.rows.columns
    assert run.read_slice(spark, "no such label", 1999).count() == 0


def test_each_folder_gets_one_file_when_rows_outgrow_the_advisory_size(spark, out_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 80_000, 1, 16).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), (F.col("id") % 40).alias("folder"))
    spark.conf.set(size, "400k")
    try:
        write_parquet(rows, out_dir, partition_by=["folder"])
    finally:
        spark.conf.set(size, before)
    files = {f: len([n for n in os.listdir(f"{out_dir}/{f}") if n.endswith(".parquet")]) for f in os.listdir(out_dir) if "=" in f}
    assert files == {f"folder={i}": 1 for i in range(40)}
    assert spark.read.parquet(out_dir).count() == 80_000


def test_read_delimited_tsv(spark, out_dir):
    path = os.path.join(out_dir, "export.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code\tproduct_name\tsodium_100g\tcreated_datetime\n")
        f.write("007\tTea\t1.5\t2020-01-02T03:04:05Z\n")
        f.write("7\tTea\tn/a\t1374339406\n")
        f.write("8\tShort\n")
        f.write("9\tLong\t2\t2020-01-02T03:04:05Z\textra\tmore\n")
        f.write('10\t"unclosed\t3\t2020-01-02T03:04:05Z\n')
    types = {"code": "string", "sodium_100g": "double", "created_datetime": "timestamp"}
    rows = {r.code: r for r in read_delimited(spark, path, types=types).collect()}
    assert rows["007"].sodium_100g == 1.5 and rows["7"].sodium_100g is None
    assert rows["7"].created_datetime is None
    assert rows["8"].sodium_100g is None and rows["8"].created_datetime is None
    assert rows["9"].sodium_100g == 2.0
    assert rows["10"].product_name.startswith("unclosed\t3")
    plain = {r.code: r for r in read_delimited(spark, path, types=types, quote="").collect()}
    assert plain["10"].product_name == '"unclosed' and plain["10"].sodium_100g == 3.0


# --- export lines -----------------------------------------------------------

def walked_fields(line: str) -> list[str | None]:
    """Split one data line by walking its characters (independent of the library)."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            close = line.find('"', i + 1)
            if close < 0:
                fields.append(line[i + 1:])
                break
            tab = line.find("\t", close + 1)
            behind = line[close + 1:tab if tab >= 0 else n]
            fields.append(line[i:close + 1] + behind if behind.strip(" ") else line[i + 1:close])
            if tab < 0:
                break
            i = tab + 1
        else:
            tab = line.find("\t", i)
            if tab < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:tab])
            i = tab + 1
    return [f if f != "" else None for f in fields]


def tidy(name: str) -> str:
    return name.strip(" ").replace(" ", "_").replace(".", "_")


DECLARED = [DeclaredColumn("code", "string", True, 1), DeclaredColumn("product_name", "string", True, 2),
            DeclaredColumn("brands", "string", True, 3), DeclaredColumn("sodium_100g", "double", False, 4),
            DeclaredColumn("nutriscore_score", "int", False, 5),
            DeclaredColumn("created_datetime", "timestamp", False, 6)]

# Made-up export files for this test: a byte-order mark, carriage returns,
# reordered and untidy headers, an extra and a missing column, colliding
# names, quoted tabs, an unclosed quote, an inner quote and ragged lines.
EXPORT_FILES = {
    "a.tsv": ["﻿code\tproduct_name\tbrands\tsodium_100g\tnutriscore_score\tcreated_datetime\r",
              "1\tTea\tA\t1.5\t3\t2020-01-02T03:04:05Z\r",
              "2\t\"Jam\tjar\"\tB\t 2e-1\t-4\t2020-01-02T03:04:05+01:00\r",
              "\r",
              "3\t\"unclosed\tC\t{\"sodium\":1}\t7\t1374339406\r",
              "4\t12\" pizza\tD\r",
              "5\tMilk\tE\t1,5\tn/a\t2020-01-02T03:04:05Z\textra\tfields\r",
              "5\tMilk\tE\t1,5\tn/a\t2020-01-02T03:04:05Z\textra\tfields\r",
              "\t\t\t\t\t",
              "6\t\"\"\tF\t\"9\"  \t1",
              "7\tG\t\"open\tto the end\t",
              "8\t\"abc\"def\t\"a\tb\"c\t"],
    "b.tsv": [" product name \tcode\tenergy-kcal_100g\tsodium.100g",
              "Bread\t10\t250\t0.5",
              "\"quoted name\"\t11\t\t"],
    "c.tsv": ["code\tproduct name\tproduct.name", "1\tx\ty"],
}


@pytest.fixture()
def export_lines(spark):
    rows = []
    for name, lines in EXPORT_FILES.items():
        for no, text in enumerate(lines, start=1):
            rows.append((len(rows), name, no, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def expected_export_rows():
    out = []
    for name, lines in EXPORT_FILES.items():
        header = [tidy(h) for h in lines[0].removesuffix("\r").removeprefix("﻿").split("\t")]
        if len(set(header)) < len(header):
            continue
        for no, text in enumerate(lines[1:], start=2):
            text = text.removesuffix("\r")
            if text == "":
                continue
            fields = walked_fields(text)
            value = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
            out.append((name, no, *[value.get(c.name) for c in DECLARED]))
    return out


def test_parse_export_matches_a_character_walk(spark, export_lines):
    parsed = parse_export(export_lines, DECLARED, broadcast_max_files=1).rows
    got = {(r.file_name, r.line_no): r for r in parsed.collect()}
    expected = expected_export_rows()
    assert sorted(got) == sorted((e[0], e[1]) for e in expected)
    for e in expected:
        r = got[(e[0], e[1])]
        assert (r.code, r.product_name, r.brands) == e[2:5], e
    assert got[("a.tsv", 3)].product_name == "Jam\tjar" and got[("a.tsv", 3)].sodium_100g == 0.2
    assert got[("a.tsv", 3)].created_datetime == dt.datetime(2020, 1, 2, 2, 4, 5)
    assert got[("a.tsv", 5)].product_name == '"unclosed\tC\t{"sodium":1}' and got[("a.tsv", 5)].brands == "7" and got[("a.tsv", 5)].created_datetime is None
    assert got[("a.tsv", 6)].product_name == '12" pizza' and got[("a.tsv", 6)].sodium_100g is None
    assert got[("a.tsv", 7)].sodium_100g is None and got[("a.tsv", 7)].nutriscore_score is None
    assert got[("a.tsv", 9)].code is None
    assert got[("a.tsv", 10)].product_name is None and got[("a.tsv", 10)].sodium_100g == 9.0
    assert got[("a.tsv", 11)].sodium_100g is None and got[("a.tsv", 11)].nutriscore_score is None
    assert got[("a.tsv", 11)].brands == "open\tto the end\t"
    assert got[("a.tsv", 12)].product_name == '"abc"def' and got[("a.tsv", 12)].brands == '"a\tb"c'
    assert got[("b.tsv", 2)].product_name == "Bread" and got[("b.tsv", 2)].code == "10"
    assert got[("b.tsv", 2)].sodium_100g == 0.5 and got[("b.tsv", 2)].brands is None
    assert got[("b.tsv", 3)].product_name == "quoted name"
    again = {(r.file_name, r.line_no): tuple(r) for r in parse_export(export_lines, DECLARED).rows.collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def test_export_header_report(spark, export_lines):
    names = {(r.file_name, r.position): r for r in header_names(export_lines).collect()}
    assert names[("a.tsv", 1)].raw_name == "code" and names[("a.tsv", 6)].raw_name == "created_datetime"
    assert names[("b.tsv", 1)].column_name == "product_name" and names[("b.tsv", 4)].column_name == "sodium_100g"
    assert names[("c.tsv", 2)].collides and names[("c.tsv", 3)].collides and not names[("c.tsv", 1)].collides
    missing = sorted(tuple(r) for r in missing_required(export_lines, DECLARED).collect())
    assert missing == [("b.tsv", "brands"), ("c.tsv", "brands")]


def test_declared_columns_are_bounded(spark, monkeypatch):
    from larder.sources import export_lines
    types = spark.createDataFrame([(f"c{i}", "string", False, i) for i in range(1, 4)],
                                  "column_name string, data_type string, required boolean, position int")
    assert [c.name for c in export_lines.read_column_types(types)] == ["c1", "c2", "c3"]
    monkeypatch.setattr(export_lines, "MAX_DECLARED_COLUMNS", 2)
    with pytest.raises(ValueError, match="not a schema"):
        export_lines.read_column_types(types)
    bad = spark.createDataFrame([("c", "blob", False, 1)], types.schema)
    monkeypatch.setattr(export_lines, "MAX_DECLARED_COLUMNS", 10)
    with pytest.raises(ValueError, match="unsupported declared type"):
        export_lines.read_column_types(bad)
