"""Jobs over raw export files: parsing, header checks, faults, and the two main jobs.

The cleaning and extract jobs accept parsed export rows just as they accept
the product table: parsing yields the same column names, already typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.plans import sql_text as sql
from larder.plans.catalog import COLUMN_TYPES_TABLE, EXPORT_LINES_TABLE
from larder.plans.cleaning import CleaningRun, run_cleaning
from larder.plans.extract import EXTRACT_INPUT, run_extract
from larder.sources.export_lines import (ParsedExport, export_faults, header_names, missing_required, parse_export,
                                         read_column_types, read_export_files)
from larder.sources.files import job_output_dir, read_parquet, read_table, write_parquet


def parsed_export(spark: SparkSession, tables_dir: str) -> ParsedExport:
    """Parse every export file of ``tables_dir`` by its header names."""
    lines = read_table(spark, tables_dir, EXPORT_LINES_TABLE)
    declared = read_column_types(read_table(spark, tables_dir, COLUMN_TYPES_TABLE))
    return parse_export(lines, declared)


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed product rows of all usable files, without file name and line number."""
    rows = parsed_export(spark, tables_dir).rows
    return rows.drop("file_name", "line_no")


def parse_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed product rows from the raw export files, one per data line."""
    return parsed_export(spark, tables_dir).rows


def export_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header field of every export file, tidied, collisions flagged."""
    return header_names(read_table(spark, tables_dir, EXPORT_LINES_TABLE))


def missing_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns absent from each export file's header."""
    lines = read_table(spark, tables_dir, EXPORT_LINES_TABLE)
    declared = read_column_types(read_table(spark, tables_dir, COLUMN_TYPES_TABLE))
    return missing_required(lines, declared)


def clean_nutrition_from_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaning job run on parsed export files; returns the written rows."""
    path = job_output_dir(spark, "clean_nutrition_from_lines", output_dir)
    return run_cleaning(spark, export_rows(spark, tables_dir), path).cleaned


def catalog_extract_from_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The extract job run on parsed export files; returns the exported rows."""
    path = job_output_dir(spark, "catalog_extract_from_lines", output_dir)
    return run_extract(spark, export_rows(spark, tables_dir), path, raw_dump=False).extract


def export_faults_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Everything that parsing the export files skips, cuts, pads or turns into null, written as a table."""
    path = job_output_dir(spark, "export_faults", output_dir)
    lines = read_table(spark, tables_dir, EXPORT_LINES_TABLE)
    declared = read_column_types(read_table(spark, tables_dir, COLUMN_TYPES_TABLE))
    return read_parquet(spark, write_parquet(export_faults(lines, declared), path))


def clean_files(spark: SparkSession, paths: Sequence[str], column_types: DataFrame, path: str) -> CleaningRun:
    """The cleaning job on the export files at ``paths``, each read by its own header, into the job folder ``path``.

    The analysis (:func:`larder.plans.analysis.run_analysis`) starts from the ``saved`` path of the result alone.
    """
    rows = parse_export(read_export_files(spark, paths), read_column_types(column_types)).rows
    return run_cleaning(spark, rows.drop("file_name", "line_no"), path)


# DuckDB SQL over the export tables stating what the export reports return.
# DuckDB's regular expressions have no look-behind, so this tokenizer takes
# each field with the tab that ends it and stops at the first field that
# ends the line: a second, independent statement of the same field rules.
_TAB = "chr(9)"
_FIELD_WITH_END = r'("[^"]*"[^\t]*|"[^"]*$|[^\t]*)(\t|$)'

_HEADERS_CTE = f"""headers AS (
  SELECT file_name,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), {_TAB}) AS raw_names
  FROM export_lines WHERE line_no = 1
),
header_lists AS (
  SELECT file_name, raw_names, list_transform(raw_names, lambda x: translate(trim(x, ' '), ' .', '__')) AS names
  FROM headers
)"""

EXPORT_HEADER_NAMES_SQL = f"""WITH {_HEADERS_CTE},
fields AS (
  SELECT file_name, raw_names, names, unnest(range(1, len(raw_names) + 1)) AS i FROM header_lists
),
named AS (SELECT file_name, CAST(i AS INTEGER) AS position, raw_names[i] AS raw_name, names[i] AS column_name FROM fields)
SELECT file_name, position, raw_name, column_name,
       count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM named"""

MISSING_REQUIRED_COLUMNS_SQL = f"""WITH {_HEADERS_CTE}
SELECT h.file_name, t.column_name
FROM header_lists h, column_types t
WHERE t.required AND NOT list_contains(h.names, t.column_name)"""

DECLARED_COLUMNS = [
    ("code", "string"), ("product_name", "string"), ("quantity", "string"), ("packaging", "string"),
    ("brands", "string"), ("categories", "string"), ("categories_tags", "string"), ("countries", "string"),
    ("states", "string"), ("nutriscore_score", "int"), ("nutriscore_grade", "string"),
    ("sodium_100g", "double"), ("sugars_100g", "double"), ("fat_100g", "double"), ("proteins_100g", "double"),
    ("nutriments", "string"), ("created_datetime", "timestamp"),
]


def typed_field(name: str, kind: str) -> str:
    raw = f"fields[list_position(names, '{name}')]"
    if kind == "int":
        return f"{sql.integer(raw)} AS {name}"
    if kind == "double":
        return f"{sql.decimal(raw)} AS {name}"
    if kind == "timestamp":
        return f"{sql.iso_timestamp(raw)} AS {name}"
    return f"{raw} AS {name}"


_PARSED_CTE = f"""{_HEADERS_CTE},
usable AS (SELECT file_name, names FROM header_lists WHERE len(list_distinct(names)) = len(names)),
data_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM export_lines WHERE line_no > 1
),
tokens AS (
  SELECT file_name, line_no,
         regexp_extract_all(text, '{_FIELD_WITH_END}', 1) AS toks,
         regexp_extract_all(text, '{_FIELD_WITH_END}', 2) AS ends
  FROM data_lines WHERE text <> ''
),
split AS (
  SELECT file_name, line_no,
         list_transform(toks[1:coalesce(list_position(ends, ''), len(toks))],
           lambda t: nullif(CASE WHEN NOT starts_with(t, '"') THEN t
                            WHEN regexp_matches(t, '^"[^"]*" *$') THEN regexp_extract(t, '^"([^"]*)" *$', 1)
                            WHEN regexp_matches(t, '^"[^"]*$') THEN substring(t, 2)
                            ELSE t END, '')) AS fields
  FROM tokens
),
parsed AS (
  SELECT s.file_name, s.line_no, {", ".join(typed_field(n, k) for n, k in DECLARED_COLUMNS)}
  FROM split s JOIN usable u ON s.file_name = u.file_name
)"""


def parsed_lines_cte(table: str) -> str:
    """The same steps over another table of lines: ``usable`` headers, ``split`` fields and ``parsed`` rows."""
    return _PARSED_CTE.replace("FROM export_lines", f"FROM {table}")


PARSE_EXPORT_LINES_SQL = f"""WITH {_PARSED_CTE}
SELECT file_name, line_no, {sql.product_select([n for n, _ in DECLARED_COLUMNS])} FROM parsed"""

CLEAN_NUTRITION_FROM_LINES_SQL = f"""WITH {_PARSED_CTE},
{sql.cleaned_rows_cte(source="parsed", typed_source=True)}
SELECT * FROM cleaned"""

CATALOG_EXTRACT_FROM_LINES_SQL = f"""WITH {_PARSED_CTE},
{sql.extract_survivors_cte(source="parsed", columns=EXTRACT_INPUT)}
SELECT code, product_name, brands, categories, countries FROM survivors WHERE {sql.ACTIVE_CONDITION}"""


_MEASURED = [(n, k) for n, k in DECLARED_COLUMNS if k != "string"]

EXPORT_FAULTS_SQL = f"""WITH {_PARSED_CTE},
counted AS (
  SELECT s.file_name, s.line_no, s.fields, u.names FROM split s JOIN usable u ON s.file_name = u.file_name
),
bad AS ({" UNION ALL ".join(
    f"SELECT file_name, line_no, 'bad_value' AS fault, '{n}' AS column_name, fields[list_position(names, '{n}')] AS value "
    f"FROM counted WHERE fields[list_position(names, '{n}')] IS NOT NULL AND ({typed_field(n, k).rsplit(' AS ', 1)[0]}) IS NULL"
    for n, k in _MEASURED)})
SELECT file_name, 1 AS line_no, 'header_collision' AS fault, NULL AS column_name, NULL AS value
FROM header_lists WHERE len(list_distinct(names)) < len(names)
UNION ALL
SELECT file_name, line_no, CASE WHEN len(fields) < len(names) THEN 'missing_fields' ELSE 'extra_fields' END, NULL, NULL
FROM counted WHERE len(fields) <> len(names)
UNION ALL
SELECT file_name, line_no, fault, column_name, value FROM bad"""

FILE_NUTRIENT_STATS_SQL = f"""WITH {_PARSED_CTE},
{sql.cleaned_rows_cte(source="parsed", typed_source=True)}
SELECT categories, avg(sodium_100g) AS avg_sodium, avg(sugars_100g) AS avg_sugars, avg(fat_100g) AS avg_fat,
       avg(proteins_100g) AS avg_proteins, count(*) AS product_count
FROM cleaned GROUP BY categories HAVING count(*) >= 50"""
