"""Deliveries of product files, taken in as a stream: current records, their history, and products with several barcodes.

Delivered lines may come in any order, a file's header after its data or an
older file after a newer one. Every batch of the stream adds one folder to a
log of parsed lines below the job's folder:

* ``headers/batch=N``: the header lines that came with batch N;
* ``lines/batch=N/outcome=accepted``: typed lines of products;
* ``lines/batch=N/outcome=set_aside``: bad lines with the reason;
* ``lines/batch=N/outcome=waiting``: lines whose header hasn't come yet, which
  the next batch tries again.

A batch reads only earlier batches and replaces its own folders. One that
breaks off is run again by Spark under its old number, so no line is taken in
twice. Records are aggregates of the log, which come out the same in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import is_non_blank
from larder.functions.values import spark_type_name, typed_value
from larder.operators.components import connected_components
from larder.plans.catalog import COLUMN_TYPES_TABLE
from larder.plans.export_files import DECLARED_COLUMNS, parsed_lines_cte, typed_field
from larder.sources.export_lines import (DeclaredColumn, field_at, parse_export, read_column_types, split_fields, strip_line_end,
                                         tidy_headers, with_field_places)
from larder.sources.files import job_output_dir, read_parquet, read_table, write_parquet

DELIVERY_LINES_TABLE = "delivery_lines"
RAW_LINE = "file_name string, delivered_at timestamp, line_no bigint, line string"
LINE_ORDER = ["delivered_at", "file_name", "line_no"]
SAME_PRODUCT = ["product_name", "brands", "categories"]


@dataclass(frozen=True)
class Deliveries:
    """The log of everything taken in so far below the folder ``path``."""

    spark: SparkSession
    path: str
    declared: Sequence[DeclaredColumn]

    def headers(self) -> DataFrame:
        """Header lines with the ``batch`` that they came with."""
        return self.spark.read.schema(f"{RAW_LINE}, batch bigint").parquet(f"{self.path}/headers")

    def lines(self, outcome: str) -> DataFrame:
        """Lines ``accepted``, ``set_aside`` or ``waiting``, with their ``batch``.

        ``held`` has a 1 for each declared column that the line's file has, else a 0.
        """
        typed = "".join(f", `{c.name}` {spark_type_name(c.data_type)}" for c in self.declared)
        schema = f"{RAW_LINE}, reason string, held string{typed}, batch bigint, outcome string"
        return self.spark.read.schema(schema).parquet(f"{self.path}/lines").where(F.col("outcome") == outcome).drop("outcome")

    def set_aside(self) -> DataFrame:
        """``file_name, line_no, reason, line`` of every line that isn't taken into the records."""
        return self.lines("set_aside").select("file_name", "line_no", "reason", "line")


def _sorted_out(lines: DataFrame, headers: DataFrame, declared: Sequence[DeclaredColumn]) -> DataFrame:
    """Data lines typed by their file's header, with ``outcome`` and ``reason``; only lines not accepted keep their text."""
    names = [c.name for c in declared]
    text = strip_line_end(F.col("line"))
    data = lines.where(text != "").withColumn("__fields", split_fields(text))
    code = names.index("code")
    reason = (F.when(F.col("__collides"), "header_collision").when(F.col(f"__pos{code}") == 0, "no_code_column")
              .when(F.size("__fields") < F.col("__width"), "missing_fields").when(field_at(code).isNull(), "no_code"))
    outcome = F.when(F.col("__width").isNull(), "waiting").when(F.col("reason").isNotNull(), "set_aside").otherwise("accepted")
    accepted = F.col("outcome") == "accepted"
    sorted_out = with_field_places(data, tidy_headers(headers), names, "left").withColumn("reason", reason).withColumn("outcome", outcome)
    return sorted_out.select(
        "file_name", "delivered_at", "line_no", F.when(~accepted, F.col("line")).alias("line"), "reason",
        F.when(accepted, F.concat(*[(F.col(f"__pos{i}") > 0).cast("int").cast("string") for i in range(len(names))])).alias("held"),
        *[F.when(accepted, typed_value(field_at(i), c.data_type)).cast(spark_type_name(c.data_type)).alias(c.name)
          for i, c in enumerate(declared)], "outcome")


def take_in(spark: SparkSession, stream: DataFrame, declared: Sequence[DeclaredColumn], path: str) -> Deliveries:
    """Take in the lines that ``stream`` (``file_name, delivered_at, line_no, line``) has new, and return the log below ``path``.

    Ends when everything that had arrived at its start is taken in; the next
    call with the same ``path`` goes on from there. The work of a call grows
    with the new lines and those that still wait for a header.
    """
    log = Deliveries(spark, path, declared)

    def take_batch(batch: DataFrame, number: int) -> None:
        lines = batch.selectExpr("file_name", "delivered_at", "cast(line_no as bigint) line_no", "line")
        write_parquet(lines.where("line_no = 1"), f"{path}/headers/batch={number}")
        data = lines.where("line_no > 1")
        if number > 0:
            data = data.unionByName(log.lines("waiting").where(F.col("batch") == number - 1).select(*data.columns))
        done = _sorted_out(data, log.headers().where(F.col("batch") <= number), declared)
        done.write.mode("overwrite").partitionBy("outcome").parquet(f"{path}/lines/batch={number}")

    query = (stream.writeStream.foreachBatch(take_batch).option("checkpointLocation", f"{path}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def _held(i: int) -> Column:
    return F.substring("held", i + 1, 1) == "1"


def current_records(log: Deliveries) -> DataFrame:
    """One row per ``code``: each column from its latest line among files that have the column, and ``updated_at``.

    Lines are first reduced to the latest one per barcode and set of columns,
    so that a barcode with very many lines is combined before every shuffle.
    """
    columns = [c.name for c in log.declared if c.name != "code"]
    latest = log.lines("accepted").groupBy("code", "held").agg(F.max(F.struct(*LINE_ORDER, *columns)).alias("latest"))
    latest = latest.select("code", "held", "latest.*")
    return latest.groupBy("code").agg(
        *[F.max_by(c.name, F.when(_held(i), F.struct(*LINE_ORDER))).alias(c.name)
          for i, c in enumerate(log.declared) if c.name != "code"],
        F.max("delivered_at").alias("updated_at"))


def record_versions(log: Deliveries) -> DataFrame:
    """Every state of each record, with the times ``valid_from`` and ``valid_to`` between which it held; the last has no end.

    Lines are first reduced to one row per barcode and delivery time, so a
    window holds at most as many rows as there were deliveries.
    """
    columns = [c.name for c in log.declared if c.name != "code"]
    changes = log.lines("accepted").groupBy("code", "delivered_at").agg(
        *[F.max(F.when(_held(i), F.struct("file_name", "line_no", c.name))).alias(c.name)
          for i, c in enumerate(log.declared) if c.name != "code"])
    of_code = Window.partitionBy("code").orderBy("delivered_at")
    so_far = of_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select("code", "delivered_at", F.struct(
        *[F.last(c, ignorenulls=True).over(so_far)[c].alias(c) for c in columns]).alias("state"))
    before = F.lag("state").over(of_code)
    versions = states.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("state"))).where("not same")
    return versions.select("code", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(of_code).alias("valid_to"), "state.*")


def link_same_products(rows: DataFrame) -> DataFrame:
    """``code, product_code, code_count``: barcodes that share name, brand and category, directly or through others, are one product.

    ``product_code`` is the smallest barcode of the product and ``code_count``
    the number of its barcodes. Null or blank values link nothing. Each barcode
    is linked with the smallest one of equal listings, never with all of them.
    """
    rows = rows.where("code is not null")
    named = rows.where(reduce(and_, map(is_non_blank, SAME_PRODUCT))).select("code", *SAME_PRODUCT).distinct()
    smallest = named.groupBy(*SAME_PRODUCT).agg(F.min("code").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = named.join(smallest, SAME_PRODUCT).select(F.col("code").alias("a"), "b")
    found = rows.select("code").distinct().join(connected_components(links).withColumnRenamed("node", "code"), "code", "left")
    found = found.select("code", F.coalesce("component", "code").alias("product_code"))
    return found.join(found.groupBy("product_code").agg(F.count("*").alias("code_count")), "product_code").select(
        "code", "product_code", "code_count")


def _taken_in(spark: SparkSession, tables_dir: str, path: str) -> Deliveries:
    # A stream takes the path of a single file only as a pattern.
    arriving = f"{tables_dir.rstrip('/')}/{{{DELIVERY_LINES_TABLE}}}.parquet"
    stream = spark.readStream.schema(read_table(spark, tables_dir, DELIVERY_LINES_TABLE).schema).parquet(arriving)
    return take_in(spark, stream, read_column_types(read_table(spark, tables_dir, COLUMN_TYPES_TABLE)), path)


def apply_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in delivered files and save the current record of each barcode, and the lines set aside, as tables."""
    path = job_output_dir(spark, "apply_deliveries", output_dir)
    log = _taken_in(spark, tables_dir, path)
    write_parquet(log.set_aside(), f"{path}/set_aside")
    return read_parquet(spark, write_parquet(current_records(log), f"{path}/records"))


def product_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every state of each product's record across the deliveries, saved as a table."""
    path = job_output_dir(spark, "product_history", output_dir)
    return read_parquet(spark, write_parquet(record_versions(_taken_in(spark, tables_dir, path)), f"{path}/history"))


def same_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One number for all barcodes of a product, from every delivered line."""
    declared = read_column_types(read_table(spark, tables_dir, COLUMN_TYPES_TABLE))
    return link_same_products(parse_export(read_table(spark, tables_dir, DELIVERY_LINES_TABLE), declared).rows)


# DuckDB SQL over the delivered lines stating what the jobs return.
_VALUES = [n for n, _ in DECLARED_COLUMNS if n != "code"]
_ACCEPTED_CTE = f"""{parsed_lines_cte(DELIVERY_LINES_TABLE)},
delivered AS (SELECT file_name, line_no, delivered_at FROM delivery_lines),
accepted AS (
  SELECT delivered_at, file_name, line_no, names, {", ".join(typed_field(n, k) for n, k in DECLARED_COLUMNS)}
  FROM split JOIN usable USING (file_name) JOIN delivered USING (file_name, line_no)
  WHERE list_contains(names, 'code') AND len(fields) >= len(names) AND fields[list_position(names, 'code')] IS NOT NULL
)"""
_LATEST = ", ".join(
    f"first({n} ORDER BY a.delivered_at DESC, file_name DESC, line_no DESC) FILTER (WHERE list_contains(names, '{n}')) AS {n}" for n in _VALUES)

CURRENT_RECORDS_SQL = f"""WITH {_ACCEPTED_CTE}
SELECT code, {_LATEST}, max(delivered_at) AS updated_at FROM accepted a GROUP BY code"""

RECORD_VERSIONS_SQL = f"""WITH {_ACCEPTED_CTE},
times AS (SELECT DISTINCT code, delivered_at AS valid_from FROM accepted),
states AS (SELECT code, valid_from, {_LATEST} FROM accepted a JOIN times USING (code) WHERE a.delivered_at <= valid_from GROUP BY code, valid_from),
compared AS (
  SELECT *, row({", ".join(_VALUES)}) IS NOT DISTINCT FROM lag(row({", ".join(_VALUES)})) OVER w AS same,
         row_number() OVER w AS place
  FROM states WINDOW w AS (PARTITION BY code ORDER BY valid_from)
)
SELECT code, valid_from, lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to, {", ".join(_VALUES)}
FROM compared WHERE place = 1 OR NOT same"""

SAME_PRODUCTS_SQL = f"""WITH RECURSIVE {parsed_lines_cte(DELIVERY_LINES_TABLE)},
links AS (
  SELECT DISTINCT p.code AS a, q.code AS b
  FROM parsed p JOIN parsed q ON p.product_name = q.product_name AND p.brands = q.brands AND p.categories = q.categories
  WHERE trim(p.product_name, ' ') <> '' AND trim(p.brands, ' ') <> '' AND trim(p.categories, ' ') <> ''
),
reached AS (
  SELECT DISTINCT code, code AS other FROM parsed WHERE code IS NOT NULL
  UNION SELECT r.code, l.b FROM reached r JOIN links l ON r.other = l.a WHERE l.b IS NOT NULL
)
SELECT code, min(other) AS product_code, count(*) AS code_count FROM reached GROUP BY code"""
