"""Aggregate reports, top-k and stage counts.

Every report here is one hash or sort aggregate with partial aggregation
before the shuffle, so a hot group (one category holding a large share of
the rows) is reduced inside each map task and never lands whole on one task.
Sorting is applied last and only where the report asks for an order; a
``limit`` right after a sort becomes a single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import column, quoted

NUTRIENT_MEANS = [
    ("avg_sodium", "sodium_100g"),
    ("avg_sugars", "sugars_100g"),
    ("avg_fat", "fat_100g"),
    ("avg_proteins", "proteins_100g"),
]


def sort_by(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Global sort. Pass ``col.desc_nulls_last()`` style columns."""
    return df.orderBy(*order_by)


def take_rows(df: DataFrame, n: int | None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """At most ``n`` rows; which ones is open unless ``order_by`` is given.

    ``n=None`` keeps every row. A cap in the middle of a plan gathers rows
    into one partition, so it belongs at the end of a plan.
    """
    if n is None:
        return df
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(int(n))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows under ``order_by``: a bounded top-k, not a full sort."""
    return df.orderBy(*order_by).limit(int(k))


def value_counts(df: DataFrame, col: str, count_name: str = "count", dropna: bool = False,
                 sort: bool = True) -> DataFrame:
    """Rows per distinct value of ``col``, most frequent first when ``sort``.

    Values compare exactly as whole strings; null is a group of its own
    unless ``dropna``.
    """
    src = df.filter(column(col).isNotNull()) if dropna else df
    counts = src.groupBy(column(col)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(quoted(count_name)).desc()) if sort else counts


def brand_counts(df: DataFrame, col: str = "brands", sort: bool = True) -> DataFrame:
    """``(brands, product_count)`` over non-null brands, most first when ``sort``."""
    return value_counts(df, col, count_name="product_count", dropna=True, sort=sort)


def category_stats(df: DataFrame, min_count: int = 1, by: str = "categories",
                   sort: bool = True) -> DataFrame:
    """Mean of each nutrient and the row count per category.

    Each mean skips its own nulls (null if the group has none); the count
    includes every row. Groups below ``min_count`` are left out. Sorted by
    ``avg_sodium`` descending, nulls last, when ``sort``.
    """
    stats = df.groupBy(column(by)).agg(
        *[F.avg(column(src)).alias(name) for name, src in NUTRIENT_MEANS],
        F.count(F.lit(1)).alias("product_count"),
    )
    if min_count > 1:
        stats = stats.filter(F.col("product_count") >= F.lit(min_count))
    if sort:
        stats = stats.orderBy(F.col("avg_sodium").desc_nulls_last())
    return stats


def top_per_group(df: DataFrame, by: str, order_by: str, keep: Sequence[str], n: int = 1) -> DataFrame:
    """The rows with the highest ``order_by`` in each ``by`` group.

    Rows whose ``order_by`` is null are ignored. Exactly ``min(n, group size)``
    rows per group, ties broken by the ``keep`` columns, highest first.

    For ``n == 1`` this is an aggregate, ``max(struct(order_by, keep...))``,
    reduced inside every map task before the shuffle. For larger ``n`` it is
    a ``row_number`` filter, which Spark prunes per partition with a
    ``WindowGroupLimit`` ahead of the shuffle.
    """
    ranked = df.filter(column(order_by).isNotNull())
    if n == 1:
        best = ranked.groupBy(column(by)).agg(
            F.max(F.struct(column(order_by), *[column(c) for c in keep])).alias("__best")
        )
        return best.select(column(by), *[F.col("__best").getField(c).alias(c) for c in [*keep, order_by]])
    w = Window.partitionBy(column(by)).orderBy(column(order_by).desc(), *[column(c).desc() for c in keep])
    return (ranked.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") <= F.lit(n))
            .select(column(by), *[column(c) for c in [*keep, order_by]]))


def stage_table(counts: DataFrame, stages: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row table of counts into ``(step, stage, row_count)`` rows.

    ``stages`` pairs a stage name with the column of ``counts`` holding its
    row count, in step order.
    """
    rows = ", ".join(
        f"{i + 1}, '{stage}', CAST({quoted(col)} AS BIGINT)" for i, (stage, col) in enumerate(stages)
    )
    out = counts.selectExpr(f"stack({len(stages)}, {rows}) AS (step, stage, row_count)")
    return out.select(F.col("step").cast("int"), F.col("stage").cast("string"),
                      F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
