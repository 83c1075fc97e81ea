"""Exact quantiles per group that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import column

# Approximate quantiles are at most one in so many ranks off.
ACCURACY = 10_000
# Distance of the bracket around a quantile, as a share of the group: wide for small groups, narrow for large ones.
WIDE, NARROW, LARGE_GROUP = 0.05, 0.0004, 20_000
# Groups are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_GROUPS = 200_000


def _share(p: float) -> float:
    return min(1.0, max(0.0, p))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float], min_count: int = 50) -> DataFrame:
    """``keys, n, quantiles``: the exact quantiles of ``value`` in every group with at least ``min_count`` values.

    ``quantiles`` is an array in the order of ``probabilities``. The quantile for p
    lies at position 1 + p (n - 1) of the sorted values, interpolated linearly.
    Null values don't count; ``keys`` may not be null. ``min_count`` can't be below 50.

    A first pass brackets each quantile approximately. A second one counts
    the values below each bracket and keeps, with their counts, only those inside:
    a thousandth of a large group. Both are aggregated before their shuffles.
    """
    if min_count < 50:
        raise ValueError("brackets need groups of at least 50 values")
    values = df.select(*[column(k) for k in keys], column(value).alias("_value")).where("_value is not null")
    shares = [_share(p + d) for p in probabilities for d in (-WIDE, -NARROW, NARROW, WIDE)]
    marks = F.percentile_approx("_value", [float(s) for s in shares], ACCURACY)
    groups = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), marks.alias("_marks")).where(F.col("n") >= min_count)
    large = (F.col("n") >= LARGE_GROUP).cast("int")
    brackets = groups.select(*keys, "n", F.posexplode(F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.get("_marks", 4 * i + large).alias("low"), F.get("_marks", 4 * i + 3 - large).alias("high"))
        for i, p in enumerate(probabilities)])).alias("_at", "_bracket")).select(*keys, "n", "_at", "_bracket.*")
    ranges = brackets.groupBy(*keys, "n").agg(F.collect_list(F.struct("_at", "p", "low", "high")).alias("_ranges"))
    if ranges.count() <= BROADCAST_GROUPS:
        ranges = F.broadcast(ranges)

    near = values.join(ranges, list(keys)).select(*keys, "n", "_value", F.inline("_ranges")).where(F.col("_value") <= F.col("high"))
    # All values below a bracket are counted under null, which sorts first.
    inside = F.when(F.col("_value") >= F.col("low"), F.col("_value"))
    counts = near.groupBy(*keys, "n", "_at", "p", inside.alias("_value")).agg(F.count(F.lit(1)).alias("c"))
    so_far = F.sum("c").over(Window.partitionBy(*keys, "_at").orderBy(F.asc_nulls_first("_value")))
    place = F.col("p") * (F.col("n") - 1)
    ranked = counts.withColumn("_upto", so_far).withColumn("_place", place)
    found = ranked.groupBy(*keys, "n", "_at", "_place").agg(
        F.min(F.when(F.col("_upto") > F.floor("_place"), F.col("_value"))).alias("_lower"),
        F.min(F.when(F.col("_upto") > F.ceil("_place"), F.col("_value"))).alias("_upper"))
    quantile = F.col("_lower") + (F.col("_place") - F.floor("_place")) * (F.col("_upper") - F.col("_lower"))
    listed = F.sort_array(F.collect_list(F.struct("_at", quantile.alias("q"))))
    return found.groupBy(*keys, "n").agg(F.transform(listed, lambda x: x["q"]).alias("quantiles"))
