"""Row filters and keyed deduplication.

Deduplication keeps, for each key, the row that comes first under a total
order over the remaining columns. That makes the survivor a function of the
data alone: every job that cleans the same rows keeps the same survivors,
whatever the partitioning or the order in which tasks finish.

It is written as an aggregate, ``min(struct(...))`` per key, rather than a
``row_number`` window. An aggregate is computed partially in every map task
before the shuffle, so a key that holds a third of all rows still sends only
one row per task across the network, and no task ever sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import column
from larder.functions.text import is_non_blank, is_present, lacks_text

_KEEP = "__kept_row"


def all_present(cols: Iterable[str], df: DataFrame | None = None) -> Column:
    """True when every listed column is non-null (and not NaN for floats).

    Written as a conjunction of ``isNotNull`` so that Parquet scans receive
    the filters; ``dropna`` would hide them from the optimiser.
    """
    floats = set()
    if df is not None:
        floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
        if c in floats:
            cond = cond & ~F.isnan(column(c))
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null or NaN. Blank text stays."""
    return df.filter(all_present(cols, df))


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """Keep one row per distinct ``keys``, compared exactly.

    Null keys equal each other, so all rows with a null key form one group.
    The survivor is the first row under ``order_by`` followed by the other
    non-key columns, ascending, nulls first. Column order is preserved.
    Non-key columns must be orderable (no maps). ``count_as`` adds a column
    with the number of rows that each survivor stands for.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError("unknown dedup key: " + ", ".join(missing))
    others = [c for c in df.columns if c not in keys]
    if not others and not count_as:
        return df.distinct()
    first = [c for c in (order_by or []) if c in others]
    ordered = first + [c for c in others if c not in first]
    first_row = [F.min(F.struct(*[column(c) for c in ordered])).alias(_KEEP)] if ordered else []
    counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    kept = df.groupBy(*[column(k) for k in keys]).agg(*first_row, *counted)
    return kept.select(
        *[column(c) if c in keys else F.col(_KEEP).getField(c).alias(c) for c in df.columns],
        *([column(count_as)] if count_as else []),
    )


def active_products(df: DataFrame, name: str = "product_name", states: str = "states",
                    retired: str = "discontinued") -> DataFrame:
    """Keep listings with a non-blank name whose states do not mention ``retired``.

    The states test is case-sensitive, and a null ``states`` is rejected, as
    with SQL ``NOT LIKE``.
    """
    return df.filter(is_present(name) & is_non_blank(name) & lacks_text(states, retired))


def low_score(df: DataFrame, at_most: int = 3, col: str = "nutriscore_score") -> DataFrame:
    """Keep rows whose score is at most ``at_most`` (inclusive); null goes."""
    return df.filter(column(col) <= F.lit(at_most))


def high_sodium(df: DataFrame, above: float = 1.0, col: str = "sodium_100g") -> DataFrame:
    """Keep rows whose sodium is strictly above ``above``; null goes.

    The value is compared as stored, with no unit conversion.
    """
    return df.filter(column(col) > F.lit(float(above)))


def within_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; null and NaN go."""
    c = column(col)
    return df.filter(c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c.cast("double")))
