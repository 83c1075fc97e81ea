"""dedupe agrees with a brute-force choice of survivor on random rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators import dedupe

KEYS = st.sampled_from([None, "", "a", "a ", "A", "b"])
NUMS = st.one_of(st.none(), st.integers(-3, 3))
TEXT = st.one_of(st.none(), st.sampled_from(["", "x", "y", "x y", "é"]))
ROWS = st.lists(st.tuples(KEYS, KEYS, NUMS, TEXT), min_size=1, max_size=40)


def brute_force(rows):
    def order(row):  # the other columns in order, nulls first
        return tuple((v is not None, v if v is not None else 0 if isinstance(v, int) else "") for v in row[2:])

    best = {}
    for r in rows:
        key = r[:2]
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_dedupe_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k1 string, k2 string, n int, t string")
    once = sorted(map(tuple, dedupe(df, ["k1", "k2"]).collect()), key=repr)
    assert once == brute_force(rows)
    shuffled = dedupe(df.repartition(3), ["k1", "k2"])
    assert sorted(map(tuple, shuffled.collect()), key=repr) == once
    assert sorted(map(tuple, dedupe(shuffled, ["k1", "k2"]).collect()), key=repr) == once
