"""The export-line field splitter agrees with a character walk on random lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.sources.export_lines import split_fields
from test_sources import walked_fields

PIECES = st.sampled_from(["\t", '"', "a", "b c", "{", "}", ":", "12", "é", "\r", " ", "'", "\\"])
LINES = st.lists(st.lists(PIECES, max_size=14).map("".join), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_split_fields_matches_character_walk(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == walked_fields(line), repr(line)
