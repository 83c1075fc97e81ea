"""Exact copies, similar texts and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from odd_rows import documents, odd_documents, prose
from pyspark.sql import functions as F

from larder.llm.exact_dedup import exact_groups, without_copies
from larder.llm.repeated_passages import without_repeated_passages
from larder.llm.shingles import shingle_set
from larder.llm.similar_texts import _unconnected, differing_bits, parity, similar_groups, without_near_copies


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict, percent: int = 75) -> dict:
    """Smallest id linked to each document, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited_copies(seed: int, copies: int) -> list[str]:
    """A text and copies of it with a few words replaced, some close to the limit of similarity."""
    rng, words = random.Random(seed), prose(seed, 120).split()
    out = []
    for _ in range(copies):
        copy = list(words)
        for at in rng.sample(range(120), rng.randrange(0, 6)):
            copy[at] = f"new{rng.random()}"
        out.append(" ".join(copy))
    return out


def test_exact_copies_differ_only_in_white_space(spark):
    got = by_id(exact_groups(documents(spark, [
        (5, "a  b"), (3, "a\nb"), (9, "a b"), (4, "A b"), (1, None), (2, ""), (7, " "), (8, "a b")])))
    assert [got[i]["keep_id"] for i in (5, 3, 9)] == [3, 3, 3] and got[9]["group_size"] == 3
    assert {i for i, r in got.items() if r["kept"]} == {1, 3, 4, 7, 8}
    assert got[2]["keep_id"] == 1
    assert got[9]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()


def test_one_text_in_most_rows(spark):
    rows = [(i, "the same text") for i in range(2000)] + [(5000 + i, prose(i, 20)) for i in range(100)]
    got = by_id(exact_groups(documents(spark, rows), salts=4))
    assert len(got) == 2100 and got[1999]["group_size"] == 2000 and sum(r["kept"] for r in got.values()) == 101


def test_rows_that_stay_keep_their_columns(spark):
    docs = documents(spark, [(1, "a b"), (2, "a  b"), (3, None)])
    for stay in (without_copies(docs), without_near_copies(docs)):
        assert stay.columns == docs.columns and {r["doc_id"] for r in stay.collect()} == {1, 3}


def test_fingerprints_never_differ_in_more_bits_than_the_sets_in_shingles():
    rng = random.Random(5)
    base = [str(rng.randrange(10_000)) for _ in range(800)]
    sets = [shingle_set(" ".join(w if rng.random() > rate else "changed" for w in base[:size]))
            for size in (3, 60, 800) for rate in (0, 0.01, 0.05, 0.5)] + [shingle_set(None)]
    for x in sets:
        for y in sets:
            bits = sum(int(v).bit_count() for v in (parity(x) ^ parity(y)).view("uint64"))
            assert bits <= len(set(x.tolist()) ^ set(y.tolist()))


def test_fingerprints_of_different_lengths_keep_the_bound(spark):
    words = [f"w{i}" for i in range(9000)]
    sets = [shingle_set(" ".join(words[a:b])) for a, b in ((0, 900), (0, 1020), (0, 1100), (0, 2500), (4000, 6500), (0, 9000))]
    rows = [(i, parity(s).tolist()) for i, s in enumerate(sets)]
    prints = spark.createDataFrame(rows, "i int, p array<long>")
    found = prints.alias("x").join(prints.alias("y"), F.col("x.i") <= F.col("y.i")).select(
        "x.i", F.col("y.i").alias("j"), differing_bits(F.col("x.p"), F.col("y.p")).alias("there"),
        differing_bits(F.col("y.p"), F.col("x.p")).alias("back")).collect()
    assert len({len(p) for _, p in rows}) > 3
    for i, j, there, back in found:
        assert there == back <= len(set(sets[i].tolist()) ^ set(sets[j].tolist()))
        assert i != j or there == 0
    # Large sets without common shingles are told apart.
    assert next(there for i, j, there, _ in found if (i, j) == (3, 4)) * 175 > 25 * (len(sets[3]) + len(sets[4]))


def test_similar_groups_equal_brute_force(spark):
    texts = edited_copies(1, 40) + edited_copies(2, 3) + [prose(9, n) for n in (1, 3, 4, 5, 6, 7)]
    # A passage that many otherwise different texts share.
    texts += [f"{prose(50, 40)} {prose(100 + i, 60)}" for i in range(70)] + [None, "", " ", "A b C", "a B c"]
    random.Random(0).shuffle(texts)
    got = by_id(similar_groups(documents(spark, list(enumerate(texts)))))
    want = components(dict(enumerate(texts)))
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in enumerate(texts)}


def test_the_comparison_within_large_groups_is_compiled(spark, capsys):
    # The JVM only interprets methods of over 8,000 bytes, which is many times slower.
    crowd = spark.range(9).selectExpr("id % 2 shingle", "id", "10L size", "id component", "0L largest",
                                      "array_repeat(id, 16) brief", "array_repeat(id, 64) longer")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        _unconnected(crowd.hint("merge"), 75).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_three_similar_texts_equal_brute_force(spark):
    texts, want = {}, {}
    for trio in range(400):
        rng, words = random.Random(trio), [f"{trio}w{i}" for i in range(14)]
        # Passages of one short text, many of them close to the limit of similarity.
        copies = {3 * trio + i: " ".join(words[rng.randrange(3):14 - rng.randrange(3)]) for i in range(3)}
        texts |= copies
        want |= components(copies)
    got = by_id(similar_groups(documents(spark, list(texts.items()))))
    assert {i: r["component_id"] for i, r in got.items()} == want


def removed_by_brute_force(texts: dict, size: int) -> dict:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k:k + size] for b in data.values() for k in range(len(b) - size + 1))
    out = {}
    for i, b in data.items():
        gone = set()
        for k in range(len(b) - size + 1):
            if seen[b[k:k + size]] > 1:
                gone.update(range(k, k + size))
        out[i] = bytes(c for k, c in enumerate(b) if k not in gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcdé ", k=n)) for n in (39, 40, 41, 60, 150, 400)]
    texts = {i: "".join(rng.choice([*shared, "".join(rng.choices("abcdefgh", k=rng.randrange(5, 90)))])
                        for _ in range(rng.randrange(1, 6))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "ab" * 90, 103: "x" * 300, 104: "x" * 40, 105: "short"}
    got = by_id(without_repeated_passages(documents(spark, list(texts.items())), passage=40))
    assert {i: bytes(r["kept"]) for i, r in got.items()} == removed_by_brute_force(texts, 40)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    for groups in (exact_groups(docs), similar_groups(docs), without_repeated_passages(docs)):
        assert groups.count() == docs.count()
    assert by_id(similar_groups(docs))[8]["component_id"] == 7
    empty = docs.limit(0)
    for groups in (exact_groups(empty), similar_groups(empty), without_repeated_passages(empty)):
        assert groups.collect() == []
