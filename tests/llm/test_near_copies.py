"""Near copies found by bottom-k sketches, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from odd_rows import documents, odd_documents, prose
from test_deduplication import by_id, components, edited_copies, shingles

from larder.llm.bottom_k import near_copies
from larder.llm.marks import is_marked, marked_hashes


def assert_equals_brute_force(spark, texts: list) -> None:
    got = by_id(near_copies(documents(spark, list(enumerate(texts)))))
    want = components(dict(enumerate(texts)), 85)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in enumerate(texts)}
    assert {i for i, r in got.items() if r["kept"]} == {i for i, c in want.items() if i == c}


def test_copies_and_shared_passages_equal_brute_force(spark):
    texts = edited_copies(1, 40) + edited_copies(2, 3) + [prose(9, n) for n in (1, 3, 4, 5, 6, 7)]
    texts += [f"{prose(50, 40)} {prose(100 + i, 60)}" for i in range(70)] + [None, "", " ", "A b C", "a B c"]
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(spark, texts)


def test_cuttings_of_one_text_equal_brute_force(spark):
    rng, words = random.Random(3), prose(1, 400).split()
    # Many cuttings share most of their shingles with each other, but not with the typical one.
    texts = [" ".join(words[a:a + n]) for a, n in ((rng.randrange(0, 300), rng.randrange(20, 100)) for _ in range(150))]
    assert_equals_brute_force(spark, texts)


def test_short_texts_near_the_limit_equal_brute_force(spark):
    texts = []
    for group in range(150):
        rng = random.Random(group)
        words = [f"{group}w{i}" for i in range(rng.choice((14, 40, 62, 70)))]
        texts += [" ".join(words[rng.randrange(4):len(words) - rng.randrange(4)]) for _ in range(3)]
    assert_equals_brute_force(spark, texts)


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    got = near_copies(docs).collect()
    assert len(got) == docs.count() and {r["doc_id"] for r in got if not r["kept"]} == {8}
    assert near_copies(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        near_copies(docs, percent=80)


def test_bitmap_marks_its_hashes_and_few_others(spark):
    rng = np.random.default_rng(1)
    inside, outside = rng.integers(-2**63, 2**63 - 1, (2, 5000))
    bitmap = marked_hashes(spark.createDataFrame([(int(h),) for h in inside], "h long"))
    assert is_marked(inside, bitmap).all() and is_marked(outside, bitmap).mean() < 0.1
    assert not is_marked(outside, marked_hashes(spark.createDataFrame([], "h long"))).any()
