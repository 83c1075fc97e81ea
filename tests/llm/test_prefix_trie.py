"""Prefix tries of made-up conversations against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from larder.llm.prefix_trie import prefix_trie, turn_sequences


def brute_force(talks: dict) -> tuple[dict, dict]:
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
            if depth:
                children[talks[conv][:depth - 1]].add(talks[conv][:depth])
    leaves, saved, nodes, ends = {}, {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        name = members[node][0], len(node)
        nodes[name] = (members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node])
        if own := [c for c in members[node] if len(talks[c]) == len(node)]:
            ends[name] = own
    return nodes, ends


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    rng, talks = random.Random(seed), {}
    for conv in rng.sample(range(10_000), 400):
        # A third of the conversations is the same one, others share long beginnings.
        size = 5 if rng.random() < 0.3 else rng.choice((1, 2, 17, 33, 40))
        talks[conv] = tuple(("user", "ab" if size == 5 or rng.random() < 0.95 else f"t{rng.randrange(3)}") for _ in range(size))
    rows = [(c, t, *turn, 0) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    trie = prefix_trie(turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")))
    nodes, ends = brute_force(talks)
    found = trie.nodes.collect()
    assert len(found) == len(nodes) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == nodes
    got = defaultdict(list)
    for conv, depth, part in sorted(map(tuple, trie.ends.collect()), key=lambda r: r[2][0]):
        got[conv, depth] += part
    assert got == ends


def test_odd_turns_and_empty_table(spark):
    rows = [(1, None, "user", None), (1, 1, None, "b"), (1, 1, None, "b"), (2, 3, "user", ""), (None, 1, "user", "lost"), (3, 0, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, _ = brute_force({1: (("user", ""), ("", "b"), ("", "b")), 2: (("user", ""),), 3: (("", ""),)})
    assert {tuple(r)[:2]: tuple(r)[2:] for r in prefix_trie(turn_sequences(turns)).nodes.collect()} == nodes
    assert prefix_trie(turn_sequences(turns.limit(0))).nodes.collect() == []
