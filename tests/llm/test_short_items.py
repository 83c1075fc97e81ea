"""Short benchmark items inside longer documents, with every choice of replaced words."""

from __future__ import annotations

from itertools import combinations

from odd_rows import documents, prose

from larder.llm.leaks import find_leaks


def test_short_items_are_found_whatever_words_are_replaced(spark):
    items, rows, wanted = [], [], set()
    for size in range(1, 13):
        words = prose(size, size).split()
        items.append((size, " ".join(words)))
        for replaced in range(size // 4 + 1 if size >= 7 else 1):
            for places in combinations(range(size), replaced):
                text = " ".join("other" if i in places else w for i, w in enumerate(words))
                rows.append((len(rows), f"{prose(50, 9)} {text} {prose(51, 4)}"))
                wanted.add((len(rows) - 1, size))
    # One word off is too much for the shortest items.
    rows += [(len(rows) + size, " ".join([*prose(size, size).split()[1:], "other"])) for size in range(1, 7)]
    found = find_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == wanted
