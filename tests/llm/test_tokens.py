"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import os
import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import documents, odd_documents, prose
from tokenizers import Tokenizer

from larder.llm.packing import pack
from larder.llm.token_counts import WordCounts, frequent_word_counts, with_token_counts
from larder.llm.tokenizer import encoder, read_tokenizer


SOURCE = read_tokenizer()
LIBRARY = Tokenizer.from_buffer(SOURCE.content)
COUNTS = WordCounts(frequent_word_counts(SOURCE), encoder(SOURCE), 50)
PARTS = st.sampled_from([" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "it's", "don'T", "x1", "<|endoftext|>",
                         "é", "é", "文字", "🙂", "...", "$$$", "​", "²", "Ⅷ"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(PARTS, st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=4)), max_size=12).map("".join))
def test_ids_and_counts_equal_the_library(text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    assert encoder(SOURCE).ids(text).tolist() == want
    assert COUNTS.of_text(text) == len(want)

def test_counts_of_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("n", "n_tokens")
    for row in with_token_counts(docs).collect():
        assert row["n_tokens"] == len(LIBRARY.encode(row["text"] or "", add_special_tokens=False).ids)
    assert with_token_counts(docs.limit(0)).collect() == []


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_files(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    counts = {r["doc_id"]: r["n_tokens"] for r in with_token_counts(
        documents(spark, [(1, "Some words here"), (2, None)]), tokenizer_path=path).collect()}
    assert counts[1] >= 3 and counts[2] == 0


def test_packing_places_every_token_once(spark):
    rows = [(i, prose(i, 1 + 37 * i % 400)) for i in range(200)]
    docs = documents(spark, rows).union(odd_documents(spark).where("doc_id > 8").selectExpr(
        "doc_id + 1000 as doc_id", "text", "id", "size", "n", "words", "content"))
    ids = {r["doc_id"]: array("I", [*LIBRARY.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in docs.collect()}
    pieces = pack(docs, sequence_tokens=256, open_sequences=4).collect()
    covered = {}
    for p in pieces:
        part = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert len(part) == p["length"] and zlib.crc32(part) == p["ids_crc32"] and p["doc_tokens"] == len(ids[p["doc_id"]])
        covered.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
    for doc, parts in covered.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == len(ids[doc])
    assert covered.keys() == ids.keys()
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) >= 0.98 * 256 * len(sequences)


def test_packing_of_an_empty_table(spark):
    assert pack(documents(spark, [(1, "x")]).limit(0)).collect() == []
