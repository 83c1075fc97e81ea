"""Packing tokenised documents into training sequences of a fixed length.

Each task keeps a fixed number of open sequences and places what comes in
best-fit. When nothing fits, the fullest sequence is topped up with the head
of the incoming piece and closed, so closed sequences have no padding. What
the tasks still hold open at their end is merged afterwards.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.lineage import fixed
from larder.llm.tokenizer import encoder, read_tokenizer
from larder.sources.files import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
OPEN_SEQUENCES = 32
PIECES_PER_MERGE = 20_000

PIECE_COLUMNS = ("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
PIECE_SCHEMA = ("id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
# Sequences closed by the merge are numbered above all others.
MERGED = 1 << 62


class OpenSequences:
    """A bounded set of unfinished sequences; finished ones go to ``done``."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.by_gap: list[tuple[int, int]] = []  # (free tokens, sequence), fullest first
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def place(self, doc, start: int, end: int, crc32, doc_tokens: int) -> None:
        """Put tokens ``start`` to ``end`` of a document into sequences; ``crc32(start, end)`` sums up ids."""
        while end - start >= self.size:
            self.done.append((doc, start, self.size, crc32(start, start + self.size), doc_tokens, self._new(), 0))
            start += self.size
        while start < end:
            at = bisect_left(self.by_gap, (end - start, -1))
            if at < len(self.by_gap):
                gap, sequence = self.by_gap.pop(at)
            elif len(self.by_gap) < self.most:
                gap, sequence = self.size, self._new()
                self.pieces[sequence] = []
            else:
                gap, sequence = self.by_gap.pop(0)
            taken = min(gap, end - start)
            piece = (doc, start, taken, crc32(start, start + taken), doc_tokens, sequence, self.size - gap)
            self.pieces[sequence].append(piece)
            start += taken
            if taken == gap:
                self.done += self.pieces.pop(sequence)
            else:
                insort(self.by_gap, (gap - taken, sequence))

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def take_done(self) -> list[tuple]:
        done, self.done = self.done, []
        return done

    def take_open(self) -> list[tuple]:
        return [p for pieces in self.pieces.values() for p in pieces]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
         end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Place every token of every document, and ``end_id`` after it, in a sequence of ``sequence_tokens``.

    Returns one row per piece: ``id_col, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. A sequence is its pieces in order of ``offset``; only
    merged leftovers need padding. Null and empty texts give one piece with the
    end id alone. Repeated rows are packed as often as they occur, null ids
    included; an empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(shared.value)
        sequences = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc, text in zip(batch["id"].array, batch["text"].array):
                ids = tokens.ids("" if text is None or text is pd.NA or text != text else text)
                ids.append(end_id)
                view = memoryview(ids)
                sequences.place(doc, 0, len(ids), lambda a, b: zlib.crc32(view[a:b]), len(ids))
            yield _frame(sequences.take_done(), False)
        yield _frame(sequences.take_open(), True)

    schema = PIECE_SCHEMA.format(id_type=id_type)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    placed = fixed(texts.mapInPandas(pieces, f"{schema}, is_open boolean"))
    leftover = placed.where("is_open").drop("is_open")
    tasks = 1 + leftover.count() // PIECES_PER_MERGE

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = [row for batch in batches for row in batch.itertuples(index=False, name=None)]
        left.sort(key=lambda p: (-p[2], str(p[0]), p[1]))
        yield _merged(left, sequence_tokens, MERGED + (TaskContext.get().partitionId() << 32))

    merged = leftover.repartition(tasks, "id", "start").mapInPandas(merge, schema)
    return placed.where("not is_open").drop("is_open").unionByName(merged).withColumnRenamed("id", id_col)


def _merged(pieces: list[tuple], size: int, first_id: int) -> pd.DataFrame:
    """Whole pieces, longest first, each in the fullest sequence that still has room for it."""
    by_gap: list[tuple[int, int]] = []
    out, next_id = [], first_id
    for doc, start, length, crc32, doc_tokens, _, _ in pieces:
        at = bisect_left(by_gap, (length, -1))
        if at < len(by_gap):
            gap, sequence = by_gap.pop(at)
        else:
            gap, sequence, next_id = size, next_id, next_id + 1
        out.append((doc, start, length, crc32, doc_tokens, sequence, size - gap))
        insort(by_gap, (gap - length, sequence))
    return pd.DataFrame(out, columns=PIECE_COLUMNS)


def _frame(pieces: list[tuple], is_open: bool) -> pd.DataFrame:
    return pd.DataFrame(pieces, columns=PIECE_COLUMNS).assign(is_open=is_open)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))
