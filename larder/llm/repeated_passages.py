"""Removing passages that occur more than once, by hashes of passages at sampled positions.

A suffix array of every byte would hold many times the corpus. Here only some
positions have a rank: in every stretch of 400 bytes, the one where the
smallest of all 200-byte hashes begins. Equal stretches sample equal places,
so none is missed. A rank is a hash taken from the text itself. Positions with
a rank of their own drop out; the text around the rest is ranked again, first in
blocks of neighbouring passages, then passage by passage, until it is known to
be repeated or not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.lineage import written
from larder.llm.shingles import BYTE_VALUES, byte_powers, mixed, prefix_hashes
from larder.sources.files import read_table

PASSAGE_BYTES = 400
# Passages that begin at neighbouring bytes are ranked together in blocks of this many.
BLOCK = 16
# Bits for a position within a document; the others order the hashes that positions are sampled by.
POSITION_BITS = np.uint64(31)
# Positions that need the text again are broadcast up to this number (about 100 MB), and joined by a shuffle beyond it.
BROADCAST_PLACES = 2_000_000


class Ranks:
    """Names of any stretch of one text: equal stretches have equal names."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.sums = prefix_hashes(BYTE_VALUES[np.frombuffer(text, np.uint8)])
        self.rescale = byte_powers(self.size + 1)[1]

    def name(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.rescale[begin])

    def pair(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of both halves, which together tell stretches apart beyond doubt."""
        middle = (begin + end) // 2
        return self.name(begin, middle), self.name(middle, end)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    size, count = 1, len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:width - size + count])


def sampled_positions(ranks: Ranks, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions, and for each the first and last passage that it was sampled for."""
    half, count = passage // 2, ranks.size - passage + 1
    starts = np.arange(ranks.size - half + 1)
    order = ranks.name(starts, starts + half) >> POSITION_BITS << POSITION_BITS | starts.astype(np.uint64)
    at = (_smallest(order, passage - half + 1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[first], first, np.append(first[1:], count) - 1


def _sample(doc, text: bytes, passage: int) -> dict:
    """Sampled positions: ranked by half a passage, and the names of all text that they were sampled for."""
    ranks = Ranks(text)
    at, first, last = sampled_positions(ranks, passage)
    return _rows(doc, ranks.name(at, at + passage // 2), ranks.pair(first, last + passage), at, first, last)


def _blocks(doc, text: bytes, passage: int, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> dict:
    """The passages of each place in blocks: ranked by what all passages of a block share, and their whole text.

    Blocks are counted from the sampled position, so equal passages of
    different documents lie in corresponding blocks.
    """
    ranks = Ranks(text)
    low, high = (at - last) // BLOCK, (at - first) // BLOCK
    place = np.repeat(np.arange(len(at)), high - low + 1)
    number = np.arange(len(place)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[place]
    end = at[place] - number * BLOCK
    begin = end - BLOCK + 1
    rank = ranks.name(end, begin + passage)
    begin, end = np.maximum(begin, 0), np.minimum(end, len(text) - passage)
    return _rows(doc, rank, ranks.pair(begin, end + passage), at[place], begin, end)


def _passages(doc, text: bytes, passage: int, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> dict:
    """Every single passage of each place, ranked by its first half."""
    ranks = Ranks(text)
    place = np.repeat(np.arange(len(at)), last - first + 1)
    begin = np.arange(len(place)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[place]
    return _rows(doc, ranks.name(begin, begin + passage // 2), ranks.pair(begin, begin + passage), at[place], begin, begin)


def _rows(doc, rank: np.ndarray, names: tuple[np.ndarray, np.ndarray], at: np.ndarray, first: np.ndarray,
          last: np.ndarray) -> dict:
    left, right = names
    return {"id": np.full(len(at), doc), "rank": rank.view(np.int64), "left": left.view(np.int64),
            "right": right.view(np.int64), "at": at, "first": first, "last": last}


def _ranked(texts: DataFrame, passage: int, rank: Callable[..., dict], places: DataFrame | None = None) -> DataFrame:
    """The rows of ``rank`` for each text, or for the given places of each text that has some."""
    if places is not None:
        few = places.count() <= BROADCAST_PLACES
        places = places.groupBy("id").agg(F.collect_list(F.struct("at", "first", "last")).alias("places"))
        texts = texts.join(F.broadcast(places) if few else places, "id")
    id_type = texts.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, content, *place in batch.itertuples(index=False, name=None):
                content = bytes(content)
                if len(content) >= passage:
                    given = [np.array([p[k] for p in place[0]]) for k in ("at", "first", "last")] if place else []
                    found.append(rank(doc, content, passage, *given))
            if found:
                yield pd.DataFrame({c: np.concatenate([f[c] for f in found]) for c in found[0]})

    schema = f"id {id_type}, rank long, left long, right long, at long, first long, last long"
    return written(texts.mapInPandas(rows, schema))


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is known after ranking ``rows``: places whose whole text is repeated, and places still open.

    A rank that occurs once ends there. Where all text behind a repeated rank
    is equal it is settled too; else one place of each different text stays open.
    """
    repeated = rows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    rows = written(rows.join(repeated, "rank"))
    # Neighbouring places can reach the same block; it is repeated only where it begins in two places.
    begins = F.struct("id", "first")
    texts = rows.groupBy("rank", "left", "right").agg(
        (F.min(begins) != F.max(begins)).alias("again"), F.min(F.struct("id", "at", "first", "last")).alias("place"))
    settled = rows.join(texts.where("again").select("rank", "left", "right"), ["rank", "left", "right"])
    differing = texts.groupBy("rank").agg(F.count("*").alias("texts")).where("texts > 1")
    return settled.select("id", "first", "last"), written(texts.join(differing, "rank").select("place.*"))


def _merge(stretches: np.ndarray) -> list[dict]:
    """Overlapping and touching stretches joined, in order."""
    out: list[dict] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in stretches):
        if out and begin <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"begin": begin, "end": end})
    return out


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       passage: int = PASSAGE_BYTES) -> DataFrame:
    """Stretches of each text made up of ``passage`` bytes that begin anywhere else too.

    Returns ``id_col, removed`` (array of ``begin, end`` in bytes, in order) for
    the documents that have some. Texts are taken as UTF-8; null texts, texts
    shorter than a passage and rows without an id have none. Ids must be unique.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("content"))
    whole, places = _settle(_ranked(texts, passage, _sample))
    in_blocks, places = _settle(_ranked(texts, passage, _blocks, places))
    single, _ = _settle(_ranked(texts, passage, _passages, places))
    found = whole.unionByName(in_blocks).unionByName(single)
    stretch = F.struct(F.col("first").alias("begin"), (F.col("last") + passage).alias("end"))
    # As many as one document has at most.
    found = found.groupBy("id").agg(F.collect_set(stretch).alias("removed"))

    @F.pandas_udf("array<struct<begin: long, end: long>>")
    def merged(stretches: pd.Series) -> pd.Series:
        return stretches.map(_merge)

    return found.select(F.col("id").alias(id_col), merged("removed").alias("removed"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              passage: int = PASSAGE_BYTES) -> DataFrame:
    """``id_col, n_bytes, removed, kept`` for every row: what :func:`repeated_stretches` removes and the bytes left.

    ``kept`` is binary, as a stretch may begin inside a character. Null counts as empty text.
    """
    removed = repeated_stretches(docs, id_col, text_col, passage).withColumnRenamed(id_col, "removed_id")
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(id_col, content.alias("content")).join(removed, F.col(id_col) == F.col("removed_id"), "left")
    # The stretches between the removed ones, the last one to the end.
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
    ends = F.concat(F.col("removed.begin"), F.array(F.octet_length("content").cast("long")))
    parts = F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("begin"), e.alias("end")))
    kept = F.aggregate(parts, F.lit(b""), lambda text, p: F.concat(
        text, F.substring("content", (p["begin"] + 1).cast("int"), (p["end"] - p["begin"]).cast("int"))))
    return rows.select(
        id_col, F.octet_length("content").cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array().cast("array<struct<begin: long, end: long>>")).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("content")).otherwise(kept).alias("kept"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once repeated passages are removed."""
    parts = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["begin"])
    return parts.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
