"""Documents whose sets of word shingles resemble each other, found by an exact similarity join.

All shingles have one global order: rare ones first, then by hash. Two sets
that are similar enough share a shingle among the first few of each, which
gives the candidates. To verify them the order is cut into fragments; the
shingles that a pair has in common are counted fragment by fragment and added
up, so no task needs whole sets.

Documents that share a shingle are all compared with each other where they are
few. Where they are many, links are needed only as far as they connect documents.
A first round then compares each document with two others per shingle, one of
them the document with the fewest shingles of its own, which most members of a
group of near copies resemble. The second round takes up whatever shares such a
shingle and is not connected yet, so no link between two components is lost. In
both rounds a short fingerprint of each set gives a lower bound of the shingles
that only one of two documents has, and texts are cut only for pairs that may be
similar by this bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.lineage import Passing, written
from larder.llm.shingles import shingle_set
from larder.sources.files import read_table

SIMILARITY_PERCENT = 75
FRAGMENTS = 16
# Shingles that occur in more documents than this go last in the global order. They are marked in a bitmap of
# fixed size; any shingle marked by mistake only moves back too, in every document alike.
FREQUENT = 10
BITMAP_BITS = 1 << 23
# Shingles counted together before rare ones are forgotten.
COUNTED_SHINGLES = 4_000_000
# 64-bit numbers in a set's fingerprint, at least. Larger sets have longer ones, or else all their bits were random.
PARITY_WORDS = 16
# Those of sets too large for the shortest, with bits to spare for 7,000 shingles.
LONGER_WORDS = 64
# Texts cut into fragments at once.
CUT_TEXTS = 500
# Pairs are broadcast up to this number (about 25 MB), and joined by a shuffle beyond it.
BROADCAST_PAIRS = 500_000


def _place(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(BITMAP_BITS - 1)


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Bitmap of the shingles that occur often, from all ``texts`` (columns ``id, content``)."""

    def count(sets: list[np.ndarray]) -> pd.DataFrame:
        hashes = np.sort(np.concatenate([*sets, np.empty(0, np.uint64)]))
        begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, int)
        counts = np.diff(np.append(begins, len(hashes)))
        return pd.DataFrame({"shingle": hashes[begins[counts > 1]].view(np.int64), "n": counts[counts > 1]})

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, size = [], 0
        for batch in batches:
            for text in batch["content"]:
                sets.append(shingle_set(text))
                size += len(sets[-1])
                if size >= COUNTED_SHINGLES:
                    yield count(sets)
                    sets, size = [], 0
        yield count(sets)

    found = texts.select("content").mapInPandas(counts, "shingle long, n long")
    found = found.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT)
    found = found.select(F.col("shingle").bitwiseAND(BITMAP_BITS - 1).alias("place"))
    # One row per 64 bits of the bitmap at most.
    words = found.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def _first_shingles(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles, first in the global order, of which any similar set has one among its own: rare, frequent."""
    size = len(shingles) - (percent * len(shingles) + 99) // 100 + 1 if len(shingles) else 0
    late = frequent[_place(shingles)]
    rare = shingles[~late][:size]
    return rare.view(np.int64), shingles[late][:size - len(rare)].view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint of a set: for each bit, whether an odd number of its shingles falls on it.

    Two sets differ in at least as many shingles as their fingerprints in bits.
    The number of bits is a power of two and not below the size of the set.
    """
    bits = max(64 * PARITY_WORDS, 1 << (len(shingles) - 1).bit_length() if len(shingles) else 0)
    places = ((shingles >> np.uint64(24)) & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def brief_parity(fingerprint: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """The fingerprint as if it had been made shorter: bits that then fall on one place add modulo 2."""
    return np.bitwise_xor.reduce(fingerprint.reshape(-1, words), axis=0)


def _folded(x: Column, y: Column) -> Column:
    """Fingerprint ``x`` as if it had been made as short as ``y``: bits that then fall on one place add modulo 2."""
    blocks = F.sequence(F.lit(1), F.size(x), F.size(y))
    short = F.aggregate(blocks, F.transform(y, lambda _: F.lit(0).cast("long")), lambda done, at: F.zip_with(
        done, F.slice(x, at, F.size(y)), lambda v, w: v.bitwiseXOR(w)))
    return F.when(F.size(x) > F.size(y), short).otherwise(x)


def brief_difference(x: Column, y: Column, words: int = PARITY_WORDS) -> Column:
    """In how many bits two fingerprints of ``words`` numbers differ; null if there is none."""
    return sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(words)), F.lit(0))


def _bits_between(x: Column, y: Column) -> Column:
    """In how many bits two fingerprints of one length differ; null if there is none.

    A loop, as spelling out each of many numbers makes code too long for the JVM to compile.
    """
    return F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda n, more: n + more)


def differing_bits(x: Column, y: Column) -> Column:
    """In how many bits two fingerprints differ, the longer one folded to the length of the other."""
    return F.when(F.greatest(F.size(x), F.size(y)) == PARITY_WORDS, brief_difference(x, y)).otherwise(
        _bits_between(_folded(x, y), _folded(y, x)))


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether the fingerprints and sizes of rows ``x`` and ``y`` leave room for the similarity."""
    return _room(differing_bits(F.col(f"{x}.parity"), F.col(f"{y}.parity")), x, y, percent)


def _room(differing: Column, x: str, y: str, percent: int) -> Column:
    """Whether rows ``x`` and ``y`` can be similar when at least so many shingles are in one of them only."""
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _similar(a: Column | str, b: Column | str, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def shared_shingles(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """For ``pairs`` (columns ``a, b``) how many shingles both texts have, counted by fragment and added up.

    Returns ``a, b, shared``, without pairs that have no fragment in common.
    Within a fragment, which fixes four bits of each hash, shingles are told
    apart by 32 more.
    """
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    compared = ends.select("id").distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        ends, compared = F.broadcast(ends), F.broadcast(compared)
    bits = np.uint64(64 - FRAGMENTS.bit_length() + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CUT_TEXTS):
                texts_at, rows = batch.slice(at, CUT_TEXTS), []
                for place, text in enumerate(texts_at.column(1)):
                    shingles = shingle_set(text.as_py())
                    begins = np.searchsorted(shingles >> bits, np.arange(FRAGMENTS + 1, dtype=np.uint64))
                    small = (shingles >> (bits - np.uint64(32))).astype(np.uint32)
                    rows += [(place, i, small[x:y].tobytes()) for i, (x, y) in enumerate(zip(begins, begins[1:])) if x < y]
                places, fragments, parts = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([
                    texts_at.column(0).take(pa.array(places, pa.int64())), pa.array(fragments, pa.int32()), pa.array(parts, pa.binary()),
                ], ["id", "fragment", "part"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, part_before = None, b""
        for batch in batches:
            rows = []
            for a, b, fragment, node, part in batch.itertuples(index=False, name=None):
                if before == (a, b, fragment, a) and node == b:
                    sets = np.frombuffer(part_before, np.uint32), np.frombuffer(part, np.uint32)
                    rows.append((a, b, len(np.intersect1d(*sets))))
                before, part_before = (a, b, fragment, node), part
            yield pd.DataFrame(rows, columns=["a", "b", "shared"])

    kind = texts.schema["id"].dataType.simpleString()
    parts = texts.join(compared, "id").select("id", "content").mapInArrow(cut, f"id {kind}, fragment int, part binary")
    parts = parts.join(ends, "id").select("a", "b", "fragment", "id", "part")
    parts = parts.repartition("a", "b", "fragment").sortWithinPartitions("a", "b", "fragment", "id")
    counts = parts.mapInPandas(count, f"a {kind}, b {kind}, shared long")
    return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (columns ``a, b``) whose sizes and fingerprints in ``sets`` don't rule them out, with ``size_a, size_b``."""
    ends = sets.select("id", "size", "parity")
    found = pairs.join(ends.alias("x"), F.col("a") == F.col("x.id")).join(ends.alias("y"), F.col("b") == F.col("y.id"))
    return found.where(_similar("x.size", "y.size", percent) & _may_be_similar("x", "y", percent)).select(
        "a", "b", F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b")).distinct()


def _links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (columns ``a, b, size_a, size_b``) that are similar."""
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return pairs.join(shared_shingles(texts, pairs), ["a", "b"]).where(100 * F.col("shared") >= percent * either).select("a", "b")


def _groups(places: DataFrame) -> DataFrame:
    """Documents that share a shingle (columns ``shingle, id``), each with the group's size ``n`` and up to ``FREQUENT - 1`` others before it."""
    group = Window.partitionBy("shingle")
    before = [F.lag("id", i).over(group.orderBy("id")) for i in range(1, FREQUENT)]
    return places.select("shingle", "id", F.count("*").over(group).alias("n"), F.array_compact(F.array(*before)).alias("before")).where("n > 1")


def _large_groups(places: DataFrame) -> DataFrame:
    """Documents that share a shingle with many, each with the group's most typical document, its largest one and its size.

    Groups are summed up before the shuffle, and a join that Spark can split
    brings the sums back.
    """
    sums = places.groupBy("shingle").agg(
        F.min(F.struct("own", "id", "size")).alias("typical"), F.max(F.struct("size", "id")).alias("other"), F.count("*").alias("n"))
    found = places.join(sums.where("n > 1"), "shingle")
    return found.select("shingle", "id", "size", *[_without_order(c).alias(c) for c in ("typical", "other")], "n")


def _without_order(document: str) -> Column:
    return F.struct(F.col(document)["id"].alias("id"), F.col(document)["size"].alias("size"))


def _unconnected(crowd: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x, y`` from different components that share a shingle and may be similar by size and shorter fingerprints."""
    return crowd.where("component <> largest").alias("x").join(crowd.alias("y"), "shingle").where(
        (F.col("x.component") != F.col("y.component")) & _similar("x.size", "y.size", percent)
        & _room(brief_difference(F.col("x.brief"), F.col("y.brief")), "x", "y", percent)
        & F.coalesce(_room(_bits_between(F.col("x.longer"), F.col("y.longer")), "x", "y", percent), F.lit(True)))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every document.

    Two documents are linked when they share at least ``percent`` of the
    distinct five-word shingles that either has; ``component_id`` is the smallest
    id that links lead to. A text of fewer than five words is one shingle; null
    and empty texts have none and stay alone, and so do rows without an id. Ids
    are taken to be unique: rows that repeat one are joined as one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    frequent = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent_shingles(texts)))

    kind = texts.schema["id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.unpackbits(frequent.value).astype(bool)
        for batch in batches:
            for at in range(0, batch.num_rows, CUT_TEXTS):
                part = batch.slice(at, CUT_TEXTS)
                sets = [shingle_set(t.as_py()) for t in part.column(1)]
                firsts = [_first_shingles(s, late, percent) for s in sets]
                prints, longs = [parity(s) for s in sets], pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(prints, longs), pa.array([brief_parity(p) for p in prints], longs),
                    pa.array([brief_parity(p, LONGER_WORDS) if len(p) >= LONGER_WORDS else None for p in prints], longs),
                    pa.array([100 * len(rare) // max(1, len(rare) + len(frequent)) for rare, frequent in firsts], pa.int32()),
                    pa.array([rare for rare, _ in firsts], longs), pa.array([frequent for _, frequent in firsts], longs),
                ], ["id", "size", "identity", "parity", "brief", "longer", "own", "rare", "frequent"])

    sets = written(texts.mapInArrow(
        summarise, f"id {kind}, size long, identity binary, parity array<long>, brief array<long>, longer array<long>, "
        "own int, rare array<long>, frequent array<long>"))
    firsts = sets.where("size > 0 and id is not null")
    # Equal sets are linked as they are; one of them stands for all.
    same = firsts.groupBy("identity", "size").agg(F.min("id").alias("a"))
    copies = firsts.select("id", "identity", "size").join(same, ["identity", "size"]).where("id <> a").select("a", F.col("id").alias("b"))
    with Passing(docs.sparkSession) as passing:
        copies = passing.written(copies)
        single = firsts.join(copies, firsts["id"] == copies["b"], "left_anti")
        small = passing.written(_groups(single.select("id", F.explode("rare").alias("shingle"))))
        # Near copies share many shingles, so the same documents before one are taken once.
        near = small.where(F.col("n") <= FREQUENT).select("id", "before").distinct().select(F.explode("before").alias("a"), F.col("id").alias("b"))
        known = single.select("id", "size", "own")
        large = single.select("id", "size", "own", F.explode("frequent").alias("shingle")).unionByName(
            small.where(F.col("n") > FREQUENT).select("id", "shingle").join(known, "id"))
        shared = passing.written(_large_groups(large))
        star = shared.select("id", F.explode(F.array("typical.id", "other.id")).alias("other")).where("other <> id")
        pairs = near.unionByName(star.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))).distinct()
        pairs = passing.written(_plausible(pairs, sets, percent))
        links = passing.written(_links(texts, pairs, percent))

        # Where many documents share a shingle, some may not have been compared. Only members of different components
        # still need to be, and one of the two is always outside the group's largest component.
        component = connected_components(links)
        crowd = shared.where("n > 2").select("shingle", "id", "size").join(component, F.col("id") == F.col("node"), "left")
        crowd = crowd.select("shingle", "id", "size", F.coalesce("component", "id").alias("component"))
        parts = crowd.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        largest = parts.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
        crowd = crowd.join(largest.where("parts > 1"), "shingle").select("shingle", "id", "size", "component", "largest")
        crowd = passing.written(crowd.join(sets.select("id", "brief", "longer"), "id"))
        # The join itself rules pairs out by their brief fingerprints, so it makes no row for them.
        rest = _unconnected(crowd, percent)
        rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        rest = passing.written(_plausible(rest.join(pairs, ["a", "b"], "left_anti"), sets, percent))
        links = links.unionByName(_links(texts, rest, percent)).unionByName(copies)

        component = connected_components(links)
    return sets.join(component, sets["id"] == component["node"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of similar documents, with all their columns."""
    groups = similar_groups(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
    dropped = groups.select(F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"]), "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with similar texts."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
