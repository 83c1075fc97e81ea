"""Near copies of documents, found by sketches that keep the smallest shingle hashes of each.

One hash function serves for all: a document's sketch is its ``SKETCH``
smallest five-word shingle hashes, and small sets are kept whole. Lists of the
documents that retain a value give the pairs to look at, the sketch of both
together estimates their similarity, and the full sets decide.

Documents above the limit have at least ``SHARED`` values of their sketches in
common, but for one pair in 100 million. So only as many values of each
document need lists as may differ, rare ones first. Texts that merely share a
passage meet in no list unless they consist of little else. In short lists all
documents are compared; in long ones each is compared with the most typical
one, and then only with those that this hasn't connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.lineage import Passing, written
from larder.llm.marks import is_marked, marked_hashes
from larder.llm.shingles import shingle_set
from larder.llm.similar_texts import brief_difference, brief_parity, parity, shared_shingles
from larder.sources.files import read_table

SIMILARITY_PERCENT = 85
SKETCH = 64
# With a similarity of 0.85, fewer of the 64 smallest hashes of both are shared once in 100 million pairs.
SHARED = 37
# Longer lists are not compared pair by pair.
SHORT_LIST = 10
# Texts held as Python objects at once.
TEXTS = 500
# Lists are broadcast up to this number (about 20 MB), and joined by a shuffle beyond it.
BROADCAST_LISTS = 500_000


def _summaries(texts: DataFrame) -> DataFrame:
    """Size, digest, sketch and fingerprint of every document's set."""
    kind = texts.schema["id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                sets = [shingle_set(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([brief_parity(parity(s)) for s in sets], pa.list_(pa.int64())),
                ], ["id", "size", "identity", "sketch", "parity"])

    return texts.select("id", "content").mapInArrow(
        summarise, f"id {kind}, size bigint, identity binary, sketch array<bigint>, parity array<bigint>")


def _listed(size: int, percent: int) -> int:
    """How many values of a sketch need lists, so that similar documents meet in one."""
    whole = -(-percent * size // 100)
    # Two sets that fit into one sketch together are known whole.
    return size - (whole if 100 * size <= percent * SKETCH else min(whole, SHARED)) + 1


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """``value, long, id, size, own, parity``: each document in the lists that it needs.

    ``own`` counts its values without a long list.
    """
    retained = sets.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    common = sets.sparkSession.sparkContext.broadcast(marked_hashes(retained.where(F.col("n") > SHORT_LIST).select("value")))
    kind = sets.schema["id"].dataType.simpleString()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, lengths = batch.column(1).flatten().to_numpy(), batch.column(1).value_lengths().to_numpy()
            late = is_marked(sketches, common.value)
            document = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort([sketches.view(np.uint64), late, document])
            place = np.arange(len(order)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            wanted = np.array([_listed(int(n), percent) for n in range(SKETCH + 1)])[lengths]
            kept = order[place < wanted[document]]
            own = np.bincount(document[~late], minlength=len(lengths))
            yield pa.RecordBatch.from_arrays([
                pa.array(sketches[kept]), pa.array(late[kept]), batch.column(0).take(pa.array(document[kept])),
                pa.array(own[document[kept]])], ["value", "long", "id", "own"])

    return sets.select("id", "sketch").mapInArrow(choose, f"value bigint, long boolean, id {kind}, own bigint")


def _estimate(a: Column, b: Column, percent: int) -> Column:
    """Whether the sketch of both sets together leaves room for the similarity.

    It holds the smallest values of the union; those in both sketches are shared.
    """
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) < SKETCH, 100 * shared >= percent * F.size(union)).otherwise(shared >= SHARED)


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, passing: Passing) -> DataFrame:
    """Those of ``pairs`` (columns ``a, b``) that are similar: by the joint sketch first, then by the full sets."""
    ends = [sets.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    likely = pairs.join(ends[0], "a").join(ends[1], "b").where(_estimate(F.col("sketch_a"), F.col("sketch_b"), percent))
    likely = passing.written(likely.select("a", "b", "size_a", "size_b"))
    both = F.col("size_a") + F.col("size_b") - F.col("shared")
    return likely.join(shared_shingles(texts, likely), ["a", "b"]).where(100 * F.col("shared") >= percent * both).select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every document.

    Documents are linked when they share at least ``percent`` (85 or more) of
    the distinct five-word shingles that either has; ``component_id`` is the smallest
    id that links lead to, and that document is kept. A text of fewer than five
    words is one shingle; null and empty texts have none and stay alone, and so
    do rows without an id, which are kept. Ids are taken to be unique.
    """
    if percent < SIMILARITY_PERCENT:
        raise ValueError(f"sketches of {SKETCH} values find similarities from {SIMILARITY_PERCENT} percent on")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    sets = written(_summaries(texts))
    firsts = sets.where("size > 0 and id is not null")
    # Equal sets are linked as they are; one of them stands for all.
    same = firsts.groupBy("identity", "size").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    with Passing(docs.sparkSession) as passing:
        copies = passing.written(firsts.select("id", "identity", "size").join(same, ["identity", "size"]).where("id <> a").select(
            "a", F.col("id").alias("b")))
        single = firsts.join(copies, firsts["id"] == copies["b"], "left_anti")
        lists = passing.written(_lists(single, percent))

        # Near copies share many lists, so equal short lists are taken once.
        short = lists.where("not long").groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        short = short.where(F.size("ids") > 1).select("ids").distinct()
        near = short.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b")).where("a < b")
        crowd = lists.where("long").drop("long")
        typical = crowd.groupBy("value").agg(F.min(F.struct("own", "id"))["id"].alias("typical"))
        if typical.count() <= BROADCAST_LISTS:
            typical = F.broadcast(typical)
        star = crowd.join(typical, "value").where("id <> typical").select(
            F.least("id", "typical").alias("a"), F.greatest("id", "typical").alias("b"))
        pairs = passing.written(near.unionByName(star).distinct())
        links = passing.written(_similar(pairs, single, texts, percent, passing))

        # In long lists, documents that are still in different components may be similar to each other.
        component = connected_components(links)
        crowd = crowd.join(component, crowd["id"] == component["node"], "left").select(
            "value", "id", F.coalesce("component", "id").alias("component"))
        parts = crowd.groupBy("value", "component").agg(F.count("*").alias("n"))
        largest = parts.groupBy("value").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
        crowd = crowd.join(largest.where("parts > 1"), "value").join(single.select("id", "size", "parity"), "id")
        crowd = passing.written(crowd.select("value", "id", "size", "parity", "component", "largest"))
        total = F.col("x.size") + F.col("y.size")
        rest = crowd.where("component <> largest").alias("x").join(crowd.alias("y"), "value").where(
            (F.col("x.component") != F.col("y.component"))
            & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & ((100 + percent) * brief_difference(F.col("x.parity"), F.col("y.parity")) <= (100 - percent) * total))
        rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        rest = passing.written(rest.join(pairs, ["a", "b"], "left_anti"))
        links = links.unionByName(_similar(rest, single, texts, percent, passing)).unionByName(copies)

        component = connected_components(links)
    found = F.coalesce("component", "id")
    return sets.join(component, sets["id"] == component["node"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), found.alias("component_id"), F.col("id").eqNullSafe(found).alias("kept"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among the documents, and which document of each is kept."""
    return near_copies(read_table(spark, tables_dir, "documents"))
