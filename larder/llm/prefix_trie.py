"""Trie of the beginnings that conversations share, with its size and savings at every node.

Conversations are sorted by their turns and dealt out in ranges. A task holds
one range as a padded matrix of turn ids: rows are sorted, columns compared with
the row above, and the changes accumulated from left to right, so that every
depth shows where a new beginning starts and sums over its conversations. Only
the paths to a range's first and last conversation can go on in other ranges.
Their nodes are added up by a digest of the path, corrected by what the last
conversation of one range shares with the first of the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.lineage import written

# Turns compared at once; longer conversations go on in further matrices.
COLUMNS = 16
# Turns in a range on average, which bounds the memory of a task.
RANGE_TURNS = 500_000
# Nodes on the edges of ranges are broadcast up to this number (about 60 MB), and joined by a shuffle beyond it.
BROADCAST_NODES = 500_000

_LOWEST = -(1 << 63)
_NODE = ("conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_chars bigint, path binary, parent_path binary, ended array<bigint>")
_EDGE = "place int, first binary, first_chars binary, last binary, last_chars binary"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct beginning: ``conv_id`` (the smallest conversation that starts with it) and
    ``depth`` name it; with ``parent_conv_id, n_convs, n_children, n_leaves, saved_chars``.

    ``ends`` lists the conversations that consist of a node's turns alone, as ``conv_id, depth, ended``: ascending
    ids, for large groups in several rows whose ids don't overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_id(*values: Column | str) -> Column:
    return F.greatest(F.xxhash64(*values), F.lit(_LOWEST + 1))


def turn_sequences(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Each conversation as ``id_col, turns``, an array of turn ids (128 bits) and numbers of characters.

    Turns are ordered by ``turn_col``, null first, and where that is equal by role
    and text. Null roles and texts count as empty, repeated rows as repeated
    turns. Rows without a conversation id are left out.
    """
    found = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("_id"), F.col(turn_col).alias("_turn"),
        F.coalesce(role_col, F.lit("")).alias("_role"), F.coalesce(text_col, F.lit("")).alias("_text"))
    place = F.row_number().over(Window.partitionBy("_id").orderBy(F.asc_nulls_first("_turn"), "_role", "_text"))
    found = found.select("_id", F.struct(
        place.alias("place"), _turn_id("_role", "_text").alias("high"), _turn_id("_text", "_role", F.lit(1)).alias("low"),
        F.length("_text").alias("chars")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return found.groupBy(F.col("_id").alias(id_col)).agg(F.transform(ordered, lambda t: t.dropFields("place")).alias("turns"))


def _sort(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the conversations by turn ids, then by number; and how many turns each shares with the one before."""
    rows, shared = np.arange(len(convs)), np.zeros(len(convs), np.int64)
    places, group, at = np.arange(len(convs)), np.zeros(len(convs), np.int64), 0
    while len(places):
        part = rows[places]
        width = int(min(COLUMNS, lengths[part].max() - at))
        columns = at + np.arange(width)
        there = columns < lengths[part, None]
        matrix = np.full((len(part), width, 2), _LOWEST)
        matrix[there] = ids[(begins[part, None] + columns)[there]]
        order = np.lexsort([convs[part], *matrix.reshape(len(part), -1).T[::-1], group])
        rows[places] = part = part[order]
        changes = (matrix[order[1:]] != matrix[order[:-1]]).any(axis=2)
        equal = width - np.logical_or.accumulate(changes, axis=1).sum(axis=1)
        together = group[1:] == group[:-1]
        found = np.minimum(at + equal, np.minimum(lengths[part[1:]], lengths[part[:-1]]))
        shared[places[1:][together]] = found[together]
        # Conversations equal so far and longer than this are told apart by their next turns.
        group = np.cumsum(np.concatenate([[True], ~together | (equal < width)]))
        longer = lengths[part] > at + width
        places, group, at = places[longer], group[longer], at + width
    return rows, shared


def _paths(ids: np.ndarray) -> list[bytes]:
    """Digest of the first 0, 1, 2 ... turns."""
    digest = blake2b(digest_size=16)
    found = [digest.digest()]
    for turn in ids:
        digest.update(turn.tobytes())
        found.append(digest.digest())
    return found


def _range_nodes(ids: np.ndarray, chars: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> Iterator[dict]:
    """The nodes of a range of conversations, depth by depth, and at last its first and last conversation."""
    begins = np.cumsum(lengths) - lengths
    rows, shared = _sort(ids, begins, lengths, convs)
    convs, lengths, begins = convs[rows], lengths[rows], begins[rows]
    before = np.concatenate([[-1], shared[1:]])
    # The last of equal conversations is a leaf unless the next one continues it.
    leaf = np.concatenate([shared[1:], [-1]]) < lengths
    total = np.concatenate([[0], np.cumsum(chars)])
    edges = [ids[begins[i]:begins[i] + lengths[i]] for i in (0, -1)]
    first_path, last_path = map(_paths, edges)

    members, node_of, smallest = np.arange(len(convs)), np.zeros(len(convs), np.int64), np.empty(0, np.int64)
    depth = 0
    while len(members):
        starts = np.flatnonzero(before[members] < depth)
        known = before[members]
        saved = np.where(known >= depth, total[begins[members] + np.maximum(known, 0)] - total[begins[members] + max(depth - 1, 0)], 0)
        ended = lengths[members] == depth
        n, above = len(starts), node_of[members[starts]]
        sums = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        path, parent_path = [None] * n, [None] * n
        parent = smallest[above] if depth else np.zeros(n, np.int64)
        # Nodes on the way to the first or last conversation may have members in other ranges.
        for there, node, digests in ((members[0] == 0, 0, first_path), (members[-1] == len(convs) - 1, n - 1, last_path)):
            if there:
                path[node] = digests[depth]
        if depth:
            for there, node, digests in ((lengths[0] >= depth - 1, 0, first_path), (lengths[-1] >= depth - 1, len(smallest) - 1, last_path)):
                if there:
                    for i in np.flatnonzero(above == node):
                        parent_path[i] = digests[depth - 1]
        smaller = np.minimum.reduceat(convs[members], starts)
        yield {
            "conv_id": smaller, "depth": np.full(n, depth, np.int32),
            "parent_conv_id": pa.array(parent, mask=np.array([not depth or p is not None for p in parent_path], bool)),
            "n_convs": np.diff(np.append(starts, len(members))), "n_children": sums((lengths[members] > depth) & (known <= depth)),
            "n_leaves": sums(leaf[members]), "saved_chars": sums(saved),
            "path": pa.array(path, pa.binary()), "parent_path": pa.array(parent_path, pa.binary()),
            "ended": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sums(ended))]).astype(np.int32), convs[members[ended]]),
        }
        node_of[members] = np.cumsum(before[members] < depth) - 1
        smallest, members, depth = smaller, members[lengths[members] > depth], depth + 1
    ends = [(edge.tobytes(), chars[b:b + len(edge)].astype(np.int64).tobytes()) for edge, b in zip(edges, begins[[0, -1]])]
    yield dict(zip(("first", "first_chars", "last", "last_chars"), (x for end in ends for x in end)))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range, then one row with its edges."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    convs, turns = table.column(0).chunk(0).to_numpy(), table.column(1).chunk(0)
    high, low, chars = (np.asarray(x) for x in turns.flatten().flatten())
    ids = np.stack([high, low], axis=1).astype(np.int64)
    node_type = pa.struct([
        ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in _SUMS],
        ("path", pa.binary()), ("parent_path", pa.binary()), ("ended", pa.list_(pa.int64()))])
    edge_type = pa.struct([("place", pa.int32()), *[(c, pa.binary()) for c in ("first", "first_chars", "last", "last_chars")]])
    for found in _range_nodes(ids, chars, turns.value_lengths().to_numpy().astype(np.int64), convs):
        if "first" in found:
            node, edge = pa.nulls(1, node_type), pa.array([found | {"place": TaskContext.get().partitionId()}], edge_type)
        else:
            node = pa.StructArray.from_arrays([pa.array(found[f.name]).cast(f.type) for f in node_type], fields=list(node_type))
            edge = pa.nulls(len(node), edge_type)
        yield pa.RecordBatch.from_arrays([node, edge], ["node", "edge"])


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring ranges counted twice, or not at all, at the nodes on which both have conversations."""
    for batch in batches:
        for row in batch.to_pylist():
            last, first = (np.frombuffer(row[c], np.int64).reshape(-1, 2) for c in ("last", "first"))
            chars = np.frombuffer(row["first_chars"], np.int64)
            n = min(len(last), len(first))
            differing = np.flatnonzero((last[:n] != first[:n]).any(axis=1))
            shared = int(differing[0]) if len(differing) else n
            total = np.concatenate([[0], np.cumsum(chars)])
            depths = np.arange(shared + 1)
            yield pa.RecordBatch.from_pydict({
                "path": pa.array(_paths(first[:shared]), pa.binary()), "depth": pa.array(depths, pa.int32()),
                "n_children": pa.array(-(depths < shared).astype(np.int64)),
                "n_leaves": pa.array(np.full(shared + 1, -int(shared == len(last)))),
                "saved_chars": pa.array(total[shared] - total[np.maximum(depths - 1, 0)]),
            })


def prefix_trie(sequences: DataFrame, id_col: str = "conv_id") -> PrefixTrie:
    """The trie of ``sequences`` as :func:`turn_sequences` gives them; ids are whole numbers and unique.

    The root (depth 0) holds all conversations, those without turns too; an empty
    table has no nodes. ``saved_chars`` says how many characters fewer are
    read when each shared beginning is read once: for every node of the subtree
    the characters of its last turn, times one less than its conversations.
    """
    spark = sequences.sparkSession
    turns = written(sequences.select(F.col(id_col).alias("conv_id"), "turns"))
    size = turns.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, size // RANGE_TURNS + 1)
    parts = turns.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(_ranges, f"node struct<{_NODE}>, edge struct<{_EDGE}>")
    parts = written(parts)

    edges = parts.where("edge is not null").select("edge.*")
    # One row per range.
    order = Window.orderBy("place")
    pairs = edges.select(F.lag("last").over(order).alias("last"), "first", "first_chars").where("last is not null")
    corrections = pairs.mapInArrow(_corrections, "path binary, depth int, n_children bigint, n_leaves bigint, saved_chars bigint")

    nodes = parts.where("node is not null").select("node.*")
    open_nodes = nodes.where("path is not null")
    merged = open_nodes.drop("ended", "parent_conv_id").unionByName(corrections, allowMissingColumns=True)
    merged = written(merged.groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_path").alias("parent_path"), *[F.sum(c).alias(c) for c in _SUMS]))
    names = merged.select(F.col("path").alias("known_path"), F.col("conv_id").alias("known_id"))
    if merged.count() <= BROADCAST_NODES:
        names = F.broadcast(names)

    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    closed = nodes.where("path is null").select(*columns, "parent_path")
    found = closed.unionByName(merged.drop("path"), allowMissingColumns=True)
    found = found.join(names, F.col("parent_path") == F.col("known_path"), "left")
    found = found.withColumn("parent_conv_id", F.coalesce("known_id", "parent_conv_id")).select(*columns)
    ends = nodes.where(F.size("ended") > 0).join(names, F.col("path") == F.col("known_path"), "left")
    return PrefixTrie(found, ends.select(F.coalesce("known_id", "conv_id").alias("conv_id"), "depth", "ended"))
