"""The tree of shared beginnings of conversations, and what a cache of them saves.

Conversations are sorted by their turns and cut into shards, so whatever begins
alike stands together, and a frequent beginning or a frequent conversation is
simply spread over several shards. Each shard packs its turns into a double array:
the child of node s by turn t lies at BASE[s] + t, where CHECK names s as its parent.

Only nodes on a shard's first or last path can go on in another shard. Those few
are merged in one pass over all shards in order, which holds one path at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from demandline.llm.graph import saved

SHARD_TURNS = 1 << 18
"""A shard ends with the conversation that reaches so many turns."""
TRIES = 64
KEY = 16
"""Bytes of a turn's key, a digest of its role and text."""

_NO_ENDS = hashlib.sha256().hexdigest()
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_FIELDS = [("shard", "bigint"), ("place", "int"), ("parent_place", "int"), ("turn_key", "binary"), ("turn_bytes", "bigint"), ("depth", "int"), ("conv_id", "bigint"), ("parent_conv_id", "bigint"), *((c, "bigint") for c in _SUMS), ("ends", "string")]
_NODES = ", ".join(f"{name} {kind}" for name, kind in _FIELDS)
_ARROW = pa.schema([(name, {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}[kind]) for name, kind in _FIELDS])
_TREE = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]


class DoubleArray:
    """A trie over small integers. Slot 0 is the root; CHECK is -1 where a slot is free."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self._low = 1  # no slot below is free

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        width = 2 * n + TRIES
        while True:
            self._grow(self._low + width)
            found = np.flatnonzero(self.check[self._low : self._low + width] < 0)
            if len(found) >= n:
                found += self._low
                self._low = int(found[0])
                return found[:n]
            width *= 2

    def add(self, parent: np.ndarray, code: np.ndarray) -> None:
        """Gives every parent its children; pairs are distinct and come by parent."""
        first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
        size = np.diff(np.append(first, len(parent)))
        for at, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
            self._place(parent[at], code[at : at + n])
        single = first[size == 1]
        if len(single):
            # An only child fits into any free slot.
            slot = self._free(len(single))
            self.base[parent[single]] = slot - code[single]
            self.check[slot] = parent[single]
            self._low = int(slot[-1]) + 1

    def _place(self, parent: int, codes: np.ndarray) -> None:
        """The first of the tried free slots at which all children find room, or else the end."""
        base = self._free(TRIES) - codes.min()
        self._grow(int(base[-1] + codes.max()) + 1)
        fits = np.flatnonzero((self.check[base[:, None] + codes] < 0).all(1)) if len(codes) * TRIES < 1 << 22 else []
        at = base[fits[0]] if len(fits) else np.flatnonzero(self.check >= 0)[-1] + 1 - codes.min()
        self._grow(int(at + codes.max()) + 1)
        self.base[parent], self.check[at + codes] = at, parent

    def child(self, slot: np.ndarray, code: np.ndarray) -> np.ndarray:
        return self.base[slot] + code


def shard_nodes(shard: int, convs: np.ndarray, first: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """All nodes of a shard. Conversations are sorted by their turns, then by id; ``first[i]`` is conversation i's first turn.

    Nodes on the first or the last path have a ``place``, and in ``ends`` the ids of the
    conversations that end there; their sums leave out what other such nodes hold.
    """
    length = np.diff(first)
    distinct, code = np.unique(keys, return_inverse=True)
    trie = DoubleArray(len(distinct) + 2 * TRIES)
    slot = np.zeros(len(convs), np.int64)
    levels = [np.zeros(1, np.int64)]
    turn = [np.zeros(1, np.int64)]  # a turn that leads to the node
    rows = np.arange(len(convs))
    paths = {0: [0], len(convs) - 1: [0]}
    members, smallest = np.full(1, len(convs)), np.full(1, convs.min())
    counts, ids = [members], [smallest]
    for depth in range(int(length.max(initial=0))):
        rows = rows[length[rows] > depth]
        at = first[rows] + depth
        new = np.concatenate([[True], (slot[rows[1:]] != slot[rows[:-1]]) | (code[at[1:]] != code[at[:-1]])])
        begin = np.flatnonzero(new)
        trie.add(slot[rows[begin]], code[at[begin]])
        slot[rows] = trie.child(slot[rows], code[at])
        levels.append(slot[rows[begin]])
        turn.append(at[begin])
        counts.append(np.diff(np.append(begin, len(rows))))
        ids.append(np.minimum.reduceat(convs[rows], begin))
        for row, path in paths.items():
            if length[row] > depth:
                path.append(int(slot[row]))
    # From here on the arrays are read by slot; CHECK leads to the parent.
    nodes = np.concatenate(levels)
    total = {name: np.zeros(len(trie.check), np.int64) for name in (*_SUMS, "conv_id", "bytes", "place", "turn")}
    total["n_convs"][nodes], total["conv_id"][nodes], total["turn"][nodes] = np.concatenate(counts), np.concatenate(ids), np.concatenate(turn)
    total["bytes"][nodes[1:]] = sizes[total["turn"][nodes[1:]]]
    total["place"][:] = -1
    start, end = paths[0], paths[len(convs) - 1]
    shared = start + [s for s in end if s not in set(start)]
    total["place"][shared] = np.arange(len(shared))
    for level in reversed(levels):
        own = level[total["place"][level] < 0]
        total["n_leaves"][own] += total["n_children"][own] == 0
        total["saved_bytes"][own] += (total["n_convs"][own] - 1) * total["bytes"][own]
        np.add.at(total["n_children"], trie.check[own], 1)
        for name in ("n_leaves", "saved_bytes"):
            np.add.at(total[name], trie.check[own], total[name][own])
    ends = dict.fromkeys(shared, "")
    last = np.flatnonzero(np.append(slot[1:] != slot[:-1], True)) + 1
    for a, b in zip([0, *last[:-1].tolist()], last.tolist()):
        listed = ",".join(map(str, convs[a:b].tolist()))
        ends[int(slot[a])] = listed if total["place"][slot[a]] >= 0 else hashlib.sha256(listed.encode()).hexdigest()
    parent = trie.check[nodes]
    place, parent_place = total["place"][nodes], total["place"][parent]
    columns = {
        "shard": np.full(len(nodes), shard),
        "place": pa.array(place.astype(np.int32), mask=place < 0),
        "parent_place": pa.array(parent_place.astype(np.int32), mask=(parent_place < 0) | (place >= 0)),
        "turn_key": [distinct[code[total["turn"][s]]] if s and p >= 0 else None for s, p in zip(nodes.tolist(), place.tolist())],
        "turn_bytes": total["bytes"][nodes],
        "depth": np.repeat(np.arange(len(levels)), [len(x) for x in levels]).astype(np.int32),
        "conv_id": total["conv_id"][nodes],
        "parent_conv_id": pa.array(total["conv_id"][parent], mask=(place >= 0) | (parent_place >= 0)),
        **{name: total[name][nodes] for name in _SUMS},
        "ends": [ends.get(s, _NO_ENDS) for s in nodes.tolist()],
    }
    return pa.table([pa.array(columns[f.name], f.type) for f in _ARROW], schema=_ARROW)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a sorted partition of (conv_id, path, sizes), shard by shard."""
    held, turns, number = [], 0, TaskContext.get().partitionId() << 32

    def build() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = np.frombuffer(b"".join(table["path"].to_pylist()), f"S{KEY}")
        length = table["sizes"].combine_chunks().value_lengths().to_numpy()
        sizes = table["sizes"].combine_chunks().flatten().to_numpy()
        yield from shard_nodes(number, table["conv_id"].to_numpy(), np.concatenate([[0], np.cumsum(length)]), keys, sizes).to_batches()

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch["sizes"].flatten()) + batch.num_rows
            if turns >= SHARD_TURNS:
                yield from build()
                held, turns, number = [], 0, number + 1
    if held:
        yield from build()


class _Open:
    """A node that later shards may still add to."""

    def __init__(self, row: dict):
        self.row, self.ends, self.held, self.some = row, hashlib.sha256(), [(row["shard"], row["place"])], bool(row["ends"])
        self.ends.update(row["ends"].encode())

    def add(self, row: dict) -> None:
        for name in _SUMS:
            self.row[name] += row[name]
        self.row["conv_id"] = min(self.row["conv_id"], row["conv_id"])
        self.held.append((row["shard"], row["place"]))
        if row["ends"]:
            self.ends.update((("," if self.some else "") + row["ends"]).encode())
            self.some = True


_MERGED = "depth int, conv_id bigint, parent_key bigint, " + ", ".join(f"{c} bigint" for c in _SUMS) + ", ends_sha256 string, key bigint, held array<struct<shard: bigint, place: int>>"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that shards share, each once, from all their rows in the order of the tree."""
    path: list[tuple[int, _Open]] = []
    closed: list[dict] = []
    number = 0

    def close(depth: int) -> None:
        while len(path) > depth:
            key, node = path.pop()
            row = node.row
            row["n_leaves"] += row["n_children"] == 0
            row["saved_bytes"] += (row["n_convs"] - 1) * row["turn_bytes"]
            if path:
                above = path[-1][1].row
                above["n_children"] += 1
                above["n_leaves"] += row["n_leaves"]
                above["saved_bytes"] += row["saved_bytes"]
            closed.append({
                **{name: row[name] for name in ("depth", "conv_id", *_SUMS)},
                "parent_key": path[-1][0] if path else None,
                "ends_sha256": node.ends.hexdigest(),
                "key": key,
                "held": [{"shard": s, "place": p} for s, p in node.held],
            })

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pylist(closed, schema=_merged_schema())
        closed.clear()
        return out

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) > depth and path[depth][1].row["turn_key"] == row["turn_key"]:
                path[depth][1].add(row)
            else:
                close(depth)
                path.append((number, _Open(row)))
                number += 1
        if closed:
            yield flush()
    close(0)
    if closed:
        yield flush()


def _merged_schema() -> pa.Schema:
    held = pa.list_(pa.struct([("shard", pa.int64()), ("place", pa.int32())]))
    return pa.schema([("depth", pa.int32()), ("conv_id", pa.int64()), ("parent_key", pa.int64()), *((c, pa.int64()) for c in _SUMS), ("ends_sha256", pa.string()), ("key", pa.int64()), ("held", held)])


def prefix_tree(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), as one row.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes,
    ends_sha256). A node is named by its depth and the smallest id among the n_convs
    conversations that begin with it; the root has depth 0 and holds all. ``saved_bytes``
    is what need not be computed again in its subtree: each text once less than it is shared.
    ``ends_sha256`` digests the ascending ids of the conversations that end there, joined by commas.

    Turns are ordered by ``turn``, null first; turns of equal number by a digest of their
    content. A null role or text is empty. A row of which only conv_id is filled states that a
    conversation exists, also without turns. Rows without conv_id belong to none. A conversation
    is held whole, in about 60 bytes a turn.
    """
    content = F.concat(F.coalesce("role", F.lit("")).cast("binary"), F.lit(b"\xff"), F.coalesce("text", F.lit("")).cast("binary"))
    row = F.struct("turn", F.md5(content).alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    some = F.coalesce(F.col("turn").cast("string"), F.col("role"), F.col("text")).isNotNull()
    paths = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.when(some, row))).alias("turns"))
    paths = paths.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))
    nodes = saved(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_shards, _NODES))
    shared = saved(nodes.where("place is not null").repartition(1).sortWithinPartitions("shard", "place").mapInArrow(_merge, _MERGED))
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    upper = shared.join(above, "parent_key", "left").select(_TREE)
    holders = shared.select(F.explode("held").alias("held"), F.col("conv_id").alias("above")).select(F.col("held.shard").alias("shard"), F.col("held.place").alias("parent_place"), "above")
    lower = nodes.where("place is null").join(holders, ["shard", "parent_place"], "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).withColumnRenamed("ends", "ends_sha256")
    return upper.unionByName(lower.select(_TREE))
