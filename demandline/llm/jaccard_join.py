"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Shingles have one order over the whole corpus, rare ones first. Two similar
documents share one of their first shingles, so only those are compared to
find candidates, and shingles of a single document never are. Documents with
the same shingles are one from the start.

Candidates are gathered into groups and groups cut into blocks. For two blocks
the order of shingles is cut into fragments (vertical partitioning): overlaps
are counted in each fragment by itself and summed per pair. A block pair
returns only the links that connect its documents, never all similar pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from demandline.llm import tally
from demandline.llm.graph import components, saved
from demandline.llm.textarrays import Rolling, mixed, ranges, word_codes

SHINGLE = 5
PERCENT = 80
BLOCK = 256
FRAGMENTS = 8
_OTHER = np.uint64(0xD6E8FEB86659FD93)

_SETS = "n bigint, code1 bigint, code2 bigint, prefix array<bigint>, shared binary"


def shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted within it, and where each text's begin.

    A text of fewer words than ``size`` is one shingle; one without words has none.
    """
    codes, first = word_codes(texts, lower=True)
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    start = ranges(first[:-1], count)
    text = np.repeat(np.arange(len(words)), count)
    hashes = Rolling(codes).hashes(start, np.minimum(start + size, first[1:][text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]) if len(text) else np.zeros(0, bool)
    return hashes[new], np.searchsorted(text[new], np.arange(len(words) + 1))


def _described(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a code of the whole set, and its shingles that others share."""
    texts, shards = tally.sharded(docs, doc_id, text)

    def ask(shard: int, rows: pa.Table, _: pa.Table) -> pa.Table:
        return tally.request(shard, shards, *tally.distinct(shingle_sets(rows["text"], size)[0]))

    def describe(_: int, rows: pa.Table, got: pa.Table) -> pa.Table:
        shingles, first = shingle_sets(rows["text"], size)
        keys, _ = tally.distinct(shingles)
        count = tally.answers(got, len(keys))[np.searchsorted(keys, shingles)]
        n = np.diff(first)
        text = np.repeat(np.arange(len(n)), n)
        sums = [np.append(np.uint64(0), np.cumsum(mixed(shingles ^ salt))) for salt in (np.uint64(0), _OTHER)]
        codes = [(x[first[1:]] - x[first[:-1]]).view(np.int64) for x in sums]
        order = np.lexsort((shingles, count, text))
        rank = np.arange(len(text)) - first[:-1][text]
        # Similar sets share one of the first n - ceil(p n) + 1 shingles.
        early = order[(rank < (n - -(-n * percent // 100) + 1)[text]) & (count[order] > 1)]
        prefix = pa.ListArray.from_arrays(np.searchsorted(text[early], np.arange(len(n) + 1)).astype(np.int32), shingles[early].view(np.int64))
        more = np.flatnonzero(count > 1)
        at = np.searchsorted(text[more], np.arange(len(n) + 1))
        useful = np.diff(prefix.offsets.to_numpy()) > 0
        shared = [shingles[more[a:b]].tobytes() if some else None for a, b, some in zip(at[:-1], at[1:], useful)]
        columns = [rows["doc_id"], pa.array(n), *map(pa.array, codes), prefix, pa.array(shared, pa.binary())]
        return pa.table(columns, ["doc_id", "n", "code1", "code2", "prefix", "shared"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return tally.visit(texts, describe, tally.totals(tally.visit(texts, ask)), f"doc_id {kind}, {_SETS}")


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of one or two blocks."""
    side = table["side"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shared"]]
    n, node = table["n"].to_numpy(), table["node"].to_numpy()
    rows = [np.flatnonzero(side == 0), np.flatnonzero(side == 1)]
    if not len(rows[1]):
        rows[1] = rows[0]
    joined, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(joined, kind="stable")
    joined, owner = joined[order], owner[order]
    column = np.cumsum(np.concatenate([[False], joined[1:] != joined[:-1]]))
    often = np.bincount(column) > 1
    joined, owner, column = joined[often[column]], owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    overlap = np.zeros((len(rows[0]), len(rows[1])), np.int64)
    width = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, width, max(1, -(-width // FRAGMENTS))):
        high = min(width, low + max(1, -(-width // FRAGMENTS)))
        part = slice(*np.searchsorted(column, [low, high]))
        present = np.zeros((len(sets), high - low), np.float32)
        present[owner[part], column[part] - low] = 1
        overlap += (present[rows[0]] @ present[rows[1]].T).astype(np.int64)
    union = n[rows[0]][:, None] + n[rows[1]][None, :] - overlap
    a, b = np.nonzero(100 * overlap >= percent * union)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for x, y in zip(rows[0][a].tolist(), rows[1][b].tolist()):
        if (p := find(x)) != (q := find(y)):
            root[p] = q
            links.append((x, y))
    x, y = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table([pa.array(node[x]), pa.array(node[y])], ["a", "b"])


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents that chains of links connect share a component.

    Two documents link when their common shingles are at least ``percent`` in
    a hundred of all they have. The component is named by its smallest
    doc_id. A document without words links with nothing. Equal rows are one
    document; other rows that share an id are documents of their own.
    """
    # A document without words is a set of its own.
    node = F.xxhash64("doc_id", "code1", "code2", "n")
    whole = F.when(F.col("n") == 0, node).otherwise(F.xxhash64("n", "code1", "code2"))
    sets = saved(_described(docs, doc_id, text, size, percent).select("doc_id", "n", "prefix", "shared", whole.alias("node")))
    first = sets.where(F.col("shared").isNotNull()).dropDuplicates(["node"])

    # Candidates of one early shingle, by size: neighbours that are near enough in size hold the group together.
    by_size = Window.partitionBy("token").orderBy("n", "node")
    early = first.select(F.explode("prefix").alias("token"), "n", "node").select("n", "node", F.lag("node").over(by_size).alias("b"), F.lag("n").over(by_size).alias("m"))
    group = components(early.where(F.col("m") * 100 >= F.col("n") * percent).select(F.col("node").alias("a"), "b"))

    order = Window.partitionBy("root").orderBy("n", "node")
    placed = saved(group.join(first.select("node", "n"), "node").select("root", "node", "n", F.floor((F.row_number().over(order) - 1) / BLOCK).alias("block")))
    block = placed.groupBy("root", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = block.select("root", F.col("block").alias("right"), F.col("low").alias("next"))
    near = (F.col("right") >= F.col("block")) & (F.col("next") * percent <= F.col("high") * 100)
    pairs = block.join(other, "root").where(near).select("root", F.col("block").alias("left"), "right")
    sides = pairs.select("*", F.col("left").alias("block"), F.lit(0).alias("side")).unionAll(
        pairs.where("left < right").select("*", F.col("right").alias("block"), F.lit(1).alias("side"))
    )
    members = placed.join(sides, ["root", "block"]).join(first.select("node", "shared"), "node")
    links = members.groupBy("root", "left", "right").applyInArrow(lambda table: _linked(table, percent), "a bigint, b bigint")

    found = components(links)
    rooted = sets.select("doc_id", "n", "node").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(named, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
