"""Finding benchmark passages in documents, by Wu-Manber search over words.

Benchmark items are cut into windows of ten words (a shorter item is one
window). Three words are a block. A shift table tells for each block how far
the nearest window could still end, so most positions of a text are never
looked at. Where the shift is zero, the hash of the whole window selects the
windows to compare, and a comparison of the words themselves confirms them.
Many stretches of text are searched side by side in arrays.

The benchmark is the query set. It is sent to the tasks in blocks of at most
``BLOCK_WINDOWS`` windows, whatever its size; the documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from demandline.llm.textarrays import LETTERS_DIGITS, Rolling, covered, lower_ascii, slices, utf8, words

WINDOW = 10
BLOCK = 3
BLOCK_WINDOWS = 1_000_000
LANE = 64
"""Words in each stretch that is searched side by side with others."""

_SLOTS = 1 << 20


class Patterns:
    """All windows of ``length`` words, with their shift table."""

    def __init__(self, length: int, texts: list[tuple[bytes, int]]):
        """texts: each window's words joined by a blank, and the item that it comes from."""
        self.length, self.block = length, min(BLOCK, length)
        joined = b" ".join(x for x, _ in texts)
        data = np.frombuffer(joined, np.uint8)
        codes = words(data, np.array([0, len(data)]), LETTERS_DIGITS).codes
        rolling = Rolling(codes)
        start = np.arange(len(texts)) * length
        self.shift = np.full(_SLOTS, length - self.block + 1, np.uint8)
        for left in range(length - self.block, -1, -1):  # words between the block and the window's end
            at = start + length - self.block - left
            slot = (rolling.hashes(at, at + self.block) & np.uint64(_SLOTS - 1)).astype(np.int64)
            self.shift[slot] = np.minimum(self.shift[slot], left)
        self.items: dict[int, dict[bytes, list[int]]] = {}
        for code, (text, item) in zip(rolling.hashes(start, start + length).tolist(), texts):
            self.items.setdefault(code, {}).setdefault(text, []).append(item)
        self.codes = np.array(sorted(self.items), np.uint64)

    def candidates(self, rolling: Rolling, first: np.ndarray) -> np.ndarray:
        """Starts of windows in texts whose hash is that of a pattern; text i has the words first[i]..first[i+1]."""
        m, b = self.length, self.block
        count = np.maximum(np.diff(first) - m + 1, 0)
        lanes = -(-count // LANE)
        text = np.repeat(np.arange(len(count)), lanes)
        order = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = first[:-1][text] + order * LANE  # where the window begins
        stop = np.minimum(at + LANE, (first[:-1] + count)[text])
        hits = []
        while len(at):
            slot = (rolling.hashes(at + m - b, at + m) & np.uint64(_SLOTS - 1)).astype(np.int64)
            shift = self.shift[slot]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            open_ = at < stop
            at, stop = at[open_], stop[open_]
        found = np.concatenate(hits) if hits else np.zeros(0, np.int64)
        codes = rolling.hashes(found, found + m)
        near = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.sort(found[self.codes[near] == codes])


def benchmark_windows(items: DataFrame, item_id: str, text: str) -> tuple[DataFrame, int]:
    """Distinct (window, length, item, block) of all items; an item without words has none."""
    lower = F.translate(F.col(text), ascii_uppercase, ascii_lowercase)
    found = F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))
    listed = items.select(F.col(item_id).alias("item"), found.alias("w")).where(F.size("w") > 0)
    begins = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    cut = F.transform(begins, lambda i: F.array_join(F.slice("w", i, F.least(F.lit(WINDOW), F.size("w"))), " "))
    windows = listed.select("item", F.least(F.lit(WINDOW), F.size("w")).alias("length"), F.explode(cut).alias("window")).distinct()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    return windows.withColumn("block", F.pmod(F.xxhash64("window"), F.lit(blocks))), blocks


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each document's ``n_words``, the word ranges ``hits`` (start, end) and the ``items`` found in it.

    Words are lower-case runs of letters and digits. A null text has no words.
    ``items`` holds item ids as text, each once. Any number of rows may share an id.
    """
    windows, blocks = benchmark_windows(items, item_id, item_text)
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = kept.schema["doc_id"].dataType.simpleString()
    if blocks == 1:
        return _search(kept, windows, kind)
    # Every block is searched for in all documents; a text's findings are then put together.
    keyed = kept.select(F.struct("doc_id", F.xxhash64("text").alias("code")).alias("doc_id"), "text")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    parts = reduce(DataFrame.unionAll, [_search(keyed, windows.where(F.col("block") == b), kind) for b in range(blocks)])
    found = parts.groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        _joined(F.array_sort(F.flatten(F.collect_set("hits")))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return keyed.select("doc_id").join(found, "doc_id").withColumn("doc_id", F.col("doc_id.doc_id"))


def _joined(ranges: Column) -> Column:
    """Sorted ranges with those that meet made one."""

    def add(done: Column, new: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        meets = (F.size(done) > 0) & (last["end"] >= new["start"])
        return F.when(meets, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(ranges, F.lit([]).cast("array<struct<start: bigint, end: bigint>>"), add)


def _search(docs: DataFrame, windows: DataFrame, kind: str) -> DataFrame:
    rows = windows.select("length", "window", F.col("item").cast("string").alias("item")).toArrow().to_pylist()
    names = sorted({r["item"] for r in rows if r["item"] is not None})
    number = {name: i for i, name in enumerate(names)}
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for r in rows:
        by_length.setdefault(r["length"], []).append((r["window"].encode(), number.get(r["item"], -1)))
    shared = docs.sparkSession.sparkContext.broadcast((names, [Patterns(n, by_length[n]) for n in sorted(by_length)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, patterns = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows = [row for a, b in slices(offsets) for row in _scan(lower_ascii(data[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a], patterns)]
            hits = pa.array([[{"start": s, "end": e} for s, e in h] for _, h, _ in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            items = pa.array([[names[i] for i in sorted(x) if i >= 0] for _, _, x in rows], pa.list_(pa.string()))
            yield pa.record_batch([batch.column(0), pa.array([n for n, _, _ in rows], pa.int64()), hits, items], ["doc_id", "n_words", "hits", "items"])

    return docs.mapInArrow(run, f"doc_id {kind}, n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>")


def _scan(data: np.ndarray, offsets: np.ndarray, patterns: list[Patterns]) -> list[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text: its number of words, the ranges of words hit, and the items."""
    found = words(data, offsets, LETTERS_DIGITS)
    rolling = Rolling(found.codes)
    hit = np.zeros(len(found.codes), bool)
    items: dict[int, set[int]] = {}
    for p in patterns:
        at = p.candidates(rolling, found.first)
        sure = []
        texts = np.searchsorted(found.first, at, "right") - 1
        for i, text, code in zip(at.tolist(), texts.tolist(), rolling.hashes(at, at + p.length).tolist()):
            window = b" ".join(data[found.start[j] : found.end[j]].tobytes() for j in range(i, i + p.length))
            if of := p.items[code].get(window):
                sure.append(i)
                items.setdefault(text, set()).update(of)
        hit |= covered(len(hit), np.array(sure, np.int64), p.length)
    rows = [(n, [], items.get(i, set())) for i, n in enumerate(np.diff(found.first).tolist())]
    edges = hit.copy()
    edges[1:] &= ~hit[:-1]
    inner = found.first[(found.first > 0) & (found.first < len(hit))]
    edges[inner] = hit[inner]
    for a in np.flatnonzero(edges).tolist():
        text = int(np.searchsorted(found.first, a, "right")) - 1
        last = found.first[text + 1]
        gap = np.flatnonzero(~hit[a:last])
        rows[text][1].append((a - int(found.first[text]), int(a + gap[0] if len(gap) else last) - int(found.first[text])))
    return rows


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How many of each document's words lie in benchmark windows, and which items those belong to."""
    found = find_passages(docs, items)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
