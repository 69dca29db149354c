"""Removal of long byte strings that start at more than one place of the corpus.

Texts are read as strings of phrases. A phrase begins at an *anchor*: the
place with the smallest hash among those of some window of the wanted length.
Equal windows have the same anchor, so a window can only repeat if its anchor's
bytes do. Each shard sorts the suffixes of its phrase string (``suffix_order``),
which brings equal phrases and equal surroundings together, and counts each
group once. Three questions are put to the whole corpus (see ``tally``):

1. Does an anchor repeat, and do all its surroundings repeat with it? Most
   windows are settled by this.
2. For the others, does the window itself repeat?

The second pass reads only windows whose anchor has differing surroundings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from demandline.llm import tally
from demandline.llm.suffix_order import suffix_order
from demandline.llm.textarrays import Rolling, byte_codes, covered, least, mixed, ranges, slices, utf8, whole_runs

MIN_BYTES = 200
_WIDE = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Anchors:
    """The anchors of some texts, and which windows each stands for."""

    first: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    phrase: np.ndarray
    wide: np.ndarray


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[Rolling, Anchors]:
    rolling = Rolling(byte_codes(data))
    gram = max(1, length // 3)
    starts = whole_runs(offsets, length)
    hashes = rolling.windows(gram)
    at = least(hashes, length - gram + 1)[starts].astype(np.int64)
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]) if len(at) else np.zeros(0, bool)
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    at, first = at[head], starts[head]
    ends = offsets[1:][np.searchsorted(offsets, at, "right") - 1]
    following = np.minimum(np.append(at[1:], len(data)) + gram, ends)
    wide = rolling.hashes(first, first + count - 1 + length) + mixed((at - first).astype(np.uint64) ^ _WIDE)
    return rolling, Anchors(first, count, hashes[at], rolling.hashes(at, following), mixed(wide))


def _parts(texts: pa.ChunkedArray, length: int):
    """For each slice of a shard: its bytes, text offsets, hashes, anchors, and its place in the shard."""
    data, offsets = utf8(texts)
    for a, b in slices(offsets):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        yield part, at, *_anchors(part, at, length), int(offsets[a])


def _grouped(order: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal keys along the suffix order, as sorted keys with counts, and each suffix's place among them."""
    ordered = keys[order]
    head = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(np.append(head, len(ordered)))
    found, run = np.unique(ordered[head], return_inverse=True)  # a key may come in several runs
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(run, size)
    return found, np.bincount(run, size).astype(np.int64), place


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """Each document without the bytes that any repeated string of ``length`` bytes covers.

    Returns (doc_id, n_bytes, spans, kept): the removed runs as (start, end) and
    the remaining bytes, which need not be valid UTF-8. Strings are judged on the
    input, within the same document too, and never cross documents. A null text
    is empty. Rows that share an id are documents of their own.
    """
    texts, shards = tally.sharded(docs, doc_id, text)

    def ask_anchors(shard: int, rows: pa.Table, _: pa.Table) -> pa.Table:
        found = [x for _, _, _, x, _ in _parts(rows["text"], length)]
        gram, phrase, wide = (np.concatenate([getattr(x, k) for x in found] or [np.zeros(0, np.uint64)]) for k in ("gram", "phrase", "wide"))
        if not len(gram):
            return tally.request(shard, shards, gram, gram)
        # Phrases are numbered by their anchor's bytes, so suffixes with the same anchor stand together.
        by_phrase = np.lexsort((phrase, gram))
        new = (gram[by_phrase][1:] != gram[by_phrase][:-1]) | (phrase[by_phrase][1:] != phrase[by_phrase][:-1])
        number = np.empty(len(gram), np.int64)
        number[by_phrase] = np.append(0, np.cumsum(new))
        order = np.array(suffix_order(number), np.int64)
        grams, gram_count, gram_at = _grouped(order, gram)
        wides, wide_count, wide_at = _grouped(order, wide)
        keys = np.concatenate([grams, wides])
        sort = np.argsort(keys, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[sort] = np.arange(len(keys))
        noted = np.concatenate([[len(keys)], place[gram_at], place[len(grams) + wide_at]]).astype(np.int32)
        return tally.request(shard, shards, keys[sort], np.concatenate([gram_count, wide_count])[sort], np.uint32, noted.tobytes())

    def ask_windows(shard: int, rows: pa.Table, got: pa.Table) -> pa.Table:
        noted = np.frombuffer(tally.note(got) or np.zeros(1, np.int32).tobytes(), np.int32)
        total = tally.answers(got, int(noted[0]), np.uint32)
        gram, wide = total[noted[1:]].reshape(2, -1)
        sure, open_, keys, at = [], [], [], 0
        for _, _, rolling, found, place in _parts(rows["text"], length):
            mine = slice(at, at := at + len(found.first))
            settled, asked = wide[mine] > 1, gram[mine] > wide[mine]
            sure.append(ranges(found.first[settled], found.count[settled]) + place)
            starts = ranges(found.first[asked], found.count[asked])
            open_.append(starts + place)
            keys.append(rolling.hashes(starts, starts + length))
        runs = [tally.pack_runs(np.concatenate(x or [np.zeros(0, np.int64)])) for x in (sure, open_)]
        size = np.array([len(runs[0])], np.int64).tobytes()
        return tally.request(shard, shards, *tally.distinct(np.concatenate(keys or [np.zeros(0, np.uint64)])), note=size + b"".join(runs))

    def cut(_: int, rows: pa.Table, got: pa.Table) -> pa.Table:
        noted = tally.note(got)
        split = 8 + int(np.frombuffer(noted[:8], np.int64)[0])
        sure, open_ = tally.unpack_runs(noted[8:split]), tally.unpack_runs(noted[split:])
        data, offsets = utf8(rows["text"])
        keys = np.concatenate([
            Rolling(byte_codes(data[offsets[a] : offsets[b]])).hashes(mine, mine + length)
            for a, b in slices(offsets)
            for mine in [open_[slice(*np.searchsorted(open_, offsets[[a, b]]))] - offsets[a]]
        ])
        asked, _ = tally.distinct(keys)
        repeated = (tally.answers(got, len(asked)) > 1)[np.searchsorted(asked, keys)] if len(keys) else np.zeros(0, bool)
        return _without(rows["doc_id"], data, offsets, covered(len(data), np.concatenate([sure, open_[repeated]]), length))

    known = tally.totals(tally.visit(texts, ask_anchors))
    known = tally.totals(tally.visit(texts, ask_windows, known))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return tally.visit(texts, cut, known, f"doc_id {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def _without(ids: pa.ChunkedArray, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> pa.Table:
    """The documents without the bytes marked in ``removed``."""
    begin, end = removed.copy(), removed.copy()
    begin[1:] &= ~removed[:-1]
    end[:-1] &= ~removed[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begin[edges], end[edges - 1] = removed[edges], removed[edges - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    of = np.searchsorted(begin, offsets)
    base = np.repeat(offsets[:-1], np.diff(of))
    spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["start", "end"])
    left = np.append(0, np.cumsum(~removed))[offsets]
    kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~removed])])
    columns = [ids, pa.array(np.diff(offsets)), pa.ListArray.from_arrays(of.astype(np.int32), spans), kept.cast(pa.binary())]
    return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])


def repeat_digest(docs: DataFrame) -> DataFrame:
    """How many bytes each document loses, in how many runs, and the SHA-256 of what it keeps."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
