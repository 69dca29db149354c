"""Counting 64-bit keys over a whole corpus, with the totals sent back to where they were asked for.

Documents are dealt to *shards* of a bounded size. A shard gathers its own keys,
each once with its count, and sends them in packed arrays to *buckets* of the
key space. A bucket adds the counts up and answers every shard. However
frequent a key is, each shard sends it once, so no bucket grows with it, and no
row is made for a single key or pair. A shard can also leave itself a note, such
as the candidates that are left, and finds it beside the answers on its next visit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from demandline.llm.textarrays import ranges

SHARD_BYTES = 8 << 20

ROWS = "shard int, bucket int, keys binary, counts binary"
"""Requests have keys and counts, answers only counts, and notes only keys."""

_SCHEMA = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

Work = Callable[[int, pa.Table, pa.Table], pa.Table]


def sharded(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """The documents as (shard, doc_id, text) and the number of shards, which follows the size of the texts."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-total // SHARD_BYTES))
    shard = F.pmod(F.xxhash64(doc_id, text), F.lit(n)).cast("int")
    return docs.select(shard.alias("shard"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), n


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, each once, and how often each occurs."""
    ordered = np.sort(keys)
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[start], np.diff(np.append(start, len(ordered)))


def pack(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second bytes, and so on: sorted or small values then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type | np.dtype) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def request(shard: int, shards: int, keys: np.ndarray, counts: np.ndarray, kind: type = np.uint8, note: bytes | None = None) -> pa.Table:
    """Rows that ask for the totals of sorted, distinct keys; ``kind`` holds a total, which stops at its largest value."""
    edges = np.array([(b << 64) // shards for b in range(1, shards)], np.uint64)
    at = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    some = [b for b in range(shards) if at[b] < at[b + 1]]
    counts = np.minimum(counts, min(np.iinfo(kind).max, 1 << 62)).astype(kind)
    rows = [(shard, b, pack(keys[at[b] : at[b + 1]]), pack(counts[at[b] : at[b + 1]])) for b in some]
    if note is not None:
        rows.append((shard, shard, note, None))
    return pa.table(list(zip(*rows)) if rows else [[]] * 4, schema=_SCHEMA)


def all_answers(table: pa.Table, kind: type = np.uint8) -> np.ndarray:
    """The totals of all keys that this shard asked for, in their order."""
    rows = table.filter(pc.is_valid(table["counts"])).sort_by("bucket")
    return np.concatenate([np.zeros(0, kind), *(unpack(x.as_py(), kind) for x in rows["counts"])])


def answers(table: pa.Table, size: int, kind: type = np.uint8) -> np.ndarray:
    """The same, where the shard asked for ``size`` keys."""
    got = all_answers(table, kind)
    if len(got) != size:
        raise ValueError(f"{len(got)} answers to {size} keys: a shard's documents changed between two readings")
    return got


def note(table: pa.Table) -> bytes | None:
    """What this shard noted with its last request."""
    found = table.filter(pc.is_null(table["counts"]))["keys"]
    return found[0].as_py() if len(found) else None


def totals(requests: DataFrame) -> DataFrame:
    """An answer to each request: the sum of every key's counts over all shards. Notes pass."""
    return requests.groupBy("bucket").applyInArrow(_add_up, ROWS)


def _add_up(table: pa.Table) -> pa.Table:
    asked = pc.is_valid(table["counts"])
    notes, table = table.filter(pc.invert(asked)), table.filter(asked)
    if not len(table):
        return notes
    keys = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
    packed = [x.as_py() for x in table["counts"]]
    kind = np.dtype(f"u{len(packed[0]) // len(keys[0])}")
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    ordered = joined[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.concatenate([unpack(x, kind) for x in packed])[order].astype(np.int64)
    total = np.minimum(np.add.reduceat(counts, start), min(np.iinfo(kind).max, 1 << 62)).astype(kind)
    answer = np.empty(len(joined), kind)
    answer[order] = np.repeat(total, np.diff(np.append(start, len(joined))))
    at = np.cumsum([0, *map(len, keys)])
    out = [pack(answer[i:j]) for i, j in zip(at[:-1], at[1:])]
    answered = pa.table([table["shard"], table["bucket"], pa.nulls(len(table), pa.binary()), pa.array(out, pa.binary())], schema=_SCHEMA)
    return pa.concat_tables([answered, notes.cast(_SCHEMA)])


def visit(texts: DataFrame, work: Work, known: DataFrame | None = None, schema: str = ROWS) -> DataFrame:
    """``work(shard, documents, answers)`` on every shard; there are no answers on the first visit.

    A shard's documents come in the order of their texts, so places in them mean the same on each visit.
    """
    if known is None:
        return texts.groupBy("shard").applyInArrow(lambda key, docs: work(key[0].as_py(), docs.sort_by("text"), _SCHEMA.empty_table()), schema)
    return texts.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(lambda key, docs, got: work(key[0].as_py(), docs.sort_by("text"), got), schema)


def pack_runs(places: np.ndarray) -> bytes:
    """Sorted places as runs of neighbours, for a note."""
    head = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1])) if len(places) else np.zeros(0, np.int64)
    return np.stack([places[head], np.diff(np.append(head, len(places)))]).astype(np.int64).tobytes()


def unpack_runs(packed: bytes) -> np.ndarray:
    return ranges(*np.frombuffer(packed, np.int64).reshape(2, -1))
