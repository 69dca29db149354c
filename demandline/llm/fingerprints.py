"""Fingerprints that stay alike under edits, by randomised edit embedding.

A text is cut into stretches of a few words where its content says so, and
each stretch is read by random walks that all tasks share: at every step the
character read decides whether the walk moves on. After an insertion or a
deletion the walks soon meet again, so edit distance becomes the number of
steps that differ. Each band samples a few steps, and its slot of the fingerprint
keeps the stretch with the least sample. Where two texts agree in a band, the Hamming
distance of the two stretches, on steps sampled for all bands, confirms it or not. Two texts are
as alike as their confirmed slots are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from demandline.llm.tally import SHARD_BYTES
from demandline.llm.textarrays import NOT_SPACE, SLICE_BYTES, mixed, ranges, slices, utf8, words

BANDS = 64
SAMPLES = 6
CHECKED = 32
"""Steps of which a slot keeps a bit each, to compare stretches by their Hamming distance."""
MOST_APART = 8
"""Stretches that differ in more of those bits are not the same."""
SLOT = 12
"""Hexadecimal digits of a slot: four of its sample, eight of the bits."""
STRETCH = 128
"""A stretch has at most so many bytes; the walk has three times as many steps."""
NEIGHBOURS = 4
"""A stretch begins at a word whose code is the least among so many words on either side, so it has more words than that."""
MOST_RANGES = 4096
"""Documents are dealt to at most so many ranges of ids, which tasks read as streams."""

_random = np.random.default_rng(11)
_MOVES = _random.integers(0, 2, (3 * STRETCH, 257)).astype(np.int64)
_MOVES[:, 256] = 0  # the end stays where it is
_SAMPLED = _random.integers(0, 3 * STRETCH, (BANDS, SAMPLES)) // _random.integers(1, 9, (BANDS, SAMPLES))  # more of them early, as most stretches are short
_SALTS = _random.integers(1, 2**63, BANDS, dtype=np.uint64)
_CHECKED = np.sort(_random.integers(0, STRETCH, CHECKED))
_EMPTY = np.uint64(0xFFFF) << np.uint64(32)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = words(data, offsets, NOT_SPACE)
    codes = np.concatenate([np.full(NEIGHBOURS, ~np.uint64(0)), found.codes, np.full(NEIGHBOURS, ~np.uint64(0))])
    near = np.lib.stride_tricks.sliding_window_view(codes, NEIGHBOURS).min(1)
    lowest = (found.codes < near[: len(found.codes)]) & (found.codes <= near[NEIGHBOURS + 1 :])  # of equal words the first
    cut = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], found.start[lowest]]))
    size = np.diff(np.append(cut, len(data)))
    pieces = -(-size // STRETCH)
    start = np.repeat(cut, pieces) + ranges(np.zeros(len(cut), np.int64), pieces) * STRETCH
    return start, np.minimum(start + STRETCH, np.repeat(cut + size, pieces))


def fingerprints(texts: pa.Array) -> list[str]:
    """A fingerprint for every text, a slot for each band."""
    data, offsets = utf8(texts)
    out = []
    for a, b in slices(offsets):
        out += _slice(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
    return out


def _slice(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    slots = np.full((len(offsets) - 1, BANDS), _EMPTY)
    if len(data):
        at, end = _stretches(data, offsets)
        first = np.searchsorted(at, offsets)
        symbols = np.append(data, 0).astype(np.int64)
        samples = np.repeat(_SALTS[:, None], len(at), 1)
        bits = np.zeros(len(at), np.uint64)
        steps = {int(s): np.flatnonzero((_SAMPLED == s).any(1)) for s in np.unique(_SAMPLED)}
        checked = {int(s): int((_CHECKED == s).sum()) for s in _CHECKED}
        place = at.copy()
        for step in range(max(int(_SAMPLED.max()), int(_CHECKED.max())) + 1):
            read = np.where(place < end, symbols[place], 256)
            if step in steps or step in checked:
                code = mixed(read.astype(np.uint64) + np.uint64(step << 9))
            if step in steps:
                samples[steps[step]] = samples[steps[step]] * np.uint64(0x9E3779B97F4A7C15) + code
            for bit in range(checked.get(step, 0)):
                bits = (bits << np.uint64(1)) | ((code >> np.uint64(bit)) & np.uint64(1))
            place += _MOVES[step][read]
        some = np.flatnonzero(np.diff(first))
        # The upper half decides which stretch is least, the lower half tells what it is like.
        least = np.minimum.reduceat((mixed(samples) >> np.uint64(32) << np.uint64(32)) | bits, first[some], 1)
        sample = mixed(least >> np.uint64(32)) >> np.uint64(48)
        slots[some] = ((sample << np.uint64(32)) | (least & np.uint64(0xFFFFFFFF))).T
    # Six bytes a slot, from the highest on.
    packed = slots.astype(">u8").view(np.uint8).reshape(len(slots), BANDS, 8)[:, :, 2:]
    return [row.tobytes().hex() for row in packed]


def likeness(a: str, b: str) -> float:
    """The share of slots with equal samples whose stretches are at most :data:`MOST_APART` bits apart."""
    same = [i for i in range(0, SLOT * BANDS, SLOT) if a[i : i + 4] == b[i : i + 4]]
    return sum((int(a[i + 4 : i + SLOT], 16) ^ int(b[i + 4 : i + SLOT], 16)).bit_count() <= MOST_APART for i in same) / BANDS


def followed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(part, doc_id, text, guest) with each document's follower by doc_id next to it.

    Rows are dealt to ranges of ids. The first document of a range is also a
    guest at the end of the range before, and the very first one at the end of
    the last, so every row finds its follower in its own partition.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = min(MOST_RANGES, max(1, size // SHARD_BYTES))
    kind = rows.schema["doc_id"].dataType
    cuts = []
    if n > 1:
        # Ids of any type are cut where a sample of them says so; that only balances the ranges.
        sample = rows.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(20 * n)
        cuts = [r[0] for r in sample.orderBy("doc_id").collect()][20::20]
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: F.col("doc_id") >= c)) if cuts else F.lit(0)
    placed = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(part))
    heads = {r["part"]: r["head"] for r in placed.groupBy("part").agg(F.min("doc_id").alias("head")).collect()}
    order = sorted(heads)
    before = dict(zip(order, order[-1:] + order[:-1]))
    listed = range(order[-1] + 1 if order else 0)
    head = F.get(F.array(*[F.lit(heads.get(p)).cast(kind) for p in listed]), F.col("part")) if heads else F.lit(None)
    host = F.when(F.col("doc_id").eqNullSafe(head), F.get(F.array(*[F.lit(before.get(p)) for p in listed]), F.col("part")) if heads else None)
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("guest")), F.struct(host.alias("part"), F.lit(True).alias("guest")))
    copies = placed.select("doc_id", "text", F.explode(places).alias("p")).select("p.part", "doc_id", "text", "p.guest").where("part is not null")
    return copies.repartition(max(1, len(heads)), "part").sortWithinPartitions("part", "guest", "doc_id", "text")


def edit_report(docs: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document.

    The copy's last quarter is replaced by the beginning of the next document.
    A null text is empty. Among equal ids the order is that of the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (x.as_py() or "" for x in batch.column(2)), batch.column(3).to_pylist()):
                held.append(row)
                size += len(row[2])
                if size > SLICE_BYTES and len(held) > 1:
                    yield compare(held, batch.schema.field(1).type)
                    held, size = held[-1:], len(row[2])
        if held:
            yield compare(held, batch.schema.field(1).type)

    def compare(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        """All rows but the last, which has no follower yet, and guests."""
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3] and a[0] == b[0]]
        edited = [a[2][: len(a[2]) - len(a[2]) // 4] + b[2][: len(a[2]) // 4] for a, b in pairs]
        prints = fingerprints(pa.array([x[2] for x in rows], pa.string()))
        own = [(x, y) for a, b, x, y in zip(rows, rows[1:], prints, prints[1:]) if not a[3] and a[0] == b[0]]
        new = fingerprints(pa.array(edited, pa.string()))
        return pa.record_batch([
            pa.array([a[1] for a, _ in pairs], kind),
            pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array([x for x, _ in own], pa.string()),
            pa.array(new, pa.string()),
            pa.array([likeness(x, y) for (x, _), y in zip(own, new)], pa.float64()),
            pa.array([likeness(x, y) for x, y in own], pa.float64()),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    rows = followed(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
