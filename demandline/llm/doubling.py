"""Removal of long word sequences that occur more than once, found by level-wise doubling.

A sequence can only repeat if every part of it does. So short windows are
counted first, and only where they repeat are they extended to twice their
length, until they are as long as asked for or none is left. At the first
level one short window stands for each long one: the one with the smallest
hash, which equal sequences share.

Every level is one exchange of counts over the corpus (see ``tally``). Copies
of a passage, however many, add one key per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from demandline.llm import tally
from demandline.llm.textarrays import NOT_SPACE, Rolling, covered, least, ranges, slices, text_array, utf8, whole_runs, word_codes, words

MIN_WORDS = 35


def levels(length: int) -> list[int]:
    """Window lengths from at most nine words on, each twice the one before, up to ``length``."""
    out = [length]
    while out[0] > 9:
        out.insert(0, -(-out[0] // 2))
    return out


class Candidates:
    """The windows of a shard that may still repeat, and the shorter windows by which they are tested."""

    def __init__(self, codes: np.ndarray, alive: np.ndarray, length: int, size: int, first_level: bool):
        self.alive = alive
        hashes = Rolling(codes).windows(size)
        if size == length:
            places = [alive]
        elif first_level:
            places = [least(hashes, length - size + 1)[alive]]
        else:
            places = [alive, alive + length - size]
        tested = np.zeros(len(hashes), bool)
        for at in places:
            tested[at] = True
        self.keys, self.counts = tally.distinct(hashes[tested])
        self._tests = [hashes[at] for at in places]

    def repeated(self, totals: np.ndarray) -> np.ndarray:
        """The windows all of whose parts occur more than once."""
        more = totals > 1
        left = np.ones(len(self.alive), bool)
        for test in self._tests:
            left &= more[np.searchsorted(self.keys, test)]
        return self.alive[left]


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = MIN_WORDS) -> DataFrame:
    """Each document without the words that any repeated window of ``length`` words covers.

    Returns (doc_id, n_words, n_removed, text), the kept words joined by one
    blank. Windows are judged on the input, within the same document too. A
    null text has no words. Rows that share an id are documents of their own.
    """
    texts, shards = tally.sharded(docs, doc_id, text)
    sizes = levels(length)

    def work(level: int) -> tally.Work:
        def run(shard: int, rows: pa.Table, got: pa.Table) -> pa.Table:
            codes, first = word_codes(rows["text"])
            alive = whole_runs(first, length)
            if level:
                noted = tally.note(got)
                alive = alive if noted is None else tally.unpack_runs(noted)
                tested = Candidates(codes, alive, length, sizes[level - 1], level == 1)
                alive = tested.repeated(tally.answers(got, len(tested.keys)))
            if level == len(sizes):
                return _without(rows, covered(len(codes), alive, length))
            asked = Candidates(codes, alive, length, sizes[level], level == 0)
            return tally.request(shard, shards, asked.keys, asked.counts, note=tally.pack_runs(alive) if level else None)

        return run

    known = tally.totals(tally.visit(texts, work(0)))
    for level in range(1, len(sizes)):
        known = tally.totals(tally.visit(texts, work(level), known))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return tally.visit(texts, work(len(sizes)), known, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")


def _without(rows: pa.Table, removed: np.ndarray) -> pa.Table:
    """The documents without the words marked in ``removed``."""
    data, offsets = utf8(rows["text"])
    texts, n_words, n_removed, at = [], [], [], 0
    for a, b in slices(offsets):
        part = np.append(data[offsets[a] : offsets[b]], np.uint8(0x20))
        found = words(part[:-1], offsets[a : b + 1] - offsets[a], NOT_SPACE)
        gone = removed[at : at + len(found.start)]
        at += len(found.start)
        kept = np.flatnonzero(~gone)
        first = np.searchsorted(kept, found.first)
        size = found.end[kept] - found.start[kept] + 1  # with the blank behind it
        end = np.cumsum(size)
        out = part[ranges(found.start[kept], size)]
        out[end - 1] = 0x20
        last = first[1:][first[1:] > first[:-1]] - 1  # no blank behind a text's last word
        size[last] -= 1
        out = np.delete(out, end[last] - 1)
        texts.append(text_array(out, np.append(0, np.cumsum(size))[first]))
        n_words.append(np.diff(found.first))
        n_removed.append(np.diff(found.first) - np.diff(first))
    columns = [rows["doc_id"], pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)), pa.chunked_array(texts)]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "text"])


def repeat_digest(docs: DataFrame) -> DataFrame:
    """How many words each document loses, and the SHA-256 of what it keeps."""
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
