"""Byte-level BPE: texts to token ids and back.

A text is split by the rule that belongs to the vocabulary, and every distinct
word of a batch is folded once: its bytes are merged pair by pair, the lowest
rank first, until no neighbours form a token. All words are folded side by
side in arrays. A task also keeps the ids of words that it has seen, up to a
fixed number; a word beyond them is folded again, so results never depend on
what is kept. Decoding concatenates the bytes of the ids.

Documents stay where they are read: there is no shuffle. A null text is an
empty text and has no ids.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from demandline.llm.textarrays import Rolling, byte_codes, ranges, slices, utf8

#: The split that ``word_starts`` makes, as a pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_WORDS = 150_000
"""Words whose ids a task remembers."""

LONG_WORD = 64
"""Words of more bytes are folded one by one, in n log n steps."""

_NONE = np.int64(1 << 40)
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(0x110000)], np.uint8)
    table[_SPACES] = _SPACE
    return table


def word_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks of the code points where a word begins; text i begins at ``first[i]``."""
    kind = _classes()[chars]
    n = len(chars)
    heads = np.zeros(n + 4, bool)
    heads[first] = True
    start = heads.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # White space before a word: its last character is split off, and joins the word if it is a blank.
    led = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~heads[1:n]) + 1
    start[led - 1] = True
    start[led[chars[led - 1] == 0x20]] = False
    # An apostrophe that begins a word takes the letters of a short ending with it.
    at = np.flatnonzero((chars == ord("'")) & start[:n])
    padded = np.append(chars, np.zeros(4, chars.dtype))
    one, two = padded[at + 1], padded[at + 2]
    short = at[np.isin(one, [ord(c) for c in "stmd"]) & ~heads[at + 1]]
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    long = at[pair & ~heads[at + 1] & ~heads[at + 2]]
    start[np.concatenate([short, long]) + 1] = False
    start[short + 2] = True
    start[long + 3] = True
    return start[:n]


class Folder:
    """Turns words into ids by the merges that a vocabulary ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._keys = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[x] for x in self._keys.tolist()], np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._merged[at], _NONE)

    def fold(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        size = end - start
        short = size <= LONG_WORD
        word = np.repeat(np.flatnonzero(short), size[short])
        parts = self._bytes[data[ranges(start[short], size[short])]]
        done = []
        for i in np.flatnonzero(~short):
            ids = np.array(self.fold_long(data[start[i] : end[i]].tobytes()), np.int64)
            done.append((np.full(len(ids), i), ids))
        while len(parts):
            rank = np.full(len(parts), _NONE)
            inner = np.flatnonzero(word[1:] == word[:-1])
            rank[inner] = self._ranks_of(parts[inner], parts[inner + 1])
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            length = np.diff(np.append(heads, len(parts)))
            least = np.repeat(np.minimum.reduceat(rank, heads), length)
            open_ = least < _NONE
            done.append((word[~open_], parts[~open_]))
            at = np.flatnonzero((rank == least) & open_)
            at = at[np.concatenate([[True], word[at][1:] != word[at][:-1]])] if len(at) else at
            parts[at] = rank[at]
            open_[at + 1] = False
            word, parts = word[open_], parts[open_]
        owner = np.concatenate([x for x, _ in done] or [np.zeros(0, np.int64)])
        ids = np.concatenate([x for _, x in done] or [np.zeros(0, np.int64)])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(start))

    def fold_long(self, word: bytes) -> list[int]:
        """The ids of one word, by a heap of merges over linked parts."""
        ranks, n = self._ranks, len(word)
        parts = [word[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(ranks[word[i : i + 2]], i, word[i : i + 2]) for i in range(n - 1) if word[i : i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, i, token = heappop(waiting)
            j = after[i] if parts[i] else n
            if j >= n or parts[i] + parts[j] != token:
                continue
            parts[i], parts[j], after[i] = token, b"", after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := ranks.get(parts[a] + parts[b])) is not None:
                    heappush(waiting, (rank, a, parts[a] + parts[b]))
        return [ranks[x] for x in parts if x]


class Encoder:
    """Encodes batches of texts, remembering frequent words."""

    def __init__(self, ranks: dict[bytes, int]):
        self._folder = Folder(ranks)
        self._known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        found = [self._slice(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
        counts = np.concatenate([x for x, _ in found] or [np.zeros(0, np.int64)])
        ids = np.concatenate([x for _, x in found] or [np.zeros(0, np.int32)])
        return pa.ListArray.from_arrays(np.cumsum(np.append(0, counts)).astype(np.int32), ids)

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64), np.zeros(0, np.int32)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        begin = at[word_starts(chars, np.searchsorted(at, offsets))]
        end = np.append(begin[1:], len(data))
        codes, one, which = np.unique(Rolling(byte_codes(data)).hashes(begin, end), return_index=True, return_inverse=True)
        ids = [self._known.get(x) for x in codes.tolist()]
        new = np.array([i for i, x in enumerate(ids) if x is None], np.int64)
        if len(new):
            folded, size = self._folder.fold(data, begin[one[new]], end[one[new]])
            folded, to = folded.astype(np.int32), np.cumsum(size)
            if len(self._known) + len(new) > KEPT_WORDS:
                self._known.clear()
            for i, code, a, b in zip(new.tolist(), codes[new].tolist(), (to - size).tolist(), to.tolist()):
                ids[i] = folded[a:b].tobytes()
                self._known[code] = ids[i]
        size = np.array([len(x) for x in ids], np.int64) // 4
        joined = np.frombuffer(b"".join(ids), np.int32)
        count = size[which]
        word = np.searchsorted(begin, offsets)
        return np.diff(np.append(0, np.cumsum(count))[word]), joined[ranges((np.cumsum(size) - size)[which], count)]


def encode(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids as (doc_id, ids)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), encoder.encode(batch.column(1))], ["doc_id", "ids"])

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes that the ids stand for as ``decoded``."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    size = np.array([len(x) for x in pieces])
    shared = tokens.sparkSession.sparkContext.broadcast((b"".join(pieces), np.cumsum(size) - size, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, begin, size = shared.value
        data = np.frombuffer(joined, np.uint8)
        for batch in batches:
            decoded = []
            for x in batch.column("ids"):
                ids = x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)
                decoded.append(data[ranges(begin[ids], size[ids])].tobytes())
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")


def token_digest(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and SHA-256 of each document's ids, and SHA-256 of what they decode to."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
