"""Scoring of documents by a language model with deleted interpolation.

A word's probability mixes how often it follows the word before it, how often
it occurs at all, and an even share for every word. The weights depend on how
often the word before was seen. They are learned by expectation-maximisation on
held-out counts: each training word is judged by the counts without itself.

All counts cover the whole corpus (see ``tally``) and no vocabulary is ever in
one place. What the weights need is a table of fixed size, which every shard
receives in full and learns from in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from demandline.llm import tally
from demandline.llm.textarrays import mixed, ranges, word_codes

RARE = 8
"""Contexts seen less often have a bucket for each count, others one for each power of two."""
BUCKETS = RARE + 29
LEVELS = 24
STEPS = 60
_END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0xDA942042E4DD58B5)


@dataclass
class Tokens:
    """The tokens of a shard: each text's words, then one end. ``before`` is the token before, an end for the first."""

    code: np.ndarray
    first: np.ndarray
    before: np.ndarray
    learned: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch) -> Tokens:
        codes, first = word_codes(rows["text"], lower=True)
        size = np.diff(first)
        place = ranges(first[:-1] + np.arange(len(size)), size)
        code = np.full(len(codes) + len(size), _END)
        code[place] = codes
        return cls(code, first + np.arange(len(first)), np.append(_END, code[:-1]), np.repeat(np.array(rows["learned"]).astype(bool), size + 1))


def _ask(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, how often each occurs in training texts, and each token's place among them."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, learned, len(found)).astype(np.int64), place


def _level(p: np.ndarray) -> np.ndarray:
    """A probability's level: 0 for none, else by powers of two."""
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(LEVELS - 1 + np.floor(np.log2(p)), 1, LEVELS - 1), 0).astype(np.int64)


def learn_weights(cells: np.ndarray, vocabulary: int) -> np.ndarray:
    """Weights (pair, word, even) of each context bucket. ``cells``: held-out words by bucket and levels of both estimates."""
    middle = np.append(0, 2.0 ** (np.arange(1, LEVELS) - LEVELS + 1.5))
    parts = np.stack(np.broadcast_arrays(middle[:, None], middle[None, :], 1 / (vocabulary + 1)), -1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(STEPS):
        joint = weights[:, None, None, :] * parts
        joint *= (cells / joint.sum(-1))[..., None]
        gained = joint.sum((1, 2)) + [1e-3, 1e-3, 1e-3]  # keeps every word possible
        weights = gained / gained.sum(-1, keepdims=True)
    weights[0] = np.append(0, weights[0, 1:] / weights[0, 1:].sum())  # a context never seen has no pairs
    return weights


def _bucket(seen: np.ndarray) -> np.ndarray:
    """Contexts by how often they were seen."""
    return np.where(seen < RARE, seen, RARE - 3 + np.log2(np.maximum(seen, RARE)).astype(np.int64))


def _size(docs: DataFrame) -> tuple[int, int]:
    """The number of training tokens and of distinct ones."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = Tokens.read(batch)
            yield from tally.request(0, 64, *tally.distinct(tokens.code[tokens.learned]), np.uint64).to_batches()

    def add(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([tally.unpack(x.as_py(), np.uint64) for x in table["keys"]]))
        count = sum(int(tally.unpack(x.as_py(), np.uint64).sum()) for x in table["counts"])
        return pa.table({"tokens": [count], "words": [1 + int((keys[1:] != keys[:-1]).sum())]})

    found = docs.where("learned").select("text", "learned").mapInArrow(ask, tally.ROWS).groupBy("bucket").applyInArrow(add, "tokens bigint, words bigint")
    tokens, words = found.agg(F.sum("tokens"), F.sum("words")).first()
    return tokens or 0, words or 0


def score(docs: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from documents for which ``learned`` holds. Scores are
    log10 probabilities of the words and the end: ``base_score`` by single words
    with one added to every count, ``score`` by the mixture. A null text is empty.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    total, vocabulary = _size(chosen)
    # The flag travels with the text's shard; a struct keeps it beside the id.
    texts, shards = tally.sharded(chosen.select(F.struct("doc_id", "learned").alias("doc_id"), "text"), "doc_id", "text")
    texts = texts.select("shard", "text", F.col("doc_id.doc_id").alias("doc_id"), F.col("doc_id.learned").alias("learned"))
    cells = BUCKETS * LEVELS**2
    cell_keys = np.sort(mixed(np.arange(1, cells + 1).astype(np.uint64)))
    cell_of = np.argsort(np.argsort(mixed(np.arange(1, cells + 1).astype(np.uint64))))

    def pair_keys(tokens: Tokens) -> np.ndarray:
        return mixed(tokens.before ^ _PAIR) + tokens.code

    def ask_words(shard: int, rows: pa.Table, _: pa.Table) -> pa.Table:
        tokens = Tokens.read(rows)
        words, count, _ = _ask(tokens.code, tokens.learned)
        return tally.request(shard, shards, words, count, np.uint64)

    def ask_pairs(shard: int, rows: pa.Table, got: pa.Table) -> pa.Table:
        tokens = Tokens.read(rows)
        words, _, _ = _ask(tokens.code, tokens.learned)
        count = tally.answers(got, len(words), np.uint64)
        found, times, _ = _ask(pair_keys(tokens), tokens.learned)
        return tally.request(shard, shards, found, times, np.uint64, tally.pack(count))

    def estimates(tokens: Tokens, count: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: how often it, its context, and both together were seen."""
        words, _, place = _ask(tokens.code, tokens.learned)
        seen = count[np.minimum(np.searchsorted(words, tokens.before), len(words) - 1)]
        _, _, at = _ask(pair_keys(tokens), tokens.learned)
        return count[place].astype(np.int64), seen.astype(np.int64), pair[at].astype(np.int64)

    def ask_cells(shard: int, rows: pa.Table, got: pa.Table) -> pa.Table:
        tokens = Tokens.read(rows)
        count = tally.unpack(tally.note(got), np.uint64)
        pair = tally.all_answers(got, np.uint64)
        word, seen, together = (x[tokens.learned] for x in estimates(tokens, count, pair))
        # Without the word itself, its context was seen once less.
        both = _level((together - 1) / np.maximum(seen - 1, 1))
        cell = (_bucket(seen - 1) * LEVELS + both) * LEVELS + _level((word - 1) / max(total - 1, 1))
        held_out = np.zeros(cells, np.int64)
        held_out[cell_of] = np.bincount(cell, minlength=cells)
        left = np.array([len(count)], np.int64).tobytes()
        return tally.request(shard, shards, cell_keys, held_out, np.uint64, left + tally.pack(count) + tally.pack(pair))

    def judge(_: int, rows: pa.Table, got: pa.Table) -> pa.Table:
        tokens = Tokens.read(rows)
        noted = tally.note(got)
        split = 8 + 8 * int(np.frombuffer(noted[:8], np.int64)[0])
        count, pair = tally.unpack(noted[8:split], np.uint64), tally.unpack(noted[split:], np.uint64)
        weights = learn_weights(tally.answers(got, cells, np.uint64)[cell_of].reshape(BUCKETS, LEVELS, LEVELS).astype(float), vocabulary)
        word, seen, together = estimates(tokens, count, pair)
        weight = weights[_bucket(seen)]
        mix = weight[:, 0] * together / np.maximum(seen, 1) + weight[:, 1] * word / max(total, 1) + weight[:, 2] / (vocabulary + 1)
        first = tokens.first[:-1]
        base = np.log10((word + 1) / (total + vocabulary + 1))
        n = np.diff(tokens.first)
        columns = [n, np.add.reduceat((word > 0).astype(np.int64), first), np.full(len(n), total), np.add.reduceat(base, first), np.add.reduceat(np.log10(mix), first)]
        return pa.table([rows["doc_id"], rows["learned"], *map(pa.array, columns)], ["doc_id", "learned", *names])

    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    known = tally.totals(tally.visit(texts, ask_words))
    known = tally.totals(tally.visit(texts, ask_pairs, known))
    known = tally.totals(tally.visit(texts, ask_cells, known))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return tally.visit(texts, judge, known, f"doc_id {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def score_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents, learned from six folds in seven; the other is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score(docs, ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
