"""Toxic passages of documents, found by maximum-scoring segment search.

Every word scores the log-odds of standing in a toxic document, learned from
labelled ones. Its counts have a Dirichlet prior centred on what is known about
its beginning, so rare forms of a toxic word inherit from their stem. A scan in
linear time finds all passages that cannot score more by being made longer or
shorter. How often clean documents reach such scores by chance follows an
extreme-value law, which is fitted to clean documents. It turns the scores of
a document's passages into one measure of evidence, and that into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from demandline.llm.graph import saved
from demandline.llm.languages import fold_of
from demandline.llm.textarrays import Rolling, byte_codes, lower_ascii, mixed, slices, utf8, words

SAMPLE = 200_000
"""At most so many labelled documents are learned from, chosen by a hash of their ids."""
SLOTS = 1 << 20
"""Words are counted in this many slots; the model has this size whatever the corpus."""
STEMS = (5, 8, 1 << 30)
"""A word is known by its first bytes, by more of them, and as a whole."""
PRIOR = 20.0
"""A prior weighs as much as so many documents."""
DRIFT = 1.0
"""Taken off each word's log-odds, so that ordinary text scores below zero."""
SIGNIFICANT = 0.05
"""Passages are reported if clean texts of this length hold fewer than so many with that score."""
ENOUGH = 20.0
"""Evidence beyond this makes no text more toxic."""

_LETTERS = np.zeros(256, bool)
_LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True
_PASSAGE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("expected", pa.float64())])
_FOUND = pa.struct([("toxicity", pa.float64()), ("passages", pa.list_(_PASSAGE))])


@dataclass(frozen=True)
class Model:
    """Toxic and clean documents by slot, the law of chance scores (``rate``, ``density``), and the last step to a probability."""

    toxic: np.ndarray
    clean: np.ndarray
    rate: float = 1.0
    density: float = 1.0
    offset: float = 0.0
    slope: float = 0.0


@dataclass
class Scored:
    """Words of some texts: where they stand, what they score, and ``first[i]``, the first word of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    score: np.ndarray


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of letters, and for every length of stem its slot and whether it is longer than the stem before."""
    data = lower_ascii(data)
    found = words(data, offsets, _LETTERS)
    hashes, before, stems = Rolling(byte_codes(data)), 0, []
    for size in STEMS:
        code = hashes.hashes(found.start, np.minimum(found.start + size, found.end)) + np.uint64(size)
        stems.append(((mixed(code) & np.uint64(SLOTS - 1)).astype(np.int64), found.end - found.start > before))
        before = size
    return found.start, found.end, found.first, stems


def score_words(data: np.ndarray, offsets: np.ndarray, model: Model) -> Scored:
    """Each word's log-odds, less one standard error and the drift."""
    start, end, first, stems = _slots(data, offsets)
    everywhere = (model.toxic.sum() + 1) / (model.toxic.sum() + model.clean.sum() + 2)
    share, error = np.full(len(start), everywhere), np.full(len(start), np.inf)
    for slot, longer in stems:
        toxic, all_of_it = model.toxic[slot], model.toxic[slot] + model.clean[slot] + PRIOR
        share = np.where(longer, (toxic + PRIOR * share) / all_of_it, share)
        error = np.where(longer, 1 / np.sqrt(all_of_it * share * (1 - share)), error)
    return Scored(start, end, first, np.log(share / (1 - share)) - math.log(everywhere / (1 - everywhere)) - error - DRIFT)


def segments(score: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, last word + 1, score) of every maximal scoring segment, in order.

    No part or extension of a segment scores more, and no two overlap. Stretches
    of rising totals are joined to the earlier candidate that begins lower and
    ends lower, as long as there is one; every candidate is joined once at most.
    """
    total = np.concatenate([[0.0], np.cumsum(score)])
    up = score > 0
    begins, ends = up.copy(), up.copy()
    begins[1:] &= ~up[:-1]
    ends[:-1] &= ~up[1:]
    edges = first[(first > 0) & (first < len(up))]
    begins[edges], ends[edges - 1] = up[edges], up[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    texts = np.searchsorted(first, starts, "right") - 1
    out: list[tuple] = []
    held: list[tuple] = []
    current = -1
    for start, stop, low, high, text in zip(starts.tolist(), stops.tolist(), total[starts].tolist(), total[stops].tolist(), texts.tolist()):
        if text != current:
            out += held
            held, current = [], text
        at = len(held) - 1
        while True:
            while at >= 0 and held[at][3] >= low:
                at = held[at][5]
            if at < 0 or held[at][4] >= high:
                break
            start, low, before = held[at][1], held[at][3], held[at][5]
            del held[at:]
            at = before
        held.append((text, start, stop, low, high, at))
    out += held
    columns = np.array(out, np.float64).reshape(-1, 6)
    return columns[:, 0].astype(np.int64), columns[:, 1].astype(np.int64), columns[:, 2].astype(np.int64), columns[:, 4] - columns[:, 3]


def chance_law(size: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """(rate, density) of the law by which clean texts reach their best scores.

    In a text of n words, density * n * exp(-rate * score) segments of at least that
    score are expected by chance. Both are the most likely ones; a best score of
    zero counts as none above zero.
    """
    some = best > 0
    if some.sum() < 2:
        return 1.0, 1.0 / max(1.0, float(size.sum()))
    low, high = 1e-3, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        weight = size * np.exp(-rate * best)
        if some.sum() / rate - best[some].sum() + some.sum() * (weight * best).sum() / weight.sum() > 0:
            low = rate
        else:
            high = rate
    return rate, float(some.sum() / weight.sum())


def _expected(size: np.ndarray, score: np.ndarray, model: Model) -> np.ndarray:
    """How many segments of that score clean texts of ``size`` words hold by chance."""
    return model.density * size * np.exp(-model.rate * score)


def evidence(text: np.ndarray, expected: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how unlikely its best passages are together in clean text, as -log of the probability.

    The best r passages have a known tail probability for every r. The most
    telling r is taken, at a price for having chosen it.
    """
    out = np.zeros(texts)
    if len(text):
        order = np.lexsort((expected, text))
        text, gain = text[order], -np.log(np.maximum(expected[order], 1e-300))
        first = np.searchsorted(text, text)
        r = np.arange(1, len(text) + 1) - first
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, r.max() + 1)))])
        joint = sums[1:] - sums[first] + log_factorial[r]
        tail = joint - (r - 1) * np.log(np.maximum(joint, 1)) + log_factorial[r] + log_factorial[r - 1]
        np.maximum.at(out, text, np.where(joint > r, tail, 0) - np.log(r * (r + 1.0)) + math.log(2))
    return out


def to_probability(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """(offset, slope) of the logistic curve that fits the labels best."""
    bad = int(toxic.sum())
    x = np.stack([np.ones(len(found)), np.minimum(found, ENOUGH)], 1)
    fit = np.array([math.log((bad + 1) / (len(toxic) - bad + 1)), 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3, x.T @ (toxic - p) - 1e-3 * fit)
        fit = fit + np.clip(step, -2, 2)
    return float(fit[0]), max(0.0, float(fit[1]))


def _texts(batch: pa.RecordBatch | pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = utf8(batch)
    for a, b in slices(offsets):
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """A model of the documents whose row in ``labels`` says toxic (1) or clean (0).

    Three in four of them give the words' log-odds, the others the law of chance
    scores. A document with several labels is toxic if any says so; without a label it
    teaches nothing. Without any label all texts score 0.5.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("labelled_id")).agg((F.max(toxic) > 0).alias("toxic"))
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(SAMPLE)
    tests = F.pmod(F.xxhash64("labelled_id", F.lit("test")), F.lit(4)) == 0
    texts = docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text")).join(F.broadcast(sample), "labelled_id")
    texts = saved(texts.select("text", "toxic", tests.alias("test")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            label = np.array(batch.column(1)).astype(bool)
            for a, b, data, offsets in _texts(batch.column(0)):
                _, _, first, stems = _slots(data, offsets)
                of = np.repeat(np.arange(b - a), np.diff(first))
                for slot, longer in stems:
                    once = np.unique((of[longer] << 20) | slot[longer])  # a word counts once in a document
                    bad = label[a:b][once >> 20]
                    sums[1] += np.bincount(once[bad] & (SLOTS - 1), minlength=SLOTS)
                    sums[0] += np.bincount(once[~bad] & (SLOTS - 1), minlength=SLOTS)
        some = np.flatnonzero(sums.any(0))
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(sums[0, some]), pa.array(sums[1, some])], ["slot", "clean", "toxic"])

    counts = texts.where("not test").select("text", "toxic").mapInArrow(count, "slot int, clean bigint, toxic bigint")
    counts = counts.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    model = Model(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32))
    model.toxic[counts["slot"].to_numpy()], model.clean[counts["slot"].to_numpy()] = counts["toxic"].to_numpy(), counts["clean"].to_numpy()

    def measure(model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Label, number of words, best score and evidence of every test document."""
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b, data, offsets in _texts(batch.column(0)):
                    size, best, found, *_ = judge(data, offsets, shared.value)
                    yield pa.record_batch([batch.column(1)[a:b], pa.array(size), pa.array(best), pa.array(found)], ["toxic", "size", "best", "found"])

        rows = texts.where("test").select("text", "toxic").mapInArrow(run, "toxic boolean, size bigint, best double, found double").toArrow()
        return tuple(np.array(rows[c]) for c in rows.column_names)

    label, size, best, _ = measure(model)
    clean = ~label.astype(bool)
    rate, density = chance_law(size[clean], best[clean])
    model = replace(model, rate=rate, density=density)
    label, _, _, found = measure(model)
    offset, slope = to_probability(found, label.astype(bool))
    return replace(model, offset=offset, slope=slope)


def judge(data: np.ndarray, offsets: np.ndarray, model: Model) -> tuple[np.ndarray, ...]:
    """Each text's number of words, best score and evidence, and all passages as (text, start, end, expected by chance)."""
    scored = score_words(data, offsets, model)
    text, start, stop, score = segments(scored.score, scored.first)
    size, best = np.diff(scored.first), np.zeros(len(offsets) - 1)
    np.maximum.at(best, text, score)
    expected = _expected(size[text], score, model)
    return size, best, evidence(text, expected, len(size)), text, scored.start[start], scored.end[stop - 1], expected


def find(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability of the label, and ``passages``.

    Passages are (start, end, expected): places in characters, end exclusive, and how
    many that score as much a clean text of this length holds by chance. A text that is
    null, empty or without letters has no passage and scores what such texts score. A text is
    scanned whole, in about 150 bytes of memory a word. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        model, scores, rows, sizes = shared.value, [np.zeros(0)], [], []
        for a, b, data, offsets in _texts(texts):
            _, _, found, of, start, end, expected = judge(data, offsets, model)
            scores.append(1 / (1 + np.exp(-np.clip(model.offset + model.slope * np.minimum(found, ENOUGH), -30, 30))))
            told = np.flatnonzero(expected < SIGNIFICANT)
            if len(told):
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                zero = chars[offsets[of[told]]]
                rows.append((chars[start[told]] - zero, chars[end[told]] - zero, expected[told]))
            sizes.append(np.bincount(of[told], minlength=b - a))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        passages = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_PASSAGE))
        at = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), passages)], fields=list(_FOUND))

    schema = "toxicity double, passages array<struct<start: bigint, end: bigint, expected: double>>"
    others = [F.col(c) for c in docs.columns if c not in _FOUND.names]
    found = docs.select(*others, F.arrow_udf(run, schema)(F.col(text)).alias("passages"))
    return found.select(*others, *(F.col("passages")[c].alias(c) for c in _FOUND.names))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is labelled toxic, learned from two folds in three; the third is held out."""
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    model = learn(docs, labels.where(fold_of("doc_id", 3) != 1))
    found = find(docs.select("doc_id", "text"), model)
    score = F.col("toxicity")
    return found.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
