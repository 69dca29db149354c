"""Language identification of documents that may mix languages.

Each language has a model of byte n-grams, counted over all labelled documents.
A document is a mixture: expectation-maximisation estimates which share of its
words each language has. Languages are kept only while their likelihood pays
for the extra parameter. The largest share names the document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from demandline.llm.textarrays import NOT_SPACE, lower_ascii, mixed, slices, utf8, words

GRAM = 3
SLOTS = 1 << 14
"""n-grams are counted in this many slots; the model has this size whatever the corpus."""
STEPS = 12
SLICE_BYTES = 1 << 18
"""Texts scored together; each of their bytes takes a row with a number for every language."""
SMOOTHING = 0.5
UNDETERMINED = "und"

_FOUND = pa.struct([("lang_pred", pa.string()), ("lang_score", pa.float64()), ("lang_mix", pa.map_(pa.string(), pa.float64()))])

#: A byte beyond ASCII or a letter; only texts with the former need a closer look.
_ASCII_LETTER = re.compile("[A-Za-z]")


def _slots(data: np.ndarray) -> np.ndarray:
    """The slot of the n-gram that begins at each byte; white space is one symbol."""
    flat = np.where(NOT_SPACE[data], data, 0x20).astype(np.uint64)
    padded = np.concatenate([flat, np.full(GRAM - 1, 0x20, np.uint64)])
    code = np.zeros(len(data), np.uint64)
    for i in range(GRAM):
        code = (code << np.uint64(8)) | padded[i : i + len(data)]
    return (mixed(code) & np.uint64(SLOTS - 1)).astype(np.int64)


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


@dataclass
class Model:
    """Log-likelihood of every slot (rows) in every language (columns)."""

    languages: list[str]
    table: np.ndarray


def learn(docs: DataFrame, labelled: Column, text: str = "text", lang: str = "lang") -> Model:
    """A model of all documents for which ``labelled`` holds and the language is not null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            names = batch.column(1).to_pylist()
            for a, b in slices(offsets):
                slots = _slots(lower_ascii(data[offsets[a] : offsets[b]]))
                of = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
                for name in set(names[a:b]):
                    mine = np.array([x == name for x in names[a:b]])
                    sums[name] = sums.get(name, 0) + np.bincount(slots[mine[of]], minlength=SLOTS)
        for name, counts in sums.items():
            some = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(counts[some])], ["lang", "slot", "n"])

    found = docs.where(labelled & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = found.mapInArrow(run, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((SLOTS, len(names)), SMOOTHING, np.float64)
    column = {name: i for i, name in enumerate(names)}
    table[counts["slot"].to_numpy(), [column[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return Model(names, np.log(table / table.sum(0)).astype(np.float32) if names else table.astype(np.float32))


def _mixture(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's share of each allowed language, and its log-likelihood. ``likely``: a row for each word."""
    size = np.diff(first)
    top = likely.max(1, keepdims=True)
    word = np.exp(likely - top)
    share = allowed / allowed.sum(1, keepdims=True)
    total = np.ones(len(likely), np.float32)
    for _ in range(STEPS):
        joint = word * np.repeat(share, size, 0)
        total = np.maximum(joint.sum(1), np.float32(1e-30))
        joint /= total[:, None]
        share = np.add.reduceat(joint, first[:-1]) / size[:, None]
    total = np.maximum((word * np.repeat(share, size, 0)).sum(1), np.float32(1e-30))
    return share, np.add.reduceat(np.log(total) + top[:, 0], first[:-1])


def proportions(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """The share of each language in each text; all zero for a text without words."""
    out = np.zeros((len(offsets) - 1, len(model.languages)), np.float32)
    found = words(data, offsets, NOT_SPACE)
    if not len(found.start) or not model.languages:
        return out
    sums = np.zeros((len(data) + 1, len(model.languages)), np.float64)
    np.cumsum(model.table[_slots(data)], 0, np.float64, out=sums[1:])
    likely = (sums[found.end] - sums[found.start]).astype(np.float32)
    some = np.flatnonzero(np.diff(found.first))
    first = np.append(found.first[some], found.first[-1])
    size = np.diff(first)
    share, fit = _mixture(likely, first, np.ones((len(some), len(model.languages)), np.float32))
    # One language alone has a closed form. It stays unless the mixture gains more than its extra parameters cost.
    alone = np.add.reduceat(likely, first[:-1])
    best = alone.argmax(1)
    cost = 0.5 * np.log(size + 1.0)
    used = share > 0.02
    single = fit - alone[np.arange(len(some)), best] <= cost * np.maximum(used.sum(1) - 1, 1)
    # Among the others, languages that hardly count are taken out and the rest is fitted again.
    more = np.flatnonzero(~single)
    if len(more):
        mine = np.concatenate([np.arange(first[i], first[i + 1]) for i in more])
        again = np.append(0, np.cumsum(size[more]))
        share[more], _ = _mixture(likely[mine], again, np.maximum(used[more], 0).astype(np.float32))
    share[single] = 0
    share[np.flatnonzero(single), best[single]] = 1
    out[some] = share
    return out


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its share ``lang_score`` and ``lang_mix``, all shares of at least 2 %.

    A null text, or one without a letter, is ``und`` with a score of 0.
    Columns of these names are replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        data, offsets = utf8(texts)
        shares = [proportions(lower_ascii(data[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a], model) for a, b in slices(offsets, SLICE_BYTES)]
        rows = []
        for value, share in zip(texts, np.concatenate(shares) if shares else []):
            if value.is_valid and share.any() and has_letter(value.as_py()):
                best = int(share.argmax())
                mix = [(model.languages[i], float(share[i])) for i in np.flatnonzero(share >= 0.02)]
                rows.append({"lang_pred": model.languages[best], "lang_score": min(1.0, float(share[best])), "lang_mix": mix})
            else:
                rows.append({"lang_pred": UNDETERMINED, "lang_score": 0.0, "lang_mix": []})
        return pa.array(rows, _FOUND)

    # Only the text goes to Python; the other columns stay where they are.
    found = F.arrow_udf(predict, "lang_pred string, lang_score double, lang_mix map<string, double>")(F.col(text))
    others = [F.col(c) for c in docs.columns if c not in _FOUND.names]
    return docs.select(*others, found.alias("lang_mix")).select(*others, *(F.col("lang_mix")[c].alias(c) for c in _FOUND.names))


def fold_of(doc_id: str, folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def language_report(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from four folds in five; the fifth is held out."""
    fold = F.coalesce(fold_of("doc_id", 5), F.lit(0))
    model = learn(docs, fold != 0)
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
