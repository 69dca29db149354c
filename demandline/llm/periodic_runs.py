"""Repetitive stretches of documents, found by recursive frequency splitting and a lag scan.

A run is a stretch of words that repeats with some period at least twice. Each
of its words therefore occurs twice within it. So a word that occurs once in a segment
of text cannot belong to a run, and splits the segment. Its parts are
looked at again, where more words have become rare, until nothing changes. That
leaves little but repetitive text, in which words are compared with those one
period on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from demandline.llm.textarrays import NOT_SPACE, Rolling, covered, mixed, slices, utf8, words

MIN_WORDS = 12
SHORT_LAGS = 16
"""Periods below this are compared word by word, longer ones by aligned windows."""
SPLITS = 64
"""Splitting only saves work for the scan, which is exact without it, so it ends after so many rounds."""
BLOCK = 1 << 22
"""Windows compared at once."""

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_by_rare_words(codes: np.ndarray, text: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(places, segment of each) of the words that may belong to a run of at least ``least`` words."""
    place, segment = np.arange(len(codes)), text
    for _ in range(SPLITS):
        if not len(place):
            break
        size = len(place)
        # The same word in the same segment: equal keys.
        _, of, times = np.unique(mixed(codes[place] ^ mixed(segment.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
        keep = times[of] > 1
        place, segment = place[keep], segment[keep]
        cut = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(segment) != 0)]) if len(place) else np.zeros(0, bool)
        segment = np.cumsum(cut)
        keep = np.bincount(segment)[segment] >= least if len(place) else cut
        place, segment = place[keep], segment[keep]
        if len(place) == size:
            break
    return place, segment


def _reach(hashes: Rolling, left: np.ndarray, right: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many symbols before (or from) two places agree, up to ``room``."""
    reach, step = np.zeros(len(left), np.int64), 1 << max(0, int(room.max(initial=0)).bit_length() - 1)
    while step:
        more = reach + step
        fits = np.flatnonzero(more <= room)
        a, b, n = left[fits], right[fits], more[fits]
        same = hashes.hashes(a - n, a) == hashes.hashes(b - n, b) if back else hashes.hashes(a, a + n) == hashes.hashes(b, b + n)
        reach[fits[same]] = n[same]
        step >>= 1
    return reach


def _repeats(codes: np.ndarray, hashes: Rolling, at: np.ndarray, lag: np.ndarray, least: int) -> np.ndarray:
    """The runs (start, end, period) in which places agree with those ``lag`` words on."""
    start = at - _reach(hashes, at, at + lag, at, True)
    end = at + lag + _reach(hashes, at, at + lag, len(codes) - at - lag, False)
    return np.unique(np.stack([start, end, lag], 1)[end - start >= np.maximum(least, 2 * lag)], axis=0)


def scan_lags(codes: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """(start, end, period) of every run; ``longest`` is the length of the longest segment.

    A run with period q agrees with itself q words on for at least q words. For
    periods from g to 2g it so contains a window of g/2 words that begins at a multiple
    of g/2. Only those windows are compared with all later ones at such distances,
    which takes the same work for every g.
    """
    hashes, runs = Rolling(codes), np.zeros((0, 3), np.int64)
    for lag in range(1, min(SHORT_LAGS, longest // 2 + 1)):
        same = np.flatnonzero(codes[:-lag] == codes[lag:])
        at = same[np.concatenate([[True], np.diff(same) != 1])] if len(same) else same
        runs = np.concatenate([runs, _repeats(codes, hashes, at, np.full(len(at), lag), least)])
    span = SHORT_LAGS
    while 2 * span <= longest:
        half = span // 2
        windows = hashes.windows(half)
        ahead = np.lib.stride_tricks.sliding_window_view(np.concatenate([windows, np.zeros(2 * span, np.uint64)]), span)
        # Within a run of a short period, longer ones are only its multiples.
        short = runs[runs[:, 2] <= half]
        short = short[np.argsort(short[:, 0])]
        starts, ends = np.append(-1, short[:, 0]), np.append(0, np.maximum.accumulate(short[:, 1]))
        found = [runs]
        for first in range(0, len(windows), half * max(1, BLOCK // span)):
            at = np.arange(first, min(len(windows), first + half * max(1, BLOCK // span)), half)
            row, lag = np.nonzero(ahead[at + span] == windows[at][:, None])
            at, lag = at[row], lag + span
            new = (at + lag < len(windows)) & (ends[np.searchsorted(starts, at, "right") - 1] < at + lag + half)
            found.append(_repeats(codes, hashes, at[new], lag[new], least))
        runs = np.concatenate(found)
        span *= 2
    # The same stretch also repeats at multiples of its smallest period.
    runs = np.unique(runs, axis=0)
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])] if len(runs) else runs


def find_runs(codes: np.ndarray, first: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Runs as (start, end, period) over all words of some texts, and each run's text. ``first[i]``: text i's first word."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place, segment = split_by_rare_words(codes, text, least)
    if not len(place):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    # Segments stand apart by a symbol of their own, which equals no other.
    gap = np.flatnonzero(np.diff(segment)) + 1
    symbols = np.insert(codes[place], gap, mixed(np.arange(1, len(gap) + 1).astype(np.uint64) << np.uint64(20)))
    places = np.insert(place, gap, -1)
    runs = scan_lags(symbols, int(np.bincount(segment).max()), least)
    start = places[runs[:, 0]]
    runs = np.stack([start, start + runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return runs, text[start]


def collapse(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, text) of every document.

    ``runs`` lists the runs of at least 12 words that no neighbouring word extends,
    as (start, length, period) by start, then period; words are numbered from 0.
    ``text`` keeps the first period of each run, with one blank between words.
    A null or empty text has no words and no runs. Rows that share an id are documents
    of their own. A text is held whole, in about 100 bytes of memory a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets):
                part, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                found = words(part, edges, NOT_SPACE)
                runs, of = find_runs(found.codes, found.first)
                gone = np.zeros(len(found.codes) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 1], -1)
                kept = np.cumsum(gone[:-1]) == 0
                some, raw, texts = set(of.tolist()), part.tobytes(), []
                for i in range(b - a):
                    mine = raw[edges[i] : edges[i + 1]].split()
                    texts.append(b" ".join(compress(mine, kept[found.first[i] : found.first[i + 1]].tolist()) if i in some else mine))
                order = np.lexsort((runs[:, 2], runs[:, 0]))
                runs, of = runs[order], of[order]
                columns = [runs[:, 0] - found.first[of], runs[:, 1] - runs[:, 0], runs[:, 2]]
                listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
                at = np.searchsorted(of, np.arange(b - a + 1)).astype(np.int32)
                out = [batch.column(0)[a:b], pa.array(np.diff(found.first)), pa.ListArray.from_arrays(pa.array(at), listed), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.record_batch(out, ["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def run_digest(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and SHA-256 digests of all runs and of the collapsed text."""
    # The longest run; among equals the first, then the one with the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    found = collapse(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "text")
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("best.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
