"""Repetitive stretches, the tree of conversations and toxic passages against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandline.llm import conversation_tree, periodic_runs, toxicity
from demandline.llm.textarrays import mixed

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            end = i + q
            smaller = any(words[start : end - d] == words[start + d : end] for d in range(1, q))
            if i > start and end - start >= max(least, 2 * q) and not smaller:
                found.append((start, end - start, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 4)):
        part = [f"w{rng.randint(0, rng.choice([1, 3, 30]))}" for _ in range(rng.randint(1, rng.choice([3, 10, 60])))]
        words += (part * 5)[: rng.randint(0, len(part) * 4)] + [f"x{rng.randint(0, 50)}" for _ in range(rng.randint(0, 5))]
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        names = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        codes = mixed(np.array([names[w] + 1 for t in texts for w in t], np.uint64))
        first = np.cumsum([0] + [len(t) for t in texts])
        runs, of = periodic_runs.find_runs(codes, first)
        for i, words in enumerate(texts):
            got = [(int(s - first[i]), int(e - s), int(q)) for s, e, q in runs[of == i]]
            assert sorted(got, key=lambda r: (r[0], r[2])) == runs_of(words)


def test_a_long_text_of_one_word_is_one_run():
    runs, _ = periodic_runs.find_runs(np.full(300_000, 7, np.uint64), np.array([0, 300_000]))
    assert runs.tolist() == [[0, 300_000, 1]]


def test_run_digest_has_every_column_right(spark):
    rng = random.Random(2)
    rows = [(i, " \n".join(repetitive(rng)), "x") for i in range(40)]
    rows += [(50, None, "x"), (51, "", None), (52, "\t ", "x"), (None, "a b " * 20, "x"), (1, "é " * 12, "x"), (1, "é " * 12, "x")]
    want = Counter()
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        want[i, len(runs), *longest, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    assert Counter(map(tuple, periodic_runs.run_digest(docs).collect())) == want
    assert periodic_runs.run_digest(docs.limit(0)).count() == 0


def tree_of(rows: list[tuple]) -> Counter:
    """The rows of the tree, from all beginnings of all conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv] += [(turn is not None, turn or 0, role or "", text or "")] if (turn, role, text) != (None,) * 3 else []
    turns = {c: [x[2:] for x in sorted(t)] for c, t in turns.items()}
    nodes, below = defaultdict(list), defaultdict(list)
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            nodes[tuple(path[:depth])].append(conv)
    for node in nodes:
        if node:
            below[node[:-1]].append(node)
    sums, out = {}, Counter()
    for node in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(sums[x][0] for x in below[node]) or 1
        sums[node] = leaves, saved + sum(sums[x][1] for x in below[node])
        ends = ",".join(str(c) for c in sorted(nodes[node]) if len(turns[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        out[min(nodes[node]), len(node), parent, len(nodes[node]), len(below[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("seed", range(3))
def test_tree_spread_over_many_shards(spark, seed):
    """The chats are made up for this test: many copies, one frequent beginning and one long conversation."""
    rng = random.Random(seed)
    rows = []
    for conv in range(300):
        start = ["hello"] * 3 if conv % 3 == 0 else []
        length = 200 if conv == 7 else rng.randint(1, 5)
        texts = start + [rng.choice(["a", "b", "é", None]) for _ in range(length)]
        rows += [(conv * 5 % 301, turn or None, rng.choice(["user", "bot"]) if conv % 2 else "user", text) for turn, text in enumerate(texts)]
    rows += [(900, None, None, None), (901, None, None, None), (902, 1, None, None), (None, 1, "user", "a"), (903, 5, "ab", ""), (904, 5, "a", "b")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        got = Counter(map(tuple, conversation_tree.prefix_tree(table).collect()))
    finally:
        spark.conf.unset(merge)
    assert got == tree_of(rows)
    assert conversation_tree.prefix_tree(table.limit(0)).count() == 0


def test_segments_are_the_best_then_the_best_of_the_rest():
    def search(score: list[float], low: int, high: int) -> list[tuple[int, int]]:
        best = max(((sum(score[i:j]), i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0, 0, 0))
        return [*search(score, low, best[1]), best[1:], *search(score, best[2], high)] if best[0] > 0 else []

    rng = random.Random(3)
    for _ in range(300):
        texts = [[rng.choice([-3, -2, -1, 1, 2, 3]) + rng.random() / 100 for _ in range(rng.randint(0, 12))] for _ in range(3)]
        first = np.cumsum([0] + [len(t) for t in texts])
        text, start, end, score = toxicity.segments(np.array(sum(texts, []), float), first)
        want = [(i, first[i] + a, first[i] + b) for i, t in enumerate(texts) for a, b in search(t, 0, len(t))]
        assert list(zip(text, start, end)) == want
        assert np.allclose(score, [sum(texts[i][a - first[i] : b - first[i]]) for i, a, b in want])


def test_toxic_passages_are_found_in_held_out_documents(spark):
    """The words are made up for this test; forms of one stem stand for abuse."""
    rng = random.Random(4)

    def text(bad: int) -> str:
        words = ["".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 200))]
        at = rng.randrange(len(words))
        return " ".join(words[:at] + [f"grobian{rng.choice(['o', 'us', 'ix', 'a'])}{rng.choice('xyz')}" for _ in range(bad)] + words[at:])

    toxic = [i % 6 == 0 for i in range(900)]
    docs = spark.createDataFrame([(i, text(4 if bad else 0), 0.0) for i, bad in enumerate(toxic)] + [(1000, None, 0.0), (1001, "", 0.0), (None, "12", 0.0)], "doc_id bigint, text string, toxicity double")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (3, None), (2000, 1)], "doc_id bigint, toxic int")
    got = toxicity.toxicity_report(docs, labels).collect()
    assert len(got) == 903
    told = [(toxic[r["doc_id"]], r["predicted"]) for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 900]
    assert len(told) > 200 and np.mean([bad == said for bad, said in told]) > 0.98
    assert all(r["score"] < 0.5 and r["predicted"] == 0 for r in got if r["doc_id"] in (None, 1000, 1001))
    found = toxicity.find(docs.where("doc_id = 0"), toxicity.learn(docs, labels)).first()
    assert all("grobian" in found["text"][p["start"] : p["end"]] for p in found["passages"]) and found["passages"]


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    none = spark.createDataFrame([], "doc_id int, toxic int")
    assert {r["score"] for r in toxicity.toxicity_report(docs, none).collect()} == {0.5}
    assert toxicity.toxicity_report(docs.limit(0), none).count() == 0
