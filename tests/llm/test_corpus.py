"""Corpus operators against plain Python, on small made-up rows with nulls, empty texts, copies and repeated ids."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from demandline.llm import byte_pairs, credentials, decontaminate, doubling, fingerprints, html_text, interpolation, jaccard_join, languages, repeated_bytes, reports, tally
from demandline.llm.suffix_order import suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int, letters: str = "abcdeé") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    passage = prose(rng, 60)
    texts = [f"{prose(rng, rng.randint(0, 80))} {passage if i % 3 == 0 else ''} {prose(rng, 9)}" for i in range(60)]
    texts += [texts[0], texts[0] + " more", texts[3].replace("a", "a", 1), "", " \n", "a", "a b", "x" * 700, "ab " * 150, passage + "\t" + passage]
    out = [(i, t, "extra") for i, t in enumerate(texts)]
    return out + [(None, texts[1], None), (900, None, None), (0, texts[0], "extra"), (5, "same id, other text", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(3)


def as_counter(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def covered_by_repeats(texts: list, length: int) -> list[list[bool]]:
    seen = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[tuple(t[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


def test_suffix_order_is_sorted_order():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))]
        assert suffix_order(np.array(s, np.int64)) == sorted(range(len(s)), key=lambda i: s[i:])


def test_repeated_bytes(docs, rows):
    texts = [(t or "").encode() for _, t, _ in rows]
    want = Counter((i, len(t), bytes(c for c, g in zip(t, gone) if not g)) for (i, _, _), t, gone in zip(rows, texts, covered_by_repeats(texts, 200)))
    got = repeated_bytes.cut_repeats(docs).withColumn("kept", F.hex("kept"))
    assert as_counter(got, "doc_id", "n_bytes", "kept") == Counter({(i, n, k.hex().upper()): c for (i, n, k), c in want.items()})


def test_repeated_words(docs, rows):
    texts = [WORD.findall(t or "") for _, t, _ in rows]
    want = Counter((i, len(t), sum(gone), " ".join(w for w, g in zip(t, gone) if not g)) for (i, _, _), t, gone in zip(rows, texts, covered_by_repeats(texts, 35)))
    assert as_counter(doubling.cut_repeats(docs), "doc_id", "n_words", "n_removed", "text") == want


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_groups(docs, rows, size, percent):
    sets = []
    for _, t, _ in rows:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    names = defaultdict(list)
    for g, (i, _, _) in zip(group, rows):
        names[g] += [i] if i is not None else []
    want = Counter((i, len(s), min(names[g], default=None)) for (i, _, _), s, g in zip(rows, sets, group))
    assert as_counter(jaccard_join.similar_groups(docs, size=size, percent=percent), "doc_id", "n_shingles", "component_id") == want


@pytest.mark.parametrize("block", [1_000_000, 30])
def test_benchmark_passages(spark, docs, rows, block, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    items = [(1, " ".join(WORD.findall(rows[0][1])[:25]).upper().replace("É", "é")), (2, "a b"), (3, None), (4, "--"), (5, prose(random.Random(9), 30))]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, t in items:
        w = word.findall((t or "").lower())
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k : k + 10])].add(str(i))
    want = Counter()
    for i, t, _ in rows:
        w, hit, found = word.findall((t or "").lower()), set(), set()
        for x, of in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k : k + len(x)]) == x:
                    hit |= set(range(k, k + len(x)))
                    found |= of
        want[i, len(w), len(hit), len(found)] += 1
    table = spark.createDataFrame(items, "item_id int, text string")
    assert as_counter(decontaminate.contamination(docs, table), "doc_id", "n_words", "n_hit", "n_items") == want


def test_token_ids_match_the_reference_encoder_and_decode(spark):
    ranks = byte_pairs.read_ranks(reports.rank_file())
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["", " ", "it's 's 'll I've", "\n\n a\n  b", "中文字符" * 60, "x²½ 12\x1c a　b", "a" * 900, None]
    texts += ["".join(rng.choice("ab'slrve \n\t!ß1²é") for _ in range(rng.randint(0, 80))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in byte_pairs.decode(byte_pairs.encode(df, ranks), ranks).collect():
        assert r["ids"] == known.encode_ordinary(texts[r["doc_id"]] or "")
        assert bytes(r["decoded"]) == (texts[r["doc_id"]] or "").encode()


def test_language_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    letters = {"xx": "abcde", "yy": "mnopqé"}
    known = spark.createDataFrame([(prose(rng, 40, letters[k]), k) for k in letters for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string")
    model = languages.learn(known, F.lit(True))
    texts = [prose(rng, 30, letters["xx"]), prose(rng, 30, letters["yy"]), prose(rng, 30, letters["xx"]) + " " + prose(rng, 15, letters["yy"]), "12 !", "", None]
    got = languages.identify(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), model).orderBy("id").collect()
    assert [r["lang_pred"] for r in got] == ["xx", "yy", "xx", "und", "und", "und"]
    assert 0.5 < got[2]["lang_score"] < 0.8 and set(got[2]["lang_mix"]) == {"xx", "yy"}


def test_secrets_and_their_parts():
    """The credentials are made up for this test."""
    key, secret = "AKIA" + "Q7" * 8, "aB3" + "xY9zK" * 7 + "Qw"

    def find(text: str) -> list[tuple[str, str]]:
        found = credentials.find_parts(text)
        return [(text[a:b], credentials.KINDS[k]) for a, k, b in sorted(found + credentials.link_parts(text, found))]

    assert find("secret=token:abcdefgh") == []
    assert find('API_KEY = "abc.def-1"') == [('API_KEY = "abc.def-1', "assign")]
    assert find(f"{secret} https://s3.example.com") == []
    assert find(f"{key} {secret} https://s3.example.com") == [(key, "access"), (secret, "secret"), ("https://s3.example.com", "endpoint")]
    assert find(f"{key}\n\n{secret} https://s3.example.com") == [(key, "access")]
    checksum = "0a1b2c3d4e" * 4  # no capital letter within it, though some follow
    assert find(f"{key} {checksum} https://s3.example.com READ ME") == [(key, "access"), (checksum, "hex")]
    assert find(f"{key} {secret} eu-1.s3.amazonaws.com")[2] == ("eu-1.s3.amazonaws.com", "endpoint")
    for sign in (" = ", "="):
        file = f"[default]\naws_access_key_id{sign}{key}\naws_secret_access_key{sign}{secret}\n"
        assert find(file) == [(key, "access"), (secret, "secret")]
    far = "word " * 200
    assert find(f"{key} {far}{secret} {far}https://s3.example.com") == [(key, "access"), (secret, "secret"), ("https://s3.example.com", "endpoint")]
    assert find(f"{key} https://s3.example.com\n\n{secret}") == [(key, "access")]


def test_language_model_is_a_distribution_and_counts_are_exact(docs, rows):
    got = interpolation.score(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))).collect()
    count = Counter(w for i, t, _ in rows if i is not None and i % 2 == 0 for w in [*WORD.findall((t or "").lower()), None])
    assert {r["train_tokens"] for r in got} == {sum(count.values())}
    want = Counter((i, len(w) + 1, sum(count[x] > 0 for x in [*w, None])) for i, t, _ in rows for w in [WORD.findall((t or "").lower())])
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"]) for r in got) == want
    assert all(r["score"] < 0 for r in got)


def test_language_model_counts_pairs_of_rare_words(spark):
    known = [(f"left{i} right{i}", True) for i in range(50) for _ in range(3)]
    texts = spark.createDataFrame([*known, ("left0 right0", False), ("left0 right1", False)], "text string, known boolean")
    score = {r["doc_id"]: r["score"] for r in interpolation.score(texts, F.col("known"), doc_id="text").where("not learned").collect()}
    assert score["left0 right0"] > score["left0 right1"] + 1


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    texts = [prose(rng, 200) for _ in range(8)] + ["", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r for r in fingerprints.edit_report(df).collect()}
    assert len(got) == len(texts)
    assert all(got[i]["near_edited"] > 0.35 > got[i]["near_next"] for i in range(8))


@pytest.mark.parametrize("kind, ids", [("string", list("dcba")), ("smallint", [4, 3, 2, 1]), ("bigint", [None] * 4), ("bigint", [None, None, 7, 7]), ("date", [date(2024, 1, i) for i in (4, 3, 2, 1)])])
def test_every_document_has_a_follower_whatever_its_id(spark, monkeypatch, kind, ids):
    """With tiny shards, so that ids are dealt to ranges."""
    monkeypatch.setattr(fingerprints, "SHARD_BYTES", 10)
    df = spark.createDataFrame([(i, f"text {n} of four") for n, i in enumerate(ids)], f"doc_id {kind}, text string")
    got = fingerprints.edit_report(df).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(ids)
    if len(set(ids)) == 4:  # all ordered: each copy ends like the next document begins
        texts = [t for _, t in sorted(zip(ids, (f"text {n} of four" for n in range(4))))]
        want = [t[: len(t) - len(t) // 4] + texts[(k + 1) % 4][: len(t) // 4] for k, t in enumerate(texts)]
        assert [r["edited_sha256"] for r in sorted(got, key=lambda r: r["doc_id"])] == [hashlib.sha256(t.encode()).hexdigest() for t in want]


def test_unrelated_long_texts_are_less_alike_than_edited_ones():
    rng = random.Random(8)
    for words in (150, 15_000, 150_000):
        one, two = (prose(rng, words, "etaoinshrdlu") for _ in range(2))
        edited = one[: len(one) * 3 // 4] + two[: len(one) // 4]
        prints = fingerprints.fingerprints(pa.array([one, two, edited, one]))
        assert prints[0] == prints[3]
        assert fingerprints.likeness(prints[0], prints[1]) < 0.25 < 0.45 < fingerprints.likeness(prints[0], prints[2])


def test_word_counts_beyond_32_bits_are_added_up(spark):
    """Counts as a very large corpus would have them, from two shards."""
    keys = np.array([5], np.uint64)
    asked = [tally.request(shard, 2, keys, np.array([3 << 32], np.int64), np.uint64).to_pylist() for shard in (0, 1)]
    got = tally.totals(spark.createDataFrame([tuple(r.values()) for r in asked[0] + asked[1]], tally.ROWS)).toArrow()
    assert tally.all_answers(got.filter(pc.equal(got["shard"], 0)), np.uint64).tolist() == [6 << 32]


def test_pages():
    page = "<head><title>t</title></head><p>One<p>Two <b>b</b><br>c<i hidden>no</i><ol><li>x<li>y</ol><table><tr><th>name<th>n<tr><td>long name<td>1</table>&amp;"
    assert html_text.page_text(page) == "One\n\nTwo b\nc\n\n1. x\n2. y\n\nname       n\nlong name  1\n\n&"
    for page in ("<head><title>t</title><p>Hello", "<head><meta><style>a</style>\n Hello", "<html><head><script>a</script><b>Hel</b>lo", "<head><title>t</title><img>Hello"):
        assert html_text.page_text(page) == "Hello"
    drawing = '<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d="M0"/><text>one</text><text>two</text></svg>'
    assert html_text.page_text(f"<p>See {drawing}there") == "See one two there"
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mspace/><mn>1</mn></mrow><annotation>no</annotation></semantics></math>"
    assert html_text.page_text(f"<p>If {formula}, stop") == "If x=1, stop"
    assert html_text.page_text("<div>a <svg hidden/>b <svg><defs/><text>c</text></svg></div>d") == "a b c\nd"
    assert html_text.page_text(None) == html_text.page_text("") == ""


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    for operator in (repeated_bytes.cut_repeats, doubling.cut_repeats, jaccard_join.similar_groups, fingerprints.edit_report, credentials.scan):
        assert operator(none).count() == 0
    assert interpolation.score(none, F.lit(True)).count() == 0
    assert decontaminate.contamination(none, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_pipeline_removes_copies_with_a_few_new_words(spark):
    words = [f"w{i}" for i in range(100)]
    # Of 96 sequences of five words 86 are left, 0.811 of all; of 97 of four words 89, 0.848.
    edited = ["new" if i in (30, 70) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id int, text string")
    assert as_counter(corpus_pipeline.one_of_each_group(spark, docs, ""), "doc_id") == Counter([(1,), (3,)])


def test_pipeline_stages_keep_clean_rows_without_an_id(spark, tmp_path):
    """The token is made up for this test."""
    rng = random.Random(6)
    passage = prose(rng, 30)
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [prose(rng, 50) for _ in range(3)]
    rows = [(None, clean[0], "xx"), (None, f"{clean[1]} {passage}", "xx"), (7, clean[2], "xx"), (7, passage, None), (8, None, "xx"), (9, "12 !", "xx")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert as_counter(kept, "doc_id", "text") == Counter([(None, clean[0]), (7, clean[2]), (8, None), (9, "12 !")])
    assert as_counter(corpus_pipeline.with_language(spark, docs, str(tmp_path)), "text") == Counter((t,) for _, t, _ in rows[:4])
    secret = spark.createDataFrame([(1, "x token=abcdef12 y", 18), (2, None, None)], "doc_id int, text string, n_chars int")
    assert [tuple(r) for r in corpus_pipeline.without_secrets(spark, secret, "").orderBy("doc_id").collect()] == [(1, "x [secret] y", 12), (2, None, None)]


def test_pipeline_keeps_one_row_of_each_group_and_unique_texts_that_share_an_id(spark):
    rng = random.Random(7)
    copied, unique, other = (prose(rng, 40) for _ in range(3))
    rows = [(1, copied, "x"), (2, copied, "y"), (2, unique, "y"), (None, copied, "z"), (5, other, "a"), (5, other, "a"), (6, None, "b"), (7, "", "c"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, extra string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert as_counter(kept, "doc_id", "text") == Counter([(1, copied), (2, unique), (5, other), (6, None), (7, ""), (None, None)])


def test_pipeline_without_labels_keeps_every_text_with_letters(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id int, text string, lang string")
    assert as_counter(corpus_pipeline.with_language(spark, docs, ""), "doc_id") == Counter([(1,), (2,)])
