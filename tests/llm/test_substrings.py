"""Passage removal against a direct scan of all windows."""

from __future__ import annotations

import re

import numpy as np

from clickflow.llm import substrings
from clickflow.llm.runs import anchors, run_hashes


def slow(texts, window):
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_texts():
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(400)] + ["é", "Ab", "ab"]
    passage = " ".join(rng.choice(words, 35))
    fresh = lambda n: " ".join(rng.choice(words, n))
    texts = [None, "", " \t ", fresh(19), fresh(20), passage, fresh(30) + "\n" + passage + "  " + fresh(10),
             "la " * 90, "la " * 40 + fresh(5), "a b c " * 30, fresh(200), passage + " " + passage,
             passage[:-3], fresh(500) + " " + passage]
    texts += [texts[10], texts[6], texts[4], texts[10] + " end"]
    return {(i * 7) % 29 - 3: t for i, t in enumerate(texts)}


def test_removal_equals_a_direct_scan(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_CELLS", 1 << 12)
    texts = made_up_texts()
    rows = [(i, t, "x", 5) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, n int").repartition(5)
    result = lambda rows: [(r.row.doc_id, r.n_words, r.n_removed, r.text) for r in rows]
    joined = lambda text: " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    got = {r[0]: r[1:] for r in result(substrings.without_repeats(docs).collect())}
    assert {i: (*r[:2], joined(r[2])) for i, r in got.items()} == slow(texts, 20)
    assert all(r[2] == texts[i] for i, r in got.items() if not r[1])
    assert substrings.without_repeats(docs.limit(0)).count() == 0
    twice = docs.unionByName(docs.limit(5)).unionByName(docs.limit(1).selectExpr("null doc_id", "text", "start", "n"))
    again = result(substrings.without_repeats(twice).collect())
    assert len(again) == len(rows) + 6
    assert all(r[1:] == got[r[0]] for r in again if r[0] is not None)


def test_different_texts_with_one_id(spark):
    words = [f"w{i}" for i in range(90)]
    texts = [" ".join(words[:40]) + " \n", " ".join(words[30:90]), " ".join(words[:25] + words[60:])]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (2, texts[2]), (2, texts[2])], "doc_id long, text string")
    got = sorted((r.row.doc_id, r.n_words, r.n_removed) for r in substrings.without_repeats(docs).collect())
    # w0 to w24 are in the first text; of w60 to w89 the later of the two texts with id 2 loses its copy.
    assert got in ([(1, 40, 0), (2, 55, 25), (2, 55, 25), (2, 60, 30)], [(1, 40, 0), (2, 55, 55), (2, 55, 55), (2, 60, 0)])


def test_a_text_of_several_megabytes(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    long = " ".join(f"w{i}" for i in range(700_000)) + "\n" + passage + "\n \n"
    docs = spark.createDataFrame([(1, passage), (2, long)], "doc_id long, text string")
    got = {r.row.doc_id: r for r in substrings.without_repeats(docs).collect()}
    assert (got[2].n_words, got[2].n_removed) == (700_030, 30)
    assert got[2].text == long.split("\n")[0] + "\n \n"


def test_equal_windows_select_equal_anchors():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 3, 3000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    grams = run_hashes(words, 3, 5)
    least, at = anchors(grams, 4)
    chosen = set(at.tolist())
    for i, value in enumerate(least):
        assert any(grams[j] == value and j in chosen for j in range(i, i + 4))
    direct = [sum(int(w) * pow(5, 2 - k) for k, w in enumerate(words[i:i + 3])) % 2**64 for i in range(5)]
    assert grams[:5].tolist() == direct
