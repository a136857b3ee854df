"""The prefix trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from clickflow.llm import prefix_trie
from clickflow.llm.prefix_trie import ZFastTrie, two_fattest


def slow(talks):
    """Rows of the trie of ``talks``: conversation to its list of (role, text)."""
    members = defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * words
    out = []
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(path))
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path],
                    leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_talks():
    rng = np.random.default_rng(3)
    turn = lambda: ("user" if rng.integers(2) else "", " ".join(["la"] * rng.integers(0, 4)))
    talks = {int(c): [turn() for _ in range(rng.integers(0, 7))] for c in rng.choice(10_000, 150, replace=False) - 50}
    long = [turn() for _ in range(70)]
    for i, end in enumerate([70, 70, 70, 64, 33, 32, 31, 16, 1, 50]):
        talks[20_000 - i] = long[:end] + ([("user", f"other {i}")] if i % 2 else [])
    return talks


@pytest.mark.parametrize("segment, batch", [(1024, 1 << 20), (16, 200)])
def test_trie_equals_a_dictionary(spark, monkeypatch, segment, batch):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    talks = made_up_talks()
    rows = [(c, None if i == 0 else i, role or None, text or None, 7)
            for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 7)],
                                  "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert sorted(got, key=str) == slow(talks)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b")] * 3, "conv_id long, turn long, role string, text string")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns).collect()]
    assert sorted(got, key=str) == slow({1: [("user", "a b")] * 3})


def test_lookups_are_few():
    assert [two_fattest(*r) for r in [(0, 1), (0, 7), (4, 7), (5, 9), (8, 9)]] == [1, 4, 6, 8, 9]
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 1 << 60, (5001, 2))
    trie = ZFastTrie(1)
    trie.insert(keys.tobytes(), 0, 1, [1])
    for end in (5000, 77, 4096):
        trie.insert(keys[:end + 1].tobytes(), 0, 2, [1])
    assert sorted(n.end for n in trie.totals()) == [0, 77, 4096, 5000]
    assert {n.end: n.sums for n in trie.nodes} == {0: [4], 77: [4], 4096: [3], 5000: [2]}
