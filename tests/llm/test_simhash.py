"""SimHash groups against a direct computation over all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from clickflow.llm import simhash
from clickflow.llm.components import components
from clickflow.llm.words import word_chunks


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest index reachable over links of at most two bits."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = min(root[i], root[j])
    return root


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = " ".join(rng.choice(["Alpha", "beta", "GAMMA", "délta", "eps", "zeta", "ÉTA"], 300))
    texts = [None, "", " \n\t", "one", "one two", "One  TWO", base, base, base + " more", base[:-4],
             *(" ".join(rng.permutation(base.split())) for _ in range(5)), "\x1c a\x85b \xa0c d"]
    docs = spark.createDataFrame([(i + 10, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    prints = [slow_fingerprint(t) for t in texts]
    roots = slow_groups(prints)
    got = {r.doc_id - 10: (r.fingerprint, r.component_id - 10) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    odd = docs.unionByName(docs.limit(7)).selectExpr("nullif(doc_id, 13) AS doc_id", "text")
    assert simhash.near_duplicates(odd).count() == len(texts) + 7
    kept = simhash.one_of_each_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id - 10 for r in kept.collect()) == sorted(set(roots))


def test_different_texts_with_one_id_stay(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 60))
    rows = [(1, text(0), "a"), (1, text(100), "b"), (1, text(100), "b"), (2, text(100), "c"), (2, text(200), "d"), (3, text(0), "e"),
            (None, text(0), "f"), (None, text(0), "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    assert sorted(r._row for r in simhash.one_of_each_group(docs).collect()) == ["a", "b", "d", "f", "f"]
    groups = sorted(tuple(r)[::2] for r in simhash.near_duplicates(docs.where("doc_id > 0")).collect())
    assert groups == [(1, 1), (1, 1), (1, 1), (2, 1), (2, 2), (3, 1)]


def test_tree_shards_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 1 << 63, 150, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (900, 2)).astype(np.uint64)
    points = np.unique(np.concatenate([centres, rng.choice(centres, 900) ^ flips[:, 0] ^ flips[:, 1]]))
    near = np.bitwise_count(points[:, None] ^ points) <= 2
    found = np.zeros_like(near)
    for _, at in simhash.shards(points, simhash.build_tree(points[::3], 4), 2):
        found[np.ix_(at, at)] = True
    assert found[near].all()
    want = np.arange(len(points))
    for _ in points:
        lower = np.where(near, want, len(points)).min(1)
        if (lower == want).all():
            break
        want = lower
    assert (simhash.link_points(points, 2) == want).all()


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(500, 100 + i) for i in range(60)]
    links = spark.createDataFrame(chain + hub + hub + [(7, 7)], "x long, y long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 160), 500]}


def test_word_chunks_hold_every_run_once():
    text = b" ".join(b"w%d" % i for i in range(50)) + b"  "
    for size in (1, 7, 64, 1000):
        runs = [tuple(w[i:i + 3]) for w in word_chunks(text, 2, size) for i in range(len(w) - 2)]
        words = text.split()
        assert runs == [tuple(words[i:i + 3]) for i in range(48)]
