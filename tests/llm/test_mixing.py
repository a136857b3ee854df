"""Budget flow against a direct recursion, and draws that keep to it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.llm import mixing
from clickflow.llm.mixing import Level
from clickflow.llm.tables import read_corpus
from clickflow.llm.token_counts import token_counts
from clickflow.llm.tokens import default_tokenizer

TREE = [Level("_a", "a", {"x": 3.0, "y": 1.0}), Level("_b", "b", {"q": 0.0}, 2.0)]


def divide(budget, nodes):
    """Shares of {name: (weight, size)} by handing out the shortages again and again."""
    shares, left = {}, {k: v for k, v in nodes.items() if v[0]}
    while left:
        total = sum(w for w, _ in left.values())
        short = {k for k, (w, s) in left.items() if s <= budget * w / total + 1e-9}
        if not short:
            return shares | {k: budget * w / total for k, (w, _) in left.items()}
        for k in short:
            shares[k] = left.pop(k)[1]
            budget -= shares[k]
    return shares


@pytest.mark.parametrize("budget", [10, 90, 300, 10_000])
def test_shortages_go_to_siblings_first(spark, budget):
    sizes = {("x", "m"): 100, ("x", "n"): 7, ("y", "m"): 50, ("y", "n"): 60, ("y", "q"): 40, ("z", "n"): 3}
    leaves = spark.createDataFrame([(*k, v) for k, v in sizes.items()], "_a string, _b string, size long")
    got = {(r._a, r._b): r.share for r in mixing.leaf_budgets(leaves, TREE, budget).collect()}
    tops = {a: ({"x": 3, "y": 1}.get(a, 1), sum(v for k, v in sizes.items() if k[0] == a)) for a in "xyz"}
    want = {}
    for a, share in divide(min(budget, sum(sizes.values())), tops).items():
        own = {k: (0 if k[1] == "q" else 2, v) for k, v in sizes.items() if k[0] == a}
        want |= divide(share, own)
    assert got == pytest.approx(want)


def test_draws_fill_each_share_with_whole_epochs_first(spark):
    rows = [(i, "t" * (i % 9), "x" if i % 3 else "y", None if i % 7 == 0 else "m", 9) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, b string, _tokens int")
    tree = [Level("_a", "a", {"x": 1.0, "y": 4.0}), Level("_b", "b")]
    got = mixing.mix(docs, tree, 0.9, epochs=3, tokens=F.lit(10))
    assert got.columns == [*docs.columns, "epoch"]
    got = got.collect()
    drawn = Counter((r.a, r.b, r.epoch) for r in got)
    size = Counter((r[2], r[3]) for r in rows)
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    for leaf in size:
        epochs = [drawn[(*leaf, e)] for e in range(3)]
        assert sorted(epochs, reverse=True) == epochs
        assert all(n in (0, size[leaf]) for i, n in enumerate(epochs) if i + 1 < 3 and epochs[i + 1])
    ys = sum(n for (a, _, _), n in drawn.items() if a == "y")
    assert 2700 - 4 <= len(got) <= 2700 and abs(ys - 0.8 * 2700) <= 3
    assert mixing.mix(docs.limit(0), tree).count() == 0


def test_draws_equal_prefixes_in_key_order(spark):
    rows = [(i if i % 50 else None, f"s{i % 3}", i * 7 % 23 + 1) for i in range(400)]
    rows += [rows[1], rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, s string, size int")
    for budget, epochs in [(0.4, 1), (0.9, 3), (1.0, 1)]:
        got = Counter((r.s, r.doc_id, r.epoch) for r in mixing.mix(
            docs, [Level("_s", "s", {"s0": 5.0})], budget, epochs, tokens=F.col("size")).collect())
        keys = {(r.doc_id, r.e): r.k for r in docs.selectExpr("doc_id", f"explode(sequence(0, {epochs})) AS e").select(
            "doc_id", "e", F.xxhash64("doc_id", F.col("e") + mixing.SEED).alias("k")).collect()}
        leaves = {s: [r for r in rows if r[1] == s] for s in ("s0", "s1", "s2")}
        sizes = {s: sum(r[2] for r in own) for s, own in leaves.items()}
        shares = divide(sum(sizes.values()) * budget, {s: (5 if s == "s0" else 1, n * epochs) for s, n in sizes.items()})
        want = Counter()
        for s, own in leaves.items():
            full = int(shares[s] / sizes[s] + 1e-9)
            want.update((s, r[0], e) for e in range(full) for r in own)
            left = shares[s] - full * sizes[s]
            for key in sorted({keys[r[0], full] for r in own}):
                group = [r for r in own if keys[r[0], full] == key]
                left -= sum(r[2] for r in group)
                if left < 0:
                    break
                want.update((s, r[0], full) for r in group)
        assert got == want


def test_no_leaf_draws_more_than_its_share(spark):
    docs = spark.createDataFrame([(i, s) for i in range(100) for s in "ab"], "doc_id long, s string")
    for weight in [0.01, 0.07, 0.14, 0.28, 0.29, 0.56, 0.57, 0.58, 0.99]:
        tree = [Level("_s", "s", {"a": weight, "b": 1 - weight})]
        assert 98 <= mixing.mix(docs, tree, 0.5, epochs=1, tokens=F.lit(1)).count() <= 100


def test_weights_hold_for_tokens_not_bytes(spark):
    # Made-up texts of equal length, of which the second kind has many more tokens.
    texts = {"words": " the people" * 20, "digits": "7 x9 q4 z!k" * 20}
    kinds = ["words", "digits"] * 400
    docs = spark.createDataFrame([(i, texts[k], k) for i, k in enumerate(kinds)], "doc_id long, text string, kind string")
    size = {kinds[r.doc_id]: r.n_tokens for r in token_counts(docs, default_tokenizer()).collect()}
    drawn = Counter(r.kind for r in mixing.mix(docs, [Level("_kind", "kind")], 0.2, epochs=1).collect())
    assert size["digits"] > 2 * size["words"]
    assert drawn["digits"] * size["digits"] == pytest.approx(drawn["words"] * size["words"], abs=size["digits"])


def test_query_reports_true_token_counts(spark, small_dir):
    counts = token_counts(read_corpus(spark, small_dir, "documents"), default_tokenizer())
    want = {r.doc_id: r.n_tokens for r in counts.collect()}
    got = mixing.run_mix(spark, small_dir).collect()
    assert got and all(r.n_tokens == want[r.doc_id] for r in got)
