"""Rule ensemble: held-out accuracy, rule extraction and odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.llm import quality
from clickflow.llm.tables import read_corpus


@pytest.fixture(scope="module")
def rules(spark, mid_dir):
    return quality.learn(read_corpus(spark, mid_dir, "documents"), read_corpus(spark, mid_dir, "labels"))


def test_held_out_accuracy(spark, mid_dir, rules):
    labels = read_corpus(spark, mid_dir, "labels").select("doc_id", "quality")
    scores = quality.quality_scores(read_corpus(spark, mid_dir, "documents"), rules)
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    good, poor = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
    pairs = [(g.score > p.score) + (g.score == p.score) / 2 for g in good for p in poor]
    assert sum(pairs) / len(pairs) > 0.97
    assert 0 < len(rules.weights) < 100


def test_odd_rows_get_a_score(spark, rules):
    rows = [(1, None, 5, "x"), (2, "", 5, "x"), (None, "a b", None, None), (4, "$" * 200_000, 1, "x"), (4, "ok", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int, score string")
    got = quality.quality_scores(docs, rules).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(docs, quality.learn(docs, labels)).collect()} == {0.5}


def test_tree_paths_become_rules(spark):
    text = """Tree
  If (feature 0 <= 0.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0"""
    low, high = ("a", "<=", 0.5), ("a", ">", 0.5)
    assert quality.tree_rules(text, ["a", "b"]) == {
        (low,), (low, ("b", "<=", 2.0)), (low, ("b", ">", 2.0)), (high,)}
    rules = quality.Rules(-1.0, {(low, ("b", ">", 2.0)): 3.0})
    rows = spark.createDataFrame([(0.1, 3.0), (0.1, 2.0)], "a double, b double").select(F.round(rules.score(), 6))
    assert [r[0] for r in rows.collect()] == [0.880797, 0.268941]
