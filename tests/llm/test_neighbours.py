"""Recall and order of the vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from clickflow.llm import neighbours
from clickflow.llm.tables import read_corpus


def recall(got, rows, k=20):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    hits = total = 0
    for i in np.nonzero(ids % 20 == 0)[0]:
        scores = vectors @ vectors[i]
        others = np.nonzero(ids != ids[i])[0]
        best = others[np.lexsort((ids[others], -scores[others]))][:k]
        own = sorted((r for r in got if r.query_id == ids[i]), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(best) + 1))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += sum(r.score >= scores[best[-1]] - 1e-12 for r in own)
        total += len(best)
    return hits / total


@pytest.mark.parametrize("rows_per_block", [32_768, 300])
def test_recall_on_embeddings(spark, data_root, monkeypatch, rows_per_block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", rows_per_block)
    table = read_corpus(spark, f"{data_root}/sf0.1", "embeddings")
    assert recall(neighbours.nearest_vectors(table).collect(), table.select("vec_id", "embedding").collect()) >= 0.9


def test_lengths_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.standard_normal(12) * rng.uniform(0.1, 9)).tolist()) for i in range(400)]
    rows += [(i, rows[40][1]) for i in range(400, 460)]
    odd = [(500, None), (501, [0.0] * 12), (502, [None] + [1.0] * 11), (520, [float("nan")] * 12),
           (540, [float("inf")] * 12), (560, [1.0]), (None, [1.0] * 12)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, rank int, size string")
    assert recall(neighbours.nearest_vectors(docs).collect(), rows) >= 0.9
    assert neighbours.nearest_vectors(docs.limit(0)).count() == 0
    assert neighbours.nearest_vectors(docs.where("vec_id IN (0, 1, 2)")).count() == 2
