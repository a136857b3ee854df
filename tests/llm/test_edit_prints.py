"""Edit fingerprints: the batch walk against one walk at a time, edits, and neighbours."""

from __future__ import annotations

import hashlib

import numpy as np

from clickflow.llm import edit_prints


def made_up_texts(n, seed=4):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh éü\n"), rng.integers(1, 900))) for _ in range(n)]


def test_walks_side_by_side_equal_single_walks():
    texts = ["", *made_up_texts(90), "x", "\U0001f600" * 40, "a" * 70_000]
    together = edit_prints.text_prints(texts)
    for text, row in zip(texts, together):
        assert (edit_prints.text_prints([text])[0] == row).all()
    assert not together[0].any()


def test_walks_reach_the_last_character(monkeypatch):
    # With a slot for each of the last steps, every change at the end shows.
    monkeypatch.setattr(edit_prints, "_sampled", lambda n: np.maximum(n - 1 - np.arange(edit_prints.SLOTS), 0))
    texts = made_up_texts(200)
    ended = edit_prints.text_prints([t + "x" for t in texts])
    for row, other in zip(ended, edit_prints.text_prints([t + "y" for t in texts])):
        assert row[0] != other[0]
    assert len(set(ended[:, 0].tolist())) == 1


def test_few_edits_keep_most_slots():
    rng = np.random.default_rng(8)
    near, far = [], []
    texts = [t * 3 for t in made_up_texts(60)]
    for text, other in zip(texts, texts[1:]):
        i = int(rng.integers(len(text)))
        pair = edit_prints.text_prints([text, text[:i] + "ab" + text[i + 1:], other])
        near.append((pair[0] == pair[1]).mean())
        far.append((pair[0] == pair[2]).mean())
    assert np.mean(near) > 0.85 and np.mean(far) < 0.35


def test_edited_text_uses_the_next_document(spark):
    texts = {i * 3 - 20: t for i, t in enumerate([*made_up_texts(40), "", None, "abc", "abc"])}
    rows = [(i, t, 1, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, guest int, part string").repartition(3)
    got = {r.doc_id: r for r in edit_prints.edited_likeness(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        edited = text[:len(text) - len(text) // 3] + other[:len(text) // 3]
        a, b, c = edit_prints.text_prints([text, edited, other])
        assert got[i] == (i, len(text), hashlib.sha256(edited.encode()).hexdigest(), a.tobytes().hex(),
                          b.tobytes().hex(), (a == b).mean(), (a == c).mean())
    assert edit_prints.edited_likeness(docs.limit(0)).count() == 0
    assert [r.near_next for r in edit_prints.edited_likeness(docs.where("doc_id = -20")).collect()] == [1.0]
    odd = docs.unionByName(docs).selectExpr("nullif(doc_id, 1) AS doc_id", "text")
    assert edit_prints.edited_likeness(odd).count() == 2 * len(rows)


def test_similar_documents_meet(spark):
    texts = [t * 3 for t in made_up_texts(12, 5)]
    texts += [texts[0], texts[1] + "!", texts[1] + "?!"]
    prints = [(i, p.tobytes().hex()) for i, p in enumerate(edit_prints.text_prints(texts))]
    got = dict(edit_prints.similar_documents(spark.createDataFrame(prints, "doc_id long, fingerprint string")).collect())
    assert got == {i: i for i in range(12)} | {12: 0, 13: 1, 14: 1}


def test_no_similar_pair_is_lost_in_a_common_band(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [np.zeros(edit_prints.SLOTS, np.uint8)]
    for _ in range(150):  # made-up prints that share many slots, some within the limit of each other
        row = rows[int(rng.integers(len(rows)))].copy()
        row[rng.choice(edit_prints.SLOTS, int(rng.integers(18, 34)), replace=False)] = rng.integers(1, 200)
        rows.append(row)
    near = np.array([[(a == b).mean() >= 0.8 for b in rows] for a in rows])
    groups = np.arange(len(rows))
    while (least := np.where(near, groups, len(rows)).min(1)).tolist() != groups.tolist():
        groups = least
    assert 20 < len(set(groups)) < 120
    prints = spark.createDataFrame([(i, r.tobytes().hex()) for i, r in enumerate(rows)], "doc_id long, fingerprint string")
    for block in (edit_prints.BLOCK_ROWS, 20):
        monkeypatch.setattr(edit_prints, "BLOCK_ROWS", block)
        assert dict(edit_prints.similar_documents(prints).collect()) == dict(enumerate(groups.tolist()))
