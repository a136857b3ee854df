"""Token counts and packing against the tokenizer itself and hand-built lengths."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import packing, token_counts, tokens

SCHEMA = "doc_id long, text string, n_tokens string, length string"

# Made-up texts: white space of every kind, special strings, contractions, no white space.
TEXTS = [
    "", None, " ", "   ", "a  b", "a \n b\n\n  c", "x\xa0  y  　 z", "!\x1c ?\x1d\x1e. \x1f",
    "it's we'll 'tis 12ab34", "end<|endoftext|> of  <|endoftext|>text <| endoftext |>", "a" * 5000,
    "ß é 你好，世界。" * 50, "\t\ttabs\r\nand\x0blines\x85next ", "same text", "same text", "w \n" * 3000,
]


@pytest.fixture(scope="module")
def path():
    return tokens.default_tokenizer()


@pytest.fixture(scope="module")
def ids(path):
    t = Tokenizer.from_file(path)
    return [t.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_slices_join_to_the_text_and_keep_its_tokens(path, ids):
    encoder = tokens.PieceEncoder(path, len)
    for text, want in zip(TEXTS, ids):
        parts = list(tokens.slices(text or "", 7))
        assert "".join(parts) == (text or "")
        assert sum(sum(encoder.encode(p)) for p in parts) == len(want)


def test_counts_equal_the_tokenizer(spark, path, ids):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "a b", None, None)], SCHEMA)
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path, limit=100).collect()}
    assert got.pop(None).n_tokens == 2
    for i, text in enumerate(TEXTS):
        assert got[i] == (i, len((text or "").encode()), len(ids[i]), len(ids[i]) > 100)
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def test_packing_is_exact_gapless_and_tight(spark, path, ids):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)
    rows = packing.packed_documents(docs, path, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, want in enumerate(ids):
        want = [*want, 0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert own[0].start == 0 and sum(r.length for r in own) == len(want)
        assert all(r.length == 64 for r in own[1:])
        for r in own:
            part = np.array(want[r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(sequences) == -(-sum(len(x) + 1 for x in ids) // 64)
    assert packing.packed_documents(docs.limit(0), path).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 40, 9).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest(counts, 50)
        rest = sorted(lengths)[:-1]
        best = max(s for m in range(1 << len(rest))
                   if (s := max(lengths) + sum(n for i, n in enumerate(rest) if m >> i & 1)) <= 50)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_splits_a_hot_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 50)
    pieces = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 10 + 1) AS length", "id AS ids_crc32")
    rows = packing.pack(pieces, 10).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 1000
    filled = defaultdict(int)
    for r in rows:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 10 and all(
        r.offset + r.length <= filled[r.sequence_id] for r in rows)
