"""Fill-in-the-middle examples against cuts made with a regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm.fill_middle import SkipList, fill_in_middle, restored, unit_chars

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def slow(doc_id, text):
    units, text = UNIT.findall(text or ""), text or ""
    draw = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return n, "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def made_up_texts():
    rng = np.random.default_rng(5)
    words = ["a", "é", "日本", "😀x", "<", "<P", "P>", " ", "long" * 20, " ", "\t\n", "  "]
    texts = [None, "", " ", "one", " \n one", "one  ", "holds <S> inside", "x<P>", "ß " * 200_000]
    return texts + ["".join(w + " " * rng.integers(0, 2) for w in rng.choice(words, rng.integers(1, 400))) for _ in range(150)]


def test_examples_equal_cuts_by_regular_expression(spark):
    rows = [(i, t, "extra", 1) for i, t in enumerate(made_up_texts())]
    rows += [rows[20], rows[21]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n_units int").repartition(3)
    made = fill_in_middle(docs).withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    got = sorted((r.row.doc_id, r.n_units, r.form, r.prefix_chars or -1, r.middle_chars or -1, r.text or "", r.back or "")
                 for r in made)
    want = []
    for doc_id, text, *_ in rows:
        n, form, before, middle, out = slow(doc_id, text)
        want.append((doc_id, n, form, before or -1, middle or -1, out, text or ""))
    assert got == sorted(want)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert {r.row.form for r in made} == {"extra"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    first, second = fill_in_middle(docs).collect()
    assert first == second


def test_skip_list_reaches_every_rank():
    chars = unit_chars(" ab  ç\n".encode() * 700)
    lanes, before = SkipList(chars), np.concatenate([[0], np.cumsum(chars)])
    assert [lanes.chars_before(rank) for rank in range(len(chars) + 1)] == before.tolist()
    assert SkipList(chars[:0]).chars_before(0) == 0
