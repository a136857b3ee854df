"""Fill-in-the-middle training examples from whole texts.

A text is cut at two places between words, and its parts are put in another order, each
behind a marker, so that a model learns to write the middle from what surrounds it.  The
places are drawn as ranks of words.  An indexable skip list finds them: every lane links
over more words than the one below and knows how many words and how many characters a link
spans, so going down the lanes leads to a rank without walking through the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
CHANGED_PERCENT = 50        # of the texts get another order
SUFFIX_FIRST_PERCENT = 80   # of those start with the suffix
FAN_OUT = 16


def unit_chars(text: bytes) -> np.ndarray:
    """Code points of each unit of a UTF-8 text: a word with the ASCII white space before it,
    or the white space at the end."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.nonzero(np.concatenate([[True], blank[1:] & ~blank[:-1]]))[0]
    return np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)


class SkipList:
    """Finds how many characters lie before a unit, by its rank."""

    def __init__(self, chars: np.ndarray):
        units = np.ones(len(chars), np.int64)
        self._lanes = [(units, chars)]
        while len(units) > FAN_OUT:
            heads = np.arange(0, len(units), FAN_OUT)
            units, chars = np.add.reduceat(units, heads), np.add.reduceat(chars, heads)
            self._lanes.append((units, chars))

    def chars_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        link = passed = 0
        for units, chars in reversed(self._lanes):
            link *= FAN_OUT
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(chars[link])
                link += 1
        return passed


@dataclass(frozen=True)
class Example:
    """One text in its new order; the widths are unknown for a text left plain."""
    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    text: str | None


def example(text: str | None, doc_id: int | None, seed: int = SEED) -> Example:
    """The example of one text; the draws depend on ``seed`` and ``doc_id`` alone."""
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cut, other, change, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    chars = unit_chars((text or "").encode())
    n = len(chars)
    if not text or change % 100 >= CHANGED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Example(n, "plain", None, None, text)
    lanes = SkipList(chars)
    start, end = (lanes.chars_before(rank) for rank in sorted((cut % (n + 1), other % (n + 1))))
    before, middle, after = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return Example(n, "spm", start, end - start, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}")
    return Example(n, "psm", start, end - start, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}")


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One example per row of ``docs``, made where the row is read; nothing is shuffled.

    Returns the other columns of ``docs`` as ``row``, and n_units, form (``plain``, ``psm``:
    prefix, suffix, middle, or ``spm``: suffix, prefix, middle), prefix_chars, middle_chars
    and the new ``text``.  Null and empty texts and texts that hold a marker stay plain.  Rows
    with equal ids are cut by the same draws, and so are all rows without one.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    given = docs.select(row, F.col("doc_id").cast("long").alias("doc_id"), "text")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [example(text.as_py(), doc_id, seed)
                    for text, doc_id in zip(batch.column("text"), batch.column("doc_id").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([m.n_units for m in made], pa.int64()),
                 pa.array([m.form for m in made], pa.string()), pa.array([m.prefix_chars for m in made], pa.int64()),
                 pa.array([m.middle_chars for m in made], pa.int64()), pa.array([m.text for m in made], pa.string())],
                names=["row", "n_units", "form", "prefix_chars", "middle_chars", "text"])

    numbers = [F.lit(0).cast("long").alias(c) for c in ("prefix_chars", "middle_chars")]
    schema = given.select("row", F.lit(0).cast("long").alias("n_units"), F.lit("").alias("form"), *numbers, "text").schema
    for field in schema:
        field.nullable = True
    return given.mapInArrow(make, schema)


def restored(text: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(text))


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, widths and digests of the example of every document."""
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    return fill_in_middle(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("text")).alias("output_sha256"),
        digest(restored(F.col("text"), F.col("form"))).alias("restored_sha256"))
