"""Removal of word passages that already occurred earlier in the corpus.

A window is a run of consecutive words.  Most windows occur once, and a count-min sketch
finds that out without moving them: every task sketches its part, the parts are merged
cell by cell, and since collisions only add, a window whose estimate is one is unique.  A
second pass groups just the windows estimated repeated, exactly, and keeps the first.

Counting every window would fill a sketch quickly, so only anchors are counted: the least
shorter run inside each window.  It occurs at least as often as the window does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.runs import anchors, run_hashes, sliding
from clickflow.llm.tables import read_corpus, saved
from clickflow.llm.words import word_chunks

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
SHARD_CELLS = 1 << 22
MAX_CELLS = 1 << 29       # per sketch row: two rows of 64 MB at most are sent to the tasks
BYTES_PER_CELL = 10       # of text; about four cells for each anchor
FLUSH_ANCHORS = 1 << 22

_BLANK = b" \t\n\v\f\r"
_SPACED_WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")

# Odd multipliers: two for the halves of a window's 128-bit key, two for the sketch rows.
_KEY_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_ROW_FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _word_hashes(text: bytes, overlap: int) -> Iterator[np.ndarray]:
    from xxhash import xxh3_64_intdigest

    for words in word_chunks(text, overlap):
        yield np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _cells(grams: np.ndarray, factor: int, width: int) -> np.ndarray:
    return (grams * np.uint64(factor) >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)


def _text_bytes(column: pa.Array) -> Iterator[bytes]:
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def repeated_cells(docs: DataFrame, window: int, width: int) -> list[np.ndarray]:
    """The merged sketch: for each of its rows, one bit per cell counted more than once."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(held)
            for row, factor in enumerate(_ROW_FACTORS):
                cells = np.sort(_cells(grams, factor, width))
                third = np.concatenate([[False, False], cells[2:] == cells[:-2]])[:len(cells)]
                cells = cells[~third]  # counts above two tell nothing more
                shards, starts = np.unique(cells // SHARD_CELLS, return_index=True)
                parts = np.split((cells % SHARD_CELLS).astype("<u4"), starts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shards), row, np.int32)), pa.array(shards.astype(np.int32)),
                     pa.array([p.tobytes() for p in parts], pa.binary())],
                    names=["row", "shard", "cells"])

        held, size = [], 0
        for batch in batches:
            for text in _text_bytes(batch.column("text")):
                for words in _word_hashes(text, window - 1):
                    grams = run_hashes(words, ANCHOR_WORDS, _KEY_BASES[0])
                    held.append(grams[anchors(grams, window - ANCHOR_WORDS + 1)[1]])
                    size += len(held[-1])
                    if size > FLUSH_ANCHORS:
                        yield from flush()
                        held, size = [], 0
        if size:
            yield from flush()

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(SHARD_CELLS, bool), np.zeros(SHARD_CELLS, bool)
        for batch in batches:
            for value in batch.column("cells"):
                cells = np.frombuffer(value.as_buffer(), "<u4")
                again[cells[seen[cells]]] = True
                again[cells[1:][cells[1:] == cells[:-1]]] = True
                seen[cells] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
             pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())],
            names=["row", "shard", "bits"])

    parts = docs.select("text").mapInArrow(sketch, "row int, shard int, cells binary")
    merged = parts.groupBy("row", "shard").applyInArrow(merge, "row int, shard int, bits binary")
    shards = -(-width // SHARD_CELLS)
    rows = [np.zeros((shards, SHARD_CELLS // 8), np.uint8) for _ in _ROW_FACTORS]
    for row, shard, bits in merged.collect():
        rows[row][shard] = np.frombuffer(bits, np.uint8)
    return [r.reshape(-1) for r in rows]


def _candidates(words: np.ndarray, window: int, sketch: list[np.ndarray], width: int) -> np.ndarray:
    """Starts of the windows that the sketch doesn't prove unique."""
    grams = run_hashes(words, ANCHOR_WORDS, _KEY_BASES[0])
    span = window - ANCHOR_WORDS + 1
    least, at = anchors(grams, span)
    for bits, factor in zip(sketch, _ROW_FACTORS):
        cells = _cells(grams[at], factor, width)
        at = at[(bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    repeated = np.full(len(grams), np.iinfo(np.uint64).max)
    repeated[at] = grams[at]
    return np.nonzero(sliding(np.minimum, repeated, span) == least)[0]


def _settle(keys: np.ndarray, places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows, in order of document and start, into first ones and later repeats."""
    order = np.lexsort((keys[1], keys[0]))
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, order[1:]] != keys[:, order[:-1]]).any(0)
    first = order[new][np.cumsum(new) - 1]
    later = (places[order] != places[first]) | (starts[order] != starts[first])
    return np.sort(order[new]), np.sort(order[later])


def repeated_windows(docs: DataFrame, window: int, sketch: list[np.ndarray], width: int) -> DataFrame:
    """(doc_id, part, start, n): ``n`` consecutive windows from ``start`` on occur earlier."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending"), ("part", "ascending")])
            ids, parts = batch.column("doc_id").to_numpy(), batch.column("part").to_numpy()
            new = np.append(True, (ids[1:] != ids[:-1]) | (parts[1:] != parts[:-1]))
            first_row, place = np.nonzero(new)[0], (np.cumsum(new) - 1).tolist()  # of each document
            keys, places, starts = [np.zeros((2, 0), np.uint64)], [], []
            for at_place, text in zip(place, _text_bytes(batch.column("text"))):
                done = 0
                for words in _word_hashes(text, window - 1):
                    at = _candidates(words, window, shared.value, width)
                    keys.append(np.stack([run_hashes(words, window, b)[at] for b in _KEY_BASES]))
                    places.append(np.full(len(at), at_place))
                    starts.append(at + done)
                    done += max(0, len(words) - window + 1)
            if not places:
                continue
            key, doc, start = np.concatenate(keys, 1), np.concatenate(places), np.concatenate(starts)
            first, later = _settle(key, doc, start)
            head = np.ones(len(later), bool)  # of each row of neighbouring repeats
            head[1:] = (doc[later[1:]] != doc[later[:-1]]) | (start[later[1:]] != start[later[:-1]] + 1)
            runs = np.diff(np.append(np.nonzero(head)[0], len(later)))
            rows = np.concatenate([first, later[head]])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(k[rows].view(np.int64)) for k in key), *(pa.array(c[first_row[doc[rows]]]) for c in (ids, parts)),
                 pa.array(start[rows].astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(len(first), np.int32), runs.astype(np.int32)]))],
                names=["k1", "k2", "doc_id", "part", "start", "n"])

    # Each task sends a key once; its settled repeats (n > 0) are spread by their place.
    found = docs.where("doc_id IS NOT NULL").select("doc_id", "part", "text").mapInArrow(
        find, "k1 long, k2 long, doc_id long, part int, start int, n int")
    place = F.when(F.col("n") > 0, F.xxhash64("doc_id", "part", "start")).otherwise(F.col("k1"))
    order = Window.partitionBy("key", "k2").orderBy("doc_id", "part", "start")
    return (found.select(place.alias("key"), "k2", "doc_id", "part", "start", "n")
            .withColumn("rank", F.rank().over(order)).where("n > 0 OR rank > 1")
            .select("doc_id", "part", "start", F.greatest("n", F.lit(1)).alias("n")))


def _parts(docs: DataFrame) -> DataFrame:
    """Add ``part``, which tells different texts with one doc_id apart; 0 where ids are unique."""
    digest = F.hash("text")
    reused = saved(docs.groupBy("doc_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most"))
                   .where("least <> most").select("doc_id", F.lit(True).alias("_reused")), "reused-ids")
    return docs.join(reused, "doc_id", "left").withColumn(
        "part", F.when(F.col("_reused"), digest).otherwise(0)).drop("_reused")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id or before it in the same one; windows
    are judged on the texts as given.  Returns the columns of ``docs`` as ``row``, and
    n_words, n_removed and the new ``text``.  Removed words take the white space before them
    along; all else stays as it was, so null and short texts don't change.  Rows with equal
    doc_id and text are one document, those with equal doc_id and different texts follow each
    other in a fixed order, and a row without a doc_id is left as it is.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    docs = _parts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(MAX_CELLS, max(SHARD_CELLS, size // BYTES_PER_CELL))
    spans = (repeated_windows(docs, window, repeated_cells(docs, window, width), width)
             .groupBy("doc_id", "part").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("runs")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for value, starts, runs in zip(batch.column("text"), batch.column("starts"), batch.column("runs")):
                text = value.as_buffer().to_pybytes() if value.is_valid else None
                total, gone = len((text or b"").split()), 0
                if starts.is_valid:
                    edges = np.zeros(total + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + runs.values.to_numpy() + window - 1, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    gone = total - int(keep.sum())
                    end = text[len(text.rstrip(_BLANK)):]
                    text = b"".join(compress(_SPACED_WORD.findall(text), keep.tolist())) + end
                totals.append(total)
                removed.append(gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["row", "n_words", "n_removed", "text"])

    joined = docs.join(spans, ["doc_id", "part"], "left").select("row", "text", "starts", "runs")
    schema = joined.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").schema
    return joined.mapInArrow(remove, schema)


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of what is left: the words joined by single spaces."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return without_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
