"""Best-fit packing of tokenized documents into fixed-length training sequences.

Packing follows minimum bin slack: fill one sequence at a time with the combination of
available lengths that leaves the least room, remove it, go on.  The fullest combination
comes from a subset-sum over a bitset of reachable totals.  Only the number of pieces of
each length matters for that, so the plan is made from a histogram with at most
``capacity`` rows, and a combination is used as often as its lengths last.  Spark then
numbers the pieces of each length and looks every number up in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus, saved
from clickflow.llm.tokens import default_tokenizer, id_encoder, slices

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_ROWS = 100_000  # pieces of one length numbered together
_ID_BYTES = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document and a separator, cut into pieces of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32).  All pieces of a cut document are
    full but the first, which takes the remainder.  An empty text is one separator.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer).encode
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = b"".join(b"".join(encode(part)) for part in slices(value.as_py() or "")) + end
                total = len(ids) // _ID_BYTES
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a * _ID_BYTES:b * _ID_BYTES]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The longest available length with the others that leave the least room beside it."""
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    chosen = Counter(lengths[:1])
    room = capacity - lengths[0]
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []  # bit t of reach: a total of t is possible
    for n in lengths:
        copies, k = min(counts[n] - chosen[n], room // n), 1
        while copies and not reach >> room & 1:
            k = min(k, copies)
            steps.append((n, k, reach))
            reach |= reach << n * k & mask
            copies, k = copies - k, 2 * k
    total = reach.bit_length() - 1
    for n, k, before in reversed(steps):
        if not before >> total & 1:
            chosen[n] += k
            total -= n * k
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first bin, pieces per bin, offset in the bin)."""
    left, used, bins = dict(counts), Counter(), 0
    plan: dict[int, list] = {n: [] for n in counts}
    while any(left.values()):
        chosen = fullest(left, capacity)
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            plan[n].append((used[n], bins, k, offset))
            used[n] += k * times
            left[n] -= k * times
            offset += n * k
        bins += times
    return {n: np.array(rows, np.int64) for n, rows in plan.items()}


def _ranked(pieces: DataFrame, n_rows: int) -> DataFrame:
    """Number the pieces of each length from 0, split into groups so none is large."""
    groups = -(-n_rows // GROUP_ROWS)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (pieces.groupBy("length", "_group").count()
             .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("_row", F.row_number().over(within) - 1)
            .join(first, ["length", "_group"])
            .withColumn("rank", F.col("_first") + F.col("_row")).drop("_group", "_first", "_row"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are gapless from offset 0 and hold at most ``capacity`` tokens.  ``pieces``
    is read twice, so pass a saved table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_bins(histogram, capacity)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.zeros(len(batch), np.int64)
            offset = np.zeros(len(batch), np.int64)
            for n, at in batch.groupby("length").indices.items():
                rank = batch["rank"].to_numpy()[at]
                rows = plan[n][np.searchsorted(plan[n][:, 0], rank, "right") - 1]
                nth, copy = np.divmod(rank - rows[:, 0], rows[:, 2])
                sequence[at], offset[at] = rows[:, 1] + nth, rows[:, 3] + copy * n
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    ranked = _ranked(pieces, max(1, sum(histogram.values())))
    names = [c for c in ranked.columns if c != "rank"]
    schema = ranked.select(*names, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema
    return ranked.select(*names, "rank").mapInPandas(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document with its place in the packed sequences.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).  Repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity), "token-pieces")
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return packed_documents(read_corpus(spark, data_dir, "documents"), default_tokenizer())
