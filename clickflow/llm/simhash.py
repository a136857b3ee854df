"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is the bitwise majority over the hashes of a text's word shingles.  A small
vantage-point tree, built from a bounded sample, splits the distinct fingerprints into
shards: those within a radius of the vantage point go inside, the others outside.  By the
triangle inequality only an outer fingerprint at most ``max_bits`` beyond the radius can
link to an inner one, so just these also visit the inner shard, and every link is found in
some shard.  Inside a shard the same split goes on until exact comparison is cheap.
Fingerprints too close together for that meet by groups of the bits in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components, join_sets
from clickflow.llm.tables import read_corpus, saved
from clickflow.llm.words import word_chunks

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SHARD_ROWS = 16_384     # aim for a shard; larger ones are only slower
SAMPLE_PER_SHARD = 8    # fingerprints that shape the tree
MAX_DEPTH = 15          # so the sample has at most 2 MB
BLOCK_ROWS = 512        # compared pair by pair

_ADDEND = 255  # rows whose bits can be added in 8-bit counters


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit, lowest bit first."""
    rows = -(-len(hashes) // _ADDEND) * _ADDEND
    padded = np.zeros(rows, "<u8")
    padded[:len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, _ADDEND, 64)
    return np.add.reduce(bits, axis=1, dtype=np.uint8).sum(0, dtype=np.int64)


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 if it has no words."""
    from xxhash import xxh64_intdigest

    counts, total, words = np.zeros(64, np.int64), 0, []
    for words in word_chunks(text.lower(), shingle - 1):
        runs = zip(*(words[i:] for i in range(shingle)))
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8")
        total += len(hashes)
        counts += _bit_counts(hashes)
    if words and not total:  # fewer words than a shingle
        total = 1
        counts = _bit_counts(np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8"))
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Signed 64-bit fingerprint of each text."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                         for t in texts], pa.int64())

    return compute(text)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) for each row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       fingerprint(F.col("text"), shingle).alias("fingerprint"))


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, at: np.ndarray, vantage: np.uint64, radius: int,
           max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``at`` that go inside the radius, visitors included, and outside."""
    away = _distance(points[at], vantage)
    return at[away <= radius + max_bits], at[away > radius]


def build_tree(sample: np.ndarray, depth: int) -> list[tuple[np.uint64, int]]:
    """Vantage point and median radius of each inner node, in heap order."""
    nodes, level = [], [sample]
    for _ in range(depth):
        below = []
        for points in level:
            vantage = points[0] if len(points) else np.uint64(0)
            away = _distance(points, vantage)
            radius = int(np.median(away)) if len(points) else 32
            nodes.append((vantage, radius))
            below += [points[away <= radius], points[away > radius]]
        level = below
    return nodes


def shards(points: np.ndarray, tree: list[tuple[np.uint64, int]], max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions of the points in it); a point near a boundary is in several."""
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if node >= len(tree):
            yield node - len(tree), at
        elif len(at):
            inside, outside = _split(points, at, *tree[node], max_bits)
            todo += [(2 * node + 1, inside), (2 * node + 2, outside)]


def _crowded(points: np.ndarray, at: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Positions ``at`` of points that lie close together, in groups that meet every link.

    The bits in which the points differ are dealt out to one group of bits more than linked
    points can differ in, so these agree in all bits of some group.
    """
    near = points[at]
    varied = [bit for bit in range(64) if 0 < np.count_nonzero(near >> np.uint64(bit) & np.uint64(1)) < len(near)]
    for first in range(max_bits + 1):
        mask = np.uint64(sum(1 << bit for bit in varied[first::max_bits + 1]))
        order = np.argsort(near & mask, kind="stable")
        ends = np.nonzero(np.diff((near & mask)[order]))[0] + 1
        yield from (group for group in np.split(at[order], ends) if len(group) > 1)


def link_points(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct ``points``, the smallest position linked to it by a chain."""
    parent = np.arange(len(points))
    todo = [parent.copy()]
    while todo:
        at = todo.pop()
        if len(at) > BLOCK_ROWS:
            vantage = points[at[len(at) // 2]]
            radius = int(np.median(_distance(points[at], vantage)))
            inside, outside = _split(points, at, vantage, radius, max_bits)
            if max(len(inside), len(outside)) < 0.75 * len(at):
                todo += [inside, outside]
                continue
        for group in _crowded(points, at, max_bits) if len(at) > BLOCK_ROWS else [at]:
            for start in range(0, len(group), BLOCK_ROWS):
                block, rest = group[start:start + BLOCK_ROWS], group[start:]
                i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[rest]) <= max_bits)
                join_sets(parent, block[i], rest[j])
    return parent


def _node(first_id: Column, fingerprint: Column) -> Column:
    return F.struct(first_id.alias("first_id"), fingerprint.alias("fingerprint"))


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Enough links (a, b) between fingerprints to join every group.

    Each end is a struct of the first document with the fingerprint and the fingerprint, as
    different texts may share a doc_id.
    """
    depth = min(MAX_DEPTH, (nodes.count() // SHARD_ROWS).bit_length())
    sample = np.array([r[0] for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint"))
                       .limit(SAMPLE_PER_SHARD << depth).collect()], np.int64).view(np.uint64)
    tree = build_tree(sample, depth)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, at in shards(points, tree, max_bits):
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), shard, np.int32)), *part.columns],
                    names=["shard", "fingerprint", "first_id"])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        ids, prints = table.column("first_id").to_numpy(), table.column("fingerprint").to_numpy()
        parent = link_points(prints.view(np.uint64), max_bits)
        linked = np.nonzero(parent != np.arange(len(parent)))[0]
        least = parent[linked]
        return pa.table({"a_id": ids[linked], "a": prints[linked], "b_id": ids[least], "b": prints[least]})

    routed = nodes.select("fingerprint", "first_id").mapInArrow(
        route, "shard int, fingerprint long, first_id long")
    links = routed.groupBy("shard").applyInArrow(link, "a_id long, a long, b_id long, b long")
    return links.select(_node(F.col("a_id"), F.col("a")).alias("a"), _node(F.col("b_id"), F.col("b")).alias("b"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, root) of each row; ``root`` is the least node of its group."""
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(_links(nodes.where("first_id IS NOT NULL"), max_bits))
    own = _node(F.col("first_id"), F.col("fingerprint"))
    groups = nodes.join(roots, own == F.col("node"), "left").select("fingerprint", F.coalesce("root", own).alias("root"))
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, chains included.

    Returns (doc_id, fingerprint as 16 hex digits, component_id), one row per input row;
    ``component_id`` is the smallest doc_id of the group.  Texts without words share the
    fingerprint zero.  Copies meet as one fingerprint before anything is compared.  A row
    without a doc_id joins the group of its fingerprint but links no others.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("root.first_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each group stays.

    Only rows whose fingerprints link are dropped, so different texts stay even if they share
    a doc_id; of equal ids and fingerprints one row stays.  Rows without a doc_id all do.
    """
    stays = (F.col("root.first_id") == F.col("doc_id")) & (F.col("root.fingerprint") == F.col("fingerprint"))
    judged = saved(_grouped(docs, shingle, max_bits).where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_kept"), stays.alias("_stays")), "judged-documents")
    # Most ids belong to one row, which goes or stays; texts are looked at only where rows share one.
    thin = saved(judged.groupBy("_id").agg(F.count("*").alias("rows"), F.count_if("_stays").alias("kept"))
                 .where("rows > 1 OR kept = 0"), "groups-to-thin")
    alone = docs.join(thin, F.col("doc_id") == F.col("_id"), "left_anti")
    shared = judged.where("_stays").join(thin, "_id", "left_semi").select("_id", "_kept").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
                       F.col("doc_id").cast("long").alias("_id"), F.coalesce("text", F.lit("")).alias("_text"))
    several = rows.join(thin.where("kept > 0"), "_id", "left_semi").withColumn(
        "_kept", fingerprint(F.col("_text"), shingle))
    thinned = several.join(shared, ["_id", "_kept"]).groupBy("_id", "_kept").agg(F.min_by("_row", "_text").alias("_row"))
    return alone.unionByName(thinned.select("_row.*"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
