"""Document fingerprints that reflect edit distance.

Every text is walked with the same random choices: step j reads the character under the
pointer, and a random function of (j, character) says whether the pointer moves on, until
it has passed the last character.  After
an insertion or deletion two walks soon fall into step again, so texts a few edits apart
give character sequences of small Hamming distance.  A fingerprint samples that sequence:
each slot reads the step with the least random rank among those the text is long enough
for, hence texts of nearly equal length read nearly the same steps.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components, join_sets
from clickflow.llm.tables import read_corpus, saved

SLOTS = 128
SEED = 20_011
GROUP_CHARS = 1 << 22    # walked side by side
MIN_LIKENESS = 0.8
BLOCK_ROWS = 8192       # fingerprints of one band compared in one task

_NOISE_STEPS = 1 << 16
_FEW = 40                # fewer walks than this are faster one at a time
_SYMBOL = np.uint32(0x9E3779B1)
_FIRST_ID = -(1 << 63)


@lru_cache(maxsize=64)
def _noise(block: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiplier and addend of each step's random function, a block of steps at a time."""
    draw = np.random.Generator(np.random.Philox(key=SEED, counter=[0, 0, 0, block]))
    factors, addends = draw.integers(0, 1 << 32, (2, _NOISE_STEPS), np.uint32)
    return factors | np.uint32(1), addends


@lru_cache(maxsize=1)
def _ranked_steps() -> np.ndarray:
    """For each slot, the steps that have a lower random rank than all before them."""
    table = []
    for slot in range(SLOTS):
        draw = np.random.Generator(np.random.Philox(key=SEED + 1 + slot))
        steps, rank = [0], draw.random()
        while steps[-1] < 1 << 40:
            steps.append(steps[-1] + int(draw.geometric(max(rank, 1e-15))))
            rank *= draw.random()
        table.append(steps)
    width = max(map(len, table))
    return np.array([s + [1 << 62] * (width - len(s)) for s in table])


def _sampled(n_steps: int) -> np.ndarray:
    """The step that each slot reads of a walk with ``n_steps`` steps."""
    table = _ranked_steps()
    return table[np.arange(SLOTS), (table < n_steps).sum(1) - 1]


def _walk_one(codes: np.ndarray, at: int, start: int) -> np.ndarray:
    """Characters read from step ``start`` to the end by one pointer that stands at ``at``."""
    text, read = codes.tolist(), []
    block, first = divmod(start, _NOISE_STEPS)
    while text[at]:
        factors, addends = (x.tolist() for x in _noise(block))
        for j in range(first, _NOISE_STEPS):
            char = text[at]
            if not char:
                break
            read.append(char)
            if (char * factors[j] + addends[j]) & 0x80000000:
                at += 1
        block, first = block + 1, 0
    return np.array(read, np.uint32)


def text_prints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` bytes per text; equal texts give equal rows, empty ones zeros."""
    prints = np.zeros((len(texts), SLOTS), np.uint8)
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    if not order:
        return prints
    # Character codes from 1 up, each text closed by a 0 on which its pointer stays.
    codes = np.concatenate([np.append(np.frombuffer(
        texts[i].encode("utf-32-le", "surrogatepass"), "<u4") + np.uint32(1), np.uint32(0)) for i in order])
    sizes = np.array([len(texts[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])
    at, rows, active, together = starts.copy(), [], [], 0
    steps = np.zeros(len(order), np.int64)
    walking = len(order)  # up to the last text that has not ended
    while walking > _FEW:  # side by side
        factors, addends = _noise(together // _NOISE_STEPS)
        j, here = together % _NOISE_STEPS, at[:walking]
        chars = codes[here]
        inside = chars != 0
        rows.append(chars)
        active.append(walking)
        here += ((chars * factors[j] + addends[j]) >> np.uint32(31)) & inside
        steps[:walking] += inside
        together += 1
        while walking and not codes[at[walking - 1]]:
            walking -= 1
    read = np.concatenate(rows) if rows else np.zeros(0, np.uint32)
    before = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    for k, i in enumerate(order):
        late = np.zeros(0, np.uint32)
        if k < walking:
            late = _walk_one(codes[starts[k]:starts[k] + sizes[k] + 1], int(at[k] - starts[k]), together)
            steps[k] += len(late)
        sampled = _sampled(int(steps[k]))
        chars = np.zeros(SLOTS, np.uint32)
        early = sampled < together
        chars[early] = read[before[sampled[early]] + k]
        chars[~early] = late[sampled[~early] - together]
        prints[i] = chars * _SYMBOL >> np.uint32(24)
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots of fingerprints in rows."""
    return (a == b).mean(axis=1)


def _beside_next(docs: DataFrame) -> DataFrame:
    """Documents in partitions of neighbouring ids, largest first, each partition followed by
    a guest: a copy of the document that comes after its last one."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("key"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = np.array(docs.agg(F.percentile_approx("key", shares, 100 * parts)).first()[0] or [], np.int64)

    @F.pandas_udf("int")
    def part(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), "left").astype(np.int32))

    last = {r[0]: r[1] for r in docs.select("key").groupBy(part("key").alias("p")).agg(F.max("key")).collect()}
    used = sorted(last)
    hosts = {last[p]: above for p, above in zip(used, [*used[1:], None])}  # guests of the part above
    if used:
        hosts[last[used[-1]]] = used[0]  # the first document follows the last

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, key.to_numpy(), "left")
        return pd.Series([[p, hosts[k]] if k in hosts else [p] for p, k in zip(own.tolist(), key)])

    return (docs.select("*", F.posexplode(places("key")).alias("guest", "part"))
            .repartitionById(max(parts, len(cuts) + 1), F.col("part"))
            .sortWithinPartitions("guest", F.desc("key"), "text").select("doc_id", "text", "guest"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, and compare both with the next document.

    The edited text has its last third replaced by the beginning of the next document, in
    descending order of doc_id and from the last on to the first.  Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).  A null text is
    empty, a row without a doc_id comes after all others, a single document is its own next.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: list[tuple]) -> pa.RecordBatch:
            ids, texts, following = zip(*rows)
            edited = [t[:len(t) - len(t) // 3] + f[:len(t) // 3] for t, f in zip(texts, following)]
            prints = text_prints([*texts, following[-1], *edited])
            own, following, changed = prints[:len(rows)], prints[1:len(rows) + 1], prints[len(rows) + 1:]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                 pa.array([p.tobytes().hex() for p in own]), pa.array([p.tobytes().hex() for p in changed]),
                 pa.array(likeness(own, changed)), pa.array(likeness(own, following))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next"])

        held, size, before = [], 0, None
        for batch in batches:
            for doc_id, text, guest in zip(*(c.to_pylist() for c in batch.columns)):
                if before and not before[2]:
                    held.append((before[0], before[1], text))
                    size += len(before[1])
                    if size > GROUP_CHARS:
                        yield done(held)
                        held, size = [], 0
                before = (doc_id, text, guest)
        if held:
            yield done(held)

    return _beside_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _links(rows: pa.Table, min_equal: int) -> pa.Table:
    """Links (a, b) that join similar rows: within one block, or between two."""
    rows = rows.sort_by("id")
    ids, own = rows.column("id").to_numpy(), rows.column("own").to_numpy()
    prints = np.frombuffer(b"".join(rows.column("print").to_pylist()), np.uint8).reshape(-1, SLOTS)
    two, parent = own.min() != own.max(), np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        if two:
            others = others[own[i + 1:] != own[i]]
        near = others[(prints[others] == prints[i]).sum(1) >= min_equal]
        join_sets(parent, np.full(len(near), i), near)
    linked = np.nonzero(parent != np.arange(len(ids)))[0]
    return pa.table({"a": ids[linked], "b": ids[parent[linked]]})


def similar_documents(prints: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """(doc_id, group_id) of documents with similar fingerprints, by the smallest doc_id.

    ``prints`` has doc_id and fingerprint.  Equal fingerprints meet first.  The others are cut
    into one band of slots more than similar ones can differ in, so these agree in some band.
    All rows of a band are compared, those of a common band in pairs of blocks, and only the
    links that join groups leave a task.  Rows without a doc_id link no others.
    """
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "edit-prints")
    min_equal = math.ceil(min_likeness * SLOTS)
    cuts = np.linspace(0, SLOTS, SLOTS - min_equal + 2).astype(int).tolist()
    bands = nodes.where("id IS NOT NULL").select("id", F.posexplode(F.array(*(
        F.xxhash64(F.substring("fingerprint", 1 + 2 * a, 2 * (b - a))) for a, b in zip(cuts, cuts[1:])))).alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
                                              F.count("*").alias("n")).where("n > 1")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = (bands.join(shared, ["band", "key"])
            .select("id", "band", "key", F.pmod(F.xxhash64("id"), "blocks").alias("own"), other.alias("other"))
            .join(nodes.select("id", F.unhex("fingerprint").alias("print")), "id")
            .select("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "id", "own", "print"))
    links = rows.groupBy("band", "key", "low", "high").applyInArrow(
        lambda table: _links(table, min_equal), "a long, b long")
    roots = components(links)
    groups = nodes.join(roots, nodes.id == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "id").alias("group_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "group_id")


def run_edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return edited_likeness(read_corpus(spark, data_dir, "documents"))
