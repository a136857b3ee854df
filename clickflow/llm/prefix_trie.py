"""A prefix trie of conversations: which beginnings do they share, and what would that save?

Every beginning of a conversation has a key, the exclusive-or of hashes that tie each turn
to its place.  Tasks insert conversations in batches into z-fast tries: only nodes where
conversations part or end are kept, hashed at the depth in their range that is divisible by
the highest power of two.  A binary search over such depths finds the node at which a
conversation leaves the trie after a few lookups, however long it is.  Each batch then
expands its edges to one row per beginning, and Spark adds up the rows of all batches.

What a node knows about all conversations below it are sums over these conversations.
Each beginning belongs to the smallest conversation that has it, so each conversation adds
the words and the leaf of its own beginnings, and no step has to walk up or down the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import saved
from clickflow.operators.slices import with_position

SEGMENT_TURNS = 1024      # longer conversations are inserted in pieces of this length
BATCH_TURNS = 1 << 20     # of one trie in memory
KEY_BYTES = 16

_KEY = ["k1", "k2"]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class _Node:
    """A node with the edge above it: depths ``top + 1`` to ``end`` of the sequence ``keys``."""
    __slots__ = ("keys", "source", "top", "end", "above", "least", "sums")

    def __init__(self, keys: bytes, source: int, top: int, end: int, above: _Node | None, width: int):
        self.keys, self.source, self.top, self.end, self.above = keys, source, top, end, above
        self.least: int | None = None
        self.sums = [0] * width

    def add(self, least: int, sums: Sequence[int]) -> None:
        self.least = least if self.least is None else min(least, self.least)
        self.sums = [a + b for a, b in zip(self.sums, sums)]


def _at(keys: bytes, depth: int) -> bytes:
    return keys[KEY_BYTES * depth:KEY_BYTES * (depth + 1)]


class ZFastTrie:
    """A trie of sequences, each given by the keys of its beginnings from the empty one on.

    Sequences may start from different roots, as their first keys tell.
    """

    def __init__(self, width: int):
        self.width = width
        self._roots: dict[bytes, _Node] = {}
        self._by_handle: dict[bytes, _Node] = {}
        self._by_first: dict[bytes, _Node] = {}   # nodes by the first key of their edge
        self.nodes: list[_Node] = []

    def _place(self, node: _Node) -> _Node:
        self._by_first[_at(node.keys, node.top + 1)] = node
        self._by_handle[_at(node.keys, two_fattest(node.top, node.end))] = node
        return node

    def _new(self, keys: bytes, source: int, top: int, end: int, above: _Node | None) -> _Node:
        node = _Node(keys, source, top, end, above, self.width)
        self.nodes.append(node)
        return node

    def _exit(self, keys: bytes, length: int) -> tuple[_Node, _Node | None]:
        """The deepest node that the sequence reaches, and the node in whose edge it ends or parts."""
        reached = self._roots.get(_at(keys, 0))
        if reached is None:
            reached = self._roots[_at(keys, 0)] = self._new(keys, -1, -1, 0, None)
        low, high = 0, length
        while low < high:
            depth = two_fattest(low, high)
            node = self._by_handle.get(_at(keys, depth))
            if node is None:
                high = depth - 1
            elif node.end <= length and _at(node.keys, node.end) == _at(keys, node.end):
                reached, low = node, node.end
            else:
                return reached, node
        return reached, self._by_first.get(_at(keys, low + 1)) if low < length else None

    def insert(self, keys: bytes, source: int, least: int, sums: Sequence[int]) -> None:
        length = len(keys) // KEY_BYTES - 1
        reached, edge = self._exit(keys, length)
        if edge is not None:
            same, apart = edge.top + 1, min(edge.end, length) + 1
            while apart - same > 1:   # beginnings are equal up to where the sequences part
                depth = (same + apart) // 2
                if _at(edge.keys, depth) == _at(keys, depth):
                    same = depth
                else:
                    apart = depth
            upper = self._new(edge.keys, edge.source, edge.top, same, edge.above)
            edge.top, edge.above = same, upper
            self._place(edge)
            reached = self._place(upper)
        if reached.end < length:
            reached = self._place(self._new(keys, source, reached.end, length, reached))
        reached.add(least, sums)

    def totals(self) -> list[_Node]:
        """All nodes, each with the least number and the sums of everything below it."""
        for node in sorted(self.nodes, key=lambda n: n.end, reverse=True):
            if node.above is not None:
                node.above.add(node.least, node.sums)
        return self.nodes


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and segment, with the hashes of its turns in order.

    Returns (conv_id, segment, k1, k2, words, end1, end2, all_words, steps): key and words of the
    part before the segment, key at its end, words of the whole conversation, and per turn
    (k1, k2, words).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    light = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("h1"),
        F.xxhash64(text, F.lit(0), role).alias("h2"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    placed = with_position(light, ["conv_id", "turn", "h1", "h2"])
    starts = placed.groupBy("conv_id").agg(F.min("pos").alias("start"), F.sum("words").alias("all_words"))
    depth = F.col("pos") - F.col("start")
    step = F.struct(depth.alias("depth"), F.xxhash64(depth, "h1").alias("k1"),
                    F.xxhash64("h2", depth).alias("k2"), F.col("words").alias("words"))
    segments = (placed.join(starts, "conv_id")
                .select("conv_id", "all_words", F.floor(depth / SEGMENT_TURNS).alias("segment"), step.alias("step"))
                .groupBy("conv_id", "segment").agg(
                    F.first("all_words").alias("all_words"), F.array_sort(F.collect_list("step")).alias("steps"),
                    *(F.bit_xor(f"step.{k}").alias(f"_{k}") for k in _KEY), F.sum("step.words").alias("_words")))
    so_far = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, 0)
    end1, end2 = (F.bit_xor(f"_{k}").over(so_far) for k in _KEY)
    paths = segments.select(
        "conv_id", "segment", end1.bitwiseXOR(F.col("_k1")).alias("k1"), end2.bitwiseXOR(F.col("_k2")).alias("k2"),
        (F.sum("_words").over(so_far) - F.col("_words")).alias("words"), end1.alias("end1"), end2.alias("end2"),
        "all_words", "steps")
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        names = [c for c in paths.columns if c not in ("conv_id", "steps")]
        paths = every.join(paths, "conv_id", "left").select(
            "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in names),
            F.coalesce("steps", F.array().cast(paths.schema["steps"].dataType)).alias("steps"))
    return paths


def _path_arrays(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    """Of each path, the keys of its beginnings and the words up to the end of each."""
    steps = batch.column("steps")
    values, ends = steps.flatten(), np.cumsum(steps.value_lengths().to_numpy())
    k1, k2, words = (values.field(name).to_numpy() for name in ("k1", "k2", "words"))
    heads = np.stack([batch.column(name).to_numpy() for name in (*_KEY, "words")], 1)
    for head, start, end in zip(heads, np.concatenate([[0], ends[:-1]]), ends):
        keys = np.empty((end - start + 1, 2), "<i8")
        keys[0], keys[1:, 0], keys[1:, 1] = head[:2], k1[start:end], k2[start:end]
        yield np.bitwise_xor.accumulate(keys, 0).tobytes(), head[2] + np.concatenate([[0], np.cumsum(words[start:end])])


def sums_by_beginning(paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per beginning of a conversation, sums of ``values`` over the conversations that have it.

    Returns (k1, k2, up1, up2, depth, words, before, conv_id) and ``values``: the key, that of
    the beginning one turn shorter, the words of the last turn and of those before it, and the
    smallest conversation.  A conversation counts once, whatever number of segments it has.
    """
    names = [*_KEY, "up1", "up2", "depth", "words", "before", "conv_id", *values]

    def rows(trie: ZFastTrie, paths: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        parts = []
        for node in trie.totals():
            if node.source < 0:   # a root: the empty beginning, or the end of the segment before
                if _at(node.keys, 0) != bytes(KEY_BYTES):
                    continue
                table = np.zeros((1, len(names)), np.int64)
            else:
                words, start = paths[node.source]
                span = slice(node.top + 1, node.end + 1)
                keys = np.frombuffer(node.keys, "<i8").reshape(-1, 2)
                table = np.empty((node.end - node.top, len(names)), np.int64)
                table[:, :2], table[:, 2:4] = keys[span], keys[node.top:node.end]
                table[:, 4] = np.arange(node.top + 1, node.end + 1) + start
                table[:, 6] = words[node.top:node.end]
                table[:, 5] = words[span] - table[:, 6]
            table[:, 7:] = [node.least, *node.sums]
            parts.append(table)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts).T], names=names)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, sources, held = ZFastTrie(len(values)), [], 0
        for batch in batches:
            added = np.stack([batch.column(v).to_numpy() for v in values], 1).tolist()
            starts = (batch.column("segment").to_numpy() * SEGMENT_TURNS).tolist()
            for (keys, words), start, conv_id, sums in zip(
                    _path_arrays(batch), starts, batch.column("conv_id").to_pylist(), added):
                trie.insert(keys, len(sources), conv_id, sums)
                sources.append((words, start))
                held += len(words)
                if held >= BATCH_TURNS:
                    yield rows(trie, sources)
                    trie, sources, held = ZFastTrie(len(values)), [], 0
        if held:
            yield rows(trie, sources)

    given = paths.select("conv_id", "segment", *_KEY, "words", "steps", *values)
    found = given.mapInArrow(collect, ", ".join(f"{n} long" for n in names))
    same = ["up1", "up2", "depth", "words", "before"]
    return found.groupBy(*_KEY).agg(*(F.first(c).alias(c) for c in same), F.min("conv_id").alias("conv_id"),
                                    *(F.sum(v).alias(v) for v in values))


def _ends(paths: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) of beginnings that are whole conversations."""
    whole = (paths.groupBy("conv_id").agg(F.max_by(F.struct(F.col("end1").alias("k1"), F.col("end2").alias("k2")),
                                                   "segment").alias("end")).select("end.*", "conv_id"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int64()), pa.array([hashed.hexdigest()])],
                names=[*_KEY, "ends_sha256"])
        key, hashed = None, None
        for batch in batches:
            for k1, k2, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) == key:
                    hashed.update(b",%d" % conv_id)
                    continue
                if key:
                    yield row()
                key, hashed = (k1, k2), hashlib.sha256(b"%d" % conv_id)
        if key:
            yield row()

    return (whole.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
            .mapInArrow(digest, "k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list more ids, of
    conversations without turns.  Turns follow each other by ``turn``, nulls first, and equal
    ones in an order that depends on role and text alone; a null role or text is empty and
    repeated rows are turns of their own.  Rows without a conv_id are left out.

    Returns conv_id, the smallest conversation with that beginning; depth, its turns;
    parent_conv_id, the same of the beginning one turn shorter; n_convs, the conversations that
    have it; n_children, the beginnings one turn longer; n_leaves, those below or equal that no
    conversation continues; saved_tokens, the words of turns below that need not be read again
    by every conversation; and ends_sha256, a digest of the conversations that end there.
    """
    paths = saved(turn_paths(turns, conversations), "conversation-paths")
    nodes = saved(sums_by_beginning(paths.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs", "all_words"]),
                  "beginnings")
    children = (nodes.where("depth > 0").groupBy(F.col("up1").alias("k1"), F.col("up2").alias("k2"))
                .agg(F.count("*").alias("n_children")))
    nodes = nodes.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = saved(nodes.groupBy("conv_id").agg(
        F.sum("words").alias("own_words"), F.min("before").alias("own_before"),
        F.count_if(F.col("n_children") == 0).alias("n_leaves")), "owned-beginnings")
    below = (sums_by_beginning(paths.join(own, "conv_id"), ["own_words", "n_leaves"])
             .select(*_KEY, "own_words", "n_leaves"))
    parents = nodes.select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("_parent"))
    read = F.col("all_words") - F.col("n_convs") * F.col("before")          # by all conversations, from here on
    distinct = F.col("own_words") - (F.col("before") - F.col("own_before"))  # each turn below once
    return (nodes.join(below, _KEY).join(own.select("conv_id", "own_before"), "conv_id")
            .join(parents, ["up1", "up2"], "left").join(_ends(paths), _KEY, "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("_parent")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", (read - distinct).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
