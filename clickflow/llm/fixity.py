"""Fixity audit of web archives: where do two replicas differ?

Every WARC record is hashed.  Above the records stands a tree of offset ranges: a node's
digest covers its children in order, up to one root per file.  Two replicas are compared
from the roots down, and only below nodes that differ.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import saved

FILE_PAGES = 1000
RANGE_BITS = [16, 22]    # offset ranges of 64 KB, then of 4 MB, then whole files
ROOT_BITS = 62

_LENGTH = re.compile(rb"\r\ncontent-length:\s*(\d+)", re.I)
_RECORD_ID = re.compile(rb"\r\nwarc-record-id:\s*<?([^\r>]*)", re.I)


def warc_record(url: Column, record_id: Column, body: Column) -> Column:
    """A WARC 1.0 resource record as text; nulls become empty fields."""
    url, record_id, body = (F.coalesce(c.cast("string"), F.lit("")) for c in (url, record_id, body))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <"), record_id,
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def page_records(pages: DataFrame) -> DataFrame:
    """(file, offset, length, record_id, digest) of pages archived in order of page_id,
    ``FILE_PAGES`` ids to a file.  Pages are hashed where they are read; only digests move.
    Repeated pages are records of their own.  Pages without an id fill files named by digest."""
    record = warc_record(F.col("url"), F.col("page_id"), F.col("html"))
    hashed = pages.select(
        F.floor(F.col("page_id") / FILE_PAGES).cast("string").alias("file"),
        F.col("page_id").cast("string").alias("record_id"), record.alias("_record")).select(
        "file", "record_id", F.octet_length("_record").cast("long").alias("length"),
        F.sha2("_record", 256).alias("digest")).withColumn(
        "file", F.coalesce("file", F.concat(F.lit("unnamed-"), F.left("digest", F.lit(4)))))
    order = Window.partitionBy("file").orderBy(F.col("record_id").cast("long"), "digest")
    return hashed.withColumn("offset", F.sum("length").over(order) - F.col("length"))


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """The same for uncompressed WARC files in a folder, one file to a row of a task."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                whole = content.as_buffer().to_pybytes()
                while at < len(data):
                    head = whole.find(b"\r\n\r\n", at)
                    size = _LENGTH.search(whole, at, head) if head >= 0 else None
                    # A header that can't be read takes the rest of the file with it.
                    end = min(len(data), head + 8 + int(size[1])) if size else len(data)
                    found = _RECORD_ID.search(whole, at, head) if size else None
                    rows.append((at, end - at, found[1].decode("utf-8", "replace") if found else None,
                                 hashlib.sha256(data[at:end]).hexdigest()))
                    at = end
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                    names=["file", "offset", "length", "record_id", "digest"])

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        parse, "file string, offset long, length long, record_id string, digest string")


def _level(below: DataFrame, bits: int) -> DataFrame:
    """Nodes (file, offset, digest) over ranges of 2 ** ``bits`` bytes, from the level below."""
    children = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c.offset.cast("string"), c.digest)), ",")
    start = F.shiftleft(F.shiftright("offset", bits), bits)
    return below.groupBy("file", start.alias("start")).agg(F.sha2(text, 256).alias("digest")).select(
        "file", F.col("start").alias("offset"), "digest")


def _below(level: DataFrame, within: DataFrame | None, bits: int | None) -> DataFrame:
    """The part of a level below the differing nodes ``within``; all of it at the roots."""
    if within is None:
        return level
    parent = F.shiftleft(F.shiftright("offset", bits), bits)
    where = within.select("file", F.col("offset").alias("_parent"))
    return level.withColumn("_parent", parent).join(where, ["file", "_parent"], "left_semi").drop("_parent")


def _numbered(records: DataFrame, *same: str) -> DataFrame:
    """Number the records that are alike in ``same``, in order of their place in the file."""
    return records.withColumn("nth", F.row_number().over(Window.partitionBy(*same).orderBy("offset")))


def differences(ours: DataFrame, theirs: DataFrame, moved: bool = False) -> DataFrame:
    """Records that differ between two replicas.

    Returns (file, offset, length, record_id, status) with status ``altered``, ``missing`` or
    ``added``, seen from ``ours``.  A record of another length moves all later ones of its file:
    these are intact, recognised by record_id and digest, and come with status ``moved`` only if
    ``moved`` is set.  Of repeated records the nth of one replica answers the nth of the other.
    Equal replicas and empty tables give no rows.
    """
    trees = []
    for records, name in ((ours, "our-records"), (theirs, "their-records")):
        named = F.coalesce("record_id", F.lit("")).alias("record_id")
        levels = [saved(records.select("file", "offset", "length", named, "digest"), name)]
        for bits in [*RANGE_BITS, ROOT_BITS]:
            levels.append(saved(_level(levels[-1], bits), name))
        trees.append(levels)
    within, bits = None, None
    for depth, above in zip(range(len(trees[0]) - 1, 0, -1), [ROOT_BITS, *reversed(RANGE_BITS)]):
        a, b = (_below(tree[depth], within, bits) for tree in trees)
        found = a.alias("a").join(b.alias("b"), ["file", "offset"], "full").where(
            ~F.col("a.digest").eqNullSafe(F.col("b.digest")))
        within = saved(found.select("file", "offset"), "differing-ranges")
        bits = above

    place, alike, named = ["file", "offset", "digest"], ["file", "record_id", "digest"], ["file", "record_id"]
    a, b = (_below(tree[0], within, bits) for tree in trees)
    a, b = (saved(_numbered(x.join(y, place, "left_anti"), *alike), "records-apart") for x, y in ((a, b), (b, a)))
    gone, new = (_numbered(x.join(y, [*alike, "nth"], "left_anti").drop("nth"), *named) for x, y in ((a, b), (b, a)))
    status = (F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "added")
              .otherwise("altered"))
    own = lambda name: F.coalesce(F.col(f"a.{name}"), F.col(f"b.{name}")).alias(name)
    damaged = gone.alias("a").join(new.alias("b"), [*named, "nth"], "full").select(
        "file", own("offset"), own("length"), "record_id", status.alias("status"))
    if moved:
        damaged = damaged.unionByName(a.join(b, [*alike, "nth"], "left_semi").select(
            "file", "offset", "length", "record_id", F.lit("moved").alias("status")))
    return damaged.withColumn("record_id", F.nullif("record_id", F.lit("")))
